"""Tests that incrementally updated gold tables match a full rebuild."""

from unittest import mock

import pytest

from leadlake.entities import ENTITIES
from leadlake.operators.slicing import SliceBoundaries
from leadlake.plans import gold
from leadlake.plans.dimensions import COUNSELOR_HISTORY, USER_HISTORY
from leadlake.plans.facts import PAYMENT_FACT
from leadlake.plans.loads import land_load
from leadlake.plans.refresh import refresh_silver
from leadlake.reports import discover_reports
from leadlake.sources.archive import Archive
from leadlake.sources.lake import Lake
from leadlake.sources.table import Table
from leadlake.sqltext import load_statement, list_statement_names
from tests.support import (
    LOCAL_UTC_OFFSET,
    assert_readable_as_parquet,
    assert_same,
    at,
    crash_before_publishing,
    create_df,
    split_into_batches,
    collect_sorted_rows,
    run_sql,
    slices_of,
    write_archive,
)


@pytest.mark.parametrize(
    ("history", "stated"),
    [(USER_HISTORY, "user_history"), (COUNSELOR_HISTORY, "counselor_history")],
)
def test_scd2_merge_matches_full_rebuild(spark, lake, messy, history, stated):
    batches = split_into_batches(Archive(spark, messy).raw(history.entity.name), 3)
    for batch in (*batches, batches[0]):
        history.merge(lake, batch)
    assert_same(history.table(lake).read(), run_sql(load_statement(stated), messy))


def test_late_arriving_rows_split_and_remove_scd2_versions(spark, lake):
    def merge(run, city_by_hour):
        rows = [
            {"user_id": 1, "city": city, "updated_at": at(hour)}
            for hour, city in city_by_hour.items()
        ]
        USER_HISTORY.merge(
            lake,
            create_df(
                spark, "users", *[row | {"extracted_at": at(run)} for row in rows]
            ),
        )

    def read_history():
        return collect_sorted_rows(
            USER_HISTORY.table(lake).read(), "effective_start_date", "city", "is_active"
        )

    merge(1, {1: "A", 3: "A"})
    with crash_before_publishing("users_history"):
        merge(2, {2: "B"})
    assert read_history() == [(at(1) + LOCAL_UTC_OFFSET, "A", True)]
    merge(2, {2: "B"})
    assert read_history() == [
        (at(1) + LOCAL_UTC_OFFSET, "A", False),
        (at(2) + LOCAL_UTC_OFFSET, "B", False),
        (at(3) + LOCAL_UTC_OFFSET, "A", True),
    ]
    merge(3, {2: "A"})
    assert read_history() == [(at(1) + LOCAL_UTC_OFFSET, "A", True)]


def test_payment_fact_matches_rebuild_after_crashes_and_replays(spark, lake, messy):
    batches_by_table = {
        name: split_into_batches(Archive(spark, messy).raw(name), 3)
        for name in PAYMENT_FACT.inputs
    }
    first, second, third = (
        {name: batches[i] for name, batches in batches_by_table.items()}
        for i in range(3)
    )
    with slices_of(spark, 20):
        gold.run_load(lake, first)
        with crash_before_publishing("silver/refunds"):
            gold.run_load(lake, second)
        with crash_before_publishing("fact_payments"):
            gold.run_load(lake, third)
        for load in ({}, first):
            gold.run_load(lake, load)
            assert_same(
                PAYMENT_FACT.table(lake).read(),
                run_sql(load_statement("fact_payments"), messy),
            )
    assert all(
        lake.raw(name).count() == Archive(spark, messy).raw(name).count()
        for name in batches_by_table
    )


def test_star_schema_matches_rebuild_after_crashes_and_replays(spark, lake, messy):
    batches_by_table = {
        name: split_into_batches(Archive(spark, messy).raw(name), 3)
        for name in gold.STAR_INPUTS
    }
    first, second, third = (
        {name: batches[i] for name, batches in batches_by_table.items()}
        for i in range(3)
    )
    gold.load_into_star(lake, first)
    with crash_before_publishing("dim_users_observations"):
        gold.load_into_star(lake, second)
    for load in (second, third):
        gold.load_into_star(lake, load)
    versions = [
        star_table.table(lake).version for star_table in gold.STAR_TABLES.values()
    ]
    replay_report = gold.load_into_star(lake, first)
    assert set(
        collect_sorted_rows(
            replay_report, "rows_inserted", "rows_updated", "rows_deleted"
        )
    ) == {(0, 0, 0)}
    assert [
        star_table.table(lake).version for star_table in gold.STAR_TABLES.values()
    ] == versions
    for name, star_table in gold.STAR_TABLES.items():
        assert_same(star_table.table(lake).read(), run_sql(load_statement(name), messy))
        assert_readable_as_parquet(star_table.table(lake))


def test_refresh_star_applies_bronze_and_silver_changes(spark, lake):
    def ingest_and_refresh(**rows_by_table):
        land_load(
            lake,
            {
                name: create_df(spark, name, *rows)
                for name, rows in rows_by_table.items()
            },
        )
        refresh_silver(lake, list(rows_by_table))
        report = collect_sorted_rows(
            gold.refresh_star(lake),
            "table_name",
            "rows_inserted",
            "rows_updated",
            "rows_deleted",
        )
        return {name: counts for name, *counts in report if any(counts)}

    def make_user(city, hour, run):
        return {
            "user_id": 1,
            "city": city,
            "updated_at": at(hour),
            "extracted_at": at(run),
        }

    activities = [
        {"activity_id": 1, "user_id": 1},
        {"activity_id": 2**22, "user_id": 2},
    ]
    initial_counts = ingest_and_refresh(
        users=[make_user("A", 1, 5), make_user("B", 2, 5)], activities=activities
    )
    assert initial_counts == {"dim_users": [2, 0, 0], "fact_activities": [2, 0, 0]}
    unaffected_partition = lake.gold("fact_activities").version.folders["key_range=1"]
    assert ingest_and_refresh(users=[make_user("A", 2, 6)]) == {
        "dim_users": [0, 1, 1],
        "fact_activities": [0, 1, 0],
    }
    assert (
        lake.gold("fact_activities").version.folders["key_range=1"]
        == unaffected_partition
    )


def test_bulk_fact_load_skips_silver_change_detection(spark, lake):
    def load_activities(user_by_activity, run):
        rows = [
            {"activity_id": key, "user_id": user_id, "extracted_at": at(run)}
            for key, user_id in user_by_activity.items()
        ]
        report = gold.load_into_star(
            lake, {"activities": create_df(spark, "activities", *rows)}
        )
        return collect_sorted_rows(
            report.filter("table_name = 'fact_activities'"),
            "row_count",
            "rows_inserted",
            "rows_updated",
        )

    assert load_activities({1: None, 2: None}, 1) == [(2, 2, 0)]
    with mock.patch.object(
        Table, "changed_since", autospec=True, side_effect=Table.changed_since
    ) as changed_since_spy:
        assert load_activities({1: None, 2: 7, 3: 7, 2**22: 7}, 2) == [(4, 2, 1)]
    assert not changed_since_spy.called


def test_star_totals_expose_duplicate_fact_rows(spark, lake, messy):
    gold.publish_star(Archive(spark, messy), lake)
    PAYMENT_FACT.table(lake).append(PAYMENT_FACT.table(lake).read().limit(1))
    totals = gold.get_star_totals(lake).filter("table_name = 'fact_payments'").first()
    assert totals.row_count == totals.entity_count + 1


@pytest.mark.parametrize(
    ("name", "keys"),
    [
        ("dim_users", ["user_id"]),
        ("counselor_assignments", ["opportunity_id", "user_id"]),
    ],
)
def test_skewed_keys_are_sliced_when_reading_from_lake(
    spark, lake, tmp_path, name, keys
):
    versions = [
        dict.fromkeys(("user_id", "opportunity_id"), hour if hour % 3 else 0)
        | {
            "city": str(hour % 7),
            "assigned_counselor_id": hour % 7,
            "updated_at": at(hour),
        }
        for hour in range(90)
    ]
    folder = write_archive(tmp_path / "archive", users=versions, opportunities=versions)
    land_load(
        lake,
        {
            table: Archive(spark, folder).raw(table)
            for table in ("users", "opportunities")
        },
    )
    with slices_of(spark, 8), mock.patch.object(
        SliceBoundaries, "apply", autospec=True, side_effect=SliceBoundaries.apply
    ) as apply_spy:
        assert_same(
            discover_reports()[name](spark, lake), run_sql(load_statement(name), folder)
        )
    assert sorted({call.args[2] for call in apply_spy.call_args_list}) == keys


def test_late_arriving_rows_update_only_affected_payments(spark, lake):
    def load(name, *rows):
        gold.run_load(lake, {name: create_df(spark, name, *rows)})
        return collect_sorted_rows(
            PAYMENT_FACT.table(lake).read(),
            "payment_id",
            "net_revenue",
            "opportunity_id",
            "platform",
        )[0]

    base_payment = {
        "amount": 100,
        "payment_status": "SUCCESS",
        "payment_datetime": at(9),
    }
    lead = {"opportunity_id": 4, "campaign_id": 6, "created_at": at(1)}
    with slices_of(spark, 1):
        load(
            "payments",
            {"payment_id": 1, "user_id": 1, **base_payment},
            {"payment_id": 2**22, "user_id": 2, **base_payment},
        )
        unaffected_partition = PAYMENT_FACT.table(lake).version.folders["key_range=1"]
        assert load(
            "refunds", {"refund_id": 1, "payment_id": 1, "refund_amount": 30}
        ) == (1, 70, None, "UNKNOWN")
        assert load("opportunities", {**lead, "user_id": 1}) == (1, 70, 4, "UNKNOWN")
        assert load("campaigns", {"campaign_id": 6, "platform": "google"}) == (
            1,
            70,
            4,
            "google",
        )
        assert load(
            "refunds", {"refund_id": 1, "payment_id": 3, "extracted_at": at(1)}
        ) == (1, 100, 4, "google")
        assert load("opportunities", {**lead, "user_id": 3, "updated_at": at(2)}) == (
            1,
            100,
            None,
            "UNKNOWN",
        )
    assert (
        PAYMENT_FACT.table(lake).version.folders["key_range=1"] == unaffected_partition
    )


def test_load_rebuilds_growing_partition_and_updates_others_incrementally(spark, lake):
    def create_payments_df(*keys):
        base_payment = {
            "amount": 100,
            "payment_status": "SUCCESS",
            "payment_datetime": at(9),
        }
        return create_df(
            spark, "payments", *[{"payment_id": key, **base_payment} for key in keys]
        )

    gold.run_load(lake, {"payments": create_payments_df(1, 2, 2**22, 2**23)})
    unaffected_partition = PAYMENT_FACT.table(lake).version.folders["key_range=1"]
    refunds = [
        {"refund_id": key, "payment_id": key, "refund_amount": 30} for key in (1, 2**23)
    ]
    with mock.patch.object(
        Lake, "around", autospec=True, side_effect=Lake.around
    ) as around_spy:
        gold.run_load(
            lake,
            {
                "payments": create_payments_df(2**23 + 1),
                "refunds": create_df(spark, "refunds", *refunds),
            },
        )
    assert collect_sorted_rows(around_spy.call_args.args[2]) == [(1,)]
    revenue_by_payment = dict(
        collect_sorted_rows(
            PAYMENT_FACT.table(lake).read(), "payment_id", "net_revenue"
        )
    )
    assert revenue_by_payment == {1: 70, 2: 100, 2**22: 100, 2**23: 70, 2**23 + 1: 100}
    assert (
        PAYMENT_FACT.table(lake).version.folders["key_range=1"] == unaffected_partition
    )
    assert_readable_as_parquet(PAYMENT_FACT.table(lake))


def test_payment_fact_detects_rebuilt_silver_layer(spark, lake, tmp_path):
    for payment_id in (1, 2):
        rebuilt_lake = Lake(
            spark, str(tmp_path / str(payment_id)), gold_root=lake.gold_root
        )
        gold.run_load(
            rebuilt_lake,
            {"payments": create_df(spark, "payments", {"payment_id": payment_id})},
        )
    assert collect_sorted_rows(PAYMENT_FACT.table(lake).read(), "payment_id") == [(2,)]


def test_history_is_rebuilt_from_log_under_new_gold_root(spark, lake, tmp_path):
    relocated_lake = Lake(spark, lake.root, gold_root=str(tmp_path / "elsewhere"))
    for user_id, target_lake in enumerate((lake, relocated_lake)):
        USER_HISTORY.merge(
            target_lake,
            create_df(spark, "users", {"user_id": user_id, "updated_at": at(1)}),
        )
    assert collect_sorted_rows(
        USER_HISTORY.table(relocated_lake).read(), "user_id"
    ) == [(0,), (1,)]


def test_full_rebuild_overwrites_star_schema(spark, lake, sample, messy):
    gold.publish_star(Archive(spark, sample), lake)
    assert_same(
        gold.publish_star(Archive(spark, messy), lake),
        run_sql(load_statement("build_gold_star"), messy),
    )
    for name in gold.STAR_TABLES:
        assert_same(lake.gold(name).read(), run_sql(load_statement(name), messy))


@pytest.fixture(scope="module")
def filled_lake(spark, messy, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    land_load(lake, {name: Archive(spark, messy).raw(name) for name in ENTITIES})
    refresh_silver(lake, list(ENTITIES))
    return lake


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, report in discover_reports().items()
        if name in list_statement_names()
        and report.__module__.startswith(
            ("leadlake.analytics", "leadlake.quality", "leadlake.plans.gold")
        )
        and not name.startswith("feed_")
    ],
)
def test_report_on_lake_matches_reference_sql_on_archive(
    spark, filled_lake, messy, name
):
    assert_same(
        discover_reports()[name](spark, filled_lake.root),
        run_sql(load_statement(name), messy),
    )
