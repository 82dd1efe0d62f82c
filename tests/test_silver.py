"""Tests for merging into silver. The CSV data is synthetic and includes deliberately malformed keys."""

from unittest import mock

import pytest

from leadlake.entities import DATABASE_TABLES, ENTITIES, OPPORTUNITIES, REFUNDS, USERS
from leadlake.plans import silver
from leadlake.plans.refresh import refresh_silver, rejected_rows, validate_bronze
from leadlake.plans.repair import repair_silver
from leadlake.plans.silver import (
    INGESTED_AT_COLUMN,
    merge_into_silver,
    read_published,
    upsert_with_actions,
)
from leadlake.sources.archive import Archive
from leadlake.sources.lake import RAW_COLUMN_PREFIX
from leadlake.sqltext import load_statement
from tests.support import (
    LOCAL_UTC_OFFSET,
    assert_same,
    at,
    crash_before_publishing,
    create_df,
    split_into_batches,
    write_file,
    collect_sorted_rows,
    run_sql,
)


@pytest.mark.parametrize("name", DATABASE_TABLES)
def test_out_of_order_merges_match_full_build_and_are_idempotent(
    spark, lake, messy, name
):
    entity = ENTITIES[name]
    batches = split_into_batches(Archive(spark, messy).raw(name), 3)
    for batch_df in batches:
        merge_into_silver(lake.silver(name), entity, batch_df)
    merged_df = read_published(lake, entity)
    assert_same(
        merged_df.drop(INGESTED_AT_COLUMN),
        run_sql(load_statement(f"silver_{name}"), messy),
    )
    version = lake.silver(name).version
    merge_into_silver(lake.silver(name), entity, batches[0])
    assert lake.silver(name).version == version
    assert_same(read_published(lake, entity), merged_df)


def user(user_id, hour, **overrides):
    return {"user_id": user_id, "updated_at": at(hour), **overrides}


def test_merge_rewrites_only_partitions_with_changed_rows(spark, lake):
    table = lake.silver("users")
    rows = [user(key, 1) for key in (1, 2**22, 2**23)]
    merge_into_silver(table, USERS, create_df(spark, "users", *rows))
    folders_before = table.version.folders
    merge_into_silver(table, USERS, create_df(spark, "users", *rows, user(2**22, 2)))
    assert [
        name
        for name, paths in table.version.folders.items()
        if paths != folders_before[name]
    ] == ["key_range=1"]


def test_bulk_load_merges_in_one_pass_and_small_load_merges_by_key(spark, lake):
    table = lake.silver("users")

    def merge(keys, hour):
        with mock.patch.object(silver, "cached", wraps=silver.cached) as cache_spy:
            merge_into_silver(
                table,
                USERS,
                create_df(
                    spark, "users", *[user(key, hour, email=" A@X") for key in keys]
                ),
            )
        return cache_spy.call_count

    merge(range(20), 1)
    assert (merge(range(10, 30), 2), merge([0, 30], 3), merge([0, 30], 3)) == (0, 1, 1)
    expected_hours = (
        dict.fromkeys(range(10), 1) | dict.fromkeys(range(10, 30), 2) | {0: 3, 30: 3}
    )
    stored_rows = collect_sorted_rows(
        table.read(), "user_id", "updated_at", "email", RAW_COLUMN_PREFIX + "email"
    )
    assert stored_rows == [
        (key, at(hour) + LOCAL_UTC_OFFSET, "a@x", " A@X")
        for key, hour in expected_hours.items()
    ]
    assert table.version.number == 3
    assert set(collect_sorted_rows(table.changed_since(1), "user_id")) == {
        (key,) for key in (0, *range(10, 31))
    }


def test_repair_upserts_only_missing_and_stale_rows(spark, lake):
    merge_into_silver(
        lake.silver("users"),
        USERS,
        create_df(spark, "users", *[user(key, 1) for key in (1, 2, 3, 9)]),
    )
    rows = [
        user(1, 1, run_id="again"),
        user(2, 2),
        user(3, 1, city="A"),
        user(4, 1),
        user(None, 1),
    ]
    source_df = create_df(spark, "users", *rows)
    assert collect_sorted_rows(repair_silver(lambda _: source_df, lake, ["users"])) == [
        ("users", 2, "STALE", at(1) + LOCAL_UTC_OFFSET, at(2) + LOCAL_UTC_OFFSET),
        ("users", 3, "STALE", at(1) + LOCAL_UTC_OFFSET, at(1) + LOCAL_UTC_OFFSET),
        ("users", 4, "MISSING", None, at(1) + LOCAL_UTC_OFFSET),
    ]
    assert repair_silver(lambda _: source_df, lake, ["users"]).isEmpty()
    assert lake.silver("users").version.number == 2
    published_df = spark.read.parquet(f"{lake.silver_root}/users")
    assert collect_sorted_rows(published_df, "user_id", "run_id") == [
        (key, "run") for key in (1, 2, 3, 4, 9)
    ]


def test_upsert_reports_merge_action_per_row(spark, lake):
    def create_opportunities(extracted_hour, updated_hours):
        rows = [
            {"opportunity_id": key, "updated_at": at(hour)}
            for key, hour in updated_hours.items()
        ]
        return create_df(
            spark,
            "opportunities",
            *[row | {"extracted_at": at(extracted_hour)} for row in rows],
        )

    merge_into_silver(
        lake.silver("opportunities"),
        OPPORTUNITIES,
        create_opportunities(10, {1: 5, 2: 5, 3: 5, 4: 5}),
    )
    result_df = upsert_with_actions(
        lake.silver("opportunities"),
        OPPORTUNITIES,
        create_opportunities(20, {1: 6, 2: 5, 3: 4, 5: 1}),
    )
    assert dict(collect_sorted_rows(result_df, "opportunity_id", "merge_action")) == {
        1: "UPDATED",
        2: "UPDATED",
        3: "KEPT",
        4: "KEPT",
        5: "INSERTED",
    }


def test_duplicate_flags_are_recomputed_across_partitions(spark, lake):
    def merge(key, payment, hour, run):
        refund = {
            "refund_id": key,
            "payment_id": payment,
            "refund_datetime": at(hour),
            "extracted_at": at(run),
        }
        merge_into_silver(
            lake.silver("refunds"), REFUNDS, create_df(spark, "refunds", refund)
        )
        return dict(
            collect_sorted_rows(
                lake.silver("refunds").read(), "refund_id", "payment_id_discrepancy"
            )
        )

    assert merge(1, payment=7, hour=5, run=1) == {1: "NO"}
    assert merge(2**30, payment=7, hour=4, run=2) == {1: "YES", 2**30: "NO"}
    assert merge(2**30, payment=8, hour=4, run=3) == {1: "NO", 2**30: "NO"}


@pytest.mark.parametrize(("others", "in_one_pass"), [(2, True), (20, False)])
def test_bulk_and_small_refund_loads_produce_same_duplicate_flags(
    spark, lake, others, in_one_pass
):
    table = lake.silver("refunds")

    def merge(payments, run):
        rows = [
            {"refund_id": key, "payment_id": payment, "extracted_at": at(run)}
            for key, payment in payments.items()
        ]
        with mock.patch.object(silver, "cached", wraps=silver.cached) as cache_spy:
            merge_into_silver(table, REFUNDS, create_df(spark, "refunds", *rows))
        return not cache_spy.called

    unrelated_refunds = {2**24 + i: 100 + i for i in range(others)}
    merge({1: 7, 2**22: 7, 2**22 + 1: 8, 2**23: None} | unrelated_refunds, run=1)
    unaffected_paths = table.version.folders["key_range=4"]
    for _ in range(2):
        assert merge({1: 8, 2: None}, run=2) == in_one_pass
        flags = dict(
            collect_sorted_rows(table.read(), "refund_id", "payment_id_discrepancy")
        )
        assert flags == dict.fromkeys([1, 2, 2**22, *unrelated_refunds], "NO") | {
            2**22 + 1: "YES",
            2**23: "YES",
        }
        assert (table.version.number, table.version.folders["key_range=4"]) == (
            2,
            unaffected_paths,
        )


def write_bronze_csv(lake, table_name, run_id, text):
    write_file(f"{lake.bronze(table_name)}/year=2024/run_id={run_id}/data.csv", text)


def test_refresh_reads_only_new_files_and_applies_utc_offset_once(lake):
    write_bronze_csv(
        lake,
        "users",
        "a",
        "user_id,updated_at\n1,2024-01-01 10:00:00\n2,\n,2024-01-01 10:00:00\n2.5,\n",
    )
    assert collect_sorted_rows(refresh_silver(lake, ["users", "calls"])) == [
        ("calls", 0, 0, 0, None),
        ("users", 4, 3, 1, at(10) + LOCAL_UTC_OFFSET),
    ]
    write_bronze_csv(lake, "users", "b", "user_id,updated_at\n1,2024-01-01 11:00:00\n")
    assert collect_sorted_rows(refresh_silver(lake, ["users"])) == [
        ("users", 1, 0, 1, at(11) + LOCAL_UTC_OFFSET)
    ]
    assert collect_sorted_rows(refresh_silver(lake, ["users"])) == [
        ("users", 0, 0, 1, at(11) + LOCAL_UTC_OFFSET)
    ]
    assert lake.silver("users").version.number == 2
    assert collect_sorted_rows(
        read_published(lake, USERS), "run_id", "batch_id", "source"
    ) == [("b", "b", "mysql_users")]
    rejects = collect_sorted_rows(
        rejected_rows(lake, "users").read(), "raw_id", "verdict"
    )
    assert rejects == [(None, "NULL_KEY"), ("2", "NO_VERSION"), ("2.5", "BAD_KEY")]


def test_overlapping_export_merges_in_one_pass_and_can_be_repaired(spark, lake):
    header = "user_id,updated_at,extracted_at\n"
    write_bronze_csv(
        lake,
        "users",
        "a",
        f"{header}1,2024-01-01 01:00:00,2024-01-01\n2,2024-01-01T01:00,2024-01-01\n",
    )
    refresh_silver(lake, ["users"])
    write_bronze_csv(
        lake,
        "users",
        "b",
        f"{header}2,2024-01-01 03:00:00+01,2024-01-02\n3,2024-01-01 02:00:00Z,2024-01-02\n",
    )
    with mock.patch.object(silver, "cached", wraps=silver.cached) as cache_spy:
        refresh_silver(lake, ["users"])
    assert not cache_spy.called
    source_df = create_df(spark, "users", *[user(key, 2) for key in (1, 2, 3, 4)])
    repaired_df = repair_silver(lambda _: source_df, lake, ["users"])
    assert collect_sorted_rows(repaired_df, "key_id", "finding") == [
        (1, "STALE"),
        (4, "MISSING"),
    ]


def test_schema_evolution_adds_new_columns_and_retains_dropped_columns(lake):
    write_bronze_csv(
        lake,
        "users",
        "a",
        "user_id,email,updated_at\n1, A@X ,2024-01-01\n2, B@X ,2024-01-01\n",
    )
    refresh_silver(lake, ["users"])
    assert "city" not in lake.silver("users").read().columns
    write_bronze_csv(
        lake,
        "users",
        "b",
        "updated_at,plan.name,source,city,user_id\n2024-01-02,gold,fair,Brapur,2\n",
    )
    refresh_silver(lake, ["users"])
    write_bronze_csv(lake, "users", "c", "user_id,updated_at\n2,2023-01-01\n")
    refresh_silver(lake, ["users"])
    stored_rows = collect_sorted_rows(
        lake.silver("users").read(),
        "user_id",
        "email",
        "city",
        "plan.name",
        RAW_COLUMN_PREFIX + "source",
        "source",
    )
    assert stored_rows == [
        (1, "a@x", None, None, None, "mysql_users"),
        (2, None, "Brapur", "gold", "fair", "mysql_users"),
    ]


def test_merges_preserve_undeclared_columns_regardless_of_name(lake):
    for key in (1, 2):
        write_bronze_csv(
            lake,
            "refunds",
            key,
            f"fee.kind,refund_id,refund_datetime,score,raw_score\nflat,{key},,high,97\n",
        )
        refresh_silver(lake, ["refunds"])
    assert (
        collect_sorted_rows(
            lake.silver("refunds").read(), "fee.kind", "score", "raw_score"
        )
        == [("flat", "high", "97")] * 2
    )


def test_table_without_rules_passes_through_with_warning(lake, caplog):
    for run_id in "ab":
        write_bronze_csv(lake, "mentors", run_id, "mentor_id,name\n1,Jo\n")
        report_df = refresh_silver(lake, ["mentors"])
    assert collect_sorted_rows(report_df) == [("mentors", 1, 0, 2, None)]
    assert "mentors has no silver rules" in caplog.text


def test_refresh_processes_remaining_tables_before_raising_exception_group(lake):
    write_bronze_csv(lake, "users", "a", "name\nJo\n")
    write_bronze_csv(lake, "calls", "a", "call_id\n1\n")
    write_bronze_csv(lake, "sessions", "a", "session_id,session_datetime\n1,\n")
    with pytest.raises(ExceptionGroup, match="users, calls") as exc_info:
        refresh_silver(lake, ["users", "calls", "sessions"])
    assert "lacks updated_at, user_id" in str(exc_info.value.exceptions[0])
    assert lake.silver("sessions").read().count() == 1


def test_refresh_reprocesses_files_after_failed_merge(lake):
    write_bronze_csv(lake, "sessions", "a", "session_id,session_datetime\n1,\n")
    refresh_silver(lake, ["sessions"])
    write_bronze_csv(lake, "sessions", "b", "session_id,session_datetime\n2,\nx,\n")
    with crash_before_publishing("silver/sessions"):
        refresh_silver(lake, ["sessions"])
    assert lake.silver("sessions").read().count() == 1
    assert collect_sorted_rows(refresh_silver(lake, ["sessions"])) == [
        ("sessions", 2, 1, 2, None)
    ]
    assert rejected_rows(lake, "sessions").read().count() == 1


def test_validation_casts_float_strings_without_rounding(lake):
    write_bronze_csv(
        lake,
        "session_attendance",
        "a",
        "attendance_id,attended_flag\n9007199254740993.0,1.0\n12.5,False\n,0.0\n",
    )
    validated_df = validate_bronze(lake, "session_attendance")
    assert collect_sorted_rows(
        validated_df, "raw_id", "attendance_id", "attended_flag", "verdict"
    ) == [
        (None, None, False, "NULL_KEY"),
        ("12.5", None, False, "BAD_KEY"),
        ("9007199254740993.0", 2**53 + 1, True, "ACCEPTED"),
    ]
