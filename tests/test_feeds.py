"""Tests for feed file processing. All records and object keys are synthetic."""

import json
from pathlib import Path
from urllib.parse import quote_plus

import pytest

from leadlake.cli import main
from leadlake.entities import CAMPAIGN_FEED, PAYMENT_FEED
from leadlake.plans import feeds
from leadlake.plans.refresh import refresh_silver
from leadlake.sources.archive import Archive
from leadlake.sqltext import load_statement
from leadlake.streaming.refine import process_landed_files
from tests.support import (
    assert_readable_as_parquet,
    assert_same,
    at,
    crash_before_publishing,
    create_df,
    write_file,
    collect_sorted_rows,
    run_sql,
    settings,
)

HOUR_PARTITION = "year=2024/month=03/day=01/hour=09"


def create_feed_lines_df(spark, object_key, *records):
    lines = [
        record if isinstance(record, str) else json.dumps(record, default=str)
        for record in records
    ]
    rows = [
        {"object_key": object_key, "line_no": n, "line": line, "arrived_at": at(0)}
        for n, line in enumerate(lines, 1)
    ]
    return create_df(spark, "feed_lines", *rows)


@pytest.mark.parametrize(
    ("feed", "records", "kept"),
    [
        (
            PAYMENT_FEED,
            [{"payment_id": 1, "payment_datetime": at(hour)} for hour in (1, 2, 2)],
            [2],
        ),
        (PAYMENT_FEED, [{"payment_id": 1}, {"payment_id": 1}], [1, 2]),
        (
            PAYMENT_FEED,
            [{"payment_id": 1}, {"payment_id": "1.0"}, {"payment_datetime": None}, {}],
            [1, 3],
        ),
        (
            CAMPAIGN_FEED,
            [{"campaign_id": 1, "start_date": f"2024-01-0{day}"} for day in (1, 2)],
            [2],
        ),
        (
            CAMPAIGN_FEED,
            [
                {"campaign_id": 1, "updated_at": "x"},
                {"campaign_id": 1, "start_date": "2024-01-02"},
            ],
            [1],
        ),
        (CAMPAIGN_FEED, [{"campaign_id": 1}, {"campaign_id": 1}], [1]),
        (
            CAMPAIGN_FEED,
            [{"clicks": 1}, {"Campaign_ID": 1, "nested": {"campaign_id": 1}}],
            [1, 2],
        ),
    ],
)
def test_deduplication_depends_on_fields_present_in_file(spark, feed, records, kept):
    parsed_df = feeds.parse_feed_lines(
        create_feed_lines_df(spark, f"bronze/{feed.name}/a.json", *records)
    )
    assert collect_sorted_rows(
        feeds.deduplicate_per_file(feed, feeds.cast_feed_records(feed, parsed_df)),
        "line_no",
    ) == [(n,) for n in kept]


def test_processing_is_idempotent_for_records_and_quarantined_lines(spark, lake, messy):
    for _ in range(2):
        feeds.process_feed_files(lake, Archive(spark, messy).feed_lines())
    for feed in (PAYMENT_FEED, CAMPAIGN_FEED):
        expected = run_sql(load_statement(f"silver_{feed.name}"), messy)
        assert_same(
            feeds.get_mirror_table(lake, feed).read().select(*expected.column_names),
            expected,
        )
    assert_same(
        feeds.refined_files(lake).read(),
        run_sql(load_statement("refine_api_files"), messy),
    )
    expected = run_sql(load_statement("feed_quarantine"), messy)
    assert_same(
        spark.read.json(lake.errors_root, recursiveFileLookup=True).select(
            *expected.column_names
        ),
        expected,
    )
    assert {path.name for path in Path(lake.errors_root, "payments").iterdir()} == {
        "BROKEN_OBJECT",
        "NOT_AN_OBJECT",
    }


def test_redelivered_file_overwrites_only_its_own_output(spark, lake):
    def process_file(file_name, *payment_ids):
        lines_df = create_feed_lines_df(
            spark,
            f"bronze/payments/{HOUR_PARTITION}/{file_name}",
            "",
            *[{"payment_id": payment_id} for payment_id in payment_ids],
        )
        feeds.process_feed_files(lake, lines_df)
        return collect_sorted_rows(
            feeds.get_mirror_table(lake, PAYMENT_FEED).read(), "batch_id", "payment_id"
        )

    process_file("a", 1, 2)
    assert process_file("b", 1) == [("a", 1), ("a", 2), ("b", 1)]
    assert process_file("a", 3) == [("a", 3), ("b", 1)]
    assert process_file("a") == [("b", 1)]
    assert list(Path(lake.silver_root, "payments", HOUR_PARTITION).rglob("*.parquet"))
    assert_readable_as_parquet(feeds.get_mirror_table(lake, PAYMENT_FEED))


@pytest.mark.parametrize("table", ["silver/payments", "refined_files"])
def test_crash_recovery_does_not_lose_or_duplicate_landed_files(spark, lake, table):
    # The synthetic input deliberately includes a truncated line.
    write_file(
        f"{lake.bronze('payments')}/{HOUR_PARTITION}/a é+1.json",
        '{"payment_id": 1}\r\n\n{"payment_id\n{"payment_id": 2}\n',
    )
    with crash_before_publishing(table):
        process_landed_files(lake, "payments").awaitTermination()
    write_file(f"{lake.bronze('payments')}/{HOUR_PARTITION}/b.json", " \n")
    process_landed_files(lake, "payments").awaitTermination()
    assert collect_sorted_rows(
        feeds.get_mirror_table(lake, PAYMENT_FEED).read(), "line_no", "payment_id"
    ) == [(1, 1), (4, 2)]
    file_status_df = feeds.refined_files(lake, "payments").read()
    assert collect_sorted_rows(
        file_status_df, "status", "bad_lines", "rows_written", "silver_key"
    ) == [
        ("EMPTY", 0, 0, None),
        ("WRITTEN", 1, 2, f"silver/payments/{HOUR_PARTITION}/a é+1.parquet"),
    ]
    assert spark.read.json(f"{lake.errors_root}/payments/BROKEN_OBJECT").count() == 1


def test_requested_object_keys_are_decoded_routed_and_read(spark, lake):
    file_contents = {
        f"payments/{HOUR_PARTITION}/é [1]+*.json": '{"payment_id": 1}\n',
        f"payments/{HOUR_PARTITION}/é 1+unannounced.json": "{}",
        "campaigns/none": "",
    }
    for name, text in file_contents.items():
        write_file(f"{lake.bronze_root}/{name}", text)
    keys = [
        quote_plus(f"bronze/{name}", safe="/")
        for name in file_contents
        if "unannounced" not in name
    ]
    unrelated_keys = ["bronze/users/absent.csv", "silver/payments/a"]
    main(
        ["refine", "--lake", lake.root, "--key", *keys, keys[0], *unrelated_keys], spark
    )
    assert collect_sorted_rows(
        feeds.refined_files(lake).read(), "status", "object_key", "rows_written"
    ) == [
        ("EMPTY", keys[1], 0),
        ("EMPTY", "silver/payments/a", 0),
        ("IGNORED", "bronze/users/absent.csv", 0),
        ("WRITTEN", keys[0], 1),
    ]


@pytest.mark.parametrize(
    ("key", "error"),
    [
        ("bronze/payments/absent", "PATH_NOT_FOUND"),
        ("bronze/payments/../../x", "plain path"),
    ],
)
def test_requested_feed_file_must_exist_in_bronze(spark, lake, key, error):
    with pytest.raises(Exception, match=error):
        main(["refine", "--lake", lake.root, "--key", key], spark)


def test_payment_upsert_is_order_independent_and_idempotent(spark, lake):
    def create_feed_payments_df(file_name, amount):
        record = {"payment_id": 1, "amount": amount, "payment_datetime": at(5)}
        parsed_df = feeds.parse_feed_lines(
            create_feed_lines_df(
                spark, f"bronze/payments/{file_name}", record, {"amount": 9}
            )
        )
        return feeds.deduplicate_per_file(
            PAYMENT_FEED, feeds.cast_feed_records(PAYMENT_FEED, parsed_df)
        )

    table_payments_df = create_df(
        spark,
        "payments",
        {"payment_id": 1, "amount": 10, "payment_datetime": at(5)},
        {"payment_id": 2**30},
    )
    for candidates_df in (
        create_feed_payments_df("b", 30),
        table_payments_df,
        create_feed_payments_df("a", 20),
        create_feed_payments_df("b", 30),
    ):
        feeds.upsert_payments(lake, candidates_df)
    merged_rows = collect_sorted_rows(
        feeds.get_merged_payments_table(lake).read(),
        "payment_id",
        "amount",
        "origin",
        "candidate_count",
    )
    assert merged_rows == [(1, 30, "FEED", 3), (2**30, None, "TABLE", 1)]


def test_line_numbers_are_contiguous_across_file_splits(spark, lake):
    for name in ("payments/a", "payments/b", "campaigns/c"):
        write_file(
            f"{lake.bronze_root}/{name}",
            "".join(f"{line_no}\r\n" for line_no in range(1, 5001)),
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        assert collect_sorted_rows(lake.feed_lines(), "line_no", "line") == sorted(
            [(n, str(n)) for n in range(1, 5001)] * 3
        )


def test_mirror_table_preserves_undeclared_fields_and_types(spark, lake):
    record = r'{"a.b": 1, "a.b": "1", "n": 1.50, "on": true, "no": null, "o": {"x": [2.5]}, "s": "[\"é"}'
    feeds.process_feed_files(
        lake, create_feed_lines_df(spark, "bronze/payments/old", {"payment_id": 1})
    )
    feeds.process_feed_files(
        lake, create_feed_lines_df(spark, "bronze/payments/new", record, {"tags": []})
    )
    assert feeds.get_mirror_table(lake, PAYMENT_FEED).read().count() == 3
    assert collect_sorted_rows(
        feeds.read_undeclared_fields(lake),
        "field_name",
        "value_type",
        "text_value",
        "json_value",
    ) == [
        ("a.b", "STRING", "1", '"1"'),
        ("n", "NUMBER", None, "1.50"),
        ("o", "OBJECT", None, '{"x":[2.5]}'),
        ("on", "BOOLEAN", "true", "true"),
        ("s", "STRING", '["é', r'"[\"é"'),
        ("tags", "ARRAY", None, "[]"),
    ]


def test_refresh_reconciles_line_counts_and_preserves_new_fields(spark, lake):
    # The synthetic input deliberately includes a truncated line and a non-JSON line.
    lines = ['{"payment_id": 1, "coupon": "X"}', " ", '{"payment_id', "prose", "{}"]
    write_file(
        f"{lake.bronze('payments')}/{HOUR_PARTITION}/a é+1.json", "\n".join(lines)
    )
    assert collect_sorted_rows(
        refresh_silver(lake, ["payments"]), "rows_read", "rows_rejected", "silver_rows"
    ) == [(4, 3, 1)]
    assert collect_sorted_rows(lake.silver("payments").read(), "new_fields") == [
        ([{"name": "coupon", "json": '"X"'}],)
    ]
    for _ in range(2):
        quarantined_df = spark.read.json(
            f"{lake.errors_root}/payments/*OBJECT", recursiveFileLookup=True
        )
        assert collect_sorted_rows(quarantined_df, "line_no", "error_type") == [
            (3, "BROKEN_OBJECT"),
            (4, "NOT_AN_OBJECT"),
        ]
        process_landed_files(lake, "payments").awaitTermination()
