"""Tests for landing loads and reading them back. All records, including the deliberately corrupt lines, are synthetic."""

from unittest import mock

from pyspark.sql import functions as F

from leadlake.entities import PAYMENTS
from leadlake.plans import loads
from leadlake.runtime import create_small_df
from leadlake.sources import json_lines
from tests.support import assert_same, at, create_df, collect_sorted_rows


def test_land_if_new_deduplicates_loads_without_json_serialization(spark, lake):
    rows = [{"refund_id": 1}, {"payment_id": 1}, {"refund_id": 1, "reason": ""}]
    with mock.patch.object(loads, "json_line", wraps=loads.json_line) as json_line_spy:
        for row in rows:
            load_df = create_df(spark, "refunds", row)
            loads.land_if_new(lake, "refunds", load_df)
            loads.land_if_new(
                lake, "refunds", load_df.select(*reversed(load_df.columns))
            )
    assert not json_line_spy.called
    assert_same(lake.raw("refunds"), create_df(spark, "refunds", *rows))


def test_bronze_records_are_partitioned_by_hour_and_read_without_fallback_parsing(
    spark, lake
):
    payment = {
        "payment_id": 2**53 + 1,
        "amount": -5,
        "payment_status": "",
        "payment_datetime": at(0.1234567),
    }
    load_df = create_df(
        spark, "payments", payment | {"currency": "₹"}, {"extracted_at": at(25.5)}
    )
    loads.write_to_bronze(lake, "payments", load_df)
    partitions_df = json_lines.read_lines(spark.read, lake.bronze("payments")).select(
        json_lines.landing_partition_path("payments")
    )
    month_path = "bronze/payments/year=2024/month=01"
    assert collect_sorted_rows(partitions_df) == [
        (f"{month_path}/day=01/hour=00",),
        (f"{month_path}/day=02/hour=01",),
    ]
    with mock.patch.object(
        json_lines, "json_fields", return_value=F.lit(None).cast("map<string,string>")
    ):
        assert_same(lake.raw("payments"), load_df)


def test_parse_entity_rows_matches_per_field_parsing_on_edge_cases(spark):
    raw_lines = [
        *[
            f'{{"payment_id":{value}}}'
            for value in (
                1,
                "-0",
                "01",
                "1.0",
                "1.5",
                "1e3",
                '"1"',
                '""',
                "null",
                2**63,
            )
        ],
        *[
            f'{{"currency":{value}}}'
            for value in (
                '"a"',
                "1.50",
                "true",
                '{"a":1.0}',
                r'"\u0041"',
                r'"\""',
                '"\t"',
            )
        ],
        *[
            f'{{"updated_at":"{value}"}}'
            for value in ("2024-03-10 02:30:00", "2024-03-10", "2024-02-30 10:00:00")
        ],
        *[
            '{"payment_id":1' + suffix
            for suffix in ("", "}x", "}{}", ",}", ',"payment_id":2}', ',"coupon":"X"}')
        ],
        *[
            "{}",
            "null",
            "\t",
            '[{"payment_id":1}]',
            "{'payment_id':1}",
            '{"PAYMENT_ID":1}',
            '{"amount":2,"user_id":1}',
        ],
    ]
    schema = "line string, file string, landed_at timestamp_ntz"
    lines_df = create_small_df(
        spark, [(line, str(i), at(0)) for i, line in enumerate(raw_lines)], schema
    )
    expected_df = json_lines.parse_json_fields(lines_df).select(
        F.col("file").alias("run_id"),
        *json_lines.cast_fields(PAYMENTS.columns),
        json_lines.new_fields(PAYMENTS.extracted_columns),
        F.when(F.isnull("fields"), F.col("file")).alias(
            json_lines.BAD_LINE_FILE_COLUMN
        ),
    )
    assert collect_sorted_rows(
        json_lines.parse_entity_rows(PAYMENTS, lines_df), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
