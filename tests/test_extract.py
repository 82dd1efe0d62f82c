"""Tests for extracts and their watermarks."""

import pytest
from leadlake.plans.control import RUN_SCHEMA, ControlTable
from leadlake.plans.refresh import refresh_silver
from leadlake.runtime import create_small_df
from tests.support import at, create_df, collect_sorted_rows


def create_source_df(spark, table_name, *rows):
    return create_df(spark, table_name, *rows).drop("run_id", "extracted_at")


def users(spark, *hours):
    return create_source_df(
        spark, "users", *[{"user_id": hour, "updated_at": at(hour)} for hour in hours]
    )


def test_each_table_has_one_latest_control_row(spark, lake):
    runs = [
        ("a", "r2", at(5), at(1)),
        ("a", "r1", at(3), at(2)),
        ("a", "r3", None, at(3)),
        ("a", "r2", at(5), at(1)),
    ]
    for run in runs:
        ControlTable(lake).record(create_small_df(spark, [run], RUN_SCHEMA))
    assert collect_sorted_rows(ControlTable(lake).read()) == [
        ("a", "r1", at(5), at(2), True),
        ("a", "r2", at(5), at(1), False),
    ]
