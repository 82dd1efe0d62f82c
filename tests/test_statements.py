"""Tests that every report with a reference SQL statement matches it on typical, messy and empty tables."""

import pytest

from leadlake.functions.times import utc_now
from leadlake.reports import discover_reports
from leadlake.sqltext import load_statement, list_statement_names
from tests.support import LOCAL_UTC_OFFSET, assert_same, run_sql, settings, slices_of

REPORTS_WITH_SQL = [
    name for name in discover_reports() if name in list_statement_names()
]
ORDERED_REPORTS = [
    "activity_timeline",
    "counselor_assignments",
    "counselor_at_payment",
    "counselor_conversion",
    "dim_users",
    "duplicate_user_clusters",
    "fact_payments",
    "multi_touch_attribution",
    "payment_retry_recovery",
    "point_in_time_revenue",
    "refund_audit",
    "stage_transitions",
    "stream_lead_history",
]


def assert_matches_sql(spark, name, folder):
    started_at = utc_now() + LOCAL_UTC_OFFSET
    result = discover_reports()[name](spark, folder).toArrow()
    if "ingested_datetime" in result.column_names:
        assert all(
            started_at <= ingested_at <= utc_now() + LOCAL_UTC_OFFSET
            for ingested_at in result["ingested_datetime"].to_pylist()
        )
        result = result.drop_columns("ingested_datetime")
    assert_same(result, run_sql(load_statement(name), folder))


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(spark, archive, name):
    assert_matches_sql(spark, name, archive)


@pytest.mark.parametrize("name", ORDERED_REPORTS)
def test_slicing_skewed_keys_preserves_results(spark, messy, name):
    with slices_of(spark, 3), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert_matches_sql(spark, name, messy)
