"""Tests that compare reports on a small synthetic dataset with hand-calculated results."""

from datetime import date

import pytest

from leadlake.quality.extracts import source_freshness
from leadlake.quality.profile import null_profile
from leadlake.reports import discover_reports
from tests.support import (
    LOCAL_UTC_OFFSET,
    TABLE_SCHEMAS,
    at,
    collect_sorted_rows,
    write_archive,
)

SECONDS_PER_HOUR = 3600
# 18:30 UTC on 31 January, when February begins in local time.
LOCAL_FEBRUARY = 738.5

# Column names followed by rows for each table. Timestamps are hours since the start of 2024.
INPUT_TABLES = {
    "users": (
        "user_id created_at updated_at",
        (1, 10, 0),
        (2, 0, 0),
        (3, None, 0),
        (4, 0, 0),
        (5, 0, 0),
        (6, 9, None),
    ),
    "counselors": ("counselor_id", (7,)),
    "campaigns": (
        "campaign_id platform daily_spend clicks",
        (1, "google", 100, 50),
        (2, "facebook", 0, 0),
        (3, None, None, 5),
    ),
    "opportunities": (
        "opportunity_id user_id campaign_id assigned_counselor_id stage created_at",
        # Tie on created_at: the acquisition is attributed to the lower id and the payment to the higher id.
        (1, 1, 1, 7, "WON", 10),
        (2, 1, 2, None, "NEW", 10),
        (3, 2, 1, 7, "won", 0),
        (4, 3, None, 8, "NEW", None),
        (5, 4, 9, None, None, 5),
    ),
    "lead_status_history": (
        "id opportunity_id status updated_at",
        *[(1, 1, "WON", 1), (2, 1, "CONTACTED", 2), (3, 1, "WON", 2)],
        *[(4, 3, "CONTACTED", 1), (5, 3, "CONTACTED", 2), (6, 3, "WON", 3)],
        *[(7, 4, "QUALIFIED", None), (8, 4, "CONTACTED", 4), (9, 4, None, 5)],
    ),
    "payments": (
        "payment_id user_id amount payment_status payment_datetime payment_mode failure_reason",
        (1, 1, 900, "FAILED", 9, "UPI", None),
        (1, 1, 1000, "SUCCESS", 10, "UPI", "NETWORK_ERROR"),
        (2, 2, 400, "SUCCESS", LOCAL_FEBRUARY, "UPI", None),
        (3, 2, None, "SUCCESS", None, None, None),
        (4, 3, 50, "FAILED", 3, "UPI", "NETWORK_ERROR"),
        (5, 1, 70, "success", 9.5, "CARD", None),
        (6, 6, None, "FAILED", 1, "UPI", None),
        (None, 1, 5, "SUCCESS", 1, "UPI", None),
    ),
    "refunds": (
        "refund_id payment_id refund_amount refund_datetime",
        *[
            (1, 1, 300, 20),
            (2, 1, 200, None),
            (3, 4, 50, 5),
            (4, 99, 7, 5),
            (5, 2, 199, None),
        ],
    ),
    "calls": (
        "call_id user_id counselor_id opportunity_id call_datetime",
        *[(1, 1, 7, 1, 10), (2, 3, 7, None, 1)],
        *[(3, 1, 8, 1, 11), (4, 2, 8, 3, 24)],
        *[(5, 4, 9, None, 1), (6, 2, 9, None, None)],
    ),
    "activities": (
        "activity_id user_id campaign_id activity_type activity_date",
        (1, 1, 1, "EMAIL_SENT", 9),
        (2, 1, None, "EMAIL_SENT", 10),
        (3, 1, 3, "email_sent", 9),
        (4, 2, None, "EMAIL_SENT", None),
    ),
    "sessions": (
        "session_id mentor_id session_type session_datetime",
        *[(1, 1, "INTERVIEW", 1), (2, 1, "INTERVIEW", None), (3, 2, "CLOSURE", 2)],
    ),
    "session_attendance": (
        "attendance_id session_id user_id attended_flag joined_at",
        *[
            (1, 1, 1, True, 19),
            (2, 1, 1, False, 20),
            (3, 3, 2, None, 1),
            (4, None, None, True, 1),
        ],
    ),
    "feed_lines": (
        "object_key line_no line arrived_at",
        ("bronze/payments/a", 1, '{"payment_id": 1, "amount": 5}', 1),
        ("bronze/payments/a", 2, '{"payment_id": 2}', 1),
        ("bronze/payments/a", 3, '{"payment_id": 2}', 1),
        ("bronze/payments/b", 1, '{"payment_id": "1.0", "amount": 6}', 2),
        ("bronze/campaigns/c", 1, '{"campaign_id": 2}', 3),
    ),
}


def local(hours):
    return at(hours) + LOCAL_UTC_OFFSET


EXPECTED = {
    "platform_ltv": [("UNKNOWN", 2, 0, 0, 0.0), ("google", 2, 2, 701, 350.5)],
    "campaign_roi": [
        (1, "google", 100, 50, 2, 201, 1.01, 2.0),
        (2, "facebook", 0, 0, 1, 500, None, None),
        (3, "UNKNOWN", None, 5, 0, 0, None, None),
    ],
    "funnel_velocity": [(3, 2, SECONDS_PER_HOUR, 0, 2 * SECONDS_PER_HOUR)],
    "stage_transitions": [
        ("CONTACTED", "CONTACTED", 1, 1, SECONDS_PER_HOUR, 1 / 3),
        ("CONTACTED", "WON", 2, 2, SECONDS_PER_HOUR / 2, 2 / 3),
        ("WON", "CONTACTED", 1, 1, SECONDS_PER_HOUR, 1.0),
    ],
    "counselor_conversion": [(7, 2, 1, 0.5, 1), (8, 2, 1, 0.5, 1), (9, 1, 0, 0.0, 2)],
    "churn_signals": [("HALF_OR_MORE", 1, 1, 1, 1.0), ("UNDER_HALF", 1, 0, 0, None)],
    "engagement_score": [(1, 1, 1, 0, 0.5), (2, 0, 0, 1, None)],
    "net_revenue": [
        (None, 1, 0, 0, 0),
        (date(2024, 1, 1), 1, 1000, 500, 500),
        (date(2024, 2, 1), 1, 400, 199, 201),
    ],
    "emails_before_payment": [("google", 2, 1, 0.5, 1)],
    "activity_timeline": [
        (1, 1, 1, local(9), "EMAIL_SENT", None, 1, "google"),
        (2, 1, 3, local(10), "EMAIL_SENT", SECONDS_PER_HOUR, None, "UNKNOWN"),
        (3, 1, 2, local(9), "OTHERS", 0, 3, "UNKNOWN"),
    ],
    "lead_leakage": [
        ("NEW", 2, 1, 0.5),
        ("UNKNOWN", 1, 1, 1.0),
        ("WON", 1, 0, 0.0),
        ("won", 1, 0, 0.0),
    ],
    "payment_failures": [
        ("CARD", 1, 0, 0, None, 0, 0, 0, 0),
        ("UNKNOWN", 1, 1, 0, 0.0, 0, 0, 0, 0),
        ("UPI", 4, 2, 2, 0.5, 0, 1, 1, 50),
    ],
    "sessions_without_attendance": [(2, "INTERVIEW", None, 1)],
    "funnel_dropoff": [("QUALIFIED", 1, 0.5), ("UNKNOWN", 1, 0.5)],
    "domain_violations": [
        ("activities", "activity_type", "email_sent", 1, 3),
        ("opportunities", "stage", "won", 1, 3),
    ],
    "orphan_keys": [
        ("calls", "counselor_id", 8, "counselors", 2),
        ("calls", "counselor_id", 9, "counselors", 2),
        ("opportunities", "assigned_counselor_id", 8, "counselors", 1),
        ("opportunities", "campaign_id", 9, "campaigns", 1),
        ("payments", "user_id", 6, "users", 1),
        ("refunds", "payment_id", 99, "payments", 1),
    ],
    "temporal_violations": [
        ("activities", 1, 1, local(9), local(10), SECONDS_PER_HOUR),
        ("activities", 3, 1, local(9), local(10), SECONDS_PER_HOUR),
        ("payments", 5, 1, local(9.5), local(10), SECONDS_PER_HOUR // 2),
    ],
    "revenue_bridge": [
        ("payments", "COUNTED", 3, 1400),
        ("payments", "KEYLESS", 1, 5),
        ("payments", "NOT_SUCCESSFUL", 3, 120),
        ("payments", "SUPERSEDED", 1, 900),
        ("refunds", "COUNTED", 3, 699),
        ("refunds", "NOT_SUCCESSFUL", 1, 50),
        ("refunds", "NO_PAYMENT", 1, 7),
    ],
    "stage_history_mismatches": [
        (2, "NEW", None, None, None),
        (3, "won", None, "WON", local(3)),
        (4, "NEW", None, "CONTACTED", local(4)),
    ],
    "feed_repeated_ids": [("payments", 1, 2, at(1), at(2), True)],
    "lead_response_time": [(7, 2, 2, 1, 720.0)],
    "mentor_attendance": [
        (1, "INTERVIEW", 2, 1, 2, 1, 0.5),
        (2, "CLOSURE", 1, 0, 1, 0, None),
    ],
}


@pytest.fixture(scope="module")
def business(tmp_path_factory):
    def build_record(table, columns, row):
        return {
            name: (
                at(value)
                if TABLE_SCHEMAS[table][name] == "timestamp_ntz" and value is not None
                else value
            )
            for name, value in zip(columns.split(), row, strict=True)
        }

    tables = {
        table: [build_record(table, columns, row) for row in rows]
        for table, (columns, *rows) in INPUT_TABLES.items()
    }
    return write_archive(tmp_path_factory.mktemp("business"), **tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, business, name):
    assert (
        collect_sorted_rows(discover_reports()[name](spark, business)) == EXPECTED[name]
    )


def test_null_rate_equal_to_threshold_is_not_flagged(spark, tmp_path):
    users = [
        {"name": None if i < 3 else "", "city": None if i < 4 else "NULL"}
        for i in range(10)
    ]
    profile_df = null_profile(spark, write_archive(tmp_path, users=users))
    assert collect_sorted_rows(
        profile_df.filter("column_name IN ('name', 'city', 'notes')")
    ) == [
        ("activities", "notes", 0, 0, None, False),
        ("users", "city", 10, 4, 0.4, True),
        ("users", "name", 10, 3, 0.3, False),
    ]


def test_stale_source_is_flagged_as_overdue(spark, tmp_path):
    def build_run_rows(version_column, *hours):
        return [
            {version_column: at(hour - 1), "extracted_at": at(hour)} for hour in hours
        ]

    folder = write_archive(
        tmp_path,
        users=build_run_rows("updated_at", 10, 110),
        calls=build_run_rows("call_datetime", 10, 60),
        payments=build_run_rows("payment_datetime", 10, 11, 13),
    )
    columns = (
        "table_name",
        "run_count",
        "staleness_seconds",
        "silent_seconds",
        "is_overdue",
    )
    freshness_df = source_freshness(spark, folder).filter(
        "table_name IN ('users', 'calls', 'payments', 'refunds')"
    )
    assert collect_sorted_rows(freshness_df, *columns) == [
        ("calls", 2, 51 * SECONDS_PER_HOUR, 50 * SECONDS_PER_HOUR, False),
        ("payments", 3, 98 * SECONDS_PER_HOUR, 97 * SECONDS_PER_HOUR, True),
        ("refunds", 0, None, None, True),
        ("users", 2, SECONDS_PER_HOUR, 0, False),
    ]
    assert (
        collect_sorted_rows(
            source_freshness(spark, folder, as_of=at(211)), "is_overdue"
        )
        == [(True,)] * 11
    )
