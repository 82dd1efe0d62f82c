"""Attendance, retention and activity timeline reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.columns import total
from leadlake.functions.text import known_activity_type
from leadlake.functions.times import month_of, calendar_months_between, seconds_between
from leadlake.operators.joins import salted_join
from leadlake.operators.latest import union_by_name
from leadlake.operators.sequence import Neighbor, RunningSum, with_window_measures
from leadlake.plans.dimensions import with_platform
from leadlake.plans.facts import paying_users, successful_payments
from leadlake.sources.lake import open_tables


def engagement_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of booked sessions each user attended. Null attendance flags are counted separately."""
    attendance = open_tables(spark, data_dir).current(
        "session_attendance", "user_id", "attended_flag"
    )
    attended = F.col("attended_flag")
    return (
        attendance.dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(
            F.count_if(attended).alias("attended_count"),
            F.count_if(~attended).alias("missed_count"),
            F.count_if(attended.isNull()).alias("unknown_count"),
            F.try_divide(F.count_if(attended), F.count(attended)).alias(
                "engagement_score"
            ),
        )
    )


def churn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attendance before the first refund, with users banded by the share of their revenue refunded."""
    tables = open_tables(spark, data_dir)
    refunded = F.sum("refund_total")
    revenue = F.sum("revenue")
    band = (
        F.when(refunded <= 0, "NONE")
        .when(2 * refunded < revenue, "UNDER_HALF")
        .otherwise("HALF_OR_MORE")
    )
    users = (
        successful_payments(tables)
        .dropna(subset=["user_id"])
        .groupBy("user_id")
        .agg(
            band.alias("refund_band"),
            revenue.alias("revenue"),
            F.min("first_refund_at").alias("first_refund_at"),
        )
        .filter("revenue > 0")
    )
    attendance = tables.current(
        "session_attendance", "user_id", "joined_at", "attended_flag"
    )
    pre_refund_attendance = salted_join(
        attendance.dropna(subset=["attended_flag"]), users, "user_id", "inner"
    ).filter("first_refund_at IS NULL OR joined_at < first_refund_at")
    sources = [
        users.select("refund_band", F.lit(1).alias("users")),
        pre_refund_attendance.select("refund_band", "attended_flag"),
    ]
    return (
        union_by_name(sources)
        .groupBy("refund_band")
        .agg(
            total("users").alias("user_count"),
            F.count("attended_flag").alias("known_count"),
            F.count_if("attended_flag").alias("attended_count"),
        )
        .withColumn("attendance_rate", F.try_divide("attended_count", "known_count"))
    )


def activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's dated activities with a sequence number, time since the previous activity and platform."""
    tables = open_tables(spark, data_dir)
    activities = tables.current(
        "activities", "user_id", "campaign_id", "activity_type", "activity_date"
    )
    timeline = with_window_measures(
        activities.dropna(subset=["user_id", "activity_date"]),
        "user_id",
        ["activity_date", "activity_id"],
        tables.cuts("user_id", "activities"),
        sequence_no=RunningSum(F.lit(1)),
        previous_date=Neighbor("activity_date"),
    )
    return with_platform(timeline, tables).select(
        "activity_id",
        "user_id",
        "sequence_no",
        "activity_date",
        known_activity_type("activity_type").alias("activity_type"),
        seconds_between("previous_date", "activity_date").alias("gap_seconds"),
        "campaign_id",
        "platform",
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each first-payment cohort attending a session in the cohort month and each later month."""
    tables = open_tables(spark, data_dir)
    payers = (
        paying_users(tables)
        .select("user_id", month_of("first_paid_at").alias("cohort_month"))
        .dropna()
    )
    cohort_sizes = payers.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_users")
    )
    attendance = tables.current(
        "session_attendance", "user_id", "joined_at", "attended_flag"
    )
    active_counts = (
        attendance.filter("attended_flag")
        .select("user_id", month_of("joined_at").alias("month"))
        .distinct()
        .join(payers, "user_id")
        .filter("month >= cohort_month")
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("month_offset"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention_rate"),
    )


def sessions_without_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with no attendance records."""
    tables = open_tables(spark, data_dir)
    logged_session_ids = (
        tables.current("session_attendance", "session_id")
        .select("session_id")
        .distinct()
    )
    sessions = tables.current(
        "sessions", "session_type", "session_datetime", "mentor_id"
    )
    return sessions.join(logged_session_ids, "session_id", "left_anti")


def mentor_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions, missing attendance logs, bookings and attendance rate per mentor and session type.

    A null mentor or session type forms its own group.
    """
    tables = open_tables(spark, data_dir)
    attendance_counts = (
        tables.current("session_attendance", "session_id", "attended_flag")
        .groupBy("session_id")
        .agg(
            F.count("*").alias("seats"),
            F.count("attended_flag").alias("known"),
            F.count_if("attended_flag").alias("attended"),
        )
    )
    return (
        tables.current("sessions", "session_type", "mentor_id")
        .join(attendance_counts, "session_id", "left")
        .groupBy("mentor_id", "session_type")
        .agg(
            F.count("*").alias("session_count"),
            F.count_if(F.isnull("seats")).alias("unlogged_sessions"),
            total("seats").alias("seat_count"),
            total("attended").alias("attended_count"),
            F.try_divide(F.sum("attended"), F.sum("known")).alias("attendance_rate"),
        )
    )
