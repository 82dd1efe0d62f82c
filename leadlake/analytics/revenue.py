"""Revenue, cohort LTV and payment failure reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.entities import FAILED, SUCCESS
from leadlake.functions.columns import total
from leadlake.functions.text import or_unknown
from leadlake.functions.times import month_of, calendar_months_between, seconds_between
from leadlake.operators.asof import as_of_join
from leadlake.plans.facts import successful_payments
from leadlake.sources.lake import open_tables


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross, refunded and net revenue by payment month. Refunds count toward the original payment's month."""
    payments = successful_payments(open_tables(spark, data_dir))
    return payments.groupBy(month_of("payment_datetime").alias("payment_month")).agg(
        F.count("*").alias("payment_count"),
        F.sum("revenue").alias("revenue"),
        F.sum("refund_total").alias("refunded"),
        F.sum("net_revenue").alias("net_revenue"),
    )


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative net revenue per user for each monthly signup cohort, by months since signup.

    Payments made before signup are assigned to month offset 0.
    """
    tables = open_tables(spark, data_dir)
    signups = tables.current("users", "created_at").dropna()
    users = signups.select("user_id", month_of("created_at").alias("cohort_month"))
    cohort_sizes = users.groupBy("cohort_month").agg(F.count("*").alias("cohort_users"))
    monthly_user_revenue = (
        successful_payments(tables)
        .dropna(subset=["user_id", "payment_datetime"])
        .groupBy("user_id", month_of("payment_datetime").alias("month"))
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )
    offset = F.greatest(calendar_months_between("cohort_month", "month"), F.lit(0))
    cohort_revenue = (
        monthly_user_revenue.join(users, "user_id")
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(
            F.count_distinct("user_id").alias("paying_users"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )
    cumulative_revenue = F.sum("net_revenue").over(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    return cohort_revenue.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_users",
        "paying_users",
        "net_revenue",
        (cumulative_revenue / F.col("cohort_users")).alias("cumulative_ltv"),
    )


def payment_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failure rate, failure reasons and failed amount by payment mode.

    Statuses other than SUCCESS and FAILED count as attempts but are excluded from the failure rate.
    """
    tables = open_tables(spark, data_dir)
    payments = tables.current(
        "payments", "amount", "payment_status", "payment_mode", "failure_reason"
    )
    is_failed = F.col("payment_status") == FAILED
    is_successful = F.col("payment_status") == SUCCESS
    insufficient_funds_count = F.count_if(
        is_failed & (F.col("failure_reason") == "INSUFFICIENT_FUNDS")
    )
    network_error_count = F.count_if(
        is_failed & (F.col("failure_reason") == "NETWORK_ERROR")
    )
    return payments.groupBy(or_unknown("payment_mode").alias("payment_mode")).agg(
        F.count("*").alias("attempt_count"),
        F.count_if(is_successful).alias("success_count"),
        F.count_if(is_failed).alias("failed_count"),
        F.try_divide(
            F.count_if(is_failed), F.count_if(is_failed | is_successful)
        ).alias("failure_rate"),
        insufficient_funds_count.alias("insufficient_funds"),
        network_error_count.alias("network_error"),
        (F.count_if(is_failed) - insufficient_funds_count - network_error_count).alias(
            "other_reason"
        ),
        total(F.when(is_failed, F.col("amount"))).alias("failed_amount"),
    )


def payment_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed payment with the user's next successful payment, if any, and the time to recovery."""
    tables = open_tables(spark, data_dir)
    payments = tables.current(
        "payments", "user_id", "payment_status", "payment_datetime"
    )
    failures = payments.filter(F.col("payment_status") == FAILED).select(
        "payment_id", "user_id", F.col("payment_datetime").alias("failed_at")
    )
    successes = payments.filter(F.col("payment_status") == SUCCESS).select(
        "user_id",
        F.col("payment_id").alias("recovered_by"),
        F.col("payment_datetime").alias("recovered_at"),
    )
    with_recovery = as_of_join(
        failures,
        successes,
        key="user_id",
        event_time="failed_at",
        event_id="payment_id",
        state_time="recovered_at",
        values=["recovered_by", "recovered_at"],
        cuts=tables.cuts("user_id", "payments"),
        upcoming=True,
    )
    return with_recovery.withColumn(
        "recovery_seconds", seconds_between("failed_at", "recovered_at")
    ).drop("recovered_at")
