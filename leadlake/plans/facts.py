"""Gold facts: payments with refunds and attribution, and activities with user, lead and campaign attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.entities import SUCCESS
from leadlake.functions.columns import coalesce_zero
from leadlake.functions.text import known_activity_type, or_unknown, proper_name
from leadlake.operators.asof import as_of_join
from leadlake.operators.joins import salted_join
from leadlake.plans.derived import DerivedTable
from leadlake.plans.dimensions import with_platform
from leadlake.sources.lake import Lake, open_tables
from leadlake.sources.tables import Tables


def payments_with_revenue(tables: Tables, only: DataFrame | None = None) -> DataFrame:
    """Return current payments with refund totals and revenue, optionally filtered to the ids in `only`.

    Only successful payments count as `revenue`; `net_revenue` subtracts all their refunds, regardless of date.
    Null amounts count as 0. Refunds are aggregated before the join to avoid fan-out.
    """
    payments = tables.current(
        "payments", "user_id", "amount", "payment_status", "payment_datetime"
    )
    refunds = tables.current(
        "refunds", "payment_id", "refund_amount", "refund_datetime"
    )
    if only is not None:
        payments, refunds = (
            salted_join(df, only, "payment_id", "left_semi")
            for df in (payments, refunds)
        )
    refund_totals = refunds.groupBy("payment_id").agg(
        F.count("*").alias("refund_count"),
        F.sum("refund_amount").alias("refund_total"),
        F.min("refund_datetime").alias("first_refund_at"),
        F.max("refund_datetime").alias("last_refund_at"),
    )
    is_successful = F.col("payment_status") == SUCCESS
    return payments.join(refund_totals, "payment_id", "left").withColumns(
        {
            "refund_count": coalesce_zero("refund_count"),
            "refund_total": coalesce_zero("refund_total"),
            "revenue": F.when(is_successful, coalesce_zero("amount")).otherwise(0),
            "net_revenue": F.when(
                is_successful, coalesce_zero("amount") - coalesce_zero("refund_total")
            ).otherwise(0),
        }
    )


def successful_payments(tables: Tables) -> DataFrame:
    """Return the rows of `payments_with_revenue` whose status is exactly SUCCESS."""
    return payments_with_revenue(tables).filter(F.col("payment_status") == SUCCESS)


def paying_users(tables: Tables) -> DataFrame:
    """Return each user id with a successful payment, and the first and last non-null times of those payments."""
    payments = tables.current(
        "payments", "user_id", "payment_status", "payment_datetime"
    )
    return (
        payments.filter(
            (F.col("payment_status") == SUCCESS) & F.col("user_id").isNotNull()
        )
        .groupBy("user_id")
        .agg(
            F.min("payment_datetime").alias("first_paid_at"),
            F.max("payment_datetime").alias("last_paid_at"),
        )
    )


def payment_fact(tables: Tables, only: DataFrame | None = None) -> DataFrame:
    """Attribute each row of `payments_with_revenue` to the user's most recently created lead as of payment time."""
    payments = payments_with_revenue(tables, only).drop(
        "first_refund_at", "last_refund_at"
    )
    leads = tables.current("opportunities", "user_id", "campaign_id", "created_at")
    if only is not None:
        leads = salted_join(
            leads, payments.select("user_id").distinct(), "user_id", "left_semi"
        )
    attributed = as_of_join(
        payments,
        leads,
        key="user_id",
        event_time="payment_datetime",
        event_id="payment_id",
        state_time="created_at",
        values=["opportunity_id", "campaign_id"],
        cuts=tables.cuts("user_id", "payments", opportunities="created_at"),
    )
    return with_platform(attributed, tables)


def activity_fact(tables: Tables, only: DataFrame | None = None) -> DataFrame:
    """Enrich current activities with user, lead and campaign attributes, joined on the activity's own foreign keys."""
    activity_columns = [
        "user_id",
        "opportunity_id",
        "campaign_id",
        "activity_type",
        "activity_date",
    ]
    lookups = {
        "user_id": tables.current("users", "name", "city").select(
            "user_id", proper_name("name").alias("proper_name"), "city"
        ),
        "opportunity_id": tables.current(
            "opportunities", "stage", "assigned_counselor_id"
        ),
        "campaign_id": tables.current(
            "campaigns", "platform", "source"
        ).withColumnRenamed("source", "campaign_source"),
    }
    df = tables.current("activities", *activity_columns)
    if only is not None:
        df = df.join(only, "activity_id", "left_semi")
    for join_key, lookup in lookups.items():
        df = salted_join(df, lookup, join_key)
    return df.withColumns(
        {
            "activity_type": known_activity_type("activity_type"),
            "platform": or_unknown("platform"),
        }
    )


PAYMENT_FACT = DerivedTable(
    "fact_payments",
    "payments",
    payment_fact,
    {
        "payments": (
            "payment_id",
            "user_id",
            "amount",
            "payment_status",
            "payment_datetime",
        ),
        "refunds": ("payment_id", "refund_amount"),
        "opportunities": ("user_id", "campaign_id", "created_at"),
        "campaigns": ("campaign_id", "platform"),
    },
)
ACTIVITY_FACT = DerivedTable(
    "fact_activities",
    "activities",
    activity_fact,
    {
        "activities": (
            "activity_id",
            "user_id",
            "opportunity_id",
            "campaign_id",
            "activity_type",
            "activity_date",
        ),
        "users": ("user_id", "name", "city"),
        "opportunities": ("opportunity_id", "stage", "assigned_counselor_id"),
        "campaigns": ("campaign_id", "platform", "source"),
    },
)


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a gold table of one row per payment, with refunds, net revenue, lead, campaign and platform."""
    return PAYMENT_FACT.table(Lake.scratch(spark)).overwrite(
        payment_fact(open_tables(spark, data_dir))
    )


def fact_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a gold table of one row per activity, with user, lead and campaign attributes."""
    return ACTIVITY_FACT.table(Lake.scratch(spark)).overwrite(
        activity_fact(open_tables(spark, data_dir))
    )
