"""Marketing performance reports by platform and campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions.columns import coalesce_zero, total
from leadlake.functions.text import or_unknown
from leadlake.operators.joins import salted_join
from leadlake.operators.latest import first_per_key
from leadlake.plans.dimensions import with_platform
from leadlake.plans.facts import paying_users, payment_fact, successful_payments
from leadlake.sources.lake import open_tables
from leadlake.sources.tables import Tables


def get_acquired_users(tables: Tables) -> DataFrame:
    """Return each known user who has a lead, with the `campaign_id` of their first lead."""
    leads = tables.current(
        "opportunities", "user_id", "campaign_id", "created_at"
    ).dropna(subset=["user_id"])
    first_leads = first_per_key(
        leads, ["user_id"], [F.asc_nulls_last("created_at"), "opportunity_id"]
    )
    return first_leads.join(tables.keys("users"), "user_id", "left_semi").select(
        "user_id", "campaign_id"
    )


def platform_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime value by acquisition platform: net revenue per acquired user, including non-paying users."""
    tables = open_tables(spark, data_dir)
    user_revenue = (
        successful_payments(tables)
        .groupBy("user_id")
        .agg(F.sum("net_revenue").alias("value"))
    )
    return (
        with_platform(
            get_acquired_users(tables).join(user_revenue, "user_id", "left"), tables
        )
        .groupBy("platform")
        .agg(
            F.count("*").alias("user_count"),
            F.count("value").alias("paying_users"),
            total("value").alias("net_revenue"),
            (total("value") / F.count("*")).alias("ltv"),
        )
    )


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's lead count, attributed net revenue, ROI on daily spend and cost per click."""
    tables = open_tables(spark, data_dir)
    lead_counts = (
        tables.current("opportunities", "campaign_id")
        .groupBy("campaign_id")
        .agg(F.count("*").alias("leads"))
    )
    campaign_revenue = (
        payment_fact(tables)
        .groupBy("campaign_id")
        .agg(F.sum("net_revenue").alias("earned"))
    )
    spend = F.col("daily_spend")
    return (
        tables.current("campaigns", "platform", "daily_spend", "clicks")
        .join(lead_counts, "campaign_id", "left")
        .join(campaign_revenue, "campaign_id", "left")
        .select(
            "campaign_id",
            or_unknown("platform").alias("platform"),
            spend.alias("spend"),
            "clicks",
            coalesce_zero("leads").alias("lead_count"),
            coalesce_zero("earned").alias("net_revenue"),
            F.try_divide(coalesce_zero("earned") - spend, spend).alias("roi"),
            F.try_divide(spend, "clicks").alias("cost_per_click"),
        )
    )


def emails_before_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emails sent to paying users before their first payment, by acquisition platform."""
    tables = open_tables(spark, data_dir)
    payers = paying_users(tables).select("user_id", "first_paid_at").dropna()
    activities = tables.current(
        "activities", "user_id", "activity_type", "activity_date"
    )
    email_counts = (
        salted_join(
            activities.filter(F.col("activity_type") == "EMAIL_SENT"),
            payers,
            "user_id",
            "inner",
        )
        .filter(F.col("activity_date") < F.col("first_paid_at"))
        .groupBy("user_id")
        .agg(F.count("*").alias("emails"))
    )
    users = (
        get_acquired_users(tables)
        .join(payers, "user_id", "left_semi")
        .join(email_counts, "user_id", "left")
    )
    return (
        with_platform(users, tables)
        .groupBy("platform")
        .agg(
            F.count("*").alias("paying_users"),
            total("emails").alias("email_count"),
            (total("emails") / F.count("*")).alias("avg_emails"),
            F.max(coalesce_zero("emails")).alias("max_emails"),
        )
    )
