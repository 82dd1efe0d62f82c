"""Approximate distinct user counts over overlapping groups, using HyperLogLog.

Sketches are built once at the finest grain. Rollups merge those sketches instead of rescanning the rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.analytics.attribution import get_touchpoints
from leadlake.functions.times import as_date, month_of
from leadlake.operators.latest import union_by_name
from leadlake.sources.lake import open_tables

# A sketch has 2 ** 14 registers, which gives a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
ACTIVE_WINDOW_DAYS = (1, 7, 30)


def _estimate_distinct_users(sketches: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact activity counts and approximate distinct users by campaign-month, campaign, month and overall."""
    monthly_sketches = (
        get_touchpoints(open_tables(spark, data_dir))
        .groupBy("campaign_id", month_of("activity_date").alias("activity_month"))
        .agg(
            F.count("*").alias("activities"),
            F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"),
        )
    )
    reach_cube = monthly_sketches.cube("campaign_id", "activity_month").agg(
        F.sum("activities").alias("activity_count"),
        _estimate_distinct_users(F.col("users")).alias("reach"),
    )
    has_campaign = F.col("campaign_id").isNotNull()
    has_month = F.col("activity_month").isNotNull()
    grain = (
        F.when(has_campaign & has_month, "CAMPAIGN_MONTH")
        .when(has_campaign, "CAMPAIGN")
        .when(has_month, "MONTH")
        .otherwise("TOTAL")
    )
    return reach_cube.select(grain.alias("grain"), "*")


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day active users for each day with an activity, call or attended session."""
    tables = open_tables(spark, data_dir)
    attendance = tables.current(
        "session_attendance", "user_id", "joined_at", "attended_flag"
    ).filter("attended_flag")
    sources = {
        "activity_date": tables.current("activities", "user_id", "activity_date"),
        "call_datetime": tables.current("calls", "user_id", "call_datetime"),
        "joined_at": attendance,
    }
    daily_sketches = (
        union_by_name(
            df.select("user_id", as_date(time_col).alias("day"))
            for time_col, df in sources.items()
        )
        .dropna()
        .groupBy("day")
        .agg(
            F.count("*").alias("contacts"),
            F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"),
        )
    )
    age = F.col("age")
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVE_WINDOW_DAYS) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("contact_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("contacts"))).alias("contact_count"),
            *[
                _estimate_distinct_users(F.when(age < days, F.col("users"))).alias(
                    f"active_{days}d"
                )
                for days in ACTIVE_WINDOW_DAYS
            ],
        )
        .filter("contact_count IS NOT NULL")
    )
