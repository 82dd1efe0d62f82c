"""Counselor performance reports and point-in-time counselor lookups for payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.entities import CALL_OUTCOMES
from leadlake.functions.columns import total
from leadlake.functions.text import or_unknown
from leadlake.functions.times import month_of, seconds_between
from leadlake.operators.asof import as_of_join
from leadlake.operators.history import START, detect_changes
from leadlake.operators.joins import salted_join
from leadlake.operators.quantiles import exact_median
from leadlake.operators.ranking import dense_rank
from leadlake.operators.slicing import find_slice_boundaries, settled
from leadlake.plans.dimensions import assignment_events
from leadlake.plans.facts import paying_users, successful_payments
from leadlake.runtime import materialize
from leadlake.sources.lake import open_tables
from leadlake.sources.tables import Tables

_PAYMENT_AS_OF_ARGS = {"event_time": "payment_datetime", "event_id": "payment_id"}


def with_counselor(payments: DataFrame, tables: Tables) -> DataFrame:
    """Add the user's counselor, the assignment start, and the counselor's team and manager as of each payment."""
    user_boundaries = tables.cuts(
        "user_id",
        "payments",
        "opportunities",
        opportunities="created_at",
        versions=["opportunities"],
    )
    events = settled(assignment_events(tables), user_boundaries)
    assignments = settled(
        detect_changes(
            events, "user_id", "effective_at", ["counselor_id"], user_boundaries
        ),
        user_boundaries,
    )
    assigned_payments = as_of_join(
        settled(payments, user_boundaries),
        assignments.withColumnRenamed(START, "assigned_since"),
        key="user_id",
        state_time="assigned_since",
        values=["counselor_id", "assigned_since"],
        cuts=user_boundaries,
        **_PAYMENT_AS_OF_ARGS,
    )
    # No stored table has the distribution of payments by counselor, so sample the joined rows as well.
    assigned_payments = materialize(assigned_payments)
    team_history = materialize(
        tables.versions("counselors", "team_name", "manager_name")
    )
    counselor_boundaries = find_slice_boundaries(
        assigned_payments.select(
            "counselor_id", "payment_datetime", "payment_id"
        ).union(team_history.select("counselor_id", "updated_at", "counselor_id"))
    )
    return as_of_join(
        assigned_payments,
        team_history,
        key="counselor_id",
        state_time="updated_at",
        values=["team_name", "manager_name"],
        cuts=counselor_boundaries,
        **_PAYMENT_AS_OF_ARGS,
    )


def counselor_at_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its counselor and team as of the payment time, including changes at that exact time."""
    tables = open_tables(spark, data_dir)
    return with_counselor(
        tables.current("payments", "user_id", "payment_datetime"), tables
    )


def point_in_time_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by the user's city and the counselor's team as of each payment, not their current values."""
    tables = open_tables(spark, data_dir)
    payments = successful_payments(tables).select(
        "payment_id", "user_id", "payment_datetime", "revenue", "net_revenue"
    )
    payments_with_city = as_of_join(
        payments,
        tables.versions("users", "city"),
        key="user_id",
        state_time="updated_at",
        values=["city"],
        cuts=tables.cuts("user_id", "payments", "users", versions=["users"]),
        **_PAYMENT_AS_OF_ARGS,
    )
    return (
        with_counselor(payments_with_city, tables)
        .groupBy(
            or_unknown("city").alias("city"), or_unknown("team_name").alias("team_name")
        )
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("user_id").alias("paying_users"),
            F.sum("revenue").alias("revenue"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )


def counselor_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank counselors by the share of called users who paid at or after that counselor's first call to them."""
    tables = open_tables(spark, data_dir)
    first_calls = (
        tables.current("calls", "user_id", "counselor_id", "call_datetime")
        .dropna()
        .groupBy("counselor_id", "user_id")
        .agg(F.min("call_datetime").alias("first_call_at"))
    )
    conversion_rates = (
        salted_join(first_calls, paying_users(tables), "user_id")
        .groupBy("counselor_id")
        .agg(
            F.count("*").alias("called_users"),
            F.count_if(F.col("last_paid_at") >= F.col("first_call_at")).alias(
                "converted_users"
            ),
        )
        .withColumn("conversion_rate", F.col("converted_users") / F.col("called_users"))
    )
    return dense_rank(conversion_rates, -F.col("conversion_rate"), "conversion_rank")


def counselor_call_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly call volume, connect rate and talk time per counselor. Talk time excludes negative durations."""
    calls = open_tables(spark, data_dir).current(
        "calls",
        "user_id",
        "counselor_id",
        "call_datetime",
        "duration_seconds",
        "call_outcome",
    )
    is_connected = F.col("call_outcome") == "CONNECTED"
    has_known_outcome = F.col("call_outcome").isin(*CALL_OUTCOMES)
    # A struct join key keeps the join null-safe when the counselor or month is null.
    calls = calls.withColumns(
        {
            "card": F.struct(
                "counselor_id", month_of("call_datetime").alias("call_month")
            ),
            "talk": F.when(
                is_connected & (F.col("duration_seconds") >= 0),
                F.col("duration_seconds"),
            ),
        }
    )
    call_stats = calls.groupBy("card").agg(
        F.count("*").alias("call_count"),
        F.count_distinct("user_id").alias("called_users"),
        F.count_if(is_connected).alias("connected_count"),
        F.try_divide(F.count_if(is_connected), F.count_if(has_known_outcome)).alias(
            "connect_rate"
        ),
        total("talk").alias("talk_seconds"),
    )
    medians = exact_median(calls, ["card"], "talk", "median_seconds")
    return call_stats.join(medians, "card", "left").select("card.*", "*").drop("card")


def lead_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of leads called and the time to first call per counselor.

    Leads with no creation time and calls made before a lead was created are excluded.
    """
    tables = open_tables(spark, data_dir)
    leads = tables.current(
        "opportunities", "assigned_counselor_id", "created_at"
    ).dropna()
    calls = salted_join(
        tables.current("calls", "opportunity_id", "call_datetime"),
        leads,
        "opportunity_id",
        "inner",
    )
    first_calls = (
        calls.filter("call_datetime >= created_at")
        .groupBy("opportunity_id")
        .agg(
            F.floor(F.min(seconds_between("created_at", "call_datetime")) / 60).alias(
                "minutes"
            )
        )
    )
    response_times = leads.join(
        first_calls, "opportunity_id", "left"
    ).withColumnRenamed("assigned_counselor_id", "counselor_id")
    counts = response_times.groupBy("counselor_id").agg(
        F.count("*").alias("lead_count"),
        F.count("minutes").alias("called_leads"),
        F.count_if(F.col("minutes") < 24 * 60).alias("called_within_a_day"),
    )
    return counts.join(
        exact_median(response_times, ["counselor_id"], "minutes", "median_minutes"),
        "counselor_id",
        "left",
    )
