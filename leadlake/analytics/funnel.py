"""Lead funnel reports: stage transitions, velocity, conversion and drop-off."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.entities import STAGES
from leadlake.functions.text import or_unknown, stage_name, stage_rank
from leadlake.functions.times import as_date, month_of, seconds_between
from leadlake.operators.joins import salted_join
from leadlake.operators.latest import latest_per_key
from leadlake.operators.sequence import Neighbor, with_window_measures
from leadlake.plans.dimensions import with_platform
from leadlake.plans.facts import paying_users
from leadlake.sources.lake import open_tables
from leadlake.sources.tables import Tables

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def get_status_changes(tables: Tables) -> DataFrame:
    """Return status changes with a non-null lead, status and timestamp."""
    return tables.current(
        "lead_status_history", "opportunity_id", "status", "updated_at"
    ).dropna()


def transitions(tables: Tables) -> DataFrame:
    """Return each lead's consecutive status pairs, with the elapsed time in whole `seconds`."""
    with_previous = with_window_measures(
        get_status_changes(tables),
        "opportunity_id",
        ["updated_at", "id"],
        tables.cuts("opportunity_id", "lead_status_history"),
        from_status=Neighbor("status"),
        since=Neighbor("updated_at"),
    )
    return with_previous.filter("since IS NOT NULL").select(
        "opportunity_id",
        "from_status",
        F.col("status").alias("to_status"),
        seconds_between("since", "updated_at").alias("seconds"),
    )


def leads_with_furthest_stage(tables: Tables, *columns: str) -> DataFrame:
    """Return current leads with `furthest`, the highest rank across their current stage and status history."""
    history = tables.current("lead_status_history", "opportunity_id", "status")
    max_ranks = history.groupBy("opportunity_id").agg(
        F.max(stage_rank("status")).alias("reached")
    )
    leads = tables.current("opportunities", "stage", *columns).join(
        max_ranks, "opportunity_id", "left"
    )
    return leads.select(
        "opportunity_id",
        *columns,
        F.greatest(stage_rank("stage"), "reached").alias("furthest"),
    )


def funnel_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the time from a lead's first contact to its first win at or after that contact."""
    changes = get_status_changes(open_tables(spark, data_dir))
    contacts, wins = (
        changes.filter(F.col("status") == status) for status in ("CONTACTED", "WON")
    )
    first_contacts = contacts.groupBy("opportunity_id").agg(
        F.min("updated_at").alias("started_at")
    )
    seconds_to_win = F.when(
        F.col("updated_at") >= F.col("started_at"),
        seconds_between("started_at", "updated_at"),
    )
    grouped_by_lead = salted_join(
        wins, first_contacts, "opportunity_id", "right"
    ).groupBy("opportunity_id")
    return grouped_by_lead.agg(F.min(seconds_to_win).alias("seconds")).agg(
        F.count("*").alias("contacted_leads"),
        F.count("seconds").alias("won_leads"),
        F.avg("seconds").alias("avg_seconds"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean duration and share of each transition, including same-status and backward ones."""
    transition_stats = (
        transitions(open_tables(spark, data_dir))
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("opportunity_id").alias("lead_count"),
            F.avg("seconds").alias("avg_seconds"),
        )
    )
    outgoing_total = F.sum("transition_count").over(Window.partitionBy("from_status"))
    return transition_stats.withColumn(
        "share", F.col("transition_count") / outgoing_total
    )


def approx_funnel_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time that leads spend in each status, using a mergeable quantile sketch."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    estimates = F.percentile_approx(
        "seconds", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        transitions(open_tables(spark, data_dir))
        .groupBy("from_status")
        .agg(
            F.count("*").alias("transition_count"),
            *[
                estimates[index].cast("double").alias(name)
                for index, name in enumerate(quantiles)
            ],
        )
    )


def funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who had a lead but never paid, by the furthest stage that any of their leads reached."""
    tables = open_tables(spark, data_dir)
    unconverted_users = (
        leads_with_furthest_stage(tables, "user_id")
        .groupBy("user_id")
        .agg(F.max("furthest").alias("furthest"))
        .join(tables.keys("users"), "user_id", "left_semi")
        .join(paying_users(tables), "user_id", "left_anti")
    )
    stage_counts = [
        F.struct(
            or_unknown(stage_name(F.lit(rank).cast("int"))).alias("furthest_stage"),
            F.count_if(F.col("furthest").eqNullSafe(rank)).alias("user_count"),
        )
        for rank in (None, *range(1, len(STAGES) + 1))
    ]
    return (
        unconverted_users.agg(
            F.array(*stage_counts).alias("stages"), F.count("*").alias("users")
        )
        .select(F.inline("stages"), "users")
        .filter("user_count > 0")
        .select(
            "furthest_stage",
            "user_count",
            (F.col("user_count") / F.col("users")).alias("share"),
        )
    )


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads reaching each stage, by creation month and platform. Skipped stages count as reached."""
    tables = open_tables(spark, data_dir)
    leads = with_platform(
        leads_with_furthest_stage(tables, "campaign_id", "created_at"), tables
    )
    stage_counts = [
        F.count_if(F.col("furthest") >= rank).alias(stage.lower())
        for rank, stage in enumerate(STAGES[1:], 2)
    ]
    return (
        leads.groupBy(month_of("created_at").alias("lead_month"), "platform")
        .agg(F.count("*").alias("lead_count"), *stage_counts)
        .withColumn("win_rate", F.col("won") / F.col("lead_count"))
    )


def funnel_daily_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads in each stage at the end of every day from the first status change to the last.

    A running sum of daily deltas avoids cross joining leads with dates: a lead's end-of-day status adds one to its
    stage and subtracts one from its previous stage. Every window partition holds at most one row per calendar day.
    """
    changes = get_status_changes(open_tables(spark, data_dir)).filter(
        F.col("status").isin(*STAGES)
    )
    dated_changes = changes.withColumn("day", as_date("updated_at"))
    end_of_day = latest_per_key(
        dated_changes, ["opportunity_id", "day"], ["updated_at", "id"]
    )
    with_previous = end_of_day.withColumn(
        "left",
        F.lag("status").over(Window.partitionBy("opportunity_id").orderBy("day")),
    )
    stage_deltas = [
        (
            F.count_if(F.col("status") == stage) - F.count_if(F.col("left") == stage)
        ).alias(stage)
        for stage in STAGES
    ]
    daily_deltas = (
        with_previous.groupBy("day")
        .agg(*stage_deltas)
        .unpivot("day", list(STAGES), "status", "moved")
    )
    status_window = Window.partitionBy("status").orderBy("day")
    running_counts = daily_deltas.withColumns(
        {
            "lead_count": F.sum("moved").over(status_window),
            "until": F.coalesce(
                F.date_sub(F.lead("day").over(status_window), 1), "day"
            ),
        }
    )
    # Generate the range from epoch days so that it does not depend on the session time zone.
    epoch_days = F.explode(F.sequence(F.unix_date("day"), F.unix_date("until")))
    return running_counts.withColumn("day_no", epoch_days).select(
        F.date_from_unix_date("day_no").alias("snapshot_date"), "status", "lead_count"
    )


def lead_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of leads with no assigned counselor, by stage."""
    leads = open_tables(spark, data_dir).current(
        "opportunities", "assigned_counselor_id", "stage"
    )
    return (
        leads.groupBy(or_unknown("stage").alias("stage"))
        .agg(
            F.count("*").alias("lead_count"),
            F.count_if(F.isnull("assigned_counselor_id")).alias("unassigned_count"),
        )
        .withColumn("leakage_rate", F.col("unassigned_count") / F.col("lead_count"))
    )
