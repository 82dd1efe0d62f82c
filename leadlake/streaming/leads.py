"""Streaming jobs that track each lead's stage and counselor history and its funnel milestones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.functions.text import stage_name, stage_rank
from leadlake.functions.times import to_local
from leadlake.plans.dimensions import LEAD_HISTORY, Scd2Table
from leadlake.runtime import cached
from leadlake.sources.lake import Lake, open_tables
from leadlake.sources.table import Table
from leadlake.streaming.runner import replay, start_batches


def track_history(
    history: Scd2Table, versions: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Keep an SCD Type 2 table up to date from a stream of entity rows. A late row restates its key's history."""
    return start_batches(
        versions,
        lake.checkpoint(history.name),
        lambda df, _: history.merge(lake, df),
        every,
    )


def lead_state_table(lake: Lake) -> Table:
    """Return the gold table of each lead's latest status, furthest status and milestones.

    `latest_id` is stored as a tie-breaker for changes that arrive later.
    """
    return lake.gold("lead_state", "opportunity_id")


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Map each valid status change to a lead state row, as if it were the lead's only change."""
    events_df = changes.select(
        "opportunity_id", "id", "status", to_local("updated_at").alias("at")
    ).dropna()
    return events_df.filter(stage_rank("status").isNotNull()).select(
        "opportunity_id",
        F.col("status").alias("latest_status"),
        F.col("at").alias("latest_at"),
        F.col("status").alias("furthest_status"),
        F.when(F.col("status") == "CONTACTED", F.col("at")).alias("first_contacted_at"),
        F.when(F.col("status") == "WON", F.col("at")).alias("first_won_at"),
        F.col("id").alias("latest_id"),
    )


def combine_states(states_df: DataFrame) -> DataFrame:
    """Aggregate to one state per lead. Every aggregate is a min or max, so duplicates and order have no effect."""
    latest = F.max(
        F.struct("latest_at", "latest_id", stage_rank("latest_status").alias("rank"))
    )
    return states_df.groupBy("opportunity_id").agg(
        stage_name(latest["rank"]).alias("latest_status"),
        latest["latest_at"].alias("latest_at"),
        stage_name(F.max(stage_rank("furthest_status"))).alias("furthest_status"),
        F.min("first_contacted_at").alias("first_contacted_at"),
        F.min("first_won_at").alias("first_won_at"),
        latest["latest_id"].alias("latest_id"),
    )


def track_lead_state(
    changes: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert each batch of status changes into `lead_state_table`. Leads never expire, so it is the only state."""

    def upsert_batch(batch_df: DataFrame, _: str) -> None:
        with cached(combine_states(changes_to_states(batch_df))) as updates_df:
            lead_state_table(lake).merge_keys(
                updates_df,
                "opportunity_id",
                lambda existing_df: combine_states(existing_df.union(updates_df)),
            )

    return start_batches(changes, lake.checkpoint("lead_state"), upsert_batch, every)


def stream_lead_history(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Backfill and return each lead's SCD Type 2 stage and counselor history by streaming all extracted versions."""
    lake = lake or Lake.scratch(spark)
    raw_df = (
        open_tables(spark, data_dir).raw("opportunities").drop("run_id", "created_at")
    )
    versions = replay(lake, "lead_history", raw_df, "extracted_at", "opportunity_id")
    track_history(LEAD_HISTORY, versions, lake).awaitTermination()
    return LEAD_HISTORY.table(lake).read()


def stream_lead_state(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Backfill and return each lead's status and milestones by streaming all extracted status changes."""
    lake = lake or Lake.scratch(spark)
    raw_df = open_tables(spark, data_dir).raw("lead_status_history").drop("run_id")
    track_lead_state(
        replay(lake, "lead_state", raw_df, "extracted_at", "id"), lake
    ).awaitTermination()
    return lead_state_table(lake).read().drop("latest_id")
