"""Sessionization of user activities into bursts separated by more than 24 hours of inactivity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.functions.times import as_date, add_days, to_local
from leadlake.runtime import cached
from leadlake.sources.lake import Lake, open_tables
from leadlake.sources.table import Table
from leadlake.streaming.novelty import unseen
from leadlake.streaming.runner import replay, start_batches

_EVENT_COLUMNS = ("activity_id", "user_id", "activity_date")


def bursts_table(lake: Lake) -> Table:
    """Return the gold table with one row per burst: user, local start and end time, and event count."""
    return lake.gold("activity_bursts", "user_id")


def daily_spans(events_df: DataFrame) -> DataFrame:
    """Aggregate events into one span per user and local day, since same-day events always share a burst."""
    event_time = to_local("activity_date")
    return (
        events_df.groupBy("user_id", as_date(event_time).alias("day"))
        .agg(
            F.min(event_time).alias("burst_start"),
            F.max(event_time).alias("burst_end"),
            F.count("*").alias("event_count"),
        )
        .drop("day")
    )


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each user's spans that overlap or are at most 24 hours apart.

    Daily spans and stored bursts each start at most once a day, which bounds the window size for very active users.
    """
    user_window = Window.partitionBy("user_id").orderBy("burst_start", "burst_end")
    prev_max_end = F.max("burst_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "after_quiet_day", F.col("burst_start") > add_days(prev_max_end, 1)
        )
        .withColumn("burst_no", F.count_if("after_quiet_day").over(user_window))
        .groupBy("user_id", "burst_no")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("event_count").alias("event_count"),
        )
        .drop("burst_no")
    )


def add_activity_events(lake: Lake, activities: DataFrame, label: str) -> None:
    """Merge a batch's new events into bursts. Duplicates are skipped, but a changed user or time counts as new."""
    bursts = bursts_table(lake)
    with unseen(
        activities.select(*_EVENT_COLUMNS).dropna(),
        lake.state("activity_events", "user_id"),
    ) as (new_df, _):
        if bursts.progress != label:
            with cached(daily_spans(new_df)) as spans_df:
                bursts.merge_keys(
                    spans_df,
                    "user_id",
                    lambda existing_df: merge_spans(spans_df.unionByName(existing_df)),
                    label,
                )


def track_activity_bursts(
    activities: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Keep `bursts_table` up to date from a stream of activities. A late event can merge two existing bursts."""
    checkpoint = lake.checkpoint("activity_bursts")
    return start_batches(
        activities,
        checkpoint,
        lambda df, label: add_activity_events(lake, df, label),
        every,
    )


def stream_activity_bursts(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Backfill and return the activity bursts by streaming all extracted activities."""
    lake = lake or Lake.scratch(spark)
    raw_df = (
        open_tables(spark, data_dir)
        .raw("activities")
        .select(*_EVENT_COLUMNS, "extracted_at")
    )
    track_activity_bursts(
        replay(lake, "activity_bursts", raw_df, "extracted_at", "activity_id"), lake
    ).awaitTermination()
    return bursts_table(lake).read()
