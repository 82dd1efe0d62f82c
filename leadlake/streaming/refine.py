"""Streaming jobs that clean bronze files and load them into silver as they arrive."""

import math
from collections.abc import Callable
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.entities import REFUNDS
from leadlake.operators.joins import salted_join
from leadlake.plans.feeds import (
    ANNOUNCEMENTS_JOB,
    process_feed_files,
    refined_files,
    add_feed_routing,
)
from leadlake.plans.loads import land_if_new
from leadlake.plans.refresh import start_silver_merge_stream
from leadlake.plans.silver import read_published
from leadlake.sources import bronze_csv, json_lines
from leadlake.sources.lake import Lake, open_tables
from leadlake.streaming.bronze import collect_paths, stream_new_file_paths
from leadlake.streaming.runner import (
    REPLAY_BATCHES,
    in_arrival_files,
    replay,
    start_batches,
)


def process_announced_files(
    notifications_df: DataFrame,
    read_lines: Callable[[DataFrame], DataFrame],
    lake: Lake,
    every: str | None = None,
    job: str = ANNOUNCEMENTS_JOB,
) -> StreamingQuery:
    """Process the feed files referenced by a stream of file arrival notifications.

    `read_lines` returns all lines of a batch's files. For files in the bronze layer, use `read_announced_lines`.
    """
    checkpoint = lake.checkpoint(f"refine_{job}")
    return start_batches(
        notifications_df,
        checkpoint,
        lambda files_df, _: process_feed_files(lake, read_lines(files_df), job),
        every,
    )


def process_landed_files(
    lake: Lake, feed: str, every: str | None = None
) -> StreamingQuery:
    """Run `process_announced_files` on each new file in the feed's bronze directory, without notifications."""

    def read_lines(paths_df: DataFrame) -> DataFrame:
        return json_lines.read_files(lake.spark, collect_paths(paths_df), feed)

    return process_announced_files(
        stream_new_file_paths(lake, feed), read_lines, lake, every, job=feed
    )


def archived_lines(lines: DataFrame, announced: DataFrame) -> DataFrame:
    """Return the lines of the `announced` files.

    A feed's object keys increase over time, so filtering on their range enables data skipping in the scan.
    """
    key = F.col("object_key")
    key_ranges = (
        add_feed_routing(announced)
        .groupBy("feed")
        .agg(F.min(key), F.max(key))
        .collect()
    )
    in_key_range = reduce(
        or_,
        [key.between(min_key, max_key) for _, min_key, max_key in key_ranges],
        F.lit(False),
    )
    return salted_join(
        lines.filter(in_key_range), announced.select(key), "object_key", "left_semi"
    )


def refine_api_files(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Process every archived feed file by replaying its arrival notification, and return the result per file."""
    lake = lake or Lake.scratch(spark)
    lines = open_tables(spark, data_dir).feed_lines()
    files_df = lines.groupBy("object_key").agg(F.min("arrived_at").alias("arrived_at"))
    notifications_df = replay(
        lake, "announcements", files_df, "arrived_at", "object_key"
    )
    process_announced_files(
        notifications_df, partial(archived_lines, lines), lake
    ).awaitTermination()
    return refined_files(lake).read()


def stream_silver_refunds(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Restore the refunds to bronze and merge the files into silver in micro-batches, recomputing duplicate flags."""
    lake = lake or Lake.scratch(spark)
    raw_df = open_tables(spark, data_dir).raw(REFUNDS.name)
    land_if_new(
        lake,
        REFUNDS.name,
        raw_df,
        arrange=lambda df: in_arrival_files(df, "extracted_at", REFUNDS.key),
    )
    file_count = len(bronze_csv.list_files(spark, lake.bronze(REFUNDS.name)))
    start_silver_merge_stream(
        lake, REFUNDS.name, files_per_batch=math.ceil(file_count / REPLAY_BATCHES) or 1
    ).awaitTermination()
    return read_published(lake, REFUNDS).select(
        *REFUNDS.columns, "payment_id_discrepancy", "run_id"
    )
