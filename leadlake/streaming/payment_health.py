"""Monitoring of payment gateway failures per local hour and payment mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadlake.entities import FAILED, SUCCESS
from leadlake.functions.text import or_unknown
from leadlake.functions.times import hour_of, to_local
from leadlake.sources.lake import Lake, open_tables
from leadlake.sources.table import Table
from leadlake.streaming.novelty import unseen
from leadlake.streaming.runner import replay, start_batches

_OUTCOME_COLUMNS = ("payment_id", "payment_datetime", "payment_status", "payment_mode")


def payment_health_table(lake: Lake) -> Table:
    """Return the gold table of outcome counts, failure counts and failure rates.

    It has only one row per hour and payment mode, so each update overwrites it in full.
    """
    return lake.gold("payment_health")


def add_payment_outcomes(lake: Lake, payments: DataFrame, label: str) -> None:
    """Count a batch's new outcomes by event-time hour. Duplicates are skipped, but a correction counts as new."""
    outcomes_df = (
        payments.withColumn("payment_mode", or_unknown("payment_mode"))
        .select(*_OUTCOME_COLUMNS)
        .dropna()
    )
    outcomes_df = outcomes_df.filter(F.col("payment_status").isin(SUCCESS, FAILED))
    table = payment_health_table(lake)
    with unseen(outcomes_df, lake.state("payment_outcomes", "payment_id")) as (
        new_df,
        _,
    ):
        if table.progress == label:
            return
        increments_df = new_df.select(
            hour_of(to_local("payment_datetime")).alias("hour_start"),
            "payment_mode",
            F.lit(1).alias("outcome_count"),
            (F.col("payment_status") == FAILED).cast("int").alias("failed_count"),
        )
        counts_df = (
            increments_df.union(
                table.read_or_empty(increments_df).select(*increments_df.columns)
            )
            .groupBy("hour_start", "payment_mode")
            .agg(
                F.sum("outcome_count").alias("outcome_count"),
                F.sum("failed_count").alias("failed_count"),
            )
        )
        table.overwrite(
            counts_df.withColumn(
                "failure_rate", F.col("failed_count") / F.col("outcome_count")
            ),
            label,
        )


def track_payment_health(
    payments: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Keep `payment_health_table` up to date from a stream of payment records."""
    checkpoint = lake.checkpoint("payment_health")
    return start_batches(
        payments,
        checkpoint,
        lambda df, label: add_payment_outcomes(lake, df, label),
        every,
    )


def stream_payment_health(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Backfill and return outcome counts and failure rates per hour and mode by streaming all extracted payments."""
    lake = lake or Lake.scratch(spark)
    raw_df = (
        open_tables(spark, data_dir)
        .raw("payments")
        .select(*_OUTCOME_COLUMNS, "extracted_at")
    )
    track_payment_health(
        replay(lake, "payment_health", raw_df, "extracted_at", "payment_id"), lake
    ).awaitTermination()
    return payment_health_table(lake).read()
