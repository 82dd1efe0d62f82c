"""Audits of extraction runs. A run is the set of a table's rows with the same `extracted_at`; timestamps stay in UTC.

Rows are aggregated per run, or per key and run, before windowing, so window size is bounded by the number of runs.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.entities import (
    WATERMARK_COLUMN,
    DATABASE_TABLES,
    ENTITIES,
    FULL_TABLES,
    INCREMENTAL_TABLES,
)
from leadlake.functions.columns import coalesce_zero, total
from leadlake.functions.times import timestamp_ntz_lit, seconds_between
from leadlake.operators.joins import salted_join
from leadlake.operators.latest import union_by_name
from leadlake.plans.extract import LOOKBACK
from leadlake.runtime import materialize, create_small_df
from leadlake.sources.lake import open_tables
from leadlake.sources.tables import Tables

# Inclusive upper bound of each lateness band. Anything later is LONGER.
LATENESS_BANDS = {
    "ON_TIME": timedelta(0),
    "LOOKBACK": LOOKBACK,
    "DAY": timedelta(days=1),
    "WEEK": timedelta(days=7),
}


def _union_raw_tables(
    tables: Tables, names: tuple[str, ...], *columns: str
) -> DataFrame:
    return union_by_name(
        tables.raw(name).select(
            F.lit(name).alias("table_name"),
            F.col(ENTITIES[name].key).alias("key_id"),
            "extracted_at",
            *columns
        )
        for name in names
    )


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far behind the watermark row versions were when first extracted.

    An incremental extract would have missed the versions in bands beyond LOOKBACK.
    """
    raw_df = _union_raw_tables(
        open_tables(spark, data_dir), INCREMENTAL_TABLES, WATERMARK_COLUMN
    )
    earlier_runs = (
        Window.partitionBy("table_name")
        .orderBy("extracted_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermarks_df = materialize(
        raw_df.groupBy("table_name", "extracted_at")
        .agg(F.max(WATERMARK_COLUMN).alias("newest"))
        .select(
            "table_name",
            "extracted_at",
            F.max("newest").over(earlier_runs).alias("watermark"),
        )
    )
    versions_df = (
        raw_df.dropna()
        .groupBy("table_name", "key_id", WATERMARK_COLUMN)
        .agg(F.min("extracted_at").alias("extracted_at"))
    )
    lateness = F.greatest(
        F.col("watermark") - F.col(WATERMARK_COLUMN), F.lit(timedelta(0))
    )
    bands = [
        F.when(F.col("lateness") <= F.lit(upper_bound), band)
        for band, upper_bound in LATENESS_BANDS.items()
    ]
    return (
        salted_join(versions_df, watermarks_df, ["table_name", "extracted_at"], "inner")
        .withColumn("lateness", lateness)
        .groupBy("table_name", F.coalesce(*bands, F.lit("LONGER")).alias("band"))
        .agg(
            F.count("*").alias("version_count"),
            F.max("lateness").cast("bigint").alias("max_late_seconds"),
        )
    )


def source_deletes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys missing from a table's latest full load. They were deleted at the source but remain in silver."""
    raw_df = _union_raw_tables(open_tables(spark, data_dir), FULL_TABLES)
    next_load = F.lead("extracted_at").over(
        Window.partitionBy("table_name").orderBy("extracted_at")
    )
    superseded_loads_df = materialize(
        raw_df.select("table_name", "extracted_at")
        .distinct()
        .select(
            "table_name",
            F.col("extracted_at").alias("last_seen_at"),
            next_load.alias("missing_since"),
        )
        .dropna()
    )
    load_times = F.collect_set("extracted_at")
    last_seen_df = (
        raw_df.dropna()
        .groupBy("key_id", "table_name")
        .agg(
            F.array_max(load_times).alias("last_seen_at"),
            F.size(load_times).cast("bigint").alias("loads_seen"),
        )
    )
    deleted_df = salted_join(
        last_seen_df, superseded_loads_df, ["table_name", "last_seen_at"], "inner"
    )
    return deleted_df.select(
        "table_name", "key_id", "last_seen_at", "missing_since", "loads_seen"
    )


def extract_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's rows by category: null key, duplicate, or a new, changed or unchanged key."""
    tables = open_tables(spark, data_dir)

    def detect_changes(name: str) -> DataFrame:
        entity = ENTITIES[name]
        content = F.struct(
            *[
                column
                for column in entity.precedence(entity.columns)
                if column != "extracted_at"
            ]
        )
        previous_content = F.lag("content").over(
            Window.partitionBy(entity.key).orderBy("extracted_at")
        )
        return (
            tables.raw(name)
            .groupBy(entity.key, "extracted_at")
            .agg(F.count("*").alias("copies"), F.max(content).alias("content"))
            .select(
                F.lit(name).alias("table_name"),
                "extracted_at",
                "copies",
                F.col(entity.key).isNotNull().alias("keyed"),
                (F.col("content") == previous_content).alias("same"),
            )
        )

    has_key = F.col("keyed")
    is_unchanged = F.col("same")
    row_count = F.col("copies")
    return (
        union_by_name(map(detect_changes, DATABASE_TABLES))
        .groupBy("table_name", "extracted_at")
        .agg(
            F.sum(row_count).alias("row_count"),
            total(F.when(~has_key, row_count)).alias("null_key_rows"),
            total(F.when(has_key, row_count - 1)).alias("surplus_rows"),
            F.count_if(has_key & is_unchanged.isNull()).alias("new_keys"),
            F.count_if(has_key & ~is_unchanged).alias("changed_keys"),
            F.count_if(has_key & is_unchanged).alias("unchanged_keys"),
        )
    )


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Report the time since each table's last run and whether it is overdue, including empty tables.

    A source that has stopped delivering raises no error anywhere else. `silent_seconds` is the time from the last run
    to `as_of` (UTC), which defaults to the latest run of any table. A table is overdue if it has never run, or if that
    time exceeds its longest gap between runs. `staleness_seconds` is the age of its latest row version at `as_of`.
    """
    tables = open_tables(spark, data_dir)
    run_dfs = [
        tables.raw(name)
        .groupBy(F.lit(name).alias("table_name"), "extracted_at")
        .agg(F.max(entity.version).alias("newest"))
        for name, entity in ENTITIES.items()
    ]
    table_names_df = create_small_df(
        spark, [(name,) for name in ENTITIES], "table_name string"
    )
    previous_run = F.lag("extracted_at").over(
        Window.partitionBy("table_name").orderBy("extracted_at")
    )
    table_stats_df = (
        union_by_name([*run_dfs, table_names_df])
        .withColumn("pause", seconds_between(previous_run, "extracted_at"))
        .groupBy("table_name")
        .agg(
            F.count("extracted_at").alias("run_count"),
            F.max("extracted_at").alias("last_run_at"),
            F.max("newest").alias("newest_version"),
            F.max("pause").alias("longest_pause_seconds"),
        )
    )
    now = (
        timestamp_ntz_lit(as_of)
        if as_of
        else F.max("last_run_at").over(Window.partitionBy())
    )
    seconds_since_last_run = seconds_between("last_run_at", now)
    return table_stats_df.withColumns(
        {
            "staleness_seconds": seconds_between("newest_version", now),
            "silent_seconds": seconds_since_last_run,
            "is_overdue": F.coalesce(
                seconds_since_last_run > coalesce_zero("longest_pause_seconds"),
                F.lit(True),
            ),
        }
    )
