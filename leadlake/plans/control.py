"""ETL control table that tracks the extraction watermark for each source table and run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.entities import WATERMARK_COLUMN, INCREMENTAL_TABLES
from leadlake.operators.latest import union_by_name
from leadlake.runtime import create_small_df
from leadlake.sources.lake import Lake, open_tables

CONTROL_TABLE = "etl_control"
RUN_SCHEMA = "table_name string, run_id string, last_watermark timestamp_ntz, run_timestamp timestamp_ntz"


class ControlTable:
    """Watermark history with one row per table and run, in UTC. The table is created on initialization if missing."""

    def __init__(self, lake: Lake):
        self._table = lake.state(CONTROL_TABLE)
        if not self._table.exists:
            self._table.overwrite(
                create_small_df(lake.spark, [], f"{RUN_SCHEMA}, is_latest boolean")
            )

    def read(self) -> DataFrame:
        return self._table.read()

    def watermarks(self) -> dict[str, datetime]:
        """Return the current watermark of each table that has one."""
        return dict(
            self.read()
            .filter("is_latest")
            .select("table_name", "last_watermark")
            .collect()
        )

    def record(self, runs: DataFrame) -> None:
        """Upsert runs and update the `is_latest` flags in a single write.

        Rows for the same table and run are merged using their maximum timestamps, so recording is idempotent.
        Runs without a watermark are dropped, and a watermark never falls below that of an earlier run.
        """
        run_window = Window.partitionBy("table_name").orderBy("run_timestamp", "run_id")
        self._table.overwrite(
            union_by_name([self.read(), runs])
            .groupBy("table_name", "run_id")
            .agg(
                F.max("last_watermark").alias("last_watermark"),
                F.max("run_timestamp").alias("run_timestamp"),
            )
            .filter("last_watermark IS NOT NULL")
            .withColumns(
                {
                    "last_watermark": F.max("last_watermark").over(run_window),
                    "is_latest": F.lead("run_id").over(run_window).isNull(),
                }
            )
        )


def extract_control_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the control table from the run metadata in the extracted rows, e.g. to recover a lost table."""
    tables = open_tables(spark, data_dir)
    control_table = ControlTable(Lake.scratch(spark))
    control_table.record(
        union_by_name(
            tables.raw(name).select(
                F.lit(name).alias("table_name"),
                "run_id",
                F.col(WATERMARK_COLUMN).alias("last_watermark"),
                F.col("extracted_at").alias("run_timestamp"),
            )
            for name in INCREMENTAL_TABLES
        )
    )
    return control_table.read()
