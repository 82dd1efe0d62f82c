"""Reconcile silver with its source and backfill the changes that incremental extracts missed."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.entities import ENTITIES, INCREMENTAL_TABLES
from leadlake.functions.times import timestamp_ntz_lit, utc_now
from leadlake.operators.latest import union_by_name
from leadlake.plans.silver import (
    INGESTED_AT_COLUMN,
    prepare_valid_rows,
    read_published,
    build_silver_rows,
)
from leadlake.runtime import parallel_map, materialize
from leadlake.sources.lake import Lake

_COMPARISON_EXCLUDED_COLUMNS = ("run_id", "batch_id", INGESTED_AT_COLUMN)


def repair_silver(
    read_table: Callable[[str], DataFrame],
    lake: Lake,
    table_names: Sequence[str] = INCREMENTAL_TABLES,
) -> DataFrame:
    """Reconcile silver with a cleaned full snapshot of the source, and report each key that was MISSING or STALE.

    A cursor misses rows arriving after its lookback window, and a `created_at` cursor misses all updates. Rows that
    differ only in lineage and keys deleted from the source are left unchanged. Reported timestamps are in local time.
    """
    lineage = {
        "run_id": F.lit(str(uuid.uuid4())),
        "extracted_at": timestamp_ntz_lit(utc_now()),
    }

    def repair_table(name: str) -> DataFrame:
        entity, df = ENTITIES[name], read_table(name)
        df = df.withColumns(
            {
                column: value
                for column, value in lineage.items()
                if column not in df.columns
            }
        )
        expected = build_silver_rows(entity, prepare_valid_rows(entity, df))
        stored = read_published(lake, entity).drop(*_COMPARISON_EXCLUDED_COLUMNS)
        values = F.struct(
            *[column for column in stored.columns if column in expected.columns]
        )
        joined = expected.join(
            stored.select(entity.key, values.alias("_stored")), entity.key, "left"
        )
        mismatches = materialize(joined.filter(~values.eqNullSafe(F.col("_stored"))))
        lake.silver(name).replace_keys(
            mismatches.select(entity.key), mismatches.drop("_stored")
        )
        return mismatches.select(
            F.lit(name).alias("table_name"),
            F.col(entity.key).alias("key_id"),
            F.when(F.col("_stored").isNull(), "MISSING")
            .otherwise("STALE")
            .alias("finding"),
            F.col("_stored")[entity.version].alias("old_updated_at"),
            F.col(entity.version).alias("new_updated_at"),
        )

    return union_by_name(parallel_map(lake.spark, table_names, repair_table))
