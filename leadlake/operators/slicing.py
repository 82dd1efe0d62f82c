"""Detect skewed keys and compute the range boundaries that split their ordered rows into slices."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.functions.columns import evaluate_once
from leadlake.runtime import materialize, shuffle_tasks

SLICE_ROWS_SETTING = "spark.leadlake.sliceRows"
DEFAULT_SLICE_ROWS = 20_000
MAX_CUTS = 8192
SAMPLES_PER_SLICE = 16
# Slices are hash-partitioned, so several small slices per task balance the load better than one large one.
SLICES_PER_TASK = 4
SLICE_COLUMN = "_slice"


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the row count below which a key, or a whole table, is not worth splitting."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class SliceBoundaries:
    """The sort key values at which each skewed key starts a new slice, limited to `MAX_CUTS` across all keys.

    Boundaries only affect load balancing, never results. They can therefore be computed from a cheap
    approximation of the data, such as the table before deduplication.

    Attributes:
        table: One row per skewed `_cut_key`, with its sorted boundaries in `_cuts`.
        longest: The maximum number of boundaries for any key.
        width: The number of order columns in a boundary.
    """

    table: DataFrame
    longest: int
    width: int

    def apply(
        self,
        df: DataFrame,
        key: str,
        order_cols: Sequence[str],
        crowded_only: bool = False,
    ) -> DataFrame:
        """Add `SLICE_COLUMN`: the number of the key's boundaries at or before the row, or 0 for non-skewed keys."""
        fields = [f"_{i}" for i in range(min(self.width, len(order_cols)))]
        sort_key = F.struct(
            *[F.col(name).alias(field) for name, field in zip(order_cols, fields)]
        )
        boundary_prefixes = F.transform(
            "_cuts",
            lambda boundary: F.struct(
                *[boundary[field].alias(field) for field in fields]
            ),
        )
        boundaries_df = F.broadcast(self.table.withColumn("_cuts", boundary_prefixes))
        sliced_df = df.join(
            boundaries_df,
            F.col(key).eqNullSafe(F.col("_cut_key")),
            "inner" if crowded_only else "left",
        )
        sliced_df = sliced_df.withColumn(SLICE_COLUMN, F.lit(0))
        # Binary search, unrolled into one projection per bit to stay within whole-stage codegen.
        for bit in reversed(range(self.longest.bit_length())):
            probe_index = F.col(SLICE_COLUMN) + (1 << bit)
            reached_boundary = F.try_element_at("_cuts", probe_index) <= sort_key
            sliced_df = sliced_df.withColumn(
                SLICE_COLUMN,
                F.when(reached_boundary, probe_index).otherwise(F.col(SLICE_COLUMN)),
            )
        return sliced_df.select(
            *df.columns, evaluate_once(F.col(SLICE_COLUMN)).alias(SLICE_COLUMN)
        )


def settled(df: DataFrame, cuts: SliceBoundaries | None) -> DataFrame:
    """Materialize an expensive DataFrame if it will be sliced, since slicing reads it twice."""
    return materialize(df) if cuts else df


def find_slice_boundaries(
    df: DataFrame, row_count: int | None = None
) -> SliceBoundaries | None:
    """Compute slice boundaries from a sample of `df`, which has a key column followed by order columns.

    A key is skewed if it alone would fill an average task. Returns None if no key is skewed. The sample has
    about `SAMPLES_PER_SLICE` rows per slice, regardless of input size. Duplicate sort keys count once, since
    they cannot be split across slices. Pass an upper bound as `row_count` to skip counting the rows.
    """
    spark = df.sparkSession
    row_count = df.count() if row_count is None else row_count
    rows_per_task = row_count / shuffle_tasks(spark)
    rows_per_slice = math.ceil(
        max(
            get_rows_per_slice(spark),
            rows_per_task / SLICES_PER_TASK,
            2 * row_count // MAX_CUTS,
        )
    )
    if row_count <= rows_per_slice:
        return None
    fields = [f"_{i}" for i in range(len(df.columns) - 1)]
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    boundaries_df = (
        df.toDF("_cut_key", *fields)
        .sample(stride / rows_per_slice, seed=0)
        .withColumn(
            "_place",
            F.dense_rank().over(Window.partitionBy("_cut_key").orderBy(*fields)),
        )
        .filter(F.col("_place") % stride == 0)
        .distinct()
        .limit(MAX_CUTS)
        .groupBy("_cut_key")
        .agg(F.sort_array(F.collect_set(F.struct(*fields))).alias("_cuts"))
        .filter(F.size("_cuts") >= rows_per_task / rows_per_slice)
    )
    # Collect the small boundary table to the driver so that every use and retry sees the same boundaries.
    arrow_table = boundaries_df.toArrow()
    max_boundaries = pc.max(pc.list_value_length(arrow_table["_cuts"])).as_py()
    return (
        SliceBoundaries(
            spark.createDataFrame(arrow_table, boundaries_df.schema),
            max_boundaries,
            len(fields),
        )
        if max_boundaries
        else None
    )
