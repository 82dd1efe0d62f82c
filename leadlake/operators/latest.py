"""Helpers to union DataFrames and deduplicate by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.columns import ColumnLike, column


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[ColumnLike]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_cols`.

    Spark applies a window group limit both before and after the shuffle for this pattern. Each map task
    emits at most one row per key, so a key with millions of duplicates does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `order_cols` descending with nulls last."""
    return first_per_key(
        df, keys, [column(name).desc_nulls_last() for name in order_cols]
    )
