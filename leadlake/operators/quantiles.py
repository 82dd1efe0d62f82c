"""Exact order statistics from counts of distinct values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the median of each group's non-null values, averaging the middle two when the count is even.

    Values are pre-aggregated into counts before the shuffle, so a group's cost scales with its cardinality.
    """
    value_counts = (
        df.dropna(subset=[value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
    )
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_count = F.sum("_count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_count = F.sum("_count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_middle = (2 * running_count >= total_count) & (
        2 * (running_count - F.col("_count")) <= total_count
    )
    return (
        value_counts.withColumn("_middle", is_middle)
        .filter("_middle")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
