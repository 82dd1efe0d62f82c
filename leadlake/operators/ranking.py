"""Global ranking across all rows of a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.operators.joins import salted_join
from leadlake.operators.sequence import RunningSum, with_window_measures
from leadlake.operators.slicing import find_slice_boundaries
from leadlake.runtime import materialize


def dense_rank(df: DataFrame, value_col: Column, output_col: str) -> DataFrame:
    """Add a 1-based dense rank in ascending order of `value_col`, which must not be null.

    Only distinct values are sorted. They are split into slices if there are too many for one task.
    """
    input_df = materialize(df.withColumns({"_all": F.lit(0), "_value": value_col}))
    distinct_values = input_df.select("_all", "_value").distinct()
    ranks = with_window_measures(
        distinct_values,
        "_all",
        ["_value"],
        find_slice_boundaries(distinct_values, input_df.count()),
        _rank=RunningSum(F.lit(1)),
    )
    ranked_df = salted_join(
        input_df,
        ranks.select("_value", F.col("_rank").cast("int").alias(output_col)),
        "_value",
    )
    return ranked_df.drop("_all", "_value")
