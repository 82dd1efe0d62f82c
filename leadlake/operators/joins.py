"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.functions.columns import column


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per key. `how` is left, right, inner, left_semi or left_anti.

    Both sides get a salt as an extra join key. Rows with a null key never match and are salted with a hash
    of their first column, which should be their ID. All other rows get salt 0. The salt also prevents the
    join from reusing the shuffle that deduplicated `lookup_df`: adaptive query execution (AQE) only splits a
    skewed key if the join has its own shuffle on both sides. Spark broadcasts `lookup_df` instead when it is
    below the broadcast threshold.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    has_null_key = reduce(or_, [F.col(key).isNull() for key in join_keys])

    def add_salt(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn(
            "_lane",
            F.when(has_null_key, F.hash(column(input_df.columns[0]))).otherwise(0),
        )

    lookup_cols = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in lookup_df.columns if name not in join_keys]
    )
    return (
        add_salt(df)
        .join(add_salt(lookup_df), [*join_keys, "_lane"], how)
        .select(*map(column, df.columns + lookup_cols))
    )
