"""Repartitioning for partitioned writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.runtime import shuffle_tasks


def repartition_for_write(
    df: DataFrame, partition_cols: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Balance rows across write tasks, with each task writing to as few output partitions as possible.

    A small output partition gets one file. A large one is split by input partition ID, which works
    even if all of its rows are identical.
    """
    num_tasks = num_tasks or shuffle_tasks(df.sparkSession)
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.repartitionByRange(num_tasks, *partition_cols, "_origin").drop(
        "_origin"
    )
