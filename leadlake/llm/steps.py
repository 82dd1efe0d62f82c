"""Checkpoint a job's intermediate results to shared storage so they survive executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from leadlake.runtime import get_shared_folder
from leadlake.sources.files import Files

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame by writing it to the shared folder and reading it back.

    Spark deletes a step's shuffle files as soon as its checkpoint is written, so only one step's shuffle data is on
    disk at a time. Checkpoints are deleted when the context exits; use `materialize` for results that must outlive it.
    """
    root = get_shared_folder(spark)
    step_ids = itertools.count()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with Files(spark, root).scratch(f"{root}/leadlake") as folder:

            def checkpoint(df: DataFrame) -> DataFrame:
                path = f"{folder}/{next(step_ids)}"
                df.write.parquet(path, compression="zstd")
                return spark.read.schema(df.schema).parquet(path)

            yield checkpoint
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
