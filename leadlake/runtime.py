"""Runtime helpers for Spark jobs: shared work folders, materialization, caching and parallel execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_STEPS = 12


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadlake-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/leadlake/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back, so they survive executor loss and have size statistics."""
    spark = rows.sparkSession
    folder = new_work_folder(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so evaluating it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def parallel_map(
    spark: SparkSession, items: Iterable[Item], step: Callable[[Item], Result]
) -> list[Result]:
    """Run one Spark step per item concurrently, so that small tables do not leave the cluster idle.

    A failure does not cancel other steps. Once all have finished, any failures are raised as an `ExceptionGroup`.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = [
            (item, pool.submit(inheritable_thread_target(spark)(step), item))
            for item in items
        ]
    failures = [
        (item, future.exception()) for item, future in futures if future.exception()
    ]
    if failures:
        names = ", ".join(str(item) for item, _ in failures)
        raise ExceptionGroup(f"Failed: {names}", [error for _, error in failures])
    return [future.result() for _, future in futures]


def run_parallel(spark: SparkSession, **steps: Callable[[], Result]) -> list[Result]:
    """Run independent callables with `parallel_map`. Their keyword names identify them in the error message."""
    return parallel_map(spark, steps, lambda name: steps[name]())
