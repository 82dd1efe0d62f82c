"""Helpers for passing text to Python workers in size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured. Python workers use many times a batch's size in memory."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


class _PickledByValue:
    """Wrapper that unpickles to its value, using cloudpickle to ship its classes to workers without this package."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to each Python worker once. Its cached state persists across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def make_batch_udf(
    spark: SparkSession, batch_func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Wrap a model method in an Arrow UDF, broadcasting the model with `share`."""
    limit_arrow_batch_size(spark)
    broadcast_func = share(spark, batch_func)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(broadcast_func.value, batches)

    # Mark the UDF as nondeterministic, or Spark would re-evaluate it in every filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow ListArray with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays], dtype=dtype)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixing function."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on short per-document arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
