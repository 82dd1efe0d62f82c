"""Send records in chunks from the executors to a receiver, such as a delivery stream client."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Maximum number of records a delivery stream accepts per call.
RECORDS_PER_CHUNK = 500

# Takes a feed name and a chunk of UTF-8 JSON lines. Returns None or an error type for each line.
Receiver = Callable[[str, Sequence[bytes]], Sequence[str | None]]


def accept_all(feed: str, chunk: Sequence[bytes]) -> list[None]:
    """Accept every record. This no-op receiver is for lakes that write their feeds directly."""
    return [None] * len(chunk)


def deliver(
    df: DataFrame, feed: str, receiver: Receiver, chunk_size: int = RECORDS_PER_CHUNK
) -> DataFrame:
    """Send each `line` to the receiver and add its `chunk_id` and `error_type` (null if accepted).

    Every evaluation resends the records, so materialize the result before using it. Task retries also resend:
    delivery is at-least-once, while the materialized result contains each record exactly once.
    """

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_chunk_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            lines = [
                line + b"\n"
                for line in batch["line"].cast(pa.large_binary()).to_pylist()
            ]
            chunks = [
                lines[start : start + chunk_size]
                for start in range(0, len(lines), chunk_size)
            ]
            errors = [
                error
                for chunk in chunks
                for _, error in zip(chunk, receiver(feed, chunk), strict=True)
            ]
            chunk_ids = pa.array(next_chunk_id + np.arange(len(lines)) // chunk_size)
            next_chunk_id += len(chunks)
            yield batch.append_column("chunk_id", chunk_ids).append_column(
                "error_type", pa.array(errors, pa.string())
            )

    schema = (
        StructType(list(df.schema)).add("chunk_id", "long").add("error_type", "string")
    )
    return df.mapInArrow(send_partition, schema)
