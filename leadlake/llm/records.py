"""Read and write token IDs as length-delimited binary records, with a separate index for random access.

Each record has the following layout. All integers are unsigned and little-endian.

    payload length    8 bytes
    length checksum   4 bytes
    payload           token IDs, 2 bytes each if the vocabulary fits, otherwise 4
    payload checksum  4 bytes

Checksums are CRC-32 values masked with a rotation and an offset, so they stay reliable for data with embedded CRCs.
A dataset is a folder with record files under `shards/` and a Parquet table under `index/`, which is written last.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlake.llm.batches import limit_arrow_batch_size, to_list_array, share
from leadlake.llm.corpus import ROW_KEY, project, row_key_columns, text_bytes
from leadlake.llm.steps import stored_steps
from leadlake.llm.tokens import PretrainedTokenizer
from leadlake.runtime import shuffle_tasks
from leadlake.sources.files import Files

_CRC_MASK_DELTA = 0xA282EAD8
_HEADER_BYTES, _FOOTER_BYTES = 12, 4
_READ_BYTES = 4 << 20
_INDEX_DDL = "doc_id bigint, start bigint, n_tokens bigint, file string, offset bigint, n_bytes bigint, id_bytes bigint"


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def encode_record(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join([length, _checksum(length), payload, _checksum(payload)])


def decode_record(record: bytes) -> bytes:
    payload = record[_HEADER_BYTES:-_FOOTER_BYTES]
    if record[:8] != struct.pack("<Q", len(payload)) or record[
        8:_HEADER_BYTES
    ] != _checksum(record[:8]):
        raise CorruptRecordError("The length of a record is damaged")
    if record[-_FOOTER_BYTES:] != _checksum(payload):
        raise CorruptRecordError("The payload of a record is damaged")
    return payload


def write_records(
    docs: DataFrame, folder: str, tokenizer: PretrainedTokenizer, end_id: int
) -> None:
    """Write one record per row in ascending `doc_id` order, containing the full text's token IDs followed by `end_id`.

    The index stores each record's `doc_id`, `start` (global token offset), `n_tokens`, `file`, `offset`, `n_bytes` and
    `id_bytes`. Records for null and empty texts contain only `end_id`. Null IDs sort last, ties on ID are broken by
    text hash, and duplicate rows are all written. Other columns are ignored.

    The folder must be accessible to all executors and must not already contain a dataset. Each task attempt writes its
    own file and the index references only successful attempts, so executor loss cannot corrupt the output.
    """
    spark = docs.sparkSession
    filesystem = Files(spark, folder)
    if filesystem.exists(f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds records")
    filesystem.make_folder(f"{folder}/shards")
    limit_arrow_batch_size(spark)
    eos_bytes = np.array([end_id], tokenizer.id_type).tobytes()
    shards_uri = filesystem.address(f"{folder}/shards")
    write_shard = partial(
        _write_shard,
        shards=shards_uri,
        tokenizer=share(spark, tokenizer),
        ending=eos_bytes,
    )
    sorted_docs = project(
        docs,
        doc_id=F.col("doc_id").cast("bigint"),
        **row_key_columns(),
        text=text_bytes(),
    ).orderBy(*ROW_KEY)
    with stored_steps(spark) as checkpoint:
        entries = checkpoint(
            sorted_docs.select("doc_id", "text").mapInArrow(write_shard, _INDEX_DDL)
        )
        shard_sizes = entries.groupBy("file").agg(F.sum("n_tokens").alias("size"))
        shard_offsets = shard_sizes.select(
            "file",
            (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("base"),
        )
        index = entries.join(shard_offsets, "file").withColumn(
            "start", F.col("start") + F.col("base")
        )
        index.select(*entries.columns).sortWithinPartitions("start").write.parquet(
            f"{folder}/index"
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_INDEX_DDL).parquet(f"{folder}/index")


def read_records(
    spark: SparkSession,
    folder: str,
    shuffle_seed: int | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read each record's `doc_id`, `start` and `ids`, in write order or shuffled deterministically by `shuffle_seed`.

    Only the index is sorted; each task then fetches its token IDs by offset. Corrupt data raises `CorruptRecordError`.
    If `packed` is true, `ids` is a single binary value of little-endian 32-bit integers instead of an array.
    """
    sort_key = (
        F.col("start")
        if shuffle_seed is None
        else F.xxhash64(F.lit(shuffle_seed), "start")
    )
    index = (
        read_index(spark, folder)
        .repartitionByRange(shuffle_tasks(spark), sort_key)
        .sortWithinPartitions(sort_key)
    )
    fetch_records = partial(
        _fetch_records,
        shards=Files(spark, folder).address(f"{folder}/shards"),
        packed=packed,
    )
    return index.mapInArrow(
        fetch_records,
        f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}",
    )


def _checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI."""
    scheme, _, location = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], shards: str, tokenizer: Broadcast, ending: bytes
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a shard and yield shard-relative index entries. Shard names sort in partition order."""
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, root = _resolve_filesystem(shards)
    filename = f"{TaskContext.get().partitionId():010d}-{uuid.uuid4().hex}.records"
    token_offset = byte_offset = 0
    with filesystem.open_output_stream(f"{root}/{filename}") as file:
        for batch in chain([first_batch], batches):
            sequences = tokenizer.value.encode(batch["text"])
            records = [encode_record(ids.tobytes() + ending) for ids in sequences]
            file.write(b"".join(records))
            n_tokens, n_bytes = np.fromiter(
                map(len, sequences), np.int64
            ) + 1, np.fromiter(map(len, records), np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": token_offset + n_tokens.cumsum() - n_tokens,
                    "n_tokens": n_tokens,
                    "file": [filename] * len(records),
                    "offset": byte_offset + n_bytes.cumsum() - n_bytes,
                    "n_bytes": n_bytes,
                    "id_bytes": [len(ending)] * len(records),
                }
            )
            token_offset += n_tokens.sum()
            byte_offset += n_bytes.sum()


def _fetch_records(
    batches: Iterator[pa.RecordBatch], shards: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _resolve_filesystem(shards)
    for batch in batches:
        chunk_ids = batch["n_bytes"].to_numpy().cumsum() // _READ_BYTES
        for chunk_id in np.unique(chunk_ids):
            entries = batch.filter(chunk_ids == chunk_id)
            sequences = [
                ids
                for group in _group_contiguous_entries(entries.to_pylist())
                for ids in _read_contiguous_records(filesystem, root, group)
            ]
            if packed:
                ids_array = pa.array([ids.astype("<u4").tobytes() for ids in sequences])
            else:
                ids_array = to_list_array(sequences, np.int32)
            yield entries.select(["doc_id", "start"]).append_column("ids", ids_array)


def _group_contiguous_entries(entries: list[dict]) -> list[list[dict]]:
    """Group index entries that are contiguous within a file, so each group needs only one read."""
    groups, next_location = [], None
    for entry in entries:
        if (entry["file"], entry["offset"]) != next_location:
            groups.append([])
        groups[-1].append(entry)
        next_location = (entry["file"], entry["offset"] + entry["n_bytes"])
    return groups


def _read_contiguous_records(
    filesystem: fs.FileSystem, root: str, entries: list[dict]
) -> Iterator[np.ndarray]:
    path = f"{root}/{entries[0]['file']}"
    base_offset = entries[0]["offset"]
    with filesystem.open_input_file(path) as file:
        data = file.read_at(sum(entry["n_bytes"] for entry in entries), base_offset)
    for entry in entries:
        start = entry["offset"] - base_offset
        try:
            yield np.frombuffer(
                decode_record(data[start : start + entry["n_bytes"]]),
                f"<u{entry['id_bytes']}",
            )
        except CorruptRecordError as error:
            raise CorruptRecordError(
                f"{error}: {path}, offset {entry['offset']}"
            ) from None
