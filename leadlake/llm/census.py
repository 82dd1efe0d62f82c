"""Compute corpus-wide document frequencies of hashed features and make them available to each text.

A corpus has about as many shingles or anchors as words, and most occur once, so keys are packed for the shuffle.
Each block of texts sends each distinct key once, as four bytes, to the bucket that aggregates it, and receives counts
only for keys that occur in multiple texts. A hot key present in every text adds one entry per block to its bucket.
Block size scales with the corpus so that this skew never exceeds a few times a bucket's typical load.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.columns import total
from leadlake.llm.batches import limit_arrow_batch_size, sorted_distinct
from leadlake.llm.corpus import project, seniority, text_bytes

KeyExtractor = Callable[[bytes], np.ndarray]
DocFrequencyLookup = Callable[[np.ndarray], np.ndarray]

# A block holds 2 ** `_BLOCK_BITS` texts, or more if the corpus would otherwise exceed `_MAX_BLOCKS` blocks.
_BLOCK_BITS = 10
_MAX_BLOCKS = 4_000_000
_TEXT_BYTES_PER_BUCKET = 6 << 20
_KEY_COUNTS_DDL = "block bigint, bucket bigint, keys binary, counts binary"
_KEY_COUNTS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct `text` as bytes, with `text_id`, `digest`, `n_bytes` and `earliest` (minimum `seniority`).

    `text_id` is nondeterministic, so materialize the result before using it.
    """
    texts = project(docs, seniority=seniority(), text=text_bytes())
    return (
        texts.groupBy("text")
        .agg(F.min("seniority").alias("earliest"))
        .withColumns(
            {"digest": text_digest(F.col("text")), "n_bytes": F.length("text")}
        )
        .withColumn("text_id", F.monotonically_increasing_id())
    )


def map_with_doc_frequencies(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    func: Callable[[pa.Table, DocFrequencyLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each block (`text_id`, `earliest`, `text`) of materialized `distinct_texts` output.

    `extract_keys` returns a text's uniformly distributed uint64 keys. `func` also receives a lookup from the block's
    keys to their corpus-wide document frequencies. Counts are consistent across blocks and never underestimated.
    About one in 4,000 is overestimated because two keys in a bucket collide on the four bytes that are shuffled.
    """
    limit_arrow_batch_size(texts.sparkSession)
    n_texts, n_bytes = texts.agg(F.count("*"), total("n_bytes")).first()
    n_buckets = n_bytes // _TEXT_BYTES_PER_BUCKET + 1
    block_bits = max(_BLOCK_BITS, (n_texts // _MAX_BLOCKS).bit_length())
    blocks = texts.select(
        F.shiftright("text_id", block_bits).alias("block"),
        "text_id",
        "earliest",
        "text",
    )

    def to_bucketed_keys(keys: np.ndarray) -> np.ndarray:
        """Replace each key's high 32 bits with its bucket id, keeping the low 32 bits that are shuffled."""
        return ((keys >> 32) * np.uint64(n_buckets)) >> 32 << 32 | keys & np.uint64(
            0xFFFFFFFF
        )

    def count_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["block"].to_pylist(), batch["text"].to_pylist())
        )
        for block, block_rows in groupby(rows, itemgetter(0)):
            block_keys = np.concatenate(
                [sorted_distinct(extract_keys(text)) for _, text in block_rows]
            )
            yield _bucket_key_counts(
                block, *np.unique(to_bucketed_keys(block_keys), return_counts=True)
            )

    def process_block(block: pa.Table, key_counts: pa.Table) -> pa.Table:
        key_counts = key_counts.sort_by("bucket")
        low_bits, sizes = _unpack(key_counts["keys"], np.uint32)
        shared_keys = (
            np.repeat(key_counts["bucket"].to_numpy().astype(np.uint64), sizes) << 32
            | low_bits
        )
        order = np.argsort(shared_keys, kind="stable")
        shared_keys = np.append(shared_keys[order], np.uint64(2**64 - 1))
        counts = np.append(
            _unpack(key_counts["counts"], np.uint32)[0][order], np.uint32(1)
        )

        def get_doc_frequencies(keys: np.ndarray) -> np.ndarray:
            keys = to_bucketed_keys(keys)
            indices = np.searchsorted(shared_keys, keys)
            return np.where(shared_keys[indices] == keys, counts[indices], 1)

        return func(block, get_doc_frequencies)

    key_counts = (
        blocks.select("block", "text")
        .mapInArrow(count_block_keys, _KEY_COUNTS_DDL)
        .groupBy("bucket")
        .applyInArrow(_aggregate_key_counts, _KEY_COUNTS_DDL)
    )
    return (
        blocks.groupBy("block")
        .cogroup(key_counts.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _bucket_key_counts(
    block: int, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack a block's sorted keys and their counts into one row per bucket."""
    buckets, starts = np.unique(keys >> 32, return_index=True)
    bounds = list(zip(starts, [*starts[1:], len(keys)]))
    packed = [
        [values[start:end].tobytes() for start, end in bounds]
        for values in (keys.astype(np.uint32), counts.astype(np.uint16))
    ]
    return pa.record_batch(
        [[block] * len(bounds), buckets.tolist(), *packed], schema=_KEY_COUNTS_SCHEMA
    )


def _aggregate_key_counts(questions: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, per block, the totals for its keys that occur in multiple texts."""
    keys, sizes = _unpack(questions["keys"], np.uint32)
    _, inverse = np.unique(keys, return_inverse=True)
    totals = (
        np.bincount(inverse, _unpack(questions["counts"], np.uint16)[0])
        .clip(max=2**32 - 1)
        .astype(np.uint32)[inverse]
    )
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, np.cumsum(sizes)[:-1])
    packed = [
        [part.tobytes() for part in np.split(values[shared_indices], offsets)]
        for values in (keys, totals)
    ]
    key_counts = pa.table(
        [questions["block"], questions["bucket"], *packed], schema=_KEY_COUNTS_SCHEMA
    )
    return key_counts.filter([bool(packed_keys) for packed_keys in packed[0]])


def _unpack(buffers: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary buffers into one flat array, and return it with the number of values in each buffer."""
    parts = buffers.to_pylist()
    return (
        np.frombuffer(b"".join(parts), dtype),
        np.fromiter(map(len, parts), np.int64) // np.dtype(dtype).itemsize,
    )
