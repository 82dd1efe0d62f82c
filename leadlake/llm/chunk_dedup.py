"""Passage deduplication using content-defined chunking.

A rolling gear hash marks a candidate boundary wherever its top bits are zero (Xia et al., "FastCDC", 2016).
Whether a candidate is accepted depends only on the preceding few bytes, so an insertion affects only nearby
boundaries. Chunks are compared by a 128-bit digest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlake.llm.batches import limit_arrow_batch_size, splitmix64, sorted_distinct
from leadlake.llm.corpus import (
    ROW_KEY,
    passthrough_column,
    with_passthrough_columns,
    project,
    restore,
    row_key_columns,
    text_bytes,
)
from leadlake.llm.spans import covered_bytes, remove_spans, merge_spans, empty_spans
from leadlake.llm.steps import stored_steps
from leadlake.runtime import materialize

MIN_SPAN_BYTES = 100

_HASH_BITS = 16
_GEAR_TABLE = (
    splitmix64(np.arange(1, 257, dtype=np.uint64)) >> 64 - _HASH_BITS
).astype(np.uint16)
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_CHUNK_DDL = "seniority bigint, variant bigint, start int, end int, digest_high bigint, digest_low bigint"


@dataclass(frozen=True)
class GearChunker:
    """Chunker averaging one candidate boundary per 2 ** `mask_bits` bytes. Default chunks are about 45 bytes."""

    mask_bits: int = 4
    min_bytes: int = 16
    max_bytes: int = 256

    def __post_init__(self):
        if not (
            0 < self.mask_bits <= _HASH_BITS and 0 < self.min_bytes <= self.max_bytes
        ):
            raise ValueError(
                f"Need 0 < mask_bits <= {_HASH_BITS} and 0 < min_bytes <= max_bytes"
            )

    def bounds(self, text: bytes) -> np.ndarray:
        """Return the chunk start offsets, rounded up to UTF-8 character boundaries, followed by the text length."""
        data = np.frombuffer(text + b" ", np.uint8)
        candidates = (
            np.flatnonzero(gear_hashes(data[:-2]) < 1 << _HASH_BITS - self.mask_bits)
            + 1
        )
        candidates = np.concatenate([[0], candidates])
        offsets = np.concatenate(
            [
                [0],
                candidates[1:][candidates[1:] - candidates[:-1] >= self.min_bytes],
                [len(text)],
            ]
        )
        oversized = np.flatnonzero(offsets[1:] - offsets[:-1] > self.max_bytes)
        offsets = np.concatenate(
            [
                offsets,
                *[
                    np.arange(offsets[i], offsets[i + 1], self.max_bytes)
                    for i in oversized
                ],
            ]
        )
        while (is_continuation_byte := data[offsets] >> 6 == 2).any():
            offsets += is_continuation_byte
        return sorted_distinct(offsets)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + _GEAR_TABLE[byte]` at every byte, vectorized by doubling the window each pass."""
    hashes = _GEAR_TABLE.take(data)
    shift = 1
    while shift < _HASH_BITS:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    return hashes


def remove_duplicate_chunks(
    docs: DataFrame,
    min_span_bytes: int = MIN_SPAN_BYTES,
    chunker: GearChunker = GearChunker(),
) -> DataFrame:
    """Remove every span of at least `min_span_bytes` bytes whose chunks all occur in documents with smaller ids.

    Adds `spans` (the removed UTF-8 byte ranges), `n_removed` and `kept_text`. Shorter spans are treated as common
    phrases and kept, as is any part of a passage that shares a chunk with new text. Duplicates within a document or
    between rows with the same id are also kept; null ids sort last. Null and empty texts yield an empty
    `kept_text`. Duplicate rows get identical results, and other columns pass through.
    """
    return restore(
        _remove_duplicate_spans(docs, min_span_bytes, chunker),
        docs,
        "spans",
        "n_removed",
        "kept_text",
    )


def drop_duplicate_passages(
    docs: DataFrame,
    length_column: str = "",
    min_span_bytes: int = MIN_SPAN_BYTES,
    chunker: GearChunker = GearChunker(),
) -> DataFrame:
    """Overwrite `text` with the result of `remove_duplicate_chunks`, dropping documents that become blank.

    If `length_column` exists, it is set to the remaining character count. Rows with nothing removed are unchanged.
    """
    length_cols = [
        name.lower() for name in docs.columns if name.lower() == length_column.lower()
    ]
    changed = F.col("n_removed") > 0
    deduped_df = _remove_duplicate_spans(docs, min_span_bytes, chunker).filter(
        ~changed | F.col("kept_text").rlike(r"\S")
    )
    updates = {"text": F.col("kept_text")} | dict.fromkeys(
        length_cols, F.length("kept_text")
    )
    result_cols = {
        name: F.when(changed, expr).otherwise(passthrough_column(docs, name))
        for name, expr in updates.items()
    }
    return restore(deduped_df, docs, **result_cols)


def _remove_duplicate_spans(
    docs: DataFrame, min_span_bytes: int, chunker: GearChunker
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    texts = project(docs, **row_key_columns(), data=text_bytes())
    with stored_steps(docs.sparkSession) as store:
        chunks = store(
            texts.mapInArrow(partial(_chunk_batches, chunker=chunker), _CHUNK_DDL)
        )
        doc_id_ranges = chunks.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("seniority").alias("origin"), F.max("seniority").alias("last")
        )
        duplicate_digests = store(doc_id_ranges.filter("origin < last").drop("last"))
        duplicate_chunks = (
            chunks.join(duplicate_digests, _DIGEST_COLUMNS)
            .filter("origin < seniority")
            .select(*ROW_KEY, "start", "end")
            .distinct()
        )
        long_spans = F.filter(
            "spans", lambda span: span["end"] - span["start"] >= min_span_bytes
        )
        spans_to_remove = materialize(
            merge_spans(duplicate_chunks, ROW_KEY)
            .withColumn("spans", long_spans)
            .filter(F.size("spans") > 0)
        )

    df = (
        with_passthrough_columns(docs, **row_key_columns())
        .join(spans_to_remove, ROW_KEY, "left")
        .withColumn("spans", F.coalesce("spans", empty_spans()))
    )
    deduped_bytes = remove_spans(
        text_bytes(passthrough_column(docs, "text")), F.col("spans")
    )
    return df.withColumns(
        {
            "n_removed": covered_bytes(F.col("spans")),
            "kept_text": deduped_bytes.cast("string"),
        }
    )


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunker: GearChunker
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets, digests = [], []
        for text in batch["data"].to_pylist():
            offsets.append(chunker.bounds(text))
            digests += [
                xxhash.xxh3_128_digest(text[start:end])
                for start, end in pairwise(offsets[-1].tolist())
            ]
        digest_halves = np.frombuffer(b"".join(digests), np.int64)
        row_keys = batch.select(ROW_KEY).take(
            np.repeat(np.arange(len(offsets)), [len(bounds) - 1 for bounds in offsets])
        )
        starts = np.concatenate([bounds[:-1] for bounds in offsets]).astype(np.int32)
        ends = np.concatenate([bounds[1:] for bounds in offsets]).astype(np.int32)
        columns = [
            *row_keys.columns,
            starts,
            ends,
            digest_halves[0::2],
            digest_halves[1::2],
        ]
        yield pa.record_batch(
            columns, names=[*ROW_KEY, "start", "end", *_DIGEST_COLUMNS]
        )
