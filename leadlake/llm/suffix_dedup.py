"""Exact substring deduplication across documents, using suffix sorting by prefix doubling.

Pairs of (rank at a position, rank at an offset) are sorted and re-ranked, doubling the offset each round until the
ranks cover `min_bytes` bytes (Manber and Myers, 1993). Sorting one row per byte would shuffle a hundred times the
corpus size, so two lossless reductions run first, as in suffix sorting by prefix-free parsing (Boucher et al., 2019):

1. Texts are split into overlapping phrases, each covering the consecutive `min_bytes`-byte windows that share an
   anchor (minimizer). Equal windows have equal anchors, so a phrase whose anchor occurs in no other text is unique.
2. Identical phrases would get identical ranks, so they are deduplicated into dictionary entries and sorted once.

Only windows with the same anchor can match, so Spark shuffles and sorts the phrases by anchor once, and each task runs
prefix doubling on its own partition. Skewed anchors that are too large for one task use distributed sorts instead,
discarding suffixes as soon as they are known to be unique (Dementiev et al., 2008).

Texts, phrases and windows are compared by their bytes. Apart from pruning candidates, a 64-bit hash is only used to
distinguish phrases within a document, and SHA-256 to distinguish texts with the same id.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.batches import splitmix64
from leadlake.llm.census import (
    DocFrequencyLookup,
    distinct_texts,
    map_with_doc_frequencies,
    text_digest,
)
from leadlake.llm.corpus import (
    MAX_ID,
    passthrough_column,
    with_passthrough_columns,
    assign_ordered_ids,
    restore,
    seniority,
    text_bytes,
)
from leadlake.llm.spans import (
    covered_bytes,
    remove_spans,
    merge_spans,
    empty_spans,
    span,
)
from leadlake.llm.steps import Materializer, stored_steps
from leadlake.operators.latest import union_by_name
from leadlake.runtime import materialize, shuffle_tasks

_MAX_WINDOWS_PER_PHRASE = 256
# An anchor with this few phrases cannot cause a straggler, however small the other tasks are.
_MIN_SKEWED_PHRASES = 2000
_SAMPLES_PER_SKEWED_ANCHOR = 64
_PHRASE_DDL = "text_id bigint, earliest bigint, start int, anchor bigint, phrase binary"
_PHRASE_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "earliest": pa.int64(),
        "start": pa.int32(),
        "anchor": pa.int64(),
        "phrase": pa.binary(),
    }
)
_RANGE_DDL = "text_id bigint, start int, end int"
_RANGE_SCHEMA = pa.schema(
    {"text_id": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    seed_bytes: int = 16,
    waves: int = 4,
    crowd: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs in an earlier document.

    Returns the documents with `spans` (the maximal removed ranges, as UTF-8 byte offsets), `n_removed` and
    `kept_bytes`, which is binary because a range can end mid-character. Substrings are matched against the original
    input and never cross document boundaries. Duplicates within a document, or between rows with the same id, are
    kept; null ids sort last. Null, empty and shorter texts are unchanged. Duplicate rows get identical results, and
    other columns pass through.

    The remaining parameters only affect performance. Prefix doubling starts from at most `seed_bytes` bytes. Anchors
    are independent, so they are sorted in `waves` passes, which divides the peak disk usage of the sorts. An anchor
    with more than roughly `crowd` phrases is always treated as skewed and spread across tasks.
    """
    if min_bytes < 2 or seed_bytes < 1 or waves < 1 or crowd < 1:
        raise ValueError(
            "Need min_bytes >= 2, seed_bytes >= 1, waves >= 1 and crowd >= 1"
        )
    with stored_steps(docs.sparkSession) as store:
        texts, phrases = _texts_and_phrases(docs, min_bytes, store)
        skewed_anchors, skew_fraction = _find_skewed_anchors(
            phrases, waves, crowd, store
        )
        regular, skewed = (
            phrases.join(skewed_anchors, "anchor", how)
            for how in ("left_anti", "left_semi")
        )
        ranges = [
            store(_find_ranges_local(df, min_bytes, seed_bytes))
            for df in _split_into_passes(regular, waves)
        ]
        if skew_fraction:
            ranges.append(
                _find_ranges_distributed(
                    skewed,
                    min_bytes,
                    seed_bytes,
                    math.ceil(skew_fraction * waves),
                    store,
                )
            )
        # A text's ranges are spread across all tasks, so map-side aggregation would not reduce the shuffle.
        removed_spans = merge_spans(
            union_by_name(ranges).repartition("text_id"), ["text_id"]
        )
        originals = materialize(
            texts.join(removed_spans, "text_id", "left").select(
                F.col("earliest").alias("seniority"),
                "digest",
                F.coalesce("spans", empty_spans()).alias("spans"),
            )
        )

    result = with_passthrough_columns(
        docs, seniority=seniority(), digest=text_digest(text_bytes())
    )
    data = text_bytes(passthrough_column(docs, "text"))
    size = F.length(data)
    copy_spans = F.when(size >= min_bytes, F.array(span(F.lit(0), size))).otherwise(
        empty_spans()
    )
    result = result.join(originals, ["seniority", "digest"], "left").withColumn(
        "spans", F.coalesce("spans", copy_spans)
    )
    spans = F.col("spans")
    return restore(
        result,
        docs,
        "spans",
        n_removed=covered_bytes(spans),
        kept_bytes=remove_spans(data, spans),
    )


def _texts_and_phrases(
    docs: DataFrame, window: int, store_output: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts, without the `text` column, and the phrases whose anchor occurs in multiple texts."""
    with stored_steps(docs.sparkSession) as store:
        texts = store(distinct_texts(docs))
        map_fn = partial(_shared_phrases, window=window)
        phrases = map_with_doc_frequencies(
            texts,
            lambda text: _split_into_phrases(text, window)[0],
            map_fn,
            _PHRASE_DDL,
        )
        return store_output(texts.drop("text")), store_output(phrases)


def _find_skewed_anchors(
    phrases: DataFrame, waves: int, crowd: int, store: Materializer
) -> tuple[DataFrame, float]:
    """Return the anchors with more phrases than an average partition or `crowd`, and their fraction of all phrases.

    Sizes are estimated from a sample. This only decides where an anchor is sorted, so it cannot affect the result.
    """
    total_count = phrases.count()
    threshold = min(
        crowd,
        max(
            _MIN_SKEWED_PHRASES,
            total_count // (waves * shuffle_tasks(phrases.sparkSession)),
        ),
    )
    fraction = min(1.0, _SAMPLES_PER_SKEWED_ANCHOR / threshold)
    sampled = phrases.select("anchor").sample(fraction, seed=0)
    sizes = sampled.groupBy("anchor").agg((F.count("*") / fraction).alias("size"))
    skewed = store(sizes.filter(F.col("size") > threshold))
    skewed_count = skewed.agg(F.sum("size")).first()[0]
    return skewed.select("anchor"), (
        min(1.0, skewed_count / total_count) if skewed_count else 0.0
    )


def _split_into_passes(df: DataFrame, waves: int) -> list[DataFrame]:
    return [
        df.filter(F.pmod("anchor", F.lit(waves)) == pass_index)
        for pass_index in range(waves)
    ]


def _find_ranges_local(phrases: DataFrame, window: int, seed_bytes: int) -> DataFrame:
    """Find the ranges to remove by partitioning on anchor and running prefix doubling within each partition."""
    lengths = _prefix_lengths(window, min(seed_bytes, 8))

    def find_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_duplicate_ranges(table, lengths)
            for table in _rebatch_by_anchor(batches)
        )

    return (
        phrases.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_ranges, _RANGE_DDL)
    )


def _find_ranges_distributed(
    phrases: DataFrame, window: int, seed_bytes: int, waves: int, store: Materializer
) -> DataFrame:
    """Find the ranges to remove without shuffling all of an anchor's phrases into one partition."""
    dictionary = store(
        phrases.groupBy("anchor", "phrase")
        .agg(F.min("earliest").alias("earliest"))
        .withColumn("entry", F.xxhash64("phrase"))
    )
    candidates = store(_filter_candidate_entries(dictionary))
    lengths = _prefix_lengths(window, seed_bytes)
    duplicates = union_by_name(
        [
            _find_duplicate_windows(df, lengths, store)
            for df in _split_into_passes(candidates, waves)
        ]
    )
    return _covered_ranges(phrases, dictionary, duplicates, window)


def _filter_candidate_entries(dictionary: DataFrame) -> DataFrame:
    """Keep the entries that share an anchor with an entry from another document. The rest are known to be unique."""
    anchor_flags = dictionary.groupBy("anchor").agg(
        (F.min("earliest") < F.max("earliest")).alias("contested")
    )
    return dictionary.join(anchor_flags.filter("contested"), "anchor", "left_semi")


def _prefix_lengths(window: int, seed_bytes: int) -> list[int]:
    """Return the seed length followed by the prefix length ranked in each round. Seeds serve as their own ranks."""
    half = (window + 1) // 2
    return [
        *(_prefix_lengths(half, seed_bytes) if half > seed_bytes else [half]),
        window,
    ]


def _seed_pairs(entries: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Build the initial pairs to sort, only at positions that contribute to the rank of some window."""
    offset, *later_offsets = (longer - shorter for shorter, longer in pairwise(lengths))
    shifts = reduce(
        lambda acc, step: acc | {shift + step for shift in acc}, later_offsets, {0}
    )
    last_window = F.length("phrase") - lengths[-1]
    positions = F.array_distinct(
        F.concat(
            *[F.sequence(F.lit(shift), last_window + shift) for shift in sorted(shifts)]
        )
    )
    left, right = (
        F.substring("phrase", F.col("position") + shift + 1, lengths[0])
        for shift in (0, offset)
    )
    exploded = entries.withColumn("position", F.explode(positions))
    return exploded.select(
        "earliest", "entry", "position", left.alias("left"), right.alias("right")
    )


def _find_duplicate_windows(
    entries: DataFrame, lengths: Sequence[int], store_output: Materializer
) -> DataFrame:
    """For each (`earliest`, `entry`) key, return the `positions` of windows that also occur in an earlier document."""
    entry_window = Window.partitionBy("entry", "earliest").orderBy("position")
    with stored_steps(entries.sparkSession) as store:
        ranked = _rerank(_seed_pairs(entries, lengths), store)
        for shorter, longer in pairwise(lengths[1:]):
            right = F.max("rank").over(
                entry_window.rangeBetween(longer - shorter, longer - shorter)
            )
            pairs = ranked.select(
                "earliest",
                "entry",
                "position",
                F.col("rank").alias("left"),
                right.alias("right"),
            )
            ranked = _rerank(store(pairs.dropna(subset="right")), store)
        duplicates = ranked.filter(F.col("origin") < F.col("earliest"))
        return store_output(
            duplicates.groupBy("earliest", "entry").agg(
                F.collect_list("position").alias("positions")
            )
        )


def _rerank(pairs: DataFrame, store: Materializer) -> DataFrame:
    """Keep positions whose pair occurs in multiple documents, adding its `rank` and earliest document (`origin`)."""
    doc_bounds = pairs.groupBy("left", "right").agg(
        F.min("earliest").alias("origin"), F.max("earliest").alias("last")
    )
    ranks = assign_ordered_ids(
        doc_bounds.filter("origin < last").drop("last"), ["left", "right"], "rank"
    )
    return pairs.join(store(ranks), ["left", "right"]).drop("left", "right")


def _covered_ranges(
    phrases: DataFrame, dictionary: DataFrame, duplicates: DataFrame, window: int
) -> DataFrame:
    """Map duplicate windows to text ranges. Outside an entry's earliest document, the whole phrase is a duplicate."""
    join_keys = ["earliest", "entry"]
    entry_results = dictionary.select(*join_keys, F.lit(True).alias("original")).join(
        duplicates, join_keys, "left"
    )
    occurrences = phrases.withColumns(
        {"entry": F.xxhash64("phrase"), "end": F.col("start") + F.length("phrase")}
    )
    start = F.col("start")
    windows = F.transform(
        "positions", lambda position: span(start + position, start + position + window)
    )
    ranges = F.when(F.col("original"), windows).otherwise(
        F.array(span(start, F.col("end")))
    )
    return occurrences.join(entry_results, join_keys, "left").select(
        "text_id", F.inline(ranges)
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by anchor so that no anchor is split across tables."""
    pending = []
    for batch in filter(len, batches):
        anchors = batch["anchor"].to_numpy()
        last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_anchor_start:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_anchor_start)])
            pending = []
        pending.append(batch.slice(last_anchor_start))
    if pending:
        yield pa.Table.from_batches(pending)


def _find_duplicate_ranges(phrases: pa.Table, lengths: Sequence[int]) -> pa.RecordBatch:
    """Return the ranges to remove: duplicate windows in an entry's earliest document, the whole phrase elsewhere."""
    text_ids, earliest, starts = (
        phrases[name].to_numpy() for name in ("text_id", "earliest", "start")
    )
    encoded, anchors = (
        phrases[name].combine_chunks().dictionary_encode()
        for name in ("phrase", "anchor")
    )
    entry_ids = encoded.indices.to_numpy()
    anchor_ids = anchors.indices.to_numpy()
    first_docs = _min_per_group(entry_ids, earliest)
    row_first_doc = first_docs[entry_ids]
    is_shared = (
        np.bincount(
            anchor_ids,
            row_first_doc > _min_per_group(anchor_ids, row_first_doc)[anchor_ids],
        )
        > 0
    )
    candidates = np.flatnonzero(np.bincount(entry_ids, is_shared[anchor_ids]))
    run_entries, begins, ends = _find_duplicate_runs(
        encoded.dictionary.take(candidates), first_docs[candidates], lengths
    )

    run_counts = np.bincount(candidates[run_entries], minlength=len(first_docs))
    original_rows, run_offsets = _expand_counts(
        np.where(earliest == row_first_doc, run_counts[entry_ids], 0)
    )
    runs = (np.cumsum(run_counts) - run_counts)[entry_ids[original_rows]] + run_offsets
    duplicate_rows = np.flatnonzero(earliest > row_first_doc)
    rows = np.concatenate([original_rows, duplicate_rows])
    begins = np.concatenate([begins[runs], np.zeros_like(duplicate_rows)])
    ends = np.concatenate(
        [ends[runs], pc.binary_length(phrases["phrase"]).to_numpy()[duplicate_rows]]
    )
    return pa.record_batch(
        [text_ids[rows], starts[rows] + begins, starts[rows] + ends],
        schema=_RANGE_SCHEMA,
    )


def _find_duplicate_runs(
    entries: pa.Array, first_docs: np.ndarray, lengths: Sequence[int]
) -> tuple[np.ndarray, ...]:
    """Return the entry index, start and end of each run of windows that also occur in an earlier document's entry."""
    window = lengths[-1]
    sizes = pc.binary_length(entries).to_numpy()
    entry_ids, positions = _expand_counts(sizes - window + 1)
    offsets = (np.cumsum(sizes) - sizes)[entry_ids] + positions
    ranks = _prefix_doubling_ranks(
        b"".join([*entries.to_numpy(zero_copy_only=False), bytes(8)]), offsets, lengths
    )
    duplicates = np.flatnonzero(
        _min_per_group(ranks, first_docs[entry_ids])[ranks] < first_docs[entry_ids]
    )
    is_boundary = np.ones(len(duplicates) + 1, bool)
    is_boundary[1:-1] = np.diff(offsets[duplicates]) > 1
    first_windows = duplicates[is_boundary[:-1]]
    last_windows = duplicates[is_boundary[1:]]
    return (
        entry_ids[first_windows],
        positions[first_windows],
        positions[last_windows] + window,
    )


def _prefix_doubling_ranks(
    data: bytes, offsets: np.ndarray, lengths: Sequence[int]
) -> np.ndarray:
    """Rank the suffixes at `offsets` by their first `lengths[-1]` bytes. Seeds are read eight bytes at a time."""
    *prev_lengths, length = lengths
    if prev_lengths:
        right_offsets = offsets + length - prev_lengths[-1]
        is_required = np.zeros(len(data), bool)
        ranks = np.empty(len(data), np.int64)
        is_required[offsets] = is_required[right_offsets] = True
        required_offsets = np.flatnonzero(is_required)
        ranks[required_offsets] = _prefix_doubling_ranks(
            data, required_offsets, prev_lengths
        )
        keys = ranks[offsets] << 32 | ranks[right_offsets]
    else:
        keys = np.ndarray(len(data) - 7, ">u8", data, strides=1)[offsets] >> 8 * (
            8 - length
        )
    return np.unique(keys, return_inverse=True)[1]


def _min_per_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each group. Group ids are zero-based."""
    minimums = np.full(group_ids.max(initial=-1) + 1, MAX_ID)
    np.minimum.at(minimums, group_ids, values)
    return minimums


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index `i` repeated `counts[i]` times, and the zero-based offset of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def _shared_phrases(
    texts: pa.Table, holders: DocFrequencyLookup, window: int
) -> pa.Table:
    """Split a batch of texts into phrases and keep those whose anchor also occurs in another text."""
    contents = texts["text"].to_pylist()
    parsed = [_split_into_phrases(text, window) for text in contents]
    anchors, bounds = (np.concatenate(parts) for parts in zip(*parsed))
    shared = np.flatnonzero(holders(anchors) > 1)
    rows = np.repeat(
        np.arange(len(parsed)), [len(text_anchors) for text_anchors, _ in parsed]
    )[shared]
    # Each text has one more boundary than it has phrases.
    begins = bounds[shared + rows]
    ends = bounds[shared + rows + 1] + window - 1
    phrases = [
        contents[row][begin:end]
        for row, begin, end in zip(rows.tolist(), begins.tolist(), ends.tolist())
    ]
    text_keys = texts.select(["text_id", "earliest"]).take(rows)
    return pa.table(
        [*text_keys.columns, begins, anchors[shared].view(np.int64), phrases],
        schema=_PHRASE_SCHEMA,
    )


def _split_into_phrases(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase anchors and boundaries (each phrase's first window, followed by the total window count).

    A window's anchor is the minimum hash over its substrings of about two thirds of the window length.
    """
    if len(text) < window:
        return np.empty(0, np.uint64), np.zeros(1, np.int64)
    width = max(1, 2 * (window - 1) // 3)
    minimizers = _substring_hashes(text, width)
    covered = width
    while covered < window:
        step = min(covered - width + 1, window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    is_boundary = np.ones(len(minimizers) + 1, bool)
    np.not_equal(minimizers[1:], minimizers[:-1], out=is_boundary[1:-1])
    bounds = np.flatnonzero(is_boundary)
    for long_run in np.flatnonzero(bounds[1:] - bounds[:-1] > _MAX_WINDOWS_PER_PHRASE):
        is_boundary[
            bounds[long_run] : bounds[long_run + 1] : _MAX_WINDOWS_PER_PHRASE
        ] = True
    bounds = np.flatnonzero(is_boundary)
    return splitmix64(minimizers[bounds[:-1]]), bounds


def _substring_hashes(text: bytes, width: int) -> np.ndarray:
    """Hash the `width`-byte substring at every position by combining overlapping eight-byte reads."""
    count = len(text) - width + 1
    chunks = np.ndarray(len(text), "<u8", text + bytes(7), strides=1) << 8 * max(
        0, 8 - width
    )
    hashes = np.zeros(count, np.uint64)
    for shift in [*range(0, width - 8, 8), max(0, width - 8)]:
        hashes ^= chunks[shift : shift + count]
        hashes ^= hashes >> 32
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes
