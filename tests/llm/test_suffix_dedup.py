import hashlib
import random
import re

import pytest

from leadlake.llm import queries, suffix_dedup
from leadlake.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    age,
    assert_passed_through,
    documents,
    sort_rows,
    read_corpus,
)
from tests.support import collect_sorted_rows


def reference_suffix_dedup(docs, window):
    """Yield (doc_id, original bytes, removed spans, retained bytes) for each document."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_seen = {}
    for doc_id, data in sorted(encoded_docs, key=lambda doc: age(doc[0])):
        for start in range(len(data) - window + 1):
            first_seen.setdefault(data[start : start + window], age(doc_id))
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if first_seen[data[start : start + window]] < age(doc_id):
                duplicate_mask[start : start + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, data, spans, bytes(
            byte for byte, is_dup in zip(data, duplicate_mask) if not is_dup
        )


def test_query_matches_brute_force(spark, corpus):
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, data, spans, retained_bytes in reference_suffix_dedup(
            read_corpus(corpus), 50
        )
    ]
    result = queries.suffix_dedup(spark, corpus)
    assert result.schema.simpleString() == (
        "struct<doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string>"
    )
    assert collect_sorted_rows(result) == sort_rows(expected)


@pytest.mark.parametrize(("window", "alphabet"), [(5, "abcdé"), (17, "aaab")])
def test_dense_overlapping_duplicates_match_brute_force(spark, window, alphabet):
    rng = random.Random(window)
    docs = [
        (rng.randrange(50), "".join(rng.choices(alphabet, k=rng.randrange(150))))
        for _ in range(60)
    ]
    result = remove_duplicate_substrings(
        documents(spark, docs), window, seed_bytes=3, waves=1
    ).toArrow()
    assert_passed_through(result)
    actual = [
        (
            row["doc_id"],
            row["text"].encode(),
            [tuple(span.values()) for span in row["spans"]],
            row["kept_bytes"],
        )
        for row in result.to_pylist()
    ]
    assert sorted(actual) == sorted(reference_suffix_dedup(docs, window))


def collect_dedup_results(result):
    return sorted(
        (
            row["doc_id"],
            row["text"].encode(),
            [tuple(span.values()) for span in row["spans"]],
            row["kept_bytes"],
        )
        for row in result.toArrow().to_pylist()
    )


def test_only_high_frequency_passages_use_distributed_suffix_sort(spark, monkeypatch):
    rng = random.Random(1)
    distributed_sort_ids = set()
    original_seed_pairs = suffix_dedup._seed_pairs

    def make_random_text(length):
        return "".join(rng.choices("abcdefgh", k=length))

    def spy_seed_pairs(entries_df, lengths):
        distributed_sort_ids.update(row.earliest for row in entries_df.collect())
        return original_seed_pairs(entries_df, lengths)

    common_passage = make_random_text(80)
    rare_passages = [make_random_text(80) for _ in range(10)]
    docs = [
        (doc_id, make_random_text(30) + passage + make_random_text(30))
        for doc_id, passage in enumerate([common_passage] * 40 + rare_passages * 3)
    ]
    monkeypatch.setattr(suffix_dedup, "_seed_pairs", spy_seed_pairs)
    assert collect_dedup_results(
        remove_duplicate_substrings(documents(spark, docs))
    ) == sorted(reference_suffix_dedup(docs, 50))
    assert not distributed_sort_ids
    assert collect_dedup_results(
        remove_duplicate_substrings(documents(spark, docs), waves=1, crowd=10)
    ) == sorted(reference_suffix_dedup(docs, 50))
    assert distributed_sort_ids and max(distributed_sort_ids) < 40


def test_anchors_spanning_arrow_batches_match_brute_force(spark):
    rng = random.Random(2)
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    docs = [
        (rng.randrange(50), "".join(rng.choices("aaab", k=rng.randrange(150))))
        for _ in range(60)
    ]
    spark.conf.set(conf_key, 7)
    try:
        actual = collect_dedup_results(
            remove_duplicate_substrings(
                documents(spark, docs), 16, seed_bytes=3, waves=1, crowd=40
            )
        )
    finally:
        spark.conf.unset(conf_key)
    assert actual == sorted(reference_suffix_dedup(docs, 16))
