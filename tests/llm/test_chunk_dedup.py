from itertools import groupby, pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadlake.llm import queries
from leadlake.llm.chunk_dedup import (
    MIN_SPAN_BYTES,
    GearChunker,
    drop_duplicate_passages,
    gear_hashes,
)
from tests.llm.corpora import (
    age,
    assert_passed_through,
    documents,
    sort_rows,
    prose,
    read_corpus,
)
from tests.support import collect_sorted_rows


def chunks(text):
    data = (text or "").encode()
    return [data[start:end] for start, end in pairwise(GearChunker().bounds(data))]


def reference_chunk_dedup(docs):
    first_seen = {}
    for doc_id, text in sorted(docs, key=lambda doc: age(doc[0])):
        for chunk in chunks(text):
            first_seen.setdefault(chunk, age(doc_id))
    for doc_id, text in docs:
        runs = [
            (is_dup, b"".join(run))
            for is_dup, run in groupby(
                chunks(text), lambda chunk: first_seen[chunk] < age(doc_id)
            )
        ]
        removed_lengths = [
            len(run) for is_dup, run in runs if is_dup and len(run) >= MIN_SPAN_BYTES
        ]
        retained_bytes = b"".join(
            run for is_dup, run in runs if not is_dup or len(run) < MIN_SPAN_BYTES
        )
        yield doc_id, len(retained_bytes) + sum(removed_lengths), sum(
            removed_lengths
        ), len(removed_lengths), retained_bytes.decode()


def test_gear_hashes_match_rolling_definition():
    data = np.frombuffer(prose(50, 1).encode(), np.uint8)
    expected = [0]
    for i in range(len(data)):
        expected.append(
            (2 * expected[-1] + int(gear_hashes(data[i : i + 1])[0])) % 2**16
        )
    assert gear_hashes(data).tolist() == expected[1:]


@given(st.text(), st.integers(1, 400))
def test_chunks_respect_utf8_boundaries_and_size_limit(text, repeats):
    text_chunks = chunks(text * repeats)
    assert "".join(chunk.decode() for chunk in text_chunks) == text * repeats
    assert all(0 < len(chunk) <= GearChunker().max_bytes + 3 for chunk in text_chunks)


def test_insertion_changes_only_adjacent_chunks():
    text = prose(2000, 1)
    assert (
        len(set(chunks(text)) - set(chunks(f"{text[:5000]}inserted{text[5000:]}"))) <= 3
    )


def test_query_matches_brute_force(spark, corpus):
    result = collect_sorted_rows(
        queries.chunk_dedup(spark, corpus),
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "text",
    )
    assert result == sort_rows(reference_chunk_dedup(read_corpus(corpus)))


def test_keeps_only_first_occurrence_of_passage_regardless_of_offset(spark):
    passage = prose(55, 0)
    passage_docs = [
        (doc_id, f"{prose(20 + doc_id, doc_id)} {passage} {prose(30, 100 + doc_id)}")
        for doc_id in range(1, 30)
    ]
    other_docs = [(50, prose(300, 50)), (51, prose(300, 50)), (52, None), (53, "")]
    docs_df = documents(spark, passage_docs + other_docs).withColumns(
        {"n_chars": F.length("text"), "spans": F.lit("mine")}
    )
    result = drop_duplicate_passages(docs_df, "n_chars").toArrow()
    assert_passed_through(result)
    assert result.column_names == docs_df.columns
    text_by_id = dict(collect_sorted_rows(result, "doc_id", "text"))
    assert [
        doc_id for doc_id, _ in passage_docs if passage[120:-120] in text_by_id[doc_id]
    ] == [1]
    assert all(
        text_by_id[doc_id].startswith(prose(20 + doc_id, doc_id)[:-5])
        for doc_id, _ in passage_docs
    )
    assert {doc_id: text for doc_id, text in text_by_id.items() if doc_id >= 50} == {
        50: prose(300, 50),
        52: None,
        53: "",
    }
    assert all(
        text is None or len(text) == length
        for text, length in collect_sorted_rows(result, "text", "n_chars")
    )
