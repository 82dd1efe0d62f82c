import random
from itertools import combinations
from unittest import mock

import pytest

from leadlake.llm import census, jaccard, queries
from leadlake.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    age,
    assert_passed_through,
    documents,
    replace_words,
    sort_rows,
    prose,
    read_corpus,
)
from tests.support import collect_sorted_rows


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        if words
        else set()
    )


def links(docs, shingle_size, threshold_pct):
    shingle_sets = [shingles(text, shingle_size) for _, text in docs]
    for (left, left_shingles), (right, right_shingles) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            yield left, right, overlap


def reference_jaccard_groups(docs, shingle_size, threshold_pct):
    components = [{i} for i in range(len(docs))]
    for left, right, _ in links(docs, shingle_size, threshold_pct):
        for i in (merged := components[left] | components[right]):
            components[i] = merged
    return sort_rows(
        (
            doc_id,
            len(shingles(text, shingle_size)),
            min((docs[i][0] for i in component), key=age),
        )
        for (doc_id, text), component in zip(docs, components)
    )


def make_high_overlap_docs():
    """Build distinct texts from a tiny vocabulary, so all shingles are frequent and many pairs are at the threshold."""
    rng = random.Random(1)
    texts = {
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(2, 9))) for _ in range(150)
    }
    return list(enumerate(sorted(texts)))


def test_query_matches_brute_force(spark, corpus):
    with mock.patch.object(census, "_TEXT_BYTES_PER_BUCKET", 50_000), mock.patch.object(
        census, "_BLOCK_BITS", 5
    ):
        result = queries.jaccard_groups(spark, corpus)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint>"
    )
    assert collect_sorted_rows(result) == reference_jaccard_groups(
        read_corpus(corpus), 4, 85
    )


def test_high_overlap_groups_match_brute_force(spark):
    result = find_similar_groups(
        documents(spark, make_high_overlap_docs()), SimilarityConfig(1, 0.7)
    ).toArrow()
    assert_passed_through(result)
    assert collect_sorted_rows(
        result, "doc_id", "n_shingles", "component_id"
    ) == reference_jaccard_groups(make_high_overlap_docs(), 1, 70)


def test_pairs_match_brute_force_and_ignore_exact_duplicates(spark):
    docs = make_high_overlap_docs()
    duplicates = [(None, text) for _, text in docs[:20]] + docs[:20]
    result = find_similar_pairs(
        documents(spark, docs + duplicates), SimilarityConfig(1, 0.6)
    )
    assert collect_sorted_rows(result, "doc_id", "other_id", "n_shared") == list(
        links(docs, 1, 60)
    )


def test_deduplicates_large_cluster_with_linear_comparison_count(spark):
    base_text = prose(200, 1)
    near_duplicates = [
        (7, base_text),
        *[(doc_id, replace_words(base_text, 1, doc_id)) for doc_id in range(3, 500)],
        (3, replace_words(base_text, 1, 3)),
    ]
    pair_counts, original_links = [], jaccard._links

    def spy_links(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    with mock.patch.object(jaccard, "_links", spy_links):
        result = drop_near_duplicates(
            documents(
                spark, [*near_duplicates, (600, prose(200, 2)), (601, ""), (602, None)]
            )
        ).toArrow()
    assert_passed_through(result)
    assert collect_sorted_rows(result, "doc_id") == [(3,), (600,), (601,), (602,)]
    assert sum(pair_counts) <= len(near_duplicates)


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
