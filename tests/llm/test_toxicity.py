"""Tests for toxicity scoring. The insults and surrounding text are synthetic test data."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadlake.llm import queries
from leadlake.llm.string_kernel import SubsequenceKernel
from leadlake.llm.toxicity import drop_toxic, score_toxicity
from leadlake.llm.toxicity_model import fit_model
from tests.llm.corpora import (
    assert_passed_through,
    documents,
    sort_rows,
    make_edge_case_docs,
    prose,
    read_corpus,
    write_corpus,
)
from tests.support import collect_sorted_rows

INSULTS = ["nitwit", "blockhead", "dunderpate"]


def make_labelled_docs(num_docs=200):
    docs, labels = [], []
    for i in range(num_docs):
        insult = f" {INSULTS[i % 3]} " if i % 4 == 0 else " "
        docs.append((1000 + i, prose(30, 1000 + i) + insult + prose(30, 2000 + i)))
        labels.append((1000 + i, int(i % 4 == 0)))
    return docs, labels


@pytest.fixture(scope="module")
def model():
    docs, labels = make_labelled_docs()
    return fit_model(
        [text.encode() for _, text in docs], [toxic for _, toxic in labels]
    )


def predict_labels(model, *texts):
    return [
        score >= 0.5
        for score in model.score(
            pa.array([text.encode() for text in texts])
        ).to_pylist()
    ]


def test_subsequence_kernel_matches_definition():
    def compute_unit_vector(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (num_skipped := indices[2] - indices[0] - 2) <= 2:
                weights["".join(padded[i] for i in indices)] += 0.7**num_skipped
        return {
            subseq: weight / np.linalg.norm(list(weights.values()))
            for subseq, weight in weights.items()
        }

    words = ["a", "aaaaaa", "nitwit", "nitxwit", "twin", "größe"]
    vectors = list(map(compute_unit_vector, words))
    expected = [
        [
            sum(left[subseq] * right.get(subseq, 0) for subseq in left) ** 4
            for right in vectors
        ]
        for left in vectors
    ]
    kernel = SubsequenceKernel(words)
    features = kernel(words) @ kernel.whitening()
    assert np.allclose(kernel(words), expected, atol=1e-5)
    assert np.allclose(features @ features.T, expected, atol=1e-4)


def test_detects_obfuscated_insults(model):
    variants = [
        "NITWIT!",
        "blockxhead",
        "dunderrpate",
        "n.i.t.w.i.t",
        "block-head",
        "b l o c k h e a d",
        "dund3rpate",
    ]
    assert predict_labels(
        model, *[f"{prose(12, 1)} {word} {prose(12, 2)}" for word in variants]
    ) == [True] * len(variants)


def test_detects_insult_at_end_of_long_text_without_flagging_length_alone(model):
    unpunctuated_text = prose(30_000, 5).replace(".", "")
    assert predict_labels(
        model, unpunctuated_text, f"{unpunctuated_text} nitwit", "x" * 50_000, ""
    ) == [False, True, False, False]


def test_fits_model_on_single_sentence_examples():
    sentences = [
        b"you nitwit",
        b"what a nitwit",
        b"such a nitwit he is",
        b"you friend",
        b"what a day",
    ]
    model = fit_model(sentences, [1, 1, 1, 0, 0])
    assert predict_labels(model, "a real nitwit", "a real friend") == [True, False]


@pytest.mark.parametrize(
    ("texts", "labels"),
    [
        ([b"nitwit"], [1]),
        ([b"", b"123"], [1, 0]),
        ([b"same", b"same"], [0, 1]),
        ([b"fine"], [0]),
    ],
)
def test_fits_model_on_degenerate_training_data(texts, labels):
    assert predict_labels(fit_model(texts, labels), "", "something else") == [
        False,
        False,
    ]


def test_scores_edge_case_rows_and_preserves_other_columns(spark, model):
    docs_df = documents(
        spark,
        [*make_edge_case_docs(), (None, "nitwit"), (30, "nitwit"), (30, "nitwit")],
    )
    scored = score_toxicity(docs_df, model).toArrow()
    non_toxic = drop_toxic(docs_df, model).toArrow()
    assert_passed_through(scored)
    for text, score, predicted in collect_sorted_rows(
        scored, "text", "score", "predicted"
    ):
        assert 0 <= score <= 1 and predicted == (text == "nitwit")
    assert non_toxic.column_names == docs_df.columns
    assert collect_sorted_rows(non_toxic, "doc_id", "text") == sort_rows(
        make_edge_case_docs()
    )


def test_predicts_non_toxic_when_labels_are_empty(spark, corpus):
    assert collect_sorted_rows(queries.toxicity_scores(spark, corpus), "predicted") == [
        (0,)
    ] * len(read_corpus(corpus))


def test_held_out_null_and_duplicate_labels_do_not_affect_scores(
    spark, tmp_path_factory
):
    docs, labels = make_labelled_docs()
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(b"%d" % doc_id) % 5 == 0))
        for doc_id, toxic in labels
    ]
    baseline_scores, perturbed_scores = (
        collect_sorted_rows(
            queries.toxicity_scores(
                spark,
                write_corpus(tmp_path_factory.mktemp("labels"), docs, input_labels),
            )
        )
        for input_labels in (
            labels,
            [*flipped_labels, *flipped_labels[:9], (None, 1), (1001, None)],
        )
    )
    assert baseline_scores == perturbed_scores
    assert [
        (doc_id, predicted) for doc_id, _, _, predicted in baseline_scores
    ] == labels


def test_held_out_precision_and_recall(spark, large_sample):
    """Some low-quality texts are labelled toxic but contain no insult, so recall is also measured without them."""
    labels = pq.read_table(f"{large_sample}/labels.parquet")
    scored = queries.toxicity_scores(spark, large_sample).filter("held_out").toArrow()
    scored = scored.join(labels, "doc_id", join_type="inner")
    toxic, predicted, high_quality = (
        scored[name].to_numpy() == 1 for name in ("toxic", "predicted", "quality")
    )
    assert predicted[toxic & high_quality].mean() >= 0.95
    assert predicted[toxic].mean() >= 0.9
    assert toxic[predicted].mean() >= 0.95
