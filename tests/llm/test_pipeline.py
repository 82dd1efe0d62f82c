from collections import Counter
from contextlib import contextmanager
from unittest import mock

import pytest

import corpus_pipeline
from leadlake.llm.queries import read_documents
from leadlake.runtime import materialize, get_shared_folder
from leadlake.sources.files import Files
from tests.llm.corpora import make_edge_case_docs, prose, write_corpus
from tests.llm.test_toxicity import make_labelled_docs
from tests.support import collect_sorted_rows


@pytest.fixture
def scratch_folders(monkeypatch) -> list[str]:
    """Track the scratch directories this test creates, since other sessions may use the same shared directory."""
    created_dirs, original_scratch = [], Files.scratch

    @contextmanager
    def spy_scratch(fs: Files, parent: str):
        with original_scratch(fs, parent) as scratch_dir:
            created_dirs.append(scratch_dir)
            yield scratch_dir

    monkeypatch.setattr(Files, "scratch", spy_scratch)
    return created_dirs


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, scratch_folders):
    labelled_docs, labels = make_labelled_docs()
    corpus_dir = write_corpus(tmp_path, make_edge_case_docs() + labelled_docs, labels)
    stage_outputs = []

    def spy_materialize(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    with mock.patch.object(corpus_pipeline, "materialize", spy_materialize):
        packed_df = corpus_pipeline.run(spark, corpus_dir)

    def count_by_id(df):
        return Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))

    input_df = read_documents(spark, corpus_dir)
    non_toxic_df, exact_dedup_df, near_dedup_df, passage_dedup_df, _ = stage_outputs
    assert all(df.dtypes == input_df.dtypes for df in stage_outputs[:-1])
    assert set(count_by_id(input_df) - count_by_id(non_toxic_df)) == {
        doc_id for doc_id, toxic in labels if toxic
    }
    assert count_by_id(non_toxic_df) - count_by_id(exact_dedup_df) == {
        2: 2,
        5: 1,
        11: 1,
        13: 1,
        20: 1,
        None: 2,
    }
    assert count_by_id(exact_dedup_df) - count_by_id(near_dedup_df) == {
        3: 1,
        15: 1,
        None: 1,
    }
    assert (
        count_by_id(near_dedup_df)
        == count_by_id(passage_dedup_df)
        == count_by_id(packed_df.filter("piece = 0"))
    )
    text_rows = collect_sorted_rows(
        passage_dedup_df.dropna(subset="text"), "doc_id", "text", "n_chars"
    )
    assert [doc_id for doc_id, text, _ in text_rows if prose(70, 2) in text] == [7]
    assert all(len(text) == n_chars for _, text, n_chars in text_rows)
    assert scratch_folders and not any(
        map(Files(spark, get_shared_folder(spark)).exists, scratch_folders)
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).count() == 0
