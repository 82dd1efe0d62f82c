import pytest

from tests.llm.corpora import make_edge_case_docs, read_corpus, write_corpus


@pytest.fixture(scope="session")
def mixed_corpus(sample, tmp_path_factory) -> str:
    """Write a corpus that combines the sample documents with the edge-case documents."""
    sample_docs = [(doc_id + 100, text) for doc_id, text in read_corpus(sample)]
    return write_corpus(
        tmp_path_factory.mktemp("mixed"), make_edge_case_docs() + sample_docs
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("nothing"), [])


@pytest.fixture(params=["mixed_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
