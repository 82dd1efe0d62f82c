import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadlake.llm import queries
from leadlake.llm.bpe import (
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    decode_ids,
    encode_texts,
    compute_lookahead_bytes,
)
from leadlake.llm.tokens import get_tokenizer_path
from leadlake.runtime import create_small_df
from tests.llm.corpora import assert_passed_through, documents, sort_rows, read_corpus
from tests.support import collect_sorted_rows

FRAGMENTS = [
    " ",
    "   ",
    "\n\n",
    "'",
    "'l",
    "l",
    "'re",
    "the",
    "1234",
    "....",
    " ",
    "<|endoftext|>",
    "<|endof",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(get_tokenizer_path("byte_bpe_50k.json"))


@settings(deadline=None, max_examples=500)
@given(TEXTS, st.integers(1, 20))
def test_stream_encoder_matches_reference_for_any_chunk_size(
    library, vocabulary, text, chunk_size
):
    encoder = StreamEncoder(vocabulary)
    ids = [
        token
        for i in range(0, len(text), chunk_size)
        for token in encoder.feed(text[i : i + chunk_size])
    ]
    assert [*ids, *encoder.finish()] == library.encode(
        text, add_special_tokens=False
    ).ids


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300)))
def test_token_by_token_decoding_matches_reference(library, vocabulary, ids):
    decoder = StreamDecoder(vocabulary)
    text = "".join(decoder.feed([token]) for token in ids) + decoder.finish()
    assert text == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoin", "0123456789", "-=.'", " \n", "語é"]
)
def test_encoder_buffer_stays_bounded_for_very_long_word(library, vocabulary, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=8000)) + "s end"
    encoder, ids = StreamEncoder(vocabulary), []
    for i in range(0, len(text), 97):
        ids += encoder.feed(text[i : i + 97])
        assert encoder.held < vocabulary.window + 20
    assert [*ids, *encoder.finish()] == library.encode(
        text, add_special_tokens=False
    ).ids


def test_lookahead_covers_chained_merges():
    assert (
        compute_lookahead_bytes(
            [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
        )
        == 4
    )
    assert (
        compute_lookahead_bytes(
            [(b"a", b"b"), (b"b", b"c"), (b"c", b"d"), (b"d", b"e")]
        )
        == 1
    )
    with pytest.raises(ValueError):
        compute_lookahead_bytes([(b"ab", b"c"), (b"a", b"b")])


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary.from_file(get_tokenizer_path("word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, corpus, library):
    expected = []
    for doc_id, text in read_corpus(corpus):
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = (
            ",".join(map(str, ids)),
            library.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs],
            )
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, corpus)) == sort_rows(
        expected
    )


def test_treats_nulls_as_empty_and_preserves_other_columns(spark, vocabulary):
    encoded = encode_texts(
        documents(spark, [(None, None), (1, "!")]), vocabulary
    ).toArrow()
    assert_passed_through(encoded)
    assert collect_sorted_rows(encoded, "doc_id", "ids") == [(None, []), (1, [0])]
    ids_df = create_small_df(
        spark,
        [(None, "old"), ([0, None, -3, 99_999, 0], "old")],
        "ids array<int>, decoded string",
    )
    assert collect_sorted_rows(decode_ids(ids_df, vocabulary), "decoded") == [
        ("",),
        ("!!",),
    ]
