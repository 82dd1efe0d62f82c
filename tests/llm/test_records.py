import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from leadlake.llm import queries, tokens
from leadlake.llm.records import (
    CorruptRecordError,
    encode_record,
    read_index,
    read_records,
    decode_record,
    write_records,
)
from leadlake.llm.tokens import PretrainedTokenizer, get_tokenizer_path
from tests import support
from tests.llm.corpora import age, documents, sort_rows, prose, read_corpus
from tests.support import collect_sorted_rows

PIECES = st.sampled_from(
    [" ", "\n", "'s", "Σ", "İ", "́", " ", "\x1c", "<|endoftext|>"]
) | st.text(max_size=4)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def by_word():
    return queries.load_training_tokenizer()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(PIECES).map("".join), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(library, by_word, texts):
    encoded = by_word.encode(pa.array([text.encode() for text in texts]))
    assert [ids.tolist() for ids in encoded] == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(PIECES).map("".join), max_size=4))
def test_per_word_token_counts_match_full_text_counts(library, by_word, texts):
    counts = by_word.count(pa.array([text.encode() for text in texts], pa.binary()))
    assert counts.to_pylist() == [
        len(library.encode(text, add_special_tokens=False).ids) for text in texts
    ]


def test_plain_word_fast_path_matches_reference_tokenizer(library, by_word):
    assert by_word._plain_model is not None
    templates = (
        "{0}",
        "{0}{0}.",
        "Stra{0}e?!",
        "word{0}",
        "Word,{0}",
        "<|{0}ndoftext|>",
    )
    texts = [
        " ".join(template.format(chr(code_point)) for template in templates)
        for code_point in range(0x530)
    ]
    encoded = by_word.encode(pa.array([text.encode() for text in texts]))
    assert [ids.tolist() for ids in encoded] == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cased_tokenizer_skips_fast_path(library, tmp_path):
    cased_tokenizer = Tokenizer.from_str(library.to_str())
    cased_tokenizer.normalizer = normalizers.NFC()
    cased_tokenizer.save(str(tmp_path / "cased.json"))
    (ids,) = PretrainedTokenizer(str(tmp_path / "cased.json"), by_word=True).encode(
        pa.array([b"Some Words, some words."])
    )
    assert (
        ids.tolist()
        == cased_tokenizer.encode(
            "Some Words, some words.", add_special_tokens=False
        ).ids
    )


def test_full_word_cache_evicts_newer_entries_without_changing_ids(
    library, monkeypatch
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 10)
    tokenizer = queries.load_training_tokenizer()
    for start in range(0, 60, 4):
        text = " ".join(f"word{i}" for i in range(start, start + 6))
        (ids,) = tokenizer.encode(pa.array([text.encode()]))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert b"word0" in tokenizer._known and len(tokenizer._known) <= 10 + 6


def test_query_round_trip_matches_reference_tokenizer(spark, corpus, library):
    expected = []
    for doc_id, text in read_corpus(corpus):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = queries.token_records(spark, corpus).toArrow().sort_by("start")
    assert collect_sorted_rows(result, "doc_id", "n_tokens", "ids_crc32") == sort_rows(
        expected
    )
    assert result["doc_id"].to_pylist() == sorted(result["doc_id"].to_pylist(), key=age)
    assert (
        result["start"].to_pylist()
        == [0, *accumulate(result["n_tokens"].to_pylist())][:-1]
    )


def test_detects_truncated_and_corrupted_records():
    record = encode_record(b"\1\0\2\0")
    assert decode_record(record) == b"\1\0\2\0"
    for i in range(len(record)):
        for corrupted in (
            record[:i],
            record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                decode_record(corrupted)


def test_index_supports_shuffled_reads_and_ignores_orphan_files(spark, tmp_path):
    output_dir = tmp_path / "the records"
    tokenizer = PretrainedTokenizer(get_tokenizer_path("byte_bpe_50k.json"))
    docs_df = documents(spark, [(doc_id, prose(20, doc_id)) for doc_id in range(50)])
    write_records(docs_df, str(output_dir), tokenizer, end_id=50256)
    (shard,) = (output_dir / "shards").iterdir()
    (output_dir / "shards" / "0000000000-lost.records").write_bytes(
        b"half a record, made up for the test"
    )

    def collect_records(seed=None):
        return [
            tuple(row) for row in read_records(spark, str(output_dir), seed).collect()
        ]

    ordered = collect_records()
    shuffled = collect_records(seed=1)
    assert shard.read_bytes() == b"".join(
        encode_record(struct.pack(f"<{len(ids)}H", *ids)) for _, _, ids in ordered
    )
    assert sorted(shuffled) == ordered != shuffled == collect_records(seed=1)
    assert read_index(spark, str(output_dir)).count() == 50
    with pytest.raises(FileExistsError):
        write_records(docs_df, str(output_dir), tokenizer, end_id=50256)
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(Exception, match="damaged"):
        collect_records()
