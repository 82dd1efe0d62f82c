"""Tokenization with the `tokenizers` library, with a cache to avoid re-encoding repeated words."""

import json
import os
import re
from array import array
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import Model

from leadlake.llm.batches import make_batch_udf
from leadlake.llm.corpus import with_passthrough_columns, restore, text_bytes

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
# Latin-1 and Cyrillic letters, which are unaffected by Unicode composition, then optional trailing punctuation.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿЀ-џ]*)([.,;:!?]*)")
# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at 256.
_BYTE_TO_UNICODE = {
    byte: 256 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PretrainedTokenizer:
    """A tokenizer read from a file on the driver and serialized to the executors. No special tokens are added.

    Set `by_word` for a tokenizer that discards whitespace. Its tokens never depend on neighboring words, so token ids
    can be cached per word, which is several times faster. Normalization and pre-tokenization account for two thirds of
    the cost of a cache miss, so when they would only lowercase a word and split off its punctuation, the word is passed
    directly to the underlying model. The ids are the same either way.
    """

    def __init__(self, path: str, by_word: bool = False):
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        config = json.loads(self._definition)
        vocab_size = max(
            [
                len(config["model"]["vocab"]),
                *[token["id"] + 1 for token in config["added_tokens"]],
            ]
        )
        self.id_type = np.dtype("<u2" if vocab_size <= 2**16 else "<u4")
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        cached_attrs = ("_library", "_plain_model")
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_attrs
        } | {"_known": {}}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 encoded text, without truncation."""
        if not self._by_word:
            encodings = (
                self._library.encode(_decode(text), add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return [np.array(encoding.ids, self.id_type) for encoding in encodings]
        offsets, word_indices, packed_ids = self._split(texts)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, packed_ids.take(word_indices)), b""
        )
        return [np.frombuffer(ids, self.id_type) for ids in joined.to_pylist()]

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text. With `by_word`, sum per-word counts without building the id sequences."""
        if not self._by_word:
            return pa.array(map(len, self.encode(texts)), pa.int64())
        offsets, word_indices, packed_ids = self._split(texts)
        token_counts = pc.binary_length(packed_ids).to_numpy() // self.id_type.itemsize
        prefix_sums = np.zeros(len(word_indices) + 1, np.int64)
        np.cumsum(token_counts[word_indices.to_numpy()], out=prefix_sums[1:])
        return pa.array(np.diff(prefix_sums[offsets.to_numpy()]))

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _plain_model(self) -> Model | None:
        """The underlying model, or None unless preprocessing matches `_spell_plain` for every plain-word character."""
        tokenizer = self._library
        added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        if (
            tokenizer.normalizer is None
            or tokenizer.pre_tokenizer is None
            or any(map(_PLAIN_WORD.fullmatch, added))
        ):
            return None
        char_groups = [
            match.groups()
            for match in map(_PLAIN_WORD.fullmatch, map(chr, range(0x500)))
            if match
        ]
        parts = ["".join(characters) for characters in zip(*char_groups)]
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str("".join(parts))
        )
        is_equivalent = [piece for piece, _ in pieces] == [
            _to_byte_level(part.lower().encode()) for part in parts
        ]
        return tokenizer.model if is_equivalent else None

    def _split(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Return each text's word offset, each word's dictionary index, and the packed ids of the distinct words."""
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        encoded = words.values.view(pa.binary()).dictionary_encode()
        # Unlike `to_pylist`, converting via NumPy avoids creating an Arrow scalar per word.
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return (
            words.offsets,
            encoded.indices,
            pa.array(self._spell(distinct_words), pa.binary()),
        )

    def _spell(self, words: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each distinct word, using the cache where possible."""
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the newest entries: frequent words are cached early, so later ones are less likely to be reused.
            for _ in range(len(self._known) - _REMEMBERED_WORDS // 2):
                self._known.popitem()
        packed_ids = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        if self._plain_model is not None:
            for i in cache_misses:
                packed_ids[i] = self._spell_plain(words[i])
        for indices in batched(
            [i for i in cache_misses if packed_ids[i] is None], _WORDS_PER_CALL
        ):
            batch = [_decode(words[i]) for i in indices]
            encoding = self._library.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            buffer = np.array(encoding.ids, self.id_type).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
                * self.id_type.itemsize
            )
            for i, (start, end) in zip(indices, pairwise(offsets.tolist())):
                packed_ids[i] = self._known[words[i]] = buffer[start:end]
        return packed_ids

    def _spell_plain(self, word: bytes) -> bytes | None:
        """Return the packed ids of a plain word, otherwise None. Case and punctuation variants share cached pieces."""
        if not (match := _PLAIN_WORD.fullmatch(_decode(word))):
            return None
        packed_ids = b""
        for part in filter(None, match.groups()):
            piece = part.lower().encode()
            if (ids := self._known.get(piece)) is None:
                token_ids = [
                    token.id
                    for token in self._plain_model.tokenize(_to_byte_level(piece))
                ]
                ids = self._known[piece] = array(self.id_type.char, token_ids).tobytes()
            packed_ids += ids
        self._known[word] = packed_ids
        return packed_ids


def count_tokens(docs: DataFrame, tokenizer: PretrainedTokenizer) -> DataFrame:
    """Add an `n_tokens` column, which is 0 for null or empty text. Other columns pass through."""
    count_udf = make_batch_udf(docs.sparkSession, tokenizer.count, "bigint")
    return restore(
        with_passthrough_columns(docs, n_tokens=count_udf(text_bytes())),
        docs,
        "n_tokens",
    )


def _decode(text: bytes) -> str:
    return text.decode(errors="replace")


def _to_byte_level(piece: bytes) -> str:
    """Convert letters or punctuation to their byte-level vocabulary representation."""
    return (
        piece.decode()
        if piece.isascii()
        else piece.decode("latin-1").translate(_BYTE_TO_UNICODE)
    )
