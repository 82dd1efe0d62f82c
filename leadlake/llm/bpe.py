"""Streaming byte-level BPE whose output matches the `tokenizers` library.

Future input can change earlier tokens only through a chain of merges of increasing rank, so a merge list has a
finite lookahead (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder emits each token once
that many bytes have followed it or its word has ended, so memory usage is independent of word length.
"""

import codecs
import json
import re
import sys
from array import array
from collections.abc import Iterable, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from leadlake.llm.batches import make_batch_udf, to_list_array
from leadlake.llm.corpus import with_passthrough_columns, restore, text_bytes

_NO_MERGE = sys.maxsize
_FEED_SIZE = 1 << 16
_REMEMBERED_WORDS = 600_000
_LONGEST_REMEMBERED = 32
# Maximum number of characters the word pattern reads past the end of a word.
_PATTERN_LOOKAHEAD = 2
# Tokenizer files store visible bytes as themselves and map the rest to consecutive code points from U+0100.
_UNICODE_TO_BYTE = dict(
    enumerate(
        [byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()], 256
    )
)


class Vocabulary:
    """The tokens and merges of a byte-level BPE model, with a sufficient `lookahead` in bytes for streaming."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: dict[str, int],
    ):
        self.lookahead = compute_lookahead_bytes(merges)
        self.specials = special_tokens
        self.word_pattern = regex.compile(_word_pattern())
        id_to_token = {token_id: token for token, token_id in ids.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self.spellings = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        self.window = 2 * self.lookahead + max(map(len, ids))
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._products = [ids[left + right] for left, right in merges]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Read a tokenizer file. One that does more than plain byte-level BPE is refused."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type"), config["normalizer"])
            != ("BPE", "ByteLevel", None)
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, unsupported_options))
            or any(
                token[option]
                for token in added
                for option in ("single_word", "lstrip", "rstrip")
            )
            or any(
                token["content"] in other["content"]
                for token in added
                for other in added
                if other is not token
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        return cls(
            {
                _token_bytes(token): token_id
                for token, token_id in model["vocab"].items()
            },
            [(_token_bytes(left), _token_bytes(right)) for left, right in merges],
            {token["content"]: token["id"] for token in added},
        )

    def merge(self, data: bytes) -> list[int]:
        """Encode a short byte string by applying the lowest-rank merge, leftmost first, until none applies."""
        get_rank = self._ranks.get
        merged_ids = self._products
        ids = list(map(self._byte_ids.__getitem__, data))
        ranks = list(map(get_rank, pairwise(ids), repeat(_NO_MERGE)))
        while ranks and (rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(rank)
            ids[i] = merged_id = merged_ids[rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((ids[i - 1], merged_id), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((merged_id, ids[i + 1]), _NO_MERGE)
        return ids

    def stable(self, data: bytes) -> tuple[list[int], bytes]:
        """Return the leading ids of a partial word that further input cannot change, and the bounded remainder."""
        ids, start = [], 0
        while len(data) - start >= self.window:
            stable_end = start + self.window - self.lookahead
            for token_id in self.merge(data[start : start + self.window]):
                if start + len(self.spellings[token_id]) > stable_end:
                    break
                ids.append(token_id)
                start += len(self.spellings[token_id])
        return ids, data[start:]

    def word(self, data: bytes) -> list[int]:
        """Encode a complete word of any length."""
        ids, remainder = self.stable(data)
        return ids + self.merge(remainder)


def compute_lookahead_bytes(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Return an upper bound on the number of trailing bytes whose tokenization further input can change.

    Tokens left of a boundary are stable however the word continues. The boundary starts at the end of the input.
    Each merge can join the tokens on either side of it once, moving it left by the length of the left token.
    `max_shift` is the furthest the boundary can have moved while a given token is immediately to its right.
    """
    max_shift = {bytes([byte]): 0 for byte in range(256)}
    for left, right in merges:
        if left not in max_shift or right not in max_shift or left + right in max_shift:
            raise ValueError(
                "Each merge must make a new token from tokens that earlier merges made"
            )
        max_shift[left] = max_shift[left + right] = max(
            max_shift[left], max_shift[right] + len(left)
        )
    return max(max_shift.values())


class _WordCache(dict):
    """Bounded cache of packed token ids for recent short words."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        ids = array("i", self._vocabulary.word(word.encode())).tobytes()
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = ids
        return ids


class StreamEncoder:
    """Incremental encoder whose output is independent of how the input is chunked. Reusable after `finish`."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._known = _WordCache(vocabulary)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, vocabulary.specials)) or '(?!)'})"
        )
        self._special_lookahead = max(map(len, vocabulary.specials), default=1) - 1
        self._unsplit = ""
        self._open_word = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes not yet emitted as tokens."""
        return len(self._unsplit) + len(self._open_word)

    def feed(self, text: str) -> array:
        """Consume a chunk of text and return the token ids that are now stable."""
        ids = array("i")
        *complete_parts, text = self._special.split(self._unsplit + text)
        for preceding_text, special_token in zip(
            complete_parts[::2], complete_parts[1::2]
        ):
            ids += self._close(self._vocabulary.word_pattern.findall(preceding_text))
            ids.append(self._vocabulary.specials[special_token])

        plain_end = max(0, len(text) - self._special_lookahead)
        words = self._vocabulary.word_pattern.findall(text[:plain_end])
        n_pending, partial_word = 0, ""
        while words and n_pending < _PATTERN_LOOKAHEAD:
            partial_word = words.pop()
            n_pending += len(partial_word)
        ids += self._close(words)

        # Retain the last two characters of a long word so the pattern resumes matching the same kind of word.
        consumed = partial_word[:-2] if len(partial_word) > 3 else ""
        stable_ids, self._open_word = self._vocabulary.stable(
            self._open_word + consumed.encode()
        )
        self._unsplit = text[plain_end - n_pending + len(consumed) :]
        ids.extend(stable_ids)
        return ids

    def finish(self) -> array:
        """Flush the buffered input and return the remaining token ids."""
        text, self._unsplit = self._unsplit, ""
        return self._close(self._vocabulary.word_pattern.findall(text))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        sequences = []
        for data in texts.to_pylist():
            text = data.decode(errors="replace")
            ids = array("i")
            for start in range(0, len(text), _FEED_SIZE):
                ids += self.feed(text[start : start + _FEED_SIZE])
            sequences.append(np.frombuffer(ids + self.finish(), np.int32))
        return to_list_array(sequences, np.int32)

    def _close(self, words: list[str]) -> array:
        """Encode complete words, prepending any buffered partial word to the first."""
        ids = array("i")
        if words and self._open_word:
            ids.extend(self._vocabulary.word(self._open_word + words.pop(0).encode()))
            self._open_word = b""
        ids.frombytes(b"".join(map(self._known.__getitem__, words)))
        return ids


class StreamDecoder:
    """Incremental decoder whose only state is up to three bytes of an incomplete UTF-8 character."""

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = np.array(vocabulary.spellings, object)
        self._open_character = b""

    def feed(self, ids: Sequence[int]) -> str:
        ids = np.asarray(ids, np.int64)
        tokens = self._spellings[ids[(ids >= 0) & (ids < len(self._spellings))]]
        return self._advance(b"".join(tokens.tolist()), final=False)

    def finish(self) -> str:
        return self._advance(b"", final=True)

    def decode_all(self, sequences: pa.Array) -> pa.Array:
        ids = sequences.values.fill_null(-1).to_numpy()
        texts = []
        for start, end in pairwise(sequences.offsets.to_pylist()):
            parts = [
                self.feed(ids[i : min(i + _FEED_SIZE, end)])
                for i in range(start, end, _FEED_SIZE)
            ]
            texts.append("".join(parts) + self.finish())
        return pa.array(texts, pa.string())

    def _advance(self, data: bytes, final: bool) -> str:
        data = self._open_character + data
        text, n_consumed = codecs.utf_8_decode(data, "replace", final)
        self._open_character = data[n_consumed:]
        return text


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token ids of each document's full text.

    No special tokens are added, but any that appear in the text map to their ids. Null and empty texts yield an empty
    array. Rows are encoded independently, regardless of id or duplicates. Other columns pass through.
    """
    encode_udf = make_batch_udf(
        docs.sparkSession, StreamEncoder(vocabulary).encode_all, "array<int>"
    )
    return restore(
        with_passthrough_columns(docs, ids=encode_udf(text_bytes())), docs, "ids"
    )


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the `ids` column, including special tokens, into a `decoded` text column.

    Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 becomes U+FFFD. Rows are
    decoded independently, and other columns pass through.
    """
    decode_udf = make_batch_udf(
        df.sparkSession, StreamDecoder(vocabulary).decode_all, "string"
    )
    return restore(
        with_passthrough_columns(df, decoded=decode_udf(F.col("ids"))), df, "decoded"
    )


def _token_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _word_pattern() -> str:
    """Build the byte-level pre-tokenization regex, which splits text into words that tokens never cross.

    The `regex` package may support a newer Unicode version than `tokenizers`. Letters and digits that `tokenizers`
    does not recognize are treated as symbols to match its behavior.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    unsupported = np.array(
        list(
            map(
                ord,
                normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(alnum),
            )
        )
    )
    runs = (
        np.split(unsupported, np.flatnonzero(np.diff(unsupported) > 1) + 1)
        if len(unsupported)
        else []
    )
    excluded = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    letter, digit = (
        rf"[\p{{{category}}}--[{excluded}]]" if excluded else rf"\p{{{category}}}"
        for category in "LN"
    )
    symbol = rf"[[^\s\p{{L}}\p{{N}}]{excluded}]"
    return rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?[a-z{letter}]+| ?{digit}+| ?{symbol}+|\s+(?!\S)|\s+"
