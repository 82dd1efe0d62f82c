"""Split texts into sentences of lowercase words, normalizing simple obfuscation.

Digits and punctuation inside a word are removed, and spaced-out letters are joined into one word. Words and sentences
that exceed the maximum length are split, never truncated.
"""

import re
import string
import sys
from collections.abc import Iterable, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Sentence = tuple[str, ...]

_LONGEST_WORD, _LONGEST_SENTENCE = 40, 48
_STOP = b"\0"
_TERMINATORS_TO_PERIOD = bytes.maketrans(b"!?", b"..")
_NOT_LETTERS = (string.punctuation + string.digits).encode()
_SPACED_LETTERS = re.compile(rb" [a-z] [a-z] (?:[a-z] )+")


def tokenize(
    texts: Iterable[bytes],
) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, the flattened token IDs, the sentence offsets and the index of each text's first sentence.

    A sentence starts at a `_STOP` token, or when the previous sentence reaches the maximum length.
    """
    normalized = []
    for text in texts:
        text = (
            b"\n"
            + text.decode(errors="replace")
            .lower()
            .encode()
            .translate(_TERMINATORS_TO_PERIOD)
            + b" "
        )
        text = (
            text.replace(b". ", b"\n")
            .replace(b"\n", b" " + _STOP + b" ")
            .translate(None, _NOT_LETTERS)
        )
        normalized.append(
            _SPACED_LETTERS.sub(
                lambda m: b" %b " % m[0].replace(b" ", b""), text
            ).strip()
        )
    token_lists = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    encoded = token_lists.values.view(pa.binary()).dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    positions = np.arange(len(token_ids), dtype=np.int32)
    tokens_since_stop = positions - np.maximum.accumulate(
        np.where(token_ids == token_ids[:1], positions, 0)
    )
    sentence_starts = np.flatnonzero(tokens_since_stop % _LONGEST_SENTENCE == 0)
    text_starts = np.searchsorted(sentence_starts, token_lists.offsets.to_numpy()[:-1])
    return encoded.dictionary.to_pylist(), token_ids, sentence_starts, text_starts


def words_of(token: bytes) -> list[str]:
    """Strip non-letters from a token and split the result into zero or more words of up to `_LONGEST_WORD` letters."""
    letters = token.decode()
    if not letters.isalpha():
        letters = "".join(filter(str.isalpha, letters))
    if 0 < len(letters) <= _LONGEST_WORD:
        return [letters]
    return [
        letters[start : start + _LONGEST_WORD]
        for start in range(0, len(letters), _LONGEST_WORD)
    ]


def split_sentences(texts: Sequence[bytes]) -> list[list[Sentence]]:
    vocabulary, token_ids, sentence_starts, text_starts = tokenize(texts)
    words_by_token_id = [list(map(sys.intern, words_of(token))) for token in vocabulary]
    sentences = [
        tuple(
            chain.from_iterable(
                map(words_by_token_id.__getitem__, token_ids[start:end].tolist())
            )
        )
        for start, end in pairwise([*sentence_starts.tolist(), len(token_ids)])
    ]
    return [
        sentences[start:end]
        for start, end in pairwise([*text_starts.tolist(), len(sentences)])
    ]
