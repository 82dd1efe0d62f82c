"""Gap-weighted subsequence kernel on words (Lodhi et al., 2002).

Words are similar if they share three-character subsequences. The characters need not be adjacent, but each skipped
character decays the weight, which makes the kernel robust to a single inserted or deleted letter.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np

from leadlake.llm.batches import splitmix64

_DECAY = 0.7
_MAX_SKIPS = 2
# Exponent applied to the cosine similarity. It keeps close spellings similar and suppresses accidental overlaps.
_DEGREE = 4
_SLOT_BITS = 20
_WORDS_PER_BATCH = 256


class SubsequenceKernel:
    """Normalized subsequence kernel between input words and a fixed list of landmark words."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        batches = list(_subsequences(self.landmarks))
        used_slots = np.unique(
            np.concatenate(
                [np.empty(0, np.uint32), *[slots.ravel() for _, slots, _ in batches]]
            )
        )
        self._row_of = np.zeros(1 << _SLOT_BITS, np.min_scalar_type(len(used_slots)))
        self._row_of[used_slots] = np.arange(1, len(used_slots) + 1)
        self._weights = np.zeros((len(used_slots) + 1, len(self.landmarks)), np.float32)
        for indices, slots, gaps in batches:
            unit_weights = _DECAY**gaps / _norms(slots, gaps)[:, None]
            np.add.at(
                self._weights,
                (self._row_of[slots], np.array(indices)[:, None]),
                unit_weights,
            )

    def __call__(self, words: Sequence[str]) -> np.ndarray:
        """Return the (words, landmarks) kernel matrix, with values in [0, 1]. Words must not be empty."""
        similarities = np.zeros((len(words), len(self.landmarks)), np.float32)
        for indices, slots, gaps in _subsequences(words):
            sums_by_gap = np.zeros(
                (_MAX_SKIPS + 1, len(indices), len(self.landmarks)), np.float32
            )
            for rows, gap in zip(self._row_of[slots.T], gaps):
                sums_by_gap[gap] += self._weights.take(rows, axis=0)
            dot_products = sum(
                sums * _DECAY**gap for gap, sums in enumerate(sums_by_gap)
            )
            similarities[indices] = dot_products / _norms(slots, gaps)[:, None]
        return reduce(np.multiply, [similarities] * _DEGREE)

    def whitening(self) -> np.ndarray:
        """Return the Nystroem matrix that maps kernel values to features whose dot products approximate the kernel."""
        eigvals, eigvecs = np.linalg.eigh(self(self.landmarks).astype(np.float64))
        return (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
            np.float32
        )


def _subsequences(
    words: Sequence[str],
) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Yield (word indices, hashed subsequences per word, gap size per column) for each batch of equal-length words.

    Each word is padded with a space on both sides to mark its boundaries.
    """
    indices_by_length = defaultdict(list)
    for index, word in enumerate(words):
        indices_by_length[len(word) + 2].append(index)
    for length, group in indices_by_length.items():
        triples = [
            (first, middle, last)
            for first in range(length)
            for last in range(first + 2, min(length, first + 3 + _MAX_SKIPS))
            for middle in range(first + 1, last)
        ]
        first, middle, last = np.array(triples).T
        for start in range(0, len(group), _WORDS_PER_BATCH):
            indices = group[start : start + _WORDS_PER_BATCH]
            padded = f" {'  '.join(map(words.__getitem__, indices))} ".encode(
                "utf-32-le"
            )
            char_hashes = splitmix64(
                np.frombuffer(padded, "<u4").astype(np.uint64)
            ).reshape(-1, length)
            hashes = [
                (char_hashes >> position * _SLOT_BITS).astype(np.uint32)
                for position in range(3)
            ]
            slots = (
                hashes[0][:, first] ^ hashes[1][:, middle] ^ hashes[2][:, last]
            ) & (1 << _SLOT_BITS) - 1
            yield indices, slots, last - first - 2


def _norms(slots: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each word's feature vector, summing the weights of repeated subsequences first."""
    sorted_keys = np.sort(slots << 8 | gaps.astype(np.uint32), axis=1)
    is_run_start = np.ones(sorted_keys.shape, bool)
    is_run_start[:, 1:] = sorted_keys[:, 1:] >> 8 != sorted_keys[:, :-1] >> 8
    starts = np.flatnonzero(is_run_start)
    sums = np.add.reduceat(
        (_DECAY ** np.arange(_MAX_SKIPS + 1)).take(sorted_keys.ravel() & 255), starts
    )
    return np.sqrt(np.bincount(starts // slots.shape[1], sums * sums)).astype(
        np.float32
    )
