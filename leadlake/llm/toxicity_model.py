"""Sentence-level support vector machine (SVM) with a subsequence kernel and Nystroem approximation.

The kernel between two sentences sums the `SubsequenceKernel` over all pairs of their distinct words, and is
approximated with a few hundred landmark words. A sentence's SVM margin is therefore a bias plus one term per word,
which a worker computes once per distinct word. A document's score is a logistic function of its top three margins,
fitted on the same labels (Platt scaling).
"""

import math
import random
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, chain, compress, pairwise

import numpy as np
import pyarrow as pa

from leadlake.llm.batches import sorted_distinct
from leadlake.llm.linear_models import fit_logistic, fit_svm, predict_logistic
from leadlake.llm.sentences import Sentence, split_sentences, tokenize, words_of
from leadlake.llm.string_kernel import SubsequenceKernel

_REMEMBERED_WORDS = 700_000
_TEXTS_PER_BATCH = 200
_TOP_K_SENTENCES = 3
# Default scaling before calibration: a maximum sentence margin of +1 or -1 scores 0.95 or 0.05.
_MAX_MARGIN_SCALING = (3.0, 0.0, 0.0, 0.0)
# Assumed likelihood ratio of an insult occurring in a toxic text versus a clean one.
_INSULT_ODDS = 50
# Fraction of toxic texts that calibration assumes to have all their insults misspelled.
_MISSPELLED_FRACTION = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Uses at most `texts_per_label` texts per label, each at most `longest_text` bytes long."""

    texts_per_label: int = 2000
    longest_text: int = 16_000
    landmarks: int = 192
    cost: float = 1.0


class ToxicityModel:
    """Toxicity classifier. A sentence's margin is `bias` plus each word's kernel values dotted with `coefficients`."""

    def __init__(
        self,
        kernel: SubsequenceKernel,
        coefficients: np.ndarray,
        bias: float,
        scaling: Sequence[float] = _MAX_MARGIN_SCALING,
    ):
        self.kernel = kernel
        self.coefficients = coefficients
        self.bias = bias
        self.scaling = np.array(scaling)
        self._known: dict[bytes, float] = {}

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score of each UTF-8 encoded text, without truncation."""
        return pa.array(
            predict_logistic(self.worst_margins(texts.to_pylist()), self.scaling)
        )

    def worst_margins(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's top sentence margins in descending order, floored at the margin of an empty sentence."""
        tokens, token_ids, sentence_starts, text_starts = tokenize(texts)
        sentence_ids = np.repeat(
            np.arange(len(sentence_starts)),
            np.diff(sentence_starts, append=len(token_ids)),
        )
        packed_pairs = sorted_distinct(sentence_ids << 32 | token_ids)
        sentence_sums = np.bincount(
            packed_pairs >> 32, self._terms(tokens)[packed_pairs & 0xFFFFFFFF]
        )
        top_k = np.zeros((len(texts), _TOP_K_SENTENCES))
        for row, sums in zip(top_k, np.split(sentence_sums, text_starts[1:])):
            row[: len(sums)] = np.sort(sums)[::-1][:_TOP_K_SENTENCES]
        return top_k.clip(min=0) + self.bias

    def _terms(self, tokens: Sequence[bytes]) -> np.ndarray:
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        terms = np.array(list(map(self._known.get, tokens)), float)
        for indices in batched(np.flatnonzero(np.isnan(terms)).tolist(), 8192):
            uncached = [tokens[i] for i in indices]
            words = list(map(words_of, uncached))
            word_terms = (
                self.kernel(list(chain.from_iterable(words))) * self.coefficients
            ).sum(axis=1)
            sums = np.bincount(
                np.repeat(np.arange(len(uncached)), list(map(len, words))),
                word_terms,
                len(uncached),
            )
            terms[list(indices)] = sums
            self._known.update(zip(uncached, sums.tolist()))
        return terms


def fit_model(
    texts: Sequence[bytes],
    labels: Sequence[int],
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a toxicity model on an in-memory sample."""
    clean, toxic = _sentences_by_label(texts, labels)
    if not toxic:
        return ToxicityModel(SubsequenceKernel([]), np.empty(0, np.float32), bias=-1.0)
    negatives = [(), *chain.from_iterable(clean)]
    log_ratios = _word_log_likelihood_ratios(
        negatives, list(chain.from_iterable(toxic))
    )
    offensive_by_text = _offensive_sentences(toxic, log_ratios)
    insult_counts = Counter(
        max(sentence, key=log_ratios.get)
        for sentence in chain.from_iterable(offensive_by_text)
    )
    rng = random.Random(0)
    augmented = [
        [_misspell(sentence, log_ratios, rng) for sentence in text]
        for text in offensive_by_text
        if text
    ]
    positives = list(chain(*offensive_by_text, *augmented))

    kernel = SubsequenceKernel(
        _select_landmarks(insult_counts, negatives, training.landmarks)
    )
    whitening = kernel.whitening()
    targets = np.repeat([-1.0, 1.0], [len(negatives), len(positives)])
    weights, bias = fit_svm(
        _nystrom_features(negatives + positives, kernel, whitening),
        targets,
        training.cost,
    )
    params = (kernel, (whitening @ weights).astype(np.float32), bias)

    examples = [
        b"",
        *texts,
        *["\n".join(map(" ".join, text)).encode() for text in augmented],
    ]
    margins = np.concatenate(
        list(
            map(
                ToxicityModel(*params).worst_margins,
                batched(examples, _TEXTS_PER_BATCH),
            )
        )
    )
    sample_weights = np.repeat(
        [1.0, _MISSPELLED_FRACTION], [1 + len(texts), len(augmented)]
    )
    return ToxicityModel(
        *params,
        scaling=fit_logistic(
            margins, np.array([0, *labels, *[1] * len(augmented)]), sample_weights
        ),
    )


def _sentences_by_label(
    texts: Sequence[bytes], labels: Sequence[int]
) -> tuple[list[list[Sentence]], ...]:
    """Return each text's previously unseen sentences, grouped as (clean, toxic). Near-duplicate texts are dropped."""
    by_label, seen = ([], []), (set(), set())
    for label, sentences in zip(
        labels,
        chain.from_iterable(map(split_sentences, batched(texts, _TEXTS_PER_BATCH))),
    ):
        distinct = dict.fromkeys(filter(None, sentences))
        unseen = [sentence for sentence in distinct if sentence not in seen[label]]
        if 3 * sum(map(len, unseen)) > 2 * sum(map(len, distinct)):
            by_label[label].append(unseen)
        seen[label].update(unseen)
    return by_label


def _word_log_likelihood_ratios(
    clean: Sequence[Sentence], toxic: Sequence[Sentence]
) -> dict[str, float]:
    """For each word in the toxic texts, return the log-likelihood ratio of being toxic-specific versus neutral.

    A word with a positive ratio is blended with its best five-character stem, so inflected forms share evidence.
    """
    clean_counts = _count_word_occurrences(clean)
    toxic_counts = _count_word_occurrences(toxic)
    toxic_fraction = (toxic_counts.total() + 1) / (
        toxic_counts.total() + clean_counts.total() + 2
    )
    clean_weight = -math.log(_INSULT_ODDS * toxic_fraction + 1 - toxic_fraction)
    toxic_weight = math.log(_INSULT_ODDS) + clean_weight

    def get_stems(word: str) -> set[str]:
        return {word[start : start + 5] for start in range(len(word) - 4)}

    stem_scores = Counter()
    for counts, weight in ((toxic_counts, toxic_weight), (clean_counts, clean_weight)):
        for word, count in sorted(counts.items()):
            for stem in get_stems(word):
                stem_scores[stem] += count * weight

    def score_word(word: str) -> float:
        score = toxic_counts[word] * toxic_weight + clean_counts[word] * clean_weight
        return (
            score
            if score <= 0
            else 0.1 * score
            + 0.9 * max([score, *map(stem_scores.get, get_stems(word))])
        )

    return {word: score_word(word) for word in sorted(set(chain.from_iterable(toxic)))}


def _count_word_occurrences(sentences: Sequence[Sentence]) -> Counter:
    """Count word occurrences, skipping those in a previously seen bigram because they may be copied text."""
    words = [word for sentence in sentences for word in (*sentence, None)]
    bigram_hashes = np.fromiter(map(hash, pairwise([None, *words, None])), np.int64)
    is_new = np.fromiter(
        (None in bigram for bigram in pairwise([None, *words, None])), bool
    )
    is_new[np.unique(bigram_hashes, return_index=True)[1]] = True
    return Counter(filter(None, compress(words, is_new[:-1] & is_new[1:])))


def _offensive_sentences(
    toxic: Sequence[Sequence[Sentence]], log_ratios: dict[str, float]
) -> list[list[Sentence]]:
    """Select each toxic text's sentences whose top word score is significant and at least half the text's maximum.

    The sentence of a single-sentence text is always selected.
    """
    significance_threshold = min(math.log(len(log_ratios)), max(log_ratios.values()))
    offensive = []
    for text in toxic:
        scores = [max(map(log_ratios.get, sentence)) for sentence in text]
        threshold = (
            max(significance_threshold, max(scores) / 2) if len(text) > 1 else -math.inf
        )
        offensive.append(
            [sentence for sentence, score in zip(text, scores) if score >= threshold]
        )
    return offensive


def _misspell(
    sentence: Sentence, log_ratios: dict[str, float], rng: random.Random
) -> Sentence:
    """Insert a random letter into the sentence's highest-scoring word to simulate filter evasion."""
    top_word = max(sentence, key=log_ratios.get)
    position = rng.randrange(1, max(2, len(top_word)))
    misspelled = (
        top_word[:position]
        + rng.choice(top_word + string.ascii_lowercase)
        + top_word[position:]
    )
    return tuple(misspelled if word == top_word else word for word in sentence)


def _select_landmarks(
    insult_counts: Counter, clean: Sequence[Sentence], n_landmarks: int
) -> list[str]:
    """Select the most frequent insults, reserving a third of the landmarks for the most confusable clean words."""
    top_insults = dict(insult_counts.most_common(n_landmarks - n_landmarks // 3))
    clean_counts = Counter(
        word for sentence in clean for word in sentence if word not in top_insults
    )
    kernel = SubsequenceKernel(list(top_insults))
    words = list(clean_counts)
    similarity = np.concatenate(
        [np.empty(0), *[kernel(batch).sum(axis=1) for batch in batched(words, 8192)]]
    )
    confusability = similarity**2 * np.sqrt(list(clean_counts.values()))
    return [
        *top_insults,
        *[
            words[i]
            for i in np.argsort(-confusability, kind="stable")[: n_landmarks // 3]
        ],
    ]


def _nystrom_features(
    sentences: Sequence[Sentence], kernel: SubsequenceKernel, whitening: np.ndarray
) -> np.ndarray:
    """Compute each sentence's Nystroem features by summing the features of its distinct words."""
    sentences = [tuple(dict.fromkeys(sentence)) for sentence in sentences]
    features = np.zeros((len(sentences), whitening.shape[1]), np.float32)
    sorted_indices = sorted(
        range(len(sentences)), key=lambda i: len(sentences[i]), reverse=True
    )
    for indices in map(list, batched(sorted_indices, 4096)):
        batch = [sentences[i] for i in indices]
        vocab = {
            word: word_id
            for word_id, word in enumerate(dict.fromkeys(chain.from_iterable(batch)))
        }
        word_features = kernel(list(vocab)) @ whitening
        sums = np.zeros((len(batch), whitening.shape[1]), np.float32)
        for position in range(len(batch[0])):
            word_ids = [
                vocab[sentence[position]]
                for sentence in batch
                if len(sentence) > position
            ]
            sums[: len(word_ids)] += word_features[word_ids]
        features[indices] = sums
    return features
