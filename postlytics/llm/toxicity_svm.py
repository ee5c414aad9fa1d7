"""A string-kernel support vector machine that learns to detect toxic words from sentence-level labels.

A sentence's score is its maximum word score, making this a multiple-instance SVM (Andrews et al., 2002). Training
alternates between fitting and selecting examples: each toxic sentence's top-scoring word, plus hard negatives.
The kernel is approximated with Nyström landmarks (Williams and Seeger, 2001), which keeps the model size fixed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from postlytics.llm.chunks import Chunk
from postlytics.llm.hashing import hash_ranges, positions_in_groups
from postlytics.llm.string_kernel import SubsequenceKernel, WordBatch

_ALTERNATIONS = 3
_NEW_CLEAN_WORDS = 4000
_MAX_NEWTON_STEPS = 30
_ROWS_PER_STEP = 2048
_SPACE_BYTE = ord(" ")


class NormalizedWords(NamedTuple):
    """A vocabulary of distinct ``words``, plus each token's word index (``numbers``) and source row (``owners``)."""

    words: WordBatch
    numbers: np.ndarray
    owners: np.ndarray

    def worst(
        self, margins: np.ndarray, k: int, threshold: float = -np.inf
    ) -> tuple[np.ndarray, ...]:
        """Return the row, 0-based rank and word index of each text's top ``k`` words with margin above ``threshold``."""
        token_idx = np.flatnonzero(margins[self.numbers] > threshold)
        token_idx = token_idx[
            np.lexsort((-margins[self.numbers[token_idx]], self.owners[token_idx]))
        ]
        ranks = positions_in_groups(np.bincount(self.owners[token_idx]))
        token_idx = token_idx[ranks < k]
        return self.owners[token_idx], ranks[ranks < k], self.numbers[token_idx]


def normalize_words(chunk: Chunk) -> NormalizedWords:
    """Tokenize and deobfuscate text: lowercase A-Z and drop digits, ASCII punctuation and spaces between single letters.

    UTF-8 lead bytes are also dropped so that the kernel treats an accented letter as a single letter.
    """
    data = chunk.lowered
    is_space = (data == _SPACE_BYTE) | (data - np.uint8(ord("\t")) < 5)
    positions = np.flatnonzero(
        is_space | (data - np.uint8(ord("a")) < 26) | (data >> 6 == 2)
    )
    space_mask = np.pad(is_space[positions], 2, constant_values=True)
    is_gap = (
        (data[positions] == _SPACE_BYTE)
        & space_mask[:-4]
        & ~space_mask[1:-3]
        & ~space_mask[3:-1]
        & space_mask[4:]
    )
    positions = positions[~is_gap]

    letters = np.pad(
        np.where(is_space, np.uint8(_SPACE_BYTE), data)[positions],
        (1, 0),
        constant_values=_SPACE_BYTE,
    )
    boundaries = np.flatnonzero(np.diff(letters != _SPACE_BYTE))
    starts = boundaries[0::2]
    ends = boundaries[1::2] + 2
    word_ids, unique_hashes = pd.factorize(hash_ranges(letters, starts + 1, ends - 1))
    representatives = np.empty(len(unique_hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    sizes = (ends - starts)[representatives]
    words = WordBatch(
        letters[np.repeat(starts[representatives], sizes) + positions_in_groups(sizes)],
        sizes,
    )
    token_counts = np.diff(np.searchsorted(positions[starts], chunk.offsets))
    return NormalizedWords(
        words, word_ids, np.repeat(np.arange(len(token_counts)), token_counts)
    )


@dataclass(frozen=True)
class ToxicWordSvm:
    """Word-level SVM. ``direction`` is its weight vector, the coefficient-weighted sum of the landmarks' features."""

    kernel: SubsequenceKernel
    direction: np.ndarray
    bias: float

    def margins(self, words: WordBatch) -> np.ndarray:
        """Return each word's margin: about 1 or more for toxic words, about -1 or less for clean ones."""
        return self.kernel.project(words, self.direction) + self.bias


def fit_svm(
    sentences: NormalizedWords,
    is_toxic: np.ndarray,
    kernel: SubsequenceKernel,
    num_landmarks: int,
    cost: float,
) -> ToxicWordSvm:
    """Fit the SVM on labelled sentences. If either class has no words, the model scores every word as non-toxic."""
    words = sentences.words
    in_toxic = is_toxic[sentences.owners]
    toxic_sentences = NormalizedWords(
        words, sentences.numbers[in_toxic], sentences.owners[in_toxic]
    )
    toxic_counts = np.bincount(toxic_sentences.numbers, minlength=len(words.sizes))
    clean_counts = np.bincount(sentences.numbers[~in_toxic], minlength=len(words.sizes))
    if not toxic_counts.any() or not clean_counts.any():
        return ToxicWordSvm(
            kernel, kernel.combine(words, np.zeros(len(words.sizes))), -1.0
        )

    margins = _initial_word_scores(
        words,
        toxic_counts,
        clean_counts * (toxic_counts.sum() / clean_counts.sum()),
        kernel,
    )
    rng = np.random.default_rng(0)
    is_negative = (clean_counts > 0) & (
        rng.random(len(clean_counts)) * np.count_nonzero(clean_counts)
        < _NEW_CLEAN_WORDS
    )
    for _ in range(_ALTERNATIONS):
        top_word_counts = np.bincount(
            toxic_sentences.worst(margins, 1)[2], minlength=len(margins)
        )
        positives = np.argsort(-top_word_counts, kind="stable")[
            : np.count_nonzero(top_word_counts)
        ]
        hard_negatives = np.argsort(-margins, kind="stable")
        hard_negatives = hard_negatives[
            clean_counts[hard_negatives] > top_word_counts[hard_negatives]
        ][:_NEW_CLEAN_WORDS]
        is_negative[hard_negatives] = True
        negatives = np.flatnonzero(is_negative)

        landmarks = words.take(
            pd.unique(np.append(positives[: num_landmarks // 2], hard_negatives))[
                :num_landmarks
            ]
        )
        labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        costs = cost * np.sqrt(
            np.append(top_word_counts[positives], clean_counts[negatives])
        )
        svm = _fit_word_svm(
            words.take(np.append(positives, negatives)),
            labels,
            costs,
            kernel,
            landmarks,
        )
        margins = svm.margins(words)
    return svm


def _initial_word_scores(
    words: WordBatch,
    counts: np.ndarray,
    expected_counts: np.ndarray,
    kernel: SubsequenceKernel,
) -> np.ndarray:
    """Return each word's observed-to-expected log ratio in toxic sentences, plus the mean for its subsequences."""

    def log_ratio(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.log((observed + 0.5) / (expected + 0.5))

    feature_scores = log_ratio(
        kernel.combine(words, counts), kernel.combine(words, expected_counts)
    )
    total_weights = np.maximum(kernel.project(words, np.ones_like(feature_scores)), 1)
    return (
        log_ratio(counts, expected_counts)
        + kernel.project(words, feature_scores) / total_weights
    )


def _fit_word_svm(
    examples: WordBatch,
    labels: np.ndarray,
    costs: np.ndarray,
    kernel: SubsequenceKernel,
    landmarks: WordBatch,
) -> ToxicWordSvm:
    """Fit the kernel SVM as a linear SVM in the whitened landmark feature space."""
    whitening = _inverse_sqrt(kernel.matrix(landmarks, landmarks))
    *weights, bias = _fit_linear_svm(
        kernel.matrix(examples, landmarks) @ whitening, labels, costs
    )
    return ToxicWordSvm(kernel, kernel.combine(landmarks, whitening @ weights), bias)


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(float))
    above_cutoff = eigenvalues > 1e-4 * eigenvalues[-1]
    return (eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])).astype(
        np.float32
    )


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimize the squared hinge loss with Newton's method (Chapelle, 2007). Return the weights, with the bias last."""
    is_support = np.ones(len(features), bool)
    num_params = features.shape[1] + 1
    for _ in range(_MAX_NEWTON_STEPS):
        hessian = np.eye(num_params)
        rhs = np.zeros(num_params)
        for batch_idx in np.array_split(
            np.flatnonzero(is_support), len(features) // _ROWS_PER_STEP + 1
        ):
            sqrt_costs = np.sqrt(costs[batch_idx], dtype=np.float32)
            scaled = np.column_stack(
                [features[batch_idx] * sqrt_costs[:, None], sqrt_costs]
            )
            hessian += scaled.T @ scaled
            rhs += scaled.T @ (labels[batch_idx] * sqrt_costs)
        weights = np.linalg.solve(hessian, rhs)
        is_support, was_support = (
            labels * (features @ weights[:-1].astype(np.float32) + weights[-1]) < 1,
            is_support,
        )
        if (is_support == was_support).all():
            break
    return weights
