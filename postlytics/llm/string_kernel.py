"""Vectorized gap-weighted subsequence kernel (Lodhi et al., 2002) for batches of words.

Word similarity is based on shared letter subsequences. Each skipped letter decays a subsequence's weight, so an
insertion weakens a match without breaking it. Subsequences with more than a few skips have negligible weight and
are pruned (Seewald and Kleedorfer, 2007), which keeps the feature space small enough for feature hashing.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from postlytics.llm.hashing import sizes_to_offsets, positions_in_groups

_FEATURE_BITS = 22
_MULTIPLIER = np.uint32(0x9E3779B1)
_WORDS_PER_STEP = 128


class WordBatch(NamedTuple):
    """Concatenated words, one byte per letter, each padded with a space on both sides as a boundary marker."""

    letters: np.ndarray
    sizes: np.ndarray

    def take(self, indices: np.ndarray) -> WordBatch:
        sizes = self.sizes[indices]
        return WordBatch(
            self.letters[
                np.repeat(sizes_to_offsets(self.sizes)[indices], sizes)
                + positions_in_groups(sizes)
            ],
            sizes,
        )


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of the given ``lengths`` with up to ``max_skipped`` skips, each weighted by ``decay``."""

    lengths: tuple[int, ...] = (3, 4, 5, 6)
    max_skipped: int = 2
    decay: float = 0.5

    def project(self, words: WordBatch, direction: np.ndarray) -> np.ndarray:
        """Return the inner product of each word's feature vector with a ``direction`` from :meth:`combine`."""
        word_ids, patterns = self._patterns(words)
        sums = np.zeros(len(word_ids), np.float32)
        for features, weight in patterns:
            sums[: len(features)] += weight * direction.take(features)
        return np.bincount(word_ids, sums, len(words.sizes)) / self._norms(words)

    def combine(self, words: WordBatch, coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the words' feature vectors. Projecting onto it sums their kernels in one pass."""
        word_ids, patterns = self._patterns(words)
        scales = (coefficients / self._norms(words)).astype(np.float32)[word_ids]
        direction = np.zeros(1 << _FEATURE_BITS, np.float32)
        for features, weight in patterns:
            np.add.at(direction, features, weight * scales[: len(features)])
        return direction

    def matrix(self, words: WordBatch, landmarks: WordBatch) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``landmarks``."""
        landmark_ids, features, values = self._entries(landmarks)
        order = np.argsort(features)
        landmark_ids = landmark_ids[order]
        values = values[order]
        num_landmarks = len(landmarks.sizes)
        offsets = np.zeros((1 << _FEATURE_BITS) + 1, np.int32)
        np.add.at(offsets, features + 1, 1)
        np.cumsum(offsets, out=offsets)

        result = np.empty((len(words.sizes), num_landmarks), np.float32)
        for start in range(0, len(result), _WORDS_PER_STEP):
            block = result[start : start + _WORDS_PER_STEP]
            rows, features, word_values = self._entries(
                words.take(start + np.arange(len(block)))
            )
            match_counts = offsets[features + 1] - offsets[features]
            match_idx = np.repeat(
                offsets[features], match_counts
            ) + positions_in_groups(match_counts)
            products = np.repeat(word_values, match_counts) * values[match_idx]
            flat_idx = (
                np.repeat(rows * num_landmarks, match_counts) + landmark_ids[match_idx]
            )
            block[:] = np.bincount(flat_idx, products, block.size).reshape(block.shape)
        return result

    def _entries(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, feature index and value of every subsequence (sparse COO format)."""
        word_ids, patterns = self._patterns(words)
        scales = (1 / self._norms(words))[word_ids]
        parts = [
            (word_ids[: len(features)], features, weight * scales[: len(features)])
            for features, weight in patterns
        ]
        return tuple(map(np.concatenate, zip(*parts, strict=True)))

    def _patterns(
        self, words: WordBatch
    ) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, float]]]:
        """Return the word index of each start position, and the hashed features and weight of each skip pattern.

        Start positions are sorted by remaining word length, descending, so those where a pattern fits come first.
        """
        max_span = max(self.lengths) + self.max_skipped
        remaining = np.minimum(
            np.repeat(words.sizes, words.sizes) - positions_in_groups(words.sizes),
            max_span,
        ).astype(np.int8)
        starts = np.argsort(-remaining, kind="stable")
        letters = [
            words.letters[starts[: np.count_nonzero(remaining > offset)] + offset]
            for offset in range(max_span)
        ]

        def extend(
            hashes: np.ndarray, length: int, offset: int
        ) -> Iterator[tuple[np.ndarray, float]]:
            hashes = hashes[: len(letters[offset])]
            hashes = ((hashes ^ (hashes >> 15)) + letters[offset]) * _MULTIPLIER
            if length in self.lengths:
                yield hashes >> (32 - _FEATURE_BITS), self.decay ** (
                    offset + 1 - length
                )
            if length < max(self.lengths):
                for next_offset in range(offset + 1, length + self.max_skipped + 1):
                    yield from extend(hashes, length + 1, next_offset)

        word_ids = np.repeat(np.arange(len(words.sizes)), words.sizes)[starts]
        return word_ids, extend(np.ones(len(starts), np.uint32), 1, 0)

    def _norms(self, words: WordBatch) -> np.ndarray:
        """Return the L2 norm of each word's feature vector, assuming no subsequence repeats within the word."""
        squared_norms = np.zeros(len(words.sizes))
        for length, skipped in itertools.product(
            self.lengths, range(self.max_skipped + 1)
        ):
            num_patterns = math.comb(length - 2 + skipped, skipped)
            num_starts = (words.sizes - length - skipped + 1).clip(0)
            squared_norms += num_patterns * self.decay ** (2 * skipped) * num_starts
        return np.sqrt(np.maximum(squared_norms, 1))
