"""A maximum-entropy model that predicts the next word's slot, using feature hashing and a class-factored softmax.

A slot is either a frequent word or a group of rarer words. Slots are grouped into classes, so that
P(slot) = P(class) * P(slot | class) (Goodman, 2001; Mikolov et al., 2011). Each token therefore accesses one short
weight row per feature and softmax instead of the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from postlytics.llm.hashing import mix64

WIDTH = 16
SLOTS = WIDTH * WIDTH

# Per-feature learning rates, in order: the previous word, the bigram of the previous two slots, and the slots
# one, two and three words back. Sparse features use lower rates because their observations are mostly noise.
_LEARNING_RATES = np.array([0.08, 0.04, 0.7, 0.7, 0.7], np.float32)[:, None]
_ROWS_PER_FEATURE = 1 << 14
TABLE_ROWS = 2 * len(_LEARNING_RATES) * _ROWS_PER_FEATURE
_TOKENS_PER_STEP = 2048
_MAX_LOGIT = 60


class TokenBatch(NamedTuple):
    """The hashes, slots and in-document positions of consecutive tokens."""

    hashes: np.ndarray
    slots: np.ndarray
    places: np.ndarray


class _SoftmaxOutput(NamedTuple):
    """Output of the class or within-class softmax for one mini-batch.

    Holds the weight row indices per feature and token, the predicted probabilities, and the target indices.
    """

    rows: np.ndarray
    probabilities: np.ndarray
    truth: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SlotModel:
    """A model whose ``weights`` adjust the slots' prior ``masses``. Untrained, it equals the unigram model.

    ``visits`` counts the updates to each weight row and is used to decay that row's learning rate.
    """

    masses: np.ndarray
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(cls, masses: np.ndarray) -> SlotModel:
        return cls(
            masses, np.zeros((TABLE_ROWS, WIDTH), np.float32), np.zeros(TABLE_ROWS)
        )

    def copy(self) -> SlotModel:
        # Unpickled arrays carry their own dtype instances, which make NumPy's scatter-add ten times slower.
        return SlotModel(
            self.masses, self.weights.astype(np.float32), self.visits.astype(np.float64)
        )

    def log10_probabilities(self, tokens: TokenBatch) -> np.ndarray:
        """Return the log10 probability of each token's slot given the preceding tokens."""
        log_probs = np.zeros(len(tokens.slots))
        for batch, output in self._choices(tokens):
            log_probs[batch] += np.log10(
                np.maximum(
                    output.probabilities[output.truth], np.finfo(np.float32).tiny
                )
            )
        return log_probs

    def learn(self, tokens: TokenBatch) -> None:
        """Take a gradient step on the log likelihood of each mini-batch of ``tokens``."""
        for _, (rows, gradients, target_indices) in self._choices(tokens):
            gradients[target_indices] -= 1
            old_counts = self.visits[rows]
            np.add.at(self.visits, rows.ravel(), 1.0)
            new_counts = self.visits[rows]
            # The second term prevents overshooting when one mini-batch updates the same row many times.
            rates = (
                _LEARNING_RATES
                / (np.sqrt(new_counts) + _LEARNING_RATES * (new_counts - old_counts))
            ).astype(np.float32)
            flat_indices = (rows * WIDTH)[:, :, None] + np.arange(WIDTH)
            np.subtract.at(
                self.weights.ravel(),
                flat_indices.ravel(),
                (rates[:, :, None] * gradients).ravel(),
            )

    def _choices(self, tokens: TokenBatch) -> Iterator[tuple[slice, _SoftmaxOutput]]:
        priors_by_class = np.maximum(self.masses / self.masses.sum(), 1e-20).reshape(
            WIDTH, WIDTH
        )
        class_bias = np.log(priors_by_class.sum(axis=1)).astype(np.float32)
        member_bias = np.log(priors_by_class).astype(np.float32) - class_bias[:, None]
        features = _feature_indices(tokens)
        row_offsets = _ROWS_PER_FEATURE * np.arange(len(features))[:, None]

        for start in range(0, len(tokens.slots), _TOKENS_PER_STEP):
            batch = slice(start, start + _TOKENS_PER_STEP)
            classes, members = np.divmod(tokens.slots[batch], WIDTH)
            member_rows = (
                (features[:, batch] + classes) & (_ROWS_PER_FEATURE - 1)
            ) + TABLE_ROWS // 2
            yield batch, self._softmax(
                row_offsets + features[:, batch], class_bias, classes
            )
            yield batch, self._softmax(
                row_offsets + member_rows, member_bias[classes], members
            )

    def _softmax(
        self, rows: np.ndarray, bias: np.ndarray, targets: np.ndarray
    ) -> _SoftmaxOutput:
        probs = np.exp(
            np.clip(
                self.weights.take(rows, axis=0).sum(axis=0) + bias,
                -_MAX_LOGIT,
                _MAX_LOGIT,
            )
        )
        probs /= (probs @ np.ones(WIDTH, np.float32))[:, None]
        return _SoftmaxOutput(rows, probs, (np.arange(len(targets)), targets))


def _feature_indices(tokens: TokenBatch) -> np.ndarray:
    """Return a row index per feature and token, relative to that feature's section of the weight table.

    Contexts do not cross document boundaries.
    """

    def lag(values: np.ndarray, offset: int, default: int) -> np.ndarray:
        return np.where(tokens.places >= offset, np.roll(values, offset), default)

    lagged_slots = [lag(tokens.slots, offset, SLOTS) for offset in (1, 2, 3)]
    ngram_hashes = [
        lag(tokens.hashes, 1, 0),
        mix64(lagged_slots[0] * (SLOTS + 1) + lagged_slots[1]),
    ]
    hashed_rows = [
        hashes.view(np.int64) & (_ROWS_PER_FEATURE - 1) for hashes in ngram_hashes
    ]
    # Single-slot features have low enough cardinality to be indexed directly, without hashing.
    return np.stack(hashed_rows + [WIDTH * slots for slots in lagged_slots])
