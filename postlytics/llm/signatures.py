"""Prefix filtering with k-wise signatures (Wang et al., 2016): sets that meet the threshold always share a signature.

All sets sort their tokens in the same global order, rarest first. Tokens are partitioned into frequency classes, and
each class into groups. A signature combines ``k`` tokens from one group: one for rare tokens, two or three for frequent
ones, which would produce false positives on their own. A set that shares no signature with this one matches at most
``k - 1`` tokens per group, so the prefix is extended until the implied mismatches exceed what the threshold allows.
"""

from __future__ import annotations

import numpy as np

from postlytics.llm.hashing import mix64, sizes_to_offsets, positions_in_groups

# Minimum number of sets a token must appear in to be combined into pairs and triples, respectively.
CLASS_LIMITS = (16, 64)
_TOKENS_PER_GROUP = 2


def min_overlap(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum token overlap each set needs to reach a Jaccard similarity of ``percent``."""
    return -(-sizes * percent // 100)


def prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    token_counts: np.ndarray,
    sizes: np.ndarray,
    percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and hash of every signature for a batch of sets with the given ``sizes``.

    Each set has ``token_counts`` entries in ``tokens``, sorted by ``frequencies`` and then by value. Its remaining
    tokens appear in no other set, so they already count as mismatches.

    The number of groups grows with set size to limit the number of combinations. Two sets must use the same grouping,
    so each set emits signatures for every power-of-two size tier that could hold a match of equal or smaller size.
    """
    overlaps = min_overlap(sizes, percent)
    min_tiers, max_tiers = (
        np.frexp(size)[1].astype(np.int64) - 1 for size in (overlaps, sizes)
    )
    set_ids = np.repeat(np.arange(len(sizes)), max_tiers - min_tiers + 1)
    tiers = min_tiers[set_ids] + positions_in_groups(max_tiers - min_tiers + 1)

    # The first k - 1 tokens of a group add no pruning power, so set size limits the number of groups.
    overhead_per_group = sum(range(len(CLASS_LIMITS) + 1))
    max_groups = (min_overlap(2**tiers, percent) - 1) // overhead_per_group
    num_groups = np.minimum(
        2**tiers * (100 - percent) // (100 * _TOKENS_PER_GROUP) + 1, max_groups
    )
    required_coverage = (token_counts - overlaps + 1)[set_ids]
    max_lengths = np.minimum(
        required_coverage + overhead_per_group * num_groups, token_counts[set_ids]
    ).clip(0)

    prefix_ids = np.repeat(np.arange(len(set_ids)), max_lengths)
    token_idx = sizes_to_offsets(token_counts)[set_ids][
        prefix_ids
    ] + positions_in_groups(max_lengths)
    arities = np.where(
        num_groups[prefix_ids] > 0,
        np.searchsorted(CLASS_LIMITS, frequencies[token_idx], "right") + 1,
        1,
    )
    group_ids = (
        tokens[token_idx] % np.maximum(num_groups[prefix_ids], 1).astype(np.uint64)
    ).view(np.int64)
    previous = _previous_in_group(np.stack([group_ids, arities, prefix_ids]))

    # A token counts toward coverage only if it completes a combination, i.e. has k - 1 predecessors in its group.
    ancestors = np.arange(len(prefix_ids))
    for arity in range(2, len(CLASS_LIMITS) + 2):
        ancestors = np.where(
            (arities >= arity) & (ancestors >= 0), previous[ancestors], ancestors
        )
    covering = np.flatnonzero(ancestors >= 0)
    covering = covering[
        positions_in_groups(np.bincount(prefix_ids[covering]))
        < required_coverage[prefix_ids[covering]]
    ]

    last_idx, hashes = _combinations(
        covering, arities[covering], tokens[token_idx], previous
    )
    return set_ids[prefix_ids[last_idx]], hashes ^ mix64(tiers)[prefix_ids[last_idx]]


def _previous_in_group(keys: np.ndarray) -> np.ndarray:
    """Return the index of the nearest preceding equal column for each column of ``keys``, or -1 if there is none."""
    order = np.lexsort(keys)
    is_same_group = (keys[:, order[1:]] == keys[:, order[:-1]]).all(axis=0)
    previous = np.full(len(order), -1)
    previous[order[1:][is_same_group]] = order[:-1][is_same_group]
    return previous


def _combinations(
    last_idx: np.ndarray, arities: np.ndarray, tokens: np.ndarray, previous: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash all combinations ending at ``last_idx`` by scanning each group backward, including or skipping each token."""
    hashes, remaining, cursors = (
        mix64(tokens[last_idx]),
        arities - 1,
        previous[last_idx],
    )
    completed = [(last_idx[remaining == 0], hashes[remaining == 0])]
    while (is_active := (remaining > 0) & (cursors >= 0)).any():
        last_idx, hashes, remaining, cursors = (
            values[is_active] for values in (last_idx, hashes, remaining, cursors)
        )
        hashes, remaining = np.append(
            hashes, mix64(hashes + tokens[cursors])
        ), np.append(remaining, remaining - 1)
        last_idx, cursors = np.tile(last_idx, 2), np.tile(previous[cursors], 2)
        completed.append((last_idx[remaining == 0], hashes[remaining == 0]))
    return tuple(map(np.concatenate, zip(*completed, strict=True)))
