"""Vectorized 64-bit hashing of byte ranges and sliding windows with NumPy."""

from __future__ import annotations

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixer. Different seeds give uncorrelated results."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        _GOLDEN_RATIO_64 * (seed + 1) % 2**64
    )
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def representative_indices(keys: np.ndarray) -> np.ndarray:
    """Map each 64-bit key to the index of one representative occurrence, shared by all equal keys."""
    bits = len(keys).bit_length() + 1
    slots = (keys.view(np.uint64) * np.uint64(_GOLDEN_RATIO_64) >> 64 - bits).view(
        np.int64
    )
    hash_table = np.empty(1 << bits, np.int32)
    hash_table[slots] = np.arange(len(keys), dtype=np.int32)
    indices = hash_table[slots].astype(np.int64)
    collisions = np.flatnonzero(keys[indices] != keys)
    if len(collisions):
        indices[collisions] = collisions[
            representative_indices(mix64(keys[collisions]))
        ]
    return indices


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense integer code for each 64-bit key, and the index of one occurrence of each distinct key."""
    representatives = representative_indices(keys)
    codes = np.arange(len(keys))
    unique_indices = np.flatnonzero(representatives == codes)
    codes[unique_indices] = np.arange(len(unique_indices))
    return codes[representatives], unique_indices


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, for consecutive groups of the given ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset from 0 to ``len(data)`` inclusive, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each byte range ``data[start:end]``."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    sums = mix64(
        blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)], seed
    ) + lengths.astype(np.uint64)

    long_ranges = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_ranges] - 1) // 8
    offsets = 8 * (positions_in_groups(tail_counts) + 1)
    remaining = np.repeat(lengths[long_ranges], tail_counts) - offsets
    values = (
        blocks[np.repeat(starts[long_ranges], tail_counts) + offsets]
        & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    sums[long_ranges] += np.add.reduceat(
        mix64(values ^ mix64(offsets, seed)), sizes_to_offsets(tail_counts)[:-1]
    )
    return mix64(sums)


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute an order-sensitive rolling hash of each ``hashes[start:end]``, in constant time per window."""
    # A base of the form 8n + 5 is invertible modulo 2**64 and has maximal multiplicative order.
    base = (8 * _GOLDEN_RATIO_64 * (seed + 1) + 5) % 2**64
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes) + 1, pow(base, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])
