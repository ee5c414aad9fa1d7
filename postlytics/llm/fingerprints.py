"""Compact fingerprints for estimating text similarity: one-permutation MinHash using built-in expressions.

Each shingle is hashed once. The hash's high bits select a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, 2012). An empty bin copies the first non-empty bin in its own random probe sequence (optimal densification;
Shrivastava, 2017). Only the lowest bits of each bin are stored (Li and König, 2010). No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_position,
    array_repeat,
    bit_count,
    coalesce,
    conv,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    substring,
    transform,
    when,
    xxhash64,
)

from postlytics.llm.documents import lower_ascii, evaluate_once, select_texts, words

_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4
_DIRECT_PROBES = 8


@dataclass(frozen=True)
class OnePermutationMinHash:
    """Builds fingerprints of ``bins * bits / 4`` hex digits, comparable only when built with the same settings."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < _WORD_BITS
        ):
            raise ValueError(
                "Bins and bits must be powers of two, with at most 16 bits a bin and at least 32 in all."
            )
        if self.shingle_words < 1:
            raise ValueError("A shingle needs at least one word.")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the text's set of word shingles, after lowercasing ASCII letters.

        A text shorter than ``shingle_words`` forms a single shingle, so null, empty and blank texts share a fingerprint.
        """
        hashes = evaluate_once(
            words(lower_ascii(coalesce(text, lit("")))), self._shingle_hashes
        )
        min_hashes = evaluate_once(sort_array(hashes), self._first_of_each_bin)
        return evaluate_once(evaluate_once(min_hashes, self._densified), self._packed)

    def similarity(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints, or return null if either is null.

        The estimate is corrected for chance collisions in the stored bits of unrelated bins.
        """
        estimate = 1 - evaluate_once(
            array(left, right), self._differing_bins
        ) / self.bins / (1 - 0.5**self.bits)
        return evaluate_once(
            estimate, lambda value: when(value < 0, 0.0).otherwise(value)
        )

    def _differing_bins(self, pair: Column) -> Column:
        low_bit_mask = sum(1 << shift for shift in range(0, _WORD_BITS, self.bits))

        def count_mismatches(word_index: Column) -> Column:
            hex_words = (
                substring(pair[side], word_index * _WORD_DIGITS + 1, _WORD_DIGITS)
                for side in (0, 1)
            )
            left, right = (
                conv(hex_word, 16, 10).cast("bigint") for hex_word in hex_words
            )
            shifted = (
                shiftright(left.bitwiseXOR(right), shift) for shift in range(self.bits)
            )
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted).bitwiseAND(low_bit_mask)
            )

        return aggregate(
            self._word_numbers(),
            lit(0),
            lambda acc, word_index: acc + count_mismatches(word_index),
        )

    def _word_numbers(self) -> Column:
        return sequence(lit(0), lit(self.bins * self.bits // _WORD_BITS - 1))

    def _bin(self, hash_value: Column) -> Column:
        return (
            shiftright(hash_value, 65 - self.bins.bit_length()) + self.bins // 2
        ).cast("int")

    def _shingle_hashes(self, tokens: Column) -> Column:
        starts = sequence(lit(0), greatest(size(tokens) - self.shingle_words, lit(0)))
        return transform(
            starts,
            lambda i: xxhash64(
                *[get(tokens, i + n) for n in range(self.shingle_words)]
            ),
        )

    def _bins_skipped(
        self, sorted_hashes: Column, hash_value: Column, index: Column
    ) -> Column:
        return (
            self._bin(hash_value)
            - coalesce(self._bin(get(sorted_hashes, index - 1)), lit(-1))
            - 1
        )

    def _first_of_each_bin(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda hash_value, i: self._bins_skipped(sorted_hashes, hash_value, i) >= 0,
        )

    def _densified(self, min_hashes: Column) -> Column:
        """Return a hash for every bin, filling empty bins from non-empty ones.

        After a few direct probes, the probe sequence is ordered by a hash of the target and source bin ids, so the
        first non-empty bin is found without visiting the empty ones.
        """

        def pad_empty_bins(hash_value: Column, index: Column) -> Column:
            padding = array_repeat(
                lit(None).cast("bigint"),
                self._bins_skipped(min_hashes, hash_value, index),
            )
            return array_append(padding, hash_value)

        def fill_bin(by_bin: Column, bin_id: Column) -> Column:
            probes = [
                get(by_bin, self._bin(xxhash64(bin_id, lit(-1 - n))))
                for n in range(_DIRECT_PROBES)
            ]
            probe_ranks = transform(
                min_hashes, lambda hash_value: xxhash64(bin_id, self._bin(hash_value))
            )
            min_pos = evaluate_once(
                probe_ranks,
                lambda ranks: array_position(ranks, array_min(ranks)).cast("int"),
            )
            # Rehash with the bin id, or a low-bit collision between two short texts would repeat in every densified bin.
            return xxhash64(
                bin_id,
                coalesce(get(by_bin, bin_id), *probes, element_at(min_hashes, min_pos)),
            )

        bin_ids = sequence(lit(0), lit(self.bins - 1))
        sparse_bins = flatten(transform(min_hashes, pad_empty_bins))
        return evaluate_once(
            sparse_bins,
            lambda by_bin: transform(bin_ids, lambda bin_id: fill_bin(by_bin, bin_id)),
        )

    def _packed(self, hashes: Column) -> Column:
        bins_per_word = _WORD_BITS // self.bits

        def encode_word(index: Column) -> Column:
            low_bits = (
                hashes[index * bins_per_word + n].bitwiseAND(2**self.bits - 1)
                for n in range(bins_per_word)
            )
            packed = reduce(
                lambda acc, x: shiftleft(acc, self.bits).bitwiseOR(x), low_bits
            )
            return lpad(F.hex(packed), _WORD_DIGITS, "0")

        return array_join(transform(self._word_numbers(), encode_word), "")


def fingerprint_documents(
    docs: DataFrame, minhash: OnePermutationMinHash = OnePermutationMinHash()
) -> DataFrame:
    """Return each ``doc_id`` with the ``fingerprint`` of its full text. Identical texts get identical fingerprints.

    For null texts, null or duplicate ids, extra columns and empty inputs, see :mod:`postlytics.llm.documents`.
    """
    return select_texts(docs).select(
        "doc_id", minhash.fingerprint("text").alias("fingerprint")
    )
