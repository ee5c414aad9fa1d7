"""Sharded training and scoring of an interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Words keep their case and punctuation, and each document is wrapped in start and end tokens. The model is a single
table of weights. A weight combines an n-gram's gain (the increase in its last word's log probability over backing off)
with its backoff cost as the context of the next word. These terms telescope, so a text's log probability is the sum of
its n-gram weights plus a constant per token. Lookups never need to be joined back to their position in the text.

N-grams are not pruned, so the table and the number of shards grow with the training corpus. N-grams take more storage
than the source text, so large jobs run in several passes, each releasing its files before the next begins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from postlytics.llm.bounded import most_frequent
from postlytics.llm.chunks import Batches, Chunk, chunks, map_batches, map_chunks
from postlytics.llm.documents import estimate_word_count
from postlytics.llm.hashing import (
    factorize_keys,
    mix64,
    sizes_to_offsets,
    positions_in_groups,
    representative_indices,
)
from postlytics.llm.packing import (
    DictionaryEncoding,
    ShardCodec,
    RunLengthEncoding,
    SortedHashEncoding,
    by_shard,
    hash_to_shard,
    num_tasks_for_shards,
)
from postlytics.session import get_shuffle_partitions
from postlytics.sources.scratch import MaterializedParts, ScratchSpace

_EMPTY, _START, _END = 0, 1, 2
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
_FREQUENT_GRAMS = 1 << 18
_WORDS_PER_SHARD = 1 << 18
_BUSY_SHARE_OF_SHARD = 1 / 16
_WORDS_PER_SWEEP = 5_000_000
_MAX_SWEEPS = 5
_ABBREVIATED_WORDS = (1 << 16) - 1

_COUNT = DictionaryEncoding(np.arange(255))
# A weight is a per-n-gram value plus a backoff cost shared by most n-grams of the same order.
_VALUES = ShardCodec(
    gram=np.uint64, value=np.float32, cost=RunLengthEncoding(np.float32)
)
_WEIGHTS = ShardCodec(
    gram=SortedHashEncoding(), value=np.float32, cost=RunLengthEncoding(np.float32)
)
_CHANCES = ShardCodec(gram=np.uint64, chance=np.float32)
_GAINS = ShardCodec(gram=np.uint64, gain=np.float32, cost=RunLengthEncoding(np.float32))
_INTERPOLATED = ShardCodec(
    gram=np.uint64,
    chance=np.float32,
    gain=np.float32,
    cost=RunLengthEncoding(np.float32),
)
_LOOKUPS = ShardCodec(gram=np.uint64, asker=RunLengthEncoding())
_SUMS = ShardCodec(doc_id=np.int64, n_words=_COUNT, sum=np.float64)
_REQUESTS = _LOOKUPS | _SUMS


@dataclass(frozen=True)
class KneserNeyModel:
    """``table`` holds packed n-gram hashes and log10 weights, bucketed by shard. An n-gram's entries are summed."""

    table: DataFrame
    shards: int
    order: int
    log_unknown: float
    scratch: ScratchSpace

    def perplexities(
        self,
        docs: DataFrame,
        max_broadcast_grams: int = _FREQUENT_GRAMS,
        *,
        words: int | None = None,
    ) -> DataFrame:
        """Return ``n_words`` and ``log_perplexity`` (base 10, per token including the end token) for each ``doc_id``.

        The most frequent n-grams in ``docs`` would be hot join keys, so up to ``max_broadcast_grams`` are broadcast and
        summed map-side. The rest are shuffled to the table's shards; the table is not shuffled for the lookup. Each
        pass scores a subset of the documents. Supply an approximate word count as ``words`` to save a scan of ``docs``.
        """
        spark, docs = docs.sparkSession, docs.select("doc_id", "text")
        words = estimate_word_count(docs) if words is None else words
        num_passes, table, shards = _num_passes(words), self.table, self.shards
        if (required_shards := _num_shards(docs, words // num_passes)) > 2 * shards:
            table, shards = (
                _store_weights(
                    spark,
                    [_reshard(_WEIGHTS, table, required_shards)],
                    required_shards,
                    self.scratch,
                ),
                required_shards,
            )
        pass_col = pmod(xxhash64("doc_id"), num_passes)
        num_tasks = num_tasks_for_shards(spark, shards)
        splits = [
            docs.where(pass_col == pass_index).coalesce(num_tasks)
            for pass_index in range(num_passes)
        ]
        # The splits are hash-partitioned, so the hot keys of one are representative of all.
        (hot_keys,) = _find_frequent_ngrams(
            splits[0], self.order, ("true", max_broadcast_grams)
        )
        hot_weights = _broadcast_sums(_WEIGHTS, table, hot_keys)
        scored = [
            self.scratch.keep(self._score(split, table, shards, hot_weights))
            for split in splits
        ]
        return reduce(DataFrame.union, scored)

    def _score(
        self, docs: DataFrame, table: DataFrame, shards: int, hot_weights: Broadcast
    ) -> DataFrame:
        order = self.order

        def pack_sums(
            doc_ids: np.ndarray, n_words: np.ndarray, sums: np.ndarray
        ) -> pa.RecordBatch:
            return _SUMS.pack(
                hash_to_shard(mix64(doc_ids), shards), doc_ids, n_words, sums
            )

        def emit_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                grams, doc_indices = map(
                    np.concatenate, zip(*_extract_ngrams(chunk, order), strict=True)
                )
                indices = hot_weights.value.index.get_indexer(grams)
                hits = np.flatnonzero(indices >= 0)
                misses = np.flatnonzero(indices < 0)
                sums = np.bincount(
                    doc_indices[hits],
                    hot_weights.value.to_numpy()[indices[hits]],
                    len(chunk.doc_ids),
                )
                yield _REQUESTS.widen(pack_sums(chunk.doc_ids, chunk.words.sizes, sums))
                grams = grams[misses]
                doc_ids = chunk.doc_ids.take(doc_indices[misses])
                yield _REQUESTS.widen(
                    _LOOKUPS.pack(hash_to_shard(grams, shards), grams, doc_ids)
                )

        def look_up_weights(requests: pa.Table, table: pa.Table) -> pa.Table:
            (lookup_keys, doc_ids), (grams, values, costs) = _LOOKUPS.unpack(
                requests
            ), _WEIGHTS.unpack(table)
            codes = representative_indices(np.concatenate([grams, lookup_keys]))
            weights = np.bincount(
                codes[: len(grams)], values.astype(float) + costs, len(codes)
            )[codes[len(grams) :]]
            hits = np.flatnonzero(weights != 0)
            matches = doc_ids[hits], np.zeros_like(hits), weights[hits]
            return pa.table(
                pack_sums(
                    *_sum_by_key(
                        *map(
                            np.concatenate,
                            zip(matches, _SUMS.unpack(requests), strict=True),
                        )
                    )
                )
            )

        def sum_by_document(partial_sums: pa.Table) -> pa.Table:
            return pa.table(
                _sum_by_key(*_SUMS.unpack(partial_sums)), ["doc_id", "n_words", "sum"]
            )

        requests = by_shard(map_batches(docs, emit_requests, _REQUESTS.schema), shards)
        partial_sums = requests.cogroup(table.groupBy("shard")).applyInArrow(
            look_up_weights, _SUMS.schema
        )
        sums = by_shard(partial_sums, shards).applyInArrow(
            sum_by_document, "doc_id bigint, n_words double, sum double"
        )
        log_perplexity = -self.log_unknown - col("sum") / (col("n_words") + 1)
        return sums.select(
            "doc_id",
            col("n_words").cast("bigint"),
            log_perplexity.alias("log_perplexity"),
        )


@dataclass(frozen=True)
class _ShardLayout:
    """Shards n-grams by context or suffix, or by their own hash when that key is hot (listed in ``busy``).

    There are ``sweeps`` passes with ``shards`` shards each. An n-gram's second-to-last word determines its pass, so it
    shares a pass with all n-grams that have the same context and with its suffixes of two or more words.
    """

    shards: int
    sweeps: int
    busy: pd.Index
    word: DictionaryEncoding

    def shards_of(self, grams: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return hash_to_shard(
            np.where(self.busy.get_indexer(keys) < 0, keys, grams), self.shards
        )

    def by_context(self, words: np.ndarray) -> np.ndarray:
        """Shard n-grams by context, returning shard ids numbered globally across all passes."""
        pass_indices = words[-2:][0].astype(np.uint32) % self.sweeps
        shard_ids = pass_indices * self.shards + self.shards_of(
            _hash_ngrams(words), _hash_ngrams(words[:-1])
        )
        return shard_ids.astype(np.min_scalar_type(self.sweeps * self.shards))

    def counted(self, n: int) -> ShardCodec:
        return ShardCodec(count=_COUNT, **self._words(n))

    def pending(self, n: int) -> ShardCodec:
        return ShardCodec(boost=np.float32, backoff=np.float32, **self._words(n))

    def _words(self, n: int) -> dict[str, DictionaryEncoding]:
        return {f"word_{position}": self.word for position in range(n)}


@dataclass(frozen=True)
class _SmoothingStats:
    """Statistics for one n-gram order that no shard can compute locally: discounts by count and hot-context totals."""

    n: int
    placement: _ShardLayout
    discounts: np.ndarray
    busy_totals: np.ndarray
    busy_discounts: np.ndarray

    @classmethod
    def estimate(
        cls, n: int, histogram: pd.DataFrame, layout: _ShardLayout
    ) -> _SmoothingStats:
        """Estimate the discounts from the number of n-grams with counts 1 to 4."""
        count_of_counts = np.bincount(histogram["times"], histogram["grams"], 5)[1:5]
        discounts = _FALLBACK_DISCOUNTS
        if all(count_of_counts):
            ratio = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
            estimates = [
                k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
                for k in (1, 2, 3)
            ]
            discounts = estimates if min(estimates) > 0 else discounts
        discounts = np.array([0.0, *discounts])
        hot_rows = histogram[histogram["busy"] >= 0]
        discount_mass = hot_rows["grams"] * discounts[np.minimum(hot_rows["times"], 3)]
        sums = [
            np.bincount(hot_rows["busy"], values, len(layout.busy))
            for values in (hot_rows["total"], discount_mass)
        ]
        return cls(n, layout, discounts, *sums)

    @property
    def usual_cost(self) -> float:
        """The default backoff cost, stored with a context's gain.

        Most multi-word contexts are never followed by the same word twice, so they share this cost.
        """
        return math.log10(self.discounts[1]) if self.n > 2 else 0.0

    def _contexts(
        self, words: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each n-gram's context index, the distinct contexts, and their count and discount totals."""
        codes, unique_indices = factorize_keys(contexts := _hash_ngrams(words[:-1]))
        contexts = contexts[unique_indices]
        totals = np.bincount(codes, counts)
        discount_mass = np.bincount(codes, self.discounts[np.minimum(counts, 3)])
        hot_ids = self.placement.busy.get_indexer(contexts)
        totals[hot_ids >= 0], discount_mass[hot_ids >= 0] = (
            self.busy_totals[hot_ids[hot_ids >= 0]],
            self.busy_discounts[hot_ids[hot_ids >= 0]],
        )
        return codes, contexts, totals, discount_mass

    def pending(self, *columns: np.ndarray) -> pa.RecordBatch:
        """Compute the interpolation terms for a shard's n-grams and repartition them by suffix.

        An n-gram's probability is ``backoff * (boost + suffix probability)``. One extra row holds the backoff costs,
        relative to the default, of the contexts local to this shard. It is only passed through, so any shard can
        receive it.
        """
        counts, words = _drop_padded_ngrams(*columns)
        codes, contexts, totals, discount_mass = self._contexts(words, counts)
        shard_ids = self.placement.shards_of(
            _hash_ngrams(words), _hash_ngrams(words[1:])
        )
        packing = self.placement.pending(self.n)
        boosts = (counts - self.discounts[np.minimum(counts, 3)]) / discount_mass[codes]
        backoffs = discount_mass / totals
        grams = packing.pack(shard_ids, boosts, backoffs[codes], *words)

        has_default_cost = (totals == np.bincount(codes)) & (self.n > 2)
        overrides = np.flatnonzero(
            ~has_default_cost & (self.placement.busy.get_indexer(contexts) < 0)
        )
        target_shard = int(contexts[overrides].sum()) % self.placement.shards
        cost_corrections = np.full(len(overrides), -self.usual_cost, np.float32)
        costs = _VALUES.pack(
            target_shard,
            contexts[overrides],
            np.log10(backoffs[overrides]),
            cost_corrections,
        )
        return pa.concat_batches(map((packing | _VALUES).widen, (grams, costs)))

    def busy_costs(self) -> tuple[np.ndarray, np.ndarray, float]:
        is_seen = self.busy_totals > 0
        backoffs = self.busy_discounts[is_seen] / self.busy_totals[is_seen]
        return (
            self.placement.busy.to_numpy()[is_seen],
            np.log10(backoffs),
            -self.usual_cost,
        )


def train_kneser_ney(
    docs: DataFrame,
    scratch: ScratchSpace,
    order: int = 3,
    *,
    words: int | None = None,
    when_counted: Callable[[], None] = lambda: None,
) -> KneserNeyModel:
    """Train a model on ``docs`` (``doc_id`` and non-null ``text``). With no documents, all texts get the same score.

    Supply an approximate word count as ``words`` to save a scan of ``docs``. ``when_counted`` is called after the last
    scan, so the caller can release its copy of the documents before the model is materialized.
    """
    if order < 2:
        raise ValueError("The order must be at least 2.")
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    words = estimate_word_count(docs) if words is None else words
    shards = _num_shards(docs, words)
    num_passes = _num_passes(words)
    is_hot = f"occurrences > {int(_BUSY_SHARE_OF_SHARD * words / shards)}"
    hot_keys, common_words = _find_frequent_ngrams(
        docs, order - 1, (is_hot, _FREQUENT_GRAMS), ("n = 1", _ABBREVIATED_WORDS)
    )
    hot_keys = pd.Index(np.union1d(hot_keys, np.uint64(_EMPTY)))
    layout = _ShardLayout(
        math.ceil(shards / num_passes),
        num_passes,
        hot_keys,
        DictionaryEncoding(common_words.to_numpy()),
    )
    with ScratchSpace(spark) as local_scratch:
        counts = _adjusted_counts(docs, order, layout, local_scratch)
        when_counted()
        histogram = _count_of_counts(counts, layout)
        smoothing = {
            n: _SmoothingStats.estimate(n, histogram[histogram["n"] == n], layout)
            for n in counts
        }
        # Reserve one vocabulary entry for the unknown word.
        uniform_prob = 1 / (histogram["grams"][histogram["n"] == 1].sum() + 1)
        table = _store_weights(
            spark,
            _weights_by_pass(counts, smoothing, uniform_prob, shards, local_scratch),
            shards,
            scratch,
        )
    log_unknown = math.log10(uniform_prob) + float(smoothing[1].busy_costs()[1].sum())
    return KneserNeyModel(table, shards, order, log_unknown, scratch)


def _num_shards(docs: DataFrame, words: int) -> int:
    return max(get_shuffle_partitions(docs.sparkSession), words // _WORDS_PER_SHARD + 1)


def _num_passes(words: int) -> int:
    return min(words // _WORDS_PER_SWEEP + 1, _MAX_SWEEPS)


def _find_frequent_ngrams(
    docs: DataFrame, order: int, *choices: tuple[str, int]
) -> list[pd.Index]:
    """Return the n-grams repeated most often within chunks. They affect the execution strategy, never the results.

    Each of ``choices`` is a SQL predicate on ``n`` and ``occurrences``, and the maximum number of n-grams to return.
    """

    def count_repeats(chunk: Chunk) -> dict:
        counts_by_order = [
            np.unique(grams, return_counts=True)
            for grams, _ in _extract_ngrams(chunk, order)
        ]
        lengths = np.repeat(
            np.arange(order) + 1, [len(grams) for grams, _ in counts_by_order]
        )
        grams, occurrences = map(np.concatenate, zip(*counts_by_order, strict=True))
        repeated = np.flatnonzero(occurrences > 1)
        return {
            "gram": grams[repeated].view(np.int64),
            "n": lengths[repeated],
            "occurrences": occurrences[repeated],
        }

    grouped = map_chunks(
        docs, count_repeats, "gram bigint, n bigint, occurrences bigint"
    ).groupBy("gram", "n")
    with ScratchSpace(docs.sparkSession) as local_scratch:
        totals = local_scratch.keep(
            grouped.agg(F.sum("occurrences").alias("occurrences"))
        )
        top_grams = [
            most_frequent(totals.where(condition), "occurrences", limit)
            for condition, limit in choices
        ]
        return [
            pd.Index(df.select("gram").toArrow()["gram"].to_numpy().view(np.uint64))
            for df in top_grams
        ]


def _adjusted_counts(
    docs: DataFrame, order: int, layout: _ShardLayout, scratch: ScratchSpace
) -> dict[int, MaterializedParts]:
    """Compute continuation counts (distinct preceding words) for each order and pass, packed as one row per shard.

    Highest-order n-grams use raw occurrence counts instead. So do n-grams at the start of a text, which are left-padded
    and propagate their counts to lower orders until no padding remains.
    """

    def pack_counts(counts: np.ndarray, words: np.ndarray) -> pa.RecordBatch:
        counts, words = _merge_duplicate_ngrams(counts, words)
        return layout.counted(len(words)).pack(layout.by_context(words), counts, *words)

    def count_highest_order(chunk: Chunk) -> pa.RecordBatch:
        tokens, positions = _tokenize(chunk)
        words = [
            np.where(positions >= lag, np.roll(tokens, lag), _EMPTY)[positions > 0]
            for lag in reversed(range(order))
        ]
        return pack_counts(np.ones(len(words[0])), np.array(words))

    def count_suffixes(
        counts: np.ndarray, first_word: np.ndarray, *suffix_words: np.ndarray
    ) -> pa.RecordBatch:
        return pack_counts(
            np.where(first_word == _EMPTY, counts, 1), np.array(suffix_words)
        )

    def merge_counts(partial_counts: DataFrame, packing: ShardCodec) -> DataFrame:
        def merge_shard(rows: pa.Table) -> pa.Table:
            counts, *words = packing.unpack(rows)
            counts, words = _merge_duplicate_ngrams(counts, np.array(words))
            return packing.table(counts, *words, shard=rows["shard"][0].as_py())

        return by_shard(partial_counts, layout.sweeps * layout.shards).applyInArrow(
            merge_shard, packing.schema
        )

    counts_by_order = {}
    partial_counts = map_batches(
        docs,
        lambda batches: map(count_highest_order, chunks(batches)),
        layout.counted(order).schema,
    )
    for n in range(order, 0, -1):
        counts_by_order[n] = scratch.keep_parts(
            merge_counts(partial_counts, layout.counted(n)),
            expr(f"shard div {layout.shards}"),
        )
        if n > 1:
            partial_counts = layout.counted(n).map_rows(
                counts_by_order[n].whole, count_suffixes, layout.counted(n - 1).schema
            )
    return counts_by_order


def _count_of_counts(
    counts: dict[int, MaterializedParts], layout: _ShardLayout
) -> pd.DataFrame:
    """Return the number of ``grams`` and their ``total`` count by order, hot context (or -1) and count capped at 5."""

    def build_histogram(*columns: np.ndarray) -> pa.RecordBatch:
        counts, words = _drop_padded_ngrams(*columns)
        bin_indices = 6 * (
            layout.busy.get_indexer(_hash_ngrams(words[:-1])) + 1
        ) + np.minimum(counts, 5)
        grams = np.bincount(bin_indices)
        totals = np.bincount(bin_indices, counts).astype(np.int64)
        bins = np.flatnonzero(grams) - 6
        sums = {"grams": grams[grams > 0], "total": totals[grams > 0]}
        return pa.record_batch(
            {
                "n": np.full(len(bins), len(words)),
                "busy": bins // 6,
                "times": bins % 6,
                **sums,
            }
        )

    schema = "n bigint, busy bigint, times bigint, grams bigint, total bigint"
    shard_histograms = reduce(
        DataFrame.union,
        [
            layout.counted(n).map_rows(counts[n].whole, build_histogram, schema)
            for n in counts
        ],
    )
    sums = [F.sum(name).alias(name) for name in ("grams", "total")]
    return (
        shard_histograms.groupBy("n", "busy", "times").agg(*sums).toArrow().to_pandas()
    )


def _weights_by_pass(
    counts: dict[int, MaterializedParts],
    smoothing: dict[int, _SmoothingStats],
    uniform_prob: float,
    shards: int,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Yield each pass's weights, partitioned into ``shards``.

    A pass consumes its part of ``counts``. Each result is only valid until the next one is requested.
    """
    spark = counts[1].whole.sparkSession
    layout = smoothing[1].placement
    higher_orders = sorted(counts)[1:]
    reshard_gains = partial(_reshard, _GAINS, shards=shards)

    order_zero = spark.createDataFrame(
        _INTERPOLATED.table(
            np.array([_EMPTY]), np.array([uniform_prob]), *np.zeros((2, 1))
        )
    )
    unigrams = scratch.keep(
        _interpolate(counts[1].whole, smoothing[1], order_zero, smoothing[2].usual_cost)
    )
    hot_costs = pa.Table.from_batches(
        [_pack_values(shards, *smoothing[n].busy_costs()) for n in higher_orders]
    )
    for pass_index in range(layout.sweeps):
        weights = (
            []
            if pass_index
            else [
                reshard_gains(unigrams),
                spark.createDataFrame(hot_costs.combine_chunks()),
            ]
        )
        with ScratchSpace(spark) as local_scratch:
            interpolated = unigrams
            for n in higher_orders:
                cost = smoothing[n + 1].usual_cost if n + 1 in smoothing else None
                with counts[n].use_up(pass_index) as counts_df:
                    interpolated = local_scratch.keep(
                        _interpolate(counts_df, smoothing[n], interpolated, cost)
                    )
                    weights.append(reshard_gains(interpolated))
            yield reduce(DataFrame.union, weights)


def _interpolate(
    counts_df: DataFrame,
    smoothing: _SmoothingStats,
    lower_order: DataFrame,
    cost: float | None,
) -> DataFrame:
    """Join n-grams to their ``lower_order`` suffixes to compute their probability and their gain over backing off.

    Each gain is stored with the default backoff ``cost``, unless the n-gram ends a text. For the highest order,
    ``cost`` is None and probabilities are omitted because nothing backs off to those n-grams. Context backoff costs
    relative to the default are appended as extra gains with zero probability.
    """
    layout = smoothing.placement
    packing = layout.pending(smoothing.n)
    hot_probs = _broadcast_sums(_CHANCES, lower_order, layout.busy)

    def interpolate_shard(pending: pa.Table, lower_order: pa.Table) -> pa.Table:
        (boosts, backoffs, *words), (grams, values, _) = packing.unpack(
            pending
        ), _VALUES.unpack(lower_order)
        words, (grams, values) = np.array(words), _sum_by_key(grams, values)
        suffixes = _hash_ngrams(words[1:])
        shard_probs = pd.Series(values, grams, float)
        suffix_probs = np.fmax(
            *(
                lookup.reindex(suffixes).to_numpy()
                for lookup in (shard_probs, hot_probs.value)
            )
        )
        gram_weights = (
            _hash_ngrams(words),
            np.log10(1 + boosts / suffix_probs),
            np.where(words[-1] == _END, 0, cost or 0.0),
        )
        grams, gains, costs = map(
            np.concatenate, zip(gram_weights, _VALUES.unpack(pending), strict=True)
        )
        if cost is None:
            return _GAINS.table(grams, gains, costs)
        probs = np.pad(
            backoffs * (boosts + suffix_probs), (0, len(grams) - len(suffix_probs))
        )
        return _INTERPOLATED.table(grams, probs, gains, costs)

    group_by_shard = partial(by_shard, shards=layout.shards)
    pending = layout.counted(smoothing.n).map_rows(
        counts_df, smoothing.pending, (packing | _VALUES).schema
    )
    cogrouped = group_by_shard(pending).cogroup(
        group_by_shard(_reshard(_CHANCES, lower_order, layout.shards))
    )
    return cogrouped.applyInArrow(
        interpolate_shard, (_GAINS if cost is None else _INTERPOLATED).schema
    )


def _store_weights(
    spark: SparkSession, parts: Iterable[DataFrame], shards: int, scratch: ScratchSpace
) -> DataFrame:
    """Write the sharded ``parts`` to a single table with one bucket per lookup task."""

    def merge_shard(rows: pa.Table) -> pa.Table:
        grams, values, costs = _VALUES.unpack(rows)
        order = np.lexsort(
            [(grams >> 48).astype(np.uint16), pd.factorize(costs)[0].astype(np.uint8)]
        )
        return _WEIGHTS.table(
            grams[order], values[order], costs[order], shard=rows["shard"][0].as_py()
        )

    merged = (
        by_shard(part, shards).applyInArrow(merge_shard, _WEIGHTS.schema)
        for part in parts
    )
    return scratch.keep_bucketed(merged, "shard", num_tasks_for_shards(spark, shards))


def _pack_values(
    shards: int, grams: np.ndarray, values: np.ndarray, costs: np.ndarray | float = 0
) -> pa.RecordBatch:
    return _VALUES.pack(
        hash_to_shard(grams, shards),
        grams,
        values,
        np.full(len(grams), costs, np.float32),
    )


def _reshard(packing: ShardCodec, table: DataFrame, shards: int) -> DataFrame:
    """Decode n-grams and values from ``table`` with ``packing`` and reshard them by n-gram hash."""
    return packing.map_records(table, partial(_pack_values, shards), _VALUES.schema)


def _broadcast_sums(
    packing: ShardCodec, table: DataFrame, lookup_keys: pd.Index
) -> Broadcast:
    """Broadcast a Series of summed values for a bounded set of n-grams, with 0 for those missing from ``table``."""

    def select_matches(grams: np.ndarray, *terms: np.ndarray) -> pa.RecordBatch:
        indices = lookup_keys.get_indexer(grams)
        hits = np.flatnonzero(indices >= 0)
        return pa.record_batch(
            {
                "place": indices[hits],
                "value": sum(term[hits].astype(float) for term in terms),
            }
        )

    matches = packing.map_records(
        table, select_matches, "place bigint, value double"
    ).toArrow()
    sums = np.bincount(
        matches["place"].to_numpy(), matches["value"].to_numpy(), len(lookup_keys)
    )
    return table.sparkSession.sparkContext.broadcast(
        pd.Series(sums, lookup_keys, float)
    )


def _sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys, followed by each column's per-key sums."""
    codes, unique_indices = factorize_keys(keys)
    return [keys[unique_indices], *(np.bincount(codes, column) for column in columns)]


def _hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Hash n-grams given as one array of words per position."""
    return (
        reduce(lambda acc, word: mix64(acc) + word, words)
        if len(words)
        else np.zeros(words.shape[1], np.uint64)
    )


def _merge_duplicate_ngrams(
    counts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_indices = factorize_keys(_hash_ngrams(words))
    return np.bincount(codes, counts), words.take(unique_indices, axis=1)


def _drop_padded_ngrams(
    counts: np.ndarray, *words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_complete = words[0] != _EMPTY
    return counts[is_complete], np.array([column[is_complete] for column in words])


def _tokenize(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word hashes wrapped in start and end tokens, and each token's position in its text."""
    sizes = chunk.words.sizes + 2
    offsets = sizes_to_offsets(sizes)
    tokens = np.empty(offsets[-1], np.uint64)
    tokens[offsets[:-1]], tokens[offsets[1:] - 1] = _START, _END
    tokens[np.arange(len(chunk.words.owners)) + 2 * chunk.words.owners + 1] = (
        chunk.word_hashes()
    )
    return tokens, positions_in_groups(sizes)


def _extract_ngrams(chunk: Chunk, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the n-gram hashes and their document row indices for each length up to ``order``."""
    tokens, positions = _tokenize(chunk)
    doc_indices = np.repeat(
        np.arange(len(chunk.doc_ids), dtype=np.int32), chunk.words.sizes + 2
    )
    grams = tokens
    grams_by_order = [(tokens, doc_indices)]
    for lag in range(1, order):
        grams = mix64(np.roll(grams, 1)) + tokens
        is_complete = positions >= lag
        grams_by_order.append((grams[is_complete], doc_indices[is_complete]))
    return grams_by_order
