"""Training a maximum-entropy language model on a whole corpus, and scoring documents with it.

Tokens are the words with A to Z in lower case, and one end per document. The most frequent ones have a slot of the
:class:`SlotModel` to themselves. All others share slots by their first two bytes, and divide a slot's probability by
their add-one counts; one more unit in each such slot stands for its unknown words. Words are told apart by 64-bit
hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log10,
    pmod,
    xxhash64,
    zeroifnull,
)

from postlytics.llm.bounded import most_frequent
from postlytics.llm.chunks import Chunk, to_list_array, chunks, map_chunks
from postlytics.llm.documents import select_texts
from postlytics.llm.hashing import mix64, sizes_to_offsets, positions_in_groups
from postlytics.llm.maxent import SLOTS, WIDTH, SlotModel, TokenBatch
from postlytics.operators.skew import salted_join
from postlytics.sources.scratch import ScratchSpace

_DEDICATED_SLOTS = SLOTS // 2
_END_TOKEN = np.uint64(1)
_DELTA_COLUMNS = [f"change_{column}" for column in range(WIDTH)]
_PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, log_counts double, log_shares double, n_rare bigint, rare array<bigint>"


@dataclass(frozen=True)
class FrequentWords:
    """The most frequent words, in descending order of count. The size is bounded, so it is safe to broadcast."""

    hashes: np.ndarray
    counts: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)

    def read(self, chunk: Chunk) -> tuple[TokenBatch, np.ndarray]:
        """Return a chunk's tokens and their training counts, with 0 for tokens that are not frequent words."""
        hashes, shared_slots = _tokenize(chunk)
        ranks = self._index.get_indexer(hashes)
        slots = np.where((ranks >= 0) & (ranks < _DEDICATED_SLOTS), ranks, shared_slots)
        return (
            TokenBatch(hashes, slots, positions_in_groups(chunk.words.sizes + 1)),
            np.append(self.counts, 0)[ranks],
        )


@dataclass(frozen=True)
class LanguageModel:
    """``vocabulary`` holds each training ``word``'s ``count``; only the most frequent are collected to the driver."""

    vocabulary: DataFrame
    frequent: FrequentWords
    slots: SlotModel
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """Return each ``doc_id`` with ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities.

        ``score`` comes from this model and ``base_score`` from an add-one unigram baseline. A null or empty text is
        scored as a single end token. For null or duplicate ids, extra columns and empty tables, see
        :mod:`postlytics.llm.documents`.
        """
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.frequent, self.slots)
        )
        partial_scores = map_chunks(
            select_texts(docs),
            lambda chunk: _score_chunk(chunk, *model_broadcast.value),
            _PARTIAL_SCORES_SCHEMA,
        )
        partial_scores = scratch.keep(partial_scores)
        model_broadcast.destroy()

        rare_words = partial_scores.select("doc_id", explode("rare").alias("word"))
        rare_word_stats = (
            salted_join(rare_words, self.vocabulary, ["word"])
            .groupBy("doc_id")
            .agg(
                count("*").alias("rare_known"),
                F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
            )
        )
        log_counts = col("log_counts") + zeroifnull("rare_log_counts")
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        return partial_scores.join(rare_word_stats, "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - col("n_rare") + zeroifnull("rare_known")).alias(
                "n_known"
            ),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            (log_counts + col("log_shares")).alias("score"),
        )


def train_language_model(
    docs: DataFrame,
    scratch: ScratchSpace,
    num_updates: int = 2,
    frequent_words: int = 1 << 19,
) -> LanguageModel:
    """Train for one epoch over ``docs``, split into ``num_updates`` rounds. With no documents, all words are unknown.

    In each round, every task starts from the same weights and takes gradient steps on its own partition. Spark then
    averages the tasks' deltas for each weight row, weighted by visit count. The top ``frequent_words`` words are
    broadcast and the rest are joined, which affects the cost of scoring but not the scores.
    """
    if num_updates < 1 or frequent_words < _DEDICATED_SLOTS:
        raise ValueError(
            f"Training needs at least one update and {_DEDICATED_SLOTS} frequent words."
        )
    docs = select_texts(docs)
    partial_counts = map_chunks(
        docs, _count_chunk, "word bigint, slot bigint, count bigint"
    )
    vocabulary = scratch.keep(
        partial_counts.groupBy("word", "slot").agg(F.sum("count").alias("count"))
    )
    dedicated_words = vocabulary.orderBy(desc("count"), "word").limit(_DEDICATED_SLOTS)
    top_words = (
        most_frequent(vocabulary, "count", frequent_words)
        .union(dedicated_words)
        .distinct()
        .toArrow()
    )
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    frequent = FrequentWords(
        top_words["word"].to_numpy().view(np.uint64), top_words["count"].to_numpy()
    )

    slot_totals = (
        vocabulary.groupBy("slot")
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
        .collect()
    )
    masses = (np.arange(SLOTS) >= _DEDICATED_SLOTS).astype(float)
    for row in slot_totals:
        masses[row.slot] += row.tokens + row.words
    dedicated_masses = frequent.counts[:_DEDICATED_SLOTS] + 1
    masses[: len(dedicated_masses)] = dedicated_masses
    np.subtract.at(
        masses, top_words["slot"].to_numpy()[:_DEDICATED_SLOTS], dedicated_masses
    )

    slot_model = SlotModel.untrained(masses)
    for update_index in range(num_updates):
        _update_weights(
            slot_model,
            frequent,
            docs.where(pmod(xxhash64("doc_id"), num_updates) == update_index),
        )
    totals = sum(row.tokens for row in slot_totals), sum(
        row.words for row in slot_totals
    )
    return LanguageModel(vocabulary.drop("slot"), frequent, slot_model, *totals)


def _tokenize(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's hash and the shared slot it uses if it has no dedicated slot."""
    words = chunk.words
    prefixes = chunk.lowered[words.starts].astype(np.int64) << 8
    prefixes |= np.where(
        words.ends - words.starts > 1, chunk.lowered[words.starts + 1], 0
    )
    slots = _DEDICATED_SLOTS + (mix64(prefixes) % (SLOTS - _DEDICATED_SLOTS)).view(
        np.int64
    )
    doc_ends = words.offsets[1:]
    return np.insert(chunk.word_hashes(lower=True), doc_ends, _END_TOKEN), np.insert(
        slots, doc_ends, _DEDICATED_SLOTS
    )


def _count_chunk(chunk: Chunk) -> dict:
    hashes, slots = _tokenize(chunk)
    codes, distinct_hashes = pd.factorize(hashes)
    word_slots = np.empty(len(distinct_hashes), np.int64)
    word_slots[codes] = slots
    return {
        "word": distinct_hashes.view(np.int64),
        "slot": word_slots,
        "count": np.bincount(codes),
    }


def _update_weights(
    slot_model: SlotModel, frequent: FrequentWords, docs: DataFrame
) -> None:
    dedicated_words = FrequentWords(
        frequent.hashes[:_DEDICATED_SLOTS], frequent.counts[:_DEDICATED_SLOTS]
    )
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (dedicated_words, slot_model)
    )
    schema = ", ".join(
        ["row bigint", "visits double", *(f"{name} float" for name in _DELTA_COLUMNS)]
    )
    weighted_means = [
        (F.sum(col(name) * col("visits")) / F.sum("visits")).cast("float").alias(name)
        for name in _DELTA_COLUMNS
    ]
    mean_deltas = (
        docs.mapInArrow(partial(_train_partition, shared=model_broadcast), schema)
        .groupBy("row")
        .agg(F.sum("visits").alias("total_visits"), *weighted_means)
        .toArrow()
    )
    model_broadcast.destroy()
    rows = mean_deltas["row"].to_numpy()
    slot_model.visits[rows] += mean_deltas["total_visits"].to_numpy()
    slot_model.weights[rows] += np.column_stack(
        [mean_deltas[name].to_numpy() for name in _DELTA_COLUMNS]
    )


def _train_partition(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    frequent, initial_model = shared.value
    local_model = initial_model.copy()
    for chunk in chunks(batches):
        local_model.learn(frequent.read(chunk)[0])
    rows = np.flatnonzero(local_model.visits > initial_model.visits)
    deltas = dict(
        zip(
            _DELTA_COLUMNS,
            (local_model.weights[rows] - initial_model.weights[rows]).T,
            strict=True,
        )
    )
    yield pa.record_batch(
        {
            "row": rows,
            "visits": local_model.visits[rows] - initial_model.visits[rows],
            **deltas,
        }
    )


def _score_chunk(chunk: Chunk, frequent: FrequentWords, slot_model: SlotModel) -> dict:
    """Return each document's partial scores and the ``rare`` tokens that still need a vocabulary table lookup."""
    tokens, counts = frequent.read(chunk)
    doc_starts = sizes_to_offsets(chunk.words.sizes + 1)[:-1]
    log_shares = slot_model.log10_probabilities(tokens) - np.log10(
        slot_model.masses[tokens.slots]
    )
    n_rare = np.add.reduceat(counts == 0, doc_starts, dtype=np.int64)
    return {
        "doc_id": chunk.doc_ids,
        "n_tokens": chunk.words.sizes + 1,
        "log_counts": np.add.reduceat(np.log10(counts + 1), doc_starts),
        "log_shares": np.add.reduceat(log_shares, doc_starts),
        "n_rare": n_rare,
        "rare": to_list_array(
            tokens.hashes[counts == 0].view(np.int64), sizes_to_offsets(n_rare)
        ),
    }
