"""A corpus-wide count-min sketch that finds potentially repeated items in each document.

A fixed-size sketch saturates as the corpus grows, and one that grows with it cannot be broadcast. This sketch is
therefore sharded by hash, with one shard per million items. Each partition sends a sparse local sketch containing
only the keys it saw; each shard merges these into its counters and returns the estimates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from postlytics.llm.chunks import to_list_array, map_batches
from postlytics.llm.hashing import mix64, sizes_to_offsets, positions_in_groups
from postlytics.session import get_shuffle_partitions

_ITEMS_PER_SHARD = 1 << 20
_COUNTERS_PER_ITEM = 8
_DEPTH = 2
_MAX_CACHED_KEYS = 1 << 20

_QUERY_SCHEMA = "shard int, doc_id array<bigint>, place array<int>, key array<int>, weight array<tinyint>"
_ESTIMATE_SCHEMA = (
    "shard int, doc_id array<bigint>, place array<int>, count array<tinyint>"
)
_REPEATS_SCHEMA = "doc_id bigint, places array<int>, counts array<tinyint>"


class HashedItems(NamedTuple):
    """Item ``hashes`` concatenated in document order, with each document's item count in ``sizes``."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    hashes: np.ndarray


ItemReader = Callable[[Iterable[pa.RecordBatch]], Iterator[HashedItems]]


def estimate_repeats(
    docs: DataFrame, read_items: ItemReader, expected_items: int, ceiling: int = 2
) -> DataFrame:
    """Return, per ``doc_id``, the sorted positions (``places``) and ``counts`` of items estimated to repeat.

    Estimates are capped at ``ceiling``. Up to the cap they never undercount, and equal items get equal estimates.
    Documents without such items are omitted. ``expected_items`` is only used to size the sketch.
    """
    if not 2 <= ceiling <= np.iinfo(np.int8).max:
        raise ValueError("The ceiling must lie between 2 and 127.")
    shards = max(
        get_shuffle_partitions(docs.sparkSession),
        expected_items // _ITEMS_PER_SHARD + 1,
    )
    width_bits = (_COUNTERS_PER_ITEM * max(expected_items // shards, 1)).bit_length()

    def query_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_and_query_sketches(batches, shards, width_bits, ceiling)

    # Shard routing depends on row order, so sort to keep task retries deterministic.
    sorted_docs = docs.sortWithinPartitions("doc_id")
    queries = map_batches(
        sorted_docs,
        lambda batches: _sketch_partition(read_items(batches), shards, ceiling),
        _QUERY_SCHEMA,
    )
    estimates = queries.groupBy("shard").applyInArrow(query_shard, _ESTIMATE_SCHEMA)
    return estimates.groupBy("shard").applyInArrow(_group_by_document, _REPEATS_SCHEMA)


def _pack_by_shard(
    records: pa.RecordBatch, hashes: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Pack records into one row of arrays per shard, which is far cheaper to shuffle than one row per record."""
    shard_ids = ((hashes >> 32) * np.uint64(shards) >> 32).astype(
        np.min_scalar_type(shards)
    )
    sorted_records = records.take(np.argsort(shard_ids, kind="stable"))
    unique_shards, sizes = np.unique(shard_ids.astype(np.int32), return_counts=True)
    list_cols = {
        name: to_list_array(sorted_records[name], sizes_to_offsets(sizes))
        for name in records.column_names
    }
    return pa.record_batch({"shard": unique_shards, **list_cols})


def _unpack(batch: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].flatten() for name in batch.column_names if name != "shard"}
    )


def _sketch_partition(
    chunks: Iterator[HashedItems], shards: int, ceiling: int
) -> Iterator[pa.RecordBatch]:
    """Route each item to its shard by hash until its local count reaches ``ceiling``.

    Further occurrences of a hot key get weight 0, meaning saturated, and are spread across all shards to avoid skew.
    """
    cached_hashes = np.zeros(_MAX_CACHED_KEYS, np.uint64)
    cached_counts = np.zeros(_MAX_CACHED_KEYS, np.int64)
    for items in chunks:
        codes, uniques = pd.factorize(items.hashes)
        slots = uniques % _MAX_CACHED_KEYS
        old_counts = np.where(cached_hashes[slots] == uniques, cached_counts[slots], 0)
        new_counts = old_counts + np.bincount(codes)
        to_cache = new_counts > np.maximum(cached_counts[slots], 1)
        cached_hashes[slots[to_cache]], cached_counts[slots[to_cache]] = (
            uniques[to_cache],
            new_counts[to_cache],
        )

        weights = (new_counts < ceiling).astype(np.int8)[codes]
        first_occurrences = np.flatnonzero(
            np.diff(np.maximum.accumulate(codes), prepend=-1)
        )
        weights[first_occurrences[(old_counts < ceiling) & (new_counts >= ceiling)]] = (
            ceiling
        )

        doc_ids = np.repeat(items.doc_ids, items.sizes)
        positions = positions_in_groups(items.sizes)
        keys = items.hashes.astype(np.int32)
        records = pa.record_batch(
            {
                "doc_id": doc_ids,
                "place": positions.astype(np.int32),
                "key": keys,
                "weight": weights,
            }
        )
        yield _pack_by_shard(
            records,
            np.where(
                weights > 0, items.hashes, np.repeat(mix64(items.doc_ids), items.sizes)
            ),
            shards,
        )


def _merge_and_query_sketches(
    batches: Iterable[pa.RecordBatch], shards: int, width_bits: int, ceiling: int
) -> Iterator[pa.RecordBatch]:
    """Merge partition sketches into one shard's counters and yield the estimates for repeated items.

    Estimates that reach ``ceiling`` are final and emitted immediately, so hot keys do not accumulate in memory.
    """
    counters = np.zeros((_DEPTH, 1 << width_bits), np.uint32)

    def locate_counters(
        records: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys = records["key"].to_numpy()
        return (
            (row, (mix64(keys, depth) >> (64 - width_bits)).view(np.int64))
            for depth, row in enumerate(counters)
        )

    def pack_estimates(
        records: pa.RecordBatch, counts: np.ndarray, min_count: int
    ) -> pa.RecordBatch:
        repeats = (
            records.select(["doc_id", "place"])
            .append_column("count", pa.array(counts))
            .filter(counts >= min_count)
        )
        return _pack_by_shard(repeats, mix64(repeats["doc_id"].to_numpy()), shards)

    pending = None
    for records in map(_unpack, batches):
        for row, columns in locate_counters(records):
            np.add.at(row, columns, records["weight"].to_numpy().astype(np.uint32))
        pending = records if pending is None else pa.concat_batches([pending, records])
        estimates = np.minimum.reduce(
            [row[columns] for row, columns in locate_counters(pending)], initial=ceiling
        )
        estimates = np.where(
            pending["weight"].to_numpy() > 0, estimates, ceiling
        ).astype(np.int8)
        yield pack_estimates(pending, estimates, ceiling)
        pending, estimates = (
            pending.filter(estimates < ceiling),
            estimates[estimates < ceiling],
        )
    if pending is not None:
        yield pack_estimates(pending, estimates, 2)


def _group_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = pa.concat_batches([_unpack(batch) for batch in batches])
    codes, doc_ids = pd.factorize(records["doc_id"].to_numpy())
    records = records.take(np.argsort((codes << 32) | records["place"].to_numpy()))
    offsets = sizes_to_offsets(np.bincount(codes))
    positions = to_list_array(records["place"], offsets)
    counts = to_list_array(records["count"], offsets)
    yield pa.record_batch({"doc_id": doc_ids, "places": positions, "counts": counts})
