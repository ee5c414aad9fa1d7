"""Exact substring deduplication using a distributed suffix array.

One suffix per byte would shuffle a hundred times the corpus size. Instead, texts are split into phrases at
content-defined boundaries and the suffix array is built over those phrases. The result is still byte-exact:

1. Each minimum-length *window* is assigned to an *anchor*, the minimizer of its leading bytes. Identical windows
   have anchors at the same offsets, so they share the complete phrases between those anchors, called their *core*.
2. A unique phrase cannot be part of a duplicate, so only runs of the remaining phrases are suffix-sorted.
3. Suffixes that start with the same core sort next to each other. A window is a duplicate if the common prefix
   with an adjacent suffix covers it, and unique if no adjacent suffix shares its core.
4. The rest are boundary windows, where an adjacent suffix shares the core but does not cover the whole window.
   These are compared by 128-bit fingerprints. If such a window occurs elsewhere, it also occurs at the boundary
   of a run of adjacent suffixes that cover it, where it is fingerprinted as well.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, lag, octet_length, size

from postlytics.llm.chunks import (
    Chunk,
    to_binary_array,
    to_list_array,
    range_mask,
    flatten,
    map_chunks,
)
from postlytics.llm.count_min import HashedItems, estimate_repeats
from postlytics.llm.documents import join_by_id, select_texts
from postlytics.llm.hashing import hash_ranges, hash_windows, mix64, sizes_to_offsets
from postlytics.llm.suffix_array import rank_suffixes
from postlytics.sources.scratch import ScratchSpace

_LEVELS = 2
# Number of leading phrases used to sort and compare suffixes. Windows with more phrases are fingerprinted instead.
_PREFIX_PHRASES = 3**_LEVELS
_SUFFIXES_PER_BLOCK = 1024
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_PHRASES_SCHEMA = "doc_id bigint, names array<bigint>, leads array<bigint>, ends array<int>, owned_until array<int>"


def remove_repeated_spans(
    docs: DataFrame, scratch: ScratchSpace, min_bytes: int = 400
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    All occurrences are removed, even if they overlap or are in the same document. Matches never cross documents.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``start`` and ``end`` byte offsets, and the
    ``kept`` bytes, which are binary because a span may end mid-character. Texts shorter than ``min_bytes``, including
    null or empty ones, are left intact. Other identical texts with different ids all become empty. For null or
    duplicate ids, extra columns and empty tables, see :mod:`postlytics.llm.documents`.
    """
    if min_bytes < 4:
        raise ValueError("Repeats must be at least four bytes long.")
    docs = select_texts(docs)
    shape = _MinimizerParams(min_bytes)
    with ScratchSpace(docs.sparkSession) as local_scratch:
        eligible_docs = docs.where(octet_length("text") >= min_bytes)
        phrases = local_scratch.keep(
            map_chunks(
                eligible_docs,
                partial(_split_into_phrases, shape=shape),
                _PHRASES_SCHEMA,
            )
        )
        ranks = rank_suffixes(
            local_scratch.keep(_runs_of_repeated_phrases(phrases)),
            ["doc_id", "run"],
            _LEVELS,
            local_scratch,
        )
        window_ranges = scratch.keep(
            _classify_windows(
                _compare_adjacent_suffixes(ranks, phrases), phrases, shape
            )
        )

    fingerprints = map_chunks(
        join_by_id(
            docs,
            window_ranges.where(size("edge_starts") > 0).drop(
                "sure_starts", "sure_ends"
            ),
        ),
        partial(_fingerprint_boundary_windows, length=min_bytes),
        "high bigint, low bigint, doc_id bigint, start int",
    )
    fingerprint_counts = fingerprints.groupBy("high", "low").agg(
        count("*"), F.min("doc_id"), F.min("start")
    )
    unique_windows = fingerprint_counts.toDF(
        "high", "low", "count", "doc_id", "start"
    ).where("count = 1")
    unique_windows = scratch.keep(
        unique_windows.groupBy("doc_id").agg(
            collect_list("start").alias("unique_edges")
        )
    )
    return map_chunks(
        join_by_id(docs, join_by_id(window_ranges, unique_windows, "left"), "left"),
        partial(_remove_duplicate_spans, length=min_bytes),
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary",
    )


@dataclass(frozen=True)
class _MinimizerParams:
    """Minimizer settings: among ``choices`` consecutive positions, the anchor has the lowest ``gram``-byte hash."""

    length: int

    @property
    def gram(self) -> int:
        return self.length // 4

    @property
    def choices(self) -> int:
        return self.length // 3

    @property
    def reach(self) -> int:
        """The number of bytes that determine one minimizer."""
        return self.choices + self.gram - 1


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _split_into_phrases(chunk: Chunk, shape: _MinimizerParams) -> dict:
    """Split texts into phrases, each spanning from its anchor to the end of the next anchor's n-gram.

    Each anchor is assigned the windows that start between the previous anchor's ``owned_until`` and its own. Its
    *lead* is the bytes from the start of the first such window to the anchor.
    """
    gram_hashes = _sliding_reduce(
        chunk.data.astype(np.uint32),
        shape.gram,
        lambda a, b: (a ^ a >> 15) * _GRAM_MULTIPLIER + b,
    )
    sort_keys = (gram_hashes * _GRAM_MULTIPLIER).astype(np.uint64) << 32 | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    minimizers = _sliding_reduce(sort_keys, shape.choices, np.minimum).astype(np.uint32)

    lead_starts = np.union1d(
        np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, chunk.offsets[:-1]
    )
    doc_idx = np.searchsorted(chunk.offsets, lead_starts, "right") - 1
    in_bounds = lead_starts + shape.reach < chunk.offsets[doc_idx + 1]
    lead_starts = lead_starts[in_bounds]
    doc_idx = doc_idx[in_bounds]

    anchors = minimizers[lead_starts].astype(np.int64)
    text_starts = chunk.offsets[doc_idx]
    text_ends = chunk.offsets[doc_idx + 1] - 1
    is_last = np.diff(doc_idx, append=-1) != 0
    ends = np.where(is_last, text_ends, np.roll(anchors, -1) + shape.gram)
    owned_until = np.where(
        is_last, text_ends - shape.reach + 1, np.roll(lead_starts, -1)
    )
    offsets = np.searchsorted(lead_starts, chunk.offsets)
    return {
        "doc_id": chunk.doc_ids,
        "names": to_list_array(
            hash_ranges(chunk.data, anchors, ends).view(np.int64), offsets
        ),
        "leads": to_list_array(
            hash_ranges(chunk.data, lead_starts, anchors).view(np.int64), offsets
        ),
        "ends": to_list_array((ends - text_starts).astype(np.int32), offsets),
        "owned_until": to_list_array(
            (owned_until - text_starts).astype(np.int32), offsets
        ),
    }


def _read_phrase_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[HashedItems]:
    for batch in batches:
        hashes, sizes = flatten(batch["names"])
        yield HashedItems(batch["doc_id"].to_numpy(), sizes, hashes.view(np.uint64))


def _runs_of_repeated_phrases(phrases: DataFrame) -> DataFrame:
    hashes = phrases.select("doc_id", "names")
    candidates = estimate_repeats(
        hashes, _read_phrase_hashes, hashes.agg(F.sum(size("names"))).first()[0] or 0
    )
    return (
        hashes.join(candidates, "doc_id")
        .selectExpr("doc_id", "names", "posexplode(places) AS (earlier, position)")
        .selectExpr(
            "doc_id",
            "position - earlier AS run",
            "position",
            "names[position] AS symbol",
        )
    )


def _compare_adjacent_suffixes(ranks: DataFrame, phrases: DataFrame) -> DataFrame:
    """For both suffixes of each adjacent pair, return the common prefix length in phrases and whether leads match."""
    suffixes = ranks.join(phrases, "doc_id").selectExpr(
        "rank",
        f"struct(doc_id, position, leads[position] AS lead, slice(names, position + 1, {_PREFIX_PHRASES}) AS prefix) a",
        # Copy each block's last suffix into the next block so that pairs spanning a block boundary are compared.
        f"explode(sequence(rank div {_SUFFIXES_PER_BLOCK}, (rank + 1) div {_SUFFIXES_PER_BLOCK})) AS block",
    )
    pairs = suffixes.select(
        "a", lag("a").over(Window.partitionBy("block").orderBy("rank")).alias("b")
    )
    mismatches = [
        f"if(get(a.prefix, {n}) = get(b.prefix, {n}), NULL, {n})"
        for n in range(_PREFIX_PHRASES)
    ]
    return pairs.selectExpr(
        "stack(2, a.doc_id, a.position, b.doc_id, b.position) AS (doc_id, position)",
        f"coalesce({', '.join(mismatches)}, {_PREFIX_PHRASES}) AS shared",
        "a.lead = b.lead AS has_same_lead",
    ).where("shared > 0")


def _classify_windows(
    matches: DataFrame, phrases: DataFrame, shape: _MinimizerParams
) -> DataFrame:
    """Return each document's window start ranges for confirmed duplicates (``sure``) and match boundaries (``edge``)."""
    last_shared_anchor = f"if(shared = {_PREFIX_PHRASES}, size(ends), least(position + shared + 1, size(ends)))"
    match_bounds = matches.join(phrases, "doc_id").selectExpr(
        "doc_id",
        "coalesce(get(owned_until, position - 1), 0) AS first",
        f"if(has_same_lead, ends[position + shared - 1] - {shape.length - 1}, 0) AS covered_until",
        "greatest(first, least(owned_until[position], covered_until)) AS sure_end",
        f"element_at(owned_until, {last_shared_anchor}) - {shape.length - shape.reach} AS core_shared_until",
        "least(owned_until[position], core_shared_until) AS edge_end",
    )
    anchor_bounds = match_bounds.groupBy("doc_id", "first").agg(
        expr("max(sure_end) AS sure_end"),
        expr("min(sure_end) FILTER (WHERE sure_end < edge_end) AS edge_start"),
        expr("max(edge_end) FILTER (WHERE sure_end < edge_end) AS edge_end"),
    )
    return anchor_bounds.groupBy("doc_id").agg(
        expr("collect_list(first) FILTER (WHERE first < sure_end) AS sure_starts"),
        expr("collect_list(sure_end) FILTER (WHERE first < sure_end) AS sure_ends"),
        expr("collect_list(edge_start) AS edge_starts"),
        expr("collect_list(edge_end) AS edge_ends"),
    )


def _absolute_positions(chunk: Chunk, column: str) -> np.ndarray:
    positions, sizes = flatten(chunk.rows[column])
    return np.repeat(chunk.offsets[:-1], sizes) + positions


def _window_start_mask(chunk: Chunk, kind: str) -> np.ndarray:
    return range_mask(
        _absolute_positions(chunk, f"{kind}_starts"),
        _absolute_positions(chunk, f"{kind}_ends"),
        len(chunk.data),
    )


def _fingerprint_boundary_windows(chunk: Chunk, length: int) -> dict:
    starts = np.flatnonzero(_window_start_mask(chunk, "edge"))
    byte_idx = np.flatnonzero(range_mask(starts, starts + length, len(chunk.data)))
    data = chunk.data[byte_idx]
    packed_starts = np.searchsorted(byte_idx, starts)
    high, low = (
        hash_windows(mix64(data, seed), packed_starts, packed_starts + length, seed)
        for seed in (1, 2)
    )
    doc_idx = np.searchsorted(chunk.offsets, starts, "right") - 1
    return {
        "high": high.view(np.int64),
        "low": low.view(np.int64),
        "doc_id": chunk.doc_ids[doc_idx],
        "start": (starts - chunk.offsets[doc_idx]).astype(np.int32),
    }


def _remove_duplicate_spans(chunk: Chunk, length: int) -> dict:
    is_boundary_duplicate = _window_start_mask(chunk, "edge")
    is_boundary_duplicate[_absolute_positions(chunk, "unique_edges")] = False
    duplicate_runs = chunk.runs(
        is_boundary_duplicate | _window_start_mask(chunk, "sure")
    )
    is_removed = range_mask(
        duplicate_runs.starts, duplicate_runs.ends + length - 1, len(chunk.data)
    )

    spans = chunk.runs(is_removed)
    n_bytes = np.diff(chunk.offsets) - 1
    bounds = [
        bound - chunk.offsets[spans.owners] for bound in (spans.starts, spans.ends)
    ]
    is_removed[chunk.offsets[1:] - 1] = True
    return {
        "doc_id": chunk.doc_ids,
        "n_bytes": n_bytes,
        "spans": to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), spans.offsets
        ),
        "kept": to_binary_array(
            chunk.data[~is_removed],
            sizes_to_offsets(n_bytes - spans.sum(spans.ends - spans.starts)),
        ),
    }
