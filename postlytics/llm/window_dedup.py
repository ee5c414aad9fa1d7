"""Sliding-window passage deduplication that keeps the first occurrence, with a count-min sketch prefilter."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from postlytics.llm.chunks import Chunk, to_binary_array, chunks, range_mask, map_chunks
from postlytics.llm.count_min import HashedItems, estimate_repeats
from postlytics.llm.documents import estimate_word_count, join_by_id, select_texts
from postlytics.llm.hashing import hash_windows, sizes_to_offsets
from postlytics.sources.scratch import ScratchSpace


def remove_repeated_windows(
    docs: DataFrame, scratch: ScratchSpace, window_words: int = 20
) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window in the corpus.

    Windows are ordered by ``doc_id``, then by position, and are compared on the original input.
    A count-min sketch first filters out unique windows. It never undercounts, so grouping the remaining
    candidates by 128-bit fingerprint finds every duplicate.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by single spaces. Texts
    shorter than a window, including null or empty ones, keep all their words. Among identical texts, the smallest id
    keeps its words. For null or duplicate ids, extra columns and empty tables, see :mod:`postlytics.llm.documents`.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    docs = select_texts(docs)
    candidates = estimate_repeats(
        docs,
        partial(_read_window_hashes, width=window_words),
        estimate_word_count(docs),
    )
    candidates = scratch.keep(candidates.select("doc_id", "places"))

    fingerprints = map_chunks(
        join_by_id(docs, candidates),
        partial(_fingerprint_windows, width=window_words),
        "high bigint, low bigint, doc_id bigint, place int",
    )
    first_seen = fingerprints.groupBy("high", "low").agg(
        F.min(struct("doc_id", "place")).alias("first")
    )
    first_seen = scratch.keep(
        first_seen.groupBy("first.doc_id").agg(
            collect_list("first.place").alias("firsts")
        )
    )

    deduplicated = map_chunks(
        join_by_id(docs, join_by_id(candidates, first_seen, "left"), "left"),
        partial(_remove_duplicate_windows, width=window_words),
        "doc_id bigint, n_words bigint, n_removed bigint, text binary",
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _read_window_hashes(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[HashedItems]:
    for chunk in chunks(batches):
        windows = chunk.words.windows(width)
        yield HashedItems(
            chunk.doc_ids,
            windows.sizes,
            hash_windows(chunk.word_hashes(), windows.starts, windows.ends),
        )


def _fingerprint_windows(chunk: Chunk, width: int) -> dict:
    starts = chunk.words.find(chunk.rows["places"])
    high, low = (
        hash_windows(chunk.word_hashes(seed=seed), starts, starts + width, seed)
        for seed in (1, 2)
    )
    return {
        "high": high.view(np.int64),
        "low": low.view(np.int64),
        "doc_id": chunk.doc_ids[chunk.words.owners[starts]],
        "place": chunk.words.places[starts].astype(np.int32),
    }


def _remove_duplicate_windows(chunk: Chunk, width: int) -> dict:
    words = chunk.words
    is_duplicate = np.zeros(len(words.starts), bool)
    is_duplicate[words.find(chunk.rows["places"])] = True
    is_duplicate[words.find(chunk.rows["firsts"])] = False
    duplicate_starts = np.flatnonzero(is_duplicate)
    is_removed = range_mask(
        duplicate_starts, duplicate_starts + width, len(words.starts)
    )

    # Reuse the byte after each remaining word as the space separator, except after a document's last word.
    doc_idx = words.owners[~is_removed]
    starts = words.starts[~is_removed]
    ends = words.ends[~is_removed]
    text_bytes = chunk.data.copy()
    text_bytes[ends] = ord(" ")
    ends = ends + (np.diff(doc_idx, append=-1) == 0)
    lengths = np.bincount(doc_idx, ends - starts, len(chunk.doc_ids))
    return {
        "doc_id": chunk.doc_ids,
        "n_words": words.sizes,
        "n_removed": words.sum(is_removed).astype(np.int64),
        "text": to_binary_array(
            text_bytes[range_mask(starts, ends, len(text_bytes))],
            sizes_to_offsets(lengths),
        ),
    }
