"""Vectorized document processing in NumPy chunks of about 1 MB, avoiding per-word Python loops."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from postlytics.llm.hashing import hash_ranges, sizes_to_offsets, positions_in_groups
from postlytics.llm.shipping import ship_package
from postlytics.session import using_setting

CHUNK_BYTES = 1 << 20

_BATCH_BYTES = 4 * CHUNK_BYTES
_VECTORED_READS = "parquet.hadoop.vectored.io.enabled"

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class ChunkRanges:
    """Ordered ranges within a chunk. The ranges of document ``n`` are at indices ``offsets[n]:offsets[n + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of ranges in each document."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each range's document."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def places(self) -> np.ndarray:
        """The zero-based position of each range within its document."""
        return positions_in_groups(self.sizes)

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per range) by document."""
        return np.bincount(self.owners, values, len(self.sizes))

    def windows(self, width: int, keep_short: bool = False) -> ChunkRanges:
        """Return sliding windows of ``width`` consecutive ranges within each document.

        With ``keep_short``, a non-empty document with fewer ranges gets one window covering all of them.
        """
        counts = np.maximum(
            self.sizes - width + 1, np.minimum(self.sizes, int(keep_short))
        )
        starts = np.repeat(self.offsets[:-1], counts) + positions_in_groups(counts)
        return ChunkRanges(
            starts,
            starts + np.repeat(np.minimum(self.sizes, width), counts),
            sizes_to_offsets(counts),
        )

    def find(self, positions: pa.ListArray) -> np.ndarray:
        """Convert per-document lists of ``positions`` to chunk-level range indices."""
        values, sizes = flatten(positions)
        return np.repeat(self.offsets[:-1], sizes) + values


class Chunk:
    """A batch of ``doc_id`` and ``text`` rows. ``data`` holds each text's UTF-8 bytes followed by a newline."""

    def __init__(self, rows: pa.RecordBatch):
        self.rows = rows
        self.doc_ids = rows["doc_id"].to_numpy()
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        texts = pc.binary_join_element_wise(
            rows["text"].cast(pa.large_binary()), empty, newline
        )
        self.offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        self.data = np.frombuffer(texts.buffers()[2], np.uint8, self.offsets[-1])

    @cached_property
    def lowered(self) -> np.ndarray:
        """``data`` with ASCII letters lowercased."""
        return self.data + (self.data - np.uint8(ord("A")) < 26) * np.uint8(32)

    @cached_property
    def words(self) -> ChunkRanges:
        """The byte ranges of the words, delimited by ASCII whitespace."""
        return self.runs(
            (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)
        )

    def runs(self, mask: np.ndarray) -> ChunkRanges:
        """Return the maximal byte runs where ``mask`` is true. It must be false at the newlines between documents."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return ChunkRanges(starts, ends, np.searchsorted(starts, self.offsets))

    def word_hashes(self, lower: bool = False, seed: int = 0) -> np.ndarray:
        return hash_ranges(
            self.lowered if lower else self.data,
            self.words.starts,
            self.words.ends,
            seed,
        )


def split_batch(
    batch: pa.RecordBatch, row_sizes: np.ndarray, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``target_size``, based on ``row_sizes``. Oversized rows are not split."""
    boundaries = np.flatnonzero(
        np.diff(
            sizes_to_offsets(row_sizes + 1)[:-1] // target_size, prepend=-1, append=-1
        )
    )
    return (batch.slice(start, end - start) for start, end in pairwise(boundaries))


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        yield from map(
            Chunk,
            split_batch(batch, pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES),
        )


@contextmanager
def small_buffers(spark: SparkSession) -> Iterator[None]:
    """Limit off-heap buffers, which Spark neither tracks nor spills, for jobs run within this context.

    Arrow batches are capped at a few megabytes, since the JVM and the Python worker each hold several copies of a
    batch. Oversized rows are not split. Parquet vectored reads are disabled unless the session enables them: on a
    mounted disk, each of their many threads retains a buffer the size of the largest column chunk it has read.
    """
    with (
        using_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
        ),
        using_setting(spark, _VECTORED_READS, spark.conf.get(_VECTORED_READS, "false")),
    ):
        yield


@cache
def _freeze_modules() -> None:
    """Freeze existing objects so that the worker's garbage collection after each task skips loaded modules."""
    gc.freeze()


def map_batches(
    rows: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``transform`` with ``mapInArrow``."""

    def run_transform(batches: Batches) -> Batches:
        _freeze_modules()
        # Workers are reused, and Arrow's pool would retain memory freed by earlier tasks, leaving less for NumPy.
        pa.default_memory_pool().release_unused()
        return transform(batches)

    ship_package(rows.sparkSession)
    return rows.mapInArrow(run_transform, schema)


def map_chunks(
    docs: DataFrame, transform: Callable[[Chunk], dict], schema: str
) -> DataFrame:
    """Apply ``transform``, which returns a dict of columns, to each chunk of ``docs``. Texts must not be null."""
    return map_batches(
        docs,
        lambda batches: (
            pa.record_batch(transform(chunk)) for chunk in chunks(batches)
        ),
        schema,
    )


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list, treating null lists as empty."""
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside the ranges. No two ranges may share a start or an end."""
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
