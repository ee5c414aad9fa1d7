"""Pack small records into one row per shard, which is far cheaper to shuffle and store than one row per record."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession

from postlytics.llm.chunks import Batches, to_binary_array, map_batches, split_batch
from postlytics.llm.hashing import sizes_to_offsets

_SHARDS_PER_TASK = 16
_SLICE_BYTES = 4 << 20

# Allocate and free a large, untouched block to raise glibc's dynamic mmap threshold. Otherwise glibc returns freed
# memory to the OS, and workers spend much of their time remapping pages for each shard's arrays.
np.empty(24 << 20, np.uint8)

# (values, offsets) pairs, where the offsets mark the row boundaries within the values.
Parts = list[tuple[np.ndarray, np.ndarray]]


class ColumnEncoding:
    """Lossless encoding of a column as arrays of the given NumPy ``types``. The base class stores one plain array."""

    def __init__(self, *types: type):
        self.types = types

    def encode(self, values: np.ndarray, offsets: np.ndarray) -> Parts:
        return [(values, offsets)]

    def decode(self, *parts: np.ndarray) -> np.ndarray:
        return parts[0]


class DictionaryEncoding(ColumnEncoding):
    """Encode values as 1-based indices into ``dictionary``. Other values get code 0 and are stored separately."""

    def __init__(self, dictionary: np.ndarray):
        super().__init__(np.min_scalar_type(len(dictionary)), dictionary.dtype)
        self._common = pd.Index(dictionary)

    def encode(self, values: np.ndarray, offsets: np.ndarray) -> Parts:
        codes = (
            self._common.get_indexer(values.astype(self._common.dtype, copy=False)) + 1
        )
        rare_indices = np.flatnonzero(codes == 0)
        return [
            (codes, offsets),
            (values[rare_indices], np.searchsorted(rare_indices, offsets)),
        ]

    def decode(self, *parts: np.ndarray) -> np.ndarray:
        codes, rare_values = parts
        values = np.insert(self._common.to_numpy(), 0, 0).take(codes)
        values[np.flatnonzero(codes == 0)] = rare_values
        return values


class RunLengthEncoding(ColumnEncoding):
    """Encode each run of consecutive equal numbers as a value and a run length."""

    def __init__(self, kind: type = np.int64):
        super().__init__(kind, np.int32)

    def encode(self, values: np.ndarray, offsets: np.ndarray) -> Parts:
        is_boundary = np.ones(len(values) + 1, bool)
        is_boundary[1:-1] = values[1:] != values[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return [
            (part, np.searchsorted(boundaries, offsets))
            for part in (values[boundaries[:-1]], np.diff(boundaries))
        ]

    def decode(self, *parts: np.ndarray) -> np.ndarray:
        return np.repeat(*parts)


class SortedHashEncoding(ColumnEncoding):
    """Store the low six bytes of each hash and run-length encode the high two, which compress well when sorted."""

    def __init__(self):
        super().__init__(np.uint32, np.uint16, *RunLengthEncoding(np.uint16).types)

    def encode(self, values: np.ndarray, offsets: np.ndarray) -> Parts:
        return [
            (values, offsets),
            (values >> 32, offsets),
            *RunLengthEncoding().encode(values >> 48, offsets),
        ]

    def decode(self, *parts: np.ndarray) -> np.ndarray:
        low_bits, mid_bits, high_bits, run_lengths = parts
        return (
            np.repeat(high_bits.astype(np.uint64) << 48, run_lengths)
            | mid_bits.astype(np.uint64) << 32
            | low_bits
        )


class ShardCodec:
    """Codec for rows holding a ``shard`` id and binary ``columns``, each defined by a NumPy type or an encoding."""

    def __init__(self, **columns: type | ColumnEncoding):
        self._codings = {
            name: spec if isinstance(spec, ColumnEncoding) else ColumnEncoding(spec)
            for name, spec in columns.items()
        }
        self._parts = [
            f"{name}_{i}"
            for name, encoding in self._codings.items()
            for i in range(len(encoding.types))
        ]
        self.schema = ", ".join(
            ["shard int", *(f"{name} binary" for name in self._parts)]
        )

    def __or__(self, other: ShardCodec) -> ShardCodec:
        """Return a codec with the union of both schemas. Each original codec unpacks its own records from the rows."""
        return ShardCodec(**self._codings, **other._codings)

    def widen(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Align ``rows`` from one of the combined codecs to this schema, filling missing columns with empty bytes."""
        existing_columns = dict(zip(rows.schema.names, rows.columns, strict=True))
        empty_column = pa.repeat(b"", len(rows))
        return pa.record_batch(
            {
                name: existing_columns.get(name, empty_column)
                for name in ["shard", *self._parts]
            }
        )

    def pack(self, shards: np.ndarray | int, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per shard. ``shards`` is either a shard id per record or one id for all."""
        if isinstance(shards, int):
            order = slice(None)
            sizes = np.bincount([shards]) * len(columns[0])
        else:
            order = np.argsort(shards, kind="stable")
            sizes = np.bincount(shards)
        packed = [np.flatnonzero(sizes).astype(np.int32)]
        offsets = sizes_to_offsets(sizes[sizes > 0])
        for encoding, column in zip(self._codings.values(), columns, strict=True):
            for dtype, (values, part_offsets) in zip(
                encoding.types, encoding.encode(column[order], offsets), strict=True
            ):
                values = np.ascontiguousarray(values, dtype)
                packed.append(
                    to_binary_array(
                        values.view(np.uint8), part_offsets * values.itemsize
                    )
                )
        return pa.record_batch(packed, ["shard", *self._parts])

    def table(self, *columns: np.ndarray, shard: int = 0) -> pa.Table:
        """Pack all records into a single-row Arrow table."""
        return pa.table(self.pack(shard, *columns))

    def unpack(self, rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        buffers = (_concat_bytes(rows[name]) for name in self._parts)
        return [
            encoding.decode(
                *[np.frombuffer(next(buffers), dtype) for dtype in encoding.types]
            )
            for encoding in self._codings.values()
        ]

    def map_rows(
        self, rows: DataFrame, transform: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``transform`` to the unpacked arrays of each row."""

        def transform_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
            return (
                transform(*self.unpack(batch.slice(i, 1)))
                for batch in batches
                for i in range(len(batch))
            )

        return map_batches(rows.select(*self._parts), transform_rows, schema)

    def map_records(
        self, rows: DataFrame, transform: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``transform`` to the unpacked records in slices of a few megabytes, which may span several rows."""

        def transform_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_sizes = sum(
                    pc.binary_length(column).to_numpy() for column in batch.columns
                )
                yield from (
                    transform(*self.unpack(part))
                    for part in split_batch(batch, row_sizes, _SLICE_BYTES)
                )

        return map_batches(rows.select(*self._parts), transform_slices, schema)


def _concat_bytes(column: pa.Array | pa.ChunkedArray) -> pa.Buffer | bytes:
    """Concatenate the bytes of all values. This is zero-copy for a single chunk, which is already contiguous."""
    buffers = []
    for chunk in filter(
        len, column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    ):
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(
            offsets, np.int64 if pa.types.is_large_binary(chunk.type) else np.int32
        )
        buffers.append(data[offsets[chunk.offset] : offsets[chunk.offset + len(chunk)]])
    return buffers[0] if len(buffers) == 1 else b"".join(buffers)


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map each hash to a shard id using its high 32 bits."""
    return ((hashes >> 32) * np.uint64(shards) >> 32).astype(np.min_scalar_type(shards))


def num_tasks_for_shards(spark: SparkSession, shards: int) -> int:
    """Return a task count that gives each task only a few shards and avoids leaving cores idle."""
    return max(
        shards // _SHARDS_PER_TASK, min(shards, spark.sparkContext.defaultParallelism)
    )


def by_shard(rows: DataFrame, shards: int) -> GroupedData:
    """Repartition packed rows into :func:`num_tasks_for_shards` partitions and group them by shard."""
    return rows.repartition(
        num_tasks_for_shards(rows.sparkSession, shards), "shard"
    ).groupBy("shard")
