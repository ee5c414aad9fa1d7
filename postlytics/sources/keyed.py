"""A Parquet table with one row per key, whose write cost scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number, substring_index
from pyspark.sql.types import BooleanType, StructField, StructType

from postlytics.sources.folders import Folder, staging
from postlytics.sources.partitioning import Partitioning
from postlytics.sources.tables import ParquetTable, new_write_id

_TOMBSTONE_COLUMN = "_deleted"
_FOLDERS_PER_COMPACTION = 10


class KeyedTable(ParquetTable):
    """A merge-on-read table: each write commits a delta folder by atomic rename; reads take the latest row per key.

    Each folder is named after its range of writes and supersedes folders within that range. Ten folders with equally
    long ranges are compacted into one, so reads open few folders and a row is rewritten once per tenfold increase in
    writes. Superseded folders are retained until the next compaction for in-flight queries. A key must never move to
    another partition. External tools should read a snapshot, since the table folder also contains superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partitioning: Partitioning,
    ):
        super().__init__(spark, path, schema, partitioning)
        self._file_schema = StructType(
            [*self.schema, StructField(_TOMBSTONE_COLUMN, BooleanType())]
        )
        self._keys = list(keys)

    def read(
        self, partitions: Collection[str] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``.

        If given, ``among`` holds a subset of the key columns and filters rows with a semi join before deduplication.
        """
        predicate = (
            lit(True)
            if partitions is None
            else col(self._partitioning.key).isin(*partitions)
        )
        return self._current(predicate, among)

    def read_since(
        self, start_time: datetime, among: DataFrame | None = None
    ) -> DataFrame:
        """Read rows with a timestamp at or after ``start_time``, pruning earlier partitions."""
        return self._current(self._by_time.is_since(start_time), among)

    def ends_with(self, write_id: str) -> bool:
        """Return whether ``write_id`` identifies the latest write, the only one a stream can retry."""
        return any(
            (self._place(write_range) / f"_write={write_id}").exists()
            for write_range in self._visible()[-1:]
        )

    def upsert(
        self,
        df: DataFrame,
        write_id: str | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Atomically upsert ``df`` and delete the rows in ``deleted``.

        Keys must be unique across both inputs. This is a no-op if the table :meth:`ends_with` this ``write_id``.
        """
        write_id = write_id or new_write_id()
        if self.ends_with(write_id):
            return
        changes_df = df.select(*self.schema.names, lit(False).alias(_TOMBSTONE_COLUMN))
        if deleted is not None:
            changes_df = changes_df.union(deleted.select(*self.schema.names, lit(True)))
        sequence_number = max(
            (write_range.stop for write_range in self._visible()), default=0
        )
        self._add(changes_df, range(sequence_number, sequence_number + 1), write_id)
        while self._is_due(latest_ranges := self._visible()[-_FOLDERS_PER_COMPACTION:]):
            self._merge(latest_ranges)

    def fill_once(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` if it has never been written to."""
        if not self._visible():
            self.upsert(df)

    def compact(self) -> None:
        """Compact all active folders into one so that reads need no shuffle."""
        if len(active_ranges := self._visible()) > 1:
            self._merge(active_ranges)

    def _visible(self) -> list[range]:
        return self.folder.outermost_ranges("writes")

    def _place(self, write_range: range) -> Folder:
        return self.folder / f"writes={write_range.start}-{write_range.stop}"

    def _add(self, changes_df: DataFrame, write_range: range, write_id: str) -> None:
        with staging(self.folder) as staging_folder:
            self._write(changes_df, staging_folder)
            (staging_folder / f"_write={write_id}").create()
            self._install(staging_folder, self._place(write_range))

    @staticmethod
    def _is_due(latest_ranges: list[range]) -> bool:
        return len(latest_ranges) == _FOLDERS_PER_COMPACTION and len(
            latest_ranges[0]
        ) <= len(latest_ranges[-1])

    def _merge(self, ranges: list[range]) -> None:
        for superseded_range in set(self.folder.ranges("writes")).difference(
            self._visible()
        ):
            self._retire(self._place(superseded_range))
        changes_df = self._last_changes(ranges, lit(True), None)
        # Retain tombstones only while an older folder may still contain the deleted rows.
        compacted_df = (
            changes_df.where(~col(_TOMBSTONE_COLUMN))
            if ranges[0].start == 0
            else changes_df
        )
        self._add(
            compacted_df,
            range(ranges[0].start, ranges[-1].stop),
            self._place(ranges[-1]).values("_write")[0],
        )

    def _current(self, predicate: Column, among: DataFrame | None) -> DataFrame:
        return (
            self._last_changes(self._visible(), predicate, among)
            .where(~col(_TOMBSTONE_COLUMN))
            .select(self.schema.names)
        )

    def _last_changes(
        self, ranges: list[range], predicate: Column, among: DataFrame | None
    ) -> DataFrame:
        changes_df = self._scan(
            [self._place(write_range) for write_range in ranges],
            "writes",
            self._partitioning.key,
        ).where(predicate)
        if among is not None:
            changes_df = changes_df.join(among, among.columns, "left_semi")
        if len(ranges) < 2:
            return changes_df
        dedup_window = Window.partitionBy(self._keys).orderBy(
            substring_index("writes", "-", 1).cast("bigint").desc()
        )
        return changes_df.withColumn("_place", row_number().over(dedup_window)).where(
            "_place = 1"
        )
