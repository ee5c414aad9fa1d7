"""Parquet tables with fault-tolerant writes that are safe to retry.

Each write is staged in a hidden directory and committed by a rename once complete, so readers never
see a partial write. Each table assumes a single writer at a time.
"""

from __future__ import annotations

import itertools
import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from postlytics.sources.folders import Folder, OwnedFolder, staging
from postlytics.sources.partitioning import TimePartitioning, Partitioning

# Minimum number of tasks per partition in a rebalanced write. Large partitions are split across more.
_MIN_WRITERS = 8


def new_write_id() -> str:
    """Generate an ID for a one-off write. Streams append a dash and the batch number to their write IDs."""
    return f"w{time.time_ns()}"


class ParquetTable:
    """Base table. ``rebalance`` shuffles writes by partition, which helps when each task spans many partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning | None = None,
        rebalance: bool = True,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = self._file_schema = StructType.fromDDL(schema)
        self._partitioning = partitioning
        self._rebalance = rebalance
        self._written: dict[str, OwnedFolder] = {}

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values in ``rows``."""
        return [
            name
            for (name,) in rows.select(self._partitioning.value()).distinct().collect()
        ]

    @property
    def _by_time(self) -> TimePartitioning:
        if not isinstance(self._partitioning, TimePartitioning):
            raise ValueError(f"The table in {self.folder.path} is not divided by time.")
        return self._partitioning

    def _write(self, rows: DataFrame, target: Folder) -> None:
        casts = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
            for field in self._file_schema
        ]
        rows = rows.selectExpr(*casts)
        if self._partitioning is None:
            rows.write.parquet(target.path)
            return
        partition_key = self._partitioning.key
        rows = rows.withColumn(partition_key, self._partitioning.value())
        # Rebalancing requires adaptive query execution, which Spark disables for stateful streaming micro-batches.
        if (
            self._rebalance
            and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            salt = pmod(xxhash64(*self.schema.names), _MIN_WRITERS)
            rows = (
                rows.withColumn("_writer", salt)
                .hint("rebalance", partition_key, "_writer")
                .drop("_writer")
            )
        rows.write.partitionBy(partition_key).parquet(target.path)

    def _scan(self, folders: Sequence[Folder], *partition_keys: str) -> DataFrame:
        """Read ``folders``, adding a column for each ``key=value`` directory level named in ``partition_keys``."""
        schema = StructType(
            [
                *self._file_schema,
                *(StructField(key, StringType()) for key in partition_keys),
            ]
        )
        if not folders:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).options(
            **{"basePath": self.folder.path} if partition_keys else {}
        )
        return reader.parquet(*[folder.path for folder in folders])

    def _install(self, staging_dir: OwnedFolder, target: Folder) -> None:
        self._written[target.path] = staging_dir.move_to(target)

    def _retire(self, write_dir: Folder, subdir: str = "") -> None:
        """Delete a superseded write or its ``subdir`` if this run created it. Earlier runs' writes are only hidden."""
        if write_dir.path in self._written:
            (
                (self._written[write_dir.path] / subdir)
                if subdir
                else self._written.pop(write_dir.path)
            ).delete()
        elif (write_dir / subdir).exists():
            (write_dir / subdir).move_to(
                (self.folder / "_superseded").create() / uuid.uuid4().hex
            )


class AppendTable(ParquetTable):
    """An append-only table with one ``batch=<write id>`` directory per write."""

    def append(self, rows: DataFrame, write_id: str) -> None:
        """Append ``rows``, resolving columns by name, unless ``write_id`` is already committed."""
        if not self.holds(write_id):
            with staging(self.folder) as staging_dir:
                self._write(rows, staging_dir)
                self._install(staging_dir, self._batch(write_id))

    def holds(self, write_id: str) -> bool:
        """Return whether ``write_id`` has been committed."""
        return self._batch(write_id).exists()

    def read(
        self, partitions: Collection[str] | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally filtered to ``partitions`` and semi-joined with ``among``."""
        df = self._current(
            lit(True)
            if partitions is None
            else col(self._partitioning.key).isin(*partitions)
        )
        return (
            df if among is None else df.join(among, among.columns, "left_semi")
        ).select(self.schema.names)

    def read_since(self, start_time: datetime) -> DataFrame:
        """Read rows with a timestamp at or after ``start_time``, pruning earlier partitions."""
        return self._current(self._by_time.is_since(start_time)).select(
            self.schema.names
        )

    def greatest(self, column: str, write_id: str | None = None) -> int | None:
        """Return the maximum of ``column`` across the table, or within a single write."""
        if not self.folder.exists():
            return None
        df = self.read() if write_id is None else self._scan([self._batch(write_id)])
        return df.agg(F.max(column)).first()[0]

    def file_counts(self) -> dict[str, int]:
        """Count the data files in each partition without opening them."""
        prefix = f"{self._partitioning.key}="
        return Counter(
            path.split("/")[-2].removeprefix(prefix)
            for path in self.read().inputFiles()
        )

    def compact(self, target_bytes: int = 128 << 20) -> None:
        """Rewrite partitions with new rows since the last compaction into files of about ``target_bytes``.

        The new files are committed as one write, with a manifest of the writes it replaces. Readers apply it until the
        old files are removed, so an interruption never loses or duplicates rows; the next call finishes the cleanup.
        """
        if not self.folder.exists():
            return
        self._remove_replaced()
        key = self._partitioning.key
        write_ids = self.folder.values("batch")
        num_files = {
            name: -(-size // target_bytes)
            for name, size in self._sizes_to_merge(write_ids).items()
            if size
        }
        if not num_files:
            return
        current_df = self._current(col("batch").isin(write_ids))
        *first_file_ids, num_tasks = itertools.accumulate(num_files.values(), initial=0)
        file_plan = pa.table(
            {
                key: list(num_files),
                "_first": first_file_ids,
                "_files": list(num_files.values()),
            }
        )
        df = current_df.where(col(key).isin(*num_files)).join(
            broadcast(self.spark.createDataFrame(file_plan)), key
        )
        # Use one task per file. Hash partitioning would combine several files in one task and exceed the target size.
        file_id = col("_first") + pmod(xxhash64(*self.schema.names), "_files")
        repartitioned_df = df.repartitionById(num_tasks, file_id.cast("int"))
        with staging(self.folder) as staging_dir:
            repartitioned_df.select(*self.schema.names, key).write.partitionBy(
                key
            ).parquet(staging_dir.path)
            compaction_id = f"merged{time.time_ns()}"
            (staging_dir / "_replaces").write_bytes("\n".join(write_ids).encode())
            with staging(self.folder) as cleanup_marker:
                self._install(
                    cleanup_marker.create(), self.folder / f"_tidying={compaction_id}"
                )
            self._install(staging_dir, self._batch(compaction_id))
        self._remove_replaced()

    def _batch(self, write_id: str) -> Folder:
        return self.folder / f"batch={write_id}"

    def _sizes_to_merge(self, write_ids: Sequence[str]) -> dict[str, int]:
        """Return the size in bytes of each partition with uncompacted rows, including its already compacted files."""
        partition_key = self._partitioning.key
        write_partitions = [
            (wid, name)
            for wid in write_ids
            for name in self._batch(wid).values(partition_key)
        ]
        sizes = {
            name: 0 for wid, name in write_partitions if not wid.startswith("merged")
        }
        for write_id, name in write_partitions:
            if name in sizes:
                sizes[name] += (
                    self._batch(write_id) / f"{partition_key}={name}"
                ).size()
        return sizes

    def _replaced_by(self, write_id: str) -> tuple[list[str], list[str]]:
        """Return the write IDs and partition names a compaction replaces; both are empty if it never committed."""
        names = self._batch(write_id).values(self._partitioning.key)
        return (
            (self._batch(write_id) / "_replaces").read_bytes().decode().split("\n")
            if names
            else []
        ), names

    def _current(self, predicate: Column) -> DataFrame:
        folders = [self.folder] if self.folder.exists() else []
        if self._partitioning is None:
            return self._scan(folders).where(predicate)
        for write_ids, partitions in map(
            self._replaced_by, self.folder.values("_tidying")
        ):
            predicate &= ~(
                col("batch").isin(write_ids)
                & col(self._partitioning.key).isin(partitions)
            )
        return self._scan(folders, "batch", self._partitioning.key).where(predicate)

    def _remove_replaced(self) -> None:
        partition_key = self._partitioning.key
        for compaction_id in self.folder.values("_tidying"):
            write_ids, partitions = self._replaced_by(compaction_id)
            # A stream only replays its last batch, so only that batch's emptied directory must stay as a commit marker.
            last_write_ids = {
                wid.partition("-")[0]: wid
                for wid in write_ids
                if not wid.startswith("merged")
            }
            for write_id in write_ids:
                existing_partitions = set(self._batch(write_id).values(partition_key))
                if (
                    existing_partitions <= set(partitions)
                    and write_id not in last_write_ids.values()
                ):
                    self._retire(self._batch(write_id))
                else:
                    for name in existing_partitions.intersection(partitions):
                        self._retire(self._batch(write_id), f"{partition_key}={name}")
            self._retire(self.folder / f"_tidying={compaction_id}")


class IdSequence:
    """Tracks the next available value of an increasing ID column in an :class:`AppendTable`.

    The full column is scanned once. After that only the latest write is scanned, unless its row count is known.
    """

    def __init__(self, table: AppendTable, column: str):
        self._table = table
        self._column = column
        self._first_unused = 0
        self._latest_write: str | None = None
        self._is_latest_counted = False

    def append(
        self,
        build_rows: Callable[[int], DataFrame],
        write_id: str,
        count: int | None = None,
    ) -> None:
        """Call ``build_rows`` with the next available ID and append the result.

        ``count`` is the number of consecutive IDs the rows use; passing it avoids reading them back.
        """
        max_id = (
            None
            if self._is_latest_counted
            else self._table.greatest(self._column, self._latest_write)
        )
        if max_id is not None:
            self._first_unused = max(self._first_unused, max_id + 1)
        # An already committed write is skipped, so its count does not reflect which IDs are in use.
        is_counted = count is not None and not self._table.holds(write_id)
        self._table.append(build_rows(self._first_unused), write_id)
        self._latest_write, self._is_latest_counted = write_id, is_counted
        if is_counted:
            self._first_unused += count


class _VersionedTable(ParquetTable):
    """Replaces a directory's contents by renaming a fully written ``version=N`` directory into it.

    The previous ``keep`` versions are retained for queries that are still reading them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning | None,
        keep: int,
    ):
        super().__init__(spark, path, schema, partitioning)
        self._keep = keep

    @staticmethod
    def _versions(parent: Folder) -> list[int]:
        return sorted(int(value) for value in parent.values("version"))

    def _newest(self, parent: Folder, before: int | None = None) -> list[Folder]:
        versions = [
            version
            for version in self._versions(parent)
            if before is None or version < before
        ]
        return [parent / f"version={version}" for version in versions[-1:]]

    def _install_version(
        self, staging_dir: OwnedFolder, parent: Folder, version: int | None = None
    ) -> None:
        versions = self._versions(parent.create())
        self._install(
            staging_dir,
            parent
            / f"version={max(versions, default=-1) + 1 if version is None else version}",
        )
        for expired_version in versions[: max(len(versions) - self._keep, 0)]:
            self._retire(parent / f"version={expired_version}")


class SnapshotTable(_VersionedTable):
    """A table that is overwritten in full. With ``keep=0``, any Parquet reader sees only the current snapshot."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keep: int = 1):
        super().__init__(spark, path, schema, None, keep)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``. Passing ``version`` makes a repeated call a no-op."""
        if version not in self._versions(self.folder):
            with staging(self.folder) as staging_dir:
                self._write(rows, staging_dir)
                self._install_version(staging_dir, self.folder, version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the latest version below ``before``. The result is empty if none exists."""
        return self._scan(self._newest(self.folder, before))


class PartitionedTable(_VersionedTable):
    """A table of independent partitions, each of which is overwritten atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning,
        keep: int = 1,
    ):
        super().__init__(spark, path, schema, partitioning, keep)

    def read(self) -> DataFrame:
        partition_dirs = [
            self._partition(self.folder, name) for name in self._names(self.folder)
        ]
        return self._scan(
            [
                version
                for partition_dir in partition_dirs
                for version in self._newest(partition_dir)
            ]
        )

    def replace(
        self, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite ``partitions``, or the whole table, with ``rows``. Target partitions with no rows are emptied."""
        with staging(self.folder) as staging_dir:
            self._write(rows, staging_dir)
            written = set(self._names(staging_dir))
            replaced = (
                written.union(self._names(self.folder))
                if partitions is None
                else set(partitions)
            )
            if not written <= replaced:
                raise ValueError(
                    f"Rows lie outside the replaced partitions, in {sorted(written - replaced)}."
                )
            for name in sorted(replaced):
                self._install_version(
                    self._partition(staging_dir, name).create(),
                    self._partition(self.folder, name),
                )

    def _names(self, parent: Folder) -> list[str]:
        return parent.values(self._partitioning.key)

    def _partition[AnyFolder: Folder](self, parent: AnyFolder, name: str) -> AnyFolder:
        return parent / f"{self._partitioning.key}={name}"
