"""A persistent index of each line's document frequency, stored as LSM-style sorted runs of line hashes."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, zeroifnull

from postlytics.session import get_shuffle_partitions
from postlytics.sources.folders import Folder, OwnedFolder, staging

LINE_KEY = ["high", "low"]


class LineIndex:
    """An incremental line index for a corpus ingested in batches, each containing only new documents.

    A run is a Parquet table bucketed and sorted by line hash, so it can be sort-merge joined without a shuffle.
    Each batch adds a run at the lowest level, and ``fan_in`` runs of one level are compacted into a run of the next.
    A run is committed with a single rename and supersedes the runs it covers, so a failure never loses or
    duplicates counts.

    Use it as a context manager: runs stay registered in the session catalog until the block exits. The bucket
    count and ``min_documents`` are fixed when the directory is first used.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_documents: int = 10, fan_in: int = 2
    ):
        if min_documents < 1 or fan_in < 2:
            raise ValueError("min_documents must be at least 1, and fan_in at least 2.")
        self._spark = spark
        self._folder = Folder(spark, path).create()
        self._fan_in = fan_in
        self._buckets = int(
            self._folder.remember(
                "_buckets", lambda: str(get_shuffle_partitions(spark))
            )
        )
        if (
            int(self._folder.remember("_min_documents", lambda: str(min_documents)))
            != min_documents
        ):
            raise ValueError(
                f"The index in {path} stops counting at another number of documents."
            )
        self._is_common = col("documents") >= min_documents
        self._tables: dict[range, str] = {}
        self._written: dict[range, OwnedFolder] = {}

    def runs(self) -> list[range]:
        """Return the batch id range of each active run, oldest and largest first."""
        return self._folder.outermost_ranges("batches")

    def add(self, line_hashes: DataFrame, batch_id: int) -> None:
        """Add the next batch's ``line_hashes`` to the counts. Batch ids start at 0; a replayed batch is ignored."""
        runs = self.runs()
        next_batch_id = runs[-1].stop if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(
                f"Batch {next_batch_id} must be added before batch {batch_id}."
            )
        if batch_id == next_batch_id:
            counts = line_hashes.groupBy(LINE_KEY).agg(
                count_distinct("doc_id").alias("documents")
            )
            counts = counts.repartition(self._buckets, *LINE_KEY)
            # Lines that already reached the threshold in an existing run need no further counting.
            for run in runs:
                counts = counts.join(
                    self._read(run).where(self._is_common).hint("merge"),
                    LINE_KEY,
                    "left_anti",
                )
            self._write(range(batch_id, batch_id + 1), counts)
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the hashes of lines that occur in at least ``min_documents`` documents."""
        return self._merged(self.runs()).where(self._is_common).select(LINE_KEY)

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self._fan_in :]) == self._fan_in and len(
            latest_runs[0]
        ) <= len(latest_runs[-1]):
            self._write(
                range(latest_runs[0].start, latest_runs[-1].stop),
                self._merged(latest_runs),
            )
            for run in self._written.keys() & latest_runs:
                self._written.pop(run).delete()

    def _merged(self, runs: list[range]) -> DataFrame:
        if not runs:
            return self._spark.range(0).selectExpr(
                "id AS high", "id AS low", "id AS documents"
            )
        return reduce(_merge, map(self._read, reversed(runs)))

    def _place(self, run: range) -> Folder:
        return self._folder / f"batches={run.start}-{run.stop}"

    def _read(self, run: range) -> DataFrame:
        if run not in self._tables:
            self._tables[run] = _generate_table_name()
            location = self._place(run).path.replace("\\", "\\\\").replace("'", "\\'")
            self._spark.sql(
                f"CREATE TABLE {self._tables[run]} (high bigint, low bigint, documents bigint) USING parquet "
                f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
        return self._spark.table(self._tables[run])

    def _write(self, run: range, counts: DataFrame) -> None:
        with staging(self._folder) as staging_dir:
            table_name = _generate_table_name()
            writer = (
                counts.write.format("parquet")
                .bucketBy(self._buckets, *LINE_KEY)
                .sortBy(*LINE_KEY)
            )
            writer.saveAsTable(table_name, path=staging_dir.path)
            self._spark.sql(f"DROP TABLE {table_name}")
            self._written[run] = staging_dir.move_to(self._place(run))

    def __enter__(self) -> LineIndex:
        return self

    def __exit__(self, *_exc_info) -> None:
        while self._tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {self._tables.popitem()[1]}")


def _merge(newer: DataFrame, older: DataFrame) -> DataFrame:
    joined = newer.withColumnRenamed("documents", "more").join(
        older.hint("merge"), LINE_KEY, "full"
    )
    return joined.select(
        *LINE_KEY, (zeroifnull("documents") + zeroifnull("more")).alias("documents")
    )


def _generate_table_name() -> str:
    """Return a unique name for an external table. Dropping such a table leaves its files in place."""
    return f"line_run_{uuid.uuid4().hex}"
