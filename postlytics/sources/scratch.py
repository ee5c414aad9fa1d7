"""Intermediate tables stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import itertools
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from postlytics.session import is_single_node, using_setting
from postlytics.sources.folders import Folder, OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_node(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def count_materialized_rows_per_task(materialized_df: DataFrame) -> list[int]:
    """Count the rows each task wrote for a :meth:`ScratchSpace.keep` result, in task order. Reads only file footers."""
    row_counts = Counter()
    for uri in materialized_df.inputFiles():
        # Task 12 writes files with names like part-00012-<job>-c000.snappy.parquet.
        task_index = int(uri.rpartition("/")[2].split("-")[1])
        row_counts[task_index] += Folder(
            materialized_df.sparkSession, unquote(uri)
        ).row_count()
    return [
        row_counts[task_index] for task_index in range(max(row_counts, default=0) + 1)
    ]


@dataclass(frozen=True)
class MaterializedParts:
    """Materialized rows that can first be read in full via ``whole``, then consumed one partition at a time."""

    whole: DataFrame
    _folder: OwnedFolder

    @contextmanager
    def use_up(self, partition_id: int) -> Iterator[DataFrame]:
        """Yield the rows of one partition and delete its files when the block completes."""
        folder = (self._folder / f"part={partition_id}").create()
        yield self.whole.sparkSession.read.schema(self.whole.schema).parquet(
            folder.path
        )
        folder.delete()


class ScratchSpace:
    """A unique temporary folder under :func:`get_checkpoint_root`.

    When used as a context manager, it is deleted on exit. Otherwise it is retained until the application
    ends, so that lazily evaluated results can still read from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = OwnedFolder.fresh(
            Folder(spark, get_checkpoint_root(spark)), "postlytics"
        ).create()
        self._folder.delete_on_exit()
        self._numbers = itertools.count()

    def path(self, name: str) -> str:
        """Return a scratch path for an output or a streaming checkpoint."""
        return (self._folder / name).path

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, truncating its lineage and providing size statistics.

        The upstream shuffle files are no longer needed afterwards, so Spark is told to clean them up immediately.
        """
        path = self.path(f"kept-{next(self._numbers)}")
        with using_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_parts(self, df: DataFrame, partition_expr: Column) -> MaterializedParts:
        """Materialize ``df`` like :meth:`keep`, partitioned by the integer-valued ``partition_expr``."""
        folder = self._folder / f"kept-{next(self._numbers)}"
        with using_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            df.withColumn("part", partition_expr).write.partitionBy("part").parquet(
                folder.path
            )
        return MaterializedParts(
            self._spark.read.schema(df.schema).parquet(folder.path).drop("part"), folder
        )

    def keep_bucketed(
        self, dfs: Iterable[DataFrame], key: str, num_buckets: int
    ) -> DataFrame:
        """Append one or more DataFrames sequentially to a bucketed table, so grouping by ``key`` needs no shuffle."""
        table_name = f"postlytics_{uuid.uuid4().hex}"
        path = self.path(f"kept-{next(self._numbers)}")
        try:
            for df in dfs:
                with using_setting(self._spark, _SHUFFLE_CLEANUP_SETTING, "true"):
                    df.write.bucketBy(num_buckets, key).saveAsTable(
                        table_name, "parquet", "append", path=path
                    )
            return self._spark.table(table_name)
        finally:
            # Bucketing needs a catalog entry only until the table is resolved. Dropping an external table keeps its files.
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.delete()
