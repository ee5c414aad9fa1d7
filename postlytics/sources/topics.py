"""Topics of keyed JSON messages, backed by Kafka or a directory of Parquet files.

Both backends expose the :data:`postlytics.schemas.MESSAGE` schema, so jobs can use them interchangeably.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Sequence
from datetime import datetime
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from postlytics.schemas import MESSAGE
from postlytics.session import estimate_total_cores, get_settings_by_prefix
from postlytics.sources.folders import Folder, staging
from postlytics.sources.tables import AppendTable, IdSequence, SnapshotTable

StartPosition = Literal["earliest", "latest"]

KAFKA_SETTINGS = "spark.postlytics.kafka."
SLICE_SETTING = "spark.postlytics.messagesPerSlice"

_MAX_PARTITIONS = 1 << 20
_BATCH_BYTES_PER_CORE = 512 << 20
_BATCH_MESSAGES_PER_CORE = 1_000_000
_RECORD_HEADER = "record-id"


class Topic(Protocol):
    """Topic interface for jobs. ``keeps_order`` means each author's messages stay in order across batches."""

    spark: SparkSession
    keeps_order: bool

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all available messages, or only those that arrived at or after ``since``."""

    def read_from(self, start_time: datetime | None) -> DataFrame:
        """Read each partition from its offset at ``start_time`` or an earlier one, without filtering by timestamp."""

    def stream(
        self, start: StartPosition, checkpoint: Folder, batch_limit: int | None
    ) -> DataFrame:
        """Read the messages as a stream. ``start`` only applies to the first run with ``checkpoint``."""

    def publish(self, messages: DataFrame, write_id: str) -> None:
        """Publish each row's ``msg_key`` and ``msg_value``. Readers see a retried ``write_id`` only once.

        ``record_id`` must be unique within a write and stable across retries.
        """


def count_cached_rows_per_task(cached_df: DataFrame) -> list[int]:
    """Return the row count of each Spark partition of ``cached_df``, ordered by partition ID."""
    row_counts = dict(
        cached_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )
    return [
        row_counts.get(partition_id, 0)
        for partition_id in range(max(row_counts, default=0) + 1)
    ]


def _message_id(partition_col: str, offset_col: str) -> Column:
    return (col(offset_col) * _MAX_PARTITIONS + col(partition_col)).alias("message_id")


def _filter_arrived_since(messages: DataFrame, since: datetime | None) -> DataFrame:
    return messages if since is None else messages.where(col("arrived_at") >= since)


class FileTopic:
    """A Parquet-backed topic: either a directory that jobs publish to, or a stored log in a single file.

    Publishing is atomic. Published messages form a single partition with contiguous offsets.
    """

    keeps_order = False

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = AppendTable(spark, path, MESSAGE)
        self._offsets = IdSequence(self.log, "log_offset")

    def read(self, since: datetime | None = None) -> DataFrame:
        return _filter_arrived_since(self.log.read(), since)

    def read_from(self, start_time: datetime | None) -> DataFrame:
        return self.log.read()

    def stream(
        self, start: StartPosition, checkpoint: Folder, batch_limit: int | None
    ) -> DataFrame:
        """Stream up to ``batch_limit`` files per micro-batch. By default, batches are sized to the cluster.

        Starting at ``latest`` skips existing files, so messages added later are read regardless of their timestamps.
        """
        reader = self.spark.readStream.schema(MESSAGE).option(
            "recursiveFileLookup", True
        )
        if batch_limit:
            reader = reader.option("maxFilesPerTrigger", batch_limit)
        else:
            reader = reader.option(
                "maxBytesPerTrigger",
                _BATCH_BYTES_PER_CORE * estimate_total_cores(self.spark),
            )
        messages = reader.parquet(self._stream_path())
        if checkpoint.remember("start", lambda: start) == "earliest":
            return messages

        file_path = col("_metadata.file_path").alias("file")
        skipped_files = SnapshotTable(
            self.spark, (checkpoint / "skipped").path, "file string"
        )
        skipped_files.replace(self.log.read().select(file_path).distinct(), version=0)
        return (
            messages.select("*", file_path)
            .join(skipped_files.read(), "file", "left_anti")
            .drop("file")
        )

    def publish(
        self,
        messages: DataFrame,
        write_id: str,
        rows_per_task: Sequence[int] | None = None,
    ) -> None:
        """Publish ``messages``, caching and counting them first because offsets depend on per-task row counts.

        If they map one-to-one to a cached DataFrame, pass its :func:`count_cached_rows_per_task` to skip both steps.
        """
        if rows_per_task is not None:
            self._append_counted(messages, write_id, rows_per_task)
            return
        cached_df = messages.select("msg_key", "msg_value").persist()
        try:
            self._append_counted(
                cached_df, write_id, count_cached_rows_per_task(cached_df)
            )
        finally:
            cached_df.unpersist()

    def _append_counted(
        self, messages: DataFrame, write_id: str, rows_per_task: Sequence[int]
    ) -> None:
        indexed_df = messages.select(
            "msg_key", "msg_value", monotonically_increasing_id().alias("id")
        )
        partition_id = shiftright("id", 33).cast("int")
        row_index = col("id").bitwiseAND((1 << 33) - 1)

        def add_envelope(first_offset: int) -> DataFrame:
            start_offsets = itertools.accumulate(
                rows_per_task[:-1], initial=first_offset
            )
            offset = (
                expr(f"array({', '.join(f'{start}L' for start in start_offsets)})")[
                    partition_id
                ]
                + row_index
            )
            envelope = {
                "partition_no": lit(0),
                "log_offset": offset,
                "arrived_at": current_timestamp(),
            }
            return indexed_df.withColumns(envelope).select(
                "*", _message_id("partition_no", "log_offset")
            )

        self._offsets.append(add_envelope, write_id, sum(rows_per_task))

    def append_in_order(self, messages: DataFrame, write_id: str) -> None:
        """Append full message records with one arrival-time range per file, so that streams read the files in order."""
        target = self.log.folder / f"batch={write_id}"
        if target.exists():
            return
        max_records_per_file = self.spark.conf.get(
            SLICE_SETTING, str(_BATCH_MESSAGES_PER_CORE)
        )
        with staging(self.log.folder) as staging_dir:
            sorted_df = messages.orderBy("arrived_at", "message_id")
            sorted_df.write.option("maxRecordsPerFile", max_records_per_file).parquet(
                staging_dir.path
            )
            # File names reflect the sort order, but the file source orders files by modification time.
            names = [name for name in staging_dir.names() if name.endswith(".parquet")]
            for millis, name in enumerate(
                sorted(names, key=_part_file_sort_key),
                time.time_ns() // 10**6 - len(names),
            ):
                (staging_dir / name).set_modified(millis)
            staging_dir.move_to(target)

    def _stream_path(self) -> str:
        folder = self.log.folder
        if not folder.is_file():
            return folder.path
        # The file source only accepts a single file if its path is a glob pattern.
        parent, separator, name = folder.path.rpartition("/")
        return f"{parent}{separator}{{{name}}}"


def _part_file_sort_key(name: str) -> tuple[int, int]:
    """Parse the task and file numbers from a name like ``part-00012-<job>-c003.snappy.parquet``."""
    parts = name.partition(".")[0].split("-")
    return int(parts[1]), int(parts[-1].removeprefix("c"))


class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package.

    Settings under ``spark.postlytics.kafka.``, such as ``security.protocol``, are passed to the Kafka clients.
    Spark's Kafka writer is not transactional, so a retried batch produces duplicates. Duplicate records share the
    same ``record-id`` header, and batch reads deduplicate on it, keeping the earliest.

    Reads are split into offset ranges, so a topic with few partitions or a hot key still uses all cores.
    """

    connector = "kafka"
    keeps_order = True

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self.spark = spark
        self._name = name
        properties = {
            **get_settings_by_prefix(spark, KAFKA_SETTINGS),
            "bootstrap.servers": bootstrap_servers,
        }
        self._options = {f"kafka.{key}": value for key, value in properties.items()}
        split_opts = {
            "minPartitions": estimate_total_cores(spark),
            "maxRecordsPerPartition": _BATCH_MESSAGES_PER_CORE,
        }
        self._read_options = {**self._options, **split_opts}

    def read(self, since: datetime | None = None) -> DataFrame:
        return _filter_arrived_since(self.read_from(since), since)

    def read_from(self, start_time: datetime | None) -> DataFrame:
        reader = self.spark.read.format(self.connector).options(**self._read_options)
        if start_time is None:
            reader = reader.option("startingOffsets", "earliest")
        else:
            reader = reader.options(
                startingTimestamp=int(start_time.timestamp()) * 1000,
                startingOffsetsByTimestampStrategy="latest",
            )
        records = reader.load(
            subscribe=self._name, endingOffsets="latest", includeHeaders=True
        )
        record_id = get(
            F.filter("headers", lambda header: header.key == _RECORD_HEADER), 0
        ).value.cast("string")
        window = Window.partitionBy(
            coalesce(record_id, concat_ws("@", "partition", "offset"))
        )
        ranked_df = records.withColumn(
            "copy",
            row_number().over(window.orderBy("timestamp", "partition", "offset")),
        )
        return self._envelope(ranked_df.where("copy = 1"))

    def stream(
        self, start: StartPosition, checkpoint: Folder, batch_limit: int | None
    ) -> DataFrame:
        """Stream up to ``batch_limit`` messages per micro-batch. By default, batches are sized to the cluster."""
        limit = batch_limit or _BATCH_MESSAGES_PER_CORE * estimate_total_cores(
            self.spark
        )
        reader = self.spark.readStream.format(self.connector).options(
            maxOffsetsPerTrigger=limit, **self._read_options
        )
        return self._envelope(reader.load(subscribe=self._name, startingOffsets=start))

    def publish(self, messages: DataFrame, write_id: str) -> None:
        record_id = concat_ws("/", lit(write_id), "record_id").cast("binary")
        header = struct(lit(_RECORD_HEADER).alias("key"), record_id.alias("value"))
        records = messages.select("msg_key", "msg_value", array(header)).toDF(
            "key", "value", "headers"
        )
        records.write.format(self.connector).options(
            topic=self._name, **self._options
        ).mode("append").save()

    @staticmethod
    def _envelope(records: DataFrame) -> DataFrame:
        return records.select(
            _message_id("partition", "offset"),
            col("partition").alias("partition_no"),
            col("offset").alias("log_offset"),
            col("timestamp").alias("arrived_at"),
            col("key").cast("string").alias("msg_key"),
            col("value").cast("string").alias("msg_value"),
        )


def open_topic(spark: SparkSession, uri: str, must_exist: bool = True) -> Topic:
    """Open the topic at ``uri``, which is either ``kafka://<servers>/<name>`` or a directory or file path.

    A missing path raises an error by default, because a typo would otherwise look like an empty topic.
    """
    if not uri.startswith("kafka://"):
        if must_exist and not Folder(spark, uri).exists():
            raise FileNotFoundError(f"There is no topic at {uri}.")
        return FileTopic(spark, uri)
    bootstrap_servers, _, name = uri.removeprefix("kafka://").partition("/")
    if not bootstrap_servers or not name:
        raise ValueError(f"Expected kafka://<servers>/<topic>, not {uri!r}.")
    return KafkaTopic(spark, bootstrap_servers, name)
