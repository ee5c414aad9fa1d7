"""Shared streaming infrastructure: settings, job startup on the post topic, and query supervision."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlytics.operators.messages import decode_posts
from postlytics.session import estimate_total_cores
from postlytics.sources.folders import Folder
from postlytics.sources.tables import new_write_id
from postlytics.sources.topics import (
    FileTopic,
    StartPosition,
    Topic,
    count_cached_rows_per_task,
)

_log = logging.getLogger(__name__)

_POLL_SECONDS = 0.2
_UNLIMITED_FILES = 2**31 - 1

_STREAM_DEFAULTS = {
    # A batch is cached only until its sinks are written, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Jobs without a watermark never evict keys, so store their state on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a job. Each job checkpoints to its own folder under the shared ``checkpoint_dir``.

    ``start_position`` applies only to a job's first run; restarts resume from the checkpoint. With
    ``drain`` the job processes all available messages and then stops, instead of triggering every
    ``trigger_seconds``. ``batch_limit`` caps the batch size, in Kafka messages or files. The core jobs compact
    small files in their Parquet tables every ``compact_every`` batches, about once an hour with the defaults.
    """

    checkpoint_dir: str
    trigger_seconds: int = 10
    start_position: StartPosition = "latest"
    drain: bool = False
    batch_limit: int | None = None
    compact_every: int = 360

    def __post_init__(self) -> None:
        if self.start_position not in ("earliest", "latest"):
            raise ValueError(
                f"Unknown start position {self.start_position!r}; use 'earliest' or 'latest'."
            )
        if self.compact_every < 1:
            raise ValueError(
                "There must be at least one batch between two compactions."
            )

    @classmethod
    def replay(
        cls, checkpoint_dir: str, batch_limit: int | None = None
    ) -> StreamSettings:
        """Return settings that process a topic from its first message to its last, then stop."""
        return cls(
            checkpoint_dir,
            start_position="earliest",
            drain=True,
            batch_limit=batch_limit,
        )

    def path(self, job: str, *parts: str) -> str:
        """Return a path inside the checkpoint folder of ``job``."""
        return "/".join([str(self.checkpoint_dir).rstrip("/"), job, *parts])


@dataclass(frozen=True)
class Batch:
    """A cached, non-empty micro-batch. ``number`` and ``write_id`` are stable across retries.

    ``task_sizes`` holds the row count per task, if the job requested it.
    """

    rows: DataFrame
    number: int
    write_id: str
    is_time_to_compact: bool
    task_sizes: list[int] | None = None


def start_job(
    name: str,
    source: Topic,
    settings: StreamSettings,
    transform: Callable[[DataFrame], DataFrame],
    write_batch: Callable[[Batch], None],
    output_mode: str = "append",
    in_order: bool = False,
    fields: Collection[str] | None = None,
    count_by_task: bool = False,
) -> StreamingQuery:
    """Start a query that decodes the posts' JSON ``fields``, applies ``transform`` and calls ``write_batch``.

    Each batch is computed once regardless of the number of sinks, and empty batches are skipped. Any error
    stops the job with the batch uncommitted, so it is retried on restart. Set ``in_order`` for jobs whose
    result depends on batches following arrival order, and ``count_by_task`` for those that assign row
    numbers, as publishing does.
    """
    checkpoint = Folder(source.spark, settings.path(name))
    # Batch IDs restart with every new checkpoint, so without a writer ID they could collide with earlier writes.
    writer_id = checkpoint.remember("writer", new_write_id)
    write_counter = itertools.count(1)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            task_sizes = count_cached_rows_per_task(df) if count_by_task else None
            row_count = sum(task_sizes) if count_by_task else df.count()
            if row_count:
                should_compact = next(write_counter) % settings.compact_every == 0
                write_batch(
                    Batch(
                        df,
                        batch_id,
                        f"{writer_id}-{batch_id:08d}",
                        should_compact,
                        task_sizes,
                    )
                )
                _log.info("%s: batch %d written, %d rows", name, batch_id, row_count)
        finally:
            df.unpersist()

    def start_main_query(messages: DataFrame) -> StreamingQuery:
        df = transform(decode_posts(messages, fields))
        return _start_query(
            df,
            process_batch,
            f"{name}-{writer_id}",
            settings.path(name, "stream"),
            settings,
            output_mode,
        )

    if source.keeps_order or not in_order:
        return start_main_query(
            source.stream(settings.start_position, checkpoint, settings.batch_limit)
        )

    # Files are unordered, so first sort all pending input into staged slices, which the job reads a few at a time.
    staging_topic = FileTopic(source.spark, (checkpoint / "slices").create().path)
    sort_query = _start_query(
        source.stream(settings.start_position, checkpoint, _UNLIMITED_FILES),
        lambda messages, batch_id: staging_topic.append_in_order(
            messages, f"{batch_id:08d}"
        ),
        f"{name}-sorter-{writer_id}",
        settings.path(name, "sorter"),
        settings,
    )
    with ExitStack() as on_failure:
        on_failure.callback(sort_query.stop)
        if settings.drain:
            sort_query.awaitTermination()
        query = start_main_query(
            staging_topic.stream(
                "earliest", checkpoint / "sliced", settings.batch_limit
            )
        )
        on_failure.pop_all()
    return _SortedQuery(query, sort_query)


def _start_query(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    name: str,
    checkpoint: str,
    settings: StreamSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if settings.drain
        else {"processingTime": f"{settings.trigger_seconds} seconds"}
    )
    writer = (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    with _stream_defaults(df.sparkSession):
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


class _SortedQuery:
    """Wrapper that makes a job's query stop and fail together with its upstream sort query."""

    def __init__(self, query: StreamingQuery, sort_query: StreamingQuery):
        self._query, self._sorter = query, sort_query

    def __getattr__(self, name: str):
        return getattr(self._query, name)

    def awaitTermination(self, timeout: float | None = None) -> bool:
        while True:
            if error := self._sorter.exception():
                raise error
            terminated = self._query.awaitTermination(timeout or _POLL_SECONDS)
            if terminated or timeout:
                return terminated

    def stop(self) -> None:
        self._sorter.stop()
        self._query.stop()


def supervise_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait until all ``queries`` have finished. If one fails, stop the others and raise its error.

    If ``queries`` is a generator that starts them lazily, a startup failure also stops those already running.
    """
    with ExitStack() as cleanup:
        active_queries = []
        for query in queries:
            cleanup.callback(query.stop)
            active_queries.append(query)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them at startup."""
    defaults = {
        **_STREAM_DEFAULTS,
        "spark.sql.shuffle.partitions": estimate_total_cores(spark),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
