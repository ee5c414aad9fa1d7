"""Approximate streaming aggregations whose state does not grow with the number of authors or tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlytics.operators.sketches import (
    estimate_active_authors,
    find_frequent_tokens,
    token_sketches,
)
from postlytics.sources.keyed import KeyedTable
from postlytics.sources.partitioning import TimePartitioning
from postlytics.sources.tables import SnapshotTable
from postlytics.sources.topics import Topic
from postlytics.streaming.runner import Batch, StreamSettings, start_job


def active_author_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for :func:`start_active_authors`."""
    schema = "window_start timestamp, post_count bigint, author_count bigint"
    return KeyedTable(
        spark, path, schema, ["window_start"], TimePartitioning("window_start", "week")
    )


def start_active_authors(
    source: Topic,
    table: KeyedTable,
    settings: StreamSettings,
    window_seconds: int = 300,
) -> StreamingQuery:
    """Upsert post counts and approximate distinct author counts, using one small sketch per window."""

    def transform(posts: DataFrame) -> DataFrame:
        return estimate_active_authors(posts, window_seconds)

    def write_batch(batch: Batch) -> None:
        table.upsert(batch.rows, batch.write_id)

    return start_job(
        "active_authors",
        source,
        settings,
        transform,
        write_batch,
        "update",
        fields=("user", "timestamp"),
    )


def frequent_term_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the output table for :func:`start_frequent_terms`."""
    return SnapshotTable(spark, path, "token string, post_count bigint")


def start_frequent_terms(
    source: Topic,
    table: SnapshotTable,
    settings: StreamSettings,
    min_share: float = 0.001,
) -> StreamingQuery:
    """After each batch, overwrite the table with the most frequent tokens since the stream started."""

    def write_batch(batch: Batch) -> None:
        table.replace(find_frequent_tokens(batch.rows, min_share))

    return start_job(
        "frequent_terms",
        source,
        settings,
        token_sketches,
        write_batch,
        "complete",
        fields=("text",),
    )
