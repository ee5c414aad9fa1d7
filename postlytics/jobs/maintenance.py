"""Table maintenance jobs: backfills, merges, relabelling, daily sketches and compaction."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postlytics.functions.clock import utc_date
from postlytics.functions.sentiment import DEFAULT_LEXICON, Lexicon
from postlytics.operators.messages import decode_trends
from postlytics.operators.sentiment import find_relabelled_rows
from postlytics.operators.sketches import build_daily_author_sketches
from postlytics.operators.trend_history import (
    compact_changelog,
    get_latest_stored_windows,
    find_windows_to_upsert,
)
from postlytics.operators.trends import WINDOW_KEY, TrendRule, compute_archive_trends
from postlytics.schemas import STORED_TABLES
from postlytics.sources.keyed import KeyedTable
from postlytics.sources.partitioning import TimePartitioning
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.serving import TREND_ROW_SCHEMA, StreamSinks
from postlytics.sources.tables import AppendTable, PartitionedTable, SnapshotTable
from postlytics.sources.topics import Topic

BACKFILL_RULES = (TrendRule(30, 10), TrendRule(300, 300), TrendRule(10_800, 3_600))


def _filter_posts_by_days(
    archive: DataFrame, days: Collection[date], lookahead_seconds: int = 0
) -> DataFrame:
    start, last_day_start = (
        datetime.combine(day, time(), UTC) for day in (min(days), max(days))
    )
    end = last_day_start + timedelta(days=1, seconds=lookahead_seconds)
    return archive.where((col("posted_at") >= start) & (col("posted_at") < end))


def backfill_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the output table for :func:`backfill_trends`."""
    schema = "size_seconds int, hashtag string, window_start timestamp, window_end timestamp, post_count bigint"
    return PartitionedTable(
        spark, path, schema, TimePartitioning("window_start", "day"), keep=0
    )


def backfill_trends(
    archive: DataFrame,
    table: PartitionedTable,
    rules: Sequence[TrendRule] = BACKFILL_RULES,
    days: Collection[date] = (),
) -> None:
    """Recompute trending windows that start on ``days`` (all days by default), overwriting only those partitions.

    A day's last windows extend past midnight, so the input range is extended by the largest window size.
    """
    if not days:
        table.replace(compute_archive_trends(archive, rules))
        return
    windows = compute_archive_trends(
        _filter_posts_by_days(archive, days, max(rule.size_seconds for rule in rules)),
        rules,
    )
    table.replace(
        windows.where(utc_date("window_start").isin(*days)),
        {day.isoformat() for day in days},
    )


def author_sketch_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the output table for :func:`save_author_sketches`."""
    schema = "hashtag string, day_start timestamp, post_count bigint, authors binary"
    return PartitionedTable(
        spark, path, schema, TimePartitioning("day_start", "day"), keep=0
    )


def save_author_sketches(
    archive: DataFrame, table: PartitionedTable, day: date | None = None
) -> None:
    """Save each hashtag's author sketch for ``day`` (all days by default) to estimate reach without rescanning posts."""
    if day is None:
        table.replace(build_daily_author_sketches(archive))
    else:
        table.replace(
            build_daily_author_sketches(_filter_posts_by_days(archive, [day])),
            [day.isoformat()],
        )


def keyed_trend_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the trend table keyed by hashtag and window. ``action`` records the last operation on each row."""
    schema = "hashtag string, window_start timestamp, total_posts bigint, updated_at timestamp, action string"
    return KeyedTable(
        spark, path, schema, WINDOW_KEY, TimePartitioning("window_start", "week")
    )


def import_trend_rows(trend_rows: DataFrame, table: KeyedTable) -> None:
    """Initialize the keyed table with the latest row per window from an append-only trend table."""
    table.fill_once(
        get_latest_stored_windows(trend_rows).withColumn("action", lit("kept"))
    )


def merge_trend_updates(
    topic: Topic, table: KeyedTable, since: datetime | None = None
) -> None:
    """Upsert the topic's latest update for each window into the keyed table, unless the existing row is newer.

    Changes are committed atomically, so a failed merge leaves the table unchanged.
    """
    updates = compact_changelog(decode_trends(topic.read(since))).selectExpr(
        *WINDOW_KEY, "post_count AS total_posts", "arrived_at AS updated_at"
    )
    with ScratchSpace(table.spark) as scratch:
        updates = scratch.keep(updates)
        changes = scratch.keep(
            find_windows_to_upsert(table.read(table.partitions_of(updates)), updates)
        )
        if not changes.isEmpty():
            table.upsert(changes)


def relabelling_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sentiment history table, extended with ``previous_sentiment`` and a ``changed`` flag."""
    schema = f"{STORED_TABLES['sentiment_analysis']}, previous_sentiment string, changed boolean"
    return KeyedTable(
        spark, path, schema, ["analysis_id"], TimePartitioning("scored_at", "week")
    )


def import_sentiment_rows(sentiment_rows: DataFrame, table: KeyedTable) -> None:
    """Initialize the table with a copy of the stored sentiment history."""
    table.fill_once(
        sentiment_rows.withColumns(
            {"previous_sentiment": col("sentiment"), "changed": lit(False)}
        )
    )


def rescore_sentiment(table: KeyedTable, lexicon: Lexicon = DEFAULT_LEXICON) -> None:
    """Rescore the table with ``lexicon`` and upsert only the rows whose label changes."""
    with ScratchSpace(table.spark) as scratch:
        changes = scratch.keep(
            find_relabelled_rows(table.read(), lexicon).withColumn("changed", lit(True))
        )
        if not changes.isEmpty():
            table.upsert(changes)


def trend_snapshot_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the output table for :func:`publish_trend_snapshot`."""
    return SnapshotTable(spark, path, TREND_ROW_SCHEMA, keep=0)


def publish_trend_snapshot(sinks: StreamSinks, snapshot: SnapshotTable) -> None:
    """Snapshot the live trend table so that any Parquet reader sees one row per hashtag and window."""
    snapshot.replace(sinks.trend_table.read())


def compact_serving_tables(sinks: StreamSinks, target_bytes: int = 128 << 20) -> None:
    """Compact the small files that streaming jobs append to Parquet tables. The jobs can continue afterwards."""
    for table in (sinks.sentiment_table, sinks.alert_table, sinks.outbox):
        if isinstance(table, AppendTable):
            table.compact(target_bytes)
