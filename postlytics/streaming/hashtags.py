"""Additional hashtag streams: closed windows, trend sentiment, the all-time leaderboard and new hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from postlytics.functions.clock import MINUTE
from postlytics.operators.hashtags import find_frequent_hashtags, get_distinct_hashtags
from postlytics.operators.reports import top_hashtags
from postlytics.operators.trends import (
    WINDOW_KEY,
    compute_trend_sentiment,
    trending_windows,
    with_event_time_watermark,
)
from postlytics.sources.keyed import KeyedTable
from postlytics.sources.partitioning import HashPartitioning, TimePartitioning
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.tables import AppendTable, SnapshotTable
from postlytics.sources.topics import Topic
from postlytics.streaming.core import DEFAULT_RULES, TREND_FIELDS, StreamRules
from postlytics.streaming.runner import Batch, StreamSettings, start_job


def closed_window_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table for :func:`start_closed_windows`."""
    return AppendTable(
        spark,
        path,
        "hashtag string, window_start timestamp, window_end timestamp, post_count bigint",
    )


def start_closed_windows(
    source: Topic,
    table: AppendTable,
    settings: StreamSettings,
    rules: StreamRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append each trending window once, when the watermark passes its end, and then evict its state.

    Windows cannot close without a watermark, so the delay defaults to one minute unless ``rules`` sets it.
    """
    lateness_seconds = (
        MINUTE if rules.lateness_seconds is None else rules.lateness_seconds
    )

    def transform(posts: DataFrame) -> DataFrame:
        return trending_windows(
            with_event_time_watermark(posts, lateness_seconds), rules.trend
        )

    def write_batch(batch: Batch) -> None:
        table.append(batch.rows, batch.write_id)

    return start_job(
        "closed_windows",
        source,
        settings,
        transform,
        write_batch,
        in_order=True,
        fields=TREND_FIELDS,
    )


def trend_mood_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for :func:`start_trend_moods`."""
    schema = (
        "hashtag string, window_start timestamp, post_count bigint, positivo bigint, negativo bigint, "
        "neutro bigint, alert_count bigint"
    )
    return KeyedTable(
        spark, path, schema, WINDOW_KEY, TimePartitioning("window_start", "hour")
    )


def start_trend_moods(
    source: Topic,
    table: KeyedTable,
    settings: StreamSettings,
    rules: StreamRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert the sentiment and alert counts for each trending window."""

    def transform(posts: DataFrame) -> DataFrame:
        return compute_trend_sentiment(posts, rules.trend, rules.lexicon, rules.phrases)

    def write_batch(batch: Batch) -> None:
        table.upsert(batch.rows, batch.write_id)

    fields = ("text", "hashtag", "timestamp", "sensitive")
    return start_job(
        "trend_moods", source, settings, transform, write_batch, "update", fields=fields
    )


def leaderboard_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the output table for :func:`start_leaderboard`."""
    return SnapshotTable(
        spark, path, "place int, hashtag string, total_posts bigint, total_likes bigint"
    )


def start_leaderboard(
    source: Topic, board: SnapshotTable, settings: StreamSettings, count: int = 10
) -> StreamingQuery:
    """Overwrite the all-time top hashtags after each batch.

    Totals only increase, so the only candidates are the previous leaderboard and the hashtags updated in this
    batch. The cost per batch is therefore independent of the number of hashtags in state.
    """

    def transform(posts: DataFrame) -> DataFrame:
        tagged_posts = posts.where("hashtag IS NOT NULL")
        return tagged_posts.groupBy("hashtag").agg(
            F.count("*").alias("total_posts"), F.sum("likes").alias("total_likes")
        )

    def write_batch(batch: Batch) -> None:
        candidates = board.read().unionByName(top_hashtags(batch.rows, count))
        totals = candidates.groupBy("hashtag").agg(
            F.max(struct("total_posts", "total_likes")).alias("newest")
        )
        board.replace(top_hashtags(totals.select("hashtag", "newest.*"), count))

    return start_job(
        "leaderboard",
        source,
        settings,
        transform,
        write_batch,
        "update",
        fields=("hashtag", "likes"),
    )


def new_hashtag_table(spark: SparkSession, path: str, buckets: int = 4) -> KeyedTable:
    """Return the output table for :func:`start_new_hashtags`."""
    schema = (
        "hashtag string, post_count bigint, first_seen timestamp, last_seen timestamp"
    )
    return KeyedTable(
        spark, path, schema, ["hashtag"], HashPartitioning("hashtag", buckets)
    )


def start_new_hashtags(
    source: Topic,
    table: KeyedTable,
    settings: StreamSettings,
    archive: DataFrame,
    threshold: int = 5,
) -> StreamingQuery:
    """Track frequent hashtags that were not in the archive when the job started."""
    known_hashtags = ScratchSpace(source.spark).keep(get_distinct_hashtags(archive))

    def transform(posts: DataFrame) -> DataFrame:
        return find_frequent_hashtags(posts, threshold)

    def write_batch(batch: Batch) -> None:
        # Semi-join the known hashtags to the batch first, so they are scanned but not shuffled.
        known_in_batch = known_hashtags.join(batch.rows, "hashtag", "left_semi")
        table.upsert(
            batch.rows.join(known_in_batch, "hashtag", "left_anti"), batch.write_id
        )

    return start_job(
        "new_hashtags",
        source,
        settings,
        transform,
        write_batch,
        "update",
        fields=("hashtag",),
    )
