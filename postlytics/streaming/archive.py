"""Incrementally merge streamed posts into the post archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    current_timestamp,
    lit,
    struct,
    to_json,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from postlytics.functions.clock import period_start
from postlytics.functions.text import fingerprint
from postlytics.operators.ordering import with_global_row_number
from postlytics.schemas import STORED_TABLES
from postlytics.sources.partitioning import TimePartitioning
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.tables import AppendTable, IdSequence
from postlytics.sources.topics import Topic
from postlytics.streaming.runner import Batch, StreamSettings, start_job

_DEDUP_KEY = ["username", "text", "posted_at"]
_PAYLOAD_FIELDS = ("user", "text", "hashtag", "timestamp")


def archive_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the archive table, partitioned by day so that deduplicating a batch only reads the days it covers."""
    return AppendTable(
        spark,
        path,
        f"{STORED_TABLES['raw_posts']}, origin string",
        TimePartitioning("posted_at", "day"),
    )


def import_archive(posts: DataFrame, archive: AppendTable) -> None:
    """Seed ``archive`` with existing posts, unchanged. Subsequent calls are no-ops."""
    archive.append(posts.withColumn("origin", lit("archive")), "imported")


def find_unarchived_posts(posts: DataFrame, archived_posts: DataFrame) -> DataFrame:
    """Deduplicate posts by author, text and second, keeping the earliest arrival, and drop those already archived.

    The archive is reduced to the fingerprints of potential matches before any of it is shuffled.
    """
    post_hash = fingerprint(
        to_json(struct("username", "text", unix_seconds("posted_at").alias("second")))
    )
    first_message = F.min(
        struct("arrived_at", "message_id", *_DEDUP_KEY, "hashtag")
    ).alias("first")
    deduplicated_df = posts.groupBy(post_hash.alias("identity")).agg(first_message)
    normalized_df = archived_posts.withColumn("posted_at", period_start("posted_at", 1))
    known_hashes = normalized_df.join(
        posts, ["username", "posted_at"], "left_semi"
    ).select(post_hash.alias("identity"))
    new_posts = deduplicated_df.join(
        known_hashes.distinct(), "identity", "left_anti"
    ).select("first.*")
    return new_posts.select(
        *_DEDUP_KEY, array_compact(array("hashtag")).alias("hashtags")
    )


def start_archive_merge(
    source: Topic, archive: AppendTable, settings: StreamSettings
) -> StreamingQuery:
    """Start a stream that inserts posts missing from the archive, assigning them the next available IDs."""
    post_ids = IdSequence(archive, "post_id")

    def transform(posts: DataFrame) -> DataFrame:
        renamed_df = posts.withColumnRenamed("event_time", "posted_at")
        return renamed_df.dropna(subset=_DEDUP_KEY).select(
            *_DEDUP_KEY, "arrived_at", "message_id", "hashtag"
        )

    def write_batch(batch: Batch) -> None:
        archived_posts = archive.read(archive.partitions_of(batch.rows))
        with ScratchSpace(source.spark) as scratch:
            new_posts = with_global_row_number(
                find_unarchived_posts(batch.rows, archived_posts), [], "row_no", scratch
            )

            def build_archive_rows(first_id: int) -> DataFrame:
                return new_posts.withColumns(
                    {
                        "post_id": col("row_no") + (first_id - 1),
                        "user_id": lit(None),
                        "created_at": current_timestamp(),
                        "origin": lit("stream"),
                    }
                )

            post_ids.append(build_archive_rows, batch.write_id)

    return start_job(
        "archive",
        source,
        settings,
        transform,
        write_batch,
        in_order=True,
        fields=_PAYLOAD_FIELDS,
    )
