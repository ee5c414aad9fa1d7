"""Streaming deduplication of resent messages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import StreamingQuery

from postlytics.functions.text import fingerprint
from postlytics.sources.tables import AppendTable
from postlytics.sources.topics import Topic
from postlytics.streaming.runner import StreamSettings, start_job

_POST_COLUMNS = ["message_id", "username", "text", "hashtag", "likes", "event_time"]


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` for the lifetime of a stream, across batches and restarts.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would go to one task. Each
    task therefore deduplicates within every Arrow batch before the shuffle, sending only the keys to Python.
    The state store also holds only keys.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, keys), np.arange(len(keys)))

    return df.where(is_first_in_batch.asNondeterministic()(key)).dropDuplicates([key])


def unique_post_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table for :func:`start_dedup`."""
    schema = "message_id bigint, username string, text string, hashtag string, likes int, event_time timestamp"
    return AppendTable(spark, path, schema)


def start_dedup(
    source: Topic, table: AppendTable, settings: StreamSettings
) -> StreamingQuery:
    """Append posts that have an event time, deduplicated by exact message value."""

    def transform(posts: DataFrame) -> DataFrame:
        valid_posts = posts.where("event_time IS NOT NULL").select(
            *_POST_COLUMNS, fingerprint("msg_value").alias("value")
        )
        return deduplicate_stream(valid_posts, "value").drop("value")

    return start_job(
        "dedup",
        source,
        settings,
        transform,
        lambda batch: table.append(batch.rows, batch.write_id),
    )
