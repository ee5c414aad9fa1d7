"""Post ingestion and publishing: decoding, encoding, deduplication and archive merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators.derived import build_derived_messages
from postlytics.operators.messages import encode_archive
from postlytics.plans.core import SENTIMENT_STREAM_SQL, TREND_STREAM_SQL
from postlytics.plans.inputs import read_archived_posts, read_live_posts, replay_posts
from postlytics.plans.shared_sql import POSTS
from postlytics.schemas import POSTS_TOPIC
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.tables import AppendTable, new_write_id
from postlytics.sources.topics import FileTopic
from postlytics.streaming.archive import (
    archive_table,
    import_archive,
    start_archive_merge,
)
from postlytics.streaming.dedup import start_dedup, unique_post_table


def _json_sql(**fields: str) -> str:
    members = ", ".join(
        f"""'"{name}":' || to_json({value})""" for name, value in fields.items()
    )
    return f"'{{' || concat_ws(',', {members}) || '}}'"


def posts_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every message in the post topic into typed columns; unparseable values become null."""
    posts = read_live_posts(spark, sf_dir)
    return posts.select(
        "message_id", "username", "text", "hashtag", "likes", "event_time", "sensitive"
    )


POSTS_DECODE_SQL = f"SELECT message_id, username, text, hashtag, likes, event_time, sensitive FROM {POSTS}"


def posts_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the archive as keyed JSON messages, publish them to a replayable topic and return them."""
    messages = encode_archive(read_archived_posts(spark, sf_dir))
    FileTopic(spark, ScratchSpace(spark).path(POSTS_TOPIC)).publish(
        messages, new_write_id()
    )
    return messages


_ARCHIVED_JSON = _json_sql(
    user="username",
    text="text",
    hashtag="[tag FOR tag IN hashtags IF tag IS NOT NULL][1]",
    timestamp="floor(epoch_us(posted_at) / 1000)::BIGINT::VARCHAR",
)
POSTS_ENCODE_SQL = (
    f"SELECT post_id, username AS msg_key, {_ARCHIVED_JSON} AS msg_value FROM raw_posts"
)


def derived_messages_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the trend, sentiment and alert topic messages from the posts, using final trend counts."""
    return build_derived_messages(read_live_posts(spark, sf_dir), ScratchSpace(spark))


_TREND_JSON = _json_sql(
    hashtag="hashtag",
    post_count="post_count",
    total_likes="total_likes",
    window_start="strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z')",
    window_end="strftime(window_end, '%Y-%m-%dT%H:%M:%S.000Z')",
)
_SENTIMENT_JSON = _json_sql(
    user="username",
    hashtag="hashtag",
    sentiment="sentiment",
    score="score",
    text="text",
)
_ALERT_JSON = _json_sql(user="username", text="text", timestamp="raw_timestamp")
DERIVED_MESSAGES_ENCODE_SQL = f"""
SELECT 'trending-hashtags' AS topic, hashtag AS msg_key, {_TREND_JSON} AS msg_value FROM ({TREND_STREAM_SQL})
UNION ALL SELECT 'sentiment-events', username, {_SENTIMENT_JSON} FROM ({SENTIMENT_STREAM_SQL})
UNION ALL SELECT 'alert-events', username, {_ALERT_JSON} FROM {POSTS} WHERE is_alert
"""


def posts_dedup_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate streamed posts that have an event time, regardless of how often or how late they are resent."""
    return replay_posts(spark, sf_dir, start_dedup, unique_post_table)


def archive_merge_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the stream into a copy of the archive, inserting only the missing posts."""

    def create_archive_copy(session: SparkSession, path: str) -> AppendTable:
        archive = archive_table(session, path)
        import_archive(read_archived_posts(session, sf_dir), archive)
        return archive

    merged = replay_posts(spark, sf_dir, start_archive_merge, create_archive_copy)
    return merged.select(
        "post_id", "origin", "user_id", "username", "text", "hashtags", "posted_at"
    )
