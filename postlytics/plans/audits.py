"""Data quality audits: invalid posts, missing or duplicate rows, late data and schema drift."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from postlytics.jobs import quality
from postlytics.operators.audits import (
    audit_key_skew,
    audit_lateness,
    audit_offsets,
    audit_schema_drift,
)
from postlytics.plans.inputs import read_live_posts
from postlytics.plans.shared_sql import (
    POSTS,
    SENTIMENT_EVENTS,
    TREND_ROWS,
    TREND_UPDATES,
    json_objects_sql,
)
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.stored import read_sinks, read_table

_TOPICS = ("post_messages", "trend_messages", "sentiment_messages", "alert_messages")


def _read_all_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    topic_dfs = [
        read_table(spark, sf_dir, topic).withColumn("topic", lit(topic))
        for topic in _TOPICS
    ]
    return reduce(DataFrame.unionByName, topic_dfs)


def posts_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid messages and return one row per validation error."""
    scratch = ScratchSpace(spark)
    clean_table = quality.clean_post_table(spark, scratch.path("clean"))
    quarantine_table = quality.quarantine_table(spark, scratch.path("quarantine"))
    quality.quarantine_posts(
        read_table(spark, sf_dir, "post_messages"), clean_table, quarantine_table
    )
    return quarantine_table.read().select(
        "message_id", explode("faults").alias("fault"), "msg_value"
    )


POSTS_QUARANTINE_SQL = f"""
SELECT * FROM (
    SELECT message_id, unnest(CASE WHEN doc IS NULL THEN ['unreadable'] ELSE [
        if(text IS NULL, 'no_text', NULL), if(hashtag IS NULL, 'no_hashtag', NULL),
        if(event_time IS NULL, 'bad_time', NULL), if(likes IS NULL, 'bad_likes', NULL),
        if(length(username) > 100, 'user_too_long', NULL), if(length(hashtag) > 255, 'hashtag_too_long', NULL)
    ] END) AS fault, msg_value FROM {POSTS})
WHERE fault IS NOT NULL
"""


def sinks_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each product's topic and table, counting matched rows and rows found in only one sink."""
    diff_table = quality.difference_table(
        spark, ScratchSpace(spark).path("differences")
    )
    return quality.reconcile_sinks(read_sinks(spark, sf_dir), diff_table)


SINKS_RECONCILE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{product}' AS product, (SELECT count(*) FROM ({topic_sql} INTERSECT ALL {table_sql})) AS matched,
           (SELECT count(*) FROM ({topic_sql} EXCEPT ALL {table_sql})) AS only_in_topic,
           (SELECT count(*) FROM ({table_sql} EXCEPT ALL {topic_sql})) AS only_in_table
    """
    for product, topic_sql, table_sql in [
        (
            "trends",
            f"SELECT hashtag, window_start, post_count FROM {TREND_UPDATES} WHERE doc IS NOT NULL",
            f"SELECT hashtag, window_start, total_posts FROM {TREND_ROWS}",
        ),
        (
            "sentiment",
            f"SELECT text, sentiment FROM {SENTIMENT_EVENTS} WHERE doc IS NOT NULL",
            "SELECT text, sentiment FROM sentiment_analysis",
        ),
        (
            "alerts",
            f"SELECT doc->>'user', doc->>'text' FROM {json_objects_sql('alert_messages')} WHERE doc IS NOT NULL",
            "SELECT username, text FROM alert_events",
        ),
    ]
)


def topic_offset_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report offset gaps and duplicate messages for each partition of the four topics."""
    return audit_offsets(_read_all_messages(spark, sf_dir))


TOPIC_OFFSET_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{topic}' AS topic, partition_no, count(*) AS message_count, min(log_offset) AS first_offset,
           max(log_offset) AS last_offset, count(*) FILTER (gap > 0) AS gap_count,
           sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap,
           count(*) FILTER (msg_value IS NOT NULL AND log_offset > first_copy) AS repeated_values
    FROM (SELECT *, min(log_offset) OVER (PARTITION BY partition_no, msg_value) AS first_copy,
                 greatest(log_offset - lag(log_offset) OVER (PARTITION BY partition_no ORDER BY log_offset) - 1, 0)
                     AS gap
          FROM {topic})
    GROUP BY partition_no
    """ for topic in _TOPICS)


def topic_key_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the partition skew caused by keying the four topics by author or hashtag."""
    return audit_key_skew(_read_all_messages(spark, sf_dir))


TOPIC_KEY_LOAD_SQL = " UNION ALL ".join(f"""
    SELECT '{topic}' AS topic, partition_no, count(*) AS message_count,
           coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes, count(DISTINCT msg_key) AS key_count,
           first(msg_key ORDER BY own_messages DESC, msg_key) AS busiest_key,
           max(own_messages) / count(*) AS busiest_share
    FROM (SELECT *, count(msg_key) OVER (PARTITION BY partition_no, msg_key) AS own_messages FROM {topic})
    GROUP BY partition_no
    """ for topic in _TOPICS)


def late_posts_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the posts that the trend job could drop under each candidate watermark delay."""
    return audit_lateness(
        read_live_posts(spark, sf_dir, "timestamp"), ScratchSpace(spark)
    )


LATE_POSTS_AUDIT_SQL = f"""
WITH posts AS (
    SELECT max(event_time) OVER (ORDER BY arrived_at, message_id) - event_time AS lateness
    FROM {POSTS} WHERE event_time <= arrived_at + INTERVAL 5 SECOND)
SELECT limit_seconds, count(lateness) AS post_count,
       count(*) FILTER (lateness > to_seconds(limit_seconds)) AS late_posts,
       late_posts / nullif(post_count, 0) AS late_share
FROM (VALUES (0), (10), (60), (600), (3600)) AS limits(limit_seconds) LEFT JOIN posts ON true
GROUP BY limit_seconds
"""


def post_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the fields and JSON types observed in post messages, flagging the fields declared in the schema."""
    return audit_schema_drift(read_table(spark, sf_dir, "post_messages"))


POST_SCHEMA_DRIFT_SQL = f"""
SELECT key AS field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       key IN ('user', 'text', 'hashtag', 'likes', 'timestamp', 'sensitive') AS declared,
       count(DISTINCT message_id) AS message_count, min(arrived_at) AS first_seen
FROM {json_objects_sql("post_messages")}, json_each(doc) GROUP BY ALL
"""
