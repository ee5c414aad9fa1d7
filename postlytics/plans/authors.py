"""Author analytics: posting frequency, repeated text, sessions, negative streaks, influence and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import authors, networks
from postlytics.plans.inputs import read_archived_posts, read_live_posts, replay_posts
from postlytics.plans.shared_sql import MENTIONS, POSTS
from postlytics.sources.scratch import ScratchSpace
from postlytics.streaming.authors import (
    session_table,
    start_negative_streaks,
    start_sessions,
    streak_table,
)


def author_activity_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each author's post volume, frequency, repetition and sentiment for bot detection."""
    return authors.activity_profiles(
        read_live_posts(spark, sf_dir), ScratchSpace(spark)
    )


AUTHOR_ACTIVITY_PROFILES_SQL = f"""
SELECT username, count(*) AS post_count, count(DISTINCT text) AS distinct_texts, median(gap) AS median_gap_seconds,
       first(hashtag ORDER BY uses DESC, hashtag) AS top_hashtag, avg(score) AS mean_score
FROM (SELECT *, epoch(event_time) - epoch(lag(event_time) OVER (PARTITION BY username ORDER BY event_time)) AS gap,
             count(hashtag) OVER (PARTITION BY username, hashtag) AS uses
      FROM {POSTS} WHERE username IS NOT NULL AND text IS NOT NULL AND event_time IS NOT NULL)
GROUP BY username
"""


def repeated_text_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find texts posted more than five times in a five-minute window; a low author count suggests a campaign."""
    return authors.repeated_texts(
        read_live_posts(spark, sf_dir, "user", "text", "timestamp")
    )


REPEATED_TEXT_CAMPAIGNS_SQL = f"""
SELECT text, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       count(DISTINCT (username, raw_timestamp)) AS post_count, count(DISTINCT username) AS author_count
FROM {POSTS} WHERE username IS NOT NULL AND text <> '' AND event_time IS NOT NULL
GROUP BY text, window_start HAVING post_count > 5
"""


def author_sessions_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each author's streamed posts using a five-minute inactivity gap."""
    return replay_posts(spark, sf_dir, start_sessions, session_table)


AUTHOR_SESSIONS_STREAM_SQL = f"""
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY username ORDER BY event_time) + INTERVAL 300 SECOND
        AS opens
    FROM {POSTS} WHERE username IS NOT NULL AND event_time IS NOT NULL)
SELECT username, min(event_time) AS first_post_at, max(event_time) AS last_post_at, count(*) AS post_count,
       sum(likes)::BIGINT AS total_likes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY username ORDER BY event_time) AS session FROM marked)
GROUP BY username, session
"""


def negative_streaks_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one warning per streak of three or more consecutive negative posts by the same author."""
    return replay_posts(spark, sf_dir, start_negative_streaks, streak_table)


NEGATIVE_STREAKS_STREAM_SQL = f"""
SELECT message_id, username, first(message_id) OVER streak AS first_message_id, arrived_at AS raised_at
FROM (SELECT *, count(*) FILTER (score >= 0) OVER (PARTITION BY username ORDER BY arrived_at, message_id) AS breaks
      FROM {POSTS} WHERE username IS NOT NULL AND text IS NOT NULL)
WHERE score < 0
WINDOW streak AS (PARTITION BY username, breaks ORDER BY arrived_at, message_id)
QUALIFY row_number() OVER streak = 3
"""


def author_influence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score account influence with weighted PageRank over the mention graph."""
    return networks.compute_author_pagerank(
        read_archived_posts(spark, sf_dir), ScratchSpace(spark)
    )


_RANK_STEP = """,
ranks_{step} AS MATERIALIZED (
    SELECT account, (0.15 + 0.85 * stranded) / (SELECT count(*) FROM accounts) + 0.85 * coalesce(received, 0)
        AS influence
    FROM accounts
    LEFT JOIN (SELECT target AS account, sum(influence * share) AS received
               FROM edges JOIN ranks_{previous} ON account = source GROUP BY target) USING (account),
         (SELECT coalesce(sum(influence), 0) AS stranded FROM ranks_{previous} ANTI JOIN edges ON account = source))"""
AUTHOR_INFLUENCE_SQL = f"""
WITH edges AS MATERIALIZED (
    SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM (SELECT lower(username) AS source, unnest({MENTIONS}) AS target FROM raw_posts)
    WHERE source <> target GROUP BY source, target),
accounts AS MATERIALIZED (SELECT source AS account FROM edges UNION SELECT target FROM edges),
ranks_0 AS (SELECT account, 1 / count(*) OVER () AS influence FROM accounts)
{"".join(_RANK_STEP.format(step=step, previous=step - 1) for step in range(1, 21))}
SELECT account, influence, (SELECT count(*) FROM edges WHERE target = account) AS mentioned_by FROM ranks_20
"""


def author_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities in the mention graph and report a representative hashtag for each."""
    return networks.detect_author_communities(
        read_archived_posts(spark, sf_dir), ScratchSpace(spark)
    )
