"""Moderation queries: alert triggers, missed alerts, author resolution and responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import alerts
from postlytics.operators.linking import resolve_authors
from postlytics.operators.reviews import evaluate_alert_phrases
from postlytics.operators.watchlists import screen_posts
from postlytics.plans.inputs import read_archived_posts, read_live_posts, replay_posts
from postlytics.plans.shared_sql import ALERT_ROWS, ARCHIVE, MENTIONS, PHRASES, POSTS
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.stored import read_table
from postlytics.streaming.authors import (
    cooldown_table,
    response_table,
    start_alert_responses,
    start_cooldown,
)


def alert_resolve_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each alert's username to a stable user ID as of the alert time."""
    return resolve_authors(
        read_table(spark, sf_dir, "alert_events"),
        read_archived_posts(spark, sf_dir),
        ScratchSpace(spark),
    )


ALERT_RESOLVE_AUTHORS_SQL = f"""
SELECT alert_id, coalesce(alert.user_id, post.user_id) AS user_id,
       CASE WHEN alert.user_id IS NOT NULL THEN 'kept' WHEN post.user_id IS NOT NULL THEN 'matched'
            ELSE 'unmatched' END AS link
FROM {ALERT_ROWS} AS alert LEFT JOIN {ARCHIVE} AS post
    ON post.username = alert.username AND post.user_id IS NOT NULL AND posted_at <= alerted_at
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY posted_at DESC, post_id DESC) = 1
"""


def alerts_custom_watchlists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match archived posts against each user-defined phrase watchlist."""
    return screen_posts(
        read_archived_posts(spark, sf_dir), read_table(spark, sf_dir, "word_lists")
    )


ALERTS_CUSTOM_WATCHLISTS_SQL = """
SELECT post_id, list_name, count(*)::INTEGER AS matched_terms,
       first(phrase ORDER BY strpos(lowered, phrase), length(phrase) DESC) AS first_term
FROM (SELECT post_id, lower(text) AS lowered FROM raw_posts)
JOIN (SELECT DISTINCT list_name, trim(lower(term), ' ') AS phrase FROM word_lists WHERE kind = 'sensitive')
    ON phrase <> '' AND contains(lowered, phrase)
GROUP BY post_id, list_name
"""


def alerts_missed_by_spelling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sensitive posts that the alert rule misses only because of accents or whitespace."""
    return alerts.find_missed_alerts(read_live_posts(spark, sf_dir))


ALERTS_MISSED_BY_SPELLING_SQL = rf"""
SELECT message_id, username, text, min(phrase) AS phrase
FROM (SELECT *, regexp_replace(strip_accents(lower(text)), '[ \t\n\v\f\r\xA0]+', ' ', 'g') AS folded FROM {POSTS}),
     (SELECT unnest({PHRASES}) AS phrase)
WHERE NOT is_alert AND contains(folded, strip_accents(phrase)) GROUP BY ALL
"""


def alert_trigger_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count alerts per trigger (the sensitive flag or a phrase), and those where it was the only trigger."""
    return alerts.trigger_counts(
        read_live_posts(spark, sf_dir, "user", "text", "sensitive")
    )


ALERT_TRIGGER_COUNTS_SQL = f"""
SELECT trigger_name, count(message_id) AS alert_count, count(message_id) FILTER (fired = 1) AS sole_count,
       count(DISTINCT username) AS author_count
FROM (SELECT *, count(*) OVER (PARTITION BY message_id) AS fired
      FROM (SELECT unnest(['flag'] || {PHRASES}) AS trigger_name)
      LEFT JOIN (SELECT * FROM {POSTS} WHERE is_alert)
          ON if(trigger_name = 'flag', sensitive = 'true', contains(lower(text), trigger_name)))
GROUP BY trigger_name
"""


def alert_phrase_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the precision and recall of each alert phrase against human reviews."""
    return evaluate_alert_phrases(
        read_archived_posts(spark, sf_dir), read_table(spark, sf_dir, "post_reviews")
    )


ALERT_PHRASE_ACCURACY_SQL = f"""
WITH judged AS (
    SELECT [listed FOR listed IN {PHRASES} IF contains(lower(text), listed)] AS found, share > 0.5 AS is_sensitive
    FROM raw_posts
    JOIN (SELECT post_id, avg(is_sensitive::INTEGER) AS share FROM (SELECT DISTINCT * FROM post_reviews)
          GROUP BY post_id) USING (post_id)
    WHERE text IS NOT NULL AND share <> 0.5)
SELECT phrase, count(*) FILTER (matches) AS matched_posts,
       count(*) FILTER (matches AND is_sensitive) AS confirmed_posts,
       confirmed_posts / nullif(matched_posts, 0) AS phrase_precision,
       confirmed_posts / nullif(count(*) FILTER (is_sensitive), 0) AS phrase_recall
FROM (SELECT *, if(phrase = 'any phrase', len(found) > 0, list_contains(found, phrase)) AS matches
      FROM (SELECT unnest({PHRASES} || ['any phrase']) AS phrase) LEFT JOIN judged ON true)
GROUP BY phrase
"""


def alert_author_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each alert with its author's activity and sentiment over the preceding 30 minutes."""
    return alerts.author_context(read_live_posts(spark, sf_dir), ScratchSpace(spark))


ALERT_AUTHOR_CONTEXT_SQL = f"""
WITH posts AS (SELECT message_id, username, event_time, score, is_alert FROM {POSTS} WHERE text IS NOT NULL)
SELECT alert.message_id, count(earlier.message_id) AS prior_posts,
       count(*) FILTER (earlier.score < 0) AS prior_negative, count(*) FILTER (earlier.is_alert) AS prior_alerts,
       max_by(earlier.message_id, (earlier.event_time, earlier.message_id)) AS previous_message_id
FROM (SELECT * FROM posts WHERE is_alert) AS alert LEFT JOIN posts AS earlier
    ON earlier.username = alert.username AND earlier.event_time < alert.event_time
    AND earlier.event_time >= alert.event_time - INTERVAL 1800 SECOND
GROUP BY alert.message_id
"""


def alert_cooldown_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all streamed alerts, with notifications throttled to one per author every ten minutes."""
    return replay_posts(spark, sf_dir, start_cooldown, cooldown_table)


ALERT_COOLDOWN_STREAM_SQL = f"""
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT message_id, username, arrived_at,
           row_number() OVER (PARTITION BY username ORDER BY arrived_at, message_id) AS turn
    FROM {POSTS} WHERE is_alert),
walk AS (
    SELECT message_id, username, turn, message_id AS covered_by, arrived_at AS notified_at
    FROM alerts WHERE turn = 1 OR username IS NULL
    UNION ALL
    SELECT alerts.message_id, alerts.username, alerts.turn,
           if(arrived_at >= notified_at + INTERVAL 600 SECOND, alerts.message_id, covered_by),
           if(arrived_at >= notified_at + INTERVAL 600 SECOND, arrived_at, notified_at)
    FROM walk JOIN alerts ON alerts.username = walk.username AND alerts.turn = walk.turn + 1)
SELECT message_id, username, covered_by = message_id AS notified, covered_by FROM walk
"""


def alert_responses_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each streamed alert to the first post mentioning its author within ten minutes, if any."""
    responses = replay_posts(spark, sf_dir, start_alert_responses, response_table)
    return responses.select("message_id", "response_message_id", "wait_seconds")


ALERT_RESPONSES_STREAM_SQL = f"""
WITH posts AS (
    SELECT message_id, lower(username) AS account, text, epoch(event_time)::BIGINT AS second, is_alert
    FROM {POSTS} WHERE username IS NOT NULL AND text IS NOT NULL AND event_time IS NOT NULL)
SELECT alert.message_id, reply.message_id AS response_message_id, reply.second - alert.second AS wait_seconds
FROM (SELECT * FROM posts WHERE is_alert) AS alert
LEFT JOIN (SELECT *, unnest({MENTIONS}) AS mentioned FROM posts) AS reply
    ON mentioned = alert.account AND reply.account <> alert.account AND reply.second - alert.second BETWEEN 1 AND 600
QUALIFY row_number() OVER (PARTITION BY alert.message_id ORDER BY reply.second, reply.message_id) = 1
"""
