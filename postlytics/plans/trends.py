"""Trend analysis queries covering the changelog, history, and contributing posts and authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.jobs import maintenance
from postlytics.operators import trend_history, trends
from postlytics.operators.messages import decode_trends
from postlytics.plans.inputs import (
    read_archived_posts,
    read_live_posts,
    replay_posts,
    stored_topic,
)
from postlytics.plans.shared_sql import (
    TAG_USES,
    TREND_ROWS,
    TREND_UPDATES,
    WINDOWED_POSTS,
)
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.stored import read_table
from postlytics.streaming.hashtags import (
    closed_window_table,
    start_closed_windows,
    start_trend_moods,
    trend_mood_table,
)


def trend_changelog_compact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest update for each hashtag and window in the trend topic."""
    updates_df = decode_trends(read_table(spark, sf_dir, "trend_messages"))
    return trend_history.compact_changelog(updates_df).drop("window_end")


TREND_CHANGELOG_COMPACT_SQL = f"""
SELECT hashtag, window_start, post_count, total_likes, arrived_at,
       count(*) OVER (PARTITION BY hashtag, window_start) AS update_count
FROM {TREND_UPDATES} WHERE hashtag IS NOT NULL AND window_start IS NOT NULL AND post_count IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hashtag, window_start ORDER BY arrived_at DESC, message_id DESC) = 1
"""


def top_hashtags_corrected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten hashtags in the compacted changelog, including totals over non-overlapping windows."""
    return trend_history.rank_corrected_hashtags(trend_changelog_compact(spark, sf_dir))


TOP_HASHTAGS_CORRECTED_SQL = f"""
SELECT (row_number() OVER (ORDER BY sum(post_count) DESC, hashtag))::INTEGER AS place, hashtag,
       sum(post_count)::BIGINT AS total_posts, sum(total_likes)::BIGINT AS total_likes, count(*) AS windows_appeared,
       sum(if(time_bucket(INTERVAL 30 SECOND, window_start) = window_start, post_count, 0))::BIGINT AS disjoint_posts
FROM ({TREND_CHANGELOG_COMPACT_SQL}) GROUP BY hashtag QUALIFY place <= 10
"""


def top_hashtags_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten hashtags per hour, with their rank in the previous hour."""
    return trend_history.rank_hashtags_hourly(
        trend_changelog_compact(spark, sf_dir), ScratchSpace(spark)
    )


TOP_HASHTAGS_HOURLY_SQL = f"""
WITH chart AS (
    SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY total_posts DESC, hashtag))::INTEGER
               AS place, hashtag, total_posts
    FROM (SELECT date_trunc('hour', window_start) AS hour_start, hashtag, sum(post_count)::BIGINT AS total_posts
          FROM ({TREND_CHANGELOG_COMPACT_SQL}) GROUP BY ALL))
SELECT chart.*, earlier.place AS previous_place
FROM chart LEFT JOIN chart AS earlier
    ON earlier.hashtag = chart.hashtag AND earlier.hour_start = chart.hour_start - INTERVAL 1 HOUR
WHERE chart.place <= 10
"""


def trend_table_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the append-only trend table into a keyed table, upsert newer topic updates and return the result."""
    table = maintenance.keyed_trend_table(spark, ScratchSpace(spark).path("trends"))
    maintenance.import_trend_rows(read_table(spark, sf_dir, "trending_hashtags"), table)
    maintenance.merge_trend_updates(
        stored_topic(spark, sf_dir, "trend_messages"), table
    )
    return table.read()


TREND_TABLE_UPSERT_SQL = f"""
WITH stored AS (
    SELECT * FROM {TREND_ROWS} WHERE hashtag IS NOT NULL AND window_start IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY hashtag, window_start ORDER BY created_at DESC NULLS LAST, trend_id DESC) = 1)
SELECT hashtag, window_start, if(action = 'kept', total_posts, post_count) AS total_posts,
       if(action = 'kept', created_at, arrived_at) AS updated_at, action
FROM (SELECT *, CASE WHEN trend_id IS NULL THEN 'inserted'
                     WHEN arrived_at > coalesce(created_at, '-infinity') THEN 'updated' ELSE 'kept' END AS action
      FROM stored FULL JOIN ({TREND_CHANGELOG_COMPACT_SQL}) USING (hashtag, window_start))
"""


def trend_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill trends from the archive for three window configurations, overwriting the table day by day."""
    table = maintenance.backfill_table(spark, ScratchSpace(spark).path("backfill"))
    maintenance.backfill_trends(read_archived_posts(spark, sf_dir), table)
    return table.read()


TREND_BACKFILL_SQL = f"""
SELECT size_seconds, hashtag, window_start, window_start + to_seconds(size_seconds) AS window_end,
       count(*) AS post_count
FROM (SELECT size_seconds, hashtag,
             time_bucket(to_seconds(slide), posted_at) - to_seconds(unnest(range(0, size_seconds, slide)))
                 AS window_start
      FROM {TAG_USES}, (VALUES (30, 10), (300, 300), (10800, 3600)) AS shapes(size_seconds, slide)
      WHERE posted_at IS NOT NULL)
GROUP BY ALL HAVING count(*) > 5
"""


def trend_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each hashtag's continuous trending periods, with their window counts and peaks."""
    return trend_history.find_trend_episodes(
        read_table(spark, sf_dir, "trending_hashtags")
    )


TREND_EPISODES_SQL = f"""
WITH marked AS (
    SELECT *, window_start > max(window_end) OVER (
        PARTITION BY hashtag ORDER BY window_start, trend_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens
    FROM {TREND_ROWS} WHERE hashtag IS NOT NULL AND total_posts IS NOT NULL AND window_end > window_start)
SELECT hashtag, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(DISTINCT (window_start, window_end)) AS window_count, max(total_posts)::BIGINT AS peak_posts,
       first(window_start ORDER BY total_posts DESC, window_start) AS peak_at
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY hashtag ORDER BY window_start, trend_id) AS episode
      FROM marked)
GROUP BY hashtag, episode
"""


def trend_updates_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the trend job's 10-second updates to show when each window first trended and how it grew."""
    return trends.replay_updates(
        read_live_posts(spark, sf_dir, "hashtag", "likes", "timestamp")
    )


TREND_UPDATES_REPLAY_SQL = f"""
SELECT hashtag, window_start, trigger_at,
       (row_number() OVER (PARTITION BY hashtag, window_start ORDER BY trigger_at))::INTEGER AS update_no,
       post_count, total_likes
FROM (SELECT DISTINCT hashtag, window_start, trigger_at, count(*) OVER so_far AS post_count,
             (sum(likes) OVER so_far)::BIGINT AS total_likes
      FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, arrived_at) + INTERVAL 10 SECOND AS trigger_at
            FROM {WINDOWED_POSTS})
      WINDOW so_far AS (PARTITION BY hashtag, window_start ORDER BY trigger_at))
WHERE post_count > 5
"""


def trend_top_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three most liked posts per trending window, deduplicated by text."""
    return trends.get_top_posts(
        read_live_posts(spark, sf_dir, "user", "text", "hashtag", "likes", "timestamp")
    )


TREND_TOP_POSTS_SQL = f"""
WITH trending AS (SELECT * FROM {WINDOWED_POSTS} QUALIFY count(*) OVER (PARTITION BY hashtag, window_start) > 5),
     originals AS (
         SELECT * FROM trending WHERE text IS NOT NULL QUALIFY row_number() OVER (
             PARTITION BY hashtag, window_start, text ORDER BY likes DESC NULLS LAST, event_time, message_id) = 1)
SELECT hashtag, window_start, (row_number() OVER (
           PARTITION BY hashtag, window_start ORDER BY likes DESC NULLS LAST, event_time, message_id))::INTEGER
           AS place,
       message_id, username, text, likes
FROM originals QUALIFY place <= 3
"""


def trend_author_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute author concentration per trending window to identify trends driven by a few accounts."""
    return trends.compute_author_concentration(
        read_live_posts(spark, sf_dir, "user", "hashtag", "timestamp")
    )


TREND_AUTHOR_CONCENTRATION_SQL = f"""
SELECT hashtag, window_start, count(*) AS post_count, count(DISTINCT username) AS author_count,
       first(username ORDER BY own_posts DESC, username) AS top_author, max(own_posts) / count(*) AS top_share,
       count(*) - max(own_posts) <= 5 AS needs_top_author
FROM (SELECT *, count(username) OVER (PARTITION BY hashtag, window_start, username) AS own_posts
      FROM {WINDOWED_POSTS})
GROUP BY hashtag, window_start HAVING count(*) > 5
"""


def trend_sentiment_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stream's final sentiment and alert counts for each trending window."""
    return replay_posts(spark, sf_dir, start_trend_moods, trend_mood_table)


TREND_SENTIMENT_STREAM_SQL = f"""
SELECT hashtag, window_start, count(*) AS post_count, count(*) FILTER (score > 0) AS positivo,
       count(*) FILTER (score < 0) AS negativo, count(*) FILTER (score = 0) AS neutro,
       count(*) FILTER (is_alert) AS alert_count
FROM {WINDOWED_POSTS} GROUP BY hashtag, window_start HAVING count(*) > 5
"""


def trend_closed_windows_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per trending window, finalized by a one-minute watermark."""
    return replay_posts(spark, sf_dir, start_closed_windows, closed_window_table)
