"""Dashboard panel queries over the stored serving tables, evaluated as of the end of their history."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from postlytics.operators import panels
from postlytics.operators.messages import decode_sentiments
from postlytics.plans.inputs import read_live_posts
from postlytics.plans.shared_sql import (
    ALERT_ROWS,
    POSTS,
    SENTIMENT_EVENTS,
    SENTIMENT_ROWS,
    TREND_ROWS,
)
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.stored import read_table

AS_OF = datetime(2025, 3, 1, tzinfo=UTC)

_AS_OF = "TIMESTAMP '2025-03-01 00:00:00'"
_AN_HOUR_BEFORE = f"{_AS_OF} - INTERVAL 1 HOUR"


def panel_top_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last hour's top ten trend rows by post count."""
    return panels.get_top_trend_rows(
        read_table(spark, sf_dir, "trending_hashtags"), AS_OF
    )


PANEL_TOP_HASHTAGS_SQL = f"""
SELECT (row_number() OVER (ORDER BY total_posts DESC NULLS LAST, window_start, hashtag NULLS LAST))::INTEGER
           AS place,
       hashtag AS metric, total_posts::BIGINT AS value, window_start
FROM {TREND_ROWS} WHERE window_start >= {_AN_HOUR_BEFORE} QUALIFY place <= 10
"""


def panel_sentiment_last_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the last hour's posts by stored sentiment label."""
    return panels.count_recent_sentiment(
        read_table(spark, sf_dir, "sentiment_analysis"), AS_OF
    )


PANEL_SENTIMENT_LAST_HOUR_SQL = f"""
SELECT sentiment AS metric, count(*) AS value,
       (row_number() OVER (ORDER BY count(*) DESC, sentiment NULLS LAST))::INTEGER AS place
FROM {SENTIMENT_ROWS} WHERE scored_at >= {_AN_HOUR_BEFORE} GROUP BY sentiment
"""


def panel_window_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last hour's window counts as a time series, with one numbered point per stored row."""
    points = panels.get_window_volume_series(
        read_table(spark, sf_dir, "trending_hashtags"), ScratchSpace(spark), AS_OF
    )
    return points.select("trend_id", "point_no", "time", "total_posts")


PANEL_WINDOW_VOLUME_SQL = f"""
SELECT trend_id, row_number() OVER (ORDER BY window_start, hashtag NULLS LAST, trend_id) AS point_no,
       window_start AS time, total_posts::BIGINT AS total_posts
FROM {TREND_ROWS} WHERE window_start BETWEEN {_AN_HOUR_BEFORE} AND {_AS_OF}
"""


def panel_latest_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 20 alerts from the last hour, with the row count for the panel footer."""
    return panels.get_latest_alerts(read_table(spark, sf_dir, "alert_events"), AS_OF)


PANEL_LATEST_ALERTS_SQL = f"""
SELECT *, count(*) OVER () AS shown_count FROM (
    SELECT (row_number() OVER (ORDER BY alerted_at DESC, alert_id DESC))::INTEGER AS place,
           username, text, alert_reason, alerted_at
    FROM {ALERT_ROWS} WHERE alerted_at >= {_AN_HOUR_BEFORE} QUALIFY place <= 20)
"""


def panel_sentiment_all_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the label distribution over the full history of the sentiment topic."""
    return panels.compute_sentiment_distribution(
        decode_sentiments(
            read_table(spark, sf_dir, "sentiment_messages"), ["sentiment"]
        )
    )


PANEL_SENTIMENT_ALL_TIME_SQL = f"""
SELECT sentiment, count(*) AS total, count(*) / (SELECT count(*) FROM sentiment_messages) AS share
FROM {SENTIMENT_EVENTS} GROUP BY sentiment
"""


def panel_hashtag_last_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest non-null window count for each hashtag."""
    return panels.get_latest_window_counts(
        read_table(spark, sf_dir, "trending_hashtags")
    )


PANEL_HASHTAG_LAST_VALUE_SQL = f"""
SELECT hashtag, window_start, total_posts::BIGINT AS total_posts
FROM {TREND_ROWS} WHERE hashtag IS NOT NULL AND window_start IS NOT NULL AND total_posts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY hashtag ORDER BY window_start DESC, created_at DESC NULLS LAST, trend_id DESC) = 1
"""


def panel_posts_per_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count posts and alerts per minute over the four-hour live stream, zero-filling empty minutes."""
    return panels.count_posts_per_minute(
        read_live_posts(spark, sf_dir), AS_OF, AS_OF + timedelta(hours=4)
    )


PANEL_POSTS_PER_MINUTE_SQL = f"""
SELECT minute_start, count(message_id) AS post_count, count(*) FILTER (is_alert) AS alert_count
FROM range({_AS_OF}, {_AS_OF} + INTERVAL 4 HOUR, INTERVAL 1 MINUTE) AS minutes(minute_start)
LEFT JOIN {POSTS} ON date_trunc('minute', event_time) = minute_start
GROUP BY minute_start
"""


def panel_sentiment_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute the last-hour sentiment panel as of every minute in the stored history."""
    return panels.compute_sentiment_history(
        read_table(spark, sf_dir, "sentiment_analysis")
    )


PANEL_SENTIMENT_REPLAY_SQL = f"""
SELECT as_of, sentiment, count(*) AS post_count
FROM (SELECT *, date_trunc('minute', scored_at) + to_minutes(unnest(range(62))) AS as_of FROM {SENTIMENT_ROWS})
WHERE scored_at BETWEEN as_of - INTERVAL 1 HOUR AND as_of GROUP BY as_of, sentiment
"""
