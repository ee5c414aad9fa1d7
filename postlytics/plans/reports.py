"""Periodic reports built from topic history, by incremental refresh, or directly from raw posts."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from postlytics.jobs.reports import (
    SavedReports,
    refresh_reports,
    running_totals_table,
    sentiment_totals,
    trend_totals,
    write_reports,
)
from postlytics.operators.reports import top_hashtags
from postlytics.plans.core import (
    SENTIMENT_STREAM_SQL,
    TREND_STREAM_SQL,
    replay_core_streams,
)
from postlytics.plans.inputs import stored_topic
from postlytics.plans.shared_sql import SENTIMENT_EVENTS, TREND_UPDATES
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.stored import read_table
from postlytics.sources.topics import Topic

REFRESH_TIMES = (
    datetime(2025, 2, 15, tzinfo=UTC),
    datetime(2025, 2, 28, 23, tzinfo=UTC),
    None,
)


def _open_history_topics(spark: SparkSession, sf_dir: str) -> tuple[Topic, Topic]:
    return stored_topic(spark, sf_dir, "trend_messages"), stored_topic(
        spark, sf_dir, "sentiment_messages"
    )


def top_hashtags_sql(trends: str) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY sum(post_count) DESC NULLS LAST, hashtag NULLS LAST))::INTEGER AS place,
           hashtag, sum(post_count)::BIGINT AS total_posts, sum(total_likes)::BIGINT AS total_likes,
           count(*) AS windows_appeared
    FROM {trends} GROUP BY hashtag QUALIFY place <= 10
    """


def _sentiment_by_hashtag_sql(sentiments: str) -> str:
    return f"""
    SELECT hashtag, count(*) FILTER (sentiment = 'positivo') AS positivo,
           count(*) FILTER (sentiment = 'negativo') AS negativo, count(*) FILTER (sentiment = 'neutro') AS neutro
    FROM {sentiments} GROUP BY hashtag
    """


def _both_reports_sql(trends: str, sentiments: str) -> str:
    return f"""
    SELECT 'top_hashtags' AS report, * EXCLUDE (place) FROM ({top_hashtags_sql(trends)})
    UNION ALL BY NAME
    SELECT 'sentiment_by_hashtag' AS report, * FROM ({_sentiment_by_hashtag_sql(sentiments)})
    """


def report_top_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten hashtags by post count, summed over all messages in the trend topic."""
    return top_hashtags(trend_totals(read_table(spark, sf_dir, "trend_messages")))


REPORT_TOP_HASHTAGS_SQL = top_hashtags_sql(TREND_UPDATES)


def report_sentiment_by_hashtag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count positive, negative and neutral messages per hashtag in the sentiment topic."""
    return sentiment_totals(read_table(spark, sf_dir, "sentiment_messages"))


REPORT_SENTIMENT_BY_HASHTAG_SQL = _sentiment_by_hashtag_sql(SENTIMENT_EVENTS)


def history_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and preview both reports with the report job, then return their union."""
    reports = SavedReports(spark, ScratchSpace(spark).path("reports"))
    write_reports(*_open_history_topics(spark, sf_dir), reports)
    reports.preview()
    return reports.read()


HISTORY_REPORTS_SQL = _both_reports_sql(TREND_UPDATES, SENTIMENT_EVENTS)


def reports_incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reports saved by three incremental refreshes, each of which reads only new messages."""
    scratch = ScratchSpace(spark)
    totals_table = running_totals_table(spark, scratch.path("totals"))
    report_dfs = []
    for run_no, cutoff in enumerate(REFRESH_TIMES, start=1):
        reports = SavedReports(spark, scratch.path(f"reports-{run_no}"))
        refresh_reports(
            *_open_history_topics(spark, sf_dir), totals_table, reports, cutoff
        )
        report_dfs.append(reports.read().select(lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.unionByName, report_dfs)


REPORTS_INCREMENTAL_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, * FROM ({_both_reports_sql(TREND_UPDATES + where_clause, SENTIMENT_EVENTS + where_clause)})"
    for run_no, where_clause in [
        (1, " WHERE arrived_at < TIMESTAMP '2025-02-15 00:00:00'"),
        (2, " WHERE arrived_at < TIMESTAMP '2025-02-28 23:00:00'"),
        (3, ""),
    ]
)


def posts_to_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay raw posts through the trend and sentiment streams and build both reports from their output."""
    outputs = replay_core_streams(spark, sf_dir, "trends", "sentiment")
    reports = SavedReports(spark, ScratchSpace(spark).path("reports"))
    write_reports(
        outputs.trend_topic, outputs.sentiment_topic, reports, last_updates_only=True
    )
    return reports.read()


POSTS_TO_REPORTS_SQL = _both_reports_sql(
    f"({TREND_STREAM_SQL})", f"({SENTIMENT_STREAM_SQL})"
)
