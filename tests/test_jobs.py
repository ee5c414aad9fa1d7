"""Tests that batch jobs are idempotent: rerun or interrupted jobs produce the same tables."""

from datetime import date

import pytest

from postlytics.jobs import maintenance, quality
from postlytics.jobs.repair import repair_table, repaired_table
from postlytics.operators.trends import TrendRule
from postlytics.sources.topics import open_topic
from tests.support import (
    timestamp_at,
    get_file_mtimes,
    make_df,
    make_messages,
    post,
    rows,
)

TREND_UPDATE_JSON = (
    '{"hashtag":"#x","post_count":7,"window_start":"2025-03-01T00:00:00Z"}'
)


def test_daily_backfill_reads_past_midnight_and_preserves_other_partitions(
    spark, tmp_path
):
    def make_archive_df(*seconds):
        return make_df(
            spark,
            "raw_posts",
            [
                {"hashtags": ["#x"], "posted_at": timestamp_at(second)}
                for second in seconds
            ],
        )

    table = maintenance.backfill_table(spark, tmp_path)
    rules = [TrendRule(20, 10, 0)]
    maintenance.backfill_trends(make_archive_df(5), table, rules)
    march_mtimes = get_file_mtimes(tmp_path / "day=2025-03-01")
    maintenance.backfill_trends(
        make_archive_df(5, 6), table, rules, [date(2025, 2, 28)]
    )
    assert rows(table.read(), "window_start", "post_count") == [
        (timestamp_at(-10), 2),
        (timestamp_at(0), 1),
    ]
    assert get_file_mtimes(tmp_path / "day=2025-03-01") == march_mtimes


def test_merging_trend_updates_is_idempotent(spark, awkward_dir, tmp_path):
    table = maintenance.keyed_trend_table(spark, tmp_path)
    topic_path = f"{awkward_dir}/trend_messages.parquet"
    maintenance.merge_trend_updates(open_topic(spark, topic_path), table)
    merged_rows = rows(table.read())
    maintenance.merge_trend_updates(open_topic(spark, topic_path), table)
    assert merged_rows and rows(table.read()) == merged_rows


def test_relabelling_preserves_other_columns_and_rerun_rewrites_no_files(
    spark, tmp_path
):
    stored_rows = [
        (1, 5, "odio", None, 0.5, timestamp_at(0), timestamp_at(1)),
        (2, None, None, "mixto", 0.5, None, None),
    ]
    table = maintenance.relabelling_table(spark, tmp_path)
    maintenance.import_sentiment_rows(
        make_df(spark, "sentiment_analysis", stored_rows), table
    )
    maintenance.rescore_sentiment(table)
    assert rows(table.read()) == [
        (1, 5, "odio", "negativo", 0.8, timestamp_at(0), timestamp_at(1), None, True),
        (*stored_rows[1], "mixto", False),
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    maintenance.rescore_sentiment(table)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_every_message_is_either_clean_or_quarantined(spark, tmp_path):
    clean_table = quality.clean_post_table(spark, tmp_path / "c")
    quarantine_table = quality.quarantine_table(spark, tmp_path / "q")
    payloads = [post("", "😀" * 100, ""), post(user="n" * 101, likes="?"), None]
    quality.quarantine_posts(
        make_messages(spark, payloads), clean_table, quarantine_table
    )
    assert rows(clean_table.read(), "message_id") == [(0,)]
    assert rows(quarantine_table.read()) == [
        (1, ["bad_likes", "user_too_long"], payloads[1]),
        (2, ["unreadable"], None),
    ]


def test_reconciliation_saves_mismatches_between_topics_and_tables(spark, tmp_path):
    topic_payloads = {
        "trends": [TREND_UPDATE_JSON] * 3,
        "sentiment": ["ping"],
        "alerts": ["{}"],
    }
    tables = {
        "trends": make_df(
            spark,
            "trending_hashtags",
            [{"hashtag": "#x", "total_posts": 7, "window_start": timestamp_at(0)}],
        ),
        "sentiment": make_df(spark, "sentiment_analysis", []),
        "alerts": make_df(spark, "alert_events", [{}, {"text": "lost"}]),
    }
    difference_table = quality.difference_table(spark, tmp_path)
    sinks = {
        product: (make_messages(spark, payloads), tables[product])
        for product, payloads in topic_payloads.items()
    }
    totals_df = quality.reconcile_sinks(sinks, difference_table)
    assert rows(totals_df) == [
        ("alerts", 1, 0, 1),
        ("sentiment", 0, 0, 0),
        ("trends", 1, 2, 0),
    ]
    assert rows(
        difference_table.read(), "hashtag", "text", "topic_rows", "table_rows"
    ) == [
        (None, "lost", 0, 1),
        ("#x", None, 3, 1),
    ]


def test_repair_is_idempotent(spark, tmp_path):
    published_df = make_messages(spark, [TREND_UPDATE_JSON] * 2)
    stored_df = make_df(spark, "trending_hashtags", [])
    for _ in range(2):
        mtimes_before = get_file_mtimes(tmp_path)
        table = repaired_table(spark, tmp_path, "trends")
        repair_table("trends", published_df, stored_df, table)
    assert rows(table.read(), "trend_id", "origin") == [
        (0, "restored"),
        (1, "restored"),
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before
