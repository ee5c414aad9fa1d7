"""Tests for how the core streams handle restarts, failures and late data. The alerts are synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from postlytics.operators.messages import decode_alerts, decode_trends
from postlytics.sources.serving import StreamSinks
from postlytics.streaming.core import (
    CORE_JOBS,
    StreamRules,
    run_streams,
    start_alerts,
    start_outbox,
    start_streams,
    start_trends,
)
from postlytics.streaming.runner import StreamSettings, supervise_queries
from tests.support import (
    PostTopicHarness,
    timestamp_at,
    get_file_mtimes,
    post,
    rows,
    count_rows_written,
)


class UnreachableTopic:
    def publish(self, messages, write_id):
        raise OSError("broker unreachable")


@pytest.fixture
def feed(spark, tmp_path):
    return PostTopicHarness(spark, tmp_path)


@pytest.fixture
def outputs(spark, tmp_path):
    return StreamSinks.in_folder(spark, f"{tmp_path}/out")


def make_sensitive_post(text, **fields):
    return post(text, sensitive="true", **fields)


def test_counts_persist_across_restarts_and_updates_above_threshold_are_published(
    feed, outputs, tmp_path
):
    for payloads in (
        [post()] * 4,
        [post(second=1)] * 4 + [post(hashtag="#y", second=9000)],
        [post(second=2)],
    ):
        feed.send(payloads, arrival=9000)
        query = feed.run(start_trends, outputs)
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            payloads
        )

    window_starts = [timestamp_at(-20), timestamp_at(-10), timestamp_at(0)]
    assert rows(outputs.trend_table.read(), "window_start", "total_posts") == [
        (start, 9) for start in window_starts
    ]
    published = rows(
        decode_trends(outputs.trend_topic.read()),
        "msg_key",
        "window_start",
        "post_count",
    )
    assert published == [
        ("#x", start, count) for start in window_starts for count in (8, 9)
    ]

    mtimes_before = get_file_mtimes(tmp_path / "out")
    feed.run(start_trends, outputs)
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_watermark_closes_old_windows(feed, outputs):
    for payloads in ([post()] * 6 + [post(second=600)], [post()]):
        feed.send(payloads, arrival=600)
        feed.run(start_trends, outputs, rules=StreamRules(lateness_seconds=60))
    assert rows(outputs.trend_table.read(), "total_posts") == [(6,)] * 3


@pytest.mark.parametrize(
    ("job", "sink"), [("sentiment", "sentiment"), ("alerts", "alert")]
)
def test_batch_failing_between_sinks_is_retried_without_duplicates(
    feed, outputs, job, sink
):
    table = getattr(outputs, f"{sink}_table")
    topic = getattr(outputs, f"{sink}_topic")
    feed.send([make_sensitive_post("a"), make_sensitive_post("a")])
    with pytest.raises(StreamingQueryException, match="broker unreachable"):
        feed.run(
            CORE_JOBS[job], replace(outputs, **{f"{sink}_topic": UnreachableTopic()})
        )
    assert (table.read().count(), topic.read().count()) == (2, 0)

    feed.send([make_sensitive_post("b")])
    feed.run(CORE_JOBS[job], outputs)
    assert (
        rows(table.read(), "text")
        == rows(decode_alerts(topic.read()), "text")
        == [("a",), ("a",), ("b",)]
    )
    assert (
        len({row[0] for row in rows(table.read().where("created_at IS NOT NULL"))}) == 3
    )


def test_starting_from_latest_skips_backlog_but_reads_new_messages_with_old_timestamps(
    feed, outputs
):
    feed.settings = replace(feed.settings, start_position="latest")
    for arrival, text in [(10, "before the first start"), (9, "during an outage")]:
        feed.send([make_sensitive_post(text)], arrival)
        feed.run(start_alerts, outputs)
    assert rows(outputs.alert_table.read(), "text") == [("during an outage",)]


def test_outbox_deduplicates_resent_posts_regardless_of_lateness(feed, outputs):
    for arrival, payloads in [
        (0, [make_sensitive_post("a"), make_sensitive_post("a", likes="9")]),
        (10**7, [make_sensitive_post("a"), make_sensitive_post("a", second=1)]),
    ]:
        feed.send(payloads, arrival)
        feed.run(start_outbox, outputs)
    assert rows(outputs.outbox.read(), "raw_timestamp") == [
        ("1740787200000",),
        ("1740787201000",),
    ]


def test_batch_without_results_writes_nothing(feed, outputs, tmp_path):
    feed.send(["ping", post(None)])
    run_streams(feed.topic, outputs, feed.settings)
    assert not (tmp_path / "out").exists()


def test_one_failure_stops_all_live_streams(spark, feed, outputs, tmp_path):
    feed.send([make_sensitive_post("a")])
    live_settings = StreamSettings(f"{tmp_path}/live", start_position="earliest")
    assert (live_settings.trigger_seconds, live_settings.drain) == (10, False)
    with pytest.raises(StreamingQueryException, match="broker unreachable"):
        run_streams(
            feed.topic, replace(outputs, alert_topic=UnreachableTopic()), live_settings
        )
    assert not spark.streams.active


def test_seven_sinks_share_three_source_reads_and_batches_write_only_changed_rows(
    feed, outputs, tmp_path
):
    feed.send([make_sensitive_post("a", hashtag=f"#{i // 6}") for i in range(600)])
    queries = list(
        start_streams(
            feed.topic, outputs, feed.settings, StreamRules(), list(CORE_JOBS)
        )
    )
    supervise_queries(queries)
    assert (
        sum(
            progress.numInputRows
            for query in queries
            for progress in query.recentProgress
        )
        == 3 * 600
    )
    assert (outputs.trend_table.read().count(), outputs.outbox.read().count()) == (
        300,
        1,
    )

    mtimes_before = get_file_mtimes(tmp_path)
    feed.send([post(hashtag="#7")])
    feed.run(start_trends, outputs)
    assert (
        count_rows_written(tmp_path / "out" / "trending_hashtags", mtimes_before) == 3
    )


def test_publishing_does_not_cache_batch_twice(spark, feed, outputs, monkeypatch):
    log = outputs.alert_topic.log
    get_cached_rdd_ids = lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    original_append = log.append
    ids_before = get_cached_rdd_ids()
    cached_counts = []
    monkeypatch.setattr(
        log,
        "append",
        lambda *args: cached_counts.append(len(get_cached_rdd_ids() - ids_before))
        or original_append(*args),
    )
    for payloads in (
        [make_sensitive_post("a"), post(None), make_sensitive_post("a")],
        [post(), make_sensitive_post("b", user=None)],
    ):
        feed.send(payloads)
        feed.run(start_alerts, outputs)
    assert cached_counts == [1, 1]
    published = rows(
        decode_alerts(outputs.alert_topic.read()), "log_offset", "msg_key", "text"
    )
    assert published == [(0, "ana", "a"), (1, "ana", "a"), (2, None, "b")]


def test_running_job_compacts_small_files(feed, outputs):
    feed.settings = replace(feed.settings, batch_limit=1, compact_every=3)
    for text in "abcd":
        feed.send([make_sensitive_post(text)])
    feed.run(start_alerts, outputs, rules=StreamRules(stamp_with_arrival=True))
    assert rows(outputs.alert_table.read(), "text") == [(text,) for text in "abcd"]
    assert len(outputs.alert_table.read().inputFiles()) == 2
