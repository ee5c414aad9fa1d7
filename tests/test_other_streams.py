"""Tests that restarting a stream between micro-batches does not change its final output."""

import itertools
import time
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from postlytics.plans.catalog import QUERIES, get_reference_sql
from postlytics.plans.shared_sql import ARCHIVE, POSTS, TOKENS
from postlytics.sources.keyed import KeyedTable
from postlytics.sources.stored import read_table
from postlytics.sources.tables import SnapshotTable
from postlytics.sources.topics import SLICE_SETTING
from postlytics.streaming import archive, authors, dedup, hashtags, sketches
from postlytics.streaming.core import StreamRules
from tests.support import (
    PostTopicHarness,
    assert_matches_sql,
    timestamp_at,
    get_file_mtimes,
    make_df,
    post,
    rows,
    count_rows_written,
    run_sql,
    fetch_sql_row,
)


@pytest.fixture
def feed(spark, tmp_path):
    return PostTopicHarness(spark, tmp_path)


@pytest.fixture
def in_three_runs(spark, feed, awkward_dir, tmp_path):
    """Return a function that runs a job on the edge-case posts in three increments and reads its output table."""

    def run(start, open_table, **options):
        all_messages = read_table(spark, awkward_dir, "post_messages")
        for since, until in itertools.pairwise(
            [
                timestamp_at(-1),
                timestamp_at(3600.2),
                timestamp_at(7500.7),
                timestamp_at(10**6),
            ]
        ):
            feed.deliver(
                all_messages.where(
                    (col("arrived_at") >= since) & (col("arrived_at") < until)
                )
            )
            feed.run(start, open_table(spark, f"{tmp_path}/out"), **options)
        return open_table(spark, f"{tmp_path}/out").read()

    return run


@pytest.fixture(params=["in one run", "in three runs"])
def either_way(request, spark, awkward_dir, in_three_runs):
    """Return a function that runs either a catalog query once or its streaming job in three increments."""

    def run(query, start, open_table):
        return (
            QUERIES[query](spark, awkward_dir)
            if request.param == "in one run"
            else in_three_runs(start, open_table)
        )

    return run


@pytest.mark.parametrize(
    ("query", "start", "open_table"),
    [
        ("alert_cooldown_stream", authors.start_cooldown, authors.cooldown_table),
        (
            "negative_streaks_stream",
            authors.start_negative_streaks,
            authors.streak_table,
        ),
        (
            "trend_sentiment_stream",
            hashtags.start_trend_moods,
            hashtags.trend_mood_table,
        ),
        (
            "hashtag_leaderboard_stream",
            hashtags.start_leaderboard,
            hashtags.leaderboard_table,
        ),
    ],
)
def test_state_persists_across_restarts(
    in_three_runs, awkward_dir, query, start, open_table
):
    assert_matches_sql(
        in_three_runs(start, open_table), awkward_dir, get_reference_sql(query)
    )


def test_batch_limit_splits_backlog(spark, feed, tmp_path):
    feed.settings = replace(feed.settings, batch_limit=1)
    for arrival in (10, 0):
        feed.send([post()], arrival)
    leaderboard = hashtags.leaderboard_table(spark, tmp_path / "top")
    assert len(feed.run(hashtags.start_leaderboard, leaderboard).recentProgress) > 1
    assert rows(leaderboard.read()) == [(1, "#x", 2, 2)]


def test_order_dependent_job_processes_out_of_order_backlog_in_sorted_batches(
    spark, feed, configure, tmp_path
):
    configure(
        {
            SLICE_SETTING: "6",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
        }
    )
    feed.settings = replace(feed.settings, batch_limit=1)
    for second in (800, 0, 1200, 400):
        feed.send([post(second=second, sensitive="true")] * 6, second)
    cooldown_table = authors.cooldown_table(spark, tmp_path / "a")
    window_table = hashtags.closed_window_table(spark, tmp_path / "b")
    assert [
        batch.numInputRows
        for batch in feed.run(authors.start_cooldown, cooldown_table).recentProgress
    ] == [6] * 4
    assert rows(cooldown_table.read().where("notified"), "message_id") == [(0,), (6,)]

    batches = feed.run(hashtags.start_closed_windows, window_table).recentProgress
    assert rows(window_table.read(), "post_count") == [(6,)] * 9
    assert max(batch.stateOperators[0].numRowsTotal for batch in batches) == 6


def test_live_order_dependent_job_ingests_new_files_and_stops_its_sort_query(
    spark, feed, tmp_path
):
    feed.send([post()])
    table = authors.cooldown_table(spark, tmp_path / "out")
    query = authors.start_cooldown(
        feed.topic, table, replace(feed.settings, drain=False, trigger_seconds=1)
    )
    try:
        feed.send([post(sensitive="true")])
        deadline = time.monotonic() + 120
        while not table.folder.values("batch") and time.monotonic() < deadline:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert rows(table.read(), "message_id") == [(1,)] and not spark.streams.active


def test_late_posts_merge_into_sessions_from_earlier_batches(
    in_three_runs, awkward_dir
):
    sessions = in_three_runs(authors.start_sessions, authors.session_table)
    assert_matches_sql(
        sessions, awkward_dir, get_reference_sql("author_sessions_stream")
    )


def test_sessions_are_fully_merged_after_every_batch(spark, feed, tmp_path):
    table = authors.session_table(spark, f"{tmp_path}/out")
    snapshots = []
    for seconds in ([-600, -300, 300, 601], [0]):
        feed.send([post(second=second) for second in seconds])
        feed.run(authors.start_sessions, table)
        snapshots.append(
            rows(table.read(), "first_post_at", "last_post_at", "post_count")
        )
    assert snapshots == [
        [
            (timestamp_at(-600), timestamp_at(-300), 2),
            (timestamp_at(300), timestamp_at(300), 1),
            (timestamp_at(601), timestamp_at(601), 1),
        ],
        [
            (timestamp_at(-600), timestamp_at(300), 4),
            (timestamp_at(601), timestamp_at(601), 1),
        ],
    ]


@pytest.mark.parametrize(
    ("start", "open_table", "written_to"),
    [
        (hashtags.start_trend_moods, hashtags.trend_mood_table, "out"),
        (hashtags.start_new_hashtags, hashtags.new_hashtag_table, "out"),
        (authors.start_alert_responses, authors.response_table, "out"),
        (
            authors.start_negative_streaks,
            authors.streak_table,
            "checkpoints/streaks/open",
        ),
    ],
)
def test_rows_written_per_batch_do_not_grow_with_table_size(
    spark, feed, tmp_path, start, open_table, written_to
):
    options = (
        {"archive": make_df(spark, "raw_posts", [])}
        if start is hashtags.start_new_hashtags
        else {}
    )
    rows_written = []
    for count in (600, 1):
        mtimes_before = get_file_mtimes(tmp_path)
        feed.send(
            [
                post("odio", f"u{n // 6}", f"#{n // 6}", sensitive="true")
                for n in range(count)
            ]
        )
        feed.run(start, open_table(spark, f"{tmp_path}/out"), **options)
        rows_written.append(count_rows_written(tmp_path / written_to, mtimes_before))
    assert rows_written[0] >= 100 and 1 <= rows_written[1] <= 3


def test_responses_match_alerts_regardless_of_arrival_order(in_three_runs, awkward_dir):
    responses = in_three_runs(authors.start_alert_responses, authors.response_table)
    assert_matches_sql(
        responses.drop("account", "event_time"),
        awkward_dir,
        get_reference_sql("alert_responses_stream"),
    )


def test_late_response_with_earlier_event_time_updates_alert_across_midnight(
    spark, feed, tmp_path
):
    table = authors.response_table(spark, f"{tmp_path}/out")
    snapshots = []
    for value in (
        post("@ANA", "eva", second=590),
        post(second=-10, sensitive="true"),
        post("@ana", "ivo", second=5),
    ):
        feed.send([value], arrival=600)
        feed.run(authors.start_alert_responses, table)
        snapshots.append(
            rows(table.read(), "message_id", "response_message_id", "wait_seconds")
        )
    assert snapshots == [[], [(1, 0, 600)], [(1, 2, 15)]]


def test_new_hashtags_aggregate_posts_across_batches(spark, in_three_runs, awkward_dir):
    archive_df = read_table(spark, awkward_dir, "raw_posts")
    new_hashtags = in_three_runs(
        hashtags.start_new_hashtags, hashtags.new_hashtag_table, archive=archive_df
    )
    assert_matches_sql(
        new_hashtags, awkward_dir, get_reference_sql("new_hashtags_stream")
    )


def test_deduplicates_messages(either_way, awkward_dir):
    deduplicated = either_way(
        "posts_dedup_stream", dedup.start_dedup, dedup.unique_post_table
    )
    expected_sql = f"""
        SELECT DISTINCT ON (msg_value) username, text, hashtag, likes, event_time
        FROM {POSTS} WHERE event_time IS NOT NULL"""
    assert_matches_sql(deduplicated.drop("message_id"), awkward_dir, expected_sql)


def test_archive_merge_inserts_first_message_of_each_new_post(
    spark, either_way, awkward_dir, tmp_path
):
    archive.import_archive(
        read_table(spark, awkward_dir, "raw_posts"),
        archive.archive_table(spark, f"{tmp_path}/out"),
    )
    merged = either_way(
        "archive_merge_stream", archive.start_archive_merge, archive.archive_table
    )
    expected_sql = f"""
        SELECT user_id, username, text, hashtags, posted_at, 'archive' AS origin FROM {ARCHIVE}
        UNION ALL
        SELECT NULL, username, text, [tag FOR tag IN [hashtag] IF tag IS NOT NULL], event_time, 'stream'
        FROM {POSTS}
        ANTI JOIN (SELECT *, date_trunc('second', posted_at) AS event_time FROM {ARCHIVE})
            USING (username, text, event_time)
        WHERE username IS NOT NULL AND text IS NOT NULL AND event_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY username, text, event_time ORDER BY arrived_at, message_id) = 1"""
    actual_df = merged.select(
        "user_id", "username", "text", "hashtags", "posted_at", "origin"
    )
    assert_matches_sql(actual_df, awkward_dir, expected_sql)
    assert merged.agg(count_distinct("post_id") == F.count("*")).first()[0]


def test_closed_windows_are_emitted_once_with_all_on_time_posts(
    either_way, awkward_dir
):
    closed_windows = either_way(
        "trend_closed_windows_stream",
        hashtags.start_closed_windows,
        hashtags.closed_window_table,
    )
    validation_sql = f"""
        WITH posts AS (
            SELECT hashtag, event_time, max(event_time) OVER () AS newest,
                   max(event_time) OVER (ORDER BY arrived_at, message_id) - event_time <= INTERVAL 60 SECOND AS in_time
            FROM {POSTS} WHERE hashtag IS NOT NULL AND event_time <= arrived_at + INTERVAL 5 SECOND),
        bounds AS (
            SELECT hashtag, window_start, count(*) FILTER (in_time) AS fewest, count(*) AS most
            FROM (SELECT *, time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(unnest([0, 10, 20]))
                  AS window_start FROM posts)
            WHERE window_start + INTERVAL 90 SECOND <= newest GROUP BY ALL)
        SELECT count(post_count), count(*) FILTER (post_count IS NULL AND fewest > 5),
               count(DISTINCT (hashtag, window_start)) FILTER (post_count BETWEEN greatest(fewest, 6) AND most)
        FROM bounds FULL JOIN closed USING (hashtag, window_start)"""
    emitted_count, missing_count, valid_count = fetch_sql_row(
        awkward_dir, validation_sql, closed=closed_windows
    )
    assert emitted_count == valid_count > 0 == missing_count


def test_closed_window_state_is_evicted(spark, feed, configure, tmp_path):
    configure({"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"})
    table = hashtags.closed_window_table(spark, f"{tmp_path}/out")
    feed.send([post()] * 6 + [post(second=25), post(second=9000)], arrival=25)
    query = feed.run(
        hashtags.start_closed_windows, table, rules=StreamRules(lateness_seconds=5)
    )
    assert rows(table.read(), "window_end") == [
        (timestamp_at(10),),
        (timestamp_at(20),),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3


def test_author_sketches_merge_across_batches(either_way, awkward_dir):
    expected_sql = f"""
        SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS post_count,
               count(DISTINCT username) AS author_count
        FROM {POSTS} WHERE username IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
    author_counts = either_way(
        "active_authors_stream_approx",
        sketches.start_active_authors,
        sketches.active_author_table,
    )
    assert_matches_sql(author_counts, awkward_dir, expected_sql)


def test_token_sketches_merge_across_batches(either_way, awkward_dir):
    terms = either_way(
        "frequent_terms_stream_approx",
        sketches.start_frequent_terms,
        sketches.frequent_term_table,
    )
    sketch_counts = dict(rows(terms))
    exact_counts = Counter(
        run_sql(awkward_dir, f"SELECT unnest({TOKENS}) FROM {POSTS}")[0].to_pylist()
    )
    assert sketch_counts.items() <= exact_counts.items()
    assert sketch_counts.keys() >= {
        token
        for token, count in exact_counts.items()
        if count >= 0.001 * exact_counts.total()
    }


@pytest.mark.parametrize(
    ("start", "open_table", "saving", "column", "expected"),
    [
        (
            authors.start_cooldown,
            authors.cooldown_table,
            "replace",
            "covered_by",
            [(message_id, 0) for message_id in range(6)],
        ),
        (
            authors.start_negative_streaks,
            authors.streak_table,
            "upsert",
            "first_message_id",
            [(2, 0)],
        ),
    ],
)
def test_batch_failing_after_state_write_is_replayed_from_previous_state(
    spark, feed, monkeypatch, tmp_path, start, open_table, saving, column, expected
):
    state_table_cls = KeyedTable if saving == "upsert" else SnapshotTable
    table = open_table(spark, f"{tmp_path}/out")
    original_save = getattr(state_table_cls, saving)
    values = [post("odio", sensitive="true")] * 2

    def save_and_fail(*args, **kwargs):
        original_save(*args, **kwargs)
        raise OSError("power cut")

    feed.send(values)
    feed.run(start, table)
    feed.send(values, arrival=1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(state_table_cls, saving, save_and_fail)
        feed.run(start, table)
    feed.send(values, arrival=2)
    feed.run(start, table)
    assert rows(table.read(), "message_id", column) == expected
