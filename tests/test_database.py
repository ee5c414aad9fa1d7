"""Tests for the relational serving tables, using an embedded in-process database."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from postlytics.cli import main
from postlytics.jobs.dashboard import read_dashboard
from postlytics.operators.alerts import raise_alerts
from postlytics.sources.serving import (
    DASHBOARD_NAMING,
    TREND_ROW_SCHEMA,
    StreamSinks,
    get_configured_database,
    create_serving_tables,
    create_embedded_database,
)
from postlytics.streaming.core import StreamRules, to_alert_table_rows, run_streams
from tests.support import (
    START,
    PostTopicHarness,
    timestamp_at,
    make_df,
    post,
    make_posts,
    rows,
)


@pytest.fixture
def database(spark):
    return create_embedded_database(spark)


@pytest.fixture
def outputs(spark, database, tmp_path):
    create_serving_tables(database)
    return StreamSinks.in_folder(spark, f"{tmp_path}/out").with_database(
        database, f"{tmp_path}/rejects"
    )


def make_alert_rows(spark, *authors, text="hola"):
    flagged_df = make_posts(
        spark, [post(text, author, sensitive="true") for author in authors]
    )
    return to_alert_table_rows(raise_alerts(flagged_df), col("event_time"))


def test_username_limit_counts_code_points_and_rejected_rows_are_not_truncated(
    spark, outputs, tmp_path
):
    text = "línea 'uno'\n😀" * 10_000
    outputs.alert_table.append(
        make_alert_rows(spark, "😀" * 100, "n" * 101, None, text=text), "a"
    )
    assert rows(outputs.alert_table.read(), "username", "text") == [
        (None, text),
        ("😀" * 100, text),
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/rejects/alert_events"), "username", "text"
    ) == [("n" * 101, text)]


def test_append_is_idempotent_per_write_id(spark, database, outputs):
    for write_id in ("a", "a", "b'"):
        outputs.alert_table.append(make_alert_rows(spark, write_id), write_id)
        create_serving_tables(database)
    assert rows(outputs.alert_table.read(), "username") == [("a",), ("b'",)]


def test_staged_load_with_extra_rows_fails_and_drops_staging_table(spark, database):
    with pytest.raises(RuntimeError, match="expected 2 rows"), database.staged(
        spark.range(3), 2
    ):
        pytest.fail("The load was used.")
    assert (
        database.number("SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'") == 0
    )


def test_existing_table_is_matched_by_column_name_and_keeps_defaults(
    spark, database, tmp_path
):
    database.execute(
        'CREATE TABLE alert_events ("timestamp" TIMESTAMP, alert_reason VARCHAR(99), "Text" CLOB, '
        "id INT GENERATED ALWAYS AS IDENTITY, username VARCHAR(100), state VARCHAR(9) DEFAULT 'open')"
    )
    table = (
        StreamSinks.in_folder(spark, tmp_path)
        .with_database(database, tmp_path, DASHBOARD_NAMING)
        .alert_table
    )
    table.append(make_alert_rows(spark, "ana"), "a")
    stored_rows = rows(
        table.read(), "alert_id", "username", "text", "alerted_at", "state"
    )
    assert stored_rows == [(1, "ana", "hola", timestamp_at(0), "open")]


def test_dashboard_matches_between_database_and_parquet(
    spark, outputs, scratch, tmp_path
):
    feed = PostTopicHarness(spark, tmp_path)
    parquet_sinks = StreamSinks.in_folder(spark, f"{tmp_path}/parquet")
    jobs = ["trends", "sentiment", "alerts"]
    rules = StreamRules(stamp_with_arrival=True)
    # Some databases ignore trailing spaces in string comparisons, but "#x" and "#x " are distinct hashtags.
    for payloads in (
        [post("genial")] * 6,
        [post("odio", sensitive="true")] + [post(hashtag="#x ")] * 8,
    ):
        feed.send(payloads)
        run_streams(feed.topic, outputs, feed.settings, rules, jobs)
    run_streams(
        feed.topic,
        parquet_sinks,
        replace(feed.settings, checkpoint_dir=f"{tmp_path}/other"),
        rules,
        jobs,
    )

    assert (
        rows(outputs.trend_table.read(), "hashtag", "total_posts")
        == [("#x", 7)] * 3 + [("#x ", 8)] * 3
    )
    assert rows(read_dashboard(outputs, scratch, START)) == rows(
        read_dashboard(parquet_sinks, scratch, START)
    )


def test_jdbc_connection_is_read_from_session_config(spark, configure):
    assert get_configured_database(spark) is None
    # The JDBC URL and user are dummy values.
    configure(
        {
            "spark.postlytics.jdbc.url": "jdbc:postgresql://db/posts",
            "spark.postlytics.jdbc.user": "writer",
        }
    )
    database = get_configured_database(spark)
    assert (database.url, database.properties) == (
        "jdbc:postgresql://db/posts",
        {"user": "writer"},
    )


def test_tables_created_in_empty_database_support_dashboard_sql(
    spark, configure, database, tmp_path
):
    configure({"spark.postlytics.jdbc.url": database.url})
    PostTopicHarness(spark, tmp_path).send([post("genial", sensitive="true")])
    path_args = f"--source {tmp_path}/posts --output {tmp_path}/out --checkpoints {tmp_path}/progress"
    main(
        f"streams {path_args} --start earliest --drain --id-column id --time-column timestamp".split()
    )
    database.execute("INSERT INTO raw_posts (username) VALUES ('ana')")
    for table in ("raw_posts", "sentiment_analysis", "alert_events"):
        assert (
            database.number(
                f"SELECT MAX(id) FROM {table} WHERE timestamp >= '2025-01-01 00:00:00'"
            )
            == 1
        )


def test_retried_trend_batch_writes_rejects_once(spark, outputs, tmp_path):
    for _ in range(2):
        outputs.trend_table.upsert(
            make_df(
                spark,
                TREND_ROW_SCHEMA,
                [{"hashtag": "#" * 256, "window_start": timestamp_at(0)}],
            ),
            "a",
        )
    assert spark.read.parquet(f"{tmp_path}/rejects/trending_hashtags").count() == 1
