"""End-to-end CLI tests, from raw posts to reports and the dashboard. The alerts are synthetic."""

import pytest

from postlytics.cli import main
from postlytics.jobs.maintenance import keyed_trend_table, relabelling_table
from postlytics.jobs.training import load_model_accuracy
from postlytics.operators.messages import decode_posts
from postlytics.plans.catalog import get_reference_sql
from postlytics.plans.shared_sql import ARCHIVE
from postlytics.sources.topics import open_topic
from tests.support import PostTopicHarness, assert_matches_sql, post, rows


def run(command):
    main(command.split())


def test_streams_feed_reports_and_dashboard(spark, capsys, tmp_path):
    PostTopicHarness(spark, tmp_path).send(
        [post("genial")] * 2 + [post("socorro", "eva")]
    )
    (tmp_path / "words.json").write_text('{"sensitive": ["SOCORRO"], "negative": []}')
    out_dir = tmp_path / "out"
    run(
        f"streams --source {tmp_path}/posts --output {out_dir} --checkpoints {tmp_path}/progress --start earliest "
        "--drain --window 60 --slide 60 --threshold 2 --stamp-with-arrival --jobs trends sentiment alerts dedup "
        f"--words {tmp_path}/words.json"
    )
    assert spark.read.parquet(f"{out_dir}/dedup").count() == 2

    topic_args = f"--trends {out_dir}/topics/trending-hashtags --sentiment {out_dir}/topics/sentiment-events"
    for mode_flag in ("", "--incremental"):
        run(f"reports {topic_args} --output {out_dir}/reports {mode_flag}")
        assert rows(
            spark.read.parquet(f"{out_dir}/reports/top_hashtags"),
            "hashtag",
            "total_posts",
        ) == [("#x", 3)]
    assert "positivo" in capsys.readouterr().out

    run(f"compact --output {out_dir}")
    for _ in range(2):
        run(f"snapshot --output {out_dir} --to {out_dir}/snapshot")
    assert rows(
        spark.read.parquet(f"{out_dir}/snapshot"), "hashtag", "total_posts"
    ) == [("#x", 3)]

    run(f"dashboard --output {out_dir} --as-of 2025-03-01T00:30")
    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("top_hashtags", "volume", "neutro", "eva"))


def test_replays_archive_into_new_topic(spark, awkward_dir, tmp_path):
    run(f"replay --data {awkward_dir} --topic {tmp_path}/posts")
    replayed_df = decode_posts(open_topic(spark, f"{tmp_path}/posts").read()).select(
        "username", "text", "event_time"
    )
    expected_sql = f"SELECT username, text, date_trunc('second', posted_at) AS event_time FROM {ARCHIVE}"
    assert_matches_sql(replayed_df, awkward_dir, expected_sql)


def test_training_saves_holdout_accuracy_with_model(spark, awkward_dir, tmp_path):
    run(f"train sentiment --data {awkward_dir} --until 2025-02-22 --model {tmp_path}")
    ((reviewed_posts, *accuracies),) = rows(load_model_accuracy(spark, tmp_path))
    assert reviewed_posts > 0 and all(0 < accuracy < 1 for accuracy in accuracies)


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("backfill --days 2025-02-28", ""),
        ("sketch-authors --day 2025-02-28", ""),
        ("quarantine", "quarantine"),
        ("reconcile", ""),
        ("repair", "alert_events"),
        ("import-archive", "archive"),
    ],
)
def test_rerun_preserves_row_count(spark, awkward_dir, tmp_path, command, table):
    source_args = (
        f"--source {awkward_dir}/post_messages.parquet"
        if command == "quarantine"
        else f"--data {awkward_dir}"
    )
    counts = []
    for _ in range(2):
        run(f"{command} {source_args} --output {tmp_path}")
        counts.append(spark.read.parquet(f"{tmp_path}/{table}").count())
    assert counts[0] == counts[1] > 0


def test_incremental_merge_upserts_into_existing_table(spark, awkward_dir, tmp_path):
    command = f"merge-trends --data {awkward_dir} --topic {awkward_dir}/trend_messages.parquet --output {tmp_path}"
    run(command)
    run(f"{command} --since 2025-02-28")
    assert_matches_sql(
        keyed_trend_table(spark, tmp_path).read(),
        awkward_dir,
        get_reference_sql("trend_table_upsert"),
    )


def test_rescoring_twice_preserves_original_previous_label(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        run(f"rescore --data {awkward_dir} --output {tmp_path}")
    relabelled_df = relabelling_table(spark, tmp_path).read()
    labels_df = relabelled_df.select(
        "analysis_id", "previous_sentiment", "sentiment", "confidence", "changed"
    )
    assert_matches_sql(
        labels_df, awkward_dir, get_reference_sql("sentiment_rescore_merge")
    )


def test_query_saves_result(spark, awkward_dir, tmp_path):
    run(f"query report_top_hashtags --data {awkward_dir} --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 10


def test_startup_failure_stops_already_started_streams(spark, tmp_path):
    PostTopicHarness(spark, tmp_path).send([post()])
    with pytest.raises(SystemExit, match="needs --model"):
        run(
            f"streams --source {tmp_path}/posts --output {tmp_path}/o --checkpoints {tmp_path}/c --jobs alerts risk"
        )
    assert not spark.streams.active
