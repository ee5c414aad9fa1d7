"""Subcommands for running streaming jobs and for inspecting and maintaining their output."""

from __future__ import annotations

import itertools
import json
from argparse import ArgumentParser, Namespace
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlytics.cli.arguments import TOPIC, add_command, instant
from postlytics.functions.alerts import SENSITIVE_PHRASES
from postlytics.functions.sentiment import DEFAULT_LEXICON, Lexicon
from postlytics.jobs.dashboard import read_dashboard
from postlytics.jobs.maintenance import (
    compact_serving_tables,
    publish_trend_snapshot,
    trend_snapshot_table,
)
from postlytics.jobs.training import load_model
from postlytics.operators.trends import DEFAULT_RULE, TrendRule
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.serving import (
    TableNaming,
    StreamSinks,
    get_configured_database,
    create_serving_tables,
)
from postlytics.sources.topics import open_topic
from postlytics.streaming import archive, authors, dedup, hashtags, scoring, sketches
from postlytics.streaming.core import CORE_JOBS, StreamRules, start_streams
from postlytics.streaming.runner import StreamSettings, supervise_queries

# Jobs with a dedicated output table: job name -> (start function, table factory, extra dependencies).
_TABLE_JOBS = {
    "archive": (archive.start_archive_merge, archive.archive_table, ()),
    "dedup": (dedup.start_dedup, dedup.unique_post_table, ()),
    "closed_windows": (
        hashtags.start_closed_windows,
        hashtags.closed_window_table,
        ("rules",),
    ),
    "trend_moods": (hashtags.start_trend_moods, hashtags.trend_mood_table, ("rules",)),
    "leaderboard": (hashtags.start_leaderboard, hashtags.leaderboard_table, ()),
    "new_hashtags": (
        hashtags.start_new_hashtags,
        hashtags.new_hashtag_table,
        ("archive",),
    ),
    "sessions": (authors.start_sessions, authors.session_table, ()),
    "cooldown": (authors.start_cooldown, authors.cooldown_table, ("rules",)),
    "streaks": (authors.start_negative_streaks, authors.streak_table, ("rules",)),
    "responses": (authors.start_alert_responses, authors.response_table, ("rules",)),
    "active_authors": (sketches.start_active_authors, sketches.active_author_table, ()),
    "frequent_terms": (sketches.start_frequent_terms, sketches.frequent_term_table, ()),
    "risk": (scoring.start_risk_scoring, scoring.risk_table, ("model",)),
}


def streams(spark: SparkSession, options: Namespace) -> None:
    """Run streaming jobs side by side; the first error stops them all, and a new start resumes them."""
    source = open_topic(spark, options.source)
    if database := get_configured_database(spark):
        create_serving_tables(database, _build_column_naming(options))
    sinks = _build_outputs(spark, options)
    if options.kafka:
        sinks = sinks.with_kafka(options.kafka)
    settings = StreamSettings(
        options.checkpoints,
        options.trigger,
        options.start,
        options.drain,
        options.batch_limit,
        options.compact_every,
    )
    rules = _build_rules(options)
    dependencies = {
        "rules": rules,
        "archive": spark.read.parquet(options.archive) if options.archive else None,
        "model": load_model(spark, options.model) if options.model else None,
    }

    def start_table_job(job: str) -> StreamingQuery:
        start_job, open_table, required = _TABLE_JOBS[job]
        if missing := [name for name in required if dependencies[name] is None]:
            raise SystemExit(f"The job {job} needs --{missing[0]}.")
        table = open_table(spark, f"{options.output}/{job}")
        return start_job(
            source, table, settings, **{name: dependencies[name] for name in required}
        )

    core_queries = start_streams(
        source,
        sinks,
        settings,
        rules,
        [job for job in options.jobs if job in CORE_JOBS],
    )
    supervise_queries(
        itertools.chain(
            core_queries,
            (start_table_job(job) for job in options.jobs if job in _TABLE_JOBS),
        )
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of the sentiment and alert tables and of the outbox."""
    compact_serving_tables(_build_outputs(spark, options), options.target_mb << 20)


def snapshot(spark: SparkSession, options: Namespace) -> None:
    """Publish the trend table as plain Parquet, with one row per hashtag and window."""
    publish_trend_snapshot(
        _build_outputs(spark, options), trend_snapshot_table(spark, options.to)
    )


def dashboard(spark: SparkSession, options: Namespace) -> None:
    """Print the leading rows of the four dashboard panels from the serving tables."""
    with ScratchSpace(spark) as scratch:
        panels = read_dashboard(
            _build_outputs(spark, options),
            scratch,
            options.as_of,
            timedelta(minutes=options.minutes),
        )
        panels.where(panels.place <= options.rows).orderBy("panel", "place").show(
            4 * options.rows, truncate=60
        )


def _build_rules(options: Namespace) -> StreamRules:
    custom_terms = json.loads(options.words.read_text("utf-8")) if options.words else {}

    def get_terms(category: str, default: tuple[str, ...]) -> tuple[str, ...]:
        return tuple(term.lower() for term in custom_terms.get(category, default))

    return StreamRules(
        trend=TrendRule(options.window, options.slide, options.threshold),
        lateness_seconds=options.lateness,
        lexicon=Lexicon(
            get_terms("positive", DEFAULT_LEXICON.positive),
            get_terms("negative", DEFAULT_LEXICON.negative),
        ),
        phrases=get_terms("sensitive", SENSITIVE_PHRASES),
        stamp_with_arrival=options.stamp_with_arrival,
    )


def _build_column_naming(options: Namespace) -> TableNaming:
    return TableNaming(options.id_column, options.time_column)


def _build_outputs(spark: SparkSession, options: Namespace) -> StreamSinks:
    sinks = StreamSinks.in_folder(spark, options.output)
    if database := get_configured_database(spark):
        return sinks.with_database(
            database, f"{options.output}/rejects", _build_column_naming(options)
        )
    return sinks


def _add_output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        help="folder for every output that is not in Kafka or a database",
    )
    parser.add_argument(
        "--id-column", help="one name for the id column of all database tables"
    )
    parser.add_argument("--time-column", help="one name for their write-time column")


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""
    parser = add_command(
        subparsers,
        streams,
        source=TOPIC,
        checkpoints="shared folder for the jobs' progress",
    )
    _add_output_options(parser)
    add = parser.add_argument
    add(
        "--jobs", nargs="+", choices=[*CORE_JOBS, *_TABLE_JOBS], default=list(CORE_JOBS)
    )
    add(
        "--kafka",
        metavar="SERVERS",
        help="publish the three derived topics to these brokers",
    )
    add(
        "--start",
        choices=["latest", "earliest"],
        default="latest",
        help="where a job without a checkpoint begins",
    )
    add("--drain", action="store_true", help="stop at the end of the topic")
    add(
        "--trigger",
        type=int,
        default=StreamSettings.trigger_seconds,
        help="seconds between batches",
    )
    add("--batch-limit", type=int, help="the most Kafka messages or files in a batch")
    add(
        "--compact-every",
        type=int,
        default=StreamSettings.compact_every,
        help="batches between merges of files",
    )
    add(
        "--window",
        type=int,
        default=DEFAULT_RULE.size_seconds,
        help="seconds that a trend window lasts",
    )
    add(
        "--slide",
        type=int,
        default=DEFAULT_RULE.slide_seconds,
        help="seconds between the starts of windows",
    )
    add(
        "--threshold",
        type=int,
        default=DEFAULT_RULE.threshold,
        help="a window trends with more posts than this",
    )
    add(
        "--lateness",
        type=int,
        help="seconds after which a window is closed and forgotten",
    )
    add(
        "--words",
        type=Path,
        help="JSON whose lists 'positive', 'negative' and 'sensitive' replace the defaults",
    )
    add(
        "--stamp-with-arrival",
        action="store_true",
        help="date table rows by their message, for replays",
    )
    add("--archive", help="Parquet with the archived posts, for new_hashtags")
    add("--model", help="folder that 'train risk' saved to, for risk")

    parser = add_command(subparsers, compact)
    _add_output_options(parser)
    parser.add_argument(
        "--target-mb", type=int, default=128, help="the size to merge files to"
    )

    _add_output_options(add_command(subparsers, snapshot, to="folder for the snapshot"))

    parser = add_command(subparsers, dashboard)
    _add_output_options(parser)
    parser.add_argument(
        "--as-of",
        type=instant,
        help="the moment to draw the panels for; now by default",
    )
    parser.add_argument(
        "--minutes", type=int, default=60, help="how far back the panels look"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to print of each panel"
    )
