"""Batch subcommands that run to completion and can be scheduled."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from postlytics.cli.arguments import DATA, TOPIC, add_command, instant
from postlytics.jobs import maintenance, quality, training
from postlytics.jobs.repair import repair_table, repaired_table
from postlytics.jobs.reports import (
    SavedReports,
    publish_top_hashtags,
    refresh_reports,
    running_totals_table,
    top_hashtag_table,
    write_reports,
)
from postlytics.operators.messages import decode_posts, encode_archive
from postlytics.plans.catalog import QUERIES
from postlytics.sources.serving import get_configured_database
from postlytics.sources.stored import read_sinks, read_table
from postlytics.sources.tables import new_write_id
from postlytics.sources.topics import open_topic
from postlytics.streaming import archive


def reports(spark: SparkSession, options: Namespace) -> None:
    """Save both reports from the derived topics, the top hashtags also in a configured database, and print them."""
    topics = open_topic(spark, options.trends), open_topic(spark, options.sentiment)
    saved_reports = SavedReports(spark, options.output)
    if options.incremental:
        refresh_reports(
            *topics,
            running_totals_table(spark, f"{options.output}/totals"),
            saved_reports,
            options.until,
        )
    else:
        write_reports(*topics, saved_reports, options.last_updates_only)
    if database := get_configured_database(spark):
        publish_top_hashtags(
            saved_reports.top_hashtags.read().drop("place"), top_hashtag_table(database)
        )
    saved_reports.preview()


def replay(spark: SparkSession, options: Namespace) -> None:
    """Publish the archived posts to a topic, from which the streams can read them."""
    messages = encode_archive(read_table(spark, options.data, "raw_posts"))
    open_topic(spark, options.topic, must_exist=False).publish(messages, new_write_id())


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Recompute trends from the archive into a table that is replaced day by day."""
    table = maintenance.backfill_table(spark, options.output)
    maintenance.backfill_trends(
        read_table(spark, options.data, "raw_posts"), table, days=options.days
    )


def quarantine(spark: SparkSession, options: Namespace) -> None:
    """Split the post topic into clean posts and quarantined messages with their faults."""
    quality.quarantine_posts(
        open_topic(spark, options.source).read(),
        quality.clean_post_table(spark, f"{options.output}/clean"),
        quality.quarantine_table(spark, f"{options.output}/quarantine"),
    )


def reconcile(spark: SparkSession, options: Namespace) -> None:
    """Save the rows that a derived topic and its serving table hold unequally often, and print the totals."""
    quality.reconcile_sinks(
        read_sinks(spark, options.data), quality.difference_table(spark, options.output)
    ).show()


def repair(spark: SparkSession, options: Namespace) -> None:
    """Restore to copies of the serving tables, which the first run makes, the rows that only their topics hold."""
    for product, (messages, stored_rows) in read_sinks(spark, options.data).items():
        repair_table(
            product,
            messages,
            stored_rows,
            repaired_table(spark, options.output, product),
        )


def merge_trends(spark: SparkSession, options: Namespace) -> None:
    """Merge the trend topic into a keyed table, which the first run makes from the stored trend rows."""
    table = maintenance.keyed_trend_table(spark, options.output)
    maintenance.import_trend_rows(
        read_table(spark, options.data, "trending_hashtags"), table
    )
    maintenance.merge_trend_updates(
        open_topic(spark, options.topic), table, options.since
    )


def rescore(spark: SparkSession, options: Namespace) -> None:
    """Relabel a copy of the sentiment history, which the first run makes, with the current word lists."""
    table = maintenance.relabelling_table(spark, options.output)
    maintenance.import_sentiment_rows(
        read_table(spark, options.data, "sentiment_analysis"), table
    )
    maintenance.rescore_sentiment(table)


def sketch_authors(spark: SparkSession, options: Namespace) -> None:
    """Save each hashtag's daily summary of authors, from which its reach over any days can be estimated."""
    table = maintenance.author_sketch_table(spark, options.output)
    maintenance.save_author_sketches(
        read_table(spark, options.data, "raw_posts"), table, options.day
    )


def import_archive(spark: SparkSession, options: Namespace) -> None:
    """Copy the stored posts into the table that the archive stream then keeps up to date."""
    table = archive.archive_table(spark, f"{options.output}/archive")
    archive.import_archive(read_table(spark, options.data, "raw_posts"), table)


def train(spark: SparkSession, options: Namespace) -> None:
    """Train the sentiment model on human reviews, or the risk model on the source's flags, and save it."""
    if options.kind == "sentiment":
        posts, reviews = (
            read_table(spark, options.data, name)
            for name in ("raw_posts", "post_reviews")
        )
        training.save_sentiment_model(posts, reviews, options.until, options.model)
    else:
        posts = decode_posts(read_table(spark, options.data, "post_messages"))
        training.save_risk_model(posts, options.until, options.model)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over the stored tables, and print or save its result."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def add_commands(subparsers) -> None:
    """Register the batch subcommands."""
    parser = add_command(
        subparsers,
        reports,
        trends=TOPIC,
        sentiment=TOPIC,
        output="folder for both reports",
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--last-updates-only",
        action="store_true",
        help="leave out superseded window counts",
    )
    mode_group.add_argument(
        "--incremental",
        action="store_true",
        help="read only the messages since the last run",
    )
    parser.add_argument(
        "--until",
        type=instant,
        help="with --incremental, leave later messages to the next run",
    )

    add_command(subparsers, replay, data=DATA, topic=TOPIC)
    add_command(subparsers, quarantine, source=TOPIC, output="folder for both tables")
    add_command(subparsers, reconcile, data=DATA, output="folder for the differences")
    add_command(subparsers, repair, data=DATA, output="folder for the three tables")
    add_command(subparsers, rescore, data=DATA, output="folder of the table")
    add_command(
        subparsers, import_archive, data=DATA, output="the output folder of the streams"
    )

    parser = add_command(
        subparsers, merge_trends, data=DATA, topic=TOPIC, output="folder of the table"
    )
    parser.add_argument(
        "--since", type=instant, help="skip the messages that arrived before this time"
    )

    parser = add_command(
        subparsers, sketch_authors, data=DATA, output="folder of the table"
    )
    parser.add_argument(
        "--day", type=date.fromisoformat, help="a UTC day; all by default"
    )

    parser = add_command(subparsers, backfill, data=DATA, output="folder of the table")
    parser.add_argument(
        "--days",
        nargs="+",
        type=date.fromisoformat,
        default=(),
        help="UTC days; all by default",
    )

    parser = add_command(subparsers, train, data=DATA, model="new folder for the model")
    parser.add_argument("kind", choices=["sentiment", "risk"])
    parser.add_argument(
        "--until",
        type=instant,
        required=True,
        help="learn only from posts before this time",
    )

    parser = add_command(subparsers, query, data=DATA)
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=f"one of: {', '.join(QUERIES)}"
    )
    parser.add_argument("--output", help="new folder for the result as Parquet")
