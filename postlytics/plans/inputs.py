"""Input readers and temporary storage helpers shared by the built-in queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlytics.operators.messages import decode_posts
from postlytics.sources.jdbc import Database
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.serving import (
    DEFAULT_NAMING,
    TableNaming,
    get_configured_database,
    create_embedded_database,
)
from postlytics.sources.stored import read_table, table_path
from postlytics.sources.topics import Topic, open_topic
from postlytics.streaming.runner import StreamSettings, supervise_queries


def stored_topic(
    spark: SparkSession, sf_dir: str, name: str = "post_messages"
) -> Topic:
    """Open one of the four stored message logs as a topic for batch or streaming reads."""
    return open_topic(spark, table_path(sf_dir, name))


def read_live_posts(spark: SparkSession, sf_dir: str, *fields: str) -> DataFrame:
    """Read the entire post topic and decode the given JSON ``fields`` (all fields by default)."""
    return decode_posts(read_table(spark, sf_dir, "post_messages"), fields)


def read_archived_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all rows of the post archive."""
    return read_table(spark, sf_dir, "raw_posts")


def create_isolated_database(
    spark: SparkSession, naming: TableNaming = DEFAULT_NAMING
) -> tuple[Database, TableNaming]:
    """Return a database and naming scheme that let a query start with empty tables.

    Uses run-specific table names if a database is configured; otherwise creates an embedded database.
    """
    configured_db = get_configured_database(spark)
    return (
        (configured_db, naming.for_one_run())
        if configured_db
        else (create_embedded_database(spark), naming)
    )


def replay_posts[Table](
    spark: SparkSession,
    sf_dir: str,
    start_query: Callable[[Topic, Table, StreamSettings], StreamingQuery],
    open_table: Callable[[SparkSession, str], Table],
) -> DataFrame:
    """Replay the entire post topic through a streaming job into a new table and return its rows."""
    scratch = ScratchSpace(spark)
    table = open_table(spark, scratch.path("output"))
    supervise_queries(
        [
            start_query(
                stored_topic(spark, sf_dir),
                table,
                StreamSettings.replay(scratch.path("checkpoints")),
            )
        ]
    )
    return table.read()
