"""Data quality jobs: quarantine invalid posts and reconcile each topic with its table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, greatest, lit, when

from postlytics.operators.audits import find_row_mismatches, with_validation_errors
from postlytics.operators.messages import (
    decode_alerts,
    decode_posts,
    decode_sentiments,
    decode_trends,
)
from postlytics.operators.trends import WINDOW_KEY
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.serving import StreamSinks
from postlytics.sources.tables import SnapshotTable

# Product -> (message decoder, mapping of compared message fields to table columns).
COMPARISONS = {
    "trends": (
        decode_trends,
        {
            "hashtag": "hashtag",
            "window_start": "window_start",
            "post_count": "total_posts",
        },
    ),
    "sentiment": (decode_sentiments, {"text": "text", "sentiment": "sentiment"}),
    "alerts": (decode_alerts, {"username": "username", "text": "text"}),
}


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def clean_post_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table where :func:`quarantine_posts` writes valid posts."""
    schema = (
        "message_id bigint, username string, text string, hashtag string, likes int, event_time timestamp, "
        "sensitive string"
    )
    return SnapshotTable(spark, path, schema, keep=0)


def quarantine_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table where :func:`quarantine_posts` writes invalid messages with all their validation errors."""
    return SnapshotTable(
        spark, path, "message_id bigint, faults array<string>, msg_value string", keep=0
    )


def quarantine_posts(
    messages: DataFrame, clean_sink: SnapshotTable, quarantine_sink: SnapshotTable
) -> None:
    """Write valid posts decoded and quarantine the rest unchanged. Raise if input and output row counts differ."""
    is_invalid = array_size("faults") > 0
    validation_results = with_validation_errors(decode_posts(messages)).select(
        *clean_sink.schema.names,
        "faults",
        when(is_invalid, col("msg_value")).alias("msg_value"),
    )
    with ScratchSpace(clean_sink.spark) as scratch:
        materialized_results = scratch.keep(validation_results)
        clean_sink.replace(materialized_results.where(~is_invalid))
        quarantine_sink.replace(materialized_results.where(is_invalid))

    input_count = messages.count()
    output_count = clean_sink.read().count() + quarantine_sink.read().count()
    if input_count != output_count:
        raise RuntimeError(
            f"{input_count} messages came in, but {output_count} are clean or quarantined."
        )


def difference_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the output table for :func:`reconcile_sinks`. Columns not compared for a product are null."""
    schema = (
        "product string, hashtag string, window_start timestamp, post_count bigint, username string, "
        "text string, sentiment string, topic_rows bigint, table_rows bigint"
    )
    return SnapshotTable(spark, path, schema, keep=0)


def reconcile_sinks(
    sinks: Mapping[str, tuple[DataFrame, DataFrame]], mismatch_table: SnapshotTable
) -> DataFrame:
    """Save rows whose occurrence counts differ between each product's topic and table, and return totals per product.

    ``sinks`` maps ``trends``, ``sentiment`` and ``alerts`` to ``(messages, table)`` pairs. Messages that cannot be
    decoded are excluded.
    """
    mismatches, row_counts = [], []
    for product, (decode, column_mapping) in COMPARISONS.items():
        messages, table = sinks[product]
        published_rows = decode(messages).where("readable").select(*column_mapping)
        stored_rows = table.select(*column_mapping.values()).toDF(*column_mapping)
        mismatches.append(
            find_row_mismatches(published_rows, stored_rows).withColumn(
                "product", lit(product)
            )
        )
        row_counts.append(
            stored_rows.agg(
                lit(product).alias("product"), count("*").alias("table_size")
            )
        )
    mismatch_table.replace(_union_by_name(mismatches))

    count_diff = col("table_rows") - col("topic_rows")
    only_in_table = F.sum(greatest(count_diff, lit(0)))
    return (
        _union_by_name([mismatch_table.read(), *row_counts])
        .groupBy("product")
        .agg(
            (F.sum("table_size") - only_in_table).alias("matched"),
            F.sum(greatest(-count_diff, lit(0))).alias("only_in_topic"),
            only_in_table.alias("only_in_table"),
        )
    )


def count_outputs(sinks: StreamSinks) -> DataFrame:
    """Return ``record_count`` per ``product`` and ``sink``. The trend topic counts distinct windows, not updates."""
    dfs_by_sink = {
        ("trends", "table"): sinks.trend_table.read(),
        ("trends", "topic"): decode_trends(sinks.trend_topic.read(), WINDOW_KEY)
        .select(WINDOW_KEY)
        .distinct(),
        ("sentiment", "table"): sinks.sentiment_table.read(),
        ("sentiment", "topic"): sinks.sentiment_topic.read(),
        ("alerts", "table"): sinks.alert_table.read(),
        ("alerts", "topic"): sinks.alert_topic.read(),
        ("alerts", "outbox"): sinks.outbox.read(),
    }
    return _union_by_name(
        [
            df.selectExpr(
                f"'{product}' AS product",
                f"'{sink}' AS sink",
                "count(*) AS record_count",
            )
            for (product, sink), df in dfs_by_sink.items()
        ]
    )
