"""Backfill rows that failed writes left out of the serving tables, using their topics' history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_json

from postlytics.functions.alerts import ALERT_REASON
from postlytics.functions.sentiment import RULE_CONFIDENCE
from postlytics.functions.text import fingerprint
from postlytics.jobs.quality import COMPARISONS
from postlytics.operators.ordering import with_global_row_number
from postlytics.operators.skew import salted_join
from postlytics.operators.trends import DEFAULT_RULE
from postlytics.schemas import STORED_SINKS, STORED_TABLES
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.tables import AppendTable, IdSequence, new_write_id


def repaired_table(spark: SparkSession, path: str, product: str) -> AppendTable:
    """Return the repaired copy of a product's serving table under ``path``, which adds an ``origin`` column."""
    _, table_name = STORED_SINKS[product]
    # Widen to bigint because a message's count may overflow the stored table's 32-bit column.
    schema = STORED_TABLES[table_name].replace("total_posts int", "total_posts bigint")
    return AppendTable(spark, f"{path}/{table_name}", f"{schema}, origin string")


def repair_table(
    product: str, messages: DataFrame, stored: DataFrame, table: AppendTable
) -> None:
    """Import the ``stored`` rows into ``table`` once, then backfill the valid ``messages`` missing from it.

    If a record occurs n more times in the topic than in the table, its latest n messages are inserted. Missing rows
    are computed against the current table and appended in a single write, so retries and reruns are idempotent.
    """
    table.append(stored.withColumn("origin", lit("stored")), "imported")
    decode, column_mapping = COMPARISONS[product]
    compare_cols = list(column_mapping.values())
    id_col = table.schema.names[0]
    published = (
        decode(messages)
        .select("message_id", "arrived_at", *column_mapping)
        .withColumnsRenamed(column_mapping)
    )
    with ScratchSpace(table.spark) as scratch:
        valid = scratch.keep(
            published.dropna(subset=compare_cols if product == "trends" else ["text"])
        )
        missing = with_global_row_number(
            _find_missing_messages(valid, table.read(), compare_cols, scratch),
            [],
            "row_no",
            scratch,
        )
        if not missing.isEmpty():
            new_rows = _to_table_rows(missing).unionByName(
                table.read().limit(0), allowMissingColumns=True
            )
            ids = IdSequence(table, id_col)
            ids.append(
                lambda first_id: new_rows.withColumn(
                    id_col, col("row_no") + (first_id - 1)
                ),
                new_write_id(),
            )
        if not _count_missing_rows(valid, table.read(), compare_cols).isEmpty():
            raise RuntimeError(
                f"The repaired table in {table.folder.path} still lacks messages."
            )


def _with_row_fingerprint(df: DataFrame, compare_cols: list[str]) -> DataFrame:
    json_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    return df.withColumn(
        "combination", fingerprint(to_json(struct(compare_cols), json_options))
    )


def _count_missing_rows(
    messages: DataFrame, stored: DataFrame, compare_cols: list[str]
) -> DataFrame:
    """Count the rows ``missing`` from the table for each ``combination`` (the fingerprint of ``compare_cols``)."""
    expected, actual = (
        _with_row_fingerprint(df, compare_cols).select("combination")
        for df in (messages, stored)
    )
    deltas = expected.withColumn("missing", lit(1)).union(
        actual.withColumn("missing", lit(-1))
    )
    return (
        deltas.groupBy("combination")
        .agg(F.sum("missing").alias("missing"))
        .where("missing > 0")
    )


def _find_missing_messages(
    messages: DataFrame,
    stored: DataFrame,
    compare_cols: list[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the latest ``missing`` messages per fingerprint, using a global row number to tolerate skew."""
    missing_counts = _count_missing_rows(messages, stored, compare_cols)
    affected = scratch.keep(
        salted_join(
            _with_row_fingerprint(messages, compare_cols),
            missing_counts,
            ["combination"],
        )
    )
    ranked = with_global_row_number(
        affected, ["combination", "arrived_at", "message_id"], "place", scratch
    )
    max_ranks = ranked.groupBy("combination").agg(F.max("place").alias("last_place"))
    return (
        salted_join(ranked, max_ranks, ["combination"])
        .where("place > last_place - missing")
        .select(messages.columns)
    )


def _to_table_rows(messages: DataFrame) -> DataFrame:
    """Add the extra columns that the streaming jobs write. Each table uses only those in its schema."""
    extra_cols = {
        **dict.fromkeys(["created_at", "scored_at", "alerted_at"], col("arrived_at")),
        "confidence": lit(RULE_CONFIDENCE),
        "alert_reason": lit(ALERT_REASON),
        "origin": lit("restored"),
    }
    if "window_start" in messages.columns:
        extra_cols["window_end"] = expr(
            f"window_start + INTERVAL {DEFAULT_RULE.size_seconds} SECONDS"
        )
    return messages.withColumns(extra_cols)
