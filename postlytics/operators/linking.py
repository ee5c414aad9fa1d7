"""Use the archive to backfill IDs that the streaming jobs leave null in the serving tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnotnull,
    isnull,
    struct,
    unix_micros,
    when,
)

from postlytics.functions.clock import MICROS_PER_SECOND
from postlytics.functions.text import fingerprint
from postlytics.operators.ordering import as_of_join
from postlytics.sources.scratch import ScratchSpace


def link_posts(
    sentiment_rows: DataFrame,
    archive: DataFrame,
    scratch: ScratchSpace,
    max_delay_seconds: int = 60,
) -> DataFrame:
    """Backfill ``post_id`` from the latest post with the same text, at most ``max_delay_seconds`` before scoring."""
    sentiments = sentiment_rows.select(
        "analysis_id",
        "post_id",
        fingerprint("text").alias("key"),
        unix_micros("scored_at").alias("at"),
    )
    lookup = archive.where("text IS NOT NULL AND posted_at IS NOT NULL").select(
        fingerprint("text").alias("key"),
        unix_micros("posted_at").alias("at"),
        bitwise_not("post_id").alias("precedence"),
        struct("post_id", unix_micros("posted_at").alias("at")).alias("match"),
    )
    is_recent = col("at") - col("match.at") <= max_delay_seconds * MICROS_PER_SECOND
    return _fill_missing_ids(
        sentiments,
        "analysis_id",
        "post_id",
        lookup,
        when(is_recent, col("match.post_id")),
        scratch,
    )


def resolve_authors(
    alert_rows: DataFrame, archive: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Backfill ``user_id`` from the username's latest post as of each alert, since usernames can be reused."""
    alerts = alert_rows.selectExpr(
        "alert_id", "user_id", "username AS key", "alerted_at AS at"
    )
    lookup = archive.where(
        "username IS NOT NULL AND user_id IS NOT NULL AND posted_at IS NOT NULL"
    ).selectExpr(
        "username AS key",
        "posted_at AS at",
        "post_id AS precedence",
        "user_id AS match",
    )
    return _fill_missing_ids(
        alerts, "alert_id", "user_id", lookup, col("match"), scratch
    )


def _fill_missing_ids(
    df: DataFrame,
    id_col: str,
    target_col: str,
    lookup: DataFrame,
    matched_id: Column,
    scratch: ScratchSpace,
) -> DataFrame:
    """Fill nulls in ``target_col`` and set ``link`` to ``kept``, ``matched`` or ``unmatched``."""
    needs_lookup = isnull(target_col) & isnotnull("key") & isnotnull("at")
    joined = as_of_join(df.where(needs_lookup), lookup, ["key"], id_col, scratch)

    def build_result(rows: DataFrame, value: Column, resolved_status: str) -> DataFrame:
        status = when(value.isNotNull(), resolved_status).otherwise("unmatched")
        return rows.select(id_col, value.alias(target_col), status.alias("link"))

    return build_result(joined, matched_id, "matched").union(
        build_result(df.where(~needs_lookup), col(target_col), "kept")
    )
