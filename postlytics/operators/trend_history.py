"""Queries over trend job output: changelogs with a new row for each update to a window's count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from postlytics.functions.clock import HOUR, MICROS_PER_SECOND, period_index
from postlytics.operators.intervals import merge_intervals
from postlytics.operators.ranking import top_n_per_group
from postlytics.operators.reports import hashtag_totals, top_hashtags
from postlytics.operators.skew import salted_join
from postlytics.operators.trends import DEFAULT_RULE, WINDOW_KEY
from postlytics.sources.scratch import ScratchSpace


def compact_changelog(updates: DataFrame) -> DataFrame:
    """Return the latest successfully decoded update for each hashtag and window, with its update count.

    The latest update by arrival is kept even if its post count is lower, as happens after a job loses its state.
    """
    update = struct(
        "arrived_at", "message_id", "window_end", "post_count", "total_likes"
    )
    return (
        updates.where(
            "hashtag IS NOT NULL AND window_start IS NOT NULL AND post_count IS NOT NULL"
        )
        .groupBy(*WINDOW_KEY)
        .agg(F.max(update).alias("last"), F.count("*").alias("update_count"))
        .select(
            *WINDOW_KEY,
            "last.window_end",
            "last.post_count",
            "last.total_likes",
            "last.arrived_at",
            "update_count",
        )
    )


def get_latest_stored_windows(trends: DataFrame) -> DataFrame:
    """Return the latest row for each hashtag and window in an append-only trend table."""
    return (
        trends.where("hashtag IS NOT NULL AND window_start IS NOT NULL")
        .groupBy(*WINDOW_KEY)
        .agg(F.max(struct("created_at", "trend_id", "total_posts")).alias("last"))
        .select(
            *WINDOW_KEY, "last.total_posts", col("last.created_at").alias("updated_at")
        )
    )


def find_windows_to_upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` windows that are new or more recent than in ``stored``, with the upsert ``action``."""
    existing = stored.selectExpr(
        *WINDOW_KEY, "updated_at AS stored_at", "'updated' AS action"
    )
    upserts = incoming.join(existing, WINDOW_KEY, "left").where(
        "stored_at IS NULL OR updated_at > stored_at"
    )
    return upserts.drop("stored_at").fillna({"action": "inserted"})


def rank_corrected_hashtags(
    windows: DataFrame, size_seconds: int = DEFAULT_RULE.size_seconds, count: int = 10
) -> DataFrame:
    """Rank the top hashtags in compacted ``windows``.

    ``disjoint_posts`` sums only the non-overlapping windows aligned to the window size, to avoid double counting.
    """
    is_aligned = (
        pmod(unix_micros("window_start"), size_seconds * MICROS_PER_SECOND) == 0
    )
    disjoint_posts = F.sum(when(is_aligned, col("post_count")).otherwise(0)).alias(
        "disjoint_posts"
    )
    return top_hashtags(hashtag_totals(windows, disjoint_posts), count)


def rank_hashtags_hourly(
    windows: DataFrame, scratch: ScratchSpace, count: int = 10
) -> DataFrame:
    """Rank the top hashtags per hour in compacted ``windows``, including their rank in the previous hour.

    The previous rank may be far outside the top ``count``. It is computed by counting higher-ranked hashtags,
    which avoids sorting all of an hour's hashtags in one task.
    """
    totals = scratch.keep(
        windows.groupBy(
            period_index("window_start", HOUR).alias("hour"), "hashtag"
        ).agg(F.sum("post_count").alias("total_posts"))
    )
    top_tags = top_n_per_group(
        totals, ["hour"], [desc("total_posts"), "hashtag"], count
    )
    previous_totals = top_tags.select((col("hour") - 1).alias("hour"), "hashtag").join(
        totals, ["hour", "hashtag"]
    )

    comparison_totals = totals.select(
        "hour", col("hashtag").alias("rival"), col("total_posts").alias("rival_posts")
    )
    ranks_at_or_above = expr(
        "rival_posts > total_posts OR (rival_posts = total_posts AND rival <= hashtag)"
    )
    previous_ranks = (
        salted_join(comparison_totals, previous_totals, ["hour"])
        .groupBy((col("hour") + 1).alias("hour"), "hashtag")
        .agg(count_if(ranks_at_or_above).cast("int").alias("previous_place"))
    )
    hour_start = timestamp_seconds(col("hour") * HOUR).alias("hour_start")
    return top_tags.join(previous_ranks, ["hour", "hashtag"], "left").select(
        hour_start, "place", "hashtag", "total_posts", "previous_place"
    )


def find_trend_episodes(trends: DataFrame) -> DataFrame:
    """Merge each hashtag's trending windows into contiguous episodes, with their window count and peak."""
    windows = (
        trends.where(
            "hashtag IS NOT NULL AND total_posts IS NOT NULL AND window_end > window_start"
        )
        .groupBy(*WINDOW_KEY, "window_end")
        .agg((-F.max("total_posts").cast("bigint")).alias("negated_posts"))
        .withColumns(
            {"window_count": lit(1), "peak": struct("negated_posts", "window_start")}
        )
    )
    agg_exprs = [
        F.sum("window_count").alias("window_count"),
        F.min("peak").alias("peak"),
    ]
    return merge_intervals(
        windows, ["hashtag"], "window_start", "window_end", agg_exprs
    ).select(
        "hashtag",
        col("window_start").alias("episode_start"),
        col("window_end").alias("episode_end"),
        "window_count",
        (-col("peak.negated_posts")).alias("peak_posts"),
        col("peak.window_start").alias("peak_at"),
    )
