"""Author activity over time: profiles, repeated texts, sessions and streaks of negative posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    element_at,
    every,
    expr,
    forall,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    percentile,
    sort_array,
    struct,
    unix_seconds,
    when,
    zip_with,
)

from postlytics.functions.clock import HOUR, period_index, period_start
from postlytics.functions.sentiment import DEFAULT_LEXICON, Lexicon, sentiment_score
from postlytics.functions.text import fingerprint
from postlytics.operators.intervals import merge_intervals
from postlytics.operators.ordering import with_lag_values
from postlytics.operators.ranking import top_n_per_group
from postlytics.sources.scratch import ScratchSpace

SESSION_GAP_SECONDS = 300
STREAK_LENGTH = 3


def activity_profiles(
    posts: DataFrame, scratch: ScratchSpace, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Return each author's post count, distinct texts, median time between posts, top hashtag and mean sentiment."""
    scored_posts = scratch.keep(
        posts.where(
            "username IS NOT NULL AND text IS NOT NULL AND event_time IS NOT NULL"
        ).select(
            "username",
            "hashtag",
            "event_time",
            fingerprint("text").alias("text_id"),
            sentiment_score("text", lexicon).alias("score"),
        )
    )
    author_stats = scored_posts.groupBy("username").agg(
        count("*").alias("post_count"),
        count_distinct("text_id").alias("distinct_texts"),
        avg("score").alias("mean_score"),
    )
    top_hashtags = (
        scored_posts.where("hashtag IS NOT NULL")
        .groupBy("username", "hashtag")
        .count()
        .groupBy("username")
        .agg(F.min(struct(-col("count"), "hashtag")).hashtag.alias("top_hashtag"))
    )
    return (
        author_stats.join(_median_gaps(scored_posts), "username")
        .join(top_hashtags, "username", "left")
        .select(
            "username",
            "post_count",
            "distinct_texts",
            "median_gap_seconds",
            "top_hashtag",
            "mean_score",
        )
    )


def _median_gaps(posts: DataFrame) -> DataFrame:
    """Compute each author's exact median gap between posts, from hourly rows of at most 3,600 distinct seconds."""
    hourly_activity = posts.groupBy(
        "username", period_index("event_time", HOUR).alias("hour")
    ).agg(
        sort_array(collect_set(unix_seconds("event_time"))).alias("seconds"),
        count("*").alias("posts"),
    )
    prev_last_second = lag(element_at("seconds", -1)).over(
        Window.partitionBy("username").orderBy("hour")
    )
    nonzero_gaps = zip_with(
        "seconds",
        array_prepend("seconds", col("last_before")),
        lambda current, prev: struct(
            (current - prev).alias("gap"), lit(1).cast("bigint").alias("times")
        ),
    )
    zero_gaps = expr("named_struct('gap', 0L, 'times', posts - size(seconds))")
    return (
        hourly_activity.withColumn("last_before", prev_last_second)
        .select("username", inline(array_append(nonzero_gaps, zero_gaps)))
        .groupBy("username")
        .agg(percentile("gap", 0.5, col("times")).alias("median_gap_seconds"))
    )


def repeated_texts(
    posts: DataFrame, window_seconds: int = 300, threshold: int = 5
) -> DataFrame:
    """Return texts posted more than ``threshold`` times in one tumbling window, with their distinct author counts.

    Messages with the same author, text and timestamp are treated as redeliveries and deduplicated.
    """
    deduplicated = (
        posts.where("username IS NOT NULL AND text != '' AND event_time IS NOT NULL")
        .select(
            "text",
            period_start("event_time", window_seconds).alias("window_start"),
            "username",
            "raw_timestamp",
        )
        .distinct()
    )
    return (
        deduplicated.groupBy("text", "window_start")
        .agg(
            count("*").alias("post_count"),
            count_distinct("username").alias("author_count"),
        )
        .where(col("post_count") > threshold)
    )


def partial_sessions(
    posts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each author's posts in tumbling windows of ``gap_seconds``, which never span two sessions."""
    return (
        posts.where("username IS NOT NULL AND event_time IS NOT NULL")
        .groupBy(
            "username", period_start("event_time", gap_seconds).alias("period_start")
        )
        .agg(
            F.min("event_time").alias("first_post_at"),
            F.max("event_time").alias("last_post_at"),
            count("*").alias("post_count"),
            F.sum("likes").alias("total_likes"),
        )
    )


def merge_sessions(
    partials: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge :func:`partial_sessions` rows, which may overlap, into sessions separated by more than ``gap_seconds``."""
    measures = [F.sum(name).alias(name) for name in ("post_count", "total_likes")]
    return merge_intervals(
        partials, ["username"], "first_post_at", "last_post_at", measures, gap_seconds
    )


def flag_negative_posts(
    posts: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Return the ID, author, arrival time and ``is_negative`` flag of posts with a non-null author and text."""
    return posts.where("username IS NOT NULL AND text IS NOT NULL").select(
        "message_id",
        "username",
        "arrived_at",
        (sentiment_score("text", lexicon) < 0).alias("is_negative"),
    )


def negative_streaks(
    post_flags: DataFrame, scratch: ScratchSpace, length: int = STREAK_LENGTH
) -> DataFrame:
    """Find the :func:`flag_negative_posts` rows where an author's negative streak reaches ``length``, by arrival."""
    id_if_negative = when(col("is_negative"), col("message_id"))
    posts = with_lag_values(
        post_flags,
        ["username"],
        ["arrived_at", "message_id"],
        id_if_negative,
        length,
        scratch,
    )
    streak = F.slice(array_prepend("preceding", id_if_negative), 1, length)
    return posts.where(
        forall(streak, isnotnull) & isnull(element_at("preceding", length))
    ).select(
        "message_id",
        "username",
        element_at(streak, length).alias("first_message_id"),
        col("arrived_at").alias("raised_at"),
    )


def open_streaks(post_flags: DataFrame, length: int = STREAK_LENGTH) -> DataFrame:
    """Return each author's trailing negative :func:`flag_negative_posts` rows, the state needed to resume a streak."""
    latest_posts = top_n_per_group(
        post_flags, ["username"], [desc("arrived_at"), desc("message_id")], length
    )
    in_streak = every("is_negative").over(
        Window.partitionBy("username").orderBy("place")
    )
    return (
        latest_posts.withColumn("unbroken", in_streak)
        .where("unbroken")
        .select(post_flags.columns)
    )
