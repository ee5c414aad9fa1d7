"""Detect hashtag trends by counting posts in event-time windows, and compute metrics for trending windows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
    window,
)

from postlytics.functions.alerts import SENSITIVE_PHRASES, is_alert
from postlytics.functions.clock import period_index
from postlytics.functions.sentiment import (
    DEFAULT_LEXICON,
    Lexicon,
    label_counts,
    sentiment_label,
    sentiment_score,
)
from postlytics.functions.text import distinct_tags
from postlytics.operators.ranking import top_n_per_group

WINDOW_KEY = ["hashtag", "window_start"]


@dataclass(frozen=True)
class TrendRule:
    """A hashtag trends in a window when its post count exceeds ``threshold``.

    Windows start at every multiple of the slide since the epoch and are end-exclusive. They are tumbling
    when size and slide are equal.
    """

    size_seconds: int = 30
    slide_seconds: int = 10
    threshold: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.slide_seconds <= self.size_seconds:
            raise ValueError(
                "The slide must be positive and no longer than the window."
            )

    @property
    def pane_seconds(self) -> int:
        """The pane size: the longest fixed interval whose posts all belong to the same set of windows."""
        return math.gcd(self.size_seconds, self.slide_seconds)

    def windows(self, time_col: str = "event_time") -> Column:
        """Return the ``window`` struct column, which produces one row per window containing ``time_col``."""
        return window(
            time_col, f"{self.size_seconds} seconds", f"{self.slide_seconds} seconds"
        )


DEFAULT_RULE = TrendRule()


def _filter_countable_posts(posts: DataFrame) -> DataFrame:
    return posts.where("hashtag IS NOT NULL AND event_time IS NOT NULL")


def _aggregate_trending_windows(
    posts: DataFrame, rule: TrendRule, *agg_exprs: Column
) -> DataFrame:
    counts = (
        _filter_countable_posts(posts)
        .groupBy(rule.windows(), "hashtag")
        .agg(F.count("*").alias("post_count"), *agg_exprs)
    )
    bounds = [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]
    return counts.where(col("post_count") > rule.threshold).select(
        "hashtag", *bounds, *counts.columns[2:]
    )


def trending_windows(posts: DataFrame, rule: TrendRule = DEFAULT_RULE) -> DataFrame:
    """Compute ``post_count`` and ``total_likes`` per trending hashtag and window, for batch or streaming input."""
    return _aggregate_trending_windows(posts, rule, F.sum("likes").alias("total_likes"))


def compute_trend_sentiment(
    posts: DataFrame,
    rule: TrendRule = DEFAULT_RULE,
    lexicon: Lexicon = DEFAULT_LEXICON,
    phrases: Sequence[str] = SENSITIVE_PHRASES,
) -> DataFrame:
    """Return the trending windows with their post counts per sentiment label and their ``alert_count``."""
    labelled_posts = posts.withColumns(
        {
            "sentiment": sentiment_label(sentiment_score("text", lexicon)),
            "is_alert": is_alert(phrases),
        }
    )
    return _aggregate_trending_windows(
        labelled_posts, rule, *label_counts(), count_if("is_alert").alias("alert_count")
    )


def drop_future_dated_posts(
    posts: DataFrame, max_clock_skew_seconds: int = 5
) -> DataFrame:
    """Drop posts dated after their arrival, allowing for clock skew. They would advance the watermark prematurely."""
    return posts.where(
        unix_seconds("event_time")
        <= unix_seconds("arrived_at") + max_clock_skew_seconds
    )


def with_event_time_watermark(posts: DataFrame, lateness_seconds: int) -> DataFrame:
    """Drop invalid and future-dated posts from a stream and add a watermark so Spark can evict old window state."""
    return drop_future_dated_posts(_filter_countable_posts(posts)).withWatermark(
        "event_time", f"{lateness_seconds} seconds"
    )


def compute_archive_trends(archive: DataFrame, rules: Sequence[TrendRule]) -> DataFrame:
    """Compute trending windows over the archive for each of ``rules``, identified by ``size_seconds``.

    The archive is scanned once and pre-aggregated into panes compatible with every rule. Only those counts
    are exploded into windows.
    """
    if len({rule.size_seconds for rule in rules}) < len(rules):
        raise ValueError("Each rule needs a window size of its own.")
    pane_seconds = math.gcd(*[rule.pane_seconds for rule in rules])
    pane = (period_index("posted_at", pane_seconds) * pane_seconds).alias("pane")
    post_tags = archive.where("posted_at IS NOT NULL").select(
        pane, explode(distinct_tags()).alias("hashtag")
    )
    pane_counts = post_tags.groupBy("hashtag", "pane").count()

    def assign_windows(rule: TrendRule) -> Column:
        latest_start = col("pane") - pmod("pane", rule.slide_seconds)
        starts = sequence(
            latest_start,
            col("pane") - (rule.size_seconds - 1),
            lit(-rule.slide_seconds),
        )
        rule_cols = [
            lit(rule.size_seconds).alias("size_seconds"),
            lit(rule.threshold).alias("threshold"),
        ]
        return transform(starts, lambda start: struct(*rule_cols, start.alias("start")))

    return (
        pane_counts.select(
            "hashtag", "count", inline(concat(*map(assign_windows, rules)))
        )
        .groupBy("size_seconds", "threshold", "hashtag", "start")
        .agg(F.sum("count").alias("post_count"))
        .where("post_count > threshold")
        .select(
            "size_seconds",
            "hashtag",
            timestamp_seconds("start").alias("window_start"),
            timestamp_seconds(col("start") + col("size_seconds")).alias("window_end"),
            "post_count",
        )
    )


def replay_updates(
    posts: DataFrame, rule: TrendRule = DEFAULT_RULE, trigger_seconds: int = 10
) -> DataFrame:
    """Simulate the updates emitted by a trend job triggered every ``trigger_seconds``, numbered per window."""
    trigger_at = timestamp_seconds(
        (period_index("arrived_at", trigger_seconds) + 1) * trigger_seconds
    )
    batch_totals = (
        _filter_countable_posts(posts)
        .groupBy(rule.windows(), "hashtag", trigger_at.alias("trigger_at"))
        .agg(F.count("*").alias("posts"), F.sum("likes").alias("likes"))
        .withColumn("window_start", col("window.start"))
    )
    by_trigger_time = Window.partitionBy(*WINDOW_KEY).orderBy("trigger_at")
    running_totals = batch_totals.withColumns(
        {
            "post_count": F.sum("posts").over(by_trigger_time),
            "total_likes": F.sum("likes").over(by_trigger_time),
        }
    )
    update_no = row_number().over(by_trigger_time).alias("update_no")
    return running_totals.where(col("post_count") > rule.threshold).select(
        *WINDOW_KEY, "trigger_at", update_no, "post_count", "total_likes"
    )


def get_top_posts(
    posts: DataFrame, rule: TrendRule = DEFAULT_RULE, count: int = 3
) -> DataFrame:
    """Return the ``count`` most liked posts in each trending window, deduplicated by text.

    A window's top texts are among the top texts of its panes, so posts are pruned per pane before being
    exploded into overlapping windows. Each post is also counted under a null-text sentinel row that holds
    the pane's post count, so the input is scanned only once.
    """
    pane = timestamp_seconds(
        period_index("event_time", rule.pane_seconds) * rule.pane_seconds
    )
    most_liked_first = isnull("likes"), -col("likes").cast("bigint")
    sortable_post = struct(
        *most_liked_first, "event_time", "message_id", "username", "likes"
    )
    pane_texts = (
        _filter_countable_posts(posts)
        .withColumn("text", explode(array_distinct(array(lit(None), "text"))))
        .groupBy("hashtag", pane.alias("pane"), "text")
        .agg(
            count_if(isnull("text")).alias("pane_posts"),
            F.min(sortable_post).alias("best"),
        )
    )
    top_per_pane = top_n_per_group(
        pane_texts, ["hashtag", "pane"], [isnotnull("text"), "best"], count + 1
    )
    # Only a few rows per window remain, so all subsequent steps can share one shuffle.
    candidates = (
        top_per_pane.withColumn("window_start", rule.windows("pane").start)
        .withColumn(
            "post_count", F.sum("pane_posts").over(Window.partitionBy(*WINDOW_KEY))
        )
        .where((col("post_count") > rule.threshold) & isnotnull("text"))
    )
    ranked = top_n_per_group(
        top_n_per_group(candidates, [*WINDOW_KEY, "text"], ["best"], 1),
        WINDOW_KEY,
        ["best"],
        count,
    )
    return ranked.select(
        *WINDOW_KEY, "place", "best.message_id", "best.username", "text", "best.likes"
    )


def compute_author_concentration(
    posts: DataFrame, rule: TrendRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the top author's share of each trending window, and flag windows that would not trend without them."""
    author_counts = (
        _filter_countable_posts(posts)
        .groupBy(rule.windows(), "hashtag", "username")
        .count()
    )
    sort_key = when(
        isnotnull("username"),
        struct((-col("count")).alias("negated_posts"), "username"),
    )
    windows = author_counts.groupBy(
        "hashtag", col("window.start").alias("window_start")
    ).agg(
        F.sum("count").alias("post_count"),
        F.count("username").alias("author_count"),
        F.min(sort_key).alias("top"),
    )
    top_author_posts = coalesce(-col("top.negated_posts"), lit(0))
    return windows.where(col("post_count") > rule.threshold).select(
        *WINDOW_KEY,
        "post_count",
        "author_count",
        col("top.username").alias("top_author"),
        (top_author_posts / col("post_count")).alias("top_share"),
        (col("post_count") - top_author_posts <= rule.threshold).alias(
            "needs_top_author"
        ),
    )
