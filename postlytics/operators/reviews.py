"""Evaluate the sentiment and alert rules and their word lists against human reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from postlytics.functions.alerts import SENSITIVE_PHRASES, contains_phrase
from postlytics.functions.sentiment import (
    DEFAULT_LEXICON,
    LABELS,
    NEGATIVE,
    POSITIVE,
    Lexicon,
    label_counts,
)
from postlytics.functions.text import distinct_tokens
from postlytics.operators.ranking import top_n_per_group
from postlytics.operators.sentiment import label_posts
from postlytics.sources.scratch import ScratchSpace

# Sentinel token added to every post so that totals need no separate pass. Real tokens are never empty.
_ANY_WORD = ""


def label_posts_by_review_vote(archive: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add a ``reviewed`` label by plurality vote, dropping posts with null text or no outright winner."""
    valid_reviews = reviews.where(col("sentiment").isin(*LABELS)).select(
        "review_id", "post_id", "sentiment"
    )
    votes = valid_reviews.distinct().groupBy("post_id").agg(*label_counts())

    def label_if_plurality(label: str) -> Column:
        return when(
            col(label) > greatest(*[other for other in LABELS if other != label]), label
        )

    review_labels = votes.select(
        "post_id", coalesce(*map(label_if_plurality, LABELS)).alias("reviewed")
    )
    return archive.where("text IS NOT NULL").join(
        review_labels.where("reviewed IS NOT NULL"), "post_id"
    )


def evaluate_sentiment_rule(
    reviewed_posts: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Compute the rule's precision and recall per label against :func:`label_posts_by_review_vote` output."""

    def build_label_counts(label: str) -> Column:
        is_actual = col("reviewed") == label
        is_predicted = col("sentiment") == label
        return struct(
            lit(label).alias("sentiment"),
            count_if(is_actual).alias("reviewed_posts"),
            count_if(is_predicted).alias("rule_posts"),
            count_if(is_actual & is_predicted).alias("agreed_posts"),
        )

    counts = label_posts(reviewed_posts, lexicon).agg(
        array(*map(build_label_counts, LABELS)).alias("tallies")
    )
    return counts.select(inline("tallies")).withColumns(
        {
            "rule_precision": try_divide("agreed_posts", "rule_posts"),
            "rule_recall": try_divide("agreed_posts", "reviewed_posts"),
        }
    )


def evaluate_alert_phrases(
    archive: DataFrame, reviews: DataFrame, phrases: Sequence[str] = SENSITIVE_PHRASES
) -> DataFrame:
    """Compute precision and recall per alert phrase, and for ``any phrase``, on posts with a majority review vote."""
    vote_margins = (
        reviews.select("review_id", "post_id", "is_sensitive")
        .distinct()
        .groupBy("post_id")
        .agg(expr("count_if(is_sensitive) - count_if(NOT is_sensitive) AS lead"))
        .where("lead != 0")
    )
    is_sensitive = col("lead") > 0

    def build_metrics(name: str, is_match: Column) -> Column:
        true_positives = count_if(is_match & is_sensitive)
        return struct(
            lit(name).alias("phrase"),
            count_if(is_match).alias("matched_posts"),
            true_positives.alias("confirmed_posts"),
            try_divide(true_positives, count_if(is_match)).alias("phrase_precision"),
            try_divide(true_positives, count_if(is_sensitive)).alias("phrase_recall"),
        )

    phrase_metrics = [
        build_metrics(phrase, lower("text").contains(phrase)) for phrase in phrases
    ]
    reviewed_posts = archive.where("text IS NOT NULL").join(vote_margins, "post_id")
    totals = reviewed_posts.agg(
        array(
            *phrase_metrics, build_metrics("any phrase", contains_phrase(phrases))
        ).alias("tallies")
    )
    return totals.select(inline("tallies"))


def find_lexicon_candidates(
    reviewed_posts: DataFrame,
    scratch: ScratchSpace,
    lexicon: Lexicon = DEFAULT_LEXICON,
    min_posts: int = 5,
    count: int = 25,
) -> DataFrame:
    """Find the out-of-lexicon tokens most associated with positive or negative review labels, by smoothed log ratio."""
    word_counts = scratch.keep(
        reviewed_posts.where(col("reviewed").isin(POSITIVE, NEGATIVE))
        .select(
            "reviewed",
            explode(array_append(distinct_tokens("text"), _ANY_WORD)).alias("word"),
        )
        .groupBy("word")
        .agg(
            count_if(col("reviewed") == POSITIVE).alias("positive_posts"),
            count_if(col("reviewed") == NEGATIVE).alias("negative_posts"),
        )
    )
    # Compute odds with a single division so that equal fractions produce identical doubles.
    odds = (col("positive_posts") + 1) / (col("negative_posts") + 1)
    baseline_odds = word_counts.where(col("word") == _ANY_WORD).selectExpr(
        "(positive_posts + 2) / (negative_posts + 2)"
    )
    candidates = (
        word_counts.where(~col("word").isin(_ANY_WORD, *lexicon.words))
        .where(col("positive_posts") + col("negative_posts") >= min_posts)
        .withColumns({"odds": odds, "even_odds": baseline_odds.scalar()})
        .where("odds != even_odds")
        .withColumn("polarity", expr("if(odds > even_odds, 'positive', 'negative')"))
    )
    strongest_first = [expr("if(odds > even_odds, -odds, odds)"), "word"]
    return top_n_per_group(candidates, ["polarity"], strongest_first, count).selectExpr(
        "polarity",
        "place",
        "word",
        "positive_posts",
        "negative_posts",
        "ln(odds / even_odds) AS log_ratio",
    )
