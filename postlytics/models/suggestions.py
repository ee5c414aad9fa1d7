"""Hashtag suggestions based on word-to-tag association rules.

The model is a table of ``word``, ``hashtag`` and ``strength``. It is applied by a join, so neither the
vocabulary nor the set of tags has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_size,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
)

from postlytics.functions.text import distinct_tags, extract_terms, strip_hashtags
from postlytics.operators.ranking import top_n_per_group
from postlytics.operators.skew import HotKeys, salted_join
from postlytics.sources.scratch import ScratchSpace

# Sentinel added to every post as both a word and a tag; it never matches a real one. Its pair counts are the
# totals per tag, per word and overall, and its rules are the fallback for posts with no predictive word.
_WILDCARD_WORD = ""
# Strengths are fixed-point integers (millionths), so their sums do not depend on the order of addition.
_SCALE = 1_000_000


def _explode_words() -> Column:
    return explode(
        array_append(
            array_distinct(extract_terms(strip_hashtags("text"))), _WILDCARD_WORD
        )
    ).alias("word")


def learn_tag_rules(
    archive: DataFrame, scratch: ScratchSpace, min_gain: float = 0.02, top_n: int = 3
) -> DataFrame:
    """Learn rules from tagged posts for words that raise a tag's probability by at least ``min_gain``.

    Hashtags are stripped from the text to avoid label leakage. The ``top_n`` most frequent tags apply to every post.
    A word's tag probabilities sum to the mean tags per post, so it has at most that mean / ``min_gain`` rules.
    """
    tagged_posts = archive.where(isnotnull("text") & (array_size(distinct_tags()) > 0))
    counts = scratch.keep(
        tagged_posts.select(
            array_append(distinct_tags(), _WILDCARD_WORD).alias("tags"), "text"
        )
        .select("tags", _explode_words())
        .select("word", explode("tags").alias("hashtag"))
        .groupBy("word", "hashtag")
        .count()
    )
    any_word = col("word") == _WILDCARD_WORD
    any_tag = col("hashtag") == _WILDCARD_WORD
    total_posts = counts.where(any_word & any_tag).select("count").scalar()
    tag_totals = counts.where(any_word & ~any_tag).select(
        "hashtag",
        col("count").alias("tag_posts"),
        (col("count") / total_posts).alias("base_rate"),
    )
    word_totals = counts.where(any_tag & ~any_word).select(
        "word", col("count").alias("word_posts")
    )

    # Smooth with a pseudo-count of 3 in the denominator so that rare words do not outweigh frequent ones.
    confidence = expr("count / (word_posts + 3)")
    gain = expr("(count - word_posts * base_rate) / (word_posts + 3)")
    pairs = HotKeys(word_totals, ["word"], F.sum("word_posts")).join(
        counts.where(~any_word & ~any_tag), word_totals
    )
    candidates = HotKeys(tag_totals, ["hashtag"], F.sum("tag_posts")).join(
        pairs.where(confidence >= min_gain), tag_totals
    )
    word_rules = candidates.where(gain >= min_gain).select("word", "hashtag", gain)
    fallback_rules = (
        tag_totals.orderBy(desc("base_rate"), "hashtag")
        .limit(top_n)
        .select(lit(_WILDCARD_WORD), "hashtag", "base_rate")
    )
    rules = word_rules.union(fallback_rules).toDF("word", "hashtag", "strength")
    return scratch.keep(
        rules.withColumn("strength", (col("strength") * _SCALE).cast("bigint"))
    )


def suggest_tags(
    posts: DataFrame, rules: DataFrame, scratch: ScratchSpace, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` tags by total rule strength for each post with non-null text."""
    scores = (
        salted_join(
            scratch.keep(posts.select("post_id", _explode_words())), rules, ["word"]
        )
        .groupBy("post_id", "hashtag")
        .agg(F.sum("strength").alias("strength"))
    )
    top_tags = top_n_per_group(
        scores, ["post_id"], [desc("strength"), "hashtag"], top_n
    )
    return top_tags.select("post_id", "place", "hashtag")
