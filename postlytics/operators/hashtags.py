"""Hashtag analytics: spelling variants, keywords, bursts, co-occurrence and sentiment.

Functions that take the ``archive`` count a post once for each of its distinct, non-empty tags.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    ln,
    lower,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    translate,
    unix_date,
    unix_seconds,
    when,
    zeroifnull,
)

from postlytics.functions.alerts import SENSITIVE_PHRASES, is_alert
from postlytics.functions.clock import HOUR, period_start, utc_date
from postlytics.functions.sentiment import DEFAULT_LEXICON, Lexicon, sentiment_score
from postlytics.functions.text import (
    alphabetic_tokens,
    distinct_tags,
    strip_accents,
    extract_hashtags,
)
from postlytics.operators.ranking import top_n_per_group
from postlytics.operators.skew import salted_join
from postlytics.sources.scratch import ScratchSpace


def explode_hashtags(archive: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per post and ``hashtag``, with ``columns`` computed once per post."""
    posts = archive.select(*columns, "hashtags")
    return posts.withColumn("hashtag", explode(distinct_tags())).drop("hashtags")


def tag_counts(archive: DataFrame) -> DataFrame:
    """Return the ``post_count`` of each ``hashtag``."""
    return (
        explode_hashtags(archive).groupBy("hashtag").agg(count("*").alias("post_count"))
    )


def _tag_combinations(archive: DataFrame) -> DataFrame:
    """Return each distinct set of ``tags`` with an ID and the number of ``posts`` that have exactly that set."""
    by_tag_set = archive.groupBy(sort_array(distinct_tags()).alias("tags"))
    return by_tag_set.agg(
        F.min("post_id").alias("combination"), count("*").alias("posts")
    )


def _explode_tag_combinations(combinations: DataFrame) -> DataFrame:
    return combinations.select("combination", "posts", explode("tags").alias("hashtag"))


def tags_in_text(posts: DataFrame) -> DataFrame:
    """Count the decoded posts whose text contains each tag, and how many of them lack it in their hashtag field."""
    text_tags = posts.select(
        lower("hashtag").alias("field"),
        explode(extract_hashtags("text")).alias("hashtag"),
    )
    return text_tags.groupBy("hashtag").agg(
        count("*").alias("post_count"),
        expr("count_if(field IS DISTINCT FROM hashtag) AS missed_count"),
    )


def spelling_variants(archive: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each tag to its most frequent variant, ignoring differences in case, accents, spaces and ``#``."""
    normalized_tag = translate(strip_accents("hashtag"), " #", "")
    is_first_variant = (
        row_number().over(
            Window.partitionBy("combination", "folded").orderBy("hashtag")
        )
        == 1
    )
    tags = scratch.keep(
        _explode_tag_combinations(_tag_combinations(archive))
        .withColumn("folded", normalized_tag)
        .withColumn("group_posts", when(is_first_variant, col("posts")))
        .groupBy("hashtag", "folded")
        .agg(
            F.sum("posts").alias("post_count"),
            F.sum("group_posts").alias("group_posts"),
        )
    )
    canonical_tags = tags.groupBy("folded").agg(
        F.min(struct(-col("post_count"), "hashtag")).hashtag.alias("preferred"),
        F.sum("group_posts").alias("merged_post_count"),
    )
    variants = salted_join(tags, canonical_tags, ["folded"])
    return variants.select(
        "hashtag", "folded", "preferred", "post_count", "merged_post_count"
    )


def extract_keywords(
    archive: DataFrame, scratch: ScratchSpace, top_n: int = 5, min_posts: int = 3
) -> DataFrame:
    """Return each tag's top keywords by TF-IDF, treating all of a tag's posts as one document."""
    tag_words = explode_hashtags(
        archive.where("text IS NOT NULL"),
        array_distinct(alphabetic_tokens("text")).alias("words"),
    )
    # A tag without words keeps a row with a null word, because it still counts as a document.
    term_counts = scratch.keep(
        tag_words.select("hashtag", explode_outer("words").alias("word"))
        .groupBy("hashtag", "word")
        .agg(count("*").alias("post_count"))
    )
    doc_count = term_counts.agg(count_distinct("hashtag")).scalar()
    doc_frequencies = term_counts.groupBy("word").agg(
        count("*").alias("tags_with_word")
    )
    tf_idf = F.round(col("post_count") * ln(doc_count / col("tags_with_word")), 6)
    frequent_terms = term_counts.where(col("post_count") >= min_posts)
    scored_terms = salted_join(frequent_terms, doc_frequencies, ["word"]).withColumn(
        "weight", tf_idf
    )
    return top_n_per_group(
        scored_terms, ["hashtag"], [desc("weight"), "word"], top_n
    ).select("hashtag", "place", "word", "post_count", "weight")


def build_hourly_scorecard(
    posts: DataFrame,
    lexicon: Lexicon = DEFAULT_LEXICON,
    phrases: Sequence[str] = SENSITIVE_PHRASES,
) -> DataFrame:
    """Aggregate volume, likes, authors, sentiment and alerts of decoded posts by hour and hashtag, with subtotals."""
    facts = posts.where("hashtag IS NOT NULL AND event_time IS NOT NULL").select(
        period_start("event_time", HOUR).alias("hour_start"),
        "hashtag",
        "username",
        "likes",
        sentiment_score("text", lexicon).alias("score"),
        is_alert(phrases).alias("is_alert"),
    )
    cube = facts.cube("hour_start", "hashtag").agg(
        count("*").alias("post_count"),
        F.sum("likes").alias("total_likes"),
        count_distinct("username").alias("author_count"),
        avg("score").alias("mean_score"),
        count_if("is_alert").alias("alert_count"),
    )
    level = expr(
        "nvl2(hour_start, nvl2(hashtag, 'hour_hashtag', 'hour'), nvl2(hashtag, 'hashtag', 'all'))"
    )
    return cube.select(level.alias("level"), "*")


def detect_bursts(
    archive: DataFrame, baseline_hours: int = 24, factor: int = 4, threshold: int = 5
) -> DataFrame:
    """Find hours in which a tag has more than ``threshold`` posts and at least ``factor`` times its trailing mean."""
    hourly = (
        explode_hashtags(
            archive.where("posted_at IS NOT NULL"),
            period_start("posted_at", HOUR).alias("hour_start"),
        )
        .groupBy("hashtag", "hour_start")
        .agg(count("*").alias("post_count"))
    )
    tag_window = Window.partitionBy("hashtag").orderBy(unix_seconds("hour_start"))
    baseline_window = tag_window.rangeBetween(-baseline_hours * HOUR, -HOUR)
    rolling_sums = hourly.withColumns(
        {
            "posts": zeroifnull(F.sum("post_count").over(baseline_window)),
            "squares": zeroifnull(F.sum(F.pow("post_count", 2)).over(baseline_window)),
        }
    )
    post_count = col("post_count")
    baseline_sum = col("posts")
    mean = baseline_sum / baseline_hours
    stddev = (
        sqrt(greatest(baseline_hours * col("squares") - F.pow(baseline_sum, 2), lit(0)))
        / baseline_hours
    )
    return rolling_sums.where(
        (post_count > threshold)
        & (post_count * baseline_hours >= baseline_sum * factor)
    ).select(
        *hourly.columns,
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        ((post_count - mean) / greatest(stddev, lit(1))).alias("burst_score"),
    )


def compute_tag_cooccurrence(
    archive: DataFrame, scratch: ScratchSpace, min_posts: int = 3
) -> DataFrame:
    """Return tag pairs that co-occur in at least ``min_posts`` posts, with their ``lift``.

    Pairs are generated within each distinct tag set, once for all posts that share it. Tags with fewer than
    ``min_posts`` posts are pruned first, because they cannot be part of a frequent pair.
    """
    combinations = scratch.keep(_tag_combinations(archive))
    counts = (
        _explode_tag_combinations(combinations)
        .groupBy("hashtag")
        .agg(F.sum("posts").alias("post_count"))
    )
    cooccurring_tags = _explode_tag_combinations(
        combinations.where(array_size("tags") > 1)
    )
    frequent_tag_lists = (
        salted_join(
            cooccurring_tags, counts.where(col("post_count") >= min_posts), ["hashtag"]
        )
        .groupBy("combination", "posts")
        .agg(sort_array(collect_list(struct("hashtag", "post_count"))).alias("tags"))
    )
    remaining_tags = F.slice("tags", col("position") + 2, array_size("tags"))
    pairs = (
        frequent_tag_lists.select(
            "posts", "tags", posexplode("tags").alias("position", "a")
        )
        .select("posts", "a", explode(remaining_tags).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("posts").alias("pair_posts"))
        .where(col("pair_posts") >= min_posts)
        .selectExpr(
            "a.hashtag AS hashtag_a",
            "b.hashtag AS hashtag_b",
            "pair_posts",
            "a.post_count AS posts_a",
            "b.post_count AS posts_b",
        )
    )
    tagged_post_count = (
        combinations.where(array_size("tags") > 0)
        .agg(F.sum("posts").cast("double"))
        .scalar()
    )
    return pairs.withColumn(
        "lift",
        col("pair_posts") * tagged_post_count / expr("double(posts_a) * posts_b"),
    )


def compute_daily_sentiment(
    archive: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON, prior_days: int = 7
) -> DataFrame:
    """Compute each tag's daily mean score, its mean over the ``prior_days``, and whether the sign ``flipped``."""
    daily = (
        explode_hashtags(
            archive.where("text IS NOT NULL AND posted_at IS NOT NULL"),
            utc_date("posted_at").alias("post_day"),
            sentiment_score("text", lexicon).alias("score"),
        )
        .groupBy("hashtag", "post_day")
        .agg(count("*").alias("post_count"), F.sum("score").alias("score"))
    )
    prior_window = (
        Window.partitionBy("hashtag")
        .orderBy(unix_date("post_day"))
        .rangeBetween(-prior_days, -1)
    )
    means = daily.select(
        "hashtag",
        "post_day",
        "post_count",
        (col("score") / col("post_count")).alias("mean_score"),
        (
            F.sum("score").over(prior_window) / F.sum("post_count").over(prior_window)
        ).alias("prior_mean_score"),
    )
    return means.withColumn(
        "flipped", expr("(mean_score * prior_mean_score < 0) IS TRUE")
    )


def get_distinct_hashtags(archive: DataFrame) -> DataFrame:
    """Return each distinct lower-cased ``hashtag`` in the archive."""
    return (
        explode_hashtags(archive).select(lower("hashtag").alias("hashtag")).distinct()
    )


def find_frequent_hashtags(posts: DataFrame, threshold: int = 5) -> DataFrame:
    """Return lower-cased hashtags used in more than ``threshold`` posts, with their first and last arrival times.

    Supports both batch and streaming DataFrames.
    """
    return (
        posts.where(col("hashtag") != "")
        .groupBy(lower("hashtag").alias("hashtag"))
        .agg(
            count("*").alias("post_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .where(col("post_count") > threshold)
    )
