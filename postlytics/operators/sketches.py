"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sort_array,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from postlytics.functions.clock import DAY, period_start, utc_date
from postlytics.functions.text import distinct_tokens
from postlytics.operators.hashtags import tag_counts, explode_hashtags

# 2^13 HyperLogLog registers give a standard error of 1.2% in at most 8 KB.
_HLL_BITS = 13
# 2^13 retained hashes give a standard error of 1.1% of the union size in at most 64 KB.
_THETA_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# This many counters keep the error in a token's count below 0.022% of the total count.
_TRACKED_TOKENS = 12_000
_TOKEN_SHARDS = 64


def _author_sketch_agg(author_col: str) -> Column:
    # Hash first, because the sketch ignores empty strings.
    return hll_sketch_agg(xxhash64(author_col), _HLL_BITS)


def build_daily_author_sketches(archive: DataFrame) -> DataFrame:
    """Compute the exact ``post_count`` and a mergeable ``authors`` HLL sketch per hashtag and day."""
    valid_posts = archive.where("user_id IS NOT NULL AND posted_at IS NOT NULL")
    return (
        explode_hashtags(
            valid_posts, period_start("posted_at", DAY).alias("day_start"), "user_id"
        )
        .groupBy("hashtag", "day_start")
        .agg(
            count("*").alias("post_count"),
            _author_sketch_agg("user_id").alias("authors"),
        )
    )


def estimate_rolling_reach(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct authors per hashtag and active day over the trailing ``days``, including that day."""
    return (
        daily_sketches.withColumn("age", explode(lit(list(range(days)))))
        .groupBy("hashtag", date_add(utc_date("day_start"), "age").alias("post_day"))
        .agg(
            F.max(when(col("age") == 0, col("post_count"))).alias("post_count"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("week_authors"),
        )
        .where("post_count IS NOT NULL")
    )


def estimate_active_authors(posts: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Count posts exactly and estimate distinct authors per tumbling window, for batch or streaming input."""
    return (
        posts.where("username IS NOT NULL AND event_time IS NOT NULL")
        .groupBy(period_start("event_time", window_seconds).alias("window_start"))
        .agg(
            count("*").alias("post_count"),
            hll_sketch_estimate(_author_sketch_agg("username")).alias("author_count"),
        )
    )


def estimate_likes_quantiles(posts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of likes for each hashtag."""
    quantiles = (
        posts.where("hashtag IS NOT NULL AND likes IS NOT NULL")
        .groupBy("hashtag")
        .agg(
            count("*").alias("post_count"),
            percentile_approx("likes", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "likes"
            ),
        )
    )
    return quantiles.selectExpr(
        "hashtag",
        "post_count",
        "likes[0] AS likes_p50",
        "likes[1] AS likes_p90",
        "likes[2] AS likes_p99",
    )


def token_sketches(posts: DataFrame) -> DataFrame:
    """Build a fixed number of frequent-items sketches over post tokens, for batch or streaming input.

    Log partitions are sharded across the sketches, so partial aggregates are also merged in parallel.
    """
    shard = pmod("partition_no", _TOKEN_SHARDS).alias("shard")
    return (
        posts.select(shard, explode(distinct_tokens("text")).alias("token"))
        .groupBy("shard")
        .agg(
            expr(f"approx_top_k_accumulate(token, {_TRACKED_TOKENS})").alias("sketch"),
            count("*").alias("tokens"),
        )
    )


def find_frequent_tokens(sketches: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the heavy hitters in the output of :func:`token_sketches`.

    Returns every token with at least ``min_share`` of the total count, and none with less than half that share.
    """
    if min_share < 0.001:
        raise ValueError("The sketches are too coarse for shares below 0.001.")
    # Group by a constant: without a grouping key, Spark's merge fails on an empty partition.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {_TRACKED_TOKENS})").alias("sketch"),
        F.sum("tokens").alias("tokens"),
    )
    top_tokens = expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})")
    return (
        merged.select("tokens", inline(top_tokens).alias("token", "post_count"))
        .where(col("post_count") >= 0.75 * min_share * col("tokens"))
        .drop("tokens")
    )


def estimate_audience_overlap(archive: DataFrame, leaders: int = 50) -> DataFrame:
    """Estimate the union and intersection sizes of the author sets for each pair of the most used hashtags.

    Posts are aggregated into one theta sketch for each of the top ``leaders`` hashtags. Only those sketches
    are collected into one row and compared, so the cost of that step is independent of the archive size.
    """
    posts = archive.where("user_id IS NOT NULL")
    top_tags = tag_counts(posts).orderBy(desc("post_count"), "hashtag").limit(leaders)
    audience_sketches = (
        explode_hashtags(posts, "user_id")
        .join(broadcast(top_tags), "hashtag", "left_semi")
        .groupBy("hashtag")
        .agg(theta_sketch_agg(xxhash64("user_id"), _THETA_BITS).alias("audience"))
        .agg(sort_array(collect_list(struct("hashtag", "audience"))).alias("tags"))
    )
    union_size = theta_sketch_estimate(
        theta_union("a.audience", "b.audience", _THETA_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.audience", "b.audience")
    )
    return (
        audience_sketches.select("tags", posexplode("tags").alias("position", "a"))
        .select("a", explode(F.slice("tags", col("position") + 2, leaders)).alias("b"))
        .select(
            col("a.hashtag").alias("hashtag_a"),
            col("b.hashtag").alias("hashtag_b"),
            union_size.alias("either_authors"),
            least(intersection_size, union_size).alias("shared_authors"),
        )
    )
