"""Sketch-based approximations of metrics that would need unbounded state to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.jobs.maintenance import author_sketch_table, save_author_sketches
from postlytics.operators.sketches import (
    estimate_audience_overlap,
    estimate_likes_quantiles,
    estimate_rolling_reach,
)
from postlytics.plans.inputs import read_archived_posts, read_live_posts, replay_posts
from postlytics.sources.scratch import ScratchSpace
from postlytics.streaming import sketches


def hashtag_weekly_reach_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct authors per hashtag over a rolling week by merging saved daily sketches."""
    sketch_table = author_sketch_table(spark, ScratchSpace(spark).path("sketches"))
    save_author_sketches(read_archived_posts(spark, sf_dir), sketch_table)
    return estimate_rolling_reach(sketch_table.read())


def hashtag_audience_overlap_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of shared authors for each pair of the top 50 hashtags."""
    return estimate_audience_overlap(read_archived_posts(spark, sf_dir))


def likes_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of like counts per hashtag."""
    return estimate_likes_quantiles(read_live_posts(spark, sf_dir, "hashtag", "likes"))


def active_authors_stream_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count streamed posts and estimate distinct active authors per five-minute window."""
    return replay_posts(
        spark, sf_dir, sketches.start_active_authors, sketches.active_author_table
    )


def frequent_terms_stream_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: words, hashtags and mentions that each make up at least 0.1% of the stream's tokens."""
    return replay_posts(
        spark, sf_dir, sketches.start_frequent_terms, sketches.frequent_term_table
    )
