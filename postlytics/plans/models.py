"""Models trained on earlier posts and applied to later, held-out posts."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlytics.jobs.training import load_model, save_risk_model, save_sentiment_model
from postlytics.models import classifiers, likes, suggestions, topics
from postlytics.models.forecast import forecast_volume
from postlytics.plans.inputs import read_archived_posts, read_live_posts, replay_posts
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.stored import read_table
from postlytics.streaming.scoring import risk_table, start_risk_scoring

ARCHIVE_START = date(2025, 2, 1)
ARCHIVE_SPLIT = datetime(2025, 2, 22, tzinfo=UTC)
STREAM_SPLIT = datetime(2025, 3, 1, 3, tzinfo=UTC)


def _split_by_time(
    rows: DataFrame, time: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    return rows.where(col(time) < cutoff), rows.where(col(time) >= cutoff)


def sentiment_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict sentiment for the final week's posts with a model trained on human reviews of earlier posts."""
    archive = read_archived_posts(spark, sf_dir)
    model_dir = ScratchSpace(spark).path("sentiment")
    save_sentiment_model(
        archive, read_table(spark, sf_dir, "post_reviews"), ARCHIVE_SPLIT, model_dir
    )
    test_df = archive.where(col("posted_at") >= ARCHIVE_SPLIT).select("post_id", "text")
    return classifiers.predict_sentiment(test_df, load_model(spark, model_dir)).drop(
        "text"
    )


def sensitive_model_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the risk of posts in the stream's final hour with a saved model trained on earlier sensitive flags."""
    model_dir = ScratchSpace(spark).path("risk")
    save_risk_model(
        read_live_posts(spark, sf_dir, "text", "sensitive"), STREAM_SPLIT, model_dir
    )
    start_query = partial(
        start_risk_scoring, model=load_model(spark, model_dir), since=STREAM_SPLIT
    )
    return replay_posts(spark, sf_dir, start_query, risk_table)


def likes_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict likes for each post in the stream's final hour, as a baseline for detecting unusual engagement."""
    scratch = ScratchSpace(spark)
    train_df, test_df = _split_by_time(
        scratch.keep(likes.build_likes_features(read_live_posts(spark, sf_dir))),
        "arrived_at",
        STREAM_SPLIT,
    )
    return likes.predict_likes(test_df, likes.train_likes_model(train_df, scratch))


def hashtag_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the fourth week's daily volume for each regularly used hashtag from the first three weeks."""
    return forecast_volume(
        read_archived_posts(spark, sf_dir), ARCHIVE_START, ScratchSpace(spark)
    )


def hashtag_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest three hashtags for each post in the final week, based only on its words."""
    train_df, test_df = _split_by_time(
        read_archived_posts(spark, sf_dir), "posted_at", ARCHIVE_SPLIT
    )
    scratch = ScratchSpace(spark)
    return suggestions.suggest_tags(
        test_df, suggestions.learn_tag_rules(train_df, scratch), scratch
    )


def post_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a topic model on the archive and report each topic's top terms and whether a hashtag represents it."""
    archive = read_archived_posts(spark, sf_dir)
    return topics.describe_topics(archive, topics.fit_topics(archive))
