"""Jobs that train the text classifiers and save them, so that other jobs and streams can score with them."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postlytics.models.classifiers import (
    sentiment_accuracy,
    train_risk_model,
    train_sentiment_model,
)
from postlytics.operators.reviews import label_posts_by_review_vote
from postlytics.sources.scratch import ScratchSpace

_log = logging.getLogger(__name__)


def save_sentiment_model(
    archive: DataFrame, reviews: DataFrame, cutoff: datetime, model_dir: str
) -> None:
    """Train the sentiment model on reviewed posts before ``cutoff`` and save it to the new directory ``model_dir``.

    Later reviewed posts form the holdout set. The accuracy of both the model and the word-list rule on that set is
    logged and saved with the model.
    """
    spark = archive.sparkSession
    with ScratchSpace(spark) as scratch:
        labeled = scratch.keep(
            label_posts_by_review_vote(
                archive.select("post_id", "posted_at", "text"), reviews
            )
        )
        model = train_sentiment_model(labeled.where(col("posted_at") < cutoff))
        model.save(f"{model_dir}/model")
        sentiment_accuracy(
            labeled.where(col("posted_at") >= cutoff), model
        ).write.parquet(f"{model_dir}/accuracy")
    _log.info(
        "Saved the sentiment model in %s: %s",
        model_dir,
        load_model_accuracy(spark, model_dir).first(),
    )


def save_risk_model(posts: DataFrame, cutoff: datetime, model_dir: str) -> None:
    """Train the risk model and save it to the new directory ``model_dir``.

    Training uses the decoded posts that arrived before ``cutoff``, with their flags as labels.
    """
    train_risk_model(posts.where(col("arrived_at") < cutoff)).save(f"{model_dir}/model")


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the model that a training job saved in ``model_dir``."""
    return PipelineModel.read().session(spark).load(f"{model_dir}/model")


def load_model_accuracy(spark: SparkSession, model_dir: str) -> DataFrame:
    """Load a sentiment model's holdout metrics: ``reviewed_posts``, ``model_accuracy`` and ``rule_accuracy``."""
    return spark.read.parquet(f"{model_dir}/accuracy")
