"""Score the post stream with a saved model."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from postlytics.models.classifiers import predict_risk
from postlytics.sources.tables import AppendTable
from postlytics.sources.topics import Topic
from postlytics.streaming.runner import StreamSettings, start_job


def risk_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table for :func:`start_risk_scoring`."""
    return AppendTable(spark, path, "message_id bigint, risk double")


def start_risk_scoring(
    source: Topic,
    table: AppendTable,
    settings: StreamSettings,
    model: PipelineModel,
    since: datetime | None = None,
) -> StreamingQuery:
    """Append a risk score for every post that has text; use ``since`` to exclude the model's training data."""

    def transform(posts: DataFrame) -> DataFrame:
        posts_to_score = (
            posts if since is None else posts.where(col("arrived_at") >= since)
        )
        return predict_risk(posts_to_score.select("message_id", "text"), model).drop(
            "text"
        )

    return start_job(
        "risk",
        source,
        settings,
        transform,
        lambda batch: table.append(batch.rows, batch.write_id),
    )
