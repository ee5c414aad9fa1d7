"""Text classifiers for sentiment and for sensitive content, as Spark ML pipelines.

A fitted pipeline scores batches and streams without a shuffle, and can be saved and loaded by other jobs.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    lit,
    pmod,
    transform,
    xxhash64,
)

from postlytics.functions.sentiment import (
    LABELS,
    sentiment_label,
    sentiment_score,
    net_polarity,
)
from postlytics.functions.text import extract_terms
from postlytics.sources.scratch import ScratchSpace

# Feature hashing bounds the size of the model, which is sent to every task, without truncating the vocabulary.
TERM_BUCKETS = 1 << 20

# Minimum document frequency: a term that appears in only one post does not generalize.
_MIN_POSTS = 2
_DECIMAL_PLACES = 6


def _with_terms(posts: DataFrame) -> DataFrame:
    """Add the text's hashed ``terms``, including the lexicon label as a feature to help on small training sets."""
    rule_term = concat(lit("rule:"), sentiment_label(net_polarity(col("terms"))))
    # The model fails on null terms, and the optimizer may run it before the filter that drops null texts.
    text = coalesce("text", lit(""))
    buckets = transform(
        array_append("terms", rule_term),
        lambda term: pmod(xxhash64(term), TERM_BUCKETS),
    )
    return posts.withColumn("terms", extract_terms(text)).withColumn(
        "terms", buckets.cast("array<string>")
    )


def _build_training_set(
    labelled_posts: DataFrame, label: Column, num_classes: int
) -> DataFrame:
    """Build training rows, adding one empty text per class to smooth the prior and cover unseen classes."""
    examples = labelled_posts.select(label.cast("double").alias("label"), "text")
    prior_rows = labelled_posts.sparkSession.range(0, num_classes, 1, 1).select(
        col("id").cast("double"), lit("")
    )
    return _with_terms(examples.union(prior_rows)).drop("text")


def _fit_pipeline(
    examples: DataFrame, classifier: Estimator, min_rows: int
) -> PipelineModel:
    """Fit the vectorizer and classifier. Only observed buckets get weights, so small samples fit small models fast."""
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="features",
        vocabSize=TERM_BUCKETS,
        minDF=min_rows,
        binary=True,
    )
    return Pipeline(stages=[vectorizer, classifier]).fit(examples)


def _with_probabilities(posts: DataFrame, model: PipelineModel) -> DataFrame:
    scored = model.transform(_with_terms(posts.where("text IS NOT NULL")))
    return scored.select(
        *posts.columns, vector_to_array(col("probability")).alias("chances")
    )


def train_sentiment_model(
    reviewed_posts: DataFrame, penalty: float = 2.0, max_iter: int = 25
) -> PipelineModel:
    """Fit a sparse multinomial logistic regression to the ``text`` and ``reviewed`` label of posts."""
    label = array_position(lit(list(LABELS)), col("reviewed")) - 1
    with ScratchSpace(reviewed_posts.sparkSession) as scratch:
        examples = scratch.keep(_build_training_set(reviewed_posts, label, len(LABELS)))
        # Spark averages the loss, so divide by the row count to weaken regularization as the training set grows.
        classifier = LogisticRegression(
            regParam=penalty / examples.count(),
            elasticNetParam=0.75,
            standardization=False,
            maxIter=max_iter,
        )
        return _fit_pipeline(examples, classifier, _MIN_POSTS)


def predict_sentiment(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Return posts with non-null text, adding the predicted ``sentiment`` and its probability as ``confidence``."""
    max_prob = array_max("chances")
    return _with_probabilities(posts, model).select(
        *posts.columns,
        element_at(
            lit(list(LABELS)), array_position("chances", max_prob).cast("int")
        ).alias("sentiment"),
        F.round(max_prob, _DECIMAL_PLACES).alias("confidence"),
    )


def sentiment_accuracy(reviewed_posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Return one row with the accuracy of the model and of the lexicon rule against the ``reviewed`` labels."""

    def accuracy(prediction: Column) -> Column:
        return avg((prediction == col("reviewed")).cast("double"))

    return predict_sentiment(reviewed_posts, model).agg(
        count("*").alias("reviewed_posts"),
        accuracy(col("sentiment")).alias("model_accuracy"),
        accuracy(sentiment_label(sentiment_score())).alias("rule_accuracy"),
    )


def train_risk_model(posts: DataFrame) -> PipelineModel:
    """Train a text classifier for the source's ``sensitive`` flag on decoded posts where it is true or false.

    Nearly every post is a training example, so this uses naive Bayes. It needs only term counts per class,
    so the posts are scanned once and the model is fitted to the aggregated counts.
    """
    labelled_posts = posts.where("text IS NOT NULL AND sensitive IN ('true', 'false')")
    term_counts = (
        _build_training_set(labelled_posts, col("sensitive") == "true", 2)
        .select("label", explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("posts"), F.sum("label").alias("flagged"))
        .where(col("posts") >= _MIN_POSTS)
        .selectExpr(
            "array(term) AS terms",
            "stack(2, 0D, posts - flagged, 1D, flagged) AS (label, weight)",
        )
    )
    with ScratchSpace(posts.sparkSession) as scratch:
        return _fit_pipeline(
            scratch.keep(term_counts),
            NaiveBayes(smoothing=0.5, weightCol="weight"),
            min_rows=1,
        )


def predict_risk(posts: DataFrame, model: PipelineModel) -> DataFrame:
    """Return posts with non-null text, adding the probability that each is sensitive as ``risk``; batch or stream."""
    return _with_probabilities(posts, model).select(
        *posts.columns, col("chances")[1].alias("risk")
    )
