"""Topic modelling for post text.

A short post usually has one topic, so the model is a mixture of unigrams (Nigam et al., 2000) rather than LDA,
with half of every post's words drawn from a shared background distribution. It is fitted by expectation
maximisation (EM). Each iteration is one pass over the posts, in which expected counts are summed per partition;
only those partial sums are shuffled. Words are hashed to a fixed number of buckets, which bounds the model's size
without truncating the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    pmod,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from postlytics.functions.sentiment import DEFAULT_LEXICON
from postlytics.functions.text import content_words, distinct_tags
from postlytics.sources.scratch import ScratchSpace

_BACKGROUND_SHARE = 0.5
# Inverse temperature: upweighting each word's log lift makes topics separate in fewer iterations.
_SHARPNESS = 1.5
_EPSILON = 1e-12


@dataclass(frozen=True)
class TopicModel:
    """A topic model whose ``counts`` are the expected counts of the retained ``buckets`` (rows) per topic (columns).

    ``vocabulary`` holds the most frequent word in each bucket; ``bucket_count`` is the total number of hash buckets.
    """

    bucket_count: int
    buckets: np.ndarray
    vocabulary: list[str]
    counts: np.ndarray

    def log_lifts(self) -> np.ndarray:
        """Return the log ratio of each word's probability in a post of each topic to its overall probability."""
        topic_probs = self.counts / (self.counts.sum(axis=0) + _EPSILON)
        background_probs = self.counts.sum(axis=1, keepdims=True) / (
            self.counts.sum() + _EPSILON
        )
        return np.log(
            _BACKGROUND_SHARE
            + (1 - _BACKGROUND_SHARE) * topic_probs / (background_probs + _EPSILON)
        )

    def leading_words(self, top_n: int) -> list[list[str]]:
        """Return up to ``top_n`` frequent, distinctive words per topic, ranked by expected count times log lift."""
        relevance = self.counts * self.log_lifts()
        return [
            [
                self.vocabulary[idx]
                for idx in np.argsort(-scores, kind="stable")[:top_n]
                if scores[idx] > 0
            ]
            for scores in relevance.T
        ]


def _words() -> Column:
    """Return a post's distinct words, excluding Spanish stop words and sentiment lexicon words."""
    ignored = [
        *StopWordsRemover.loadDefaultStopWords("spanish"),
        *DEFAULT_LEXICON.positive,
        *DEFAULT_LEXICON.negative,
    ]
    return F.filter(
        array_distinct(content_words("text")), lambda word: ~word.isin(ignored)
    ).alias("words")


def _word_bucket(word: Column, bucket_count: int) -> Column:
    return pmod(xxhash64(word), bucket_count)


def _buckets(words: Column, bucket_count: int) -> Column:
    return transform(words, lambda word: _word_bucket(word, bucket_count)).alias(
        "words"
    )


def _make_posterior_fn(spark: SparkSession, model: TopicModel) -> Callable:
    """Build an executor-side function mapping a batch to known-word indices, their post indices and topic log odds."""
    log_prior = np.log(model.counts.sum(axis=0) + _EPSILON)
    log_prior -= np.logaddexp.reduce(log_prior)
    broadcast_model = spark.sparkContext.broadcast(
        (pa.array(model.buckets), _SHARPNESS * model.log_lifts(), log_prior)
    )

    def posterior(docs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        buckets, log_lifts, log_prior = broadcast_model.value
        matches = pc.index_in(pc.list_flatten(docs), buckets)
        word_idx = matches.drop_null().to_numpy()
        post_idx = pc.list_parent_indices(docs).filter(matches.is_valid()).to_numpy()
        scores = log_prior + np.column_stack(
            [np.bincount(post_idx, lifts[word_idx], len(docs)) for lifts in log_lifts.T]
        )
        return word_idx, post_idx, scores

    return posterior


def _expected_counts(posts: DataFrame, model: TopicModel) -> tuple[np.ndarray, float]:
    """Run one E-step, returning the expected counts and the model's log-likelihood relative to the background."""
    posterior = _make_posterior_fn(posts.sparkSession, model)
    vocab_size, topics = model.counts.shape
    sum_cols = [*(f"topic_{topic}" for topic in range(topics)), "evidence"]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((topics, vocab_size))
        log_likelihood = 0.0
        for batch in batches:
            word_idx, post_idx, scores = posterior(batch.column("words"))
            log_norm = np.logaddexp.reduce(scores, axis=1, keepdims=True)
            counts += [
                np.bincount(word_idx, probs[post_idx], vocab_size)
                for probs in np.exp(scores - log_norm).T
            ]
            log_likelihood += log_norm.sum()
        nonzero_idx = np.flatnonzero(counts.any(axis=0))
        # Split the log-likelihood evenly across the output rows so that it is summed in the same aggregation.
        row_log_likelihood = np.full(
            len(nonzero_idx), log_likelihood / max(len(nonzero_idx), 1)
        )
        yield pa.record_batch(
            [nonzero_idx, *counts[:, nonzero_idx], row_log_likelihood],
            ["word", *sum_cols],
        )

    partial_sums = posts.mapInArrow(
        aggregate_partition,
        ", ".join(["word bigint", *(f"{c} double" for c in sum_cols)]),
    )
    totals = partial_sums.groupBy("word").sum(*sum_cols).toArrow().sort_by("word")
    *counts, log_likelihood = (column.to_numpy() for column in totals.columns[1:])
    return np.column_stack(counts), log_likelihood.sum()


def fit_topics(
    archive: DataFrame,
    topics: int = 20,
    tolerance: float = 0.002,
    bucket_count: int = 1 << 20,
    min_posts: int = 3,
    seed: int = 7,
) -> TopicModel:
    """Fit the model with EM until the relative improvement in log-likelihood is at most ``tolerance``.

    Buckets that occur in fewer than ``min_posts`` posts are dropped as too rare to be informative.
    """
    with ScratchSpace(archive.sparkSession) as scratch:
        tokenized = scratch.keep(archive.where("text IS NOT NULL").select(_words()))
        word_counts = (
            tokenized.select(explode("words").alias("word")).groupBy("word").count()
        )
        vocab = (
            word_counts.groupBy(_word_bucket(col("word"), bucket_count).alias("bucket"))
            .agg(
                max_by("word", struct("count", "word")).alias("word"),
                F.sum("count").alias("posts"),
            )
            .where(col("posts") >= min_posts)
            .toArrow()
            .sort_by([("posts", "descending"), ("word", "ascending")])
        )
        initial_weights = np.random.default_rng(seed).dirichlet(
            np.full(topics, 5.0), len(vocab)
        )
        counts = initial_weights * vocab["posts"].to_numpy()[:, None]
        model = TopicModel(
            bucket_count, vocab["bucket"].to_numpy(), vocab["word"].to_pylist(), counts
        )

        posts = scratch.keep(tokenized.select(_buckets(col("words"), bucket_count)))
        prev_log_likelihood, is_improving = -math.inf, len(vocab) > 0
        while is_improving:
            counts, log_likelihood = _expected_counts(posts, model)
            is_improving = log_likelihood - prev_log_likelihood > tolerance * abs(
                log_likelihood
            )
            model, prev_log_likelihood = replace(model, counts=counts), log_likelihood
    return replace(
        model, counts=counts[:, np.argsort(-counts.sum(axis=0), kind="stable")]
    )


def assign_topics(posts: DataFrame, model: TopicModel) -> DataFrame:
    """Add each post's most likely ``topic`` (1-based), or null if all of its words are out of vocabulary."""
    posterior = _make_posterior_fn(posts.sparkSession, model)

    @arrow_udf("int")
    def predict_topic(docs: pa.Array) -> pa.Array:
        _, post_idx, scores = posterior(docs)
        has_no_known_words = np.bincount(post_idx, minlength=len(docs)) == 0
        return pa.array(scores.argmax(axis=1) + 1, pa.int32(), mask=has_no_known_words)

    # Marked non-deterministic only so that the optimizer does not re-evaluate the UDF inside a filter.
    return posts.withColumn(
        "topic",
        predict_topic.asNondeterministic()(_buckets(_words(), model.bucket_count)),
    )


def describe_topics(
    archive: DataFrame, model: TopicModel, words: int = 10, min_tag_share: float = 0.25
) -> DataFrame:
    """Return each topic's post count, top words and top tag. ``is_named`` means that tag reaches ``min_tag_share``.

    Every post with non-null text is counted once; posts with no in-vocabulary words are grouped under a null topic.
    """
    # Add an empty sentinel tag to every post. It never matches a real tag, so its count is the topic's size.
    topic_tags = assign_topics(archive.where("text IS NOT NULL"), model).select(
        "topic",
        explode(array_append(coalesce(distinct_tags(), array()), "")).alias("hashtag"),
    )
    is_tag = col("hashtag") != ""
    summaries = (
        topic_tags.groupBy("topic", "hashtag")
        .count()
        .groupBy("topic")
        .agg(
            F.max("count").alias("post_count"),
            F.min(when(is_tag, struct(-col("count"), "hashtag"))).hashtag.alias(
                "top_hashtag"
            ),
            (zeroifnull(F.max(when(is_tag, col("count")))) / F.max("count")).alias(
                "top_hashtag_share"
            ),
        )
    )
    top_words = lit(["", *map(" ".join, model.leading_words(words))])[
        zeroifnull("topic")
    ]
    return summaries.select(
        "topic",
        array_remove(split(top_words, " "), "").alias("leading_words"),
        "post_count",
        "top_hashtag",
        "top_hashtag_share",
        (col("top_hashtag_share") >= min_tag_share).alias("is_named"),
    )
