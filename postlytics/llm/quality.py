"""A quality filter that rejects documents whose perplexity is too high compared with that of trusted text."""

from __future__ import annotations

import math
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    lit,
    octet_length,
    when,
    xxhash64,
)

from postlytics.llm.chunks import small_buffers
from postlytics.llm.documents import estimate_word_count, join_by_id, select_texts
from postlytics.llm.kneser_ney import train_kneser_ney
from postlytics.operators.skew import salted_join
from postlytics.session import using_setting
from postlytics.sources.scratch import ScratchSpace

_BINS_PER_DECADE = 1000


@dataclass(frozen=True)
class QualityRule:
    """A language's threshold is ``margin`` times the ``quantile`` of its trusted documents' perplexities.

    A model underestimates perplexity on its own training data, so scores are cross-fitted: the corpus is split into
    two folds by text hash, and each is scored by a model trained on the other fold's trusted documents. Every trusted
    document is therefore used both for training and for estimating the quantile.
    """

    quantile: float = 0.99
    margin: float = 1.5
    order: int = 3

    def __post_init__(self):
        if not 0 < self.quantile <= 1 or self.margin <= 0:
            raise ValueError(
                "The quantile must lie in (0, 1], and the margin must be positive."
            )


def evaluate_quality(
    docs: DataFrame,
    trusted: DataFrame,
    scratch: ScratchSpace,
    rule: QualityRule = QualityRule(),
) -> DataFrame:
    """Return each ``doc_id`` with ``lang``, ``n_words``, ``perplexity``, per-language ``max_perplexity`` and ``keep``.

    ``trusted`` holds the ``doc_id`` of known-good documents. A language with no trusted documents falls back to the
    quantile over all its documents. So does every language if there is only one trusted text, since it cannot be held
    out. A null ``lang`` is treated as a separate language. Documents exactly at the threshold are kept; documents with
    no words, including null text, are rejected. If there is no trusted text at all, nothing else is rejected. For null
    or duplicate ids, extra columns and empty tables, see :mod:`postlytics.llm.documents`.
    """
    docs = select_texts(docs, "lang")
    with ScratchSpace(docs.sparkSession) as temp_scratch, small_buffers(
        docs.sparkSession
    ):
        scored = scratch.keep(
            _cross_fit_perplexity(docs, trusted, temp_scratch, rule.order)
        ).withColumn("language", array("lang"))

    thresholds = _quantiles_by_language(scored, rule.quantile).withColumn(
        "limit", col("quantile") + math.log10(rule.margin)
    )
    return salted_join(scored, thresholds, ["language"], "left").selectExpr(
        "doc_id",
        "lang",
        "n_words",
        "pow(10, log_perplexity) AS perplexity",
        "pow(10, limit) AS max_perplexity",
        "n_words > 0 AND log_perplexity <= limit AS keep",
    )


def _cross_fit_perplexity(
    docs: DataFrame, trusted: DataFrame, scratch: ScratchSpace, order: int
) -> DataFrame:
    """Compute each document's perplexity under the other fold's model.

    ``is_yardstick`` flags the held-out trusted documents used to calibrate the threshold.
    """
    spark = docs.sparkSession
    text_hash = xxhash64("text")
    metadata = scratch.keep(
        _document_metadata(docs.withColumn("key", text_hash), trusted)
    )
    examples = metadata.where("is_example")
    min_hash, max_hash = examples.agg(F.min("key"), F.max("key")).first()
    num_folds = 1 if min_hash == max_hash else 2

    def assign_fold(hash_col: Column) -> Column:
        # Splitting at the midpoint guarantees both folds a trusted text, however few there are.
        return (
            (hash_col > (min_hash + max_hash) // 2).cast("int")
            if num_folds > 1
            else lit(0)
        )

    # One fold's texts stay on disk alongside the other fold's model, so stronger compression is worthwhile.
    with using_setting(spark, "spark.sql.parquet.compression.codec", "zstd"):
        stored_folds = scratch.keep_parts(
            join_by_id(docs.drop("lang"), examples.select("doc_id"), "left_semi"),
            assign_fold(text_hash),
        )

    fold_scores = []
    for eval_fold, train_fold in enumerate(reversed(range(num_folds))):
        with ScratchSpace(spark) as model_scratch, ExitStack() as stack:
            train_docs = stack.enter_context(stored_folds.use_up(train_fold))
            word_count = estimate_word_count(
                examples.where(assign_fold(col("key")) == train_fold), "n_bytes"
            )
            model = train_kneser_ney(
                train_docs,
                model_scratch,
                order,
                words=word_count,
                when_counted=stack.close,
            )
            word_count = estimate_word_count(
                metadata.where(assign_fold(col("key")) == eval_fold), "n_bytes"
            )
            fold_scores.append(
                scratch.keep(
                    model.perplexities(
                        docs.where(assign_fold(text_hash) == eval_fold),
                        words=word_count,
                    )
                )
            )
    is_calibration_doc = when(col("is_example") & lit(num_folds > 1), True).alias(
        "is_yardstick"
    )
    return join_by_id(
        reduce(DataFrame.union, fold_scores),
        metadata.select("doc_id", is_calibration_doc, "lang"),
    )


def _document_metadata(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Replace ``text`` with ``n_bytes`` and add ``is_example``, which flags trusted documents that contain words."""
    with_stats = docs.withColumns(
        {"n_bytes": octet_length("text"), "has_words": col("text").rlike(r"\S")}
    )
    trusted = trusted.selectExpr(
        "bigint(doc_id) AS doc_id", "true AS is_trusted"
    ).distinct()
    flagged = join_by_id(with_stats.drop("text"), trusted, "left")
    return flagged.withColumn("is_example", expr("is_trusted AND has_words")).drop(
        "is_trusted", "has_words"
    )


def _quantiles_by_language(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute the log perplexity quantile per ``language``, rounded up to a bin edge.

    Binning first means a single task only has to process a language's histogram, not all of its rows.
    """
    upper_edge = ceil(col("log_perplexity") * _BINS_PER_DECADE) / _BINS_PER_DECADE
    histogram = (
        scored.where("n_words > 0")
        .groupBy("language", upper_edge.alias("edge"))
        .agg(count("is_yardstick").alias("trusted"), count("*").alias("documents"))
    )
    language_window = Window.partitionBy("language")
    bin_count = when(
        F.sum("trusted").over(language_window) > 0, col("trusted")
    ).otherwise(col("documents"))
    cumulative_share = F.sum("counted").over(language_window.orderBy("edge")) / F.sum(
        "counted"
    ).over(language_window)
    cdf = histogram.withColumn("counted", bin_count).withColumn(
        "share", cumulative_share
    )
    return (
        cdf.where(col("share") >= quantile)
        .groupBy("language")
        .agg(F.min("edge").alias("quantile"))
    )
