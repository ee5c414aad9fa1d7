"""Document toxicity scoring with a string-kernel SVM trained on document-level labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from postlytics.llm.bounded import sample_ids
from postlytics.llm.chunks import Chunk, to_list_array, flatten, map_chunks
from postlytics.llm.documents import select_texts
from postlytics.llm.string_kernel import SubsequenceKernel
from postlytics.llm.toxicity_svm import ToxicWordSvm, fit_svm, normalize_words
from postlytics.sources.scratch import ScratchSpace

_TOP_K_WORDS = 3
_NON_TOXIC_MARGIN = -1.0
_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_STEMS = 100_000
_SENTENCES_PER_TOXIC_DOCUMENT = 2
# A sentence ends at a line break or after a word with terminal punctuation. Sentences over 50 words are split.
_SENTENCE_PATTERN = r"(?:\S{1,100}+(?<![.!?])[ \t]++){0,49}\S{1,100}"


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. The SVM is fitted on up to ``max_sentences`` sentences from ``max_documents`` documents.

    Each limit is split evenly between the two labels so that the rare toxic class is not underrepresented.
    """

    max_documents: int = 4000
    max_sentences: int = 200_000
    landmarks: int = 512
    cost: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """Calibrated SVM. ``calibration`` holds the slopes and intercept that map top-k word margins to log odds."""

    svm: ToxicWordSvm
    calibration: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return a toxicity ``score`` from 0 to 1 for each ``doc_id``, based only on that document's full text.

        Null or empty texts score as non-toxic. For null or duplicate ids, extra columns and empty tables,
        see :mod:`postlytics.llm.documents`.
        """
        *slopes, intercept = map(float, self.calibration)
        log_odds = (
            sum(col("worst")[rank] * slope for rank, slope in enumerate(slopes))
            + intercept
        )
        return _top_word_margins(select_texts(docs), self.svm).select(
            "doc_id", (1 / (1 + exp(-log_odds))).alias("score")
        )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    Null labels are ignored and conflicting labels resolve to 1. Unless both classes are present, all texts get about
    the same score: the fraction of toxic labels, or 0.1 if there are no labels at all.
    """
    docs = select_texts(docs)
    with ScratchSpace(docs.sparkSession) as local_scratch:
        doc_labels = (
            labels.groupBy("doc_id").agg(expr("max(boolean(toxic)) AS toxic")).dropna()
        )
        doc_labels = local_scratch.keep(
            doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sample = local_scratch.keep(
            _balanced_sample(docs, doc_labels, settings.max_documents)
        )
        svm = train_on_sentences(label_sentences(sample, local_scratch), settings)
        scored = (
            _top_word_margins(sample, svm)
            .join(sample.drop("text"), "doc_id")
            .toArrow()
            .sort_by("doc_id")
        )
        toxic_count, total_count = doc_labels.agg(count_if("toxic"), count("*")).first()
    margins = flatten(scored["worst"].combine_chunks())[0].reshape(-1, _TOP_K_WORDS)
    return ToxicityModel(
        svm,
        _calibrate(
            margins, scored["toxic"].to_numpy(), (toxic_count + 0.1) / (total_count + 1)
        ),
    )


def _balanced_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    clean_ids, toxic_ids = (
        sample_ids(labels.where(col("toxic") == label), limit // 2).withColumn(
            "toxic", lit(label)
        )
        for label in (False, True)
    )
    sample = docs.join(broadcast(clean_ids.union(toxic_ids)), "doc_id")
    # Deduplicate by text; otherwise every word in a duplicated text would look predictive of its label.
    return sample.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )


def label_sentences(sample: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Split labelled documents into labelled sentences. Input and output have ``doc_id``, ``text`` and ``toxic``.

    Every sentence of a clean document is labelled clean. For toxic documents, only the sentences with the most
    discriminative stems (word prefixes) are kept, since the rest could belong to either class.
    """
    exploded = sample.select(
        "doc_id",
        explode(regexp_extract_all("text", lit(_SENTENCE_PATTERN), 0)).alias("text"),
        "toxic",
    )
    sentences = scratch.keep(exploded)
    stem_matches = (
        sentences.where("toxic")
        .select("*", _explode_stems())
        .join(broadcast(_select_discriminative_stems(sample)), "stem")
    )
    candidates = stem_matches.groupBy(sentences.columns).agg(
        F.max("evidence").alias("evidence")
    )
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("evidence"), "text")
    )
    toxic_sentences = candidates.withColumn("rank", rank).where(
        col("rank") <= _SENTENCES_PER_TOXIC_DOCUMENT
    )
    return scratch.keep(toxic_sentences.select(sentences.columns)).union(
        sentences.where("NOT toxic")
    )


def _explode_stems() -> Column:
    stems = [
        regexp_extract_all(lower("text"), lit(rf"(?<!\S)\p{{L}}{{{n}}}"), 0)
        for n in _STEM_LENGTHS
    ]
    return explode(array_distinct(concat(*stems))).alias("stem")


def _select_discriminative_stems(sample: DataFrame) -> DataFrame:
    """Return the top stems by ``evidence``, the smoothed ratio of observed to expected toxic document frequency."""
    toxic_count, total_count = sample.agg(count_if("toxic"), count("*")).first()
    count_exprs = expr("count_if(toxic) AS hits"), expr("count_if(NOT toxic) AS misses")
    stem_counts = (
        sample.select("toxic", _explode_stems())
        .groupBy("stem")
        .agg(*count_exprs)
        .where("hits > 1")
    )
    expected = (col("misses") + 1) * (toxic_count / max(total_count - toxic_count, 1))
    scored = stem_counts.select(
        "stem", ((col("hits") - 1) / (expected + 1)).alias("evidence")
    )
    return scored.orderBy(desc("evidence"), "stem").limit(_MAX_STEMS)


def train_on_sentences(
    sentences: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicWordSvm:
    """Fit the SVM on at most ``max_sentences`` rows with a ``text`` column and a boolean ``toxic`` label."""
    hashed = (
        sentences.select(xxhash64("text").alias("doc_id"), "text", "toxic")
        .dropna()
        .distinct()
    )
    class_dfs = (
        hashed.where(col("toxic") == label).orderBy("doc_id") for label in (False, True)
    )
    rows = pa.concat_tables(
        df.limit(settings.max_sentences // 2).toArrow() for df in class_dfs
    )
    rows = pa.record_batch(
        [column.combine_chunks() for column in rows.columns], rows.column_names
    )
    is_toxic = rows["toxic"].to_numpy(zero_copy_only=False)
    return fit_svm(
        normalize_words(Chunk(rows)),
        is_toxic,
        settings.kernel,
        settings.landmarks,
        settings.cost,
    )


def _top_word_margins(docs: DataFrame, svm: ToxicWordSvm) -> DataFrame:
    """Return each document's top-k word margins relative to the non-toxic margin. Words are scored once per chunk."""
    broadcast_svm = docs.sparkSession.sparkContext.broadcast(svm)

    def score_chunk(chunk: Chunk) -> dict:
        normalized = normalize_words(chunk)
        margins = broadcast_svm.value.margins(normalized.words)
        doc_idx, ranks, word_ids = normalized.worst(
            margins, _TOP_K_WORDS, _NON_TOXIC_MARGIN
        )
        top_margins = np.zeros((len(chunk.doc_ids), _TOP_K_WORDS))
        top_margins[doc_idx, ranks] = margins[word_ids] - _NON_TOXIC_MARGIN
        return {
            "doc_id": chunk.doc_ids,
            "worst": to_list_array(
                top_margins.ravel(), _TOP_K_WORDS * np.arange(len(top_margins) + 1)
            ),
        }

    return map_chunks(
        docs.select("doc_id", "text"), score_chunk, "doc_id bigint, worst array<double>"
    )


def _calibrate(
    margins: np.ndarray, is_toxic: np.ndarray, base_rate: float
) -> np.ndarray:
    """Fit Platt scaling with Newton's method, reweighting the classes to their proportions before sampling."""
    features = np.column_stack([margins, np.ones(len(margins))])
    sample_toxic_rate = (is_toxic.sum() + 0.1) / (len(features) + 1)
    weights = np.where(
        is_toxic,
        base_rate / sample_toxic_rate,
        (1 - base_rate) / (1 - sample_toxic_rate),
    )
    prior = np.append(np.zeros(_TOP_K_WORDS), np.log(base_rate / (1 - base_rate)))
    l2_penalty = np.append(np.full(_TOP_K_WORDS, 0.3), 0.01)
    coefficients = prior
    for _ in range(50):
        probabilities = 1 / (1 + np.exp(-np.clip(features @ coefficients, -30, 30)))
        gradient = features.T @ (weights * (probabilities - is_toxic)) + l2_penalty * (
            coefficients - prior
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities))
        ) @ features + np.diag(l2_penalty)
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1, np.linalg.norm(step) / 2)
    return coefficients
