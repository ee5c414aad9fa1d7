"""Mixing a corpus to target weights when a document's domain is only a probability, with built-in functions alone."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from postlytics.llm.documents import evaluate_once, select_texts, words
from postlytics.sources.scratch import ScratchSpace

# The classifier's table has at most a row per bucket, which bounds its broadcast.
_WORD_BUCKETS = 1 << 16
_CHECKPOINT_INTERVAL = 10


@dataclass(frozen=True)
class MixTarget:
    """The wanted share of tokens by domain. Domains that are not named are not wanted.

    ``size`` is the mix's tokens as a multiple of the input's. No document is repeated more than ``max_rate`` times
    on average. The fit ends when a step moves the expected totals by less than ``tolerance`` of all tokens.
    """

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4

    def __post_init__(self):
        if (
            min(self.weights.values(), default=-1) < 0
            or min(self.size, self.max_rate, self.tolerance) <= 0
        ):
            raise ValueError(
                "Give at least one weight and no negative one; all other settings must be positive."
            )


def plan_mixture(
    docs: DataFrame, labelled: DataFrame, target: MixTarget, scratch: ScratchSpace
) -> DataFrame:
    """Each ``doc_id`` with ``n_tokens``, ``posteriors`` by domain, its ``rate``, and the ``copies`` drawn from that.

    ``labelled`` has a ``text`` and its ``domain``; rows without a domain or without words teach nothing. The weights
    of domains without examples are shared among the others, and if none is left, all rates are equal. A null or
    empty text has no tokens and gets no copies. For null or repeated ids, other columns and empty tables, see
    :mod:`postlytics.llm.documents`.
    """
    domains = sorted(target.weights)
    with ScratchSpace(docs.sparkSession) as steps:
        classified = steps.keep(
            classify_domains(select_texts(docs), labelled, domains, steps)
        )
        rated = fit_rates(
            classified,
            [*(target.weights[domain] for domain in domains), 0.0],
            target,
            scratch,
        )
    chance = pmod(xxhash64(lit("copies"), "doc_id"), 2**53) / 2**53
    return rated.select(
        "doc_id",
        "n_tokens",
        map_from_arrays(lit(domains), F.slice("posteriors", 1, len(domains))).alias(
            "posteriors"
        ),
        "rate",
        floor(col("rate") + chance).alias("copies"),
    )


def classify_domains(
    docs: DataFrame, labelled: DataFrame, domains: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """The ``n_tokens`` and ``posteriors`` of each document: one per domain, and a last one for all other domains.

    The classifier is naive Bayes on hashed words. Words are not independent, so a document's evidence counts by the
    square root of its length, which leaves short and mixed texts with shares in several domains.
    """
    model, priors = _train_classifier(labelled, domains, scratch)
    columns = model.columns[1:]
    summed = (
        docs.select("doc_id", explode_outer(words("text")).alias("word"))
        .withColumn("bucket", _word_bucket())
        .join(broadcast(model), "bucket", "left")
        .groupBy("doc_id")
        .agg(
            count("word").alias("n_tokens"),
            *[zeroifnull(F.sum(column)).alias(column) for column in columns],
        )
    )
    damping = sqrt(greatest("n_tokens", lit(1)))
    logits = array(
        *[
            col(column) / damping + prior
            for column, prior in zip(columns, priors, strict=True)
        ]
    )
    return summed.select(
        "doc_id", "n_tokens", evaluate_once(logits, _softmax).alias("posteriors")
    )


def _word_bucket() -> Column:
    return pmod(xxhash64("word"), _WORD_BUCKETS).alias("bucket")


def _train_classifier(
    labelled: DataFrame, domains: Sequence[str], scratch: ScratchSpace
) -> tuple[DataFrame, list[float]]:
    """Each ``bucket`` with its log likelihood in every domain, and the domains' log priors."""
    columns = [f"domain_{number}" for number in range(len(domains) + 1)]
    number = pmod(
        array_position(lit(list(domains)), col("domain").cast("string")) - 1,
        len(columns),
    )
    examples = labelled.dropna(subset="domain").select(
        number.alias("number"), explode(words("text")).alias("word")
    )
    uses = [
        count_if(col("number") == number).alias(column)
        for number, column in enumerate(columns)
    ]
    counts = scratch.keep(examples.groupBy(_word_bucket()).agg(*uses))
    *totals, buckets = counts.agg(
        *[zeroifnull(F.sum(column)) for column in columns], count("*")
    ).first()

    # Each domain's counts are smoothed towards those of all, so that rare words do not favour a small domain.
    smoothing = buckets * sum(map(col, columns)) / max(sum(totals), 1)
    likelihoods = {
        name: log((col(name) + smoothing) / (total + buckets))
        for name, total in zip(columns, totals)
    }
    # Without any example, everything belongs to the other domains.
    sizes = totals if any(totals) else [*totals[:-1], 1]
    return counts.withColumns(likelihoods), [
        math.log(size) if size else -math.inf for size in sizes
    ]


def _softmax(logits: Column) -> Column:
    odds = transform(logits, lambda logit: exp(logit - array_max(logits)))
    return aggregate(
        odds,
        lit(0.0),
        lambda a, b: a + b,
        lambda total: transform(odds, lambda one: one / total),
    )


def fit_rates(
    docs: DataFrame, weights: Sequence[float], target: MixTarget, scratch: ScratchSpace
) -> DataFrame:
    """Add the ``rate`` that brings the expected tokens by domain, ``sum(rate * n_tokens * posterior)``, to ``weights``.

    This is least squares by projected gradient descent from equal rates. Every step is one sum over the documents,
    after which each moves its own rate and clips it. A domain's squared error counts relative to its supply of
    tokens, and a rate's change by its document's tokens; on that scale a step of length one never overshoots.
    """
    posteriors = [col("posteriors")[n] for n in range(len(weights))]

    def expected_tokens(rows: DataFrame, rate: Column) -> list[float]:
        return list(
            rows.agg(
                *[
                    zeroifnull(F.sum(rate * col("n_tokens") * share))
                    for share in posteriors
                ]
            ).first()
        )

    supply = expected_tokens(docs, lit(1.0))
    wanted = [
        weight if tokens else 0.0
        for weight, tokens in zip(weights, supply, strict=True)
    ]
    wanted = wanted if any(wanted) else supply
    goals = [
        target.size * sum(supply) * weight / (sum(wanted) or 1) for weight in wanted
    ]

    ceiling = when(col("n_tokens") > 0, float(target.max_rate)).otherwise(0.0)
    rated = docs.withColumn("rate", least(lit(float(target.size)), ceiling))
    with ScratchSpace(docs.sparkSession) as steps:
        before, totals, step = None, expected_tokens(rated, col("rate")), 0
        while before is None or math.dist(before, totals) > target.tolerance * sum(
            goals
        ):
            errors = [
                (total - goal) / (tokens or 1)
                for total, goal, tokens in zip(totals, goals, supply, strict=True)
            ]
            gradient = sum(
                share * error for share, error in zip(posteriors, errors, strict=True)
            )
            rated = rated.withColumn(
                "rate", least(greatest(col("rate") - gradient, lit(0.0)), ceiling)
            )
            step += 1
            if step % _CHECKPOINT_INTERVAL == 0:
                rated = steps.keep(rated)
            before, totals = totals, expected_tokens(rated, col("rate"))
        return scratch.keep(rated)
