"""A baseline engagement model that predicts a post's likes from its author, hashtag and text.

The model is additive on the log scale. Its effects are means, shrunk towards zero for small samples. They are
stored as tables and applied by joins, so author and hashtag cardinality is not limited by one machine's memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    log1p,
    lower,
    zeroifnull,
)

from postlytics.functions.alerts import contains_phrase
from postlytics.functions.sentiment import sentiment_label, sentiment_score
from postlytics.operators.skew import HotKeys, salted_join
from postlytics.sources.scratch import ScratchSpace

# Shrinkage pseudo-counts, in average posts. Authors vary far more than traits, so they get a weaker prior.
_AUTHOR_PRIOR_POSTS = 1
_TRAIT_PRIOR_POSTS = 200


@dataclass(frozen=True)
class LikesModel:
    """The global mean and materialized tables of additive effects per ``username`` and per ``trait``."""

    mean: float
    author_effects: DataFrame
    trait_effects: DataFrame


def build_likes_features(posts: DataFrame) -> DataFrame:
    """Build ``traits`` and the target ``log_likes``, log(1 + likes), for decoded posts with text and valid likes.

    Text is represented by its sentiment and sensitivity, which is far cheaper than fitting an effect per word.
    """
    traits = {
        "hashtag": lower("hashtag"),
        "mood": sentiment_label(sentiment_score()),
        "sensitive": contains_phrase(),
    }
    return posts.where("text IS NOT NULL AND likes >= 0").select(
        "message_id",
        "arrived_at",
        "username",
        array(
            *[concat_ws(":", lit(name), value) for name, value in traits.items()]
        ).alias("traits"),
        log1p("likes").alias("log_likes"),
    )


def train_likes_model(posts: DataFrame, scratch: ScratchSpace) -> LikesModel:
    """Fit author effects to materialized :func:`build_likes_features` output, then trait effects to the residuals."""

    def shrunk_mean(residual: Column, pseudo_count: int) -> Column:
        return F.sum(residual) / (count("*") + pseudo_count)

    global_mean = posts.agg(avg("log_likes")).first()[0] or 0.0
    centred = col("log_likes") - global_mean
    author_effects = scratch.keep(
        posts.groupBy("username").agg(
            shrunk_mean(centred, _AUTHOR_PRIOR_POSTS).alias("author_effect"),
            count("*").alias("posts"),
        )
    )
    trait_effects = (
        HotKeys(author_effects, ["username"], F.sum("posts"))
        .join(posts, author_effects, "left")
        .select(
            (centred - zeroifnull("author_effect")).alias("residual"),
            explode("traits").alias("trait"),
        )
        .groupBy("trait")
        .agg(shrunk_mean(col("residual"), _TRAIT_PRIOR_POSTS).alias("trait_effect"))
    )
    return LikesModel(
        global_mean, author_effects.drop("posts"), scratch.keep(trait_effects)
    )


def predict_likes(posts: DataFrame, model: LikesModel) -> DataFrame:
    """Predict log likes from materialized :func:`build_likes_features` output. Unseen authors and traits add zero."""
    traits = posts.select("message_id", explode("traits").alias("trait"))
    trait_terms = salted_join(traits, model.trait_effects, ["trait"]).selectExpr(
        "message_id", "trait_effect AS effect"
    )
    author_terms = salted_join(
        posts.drop("traits"), model.author_effects, ["username"], "left"
    ).select(
        "message_id",
        "log_likes",
        (zeroifnull("author_effect") + model.mean).alias("effect"),
    )
    prediction = greatest(F.sum("effect"), lit(0.0))
    return (
        author_terms.unionByName(trait_terms, allowMissingColumns=True)
        .groupBy("message_id")
        .agg(
            F.max("log_likes").alias("log_likes"),
            prediction.alias("predicted_log_likes"),
        )
    )
