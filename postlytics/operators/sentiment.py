"""Lexicon-based sentiment labelling, and its sensitivity to the lexicon and tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode_outer,
    lit,
    signum,
    when,
    zeroifnull,
)

from postlytics.functions.sentiment import (
    DEFAULT_LEXICON,
    RULE_CONFIDENCE,
    Lexicon,
    lexicon_matches,
    sentiment_label,
    sentiment_score,
    net_polarity,
)
from postlytics.functions.text import alphanumeric_words, tokens


def label_posts(posts: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON) -> DataFrame:
    """Add ``score``, ``confidence`` and ``sentiment`` to batch or streaming posts, dropping those with null text."""
    scored = posts.where("text IS NOT NULL").withColumns(
        {"score": sentiment_score("text", lexicon), "confidence": lit(RULE_CONFIDENCE)}
    )
    return scored.withColumn("sentiment", sentiment_label("score"))


def find_relabelled_rows(
    labelled_posts: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Return stored rows whose label changes under ``lexicon``, with the new label and ``previous_sentiment``."""
    relabelled = label_posts(
        labelled_posts.withColumn("previous_sentiment", col("sentiment")), lexicon
    )
    return relabelled.where("sentiment IS DISTINCT FROM previous_sentiment").drop(
        "score"
    )


def find_punctuation_label_changes(
    archive: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """Return posts whose label changes when punctuation is excluded from tokens before lexicon matching."""
    return archive.select(
        "post_id",
        sentiment_label(net_polarity(tokens("text"), lexicon)).alias("plain_sentiment"),
        sentiment_label(net_polarity(alphanumeric_words("text"), lexicon)).alias(
            "word_sentiment"
        ),
    ).where("plain_sentiment IS DISTINCT FROM word_sentiment")


def compute_word_impact(
    archive: DataFrame, lexicon: Lexicon = DEFAULT_LEXICON
) -> DataFrame:
    """For each lexicon word, count the posts that contain it and those whose label would change without it."""
    word_counts = (
        archive.select(lexicon_matches(tokens("text"), lexicon).alias("words"))
        .withColumn("balance", net_polarity(col("words"), lexicon))
        .select("balance", explode_outer("words").alias("word"))
        .groupBy("word", "balance")
        .count()
    )
    words_by_weight = create_map(
        lit(1), lit(list(lexicon.positive)), lit(-1), lit(list(lexicon.negative))
    )
    lexicon_words = archive.sparkSession.tvf.explode(words_by_weight).selectExpr(
        "key AS weight", "explode(value) AS word"
    )
    changes_label = signum("balance") != signum(col("balance") - col("weight"))
    return (
        lexicon_words.join(word_counts, "word", "left")
        .groupBy(
            "word",
            when(col("weight") > 0, "positive").otherwise("negative").alias("polarity"),
        )
        .agg(
            F.sum(zeroifnull("count")).alias("post_count"),
            F.sum(when(changes_label, col("count")).otherwise(0)).alias(
                "decisive_count"
            ),
        )
    )
