"""Match posts against user-defined word lists, given as a table of ``list_name``, ``kind`` and ``term``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    contains,
    count,
    count_if,
    explode,
    lit,
    lower,
    min_by,
    octet_length,
    position,
    struct,
    trim,
    when,
)

from postlytics.functions.sentiment import sentiment_label
from postlytics.functions.text import distinct_tokens
from postlytics.operators.skew import salted_join

# Broadcast threshold for the terms table, in total characters.
MAX_BROADCAST_CHARACTERS = 4_000_000

_ANCHOR_BYTES = (8, 4, 2, 1)


def _clean_terms(word_lists: DataFrame, *kinds: str) -> DataFrame:
    terms = word_lists.where(col("kind").isin(*kinds)).withColumn(
        "term", trim(lower("term"))
    )
    return terms.where(col("term") != "").select("list_name", "kind", "term").distinct()


def _join_terms(
    df: DataFrame, terms: DataFrame, join_key: str, max_broadcast_characters: int
) -> DataFrame:
    """Join ``df`` to ``terms``, using a broadcast join if ``terms`` is small enough and a salted join otherwise."""
    total_characters = (
        terms.agg(F.sum(F.length("term") + F.length("list_name"))).first()[0] or 0
    )
    if total_characters <= max_broadcast_characters:
        return df.join(broadcast(terms), join_key)
    return salted_join(df, terms, [join_key])


def label_with_lists(
    archive: DataFrame,
    word_lists: DataFrame,
    max_broadcast_characters: int = MAX_BROADCAST_CHARACTERS,
) -> DataFrame:
    """Compute each post's match counts and sentiment label for every list with positive or negative terms.

    An empty sentinel token, which never occurs in text, is added to each post and list to retain unmatched posts.
    """
    terms = _clean_terms(word_lists, "positive", "negative")
    sentinels = terms.select("list_name", lit("").alias("term")).distinct()
    lookup = terms.unionByName(sentinels, allowMissingColumns=True)
    post_tokens = archive.select(
        "post_id", explode(array_append(distinct_tokens("text"), "")).alias("term")
    )
    matches = _join_terms(post_tokens, lookup, "term", max_broadcast_characters)
    match_counts = matches.groupBy("post_id", "list_name").agg(
        count_if(col("kind") == "positive").cast("int").alias("positive_hits"),
        count_if(col("kind") == "negative").cast("int").alias("negative_hits"),
    )
    return match_counts.withColumn(
        "sentiment", sentiment_label(col("positive_hits") - col("negative_hits"))
    )


def screen_posts(
    archive: DataFrame,
    word_lists: DataFrame,
    max_broadcast_characters: int = MAX_BROADCAST_CHARACTERS,
) -> DataFrame:
    """Return the number of matched terms and the earliest match for each post and matching sensitive list.

    Terms match as literal substrings of the lowercased text. Candidates are found by joining each term's byte prefix
    (its anchor) to the text's byte n-grams of the same length. Only those candidates are checked for a full match.
    """
    prefix_length = coalesce(
        *[when(octet_length("term") >= length, length) for length in _ANCHOR_BYTES]
    )
    terms = _clean_terms(word_lists, "sensitive").select(
        "list_name", "term", prefix_length.alias("length")
    )
    lengths = [length for (length,) in terms.select("length").distinct().collect()] or [
        1
    ]
    term_prefixes = terms.selectExpr(
        "list_name", "term", "xxhash64(substring(binary(term), 1, length)) AS piece"
    )

    texts = archive.where("text IS NOT NULL").select(
        "post_id", lower("text").alias("text")
    )
    ngram_exprs = ", ".join(
        f"xxhash64(substring(bytes, start, {length}))" for length in lengths
    )
    text_ngrams = (
        texts.selectExpr("post_id", "binary(text) AS bytes")
        .selectExpr("*", "explode(sequence(1, length(bytes) + 1)) AS start")
        .selectExpr("post_id", f"stack({len(lengths)}, {ngram_exprs}) AS piece")
    )
    leftmost_longest = struct(position("term", "text"), -F.length("term"))
    return (
        _join_terms(text_ngrams, term_prefixes, "piece", max_broadcast_characters)
        .select("post_id", "list_name", "term")
        .distinct()
        .join(texts, "post_id")
        .where(contains("text", "term"))
        .groupBy("post_id", "list_name")
        .agg(
            count("*").cast("int").alias("matched_terms"),
            min_by("term", leftmost_longest).alias("first_term"),
        )
    )
