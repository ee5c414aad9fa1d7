"""Queries for sentiment history maintenance and lexicon analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.jobs import maintenance
from postlytics.operators import reviews, sentiment
from postlytics.operators.linking import link_posts
from postlytics.operators.watchlists import label_with_lists
from postlytics.plans.inputs import read_archived_posts
from postlytics.plans.shared_sql import (
    ARCHIVE,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    REVIEWED_POSTS,
    SCORE,
    SENTIMENT_ROWS,
    TOKENS,
    net_sentiment_sql,
    sentiment_label_sql,
)
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.stored import read_table


def _read_reviewed_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return reviews.label_posts_by_review_vote(
        read_archived_posts(spark, sf_dir), read_table(spark, sf_dir, "post_reviews")
    )


def sentiment_rescore_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a copy of the sentiment table rescored with the current lexicon."""
    table = maintenance.relabelling_table(spark, ScratchSpace(spark).path("sentiment"))
    maintenance.import_sentiment_rows(
        read_table(spark, sf_dir, "sentiment_analysis"), table
    )
    maintenance.rescore_sentiment(table)
    return table.read().select(
        "analysis_id", "previous_sentiment", "sentiment", "confidence", "changed"
    )


SENTIMENT_RESCORE_MERGE_SQL = f"""
SELECT analysis_id, stored AS previous_sentiment, if(changed, fresh, stored) AS sentiment,
       if(changed, 0.8, confidence) AS confidence, changed
FROM (SELECT analysis_id, confidence, sentiment AS stored, {sentiment_label_sql(SCORE)} AS fresh,
             text IS NOT NULL AND fresh IS DISTINCT FROM stored AS changed
      FROM sentiment_analysis)
"""


def sentiment_link_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link each sentiment row to its archived post, matching on text and time when ``post_id`` is null."""
    sentiment_df = read_table(spark, sf_dir, "sentiment_analysis")
    return link_posts(
        sentiment_df, read_archived_posts(spark, sf_dir), ScratchSpace(spark)
    )


SENTIMENT_LINK_POSTS_SQL = f"""
SELECT analysis_id, coalesce(scored.post_id, post.post_id) AS post_id,
       CASE WHEN scored.post_id IS NOT NULL THEN 'kept' WHEN post.post_id IS NOT NULL THEN 'matched'
            ELSE 'unmatched' END AS link
FROM {SENTIMENT_ROWS} AS scored LEFT JOIN {ARCHIVE} AS post
    ON post.text = scored.text AND posted_at BETWEEN scored_at - INTERVAL 60 SECOND AND scored_at
QUALIFY row_number() OVER (PARTITION BY analysis_id ORDER BY posted_at DESC, post.post_id) = 1
"""


def sentiment_custom_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label every archived post with each user-defined lexicon."""
    return label_with_lists(
        read_archived_posts(spark, sf_dir), read_table(spark, sf_dir, "word_lists")
    )


SENTIMENT_CUSTOM_LISTS_SQL = f"""
WITH lists AS (
    SELECT list_name, list(if(kind = 'positive', trim(lower(term), ' '), '')) AS positive,
           list(if(kind = 'negative', trim(lower(term), ' '), '')) AS negative
    FROM word_lists WHERE kind IN ('positive', 'negative') AND trim(term, ' ') <> '' GROUP BY list_name)
SELECT post_id, list_name, len([token FOR token IN tokens IF list_contains(positive, token)])::INTEGER AS positive_hits,
       len([token FOR token IN tokens IF list_contains(negative, token)])::INTEGER AS negative_hits,
       {sentiment_label_sql("positive_hits - negative_hits")} AS sentiment
FROM (SELECT post_id, {TOKENS} AS tokens FROM raw_posts WHERE text IS NOT NULL), lists
"""


def sentiment_punctuation_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find archived posts whose label changes when tokenization also splits on punctuation."""
    return sentiment.find_punctuation_label_changes(read_archived_posts(spark, sf_dir))


_BARE_WORDS = r"regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')"
SENTIMENT_PUNCTUATION_CHANGES_SQL = f"""
SELECT post_id, {sentiment_label_sql(SCORE)} AS plain_sentiment, {sentiment_label_sql(net_sentiment_sql(_BARE_WORDS))} AS word_sentiment
FROM raw_posts WHERE plain_sentiment <> word_sentiment
"""


def sentiment_word_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each lexicon word, count the archived posts containing it and the labels that would change without it."""
    return sentiment.compute_word_impact(read_archived_posts(spark, sf_dir))


SENTIMENT_WORD_IMPACT_SQL = f"""
SELECT word, polarity, count(tokens) AS post_count,
       count(*) FILTER (sign({net_sentiment_sql("tokens")}) <> sign({net_sentiment_sql("[t FOR t IN tokens IF t <> word]")}))
           AS decisive_count
FROM (SELECT unnest({POSITIVE_WORDS}) AS word, 'positive' AS polarity
      UNION ALL SELECT unnest({NEGATIVE_WORDS}), 'negative')
LEFT JOIN (SELECT {TOKENS} AS tokens FROM raw_posts) ON list_contains(tokens, word)
GROUP BY word, polarity
"""


def sentiment_rule_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision and recall of the lexicon-based rule against human reviews."""
    return reviews.evaluate_sentiment_rule(_read_reviewed_posts(spark, sf_dir))


SENTIMENT_RULE_ACCURACY_SQL = f"""
SELECT sentiment, count(*) FILTER (reviewed = sentiment) AS reviewed_posts,
       count(*) FILTER (by_rule = sentiment) AS rule_posts,
       count(*) FILTER (reviewed = sentiment AND by_rule = sentiment) AS agreed_posts,
       agreed_posts / nullif(rule_posts, 0) AS rule_precision, agreed_posts / nullif(reviewed_posts, 0) AS rule_recall
FROM (VALUES ('positivo'), ('negativo'), ('neutro')) AS labels(sentiment)
LEFT JOIN (SELECT reviewed, {sentiment_label_sql(SCORE)} AS by_rule FROM {REVIEWED_POSTS}) ON true
GROUP BY sentiment
"""


def sentiment_word_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top words to add to the lexicon for each polarity, based on human reviews."""
    return reviews.find_lexicon_candidates(
        _read_reviewed_posts(spark, sf_dir), ScratchSpace(spark)
    )


SENTIMENT_WORD_CANDIDATES_SQL = f"""
WITH posts AS (SELECT reviewed = 'positivo' AS good, reviewed = 'negativo' AS bad, text FROM {REVIEWED_POSTS}),
     words AS (
         SELECT word, count(*) FILTER (good) AS positive_posts, count(*) FILTER (bad) AS negative_posts,
                ((positive_posts + 1) * (SELECT count(*) FILTER (bad) + 2 FROM posts))
                    / ((negative_posts + 1) * (SELECT count(*) FILTER (good) + 2 FROM posts)) AS ratio
         FROM (SELECT good, bad, unnest({TOKENS}) AS word FROM posts)
         WHERE NOT list_contains({POSITIVE_WORDS} || {NEGATIVE_WORDS}, word) GROUP BY word)
SELECT if(ratio > 1, 'positive', 'negative') AS polarity,
       (row_number() OVER (PARTITION BY ratio > 1 ORDER BY if(ratio > 1, -ratio, ratio), word))::INTEGER AS place,
       word, positive_posts, negative_posts, ln(ratio) AS log_ratio
FROM words WHERE positive_posts + negative_posts >= 5 AND ratio <> 1 QUALIFY place <= 25
"""
