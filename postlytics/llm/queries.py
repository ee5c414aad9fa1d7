"""Predefined corpus queries over a data directory containing ``documents``, ``labels`` and ``benchmark``.

Queries for operators that rewrite text return a digest of the result. A word is a run of characters other than spaces,
tabs, and line or page breaks. The DuckDB statements are brute-force reference implementations of the adjacent queries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from postlytics.llm.bounded import sample_ids
from postlytics.llm.decontamination import flag_contaminated
from postlytics.llm.jaccard_join import near_duplicate_groups
from postlytics.llm.language_model import train_language_model
from postlytics.llm.line_dedup import remove_common_lines
from postlytics.llm.mixing import MixTarget, plan_mixture
from postlytics.llm.quality import evaluate_quality
from postlytics.llm.suffix_dedup import remove_repeated_spans
from postlytics.llm.toxicity import train_toxicity
from postlytics.llm.window_dedup import remove_repeated_windows
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.stored import table_path

LANGUAGE_MIX = MixTarget({"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2})
MAX_DOMAIN_EXAMPLES = 10_000
TOXIC_FROM = 0.3

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as good quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .where("quality = 1")
        .select("doc_id")
    )


def domain_examples(
    spark: SparkSession, data_dir: str, limit: int = MAX_DOMAIN_EXAMPLES
) -> DataFrame:
    """Return the ``text`` of up to ``limit`` trusted documents, with their language as the ``domain``."""
    sampled_ids = sample_ids(trusted_ids(spark, data_dir), limit)
    return (
        read_corpus_table(spark, data_dir)
        .join(sampled_ids, "doc_id")
        .selectExpr("text", "lang AS domain")
    )


def _is_held_out(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under maximum-entropy and unigram models trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir)
    scratch = ScratchSpace(spark)
    model = train_language_model(docs.where(~_is_held_out(7)), scratch)
    return model.score(docs, scratch).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_spans_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 400-byte substrings that occur more than once in the corpus."""
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir), ScratchSpace(spark), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


COMMON_LINES_REMOVED_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no,
        regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts, string_split({_LOWERED}, chr(10)) AS lowered
        FROM documents
    )
),
common AS (SELECT key, true AS is_common FROM lines WHERE key != '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(is_common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_common IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (key)
GROUP BY doc_id
"""


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all lines that occur in ten or more documents."""
    cleaned = remove_common_lines(
        read_corpus_table(spark, data_dir), ScratchSpace(spark), min_documents=10
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, len(words) + 1)
        IF n = 1 OR n + 2 <= len(words)]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERED}, {_WORD}) AS words FROM documents)
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(one) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 90% on 3-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir),
        ScratchSpace(spark),
        shingle_words=3,
        min_percent=90,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label from a model trained on three of four folds."""
    docs = read_corpus_table(spark, data_dir)
    model = train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~_is_held_out(4))
    )
    prediction = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", _is_held_out(4).alias("held_out"), "score", prediction
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text and whether it meets its language's threshold."""
    return evaluate_quality(
        read_corpus_table(spark, data_dir),
        trusted_ids(spark, data_dir),
        ScratchSpace(spark),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that match each document on 13 of 16 consecutive words."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(
        read_corpus_table(spark, data_dir), benchmark, ScratchSpace(spark)
    )


REPEATED_WINDOWS_REMOVED_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS ahead
    FROM placed
),
judged AS (
    SELECT *, len(ahead) = 20 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def repeated_windows_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 20-word windows that also occur earlier in the corpus."""
    cleaned = remove_repeated_windows(
        read_corpus_table(spark, data_dir), ScratchSpace(spark), window_words=20
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates that bring the predicted languages to their target shares."""
    docs = read_corpus_table(spark, data_dir)
    return plan_mixture(
        docs, domain_examples(spark, data_dir), LANGUAGE_MIX, ScratchSpace(spark)
    )
