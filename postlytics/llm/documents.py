"""Document and tokenization helpers shared by all corpus operators, which handle edge cases as follows.

- Rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``, keeping the one whose text sorts last.
- Null text is treated as empty. Text is never truncated.
- Operators read only the columns they specify, so extra columns may have any name.
- An empty input produces an empty result with the usual schema.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    lit,
    regexp_extract_all,
    row_number,
    struct,
    to_json,
    transform,
    translate,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"

_BYTES_PER_WORD = 6


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often nested lambdas reference it."""
    return transform(array(value), lambda x: func(x))[0]


def lower_ascii(text: Column | str) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split ``text`` into words on :data:`WHITE_SPACE`."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping all columns.

    The ids are checked for duplicates first, so most inputs avoid shuffling their text.
    """
    docs = docs.where(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    window = Window.partitionBy("row.doc_id").orderBy(
        desc_nulls_last("row.text"), to_json("row")
    )
    ranked = docs.select(struct("*").alias("row")).withColumn(
        "place", row_number().over(window)
    )
    return ranked.where("place = 1").select("row.*")


def select_texts(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and the given ``columns``, deduplicated by ``doc_id``."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), text, *columns))


def join_by_id(docs: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join ``docs`` with ``results`` on ``doc_id``.

    Results are never broadcast: they grow with the corpus and compress so well that file size underestimates them.
    """
    return docs.join(results.hint("merge"), "doc_id", how)


def estimate_word_count(docs: DataFrame, size_expr: str = "octet_length(text)") -> int:
    """Estimate the total word count from each text's size in bytes, given by ``size_expr``."""
    return (docs.agg(F.sum(expr(size_expr))).first()[0] or 0) // _BYTES_PER_WORD
