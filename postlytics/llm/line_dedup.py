"""Boilerplate removal: drop lines that occur in many documents, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from postlytics.llm.documents import (
    WHITE_SPACE,
    join_by_id,
    lower_ascii,
    evaluate_once,
    select_texts,
)
from postlytics.llm.line_index import LINE_KEY, LineIndex
from postlytics.operators.skew import salted_join
from postlytics.sources.scratch import ScratchSpace


def remove_common_lines(
    docs: DataFrame, scratch: ScratchSpace, min_documents: int = 10, batches: int = 3
) -> DataFrame:
    """Remove all occurrences of lines whose normalized form appears in at least ``min_documents`` documents.

    Documents are added to a new :class:`LineIndex` in ``batches``; the batch count does not affect the result. To
    reuse an index across incremental loads, call :func:`hash_lines`, :meth:`LineIndex.add` and :func:`drop_lines`.

    Returns ``doc_id``, ``n_lines``, ``n_dropped`` and the remaining ``text``. Null or empty text counts as one empty
    line. Blank lines are always kept, and a line is counted once per document. For null or duplicate ids, extra
    columns and empty tables, see :mod:`postlytics.llm.documents`.
    """
    if batches < 1:
        raise ValueError("There must be at least one batch.")
    spark = docs.sparkSession
    docs = select_texts(docs)
    with ScratchSpace(spark) as temp_scratch, LineIndex(
        spark, temp_scratch.path("index"), min_documents
    ) as index:
        line_hashes = temp_scratch.keep(hash_lines(docs))
        for batch_id in range(batches):
            index.add(
                line_hashes.where(pmod(xxhash64("doc_id"), batches) == batch_id),
                batch_id,
            )
        return drop_lines(
            docs, line_hashes, temp_scratch.keep(index.common_lines()), scratch
        )


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id``, ``line_no`` and 128-bit hash of each non-blank line.

    Lines are normalized before hashing by trimming whitespace and lowercasing ASCII letters.
    """
    normalized_line = lower_ascii(btrim("line", lit(WHITE_SPACE)))
    return (
        docs.select("doc_id", posexplode(split("text", "\n")).alias("line_no", "line"))
        .where(col("line").rlike(r"\S"))
        .select("doc_id", "line_no", normalized_line.alias("key"))
        .selectExpr(
            "doc_id", "line_no", "xxhash64(1, key) AS high", "xxhash64(2, key) AS low"
        )
    )


def drop_lines(
    docs: DataFrame,
    line_hashes: DataFrame,
    hashes_to_drop: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Remove the lines matching ``hashes_to_drop`` from ``docs``.

    ``line_hashes`` is the materialized output of :func:`hash_lines` for ``docs``.
    """
    dropped = salted_join(
        line_hashes, hashes_to_drop.hint("merge"), LINE_KEY, "left_semi"
    )
    dropped = scratch.keep(
        dropped.groupBy("doc_id").agg(collect_list("line_no").alias("dropped"))
    )
    split_docs = join_by_id(docs, dropped, "left").select(
        "doc_id",
        split("text", "\n").alias("lines"),
        coalesce("dropped", array()).alias("dropped"),
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return split_docs.select(
        "doc_id",
        size("lines").cast("bigint").alias("n_lines"),
        size("dropped").cast("bigint").alias("n_dropped"),
        evaluate_once(
            col("lines"),
            lambda lines: array_join(transform(kept_indices, lambda i: lines[i]), "\n"),
        ).alias("text"),
    )
