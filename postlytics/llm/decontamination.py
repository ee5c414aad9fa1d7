"""Detect benchmark contamination in training documents, tolerating word substitutions. Uses only built-in functions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. A seed shared by a document
and a benchmark item only gives a candidate alignment, which is then verified word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    collect_set,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from postlytics.llm.documents import join_by_id, evaluate_once, select_texts
from postlytics.operators.skew import salted_join
from postlytics.sources.scratch import ScratchSpace

# Each seed is a single bigint, so this limits the broadcast to tens of megabytes.
MAX_BROADCAST_SEEDS = 2_000_000


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as at least ``min_matches`` matching words within ``window`` consecutive aligned words.

    For any three mismatches in 16 words, one of the default masks avoids them all, so no such overlap is missed.
    """

    window: int = 16
    min_matches: int = 13
    masks: tuple[str, ...] = ("1110111", "110100000111")

    def __post_init__(self):
        if not 0 < self.min_matches <= self.window:
            raise ValueError("min_matches must lie between 1 and the window.")
        if not self.masks or any(
            mask.strip("01") or mask[:1] + mask[-1:] != "11" for mask in self.masks
        ):
            raise ValueError(
                "A mask consists of ones and zeros, and starts and ends with a one."
            )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: ScratchSpace,
    rule: OverlapRule = OverlapRule(),
) -> DataFrame:
    """Return one row per overlap, keyed by ``doc_id``, ``item_id`` and the item's word ``offset`` in the document.

    ``matched_words`` of the item's ``item_words`` match at that offset. Words are case-insensitive runs of letters
    and digits. An item shorter than ``min_matches`` must match in full; one shorter than every mask (including a null
    or empty item) never matches. Items with a null id are ignored, and duplicate rows count once.
    """
    spark = docs.sparkSession
    corpus = select_texts(docs)
    valid_items = benchmark.where(col("item_id").isNotNull())
    with ScratchSpace(spark) as staging:
        # item_id may not be unique, so the item key also includes the words.
        items = valid_items.select(
            "item_id", _word_hashes("text").alias("words")
        ).distinct()
        items = staging.keep(items.withColumn("item", xxhash64("item_id", "words")))
        item_seeds = staging.keep(
            _generate_seeds(items, "item", rule).withColumnRenamed(
                "start", "item_start"
            )
        )

        distinct_seeds = item_seeds.select("seed").distinct()
        doc_seeds = _generate_seeds(
            corpus.select("doc_id", _word_hashes("text").alias("words")), "doc_id", rule
        )
        if item_seeds.count() <= MAX_BROADCAST_SEEDS:
            hits = staging.keep(doc_seeds.join(broadcast(distinct_seeds), "seed"))
        else:
            hits = staging.keep(salted_join(doc_seeds, distinct_seeds, ["seed"]))

        offsets = salted_join(hits, item_seeds, ["seed"]).selectExpr(
            "doc_id", "item", "start - item_start AS offset"
        )
        alignments = salted_join(staging.keep(offsets.distinct()), items, ["item"])
        candidate_docs = join_by_id(corpus, hits, "left_semi").select(
            "doc_id", _word_hashes("text").alias("doc_words")
        )
        return scratch.keep(
            _verify_alignments(join_by_id(candidate_docs, alignments), rule)
        )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: ScratchSpace,
    rule: OverlapRule = OverlapRule(),
) -> DataFrame:
    """Return each ``doc_id`` with a ``contaminated`` flag, the matching ``item_ids`` and the maximum ``matched_words``.

    Null or empty texts are never flagged, and an empty benchmark flags nothing. For the handling of null or duplicate
    ids, extra columns and empty inputs, see :mod:`postlytics.llm.documents`.
    """
    overlaps_by_doc = (
        find_overlaps(docs, benchmark, scratch, rule)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("matched_words").alias("matched_words"),
        )
    )
    doc_ids = docs.select(col("doc_id").cast("bigint")).dropna().distinct()
    return doc_ids.join(overlaps_by_doc, "doc_id", "left").selectExpr(
        "doc_id",
        "item_ids IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(matched_words, 0) AS matched_words",
    )


def _word_hashes(text: str) -> Column:
    tokens = regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    return transform(tokens, lambda word: xxhash64(word))


def _generate_seeds(rows: DataFrame, key: str, rule: OverlapRule) -> DataFrame:
    """Generate a ``seed`` for each mask at every ``start`` position where it fits within ``words``."""

    def build_seed_expr(mask_index: int, mask: str) -> str:
        word_exprs = ", ".join(
            f"words[start + {pos}]" for pos, bit in enumerate(mask) if bit == "1"
        )
        return f"if(start + {len(mask)} <= size(words), xxhash64({mask_index}, {word_exprs}), NULL)"

    seed_exprs = ", ".join(
        build_seed_expr(mask_index, mask) for mask_index, mask in enumerate(rule.masks)
    )
    # With a non-outer explode, Spark would add an empty-array filter that tokenizes every text a second time.
    exploded = rows.selectExpr(key, "words", "posexplode_outer(words) AS (start, word)")
    return exploded.selectExpr(
        key, "start", f"stack({len(rule.masks)}, {seed_exprs}) AS seed"
    ).where("seed IS NOT NULL")


def _verify_alignments(alignments: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep the alignments that have enough matching words within a single window."""
    item_length = size("words")
    required_matches = least(item_length, lit(rule.min_matches))
    match_positions = F.filter(
        sequence(lit(0), item_length - 1),
        lambda i: col("words")[i] == get("doc_words", i + col("offset")),
    )

    def count_if_dense(positions: Column) -> Column:
        spans = transform(
            positions, lambda pos, i: get(positions, i + required_matches - 1) - pos
        )
        return when(array_min(spans) < rule.window, size(positions))

    count_cols = evaluate_once(match_positions, count_if_dense).alias(
        "matched_words"
    ), item_length.alias("item_words")
    return alignments.select("doc_id", "item_id", "offset", *count_cols).where(
        "matched_words IS NOT NULL"
    )
