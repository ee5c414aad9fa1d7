"""Difference-cover suffix array construction (DC3; Kärkkäinen and Sanders, 2003) using distributed sorts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    when,
)

from postlytics.operators.ordering import with_global_row_number, with_running_max
from postlytics.operators.skew import salted_join
from postlytics.sources.scratch import ScratchSpace

_END_OF_STRING = -(2**63)


def rank_suffixes(
    symbols: DataFrame, keys: Sequence[str], levels: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign a consecutive 1-based ``rank`` to the suffix at each ``position`` of the strings identified by ``keys``.

    ``symbols`` must be materialized and have a bigint ``symbol`` for each consecutive position in a string. Suffixes
    are ordered by their first ``3 ** levels`` symbols, and a suffix sorts before any that it is a prefix of. Tied
    suffixes get adjacent ranks and are split across tasks like any other rows.
    """
    if levels < 1:
        raise ValueError("The sort needs at least one level.")
    top_level = _RecursionLevel(tuple(keys), 0)
    df = symbols.select(*keys, "position", col("symbol").alias(top_level.symbol))
    return _sort_suffixes(df, top_level, levels, scratch).drop(top_level.symbol)


@dataclass(frozen=True)
class _RecursionLevel:
    """One DC3 recursion level, where consecutive symbols are ``3 ** number`` original positions apart."""

    keys: tuple[str, ...]
    number: int

    @property
    def symbol(self) -> str:
        return f"symbol_{self.number}"

    @property
    def residue(self) -> Column:
        """The symbol's index in its string modulo 3. Residues 1 and 2 form the DC3 sample."""
        return expr(f"int(position div {3**self.number} % 3)")

    def ahead(self, column: str, offset: int, default: int | None = None) -> Column:
        window = Window.partitionBy(
            *self.keys, col("position") % 3**self.number
        ).orderBy("position")
        return lead(column, offset, default).over(window)


def _sort_suffixes(
    df: DataFrame, level: _RecursionLevel, levels: int, scratch: ScratchSpace
) -> DataFrame:
    next_level = _RecursionLevel(level.keys, level.number + 1)
    with ScratchSpace(df.sparkSession) as local_scratch:
        ranked, all_unique = _rank_triples(df, level, next_level.symbol, local_scratch)
        if all_unique or next_level.number == levels:
            sample = ranked.withColumnRenamed(next_level.symbol, "rank")
        else:
            sample = _sort_suffixes(ranked, next_level, levels, local_scratch).drop(
                next_level.symbol
            )
        return _merge(sample, df.where(level.residue == 0), level, scratch)


def _rank_triples(
    df: DataFrame, level: _RecursionLevel, rank_col: str, scratch: ScratchSpace
) -> tuple[DataFrame, bool]:
    """Return the sample rows ranked in ``rank_col`` by their first three symbols, and whether all ranks are unique."""
    triple_cols = [level.symbol, "second", "third"]
    lead_cols = {
        column: level.ahead(level.symbol, n, _END_OF_STRING)
        for n, column in enumerate(triple_cols)
        if n
    }
    with ScratchSpace(df.sparkSession) as local_scratch:
        sample = local_scratch.keep(df.withColumns(lead_cols).where(level.residue != 0))
        distinct_triples = sample.select(triple_cols).distinct().orderBy(triple_cols)
        triple_ranks = local_scratch.keep(
            distinct_triples.withColumn(rank_col, monotonically_increasing_id())
        )
        ranked = scratch.keep(
            salted_join(sample, triple_ranks, triple_cols).drop(*lead_cols)
        )
        return ranked, triple_ranks.count() == ranked.count()


def _merge(
    sample: DataFrame,
    non_sample: DataFrame,
    level: _RecursionLevel,
    scratch: ScratchSpace,
) -> DataFrame:
    """Merge the sorted ``sample`` suffixes and the ``non_sample`` suffixes into one ranking.

    A non-sample suffix is compared with a residue-1 suffix by one symbol and the next rank, and with a residue-2 suffix
    by two symbols and the rank after them. It is sorted into both lists and placed after the greater predecessor.
    """
    lead_cols = {
        "next_symbol": level.ahead(level.symbol, 1),
        "next_rank": level.ahead("rank", 1),
        "rank_after": level.ahead("rank", 2),
    }
    list_ids = when(level.residue == 0, lit([1, 2])).otherwise(array(level.residue))
    entries = (
        sample.unionByName(non_sample, allowMissingColumns=True)
        .withColumns(lead_cols)
        .withColumn("list", explode(list_ids))
        .selectExpr(
            *non_sample.columns,
            "rank",
            "list",
            "if(list = 1, next_rank, next_symbol) AS second",
            "if(list = 1, NULL, rank_after) AS third",
        )
    )
    suffix_key = [*level.keys, "position"]
    with ScratchSpace(non_sample.sparkSession) as local_scratch:
        scanned = with_running_max(
            entries,
            ["list"],
            [level.symbol, "second", "third", *suffix_key],
            "rank",
            "follows",
            local_scratch,
        )
        merged = (
            scanned.where(level.residue == 0)
            .groupBy(non_sample.columns)
            .agg(
                F.max("follows").alias("follows"),
                expr("max(if(list = 1, second, NULL)) AS next_rank"),
            )
            .unionByName(
                sample.withColumnRenamed("rank", "follows"), allowMissingColumns=True
            )
        )
        sort_keys = [
            "follows",
            level.residue == 0,
            level.symbol,
            "next_rank",
            *suffix_key,
        ]
        return with_global_row_number(merged, sort_keys, "rank", scratch).select(
            *non_sample.columns, "rank"
        )
