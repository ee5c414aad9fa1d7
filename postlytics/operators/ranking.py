"""Top-N queries in which each task keeps only its local top N rows before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n(df: DataFrame, order_by: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first ``count`` rows by ``order_by``, with the 1-based rank ``place`` as the first column."""
    top_rows = df.orderBy(*order_by).limit(count)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group by ``order_by``, with their 1-based rank in ``place``.

    Spark also applies the row number filter before the shuffle, so skewed groups are not a bottleneck.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(col("place") <= count)
