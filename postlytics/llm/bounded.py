"""Size-bounded subsets of a DataFrame that are safe to broadcast or collect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, floor, log2, xxhash64

_BINS_PER_DOUBLING = 16


def sample_ids(ids: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` distinct ``doc_id`` values, with a broadcast hint."""
    return broadcast(
        ids.select("doc_id")
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )


def most_frequent(df: DataFrame, count_col: str, limit: int) -> DataFrame:
    """Return all rows whose ``count_col`` reaches a threshold chosen to keep at most ``limit`` rows.

    ``df`` should be materialized. The threshold comes from a histogram, because a large top-k would send k rows from
    every partition to a single task.
    """
    bucket = floor(log2(count_col) * _BINS_PER_DOUBLING)
    for bucket_id, row_count in sorted(
        df.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= row_count
        if limit < 0:
            return df.where(bucket > bucket_id)
    return df
