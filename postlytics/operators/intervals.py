"""Merge time intervals that overlap or lie within a maximum gap of each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros

from postlytics.functions.clock import HOUR, MICROS_PER_SECOND, period_index


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    measures: Sequence[Column],
    max_gap_seconds: int = 0,
) -> DataFrame:
    """Transitively merge each key's intervals that are at most ``max_gap_seconds`` apart.

    Intervals are merged first within their start hour and then across hours, which distributes a hot key's rows
    across tasks. ``measures`` are applied in both stages, so they must support re-aggregation and be aliased to
    their input column, such as ``F.sum("posts").alias("posts")``.
    """

    def merge(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(start_col, end_col)
        prior_max_end = F.max(end_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = (
            unix_micros(start_col) - unix_micros(prior_max_end)
            > max_gap_seconds * MICROS_PER_SECOND
        )
        interval_id = count_if("_apart").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            df.withColumn("_apart", exceeds_gap)
            .withColumn("_run_no", interval_id)
            .groupBy(*group_keys, "_run_no")
            .agg(
                F.min(start_col).alias(start_col),
                F.max(end_col).alias(end_col),
                *measures,
            )
            .drop("_run_no")
        )

    hourly = merge(
        intervals.withColumn("_hour", period_index(start_col, HOUR)), [*keys, "_hour"]
    )
    return merge(hourly, keys)
