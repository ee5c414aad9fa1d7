"""Order-dependent operations that stay parallel under heavy key skew.

A window function sends all rows of a key, or the whole table if there are no keys, to a single task. These
operators instead range-partition the rows into evenly sized slices, process each slice, and propagate one summary
row per slice to later slices. Only those summaries, one per shuffle partition, are combined in a single task and
broadcast. The partitioned rows are materialized first, because Spark resamples range bounds on each evaluation.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    floor,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from postlytics.session import get_shuffle_partitions
from postlytics.sources.scratch import ScratchSpace, count_materialized_rows_per_task

_SLICE_COLUMN = "_slice"
_ROWS_PER_BLOCK = 16_384
# monotonically_increasing_id() numbers each partition's rows starting at the partition ID times this value.
_IDS_PER_TASK = 1 << 33


def _over_preceding_slices(aggregate: Column) -> Column:
    return aggregate.over(
        Window.orderBy(_SLICE_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    )


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``output_col``: consecutive row numbers from 1, sorted by ``order_by``. Skips the sort if that is empty."""
    ordered = df.orderBy(*order_by) if order_by else df
    indexed = scratch.keep(
        ordered.withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    slice_starts = itertools.accumulate(
        count_materialized_rows_per_task(indexed)[:-1], initial=1
    )
    offset_rows = [
        {_SLICE_COLUMN: slice_id, "_shift": start - slice_id * _IDS_PER_TASK}
        for slice_id, start in enumerate(slice_starts)
    ]
    offsets = indexed.sparkSession.createDataFrame(pa.Table.from_pylist(offset_rows))
    with_offsets = indexed.join(broadcast(offsets), _SLICE_COLUMN)
    return with_offsets.withColumn(output_col, col(output_col) + col("_shift")).drop(
        _SLICE_COLUMN, "_shift"
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``output_col``: the running maximum of ``value_col`` per key, including the current row.

    ``order_by`` should be unique within each key, so that even rows with equal timestamps can be split across tasks.
    """
    sliced = scratch.keep(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    # Partition directly by slice ID, because hashing would give some tasks several slices and others none.
    repartitioned = sliced.repartitionById(
        get_shuffle_partitions(df.sparkSession), _SLICE_COLUMN
    )
    key = struct(lit(0).alias("_any"), *keys)

    # Only the greatest key so far can continue into a later slice, so one maximum per slice is enough.
    slice_maxima = sliced.groupBy(_SLICE_COLUMN).agg(
        F.max(struct(key.alias("key"), value_col)).alias("tail")
    )
    prefix_maxima = slice_maxima.select(
        _SLICE_COLUMN, _over_preceding_slices(F.max("tail")).alias("_carried")
    )

    window = (
        Window.partitionBy(_SLICE_COLUMN, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_local_max = repartitioned.withColumn(
        output_col, F.max(value_col).over(window)
    ).join(broadcast(prefix_maxima), _SLICE_COLUMN)
    prior_max = when(col("_carried.key") == key, col("_carried")[value_col])
    return with_local_max.withColumn(output_col, greatest(output_col, prior_max)).drop(
        _SLICE_COLUMN, "_carried"
    )


def with_lag_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    num_lags: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``preceding``: an array of ``value`` from the previous ``num_lags`` rows with the same keys, nearest first.

    Lags that fall before a key's first row are null.
    """
    block_size = max(_ROWS_PER_BLOCK, num_lags)
    numbered = with_global_row_number(df, [*keys, *order_by], "_row_no", scratch)
    primary_block = floor(col("_row_no") / block_size)
    # Replicate each block's last rows into the next block, so lags work across block boundaries.
    blocks = sequence(primary_block, floor((col("_row_no") + num_lags) / block_size))
    block_window = Window.partitionBy("_block", *keys).orderBy("_row_no")
    lag_values = array(
        *[lag(value, offset).over(block_window) for offset in range(1, num_lags + 1)]
    )
    return (
        numbered.withColumn("_block", explode(blocks))
        .withColumn("preceding", lag_values)
        .where(col("_block") == primary_block)
        .drop("_row_no", "_block")
    )


def as_of_join(
    probes: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    probe_id_col: str,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add to each probe row the ``match`` of the latest lookup row with the same join keys, at or before its ``at``.

    Both sides must have non-null join keys and ``at``. ``lookup`` also needs ``match`` and a bigint ``precedence``
    to break ties on ``at``, highest first. Negate ``at`` for a forward as-of join. The two sides are unioned and
    scanned in sorted order, so no candidate pairs are generated.
    """
    lookup_rows = lookup.select(
        *on,
        "at",
        lit(False).alias("_is_probe"),
        col("precedence").alias("_tie"),
        struct("at", "precedence", "match").alias("_fact"),
    )
    probe_rows = probes.withColumns({"_is_probe": lit(True), "_tie": col(probe_id_col)})
    timeline = lookup_rows.unionByName(probe_rows, allowMissingColumns=True)
    with_latest = with_running_max(
        timeline, on, ["at", "_is_probe", "_tie"], "_fact", "_latest", scratch
    )
    return with_latest.where("_is_probe").select(*probes.columns, "_latest.match")
