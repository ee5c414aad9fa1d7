"""Salted joins for skewed data, where one author, hashtag or word accounts for a large share of the rows.

Adaptive query execution cannot split a skewed join whose other side is an aggregate on the same key, as
nearly every lookup here is. These joins therefore salt only the hot keys: each hot key's rows are
distributed across several shards, and its lookup rows are replicated to each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from postlytics.session import get_shuffle_partitions

SHARD_ROWS_SETTING = "spark.postlytics.rowsPerShard"

_DEFAULT_SHARD_ROWS = 20_000
# Shards are hash-partitioned across tasks, so several per task are needed to balance the load.
_SHARDS_PER_TASK = 4
_KEY_HASH, _SHARD = "_key_hash", "_shard"
_SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


class HotKeys:
    """The values of ``keys`` whose row count exceeds one shard. They affect a join's partitioning, never its result.

    The shard size is a quarter of the average shuffle partition size of ``rows``, and at least ``rowsPerShard``.
    So at most four hot keys per partition are collected and broadcast, regardless of the data.

    Detection requires a count of ``rows`` and a scan of their keys. If counts are already available, pass them
    as ``rows`` instead, with ``size`` as the aggregate expression that totals them.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], size: Column | None = None
    ):
        spark = rows.sparkSession
        min_rows_per_shard = int(
            spark.conf.get(SHARD_ROWS_SETTING, str(_DEFAULT_SHARD_ROWS))
        )

        # Cast to string so that both sides of a join hash the same even if their integer types differ.
        self._key_hash = xxhash64(*[col(name).cast("string") for name in keys])
        self._hot, self.join_keys = None, list(keys)
        size = count("*") if size is None else size
        total_rows = rows.agg(size).first()[0] or 0
        rows_per_shard = max(
            total_rows / (_SHARDS_PER_TASK * get_shuffle_partitions(spark)),
            min_rows_per_shard,
        )
        # There can be no hot keys if the whole input fits in one shard.
        if total_rows > rows_per_shard:
            shard_counts = (
                rows.groupBy(self._key_hash)
                .agg(ceil(size / rows_per_shard))
                .toDF(_KEY_HASH, _SHARD)
            )
            if hot_keys := shard_counts.where(col(_SHARD) > 1).toArrow():
                self._hot = spark.createDataFrame(hot_keys)
                self.join_keys = [*keys, _SHARD]

    def _with_shard(
        self, rows: DataFrame, assign_shard: Callable[[Column], Column]
    ) -> DataFrame:
        if self._hot is None:
            return rows
        with_shard_counts = rows.withColumn(_KEY_HASH, self._key_hash).join(
            broadcast(self._hot), _KEY_HASH, "left"
        )
        return with_shard_counts.withColumn(
            _SHARD, assign_shard(coalesce(_SHARD, lit(1)))
        ).drop(_KEY_HASH)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Salt each hot key's rows across its shards, hashing row content so that retries are deterministic."""
        return self._with_shard(
            rows, lambda num_shards: pmod(xxhash64(*rows.columns), num_shards)
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows to all of its shards."""
        return self._with_shard(
            lookup, lambda num_shards: explode(sequence(lit(0), num_shards - 1))
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to a ``lookup`` with few rows per key, using a salted inner, left, semi or anti join."""
        if how not in _SALTABLE_JOINS:
            raise ValueError(
                f"A {how} join cannot be salted; use one of {_SALTABLE_JOINS}."
            )
        return (
            self.spread(rows)
            .join(self.replicate(lookup), self.join_keys, how)
            .drop(_SHARD)
        )

    @contextmanager
    def repeated_join(
        self, rows: DataFrame
    ) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that left-joins lookups to ``rows``, which are shuffled, sorted and cached only once."""
        partitioned = self.spread(rows).repartition(
            get_shuffle_partitions(rows.sparkSession), *self.join_keys
        )
        cached = partitioned.sortWithinPartitions(*self.join_keys).persist()

        def join_lookup(lookup: DataFrame) -> DataFrame:
            return cached.join(self.replicate(lookup), self.join_keys, "left").drop(
                _SHARD
            )

        try:
            yield join_lookup
        finally:
            cached.unpersist()


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect hot keys and apply :meth:`HotKeys.join`. ``rows`` is read for both steps, so it should be materialized."""
    return HotKeys(rows, keys).join(rows, lookup, how)
