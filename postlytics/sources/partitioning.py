"""Hive-style (``key=value``) partitioning strategies for Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from typing import ClassVar, Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lpad, pmod, xxhash64

from postlytics.functions.clock import (
    DAY,
    EPOCH,
    HOUR,
    period_index,
    period_start,
    utc_date,
)

_SECONDS_PER_UNIT = {"hour": HOUR, "day": DAY, "week": 7 * DAY}


@dataclass(frozen=True)
class TimePartitioning:
    """Folders like ``day=2025-03-01`` or ``hour=2025-03-01T04``, in UTC. Undated rows lie in the epoch's."""

    column: str
    key: Literal["hour", "day", "week"]

    def value(self) -> Column:
        start = period_start(
            coalesce(self.column, lit(EPOCH)), _SECONDS_PER_UNIT[self.key]
        )
        day = utc_date(start).cast("string")
        if self.key != "hour":
            return day
        return concat_ws(
            "T", day, lpad(pmod(period_index(start, HOUR), 24).cast("string"), 2, "0")
        )

    def value_at(self, timestamp: datetime) -> str:
        """Return the partition value for ``timestamp``. Values sort chronologically."""
        seconds = _SECONDS_PER_UNIT[self.key]
        start = datetime.fromtimestamp(timestamp.timestamp() // seconds * seconds, UTC)
        return start.isoformat().partition(":" if self.key == "hour" else "T")[0]

    def is_since(self, start_time: datetime) -> Column:
        """Build a predicate for rows at or after ``start_time`` that enables partition pruning."""
        return (col(self.key) >= self.value_at(start_time)) & (
            col(self.column) >= start_time
        )


@dataclass(frozen=True)
class HashPartitioning:
    """Hash partitions such as ``bucket=3``, for tables whose keys have no fixed timestamp."""

    column: str
    buckets: int
    key: ClassVar[str] = "bucket"

    def value(self) -> Column:
        return pmod(xxhash64(self.column), self.buckets).cast("string")


Partitioning = TimePartitioning | HashPartitioning
