"""Epoch-based timestamp helpers. Hours and days are in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_MAX_EPOCH_MILLIS = 253_402_300_799_999
_ISO_DATE_AND_MINUTE = r"\+?\d{4,5}-\d\d-\d\dT\d\d:\d\d"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of complete periods of ``period_seconds`` between the epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``period_seconds`` since the epoch."""
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to the second, or null outside the years 1970 to 9999."""
    return when(
        millis.between(0, _MAX_EPOCH_MILLIS), timestamp_seconds(floor(millis / 1000))
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is malformed or has no time zone."""
    with_seconds = regexp_replace(text, rf"\A({_ISO_DATE_AND_MINUTE})(?!:)", "$1:00")
    is_instant = text.rlike(
        rf"\A{_ISO_DATE_AND_MINUTE}(?::\d\d(?:\.\d+)?)?{_ISO_ZONE}\z"
    )
    return when(
        is_instant,
        coalesce(text.try_cast("timestamp"), with_seconds.try_cast("timestamp")),
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format ``timestamp`` in UTC with second precision, e.g. ``2025-03-01T00:05:00``."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    return replace(utc_ntz.cast("string"), lit(" "), lit("T"))
