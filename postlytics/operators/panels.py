"""Dashboard panel queries over the serving tables.

``as_of`` is the panel's reference time; it defaults to now and should be timezone-aware. ``span`` is
the lookback period; pass None to include all history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    row_number,
    sequence,
    struct,
    timestamp_seconds,
)

from postlytics.functions.alerts import SENSITIVE_PHRASES, is_alert
from postlytics.functions.clock import MINUTE, period_index, period_start
from postlytics.operators.ordering import with_global_row_number
from postlytics.operators.ranking import top_n
from postlytics.sources.scratch import ScratchSpace

DEFAULT_RANGE = timedelta(hours=1)


def _filter_recent(
    df: DataFrame, time_col: str, as_of: datetime | None, span: timedelta | None
) -> DataFrame:
    return (
        df
        if span is None
        else df.where(col(time_col) >= (as_of or datetime.now(UTC)) - span)
    )


def get_top_trend_rows(
    trends: DataFrame,
    as_of: datetime | None = None,
    span: timedelta | None = DEFAULT_RANGE,
    count: int = 10,
) -> DataFrame:
    """Return the recent trend rows with the most posts. Rows are not deduplicated, so a hashtag may repeat."""
    recent = _filter_recent(trends, "window_start", as_of, span).select(
        col("hashtag").alias("metric"),
        col("total_posts").cast("bigint").alias("value"),
        "window_start",
    )
    return top_n(
        recent,
        [desc_nulls_last("value"), "window_start", asc_nulls_last("metric")],
        count,
    )


def count_recent_sentiment(
    labelled_posts: DataFrame,
    as_of: datetime | None = None,
    span: timedelta | None = DEFAULT_RANGE,
) -> DataFrame:
    """Count recent rows per stored sentiment label, ranked by descending frequency."""
    counts = (
        _filter_recent(labelled_posts, "scored_at", as_of, span)
        .groupBy(col("sentiment").alias("metric"))
        .agg(F.count("*").alias("value"))
    )
    # An unpartitioned window is safe here: there is only one row per label.
    by_frequency = Window.orderBy(desc("value"), asc_nulls_last("metric"))
    return counts.withColumn("place", row_number().over(by_frequency))


def get_window_volume_series(
    trends: DataFrame,
    scratch: ScratchSpace,
    as_of: datetime | None = None,
    span: timedelta | None = DEFAULT_RANGE,
) -> DataFrame:
    """Return one data point per trend row starting in the time range, with ``point_no`` as the plot order."""
    as_of = as_of or datetime.now(UTC)
    in_range = _filter_recent(trends, "window_start", as_of, span).where(
        col("window_start") <= as_of
    )
    points = in_range.select(
        "trend_id",
        "hashtag",
        col("window_start").alias("time"),
        col("total_posts").cast("bigint"),
    )
    return with_global_row_number(
        points, ["time", asc_nulls_last("hashtag"), "trend_id"], "point_no", scratch
    )


def get_latest_alerts(
    alerts: DataFrame,
    as_of: datetime | None = None,
    span: timedelta | None = DEFAULT_RANGE,
    count: int = 20,
) -> DataFrame:
    """Return the latest alerts in the lookback period, each with ``shown_count`` for the panel footer."""
    latest_alerts = top_n(
        _filter_recent(alerts, "alerted_at", as_of, span),
        [desc("alerted_at"), desc("alert_id")],
        count,
    )
    shown_count = F.count("*").over(Window.partitionBy()).alias("shown_count")
    return latest_alerts.select(
        "place", "username", "text", "alert_reason", "alerted_at", shown_count
    )


def compute_sentiment_distribution(labelled_posts: DataFrame) -> DataFrame:
    """Compute the all-time ``total`` and ``share`` of each sentiment label."""
    totals = labelled_posts.groupBy("sentiment").agg(F.count("*").alias("total"))
    return totals.withColumn(
        "share", col("total") / totals.agg(F.sum("total")).scalar()
    )


def get_latest_window_counts(trends: DataFrame) -> DataFrame:
    """Return the latest non-null window count for each hashtag, for a gauge panel."""
    return (
        trends.where(
            "hashtag IS NOT NULL AND window_start IS NOT NULL AND total_posts IS NOT NULL"
        )
        .groupBy("hashtag")
        .agg(
            F.max(
                struct("window_start", "created_at", "trend_id", "total_posts")
            ).alias("last")
        )
        .select(
            "hashtag",
            "last.window_start",
            col("last.total_posts").cast("bigint").alias("total_posts"),
        )
    )


def count_posts_per_minute(
    posts: DataFrame,
    start: datetime,
    end: datetime,
    phrases: Sequence[str] = SENSITIVE_PHRASES,
) -> DataFrame:
    """Count posts and alerts per minute in ``[start, end)``, flooring both bounds to the minute and zero-filling gaps."""
    start_minute, end_minute = (
        int(bound.timestamp() // MINUTE) for bound in (start, end)
    )
    events = posts.select(
        period_index("event_time", MINUTE).alias("minute"),
        is_alert(phrases).alias("is_alert"),
    ).where(col("minute").between(start_minute, end_minute - 1))
    time_spine = posts.sparkSession.range(
        start_minute, end_minute, numPartitions=1
    ).toDF("minute")
    return (
        events.unionByName(time_spine, allowMissingColumns=True)
        .groupBy(timestamp_seconds(col("minute") * MINUTE).alias("minute_start"))
        .agg(
            F.count("is_alert").alias("post_count"),
            count_if("is_alert").alias("alert_count"),
        )
    )


def compute_sentiment_history(
    labelled_posts: DataFrame, span_minutes: int = 60
) -> DataFrame:
    """Compute the rolling :func:`count_recent_sentiment` counts at each minute boundary, with inclusive bounds.

    Rows are pre-aggregated by the range of minutes they contribute to, so only those counts are exploded.
    """
    minute = period_index("scored_at", MINUTE)
    round_up_offset = (col("scored_at") > period_start("scored_at", MINUTE)).cast("int")
    range_counts = (
        labelled_posts.where("scored_at IS NOT NULL")
        .groupBy(
            "sentiment",
            (minute + round_up_offset).alias("first"),
            (minute + span_minutes).alias("last"),
        )
        .count()
    )
    return (
        range_counts.withColumn("minute", explode(sequence("first", "last")))
        .groupBy(timestamp_seconds(col("minute") * MINUTE).alias("as_of"), "sentiment")
        .agg(F.sum("count").alias("post_count"))
    )
