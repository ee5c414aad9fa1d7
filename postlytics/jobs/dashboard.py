"""Build the live dashboard from the serving tables, regardless of their storage backend."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from postlytics.operators import panels
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.serving import StreamSinks


def read_dashboard(
    sinks: StreamSinks,
    scratch: ScratchSpace,
    as_of: datetime | None = None,
    lookback: timedelta = panels.DEFAULT_RANGE,
) -> DataFrame:
    """Union the four live panels, with columns ``panel``, ``place``, ``metric``, ``value`` and ``shown_time``."""
    as_of = as_of or datetime.now(UTC)
    trend_rows = sinks.trend_table.read_since(as_of - lookback)
    top_trends = panels.get_top_trend_rows(trend_rows, as_of, lookback)
    volume = panels.get_window_volume_series(trend_rows, scratch, as_of, lookback)
    sentiment = panels.count_recent_sentiment(
        sinks.sentiment_table.read_since(as_of - lookback), as_of, lookback
    )
    alerts = panels.get_latest_alerts(
        sinks.alert_table.read_since(as_of - lookback), as_of, lookback
    )
    return (
        _format_panel("top_hashtags", top_trends, shown_time="window_start")
        .union(_format_panel("sentiment", sentiment))
        .union(
            _format_panel(
                "volume",
                volume,
                place="point_no",
                metric="hashtag",
                value="total_posts",
                shown_time="time",
            )
        )
        .union(
            _format_panel(
                "alerts",
                alerts,
                metric="username",
                value="NULL",
                shown_time="alerted_at",
            )
        )
    )


def _format_panel(
    name: str,
    df: DataFrame,
    place: str = "place",
    metric: str = "metric",
    value: str = "value",
    shown_time: str = "NULL",
) -> DataFrame:
    return df.selectExpr(
        f"'{name}' AS panel",
        f"CAST({place} AS bigint) AS place",
        f"{metric} AS metric",
        f"CAST({value} AS bigint) AS value",
        f"CAST({shown_time} AS timestamp) AS shown_time",
    )
