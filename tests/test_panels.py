"""Edge-case tests for panels and reports: range bounds, ties and unknown labels."""

from postlytics.operators import panels
from tests.support import START, timestamp_at, make_df, rows


def make_trend_rows(spark, seconds):
    return make_df(
        spark,
        "trending_hashtags",
        [
            (n, "#x", n, timestamp_at(second), None, None)
            for n, second in enumerate(seconds)
        ],
    )


def test_last_hour_has_inclusive_lower_bound_and_no_upper_bound(spark):
    trends_df = make_trend_rows(spark, [-3600.000001, -3600, 0, 5])
    assert rows(panels.get_top_trend_rows(trends_df, START), "place", "value") == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]


def test_volume_series_ends_at_as_of_time(spark, scratch):
    points = panels.get_window_volume_series(
        make_trend_rows(spark, [0.000001, 0, -3600, -3601]), scratch, START
    )
    assert rows(points, "point_no", "trend_id") == [(1, 2), (2, 1)]


def test_panels_skip_time_filter_when_span_is_none(spark, scratch):
    trends_df = make_trend_rows(spark, [-(10**7), 0])
    assert panels.get_top_trend_rows(trends_df, span=None).count() == 2
    assert panels.get_window_volume_series(trends_df, scratch, span=None).count() == 2
    assert panels.get_top_trend_rows(trends_df).count() == 0


def test_footer_counts_only_displayed_alerts(spark):
    alerts_df = make_df(
        spark,
        "alert_events",
        [
            {"alert_id": n, "text": str(n), "alerted_at": timestamp_at(0)}
            for n in range(21)
        ],
    )
    displayed_rows = rows(
        panels.get_latest_alerts(alerts_df, START), "place", "text", "shown_count"
    )
    assert displayed_rows == [(rank, str(21 - rank), 20) for rank in range(1, 21)]


def test_gauge_uses_latest_non_null_value(spark):
    trend_rows = [
        (n, "#x", count, timestamp_at(n), None, None)
        for n, count in enumerate([9, 7, None])
    ]
    assert rows(
        panels.get_latest_window_counts(make_df(spark, "trending_hashtags", trend_rows))
    ) == [("#x", timestamp_at(1), 7)]
