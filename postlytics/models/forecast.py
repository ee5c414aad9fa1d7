"""Daily hashtag volume forecasts: a baseline level multiplied by a day-of-week seasonal factor."""

from __future__ import annotations

from datetime import date
from statistics import mean, median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    date_add,
    date_diff,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    unix_date,
    zeroifnull,
)

from postlytics.functions.clock import DAY, utc_date
from postlytics.operators.hashtags import explode_hashtags
from postlytics.sources.scratch import ScratchSpace

_DAYS_PER_WEEK = 7


def forecast_volume(
    archive: DataFrame,
    start_date: date,
    scratch: ScratchSpace,
    training_weeks: int = 3,
    horizon_days: int = 7,
    min_active_days: int = 14,
) -> DataFrame:
    """Return ``forecast_posts`` and ``actual_posts`` per hashtag for the days after the training period.

    Only tags with posts on at least ``min_active_days`` training days are included. The level and weekday
    factors use medians, so spikes do not distort the forecast. The factors are pooled across all included
    tags, since a few weeks is too little data to estimate them per tag.
    """
    training_days = training_weeks * _DAYS_PER_WEEK
    start = unix_date(lit(start_date)).cast("bigint") * DAY
    end = start + (training_days + horizon_days) * DAY
    posts = archive.where(
        (col("posted_at") >= timestamp_seconds(start))
        & (col("posted_at") < timestamp_seconds(end))
    )
    day_offsets = sequence(lit(0), lit(training_days + horizon_days - 1))
    series = scratch.keep(
        explode_hashtags(
            posts, date_diff(utc_date("posted_at"), lit(start_date)).alias("day")
        )
        .groupBy("hashtag", "day")
        .count()
        .groupBy("hashtag")
        .agg(
            map_from_entries(collect_list(struct("day", "count"))).alias("by_day"),
            count_if(col("day") < training_days).alias("active_days"),
        )
        .where(col("active_days") >= min_active_days)
        .select(
            "hashtag",
            transform(day_offsets, lambda day: zeroifnull(col("by_day")[day])).alias(
                "posts"
            ),
        )
    )

    history = F.slice("posts", 1, training_days)
    daily_totals = dict(
        series.select(posexplode(history)).groupBy("pos").agg(F.sum("col")).collect()
    )
    weekday_volumes = [
        1
        + median(
            daily_totals.get(day, 0)
            for day in range(offset, training_days, _DAYS_PER_WEEK)
        )
        for offset in range(_DAYS_PER_WEEK)
    ]
    weekday_factors = lit(
        [volume / mean(weekday_volumes) for volume in weekday_volumes]
    )

    deseasonalized = sort_array(
        transform(
            history, lambda count, day: count / weekday_factors[day % _DAYS_PER_WEEK]
        )
    )
    level = (
        deseasonalized[(training_days - 1) // 2] + deseasonalized[training_days // 2]
    ) / 2
    actuals = posexplode(F.slice("posts", training_days + 1, horizon_days)).alias(
        "days_ahead", "actual_posts"
    )
    return series.select("hashtag", level.alias("level"), actuals).select(
        "hashtag",
        date_add(lit(start_date), col("days_ahead") + training_days).alias("post_day"),
        "actual_posts",
        (col("level") * weekday_factors[col("days_ahead") % _DAYS_PER_WEEK]).alias(
            "forecast_posts"
        ),
    )
