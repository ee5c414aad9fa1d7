"""Tests that operators which split hot keys across tasks match a sequential reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from postlytics.operators.cooldown import apply_cooldown
from postlytics.operators.intervals import merge_intervals
from postlytics.operators.ordering import (
    as_of_join,
    with_global_row_number,
    with_running_max,
    with_lag_values,
)
from postlytics.operators.skew import SHARD_ROWS_SETTING, HotKeys, salted_join
from tests.support import timestamp_at, make_df, rows

EVENT_SCHEMA = "key string, at bigint, id bigint, value bigint"


def make_skewed_events(seed, count=300):
    """Generate sorted events with many tied timestamps and one hot key holding about half of the rows."""
    rng = random.Random(seed)
    return sorted(
        (rng.choice("ahhhkz"), rng.randrange(25), n, rng.randrange(n + 1))
        for n in range(count)
    )


@pytest.fixture(autouse=True)
def many_small_tasks(configure):
    configure(
        {
            SHARD_ROWS_SETTING: "10",
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_row_numbers_are_contiguous_across_partitions(spark, scratch):
    numbered_df = with_global_row_number(
        make_df(spark, EVENT_SCHEMA, make_skewed_events(1)[::-1]),
        ["key", "at", "id"],
        "number",
        scratch,
    )
    assert rows(numbered_df) == [
        (*event, row_number)
        for row_number, event in enumerate(make_skewed_events(1), 1)
    ]


def test_running_max_spans_partitions_and_resets_per_key(spark, scratch):
    max_by_key, expected = {}, []
    for key, *rest, value in make_skewed_events(2):
        max_by_key[key] = max(max_by_key.get(key, value), value)
        expected.append((key, *rest, value, max_by_key[key]))
    assert (
        rows(
            with_running_max(
                make_df(spark, EVENT_SCHEMA, make_skewed_events(2)),
                ["key"],
                ["at", "id"],
                "value",
                "max",
                scratch,
            )
        )
        == expected
    )


def test_lag_values_cross_block_boundaries(spark, scratch):
    input_df = spark.range(40_000).withColumn("key", col("id") >= 39_000)
    lagged_df = with_lag_values(input_df, ["key"], ["id"], col("id"), 2, scratch)
    expected = [
        (n, [n - lag if n % 39_000 >= lag else None for lag in (1, 2)])
        for n in range(40_000)
    ]
    assert rows(lagged_df, "id", "preceding") == expected


def test_as_of_join_matches_latest_fact_at_or_before_probe_time(spark, scratch):
    probes = make_skewed_events(3)
    facts = make_skewed_events(4, 60)

    def get_value_as_of(key, time):
        candidates = [fact for fact in facts if fact[0] == key and fact[1] <= time]
        return candidates[-1][3] if candidates else None

    facts_df = make_df(spark, EVENT_SCHEMA, facts).toDF(
        "key", "at", "precedence", "match"
    )
    joined_df = as_of_join(
        make_df(spark, EVENT_SCHEMA, probes), facts_df, ["key"], "id", scratch
    )
    assert rows(joined_df) == [
        (*probe, get_value_as_of(*probe[:2])) for probe in probes
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = make_df(
        spark, EVENT_SCHEMA, make_skewed_events(5) + [(None, 0, 0, 0)] * 30
    )
    lookup_df = make_df(
        spark,
        "key string, label int",
        [("h", 1), ("h", 2), ("a", 3), ("q", 4), (None, 5)],
    )
    assert rows(salted_join(left_df, lookup_df, ["key"], how)) == rows(
        left_df.join(lookup_df, "key", how)
    )


def test_salted_join_matches_integer_keys_of_different_widths(spark):
    left_df = spark.range(100).withColumn("key", lit(1).cast("bigint"))
    assert (
        salted_join(left_df, make_df(spark, "key int", [(1,)]), ["key"]).count() == 100
    )


def test_salting_limits_hot_key_rows_per_shard(spark):
    left_df = make_df(spark, EVENT_SCHEMA, make_skewed_events(6))
    hot_keys = HotKeys(left_df, ["key"])
    assert (
        max(Counter(rows(hot_keys.spread(left_df), *hot_keys.join_keys)).values()) <= 25
    )


def test_all_hot_keys_are_salted_regardless_of_key_count(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    left_df = spark.range(0, 60_000, 1, 2).withColumn("key", col("id") % 1500)
    hot_keys = HotKeys(left_df, ["key"])
    shard_counts = Counter(
        key for key, _ in set(rows(hot_keys.spread(left_df), *hot_keys.join_keys))
    )
    assert len(shard_counts) == 1500 and min(shard_counts.values()) > 1


def test_merges_nested_intervals_and_intervals_across_hour_boundaries(spark):
    spans = [
        (0, 9000),
        (10, 20),
        (4000, 4010),
        (9060, 9070),
        (9131, 9140),
        (20_000, 20_000),
    ]
    intervals = [
        ("k", timestamp_at(start), timestamp_at(end), 1) for start, end in spans
    ]
    schema = "key string, first timestamp, last timestamp, parts bigint"
    parts_agg = F.sum("parts").alias("parts")
    assert rows(
        merge_intervals(
            make_df(spark, schema, intervals), ["key"], "first", "last", [parts_agg], 60
        )
    ) == [
        ("k", timestamp_at(0), timestamp_at(9070), 4),
        ("k", timestamp_at(9131), timestamp_at(9140), 1),
        ("k", timestamp_at(20_000), timestamp_at(20_000), 1),
    ]


def test_suppressed_alerts_do_not_extend_cooldown(spark, scratch):
    alerts = sorted(
        (time * 100, message_id, None if key == "z" else key)
        for key, time, message_id, _ in make_skewed_events(7)
    )
    last_notified, expected = {}, []
    for second, message_id, author in alerts:
        if (
            author is None
            or author not in last_notified
            or second - last_notified[author][0] >= 600
        ):
            last_notified[author] = (second, message_id)
        expected.append(
            (
                message_id,
                last_notified[author][1] == message_id,
                last_notified[author][1],
            )
        )

    schema = "arrived_at timestamp, message_id bigint, username string"
    alerts_df = make_df(
        spark, schema, [(timestamp_at(second), *rest) for second, *rest in alerts]
    )
    result_df = apply_cooldown(alerts_df, scratch, 600)
    assert rows(result_df, "message_id", "notified", "covered_by") == sorted(expected)
