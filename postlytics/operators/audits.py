"""Data quality checks for topics and job outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    left,
    length,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    shiftright,
    struct,
    substr,
    transform,
    try_divide,
    try_element_at,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from postlytics.functions.text import fingerprint
from postlytics.operators.messages import with_payload
from postlytics.operators.ordering import with_running_max
from postlytics.operators.trends import drop_future_dated_posts
from postlytics.schemas import MAX_HASHTAG_LENGTH, MAX_USERNAME_LENGTH, POST_PAYLOAD
from postlytics.sources.scratch import ScratchSpace

# Offsets are aggregated in blocks of 2^16, then 2^32, and finally across the whole partition.
_OFFSET_BLOCK_BITS = (16, 32, None)


def with_validation_errors(posts: DataFrame) -> DataFrame:
    """Add ``faults``: the reasons a job would drop a decoded post or a serving table reject it; empty if valid."""
    checks = {
        "no_text": isnull("text"),
        "no_hashtag": isnull("hashtag"),
        "bad_time": isnull("event_time"),
        "bad_likes": isnull("likes"),
        "user_too_long": length("username") > MAX_USERNAME_LENGTH,
        "hashtag_too_long": length("hashtag") > MAX_HASHTAG_LENGTH,
    }
    errors = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return posts.withColumn(
        "faults", when(col("readable"), errors).otherwise(lit(["unreadable"]))
    )


def find_row_mismatches(topic_df: DataFrame, table_df: DataFrame) -> DataFrame:
    """Reconcile a topic with its table, returning rows whose ``topic_rows`` and ``table_rows`` counts differ."""
    combined = topic_df.withColumn("in_topic", lit(True)).unionByName(
        table_df.withColumn("in_topic", lit(False))
    )
    return (
        combined.groupBy(topic_df.columns)
        .agg(
            count_if("in_topic").alias("topic_rows"),
            count_if(~col("in_topic")).alias("table_rows"),
        )
        .where("topic_rows != table_rows")
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report offset gaps and duplicate values in each ``topic`` and ``partition_no`` of ``messages``.

    A topic partition is far too large to sort in one task. Offsets are therefore merged hierarchically into
    larger ranges, with each level counting the gaps between the ranges of the previous level.
    """
    partition_cols = ["topic", "partition_no"]
    offset_ranges = messages.selectExpr(
        *partition_cols,
        "1 AS message_count",
        "log_offset AS first_offset",
        "log_offset AS last_offset",
        "0 AS gap_count",
        "0 AS missing_offsets",
        "0 AS longest_gap",
    )
    for bits in _OFFSET_BLOCK_BITS:
        prev_offset = lag("last_offset").over(
            Window.partitionBy(*partition_cols, "block").orderBy("first_offset")
        )
        offset_ranges = (
            offset_ranges.withColumn(
                "block",
                shiftright("first_offset", bits) if bits else col("partition_no"),
            )
            .withColumn("gap", greatest(col("first_offset") - prev_offset - 1, lit(0)))
            .groupBy(*partition_cols, "block")
            .agg(
                F.sum("message_count").alias("message_count"),
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
                expr("sum(gap_count) + count_if(gap > 0) AS gap_count"),
                expr("sum(missing_offsets + gap) AS missing_offsets"),
                expr("max(greatest(longest_gap, gap)) AS longest_gap"),
            )
        )
    hashes = messages.select(*partition_cols, fingerprint("msg_value").alias("value"))
    duplicates = hashes.groupBy(*partition_cols).agg(
        (count("value") - count_distinct("value")).alias("repeated_values")
    )
    return offset_ranges.drop("block").join(duplicates, partition_cols)


def audit_key_skew(messages: DataFrame) -> DataFrame:
    """Report the size of each ``topic`` and ``partition_no``, and its most frequent key's share of messages."""
    partition_cols = ["topic", "partition_no"]
    key_stats = messages.groupBy(*partition_cols, "msg_key").agg(
        count("*").alias("messages"), F.sum(octet_length("msg_value")).alias("bytes")
    )
    top_key = F.min(
        when(
            isnotnull("msg_key"), struct((-col("messages")).alias("negated"), "msg_key")
        )
    )
    return key_stats.groupBy(*partition_cols).agg(
        F.sum("messages").alias("message_count"),
        zeroifnull(F.sum("bytes")).alias("value_bytes"),
        count("msg_key").alias("key_count"),
        top_key.msg_key.alias("busiest_key"),
        (zeroifnull(-top_key.negated) / F.sum("messages")).alias("busiest_share"),
    )


def audit_lateness(
    posts: DataFrame,
    scratch: ScratchSpace,
    thresholds_seconds: Sequence[int] = (0, 10, 60, 600, 3600),
) -> DataFrame:
    """Count posts that lag the maximum event time seen before their arrival by more than each lateness threshold."""
    events = drop_future_dated_posts(posts).select(
        "arrived_at", "message_id", unix_seconds("event_time").alias("second")
    )
    with_max = with_running_max(
        scratch.keep(events),
        [],
        ["arrived_at", "message_id"],
        "second",
        "newest",
        scratch,
    )

    def count_late(threshold: int) -> Column:
        return struct(
            lit(threshold).alias("limit_seconds"),
            count("*").alias("post_count"),
            count_if(col("newest") - col("second") > threshold).alias("late_posts"),
        )

    counts = with_max.agg(
        array(*map(count_late, thresholds_seconds)).alias("tallies")
    ).select(inline("tallies"))
    return counts.withColumn("late_share", try_divide("late_posts", "post_count"))


def audit_schema_drift(
    messages: DataFrame, payload_schema: str = POST_PAYLOAD
) -> DataFrame:
    """Report every top-level field and JSON type in the messages, with its message count and first-seen time."""
    # Prefix every JSON string with "s" so that the first character of a parsed value identifies its type.
    prefixed_json = regexp_replace("msg_value", r'"((?:[^"\\]++|\\.)*+")', '"s$1')

    def infer_json_type(value: Column) -> Column:
        types = "map('s', 'string', 't', 'boolean', 'f', 'boolean', '', 'null', '[', 'array', '{', 'object')"
        return coalesce(
            try_element_at(expr(types), left(concat_ws("", value), lit(1))),
            lit("number"),
        )

    def describe_field(field: Column) -> Column:
        return struct(
            substr(field.key, lit(2)).alias("field_name"),
            infer_json_type(field.value).alias("json_type"),
        )

    fields = transform(map_entries("payload"), describe_field)
    is_declared = (
        col("field_name")
        .isin(StructType.fromDDL(payload_schema).names)
        .alias("declared")
    )
    return (
        with_payload(messages, "map<string, string>", prefixed_json)
        .select("arrived_at", inline(array_distinct(fields)))
        .groupBy("field_name", "json_type")
        .agg(
            is_declared,
            count("*").alias("message_count"),
            F.min("arrived_at").alias("first_seen"),
        )
    )
