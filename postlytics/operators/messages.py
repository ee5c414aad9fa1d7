"""Decode and encode the keyed JSON messages of the four topics, in both batch and streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    to_json,
    unix_millis,
    when,
)

from postlytics.functions.clock import from_epoch_millis, parse_instant
from postlytics.functions.text import is_integer
from postlytics.schemas import (
    ALERT_PAYLOAD,
    POST_PAYLOAD,
    SENTIMENT_PAYLOAD,
    TREND_PAYLOAD,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
}


def with_payload(
    messages: DataFrame,
    payload_type: str,
    value: Column | str = "msg_value",
    revise: Callable[[Column], Column] = lambda payload: payload,
) -> DataFrame:
    """Add ``payload``: ``value`` parsed as ``payload_type``, or null unless it is exactly one JSON object.

    ``from_json`` alone is too lenient. It ignores content after the first object, so the value is wrapped in an
    array and the parser must reach the end of the wrapper. It also continues after errors, so a value that had a
    parse error, or that could close the array itself, is revalidated in a wrapper without the array.
    """

    def parse_wrapped(prefix: str, suffix: str, items_ddl: str) -> Column:
        wrapped = concat(
            lit(f'{{"items":{prefix}'), value, lit(f'{suffix},"ended":true}}')
        )
        return from_json(
            wrapped, f"{items_ddl} ended boolean, error string", _STRICT_JSON_OPTIONS
        )

    parsed = messages.withColumn(
        "_json", parse_wrapped("[", "]", f"items array<{payload_type}>,")
    )
    can_skip_recheck = expr("_json.error IS NULL AND NOT contains(msg_value, ']')")
    passes_recheck = parse_wrapped("", "", "") == expr(
        "named_struct('ended', true, 'error', string(NULL))"
    )
    is_single_object = expr("_json.ended AND array_size(_json.items) = 1") & (
        can_skip_recheck | passes_recheck
    )
    payload = when(is_single_object, revise(expr("_json.items[0]")))
    # The single-element explode stops the optimizer from inlining the parse into every filter that references a field.
    return parsed.select(*messages.columns, explode(array(payload)).alias("payload"))


def _preserve_decimal_literals(
    payload_type: str, names: Collection[str], payload: Column
) -> Column:
    """Quote and reparse decimals in string fields, because the parser normalizes an unquoted ``1.50`` to ``1.5``.

    A field name between two unescaped quotes cannot be part of a string, so string values are never modified.
    """
    # Digits and the minus sign sort before the colon.
    decimal_checks = (
        (payload[name] < ":") & payload[name].contains(".") for name in names
    )
    key_pattern = rf'("(?<!\\")(?:{"|".join(names)})"\s*:\s*)'
    decimal_pattern = r"(-?\d++[.eE][\d.eE+-]++)"
    reparsed = from_json(
        regexp_replace("msg_value", key_pattern + decimal_pattern, '$1"$2"'),
        payload_type,
        _STRICT_JSON_OPTIONS,
    )
    return when(reduce(or_, decimal_checks, lit(False)), reparsed).otherwise(payload)


def _with_fields(
    messages: DataFrame, schema_ddl: str, only: Collection[str] | None
) -> DataFrame:
    """Add the fields in ``schema_ddl`` as columns. Fields excluded by ``only`` are not parsed and are null."""
    types = dict(field.split() for field in schema_ddl.split(","))
    selected = {name: types[name] for name in only or types}
    payload_type = f"struct<{', '.join(map(' '.join, selected.items()))}>"
    string_fields = [name for name, dtype in selected.items() if dtype == "string"]
    parsed = with_payload(
        messages,
        payload_type,
        revise=partial(_preserve_decimal_literals, payload_type, string_fields),
    )
    fields = [
        f"payload.{name}" if name in selected else f"CAST(NULL AS {dtype}) {name}"
        for name, dtype in types.items()
    ]
    return parsed.selectExpr(
        "* EXCEPT (payload)", *fields, "payload IS NOT NULL AS readable"
    )


def decode_posts(messages: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Add a post's typed fields to each message. Malformed fields become null instead of failing the query.

    The new columns are ``username``, ``text``, ``hashtag``, ``likes``, ``event_time`` (whole seconds),
    ``raw_timestamp`` (the timestamp as sent), ``sensitive`` and ``readable``. As with all decoders, pass ``only``
    to parse a subset of the JSON fields.
    """
    posts = _with_fields(messages, POST_PAYLOAD, only)
    likes = col("likes")
    millis = col("raw_timestamp")
    return posts.withColumnsRenamed(
        {"user": "username", "timestamp": "raw_timestamp"}
    ).withColumns(
        {
            "likes": when(is_integer(likes), likes.try_cast("int")),
            "event_time": when(
                is_integer(millis), from_epoch_millis(millis.try_cast("bigint"))
            ),
        }
    )


def decode_trends(
    messages: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Add ``hashtag``, ``post_count``, ``total_likes``, the window bounds and ``readable``."""
    bounds = {name: parse_instant(col(name)) for name in ("window_start", "window_end")}
    return _with_fields(messages, TREND_PAYLOAD, only).withColumns(bounds)


def decode_sentiments(
    messages: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Add ``username``, ``hashtag``, ``sentiment``, ``score``, ``text`` and ``readable``."""
    return _with_fields(messages, SENTIMENT_PAYLOAD, only).withColumnRenamed(
        "user", "username"
    )


def decode_alerts(
    messages: DataFrame, only: Collection[str] | None = None
) -> DataFrame:
    """Add ``username``, ``text``, ``raw_timestamp`` and ``readable``."""
    alerts = _with_fields(messages, ALERT_PAYLOAD, only)
    return alerts.withColumnsRenamed({"user": "username", "timestamp": "raw_timestamp"})


def _encode_message(key_col: str, *fields: Column | str) -> list[Column]:
    return [
        col(key_col).alias("msg_key"),
        to_json(struct(*fields), _JSON_WRITE_OPTIONS).alias("msg_value"),
    ]


def encode_trend_message() -> list[Column]:
    """Return ``msg_key`` and ``msg_value`` for a trending window. As with all encoders, null fields are omitted."""
    return _encode_message(
        "hashtag", "hashtag", "post_count", "total_likes", "window_start", "window_end"
    )


def encode_sentiment_message() -> list[Column]:
    """Return ``msg_key`` and ``msg_value`` for a labelled post."""
    return _encode_message(
        "username",
        col("username").alias("user"),
        "hashtag",
        "sentiment",
        "score",
        "text",
    )


def encode_alert_message() -> list[Column]:
    """Return ``msg_key`` and ``msg_value`` for an alert, preserving the post's raw timestamp."""
    user = col("username").alias("user")
    timestamp = col("raw_timestamp").alias("timestamp")
    return _encode_message("username", user, "text", timestamp)


def encode_post_message() -> list[Column]:
    """Return ``msg_key`` and ``msg_value`` for a typed post, with all fields as strings. Inverts ``decode_posts``."""
    return _encode_message(
        "username",
        col("username").alias("user"),
        "text",
        "hashtag",
        col("likes").cast("string").alias("likes"),
        unix_millis("event_time").cast("string").alias("timestamp"),
        col("sensitive").cast("string").alias("sensitive"),
    )


def encode_archive(archive: DataFrame) -> DataFrame:
    """Encode archived posts as post messages, using each post's first tag. The archive has no likes or flags."""
    posts = archive.withColumns(
        {
            "hashtag": get(array_compact("hashtags"), 0),
            "event_time": col("posted_at"),
            "likes": lit(None),
            "sensitive": lit(None),
        }
    )
    return posts.select("post_id", *encode_post_message())
