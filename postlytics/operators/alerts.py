"""Alert generation for decoded posts, and alert reports for moderators."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_min,
    array_remove,
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    inline,
    isnotnull,
    lag,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    to_json,
    transform,
    unix_seconds,
    when,
    zeroifnull,
)

from postlytics.functions.alerts import (
    ALERT_REASON,
    NOTIFICATION_SUBJECT,
    SENSITIVE_PHRASES,
    is_alert,
    is_flagged,
    notification_body,
)
from postlytics.functions.clock import period_index
from postlytics.functions.sentiment import DEFAULT_LEXICON, Lexicon, sentiment_score
from postlytics.functions.text import extract_mentions, strip_accents
from postlytics.operators.skew import salted_join
from postlytics.sources.scratch import ScratchSpace


def raise_alerts(
    posts: DataFrame, phrases: Sequence[str] = SENSITIVE_PHRASES
) -> DataFrame:
    """Filter a batch or stream to sensitive posts and add ``alert_reason``."""
    return posts.where(is_alert(phrases)).withColumn("alert_reason", lit(ALERT_REASON))


def with_notification_id(alerts: DataFrame) -> DataFrame:
    """Add a deterministic ``notification_id`` that is stable across runs and redeliveries of a post."""
    natural_key = to_json(array("username", "text", "raw_timestamp"))
    return alerts.withColumn("notification_id", sha2(natural_key, 256))


def with_notification_text(alerts: DataFrame) -> DataFrame:
    """Add the notification ``subject`` and ``body``."""
    return alerts.withColumns(
        {"subject": lit(NOTIFICATION_SUBJECT), "body": notification_body()}
    )


def find_missed_alerts(
    posts: DataFrame, phrases: Sequence[str] = SENSITIVE_PHRASES
) -> DataFrame:
    """Return posts that raise no alert but contain a ``phrase`` after normalizing accents and whitespace."""

    def normalize(phrase: str) -> str:
        decomposed = unicodedata.normalize("NFD", " ".join(phrase.lower().split()))
        return "".join(
            char
            for char in decomposed
            if not unicodedata.category(char).startswith("M")
        )

    non_alerts = posts.where(isnotnull("text") & ~is_alert(phrases))
    normalized = non_alerts.withColumn(
        "folded", regexp_replace(strip_accents("text"), r"[\s\xA0]+", " ")
    )
    matched = array_min(
        array(
            *[
                when(col("folded").contains(normalize(phrase)), phrase)
                for phrase in phrases
            ]
        )
    )
    # Exploding drops posts without a match; a filter would make the optimizer normalize every text twice.
    phrase = explode(array_compact(array(matched))).alias("phrase")
    return normalized.select("message_id", "username", "text", phrase)


def trigger_counts(
    posts: DataFrame, phrases: Sequence[str] = SENSITIVE_PHRASES
) -> DataFrame:
    """Count alerts, alerts with no other trigger, and distinct authors for the flag and for each phrase."""
    triggers = {
        "flag": is_flagged(),
        **{phrase: lower("text").contains(phrase) for phrase in phrases},
    }
    fired_triggers = array_compact(
        array(*[when(condition, name) for name, condition in triggers.items()])
    )
    alert_triggers = (
        raise_alerts(posts, phrases)
        .select("username", fired_triggers.alias("fired"))
        .select(
            "username",
            (array_size("fired") == 1).alias("sole"),
            explode("fired").alias("trigger_name"),
        )
    )
    all_triggers = posts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(triggers))).alias("trigger_name")
    )
    return (
        alert_triggers.unionByName(all_triggers, allowMissingColumns=True)
        .groupBy("trigger_name")
        .agg(
            count("sole").alias("alert_count"),
            count_if("sole").alias("sole_count"),
            count_distinct("username").alias("author_count"),
        )
    )


def author_context(
    posts: DataFrame,
    scratch: ScratchSpace,
    lookback_seconds: int = 1800,
    phrases: Sequence[str] = SENSITIVE_PHRASES,
    lexicon: Lexicon = DEFAULT_LEXICON,
) -> DataFrame:
    """For each alert, count its author's posts, negative posts and alerts in the preceding lookback window.

    Posts are pre-aggregated per author and second, then split into overlapping time buckets of twice the
    lookback. This bounds each window partition to one row per second of a bucket, however active the author is.
    """
    classified = scratch.keep(
        posts.where("text IS NOT NULL").select(
            "message_id",
            "username",
            unix_seconds("event_time").alias("second"),
            (sentiment_score("text", lexicon) < 0).alias("is_negative"),
            is_alert(phrases).alias("is_alert"),
        )
    )
    count_exprs = {
        "prior_posts": count("*"),
        "prior_negative": count_if("is_negative"),
        "prior_alerts": count_if("is_alert"),
    }
    counts_per_second = (
        classified.where("username IS NOT NULL AND second IS NOT NULL")
        .groupBy("username", "second")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max("message_id").alias("last_id"),
        )
    )

    time_bucket = floor(col("second") / lookback_seconds)
    author_window = Window.partitionBy("username", "stretch").orderBy("second")
    preceding_frame = author_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = author_window.rangeBetween(
        Window.unboundedPreceding, -lookback_seconds - 1
    )
    within_lookback = (
        col("second") - lag("second").over(author_window) <= lookback_seconds
    )
    contexts = (
        counts_per_second.withColumn(
            "stretch", explode(array(time_bucket, time_bucket + 1))
        )
        .select(
            "username",
            "second",
            ((col("stretch") == time_bucket) & (col("prior_alerts") > 0)).alias(
                "is_needed"
            ),
            *[
                (
                    F.sum(name).over(preceding_frame)
                    - zeroifnull(F.sum(name).over(expired_frame))
                ).alias(name)
                for name in count_exprs
            ],
            when(within_lookback, lag("last_id").over(author_window)).alias(
                "previous_message_id"
            ),
        )
        .where("is_needed")
    )
    return salted_join(
        classified.where("is_alert"), contexts, ["username", "second"], "left"
    ).select(
        "message_id",
        *[zeroifnull(name).alias(name) for name in count_exprs],
        "previous_message_id",
    )


def alerts_and_mentions(
    posts: DataFrame, phrases: Sequence[str] = SENSITIVE_PHRASES
) -> DataFrame:
    """Return one row for the author ``account`` of each alert, and one for each other account that a post mentions."""

    def make_event(account: Column, alert: bool) -> Column:
        return struct(account.alias("account"), lit(alert).alias("is_alert"))

    author = lower("username")
    mentions = transform(
        array_remove(extract_mentions("text"), author),
        lambda account: make_event(account, False),
    )
    events = array_compact(
        array_append(mentions, when(is_alert(phrases), make_event(author, True)))
    )
    valid_posts = posts.where(
        "username IS NOT NULL AND text IS NOT NULL AND event_time IS NOT NULL"
    )
    return valid_posts.select("message_id", "event_time", inline(events))


def first_mentions(mentions: DataFrame) -> DataFrame:
    """Deduplicate to the first mention per account and second, since only that one can be a first response."""
    return mentions.groupBy("account", "event_time").agg(
        F.min("message_id").alias("message_id")
    )


def first_responses(
    alerts: DataFrame, mentions: DataFrame, max_wait_seconds: int = 600
) -> DataFrame:
    """As-of join each materialized alert to the earliest later mention of its account within ``max_wait_seconds``.

    Both sides have ``message_id``, ``account`` and ``event_time``; the result adds ``response_message_id`` and
    ``wait_seconds``. As in :func:`author_context`, a window partition holds one row per second of a short time bucket.
    """
    second = unix_seconds("event_time")
    time_bucket = period_index("event_time", max_wait_seconds)
    alert_events = alerts.select(
        "account",
        "event_time",
        time_bucket.alias("stretch"),
        lit(True).alias("has_alert"),
    )
    mention_events = mentions.withColumn(
        "stretch", explode(array(time_bucket, time_bucket - 1))
    )
    events_per_second = (
        alert_events.unionByName(mention_events, allowMissingColumns=True)
        .groupBy("account", "stretch", "event_time")
        .agg(
            F.min("message_id").alias("mention_id"),
            bool_or("has_alert").alias("has_alert"),
        )
    )
    desc_window = Window.partitionBy("account", "stretch").orderBy(desc("event_time"))
    mention = when(
        isnotnull("mention_id"), struct(second.alias("second"), "mention_id")
    )
    wait_seconds = col("next.second") - second
    responses = (
        events_per_second.withColumn(
            "next",
            F.min(mention).over(desc_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .where(col("has_alert") & (wait_seconds <= max_wait_seconds))
        .select("account", "event_time", "next.mention_id", wait_seconds)
        .toDF("account", "event_time", "response_message_id", "wait_seconds")
    )
    return salted_join(alerts, responses, ["account", "event_time"], "left")
