"""Core streaming jobs that write trends, sentiment and alerts to tables and topics, plus the notification outbox."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    lit,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from postlytics.functions.alerts import SENSITIVE_PHRASES
from postlytics.functions.sentiment import DEFAULT_LEXICON, Lexicon
from postlytics.operators.alerts import (
    raise_alerts,
    with_notification_id,
    with_notification_text,
)
from postlytics.operators.messages import (
    encode_alert_message,
    encode_sentiment_message,
    encode_trend_message,
)
from postlytics.operators.sentiment import label_posts
from postlytics.operators.trends import (
    DEFAULT_RULE,
    WINDOW_KEY,
    TrendRule,
    trending_windows,
    with_event_time_watermark,
)
from postlytics.sources.jdbc import JdbcTable
from postlytics.sources.serving import StreamSinks
from postlytics.sources.tables import AppendTable
from postlytics.sources.topics import FileTopic, Topic, count_cached_rows_per_task
from postlytics.streaming.runner import (
    Batch,
    StreamSettings,
    start_job,
    supervise_queries,
)


@dataclass(frozen=True)
class StreamRules:
    """Detection rules for the core streams.

    Without ``lateness_seconds`` there is no watermark: late posts always count and window state is never evicted.
    ``stamp_with_arrival`` timestamps table rows with the message's arrival time instead of processing time, as
    required when replaying old messages.
    """

    trend: TrendRule = DEFAULT_RULE
    lateness_seconds: int | None = None
    lexicon: Lexicon = DEFAULT_LEXICON
    phrases: Sequence[str] = SENSITIVE_PHRASES
    stamp_with_arrival: bool = False

    def write_time(self) -> Column:
        return col("arrived_at") if self.stamp_with_arrival else current_timestamp()


DEFAULT_RULES = StreamRules()

# The JSON fields of a post that each rule reads.
TREND_FIELDS = ("hashtag", "likes", "timestamp")
SENTIMENT_FIELDS = ("user", "text", "hashtag")
ALERT_FIELDS = ("user", "text", "timestamp", "sensitive")


def to_alert_table_rows(alerts: DataFrame, alerted_at: Column) -> DataFrame:
    """Map alerts to the alert table schema. The message ID is the alert ID, so IDs are stable across retries."""
    return alerts.select(
        col("message_id").alias("alert_id"),
        lit(None).cast("string").alias("user_id"),
        "username",
        "text",
        "alert_reason",
        "event_time",
        alerted_at.alias("alerted_at"),
        current_timestamp().alias("created_at"),
    )


def _append(table: AppendTable | JdbcTable, batch: Batch, df: DataFrame) -> None:
    table.append(df, batch.write_id)
    if batch.is_time_to_compact and isinstance(table, AppendTable):
        table.compact()


def _publish(
    topic: Topic, batch: Batch, message_columns: list[Column], record_id: Column
) -> None:
    messages = batch.rows.select(*message_columns, record_id.alias("record_id"))
    if isinstance(topic, FileTopic):
        topic.publish(
            messages,
            batch.write_id,
            batch.task_sizes or count_cached_rows_per_task(batch.rows),
        )
    else:
        topic.publish(messages, batch.write_id)


def start_trends(
    source: Topic,
    outputs: StreamSinks,
    settings: StreamSettings,
    rules: StreamRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert every changed trending window into the trend table and publish it to the trend topic."""
    drops_late_posts = rules.lateness_seconds is not None

    def transform(posts: DataFrame) -> DataFrame:
        if drops_late_posts:
            posts = with_event_time_watermark(posts, rules.lateness_seconds)
        return trending_windows(posts, rules.trend)

    def write_batch(batch: Batch) -> None:
        table_columns = {
            "trend_id": xxhash64(*WINDOW_KEY),
            "total_posts": col("post_count"),
            "created_at": current_timestamp(),
        }
        outputs.trend_table.upsert(
            batch.rows.withColumns(table_columns), batch.write_id
        )
        window_id = concat_ws("/", unix_seconds("window_start"), "hashtag")
        _publish(outputs.trend_topic, batch, encode_trend_message(), window_id)

    # The initial count runs in the tasks that update state, where per-task counting would use more memory.
    return start_job(
        "trends",
        source,
        settings,
        transform,
        write_batch,
        "update",
        drops_late_posts,
        TREND_FIELDS,
    )


def start_sentiment(
    source: Topic,
    outputs: StreamSinks,
    settings: StreamSettings,
    rules: StreamRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Label every post that has text, append it to the sentiment table and publish it."""

    def transform(posts: DataFrame) -> DataFrame:
        return label_posts(
            posts.select("message_id", "arrived_at", "username", "hashtag", "text"),
            rules.lexicon,
        )

    def write_batch(batch: Batch) -> None:
        table_columns = {
            "analysis_id": col("message_id"),
            "post_id": lit(None),
            "scored_at": rules.write_time(),
            "created_at": current_timestamp(),
        }
        _append(outputs.sentiment_table, batch, batch.rows.withColumns(table_columns))
        _publish(
            outputs.sentiment_topic,
            batch,
            encode_sentiment_message(),
            col("message_id"),
        )

    return start_job(
        "sentiment",
        source,
        settings,
        transform,
        write_batch,
        fields=SENTIMENT_FIELDS,
        count_by_task=True,
    )


def start_alerts(
    source: Topic,
    outputs: StreamSinks,
    settings: StreamSettings,
    rules: StreamRules = DEFAULT_RULES,
    notify: bool = False,
) -> StreamingQuery:
    """Append every sensitive post to the alert table and publish it; with ``notify``, also write to the outbox."""

    def write_batch(batch: Batch) -> None:
        _append(
            outputs.alert_table,
            batch,
            to_alert_table_rows(batch.rows, rules.write_time()),
        )
        _publish(outputs.alert_topic, batch, encode_alert_message(), col("message_id"))
        if notify:
            _write_notifications(outputs.outbox, batch)

    transform = partial(_build_alerts, rules)
    return start_job(
        "alerts",
        source,
        settings,
        transform,
        write_batch,
        fields=ALERT_FIELDS,
        count_by_task=True,
    )


def start_outbox(
    source: Topic,
    outputs: StreamSinks,
    settings: StreamSettings,
    rules: StreamRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append one notification per sensitive post to the outbox, dropping duplicates however late they arrive.

    This job sends nothing; a mailer reads the outbox and can use ``notification_id`` as an idempotency key.
    """
    write_batch = partial(_write_notifications, outputs.outbox)
    return start_job(
        "outbox",
        source,
        settings,
        partial(_build_alerts, rules),
        write_batch,
        fields=ALERT_FIELDS,
    )


def _build_alerts(rules: StreamRules, posts: DataFrame) -> DataFrame:
    return raise_alerts(posts, rules.phrases).select(
        "message_id",
        "arrived_at",
        "username",
        "text",
        "alert_reason",
        "event_time",
        "raw_timestamp",
    )


def _write_notifications(outbox: AppendTable, batch: Batch) -> None:
    """Append new notifications. Duplicates share an event time, so only the batch's day partitions are checked."""
    alerts = with_notification_id(batch.rows).dropDuplicates(["notification_id"])
    if outbox.folder.exists():
        existing_ids = outbox.read(outbox.partitions_of(batch.rows)).select(
            "notification_id"
        )
        alerts = alerts.join(
            existing_ids.join(alerts, "notification_id", "left_semi"),
            "notification_id",
            "left_anti",
        )
    _append(outbox, batch, with_notification_text(alerts))


CORE_JOBS = {
    "trends": start_trends,
    "sentiment": start_sentiment,
    "alerts": start_alerts,
    "outbox": start_outbox,
}


def start_streams(
    source: Topic,
    outputs: StreamSinks,
    settings: StreamSettings,
    rules: StreamRules,
    jobs: Sequence[str],
) -> Iterator[StreamingQuery]:
    """Start the named core streams in order. If both are requested, alerts and the outbox share one query."""
    for job in jobs:
        if job == "alerts":
            yield start_alerts(
                source, outputs, settings, rules, notify="outbox" in jobs
            )
        elif job != "outbox" or "alerts" not in jobs:
            yield CORE_JOBS[job](source, outputs, settings, rules)


def run_streams(
    source: Topic,
    outputs: StreamSinks,
    settings: StreamSettings,
    rules: StreamRules = DEFAULT_RULES,
    jobs: Sequence[str] = tuple(CORE_JOBS),
) -> None:
    """Run the named core streams concurrently until all finish; the first error stops them all."""
    supervise_queries(start_streams(source, outputs, settings, rules, jobs))
