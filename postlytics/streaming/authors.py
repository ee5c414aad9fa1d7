"""Per-author streaming jobs: sessions, notification cooldowns, negative streaks and alert responses.

A per-key stateful function would process all of an author's rows in one task, causing skew when a single bot
can produce a third of all rows. The order-dependent jobs here instead store a few state rows per author in a
table next to their checkpoint, and union them with the next batch before applying distributed operators.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from postlytics.functions.clock import DAY, EPOCH, HOUR, period_index
from postlytics.operators.alerts import (
    alerts_and_mentions,
    first_mentions,
    first_responses,
    raise_alerts,
)
from postlytics.operators.authors import (
    SESSION_GAP_SECONDS,
    STREAK_LENGTH,
    flag_negative_posts,
    negative_streaks,
    open_streaks,
    partial_sessions,
    merge_sessions,
)
from postlytics.operators.cooldown import apply_cooldown
from postlytics.sources.keyed import KeyedTable
from postlytics.sources.partitioning import HashPartitioning, TimePartitioning
from postlytics.sources.scratch import ScratchSpace
from postlytics.sources.tables import AppendTable, SnapshotTable
from postlytics.sources.topics import Topic
from postlytics.streaming.core import ALERT_FIELDS, DEFAULT_RULES, StreamRules
from postlytics.streaming.runner import Batch, StreamSettings, start_job

_ARRIVAL_SCHEMA = "message_id bigint, username string, arrived_at timestamp"
_ACCOUNT_EVENT_SCHEMA = "message_id bigint, account string, event_time timestamp"
_BY_EVENT_HOUR = TimePartitioning("event_time", "hour")


def session_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for :func:`start_sessions`, partitioned by session end so reads can prune old days."""
    schema = "username string, first_post_at timestamp, last_post_at timestamp, post_count bigint, total_likes bigint"
    return KeyedTable(
        spark,
        path,
        schema,
        ["username", "last_post_at"],
        TimePartitioning("last_post_at", "day"),
    )


def start_sessions(
    source: Topic,
    table: KeyedTable,
    settings: StreamSettings,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain one row per session, merging each batch's posts with their authors' adjacent sessions.

    Spark's session windows either drop late posts or rewrite all sessions on every batch. This job accepts
    arbitrarily late posts, which may merge two existing sessions into one.
    """

    def transform(posts: DataFrame) -> DataFrame:
        return posts.select("username", "event_time", "likes").dropna(
            subset=["username", "event_time"]
        )

    def write_batch(batch: Batch) -> None:
        min_event_seconds = batch.rows.agg(unix_seconds(F.min("event_time"))).first()[0]
        lookback_start = EPOCH + timedelta(seconds=min_event_seconds - gap_seconds)
        with ScratchSpace(source.spark) as scratch:
            existing = scratch.keep(
                table.read_since(
                    lookback_start, among=batch.rows.select("username").distinct()
                )
            )
            batch_sessions = partial_sessions(batch.rows, gap_seconds).select(
                existing.columns
            )
            merged = scratch.keep(
                merge_sessions(existing.union(batch_sessions), gap_seconds)
            )
            superseded = existing.join(
                merged, ["username", "last_post_at"], "left_anti"
            )
            table.upsert(merged.subtract(existing), batch.write_id, deleted=superseded)

    return start_job(
        "sessions",
        source,
        settings,
        transform,
        write_batch,
        fields=("user", "likes", "timestamp"),
    )


def cooldown_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table for :func:`start_cooldown`."""
    return AppendTable(
        spark,
        path,
        "message_id bigint, username string, notified boolean, covered_by bigint",
    )


def start_cooldown(
    source: Topic,
    table: AppendTable,
    settings: StreamSettings,
    rules: StreamRules = DEFAULT_RULES,
    pause_seconds: int = 600,
) -> StreamingQuery:
    """Record every alert, marking at most one per author and cooldown period as notified."""
    state_table = SnapshotTable(
        source.spark, settings.path("cooldown", "pauses"), _ARRIVAL_SCHEMA
    )

    def transform(posts: DataFrame) -> DataFrame:
        return raise_alerts(posts, rules.phrases).select(state_table.schema.names)

    def write_batch(batch: Batch) -> None:
        active_cooldowns = state_table.read(before=batch.number)
        with ScratchSpace(source.spark) as scratch:
            decisions = scratch.keep(
                apply_cooldown(
                    active_cooldowns.unionByName(batch.rows), scratch, pause_seconds
                )
            )
            table.append(
                decisions.join(active_cooldowns, "message_id", "left_anti"),
                batch.write_id,
            )

            expiry_cutoff = batch.rows.agg(
                unix_seconds(F.min("arrived_at")) - pause_seconds
            ).scalar()
            notifications = decisions.where("notified AND username IS NOT NULL")
            latest = notifications.groupBy("username").agg(
                F.max(struct("arrived_at", "message_id")).alias("notice")
            )
            unexpired = latest.select("username", "notice.*").where(
                unix_seconds("arrived_at") >= expiry_cutoff
            )
            state_table.replace(unexpired, version=batch.number)

    return start_job(
        "cooldown",
        source,
        settings,
        transform,
        write_batch,
        in_order=True,
        fields=ALERT_FIELDS,
    )


def streak_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table for :func:`start_negative_streaks`."""
    return AppendTable(
        spark,
        path,
        "message_id bigint, username string, first_message_id bigint, raised_at timestamp",
    )


def start_negative_streaks(
    source: Topic,
    table: AppendTable,
    settings: StreamSettings,
    rules: StreamRules = DEFAULT_RULES,
    length: int = STREAK_LENGTH,
) -> StreamingQuery:
    """Emit one warning when an author writes ``length`` consecutive negative posts."""
    schema = "username string, posts array<struct<message_id bigint, arrived_at timestamp, is_negative boolean>>"
    state_table = KeyedTable(
        source.spark,
        settings.path("streaks", "open"),
        schema,
        ["username"],
        HashPartitioning("username", 1),
    )

    def transform(posts: DataFrame) -> DataFrame:
        return flag_negative_posts(posts, rules.lexicon)

    def write_batch(batch: Batch) -> None:
        # State is committed last, so a retried batch can be skipped if its state is already written.
        if state_table.ends_with(batch.write_id):
            return
        with ScratchSpace(source.spark) as scratch:
            old_state = scratch.keep(
                state_table.read(among=batch.rows.select("username").distinct())
            )
            previous_posts = old_state.select("username", inline("posts"))
            posts = batch.rows.unionByName(previous_posts)
            streaks = negative_streaks(posts, scratch, length)
            table.append(
                streaks.join(previous_posts, "message_id", "left_anti"), batch.write_id
            )

            posts_agg = collect_list(
                struct("message_id", "arrived_at", "is_negative")
            ).alias("posts")
            new_state = scratch.keep(
                open_streaks(posts, length).groupBy("username").agg(posts_agg)
            )
            state_table.upsert(
                new_state,
                batch.write_id,
                deleted=old_state.join(new_state, "username", "left_anti"),
            )

    return start_job(
        "streaks",
        source,
        settings,
        transform,
        write_batch,
        in_order=True,
        fields=("user", "text"),
    )


def response_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table for :func:`start_alert_responses`."""
    schema = f"{_ACCOUNT_EVENT_SCHEMA}, response_message_id bigint, wait_seconds bigint"
    return KeyedTable(spark, path, schema, ["account", "message_id"], _BY_EVENT_HOUR)


def start_alert_responses(
    source: Topic,
    table: KeyedTable,
    settings: StreamSettings,
    rules: StreamRules = DEFAULT_RULES,
    max_wait_seconds: int = 600,
) -> StreamingQuery:
    """Upsert each alert with the first subsequent post that mentions its author, regardless of arrival order.

    An alert is written immediately and updated when a mention within its window arrives. An outer stream-stream
    join would delay unmatched alerts until the watermark passes, and would pair all of a bot's alerts and mentions.
    """
    if not 0 < max_wait_seconds <= DAY:
        raise ValueError("The waiting time must be between a second and a day.")
    mention_log = AppendTable(
        source.spark,
        settings.path("responses", "mentions"),
        _ACCOUNT_EVENT_SCHEMA,
        _BY_EVENT_HOUR,
    )
    event_columns = mention_log.schema.names
    period = period_index("event_time", max_wait_seconds)

    def read_nearby_events(
        event_table: KeyedTable | AppendTable, events: DataFrame, direction: int
    ) -> DataFrame:
        """Read rows that match ``events`` by account, in the same period or the adjacent one in ``direction``."""
        if not event_table.folder.exists():
            return event_table.read().select(event_columns)
        bound = timestamp_seconds(
            unix_seconds("event_time") + direction * max_wait_seconds
        )
        hours = events.select(
            explode(
                sequence(period_index("event_time", HOUR), period_index(bound, HOUR))
            ).alias("no")
        )
        partitions = event_table.partitions_of(
            hours.select(timestamp_seconds(col("no") * HOUR).alias("event_time"))
        )
        join_keys = events.select(
            "account", explode(array(period, period + direction)).alias("period")
        ).distinct()
        candidates = event_table.read(
            partitions, among=join_keys.select("account")
        ).select(*event_columns, period.alias("period"))
        return candidates.join(join_keys, join_keys.columns, "left_semi").select(
            event_columns
        )

    def write_batch(batch: Batch) -> None:
        with ScratchSpace(source.spark) as scratch:
            new_alerts = batch.rows.where("is_alert").select(event_columns)
            new_mentions = scratch.keep(
                first_mentions(batch.rows.where("NOT is_alert"))
            )
            alerts = scratch.keep(
                read_nearby_events(table, new_mentions, -1)
                .unionByName(new_alerts)
                .distinct()
            )
            mentions = read_nearby_events(mention_log, alerts, +1).unionByName(
                new_mentions
            )
            table.upsert(
                first_responses(alerts, mentions, max_wait_seconds), batch.write_id
            )
            mention_log.append(new_mentions, batch.write_id)

    def transform(posts: DataFrame) -> DataFrame:
        return alerts_and_mentions(posts, rules.phrases)

    return start_job(
        "responses", source, settings, transform, write_batch, fields=ALERT_FIELDS
    )
