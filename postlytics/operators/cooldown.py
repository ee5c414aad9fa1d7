"""Rate-limit notifications to one per author per cooldown period.

Whether an alert triggers a notification depends on the last notified alert, so an author's alerts form a chain. The
chain is resolved by pointer jumping, which keeps even a bot's alerts distributed across the cluster. A batch that
spans less than one cooldown period needs no iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from postlytics.functions.clock import MICROS_PER_SECOND
from postlytics.operators.ordering import as_of_join, with_running_max
from postlytics.operators.skew import salted_join
from postlytics.sources.scratch import ScratchSpace


def apply_cooldown(
    alerts: DataFrame, scratch: ScratchSpace, cooldown_seconds: int = 600
) -> DataFrame:
    """Add ``notified`` and ``covered_by``, the ID of the author's last notified alert, to each alert.

    An alert triggers a notification unless it arrives less than ``cooldown_seconds`` after its author's last
    notified alert. Alerts without an author are never suppressed. ``alerts`` must have ``message_id``,
    ``username`` and ``arrived_at``, and is read several times.
    """
    cooldown_micros = cooldown_seconds * MICROS_PER_SECOND
    alert_times = alerts.select(
        "message_id", "username", unix_micros("arrived_at").alias("micros")
    )
    covered = _cover_by_pointer_jumping(
        alert_times.where("username IS NOT NULL"), cooldown_micros, scratch
    )
    anonymous = alert_times.where("username IS NULL").withColumn(
        "covered_by", col("message_id")
    )
    return covered.unionByName(anonymous).select(
        "message_id",
        "username",
        timestamp_micros("micros").alias("arrived_at"),
        (col("covered_by") == col("message_id")).alias("notified"),
        "covered_by",
    )


def _cover_by_pointer_jumping(
    alerts: DataFrame, cooldown_micros: int, scratch: ScratchSpace
) -> DataFrame:
    # Point each alert to the author's first alert at or after the end of the cooldown it would start.
    successors = alerts.select(
        "username",
        (-col("micros")).alias("at"),
        bitwise_not("message_id").alias("precedence"),
        col("message_id").alias("match"),
    )
    cooldown_ends = alerts.withColumn("at", -(col("micros") + cooldown_micros))
    next_eligible = as_of_join(
        cooldown_ends, successors, ["username"], "message_id", scratch
    )
    pointers = scratch.keep(
        next_eligible.where("match IS NOT NULL").selectExpr(
            "message_id", "match AS target"
        )
    )

    # When each pointer spans 2^k notifications, the first 2^k notifications of a chain yield the next 2^k.
    first_alert_id = min_by("message_id", struct("micros", "message_id")).alias(
        "message_id"
    )
    notified = alerts.groupBy("username").agg(first_alert_id).drop("username")
    while not pointers.isEmpty():
        notified = scratch.keep(
            notified.union(notified.join(pointers, "message_id").select("target"))
        )
        next_hops = pointers.selectExpr("message_id AS target", "target AS further")
        pointers = scratch.keep(
            salted_join(pointers, next_hops, ["target"]).selectExpr(
                "message_id", "further AS target"
            )
        )

    flagged = alerts.join(
        notified.withColumn("is_notified", lit(True)), "message_id", "left"
    ).withColumn("notice", when(col("is_notified"), struct("micros", "message_id")))
    covered = with_running_max(
        flagged,
        ["username"],
        ["micros", "message_id"],
        "notice",
        "last_notice",
        scratch,
    )
    return covered.select(
        *alerts.columns, col("last_notice.message_id").alias("covered_by")
    )
