"""Spark session setup shared by the CLI, tests and ad-hoc use."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Adaptive query execution splits skewed partitions in rebalanced writes and unsalted joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark's default, INT96, has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of each expression dominates planning time for short micro-batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MIN_CLUSTER_CORES = 200


def build_session(
    app_name: str = "postlytics",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for these jobs; without ``master``, ``spark-submit`` decides where it runs."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix stripped."""
    return {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }


@contextmanager
def using_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_node(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the local disk."""
    return spark.sparkContext.master.startswith("local")


def estimate_total_cores(spark: SparkSession) -> int:
    """Estimate cores for sizing a long-running job. Clusters use a minimum, as executors may not have started yet."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_single_node(spark) else max(cores, _MIN_CLUSTER_CORES)
