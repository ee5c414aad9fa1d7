"""Readers for the tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlytics.schemas import STORED_SINKS, STORED_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`postlytics.schemas.STORED_TABLES` with its declared schema."""
    return spark.read.schema(STORED_TABLES[name]).parquet(table_path(data_dir, name))


def read_sinks(
    spark: SparkSession, data_dir: str
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Read the stored topic messages and the serving table for each product."""
    return {
        product: (
            read_table(spark, data_dir, topic),
            read_table(spark, data_dir, table),
        )
        for product, (topic, table) in STORED_SINKS.items()
    }
