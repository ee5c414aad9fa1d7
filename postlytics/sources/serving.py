"""The seven sinks of the core streams, and their Parquet and relational table definitions."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from postlytics.schemas import (
    ALERTS_TOPIC,
    MAX_HASHTAG_LENGTH,
    MAX_USERNAME_LENGTH,
    SENTIMENT_TOPIC,
    TRENDS_TOPIC,
)
from postlytics.session import get_settings_by_prefix
from postlytics.sources.jdbc import Database, JdbcTable
from postlytics.sources.keyed import KeyedTable
from postlytics.sources.partitioning import TimePartitioning
from postlytics.sources.tables import AppendTable
from postlytics.sources.topics import FileTopic, KafkaTopic, Topic

DATABASE_SETTINGS = "spark.postlytics.jdbc."

TREND_ROW_SCHEMA = (
    "trend_id bigint, hashtag string, total_posts bigint, window_start timestamp, window_end timestamp, "
    "created_at timestamp"
)
_SENTIMENT_ROW_SCHEMA = (
    "analysis_id bigint, post_id bigint, username string, hashtag string, text string, sentiment string, "
    "score double, confidence double, scored_at timestamp, created_at timestamp"
)
_ALERT_ROW_SCHEMA = (
    "alert_id bigint, user_id string, username string, text string, alert_reason string, event_time timestamp, "
    "alerted_at timestamp, created_at timestamp"
)
_NOTIFICATION_SCHEMA = (
    "notification_id string, username string, text string, raw_timestamp string, event_time timestamp, "
    "subject string, body string"
)


@dataclass(frozen=True)
class TableNaming:
    """Naming convention for the serving tables and their columns in a database.

    ``id_column`` overrides the name of every row ID column; ``time_column`` overrides ``posted_at``, ``scored_at`` and
    ``alerted_at``. ``suffix`` is appended to every table name so that multiple deployments can share a database.
    """

    id_column: str | None = None
    time_column: str | None = None
    suffix: str = ""

    def for_one_run(self) -> TableNaming:
        """Return a copy with a unique table suffix to isolate a single run."""
        return replace(self, suffix=f"_{uuid.uuid4().hex[:12]}")

    def columns(self) -> dict[str, str]:
        """Map each configurable column to its name in the database."""
        id_names = {
            name: self.id_column or name
            for name in ("post_id", "trend_id", "analysis_id", "alert_id")
        }
        return id_names | {
            name: self.time_column or name
            for name in ("posted_at", "scored_at", "alerted_at")
        }


DEFAULT_NAMING = TableNaming()
DASHBOARD_NAMING = TableNaming("id", "timestamp")


@dataclass(frozen=True)
class StreamSinks:
    """Sinks for the trend, sentiment and alert streams."""

    trend_table: KeyedTable | JdbcTable
    sentiment_table: AppendTable | JdbcTable
    alert_table: AppendTable | JdbcTable
    trend_topic: Topic
    sentiment_topic: Topic
    alert_topic: Topic
    outbox: AppendTable

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> StreamSinks:
        """Create all seven sinks as Parquet under ``path``. Tables are partitioned by hour for dashboard queries."""

        def create_hourly_table(name: str, schema: str, time_col: str) -> AppendTable:
            # All rows in a batch have the same write time, so rebalancing would be a wasted shuffle.
            return AppendTable(
                spark,
                f"{path}/{name}",
                schema,
                TimePartitioning(time_col, "hour"),
                rebalance=False,
            )

        window_partitioning = TimePartitioning("window_start", "hour")
        return cls(
            trend_table=KeyedTable(
                spark,
                f"{path}/trending_hashtags",
                TREND_ROW_SCHEMA,
                ["hashtag", "window_start"],
                window_partitioning,
            ),
            sentiment_table=create_hourly_table(
                "sentiment_analysis", _SENTIMENT_ROW_SCHEMA, "scored_at"
            ),
            alert_table=create_hourly_table(
                "alert_events", _ALERT_ROW_SCHEMA, "alerted_at"
            ),
            trend_topic=FileTopic(spark, f"{path}/topics/{TRENDS_TOPIC}"),
            sentiment_topic=FileTopic(spark, f"{path}/topics/{SENTIMENT_TOPIC}"),
            alert_topic=FileTopic(spark, f"{path}/topics/{ALERTS_TOPIC}"),
            outbox=AppendTable(
                spark,
                f"{path}/outbox",
                _NOTIFICATION_SCHEMA,
                TimePartitioning("event_time", "day"),
            ),
        )

    def with_kafka(self, bootstrap_servers: str) -> StreamSinks:
        """Return a copy with the three topics backed by Kafka."""
        spark = self.outbox.spark
        return replace(
            self,
            trend_topic=KafkaTopic(spark, bootstrap_servers, TRENDS_TOPIC),
            sentiment_topic=KafkaTopic(spark, bootstrap_servers, SENTIMENT_TOPIC),
            alert_topic=KafkaTopic(spark, bootstrap_servers, ALERTS_TOPIC),
        )

    def with_database(
        self, database: Database, rejects_dir: str, naming: TableNaming = DEFAULT_NAMING
    ) -> StreamSinks:
        """Return a copy with the three tables backed by ``database``, which generates IDs and creation timestamps."""

        def build_jdbc_table(
            name: str, schema: str, columns: list[str], **options
        ) -> JdbcTable:
            rejects = AppendTable(database.spark, f"{rejects_dir}/{name}", schema)
            return JdbcTable(
                database,
                name + naming.suffix,
                columns,
                stored_as=naming.columns(),
                rejects=rejects,
                **options,
            )

        return replace(
            self,
            trend_table=build_jdbc_table(
                "trending_hashtags",
                TREND_ROW_SCHEMA,
                ["hashtag", "total_posts", "window_start", "window_end"],
                row_id="trend_id",
                time="window_start",
                keys=["hashtag", "window_start"],
                max_lengths={"hashtag": MAX_HASHTAG_LENGTH},
            ),
            sentiment_table=build_jdbc_table(
                "sentiment_analysis",
                _SENTIMENT_ROW_SCHEMA,
                ["text", "sentiment", "confidence", "scored_at"],
                row_id="analysis_id",
                time="scored_at",
            ),
            alert_table=build_jdbc_table(
                "alert_events",
                _ALERT_ROW_SCHEMA,
                ["username", "text", "alert_reason", "alerted_at"],
                row_id="alert_id",
                time="alerted_at",
                max_lengths={"username": MAX_USERNAME_LENGTH},
            ),
        )


def create_serving_tables(
    database: Database, naming: TableNaming = DEFAULT_NAMING
) -> None:
    """Create the four relational serving tables if they do not exist, each with an index on its time column."""
    column_names = naming.columns()
    text_type = database.long_text

    def build_varchar_ddl(name: str, max_length: int) -> str:
        if not database.is_derby:
            return f"{name} VARCHAR({max_length})"
        # Derby measures VARCHAR length in UTF-16 code units, and an emoji takes two.
        return f"{name} VARCHAR({2 * max_length}) CHECK (code_points({name}) <= {max_length})"

    author_columns = [
        build_varchar_ddl(name, MAX_USERNAME_LENGTH) for name in ("user_id", "username")
    ]
    table_definitions = {
        ("raw_posts", "post_id", "posted_at"): [
            *author_columns,
            f"text {text_type}, hashtags {text_type if database.is_derby else 'TEXT[]'}",
        ],
        ("trending_hashtags", "trend_id", "window_start"): [
            build_varchar_ddl("hashtag", MAX_HASHTAG_LENGTH),
            "total_posts BIGINT, window_end TIMESTAMP",
        ],
        ("sentiment_analysis", "analysis_id", "scored_at"): [
            f"post_id BIGINT, text {text_type}, sentiment VARCHAR(20), confidence DOUBLE PRECISION"
        ],
        ("alert_events", "alert_id", "alerted_at"): [
            *author_columns,
            f"text {text_type}, alert_reason VARCHAR(255)",
        ],
    }
    statements = []
    if database.is_derby and not database.number(
        "SELECT COUNT(*) FROM sys.sysaliases WHERE alias = 'CODE_POINTS'"
    ):
        statements.append(
            "CREATE FUNCTION code_points(content VARCHAR(32000)) RETURNS INT LANGUAGE JAVA PARAMETER STYLE JAVA "
            "NO SQL DETERMINISTIC RETURNS NULL ON NULL INPUT EXTERNAL NAME 'com.ibm.icu.text.UTF16.countCodePoint'"
        )
    for (base_name, id_col, default_time_col), columns in table_definitions.items():
        table_name = base_name + naming.suffix
        time_col = column_names.get(default_time_col, default_time_col)
        if not database.has_table(table_name):
            statements += [
                f"CREATE TABLE {table_name} ({column_names[id_col]} BIGINT GENERATED ALWAYS AS IDENTITY PRIMARY KEY, "
                f"{', '.join(columns)}, {time_col} TIMESTAMP DEFAULT CURRENT_TIMESTAMP, "
                "created_at TIMESTAMP NOT NULL DEFAULT CURRENT_TIMESTAMP)",
                f"CREATE INDEX {table_name}_by_time ON {table_name} ({time_col})",
            ]
    database.execute(*statements)


def get_configured_database(spark: SparkSession) -> Database | None:
    """The database at ``spark.postlytics.jdbc.url``, if that is set.

    All other settings with that prefix, such as ``user`` and ``password``, are connection properties.
    """
    properties = get_settings_by_prefix(spark, DATABASE_SETTINGS)
    url = properties.pop("url", None)
    return Database(spark, url, properties) if url else None


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database in the driver JVM, with no server required.

    Other processes cannot connect to it, so it only works in local mode.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {DATABASE_SETTINGS}url to a database that every executor can reach."
        )
    # Stop Derby from writing a log file to the working directory. Errors are still raised as exceptions.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(
        spark, f"jdbc:derby:memory:postlytics{uuid.uuid4().hex};create=true"
    )
