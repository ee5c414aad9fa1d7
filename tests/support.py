"""Helpers for building test inputs and comparing results. All posts and names in the tests are synthetic."""

import json
import math
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postlytics.operators.messages import decode_posts
from postlytics.schemas import MESSAGE, STORED_TABLES
from postlytics.sources.tables import new_write_id
from postlytics.sources.topics import FileTopic
from postlytics.streaming.runner import StreamSettings, supervise_queries

START = datetime(2025, 3, 1, tzinfo=UTC)


def timestamp_at(seconds):
    """Return the timestamp ``seconds`` seconds after ``START``."""
    return START + timedelta(seconds=seconds)


def post(
    text="hola",
    user="ana",
    hashtag="#x",
    second=0,
    likes="1",
    sensitive="false",
    **fields,
):
    """Build the JSON payload of a post with an event time ``second`` seconds after ``START``."""
    millis = str(int(timestamp_at(second).timestamp() * 1000))
    base_fields = {
        "user": user,
        "text": text,
        "hashtag": hashtag,
        "likes": likes,
        "timestamp": millis,
    }
    return json.dumps({**base_fields, "sensitive": sensitive, **fields})


def arrow_table(schema, records):
    """Build an Arrow table from a Spark DDL ``schema``. Records are tuples or dicts; dicts may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        (
            record
            if isinstance(record, dict)
            else dict(zip(arrow_schema.names, record, strict=True))
        )
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def write_tables(data_dir, tables):
    """Write the records of each stored table to a Parquet file in ``data_dir``."""
    for name, records in tables.items():
        pq.write_table(
            arrow_table(STORED_TABLES[name], records), data_dir / f"{name}.parquet"
        )


def make_df(spark, schema, records):
    """Build a DataFrame from ``records``; ``schema`` is a DDL string or the name of a stored table."""
    return spark.createDataFrame(
        arrow_table(STORED_TABLES.get(schema, schema), records)
    )


def make_messages(spark, payloads, first_id=0, arrival=0):
    """Build a DataFrame of consecutive messages that all arrive ``arrival`` seconds after ``START``."""
    indexed_payloads = enumerate(payloads, first_id)
    return make_df(
        spark,
        MESSAGE,
        [
            (offset, 0, offset, timestamp_at(arrival), None, payload)
            for offset, payload in indexed_payloads
        ],
    )


def make_posts(spark, payloads):
    return decode_posts(make_messages(spark, payloads))


def rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, optionally selecting only ``columns``."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    records = zip(*[column.to_pylist() for column in table.columns], strict=True)
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def get_file_mtimes(directory):
    """Map every file under ``directory`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def count_rows_written(directory, since):
    """Count the rows in Parquet files added or modified after ``since``, a :func:`get_file_mtimes` snapshot."""
    changed_files = get_file_mtimes(directory).items() - since.items()
    return sum(
        pq.read_metadata(path).num_rows
        for path, _ in changed_files
        if path.suffix == ".parquet"
    )


def count_spark_jobs(spark, action):
    """Call ``action`` and return the number of Spark jobs it triggers."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))


class PostTopicHarness:
    """A post topic that tests populate incrementally, with a checkpoint directory for the jobs that consume it."""

    def __init__(self, spark, base_dir):
        self.topic = FileTopic(spark, f"{base_dir}/posts")
        self.settings = StreamSettings.replay(f"{base_dir}/checkpoints")
        self._sent = 0

    def send(self, payloads, arrival=0):
        self.deliver(make_messages(self.topic.spark, payloads, self._sent, arrival))
        self._sent += len(payloads)

    def deliver(self, batch_df):
        self.topic.log.append(batch_df.coalesce(2), new_write_id())

    def run(self, start, output, **options):
        """Run a streaming job from its checkpoint until the topic is drained, and return its query."""
        query = start(self.topic, output, self.settings, **options)
        supervise_queries([query])
        return query


def run_sql(data_dir, statement, **dataframes):
    """Run a DuckDB ``statement`` over the stored tables and the named DataFrames, and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in STORED_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(statement).to_arrow_table()


def fetch_sql_row(data_dir, statement, **dataframes):
    """Return the single result row of :func:`run_sql` as a tuple."""
    (record,) = run_sql(data_dir, statement, **dataframes).to_pylist()
    return tuple(record.values())


def assert_matches_sql(df, data_dir, statement):
    """Assert that ``df`` has the SQL result's columns and rows, including duplicates; floats use a tolerance."""
    actual, expected = df.toArrow(), run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    actual, expected = _normalize_rows(actual), _normalize_rows(expected)
    assert Counter(exact for exact, _ in actual) == Counter(
        exact for exact, _ in expected
    )
    for (exact, actual_floats), (_, expected_floats) in zip(
        actual, expected, strict=True
    ):
        pairs = zip(actual_floats, expected_floats, strict=True)
        assert all(
            math.isclose(*pair, rel_tol=1e-9, abs_tol=1e-12) for pair in pairs
        ), (exact, actual_floats, expected_floats)


def _normalize_rows(table):
    """Return the rows as sorted pairs of (repr of the non-float values, list of the float values)."""
    exact = [[] for _ in range(len(table))]
    floats = [[] for _ in range(len(table))]
    for column in table.columns:
        values = (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for row_index, value in enumerate(values):
            if pa.types.is_floating(column.type):
                floats[row_index].append(math.inf if value is None else value)
            else:
                exact[row_index].append(value)
    return sorted(zip(map(repr, exact), floats, strict=True))
