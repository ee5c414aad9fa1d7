"""Tests for file-backed topics and Kafka topics, using a fake Spark Kafka connector."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from postlytics.sources.serving import StreamSinks
from postlytics.sources.topics import (
    FileTopic,
    KafkaTopic,
    count_cached_rows_per_task,
    open_topic,
)
from postlytics.streaming.core import start_sentiment
from postlytics.streaming.runner import StreamSettings, start_job, supervise_queries
from tests.support import (
    PostTopicHarness,
    timestamp_at,
    make_df,
    count_spark_jobs,
    post,
    rows,
)


def make_keyed_messages(spark, *values):
    return make_df(
        spark, "msg_key string, msg_value string", [("k", value) for value in values]
    )


@pytest.fixture
def kafka(spark, configure, monkeypatch, tmp_path):
    """Return a Kafka topic backed by a fake connector.

    The connector delivers one record twice, with the read options as its value, and writes records to JSON files.
    """
    arrived_at = timestamp_at(0)

    def make_records(options):
        return [
            (
                b"key",
                json.dumps(dict(options)).encode(),
                2,
                offset,
                arrived_at,
                [("record-id", b"a/1")],
            )
            for offset in (7, 8)
        ]

    class FakeKafkaReader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            return iter(make_records(self.options))

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.options = options

        def initialOffset(self):
            return {"read": 0}

        def read(self, start):
            return iter(make_records(self.options)[start["read"] :]), {"read": 2}

    class FakeKafkaWriter(DataSourceWriter):
        def __init__(self, options):
            self.topic = options["topic"]

        def write(self, iterator):
            for record in iterator:
                headers = {
                    header.key: header.value.decode() for header in record.headers
                }
                content = json.dumps([self.topic, record.key, record.value, headers])
                Path(tmp_path, f"{uuid.uuid4()}.json").write_text(content)
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        def schema(self):
            headers_ddl = "headers array<struct<key string, value binary>>"
            return f"key binary, value binary, partition int, offset bigint, timestamp timestamp, {headers_ddl}"

        def reader(self, schema):
            return FakeKafkaReader(self.options)

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(self.options)

    configure({"spark.postlytics.kafka.security.protocol": "SSL"})
    spark.dataSource.register(FakeKafkaDataSource)
    monkeypatch.setattr(KafkaTopic, "connector", FakeKafkaDataSource.name())
    return open_topic(spark, "kafka://one:9092,two:9092/raw-posts")


def test_offsets_are_contiguous_across_writes_and_restarts(spark, tmp_path):
    topic = FileTopic(spark, f"{tmp_path}/t")
    for write_id in ("a", "a", "b"):
        topic.publish(make_keyed_messages(spark, *[write_id] * 20), write_id)
    FileTopic(spark, f"{tmp_path}/t").publish(make_keyed_messages(spark, "c"), "c")
    published_rows = rows(topic.read(), "message_id", "msg_value")
    assert "".join(value for _, value in published_rows) == "a" * 20 + "b" * 20 + "c"
    assert rows(topic.read(), "partition_no", "log_offset") == [
        (0, offset) for offset in range(41)
    ]


def test_publish_with_precomputed_counts_runs_one_job_and_handles_empty_partitions(
    spark, tmp_path
):
    topic = FileTopic(spark, f"{tmp_path}/t")
    topic.publish(make_keyed_messages(spark, "first"), "a")
    cached_df = spark.range(0, 50, 1, 5).where("id IN (11, 12, 30)").persist()
    rows_per_task = count_cached_rows_per_task(cached_df)
    messages_df = cached_df.selectExpr("'k' AS msg_key", "string(id) AS msg_value")
    assert (
        count_spark_jobs(spark, lambda: topic.publish(messages_df, "b", rows_per_task))
        == 1
    )
    cached_df.unpersist()
    assert rows(topic.read(), "log_offset", "msg_value") == list(
        enumerate(["first", "11", "12", "30"])
    )


def test_offsets_are_contiguous_with_null_messages_empty_writes_and_replay_after_restart(
    spark, tmp_path
):
    null_messages_df = make_df(
        spark, "msg_key string, msg_value string", [(None, None)] * 2
    )
    FileTopic(spark, f"{tmp_path}/t").publish(null_messages_df, "a")
    topic = FileTopic(spark, f"{tmp_path}/t")
    for write_id, messages_df in [
        ("a", null_messages_df),
        ("b", make_keyed_messages(spark)),
        ("c", make_keyed_messages(spark, "")),
    ]:
        topic.publish(messages_df, write_id)
    assert rows(topic.read(), "log_offset", "msg_value") == [
        (0, None),
        (1, None),
        (2, ""),
    ]


def test_kafka_batch_read_uses_full_offset_range_and_configured_properties(kafka):
    ((*envelope, value),) = rows(
        kafka.read(), "partition_no", "log_offset", "arrived_at", "msg_key", "msg_value"
    )
    assert envelope == [2, 7, timestamp_at(0), "key"]
    assert json.loads(value) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "raw-posts",
        "startingoffsets": "earliest",
        "endingoffsets": "latest",
        "includeheaders": "true",
        "minpartitions": str(kafka.spark.sparkContext.defaultParallelism),
        "maxrecordsperpartition": "1000000",
    }


def test_kafka_read_since_sets_starting_timestamp(kafka):
    ((value,),) = rows(kafka.read(since=timestamp_at(-1)), "msg_value")
    assert json.loads(value)["startingtimestamp"] == "1740787199000"


def test_new_kafka_stream_starts_at_latest_offsets(kafka, tmp_path):
    received_rows = []
    settings = StreamSettings(f"{tmp_path}/checkpoints", drain=True, batch_limit=500)
    query = start_job(
        "probe",
        kafka,
        settings,
        lambda df: df,
        lambda batch: received_rows.extend(batch.rows.collect()),
    )
    supervise_queries([query])
    options = json.loads(received_rows[0].msg_value)
    assert (options["startingoffsets"], options["maxoffsetspertrigger"]) == (
        "latest",
        "500",
    )
    assert int(options["minpartitions"]) == kafka.spark.sparkContext.defaultParallelism


def test_stream_publishes_key_value_and_stable_record_id_to_kafka(
    spark, kafka, tmp_path
):
    harness = PostTopicHarness(spark, tmp_path)
    harness.send([post("genial", hashtag=None)])
    harness.run(
        start_sentiment,
        StreamSinks.in_folder(spark, tmp_path / "out").with_kafka("one:9092"),
    )
    ((*published_fields, headers),) = [
        json.loads(file.read_text()) for file in tmp_path.glob("*.json")
    ]
    expected_value = '{"user":"ana","sentiment":"positivo","score":1.0,"text":"genial"}'
    assert published_fields == ["sentiment-events", "ana", expected_value] and headers[
        "record-id"
    ].endswith("-00000000/0")


def test_kafka_url_requires_topic(spark):
    with pytest.raises(ValueError, match="kafka://"):
        open_topic(spark, "kafka://one:9092")
