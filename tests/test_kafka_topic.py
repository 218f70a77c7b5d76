"""Tests for how ``KafkaTopic`` uses the Kafka connector, run against a fake data source."""

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

from eventferry.jobs.publish import publish_rows
from eventferry.schemas import END_OFFSET_SCHEMA, OFFSET_LOG_SCHEMA, RECORD_SCHEMA
from eventferry.sources.offsets import (
    committed_offsets,
    read_offset_log,
    starting_offsets,
)
from eventferry.sources.topics import KafkaTopic
from eventferry.streaming.control import AVAILABLE_NOW, finish, start_foreach_batch_sink
from tests.support import read_folder_bytes, delete_last_commit, settings, to_tuples

BROKERS = "broker.example:9092"
TIMESTAMP = datetime(2025, 3, 9, 2, 30)


@pytest.fixture(scope="module", autouse=True)
def connector(spark):
    """Fake connector: reads return the options in one record; writes save the options and rows."""

    class EchoOptionsMixin:
        def __init__(self, options):
            self.options = dict(options)

        def partitions(self, *_):
            return [InputPartition(0)]

        def read(self, _):
            value = json.dumps(self.options).encode()
            yield b"key", value, "devices", 3, 42, TIMESTAMP.replace(tzinfo=UTC), 1

    class FakeReader(EchoOptionsMixin, DataSourceReader):
        pass

    class FakeStreamReader(EchoOptionsMixin, DataSourceStreamReader):
        def initialOffset(self):
            return {"devices": {"3": 42}}

        def latestOffset(self):
            return {"devices": {"3": 43, "4": int(self.options.get("added", 0))}}

    class FakeWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            pairs = [(row.key.decode(), json.loads(row.value)) for row in rows]
            output_path = Path(self.options["saveto"], uuid.uuid4().hex)
            output_path.write_text(
                json.dumps({"options": self.options, "pairs": pairs})
            )
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "kafka_stand_in"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return FakeReader(self.options)

        def streamReader(self, schema):
            return FakeStreamReader(self.options)

        def writer(self, schema, overwrite):
            return FakeWriter(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "eventferry.sources.topics.KAFKA_FORMAT", FakeKafkaDataSource.name()
        )
        yield


@pytest.fixture
def offsets(spark):
    return spark.createDataFrame(
        [("devices", 1, 50), ("other", 0, 9)], END_OFFSET_SCHEMA
    )


def capture_stream_options(stream_df, checkpoint):
    rows = []
    query = start_foreach_batch_sink(
        stream_df,
        lambda df, _: rows.extend(df.collect()),
        checkpoint,
        trigger=AVAILABLE_NOW,
    )
    finish(query)
    return json.loads(rows[0].record_value)


def test_read_returns_record_schema_with_utc_timestamps(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        records_df = KafkaTopic(BROKERS).read(spark)
        assert records_df.dtypes == spark.createDataFrame([], RECORD_SCHEMA).dtypes
        assert to_tuples(records_df.drop("record_value")) == [
            (42, 3, "devices", b"key", TIMESTAMP, 1)
        ]


def test_stream_subscribes_from_latest_offsets(spark, checkpoint):
    stream_df = KafkaTopic(BROKERS, options={"minPartitions": "64"}).stream(
        spark, checkpoint
    )
    assert capture_stream_options(stream_df, checkpoint) == {
        "kafka.bootstrap.servers": BROKERS,
        "subscribe": "devices",
        "startingoffsets": "latest",
        "minpartitions": "64",
        "maxrecordsperpartition": "2000000",
    }


def test_starting_offsets_cover_every_partition(spark, checkpoint, offsets):
    stream_df = KafkaTopic(BROKERS, partitions=3).stream(spark, checkpoint, offsets)
    start_offsets = json.loads(
        capture_stream_options(stream_df, checkpoint)["startingoffsets"]
    )
    assert start_offsets == {"devices": {"0": -2, "1": 50, "2": -2}}
    with pytest.raises(ValueError, match="partition count"):
        KafkaTopic(BROKERS).stream(spark, checkpoint, offsets)


def test_read_offset_log_parses_consumer_checkpoint(spark, checkpoint):
    for end_offset in ("5", "9"):
        stream_df = KafkaTopic(BROKERS, options={"added": end_offset}).stream(
            spark, checkpoint
        )
        capture_stream_options(stream_df, checkpoint)
    delete_last_commit(checkpoint)
    # Write the initial offsets in the Kafka connector's format, since the fake source does not.
    Path(checkpoint, "sources/0").mkdir(parents=True, exist_ok=True)
    Path(checkpoint, "sources/0/0").write_text('\0v1\n{"devices":{"3":42}}')

    log_df = read_offset_log(spark, checkpoint)
    assert log_df.dtypes == spark.createDataFrame([], OFFSET_LOG_SCHEMA).dtypes
    assert sorted(
        to_tuples(
            log_df.filter("committed_at IS NULL").select("batch_id", "end_offset")
        )
    ) == [
        (1, 9),
        (1, 43),
    ]
    assert sorted(to_tuples(committed_offsets(log_df))) == [
        ("devices", 3, 43),
        ("devices", 4, 5),
    ]
    assert to_tuples(starting_offsets(log_df)) == [("devices", 3, 42)]


def test_bounded_read_assigns_only_listed_partitions(spark, offsets):
    options = json.loads(
        KafkaTopic(BROKERS).read(spark, before=offsets).first().record_value
    )
    assert json.loads(options["assign"]) == {"devices": [1]}
    assert json.loads(options["endingoffsets"]) == {"devices": {"1": 50}}
    assert "subscribe" not in options
    assert KafkaTopic(BROKERS, "unlisted").read(spark, before=offsets).count() == 0


def test_ordered_publish_routes_each_key_to_one_producer(spark, tmp_path, many_chunks):
    df = spark.range(60).selectExpr("id % 3 AS device", "-id AS time")
    topic = KafkaTopic(BROKERS, options={"saveTo": str(tmp_path)})
    publish_rows(df, topic, "device", order_by=["time"])
    task_outputs = [
        json.loads(content) for content in read_folder_bytes(tmp_path).values()
    ]
    assert all(output["options"]["topic"] == "devices" for output in task_outputs)
    pairs_by_task = [output["pairs"] for output in task_outputs]
    for device in range(3):
        times = [
            [row["time"] for key, row in pairs if key == str(device)]
            for pairs in pairs_by_task
        ]
        assert list(filter(None, times)) == [sorted(-n for n in range(device, 60, 3))]
