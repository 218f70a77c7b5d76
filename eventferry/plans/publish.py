"""Plans that run the publishing jobs and return the records read back from the topic."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    posexplode_outer,
    schema_of_variant,
    when,
)
from pyspark.sql.types import StructType, VariantType

from eventferry.functions.json_text import decode_utf8
from eventferry.functions.times import timestamp_ntz_literal
from eventferry.jobs import publish
from eventferry.operators.decode import decode
from eventferry.operators.ordering import with_sequence
from eventferry.plans.workspace import Workspace
from eventferry.schemas import (
    POSITION_COLUMNS,
    READING_SCHEMA,
    WIRE_EVENT_SCHEMA,
    event_schema,
)
from eventferry.sources.dataset import Dataset
from eventferry.sources.feeds import stream_feed
from eventferry.streaming.control import finish
from eventferry.streaming.replay import split_into_equal_intervals, replay_live

_DEVICE_COLUMNS = ("device_id", "device_name", "age")


def _key_text() -> Column:
    return decode_utf8(col("record_key")).alias("record_key")


def _read_published_entries(
    workspace: Workspace, schema: StructType = WIRE_EVENT_SCHEMA
) -> DataFrame:
    """Read the workspace's topic as one row per device entry, preserving wire-format types."""
    events = decode(
        workspace.topic.read(workspace.spark),
        schema,
        keep=[_key_text(), *POSITION_COLUMNS],
    )
    entries = posexplode_outer("data.devices").alias("entry_index", "entry")
    entry_count = array_size("data.devices").alias("entry_count")
    return events.select("*", entry_count, entries).selectExpr(
        "record_key",
        *POSITION_COLUMNS,
        "eventId AS event_id",
        "eventOffset AS event_offset",
        "eventPublisher AS event_publisher",
        "eventTime AS event_time",
        "entry_count",
        "entry_index",
        "entry.deviceId AS device_id",
        "entry.name AS device_name",
        "entry.age",
    )


def job_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish device readings as nested JSON events with sequence numbers and timestamps."""
    workspace = Workspace(spark, "publish")
    publish.publish_readings(
        Dataset(spark, data_dir).table("device_readings"), workspace.topic
    )
    return _read_published_entries(workspace).select(
        "event_offset",
        "record_key",
        "event_id",
        "event_publisher",
        *_DEVICE_COLUMNS,
        "event_time",
    )


def job_publish_restart(
    spark: SparkSession, data_dir: str, *, restart_at: str = "2025-03-15"
) -> DataFrame:
    """Publish across a producer restart, which resets event offsets but not topic offsets."""
    workspace = Workspace(spark, "publish-restart")
    readings = Dataset(spark, data_dir).table("device_readings")
    is_before_restart = (
        col("reading_time") < timestamp_ntz_literal(restart_at)
    ).eqNullSafe(True)
    first_producer = publish.Producer()
    second_producer = publish.Producer()
    publish.publish_readings(
        readings.filter(is_before_restart), workspace.topic, first_producer
    )
    publish.publish_readings(
        readings.filter(~is_before_restart), workspace.topic, second_producer
    )
    in_first_run = col("event_id") == first_producer.event_id(col("event_offset"))
    run_number = when(in_first_run, 1).otherwise(2).alias("run_number")
    return _read_published_entries(workspace).select(
        run_number,
        "event_offset",
        "event_id",
        *_DEVICE_COLUMNS,
        "event_time",
        *POSITION_COLUMNS,
    )


def publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish readings as they arrive, with event offsets continuing across micro-batches."""
    workspace = Workspace(spark, "publish-stream")
    feed = workspace.path("readings")
    replay_live(
        split_into_equal_intervals(
            Dataset(spark, data_dir).table("device_readings"), "reading_time"
        ),
        feed,
        lambda trigger: publish.start_publish(
            stream_feed(spark, feed, READING_SCHEMA),
            workspace.topic,
            workspace.checkpoint,
            trigger=trigger,
        ),
    )
    return _read_published_entries(workspace).select(
        "record_key",
        "event_id",
        "event_offset",
        "event_publisher",
        *_DEVICE_COLUMNS,
        "event_time",
    )


def publish_batched_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group readings into 30-second windows and publish them in envelopes of up to 100."""
    workspace = Workspace(spark, "publish-batched")
    publish.publish_batched(
        Dataset(spark, data_dir).table("device_readings"), workspace.topic
    )
    return _read_published_entries(workspace).select(
        "event_offset", "entry_index", "entry_count", "event_time", *_DEVICE_COLUMNS
    )


def publish_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive in wire format and flag offsets and IDs serialized as JSON numbers."""

    def cast_with_numeric_flag(col_name: str, flag_name: str) -> list[Column]:
        is_number = schema_of_variant(col_name).eqNullSafe("BIGINT")
        return [
            col(col_name).cast("string").alias(col_name),
            is_number.alias(flag_name),
        ]

    workspace = Workspace(spark, "replay")
    publish.replay_archive(
        Dataset(spark, data_dir).spread("landed_events"), workspace.topic
    )
    return _read_published_entries(workspace, event_schema(VariantType())).select(
        "event_id",
        *cast_with_numeric_flag("event_offset", "offset_is_number"),
        "event_publisher",
        "event_time",
        "entry_index",
        *cast_with_numeric_flag("device_id", "id_is_number"),
        "device_name",
        "age",
    )


def sink_topic_keyed(
    spark: SparkSession, data_dir: str, *, key: str = "device_id", partitions: int = 8
) -> DataFrame:
    """Publish readings to a topic partitioned by key, preserving per-key order."""
    readings = Dataset(spark, data_dir).table("device_readings")
    topic = replace(Workspace(spark, "keyed").topic, partitions=partitions)
    publish.publish_rows(readings, topic, key, order_by=["reading_time", "reading_id"])
    value_cols = ["reading_id", "device_name", "age"]
    schema = readings.select(value_cols).schema
    records = decode(topic.read(spark), schema, keep=["record_key", *POSITION_COLUMNS])
    ranked = with_sequence(
        records, "place", POSITION_COLUMNS, partition_by=["record_key"], start=1
    )
    key_position = when(col("record_key").isNotNull(), col("place")).alias(
        "key_position"
    )
    return ranked.select(_key_text(), key_position, *value_cols, *POSITION_COLUMNS)


def json_round_trip_any_schema(
    spark: SparkSession, data_dir: str, *, table: str = "events", key: str = "user_id"
) -> DataFrame:
    """Round-trip any table losslessly through publish and ingest using its own schema."""
    source_df = Dataset(spark, data_dir).spread(table)
    workspace = Workspace(spark, "any-schema")
    publish.publish_rows(source_df, workspace.topic, key)
    finish(workspace.start_ingest(schema=source_df.schema))
    return workspace.landed(source_df.schema)
