"""Plans that run a single encoding or decoding step over a full table for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from eventferry.functions.envelope import (
    DEFAULT_PUBLISHER,
    FIRST_COUNTER,
    deterministic_uuid,
)
from eventferry.functions.json_text import encode_json
from eventferry.functions.times import format_timestamp
from eventferry.jobs.publish import Producer, build_reading_events, reading_order
from eventferry.operators import decode
from eventferry.operators.ordering import with_sequence
from eventferry.schemas import POSITION_COLUMNS
from eventferry.sources.dataset import Dataset

_RECORD_COLUMNS = ("topic", *POSITION_COLUMNS)


def project_value_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's value as a UTF-8 string."""
    return decode.decode_values(
        Dataset(spark, data_dir).table("topic_records"), _RECORD_COLUMNS
    )


def json_parse_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's value into flat, typed columns, with one row per device entry."""
    events = decode.parse_events(
        Dataset(spark, data_dir).spread("topic_records"), keep=_RECORD_COLUMNS
    )
    return decode.entries(
        events, [*_RECORD_COLUMNS, "readable", *decode.HEADER_COLUMNS]
    )


def project_struct_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand events into the five ingest output columns, serializing nested ``data`` as JSON."""
    events = decode.decode(
        Dataset(spark, data_dir).spread("topic_records"), keep=_RECORD_COLUMNS
    )
    return events.withColumn("data", to_json("data", {"ignoreNullFields": "true"}))


def sequence_event_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence number that the publish job assigns to each reading."""
    readings = Dataset(spark, data_dir).table("device_readings")
    reading_times = readings.select("reading_id", "reading_time")
    return with_sequence(
        reading_times, "event_offset", reading_order(), start=FIRST_COUNTER
    )


def event_id_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic ID per reading so consumers can deduplicate repeated readings."""
    event_id = deterministic_uuid(DEFAULT_PUBLISHER, col("reading_id")).alias(
        "event_id"
    )
    return (
        Dataset(spark, data_dir).table("device_readings").select("reading_id", event_id)
    )


def event_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading's timestamp as an event time string."""
    event_time = format_timestamp(col("reading_time")).alias("event_time")
    return (
        Dataset(spark, data_dir)
        .table("device_readings")
        .select("reading_id", event_time)
    )


def _build_preview_events(spark: SparkSession, data_dir: str, run_id: str) -> DataFrame:
    readings = Dataset(spark, data_dir).table("device_readings")
    return build_reading_events(readings, Producer(run_id=run_id))


def project_event_envelope(
    spark: SparkSession, data_dir: str, *, run_id: str = "preview"
) -> DataFrame:
    """Return each reading's flattened event envelope for producer run ``run_id``."""
    return _build_preview_events(spark, data_dir, run_id).selectExpr(
        "reading_id",
        "event.eventId AS event_id",
        "event.eventOffset AS event_offset",
        "event.eventPublisher AS event_publisher",
        "event.eventTime AS event_time",
        "array_size(event.data.devices) AS entry_count",
        "inline(event.data.devices) AS (device_id, device_name, age)",
    )


def json_encode_bytes(
    spark: SparkSession, data_dir: str, *, run_id: str = "preview"
) -> DataFrame:
    """Return each reading's serialized value and its byte size for producer run ``run_id``."""
    value = encode_json(col("event")).alias("value")
    encoded = _build_preview_events(spark, data_dir, run_id).select("reading_id", value)
    return encoded.selectExpr(
        "reading_id",
        "CAST(value AS STRING) AS value_text",
        "CAST(octet_length(value) AS BIGINT) AS value_bytes",
    )
