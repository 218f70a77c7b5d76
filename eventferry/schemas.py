"""Schemas for records, events and the tables that store them."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INTEGER = IntegerType()


def event_schema(
    number_type: DataType = TEXT,
    extra_fields: Iterable[StructField] = (),
    extra_device_fields: Iterable[StructField] = (),
    age_type: DataType = INTEGER,
) -> StructType:
    """Build the JSON event schema, optionally with extra fields.

    ``number_type`` is the data type of the counter and the device id.
    """
    device = (
        StructType().add("deviceId", number_type).add("name", TEXT).add("age", age_type)
    )
    devices = ArrayType(StructType([*device, *extra_device_fields]))
    event = (
        StructType()
        .add("eventId", TEXT)
        .add("eventOffset", number_type)
        .add("eventPublisher", TEXT)
        .add("data", StructType().add("devices", devices))
        .add("eventTime", TEXT)
    )
    return StructType([*event, *extra_fields])


# Producers write the counter and the device id as numbers; consumers read both as strings.
WIRE_EVENT_SCHEMA = event_schema(LongType())
EVENT_SCHEMA = event_schema()

PARTITION_COLUMNS = ("topic", "record_partition")
POSITION_COLUMNS = ("record_partition", "record_offset")
# Sort key that defines record arrival order across partitions.
ARRIVAL_ORDER_COLUMNS = ("record_timestamp", *POSITION_COLUMNS)

POSITIONED_EVENT_SCHEMA = StructType(
    [*(StructField(name, LongType()) for name in POSITION_COLUMNS), *EVENT_SCHEMA]
)

# Maps each snake_case table column to its JSON field name.
EVENT_COLUMNS = {
    "event_id": "eventId",
    "event_offset": "eventOffset",
    "event_publisher": "eventPublisher",
    "event_data": "data",
    "event_time": "eventTime",
}
EVENT_DATA_TYPE = (
    "struct<devices: array<struct<device_id: string, device_name: string, age: int>>>"
)

ARCHIVED_EVENT_SCHEMA = (
    "event_id string, event_offset string, event_publisher string, "
    f"event_data {EVENT_DATA_TYPE}, event_time string"
)
RECORD_SCHEMA = (
    "record_offset bigint, record_partition bigint, topic string, record_key binary, "
    "record_value binary, record_timestamp timestamp_ntz, timestamp_type int"
)
END_OFFSET_SCHEMA = "topic string, record_partition bigint, end_offset bigint"
OFFSET_LOG_SCHEMA = f"batch_id bigint, {END_OFFSET_SCHEMA}, planned_at timestamp_ntz, committed_at timestamp_ntz"
READING_SCHEMA = "reading_id bigint, device_id bigint, device_name string, age int, reading_time timestamp_ntz"
LISTED_FILE_SCHEMA = "file_path string, modified_at timestamp_ntz, size_bytes bigint"
FILE_SCHEMA = f"{LISTED_FILE_SCHEMA}, file_content binary"
COMMIT_SCHEMA = (
    "file_path string, batch_id bigint, size_bytes bigint, committed_at timestamp_ntz"
)
STORED_OBJECT_SCHEMA = (
    "object_name string, container string, size_bytes bigint, etag string, "
    "uploaded_at timestamp_ntz"
)
EXPORTED_OBJECT_SCHEMA = (
    "object_id bigint, object_name string, uploaded_at timestamp_ntz, size_bytes bigint, "
    "etag string, object_content binary"
)
