"""Ingest: consume a topic, parse every record and write it exactly once.

Each job takes a stream of records from ``Topic.stream`` and returns the running query.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    exists,
    from_json,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventferry.functions.fields import parse_counter, has_id, parse_event_time
from eventferry.functions.json_text import TIMESTAMP_FORMATS
from eventferry.operators.decode import (
    decode,
    parse_events,
    flatten_struct,
    extract_sightings,
)
from eventferry.schemas import (
    EVENT_SCHEMA,
    POSITION_COLUMNS,
    POSITIONED_EVENT_SCHEMA,
    RECORD_SCHEMA,
)
from eventferry.sources.tables import AppendTable
from eventferry.streaming.control import (
    DEFAULT_INTERVAL,
    cached,
    start_foreach_batch_sink,
    start_file_sink,
)

# Limits landed files to about 100 MB, regardless of micro-batch size.
MAX_LINES_PER_FILE = 500_000
JSON_OPTIONS = {
    **TIMESTAMP_FORMATS,
    "compression": "none",
    "ignoreNullFields": "true",
    "maxRecordsPerFile": str(MAX_LINES_PER_FILE),
}

CAPTURED_RECORD = f"{RECORD_SCHEMA}, record_date date"
DEVICE_ROW = (
    "record_partition bigint, record_offset bigint, entry_index int, event_id string, "
    "event_counter bigint, event_publisher string, device_id string, device_name string, "
    "age int, event_ts timestamp_ntz, event_date date"
)
QUARANTINED_RECORD = f"{RECORD_SCHEMA}, verdict string, event_id string"
VALID = "ok"


def json_table(spark: SparkSession, path: str, schema: StructType | str) -> AppendTable:
    """Return a JSON Lines table in the landing format, with one subfolder per micro-batch."""
    return AppendTable(spark, path, schema, file_format="json", options=JSON_OPTIONS)


def land_json(
    events: DataFrame, landing: str, checkpoint: str, *, trigger: str = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append a stream to a flat folder as uncompressed, nested JSON Lines, omitting null fields."""
    return start_file_sink(
        events,
        landing,
        checkpoint,
        file_format="json",
        trigger=trigger,
        options=JSON_OPTIONS,
    )


def start_ingest(
    records: DataFrame,
    landing: str,
    checkpoint: str,
    *,
    schema: StructType = EVENT_SCHEMA,
    keep: Sequence[str] = (),
    trigger: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write one JSON line per record, without a shuffle; unparseable values become ``{}``.

    ``keep`` lists record columns to include in the output, such as the partition and offset.
    """
    return land_json(
        decode(records, schema, keep), landing, checkpoint, trigger=trigger
    )


def start_capture(
    records: DataFrame, table: str, checkpoint: str, *, trigger: str = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Store raw records, partitioned by topic and date, before broker retention deletes them."""
    dated_records = records.withColumn(
        "record_date", col("record_timestamp").cast("date")
    )
    partition_columns = ["topic", "record_date"]
    return start_file_sink(
        dated_records,
        table,
        checkpoint,
        file_format="parquet",
        trigger=trigger,
        partition_by=partition_columns,
    )


def device_rows(records: DataFrame) -> DataFrame:
    """Flatten each event into one typed row per device."""
    events = parse_events(records, keep=POSITION_COLUMNS).withColumns(
        {"event_counter": parse_counter(), "event_ts": parse_event_time()}
    )
    keep_columns = [
        *POSITION_COLUMNS,
        "event_id",
        "event_counter",
        "event_publisher",
        "event_ts",
    ]
    return extract_sightings(events, keep_columns).withColumn(
        "event_date", col("event_ts").cast("date")
    )


def start_device_table(
    records: DataFrame, table: str, checkpoint: str, *, trigger: str = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append ``device_rows`` to a Parquet table partitioned by event date, for analysts."""
    return start_file_sink(
        device_rows(records),
        table,
        checkpoint,
        file_format="parquet",
        trigger=trigger,
        partition_by=["event_date"],
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Add the parsed ``event`` and a ``verdict``: the first failed validation rule, or ``ok``."""
    devices = col("event.data.devices")
    has_device_id = exists(devices, lambda entry: entry["deviceId"].isNotNull())
    verdict = (
        when(col("record_value").isNull(), "tombstone")
        .when(col("event").isNull(), "unreadable")
        .when(~has_id("event.eventId"), "no_id")
        .when(parse_event_time("event.eventTime").isNull(), "bad_time")
        .when(~has_device_id.eqNullSafe(True), "no_device")
        .when(_has_invalid_age(devices), "bad_age")
        .otherwise(VALID)
    )
    return flatten_struct(records, keep=records.columns).withColumn("verdict", verdict)


def _has_invalid_age(devices: Column) -> Column:
    """Detect mistyped ages by reparsing as strings, since they parse to null like missing ones."""
    string_age_schema = "data struct<devices: array<struct<age: string>>>"
    raw_ages = from_json(col("record_value").cast("string"), string_age_schema)["data"][
        "devices"
    ]["age"]
    has_null_age = exists(
        devices, lambda entry: entry.isNotNull() & entry["age"].isNull()
    )
    has_unparsed_age = array_size(array_compact(raw_ages)) > array_size(
        array_compact(devices.age)
    )
    return when(has_null_age, has_unparsed_age)


class ValidatingIngest:
    """Lands valid events and quarantines other records with a reason and their original bytes."""

    def __init__(self, spark: SparkSession, landing: str, quarantine: str):
        self.landed = json_table(spark, landing, POSITIONED_EVENT_SCHEMA)
        self.quarantine = AppendTable(spark, quarantine, QUARANTINED_RECORD)

    def start(
        self, records: DataFrame, checkpoint: str, trigger: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start validating and routing a stream of records."""
        quarantine_record = struct(
            *records.columns, "verdict", col("event.eventId").alias("event_id")
        )
        rejected = when(col("verdict") != VALID, quarantine_record).alias("rejected")
        validated = validate_records(records).select(
            *POSITION_COLUMNS, "event", rejected
        )
        return start_foreach_batch_sink(
            validated, self._route, checkpoint, output=self.landed, trigger=trigger
        )

    def read(self) -> DataFrame:
        """Return the valid events landed so far, with their partitions and offsets."""
        return self.landed.read()

    def _route(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("rejected").isNull()
        with cached(batch_df):
            self.quarantine.append(
                batch_df.filter(~is_valid).select("rejected.*"), batch_id
            )
            self.landed.append(
                batch_df.filter(is_valid).select(*POSITION_COLUMNS, "event.*"), batch_id
            )
