"""Parse record values and landed lines into typed events, and flatten events into rows.

All operators are narrow transformations and work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, posexplode_outer
from pyspark.sql.types import StructType

from eventferry.functions.fields import entry_count, parse_event_time
from eventferry.functions.json_text import (
    parse_json_permissive,
    null_if_malformed,
    decode_utf8,
)
from eventferry.schemas import EVENT_SCHEMA, EVENT_COLUMNS, EVENT_DATA_TYPE

HEADER_COLUMNS = ("event_id", "event_offset", "event_publisher", "event_time")

Columns = Sequence[Column | str]


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse its result instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, but it
    cannot do so through a generator.
    """
    return explode(array(value))


def decode_values(records: DataFrame, keep: Columns = ()) -> DataFrame:
    """Decode each record's value as UTF-8 into a ``json`` column."""
    return records.select(*keep, decode_utf8(col("record_value")).alias("json"))


def flatten_struct(
    df: DataFrame,
    schema: StructType = EVENT_SCHEMA,
    keep: Columns = (),
    value: str = "record_value",
) -> DataFrame:
    """Select ``keep`` and parse the JSON in ``value`` into an ``event`` struct (null if malformed)."""
    parsed = df.select(
        *keep, parse_json_permissive(col(value).cast("string"), schema).alias("event")
    )
    return parsed.withColumn(
        "event", pushdown_barrier(null_if_malformed(col("event"), schema))
    )


def expand(df: DataFrame, struct_column: str) -> DataFrame:
    """Flatten a struct column into its fields, one level deep."""
    return df.select(
        *(
            f"`{name}`.*" if name == struct_column else f"`{name}`"
            for name in df.columns
        )
    )


def decode(
    records: DataFrame, schema: StructType = EVENT_SCHEMA, keep: Columns = ()
) -> DataFrame:
    """Parse each record into one column per schema field, without dropping any rows."""
    return expand(flatten_struct(records, schema, keep), "event")


def event_columns(
    names: Sequence[str] = tuple(EVENT_COLUMNS), prefix: str = ""
) -> list[Column]:
    """Return the event's JSON fields under ``prefix``, cast and aliased to their table columns."""
    return [
        col(prefix + EVENT_COLUMNS[name])
        .cast(EVENT_DATA_TYPE if name == "event_data" else "string")
        .alias(name)
        for name in names
    ]


def parse_events(
    df: DataFrame,
    names: Sequence[str] = tuple(EVENT_COLUMNS),
    keep: Sequence[str] = (),
    value: str = "record_value",
) -> DataFrame:
    """Parse only the named event columns and return them with ``keep`` and a ``readable`` flag."""
    schema = StructType([EVENT_SCHEMA[EVENT_COLUMNS[name]] for name in names])
    return flatten_struct(df, schema, keep, value).select(
        *keep,
        col("event").isNotNull().alias("readable"),
        *event_columns(names, "event."),
    )


def headers(events: DataFrame, before: Columns = (), after: Columns = ()) -> DataFrame:
    """Select each event's header columns and the length of its devices array."""
    return events.select(
        *before, *HEADER_COLUMNS, entry_count().alias("entry_count"), *after
    )


def entries(events: DataFrame, keep: Columns = ()) -> DataFrame:
    """Explode the devices array with an ``entry_index``; an event with no entries yields one row."""
    exploded = posexplode_outer("event_data.devices").alias("entry_index", "entry")
    return expand(events.select(*keep, exploded), "entry")


def extract_sightings(events: DataFrame, keep: Columns = ()) -> DataFrame:
    """Return the ``entries`` with a non-null ``device_id``."""
    return entries(events, keep).filter(col("device_id").isNotNull())


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Parse the event time into ``event_ts`` and drop events without a valid timestamp."""
    timestamped = events.withColumn("event_ts", pushdown_barrier(parse_event_time()))
    return timestamped.filter(col("event_ts").isNotNull())


def extract_timestamped_sightings(events: DataFrame) -> DataFrame:
    """Return the device sightings and ``event_ts`` of events with a valid timestamp."""
    return extract_sightings(filter_timestamped_events(events), ["event_ts"])
