"""Validate and convert event string fields. Parsing is permissive, so any field may be invalid."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from eventferry.functions.json_text import encode_json
from eventferry.schemas import EVENT_COLUMNS

COUNTER_PATTERN = r"\A[0-9]{1,18}\z"
TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9](?:\.[0-9]{6})?\z"


def has_id(id_col: str = "event_id") -> Column:
    """Check that the ID is neither null nor empty. The result is never null."""
    return col(id_col).isNotNull() & (col(id_col) != "")


def parse_counter(offset_col: str = "event_offset") -> Column:
    """Parse the producer counter as a bigint; null unless it is 1 to 18 ASCII digits."""
    text = col(offset_col)
    return when(text.rlike(COUNTER_PATTERN), text.try_cast("bigint"))


def parse_event_time(time_col: str = "event_time") -> Column:
    """Parse the event time; null unless it is a valid ``YYYY-MM-DD HH:MM:SS[.ffffff]`` datetime."""
    text = col(time_col)
    return when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def entry_count() -> Column:
    """Return the size of the ``devices`` array, or null if it is missing."""
    return array_size("event_data.devices")


def event_digest() -> Column:
    """Return a SHA-256 hash of all five event fields, for null-safe equality checks."""
    return unhex(sha2(encode_json(struct(*EVENT_COLUMNS)), 256))


def value_size_bytes() -> Column:
    """Return the size of the record value in bytes, or 0 for a tombstone."""
    return coalesce(octet_length("record_value"), lit(0)).cast("bigint")


def to_hex(data: Column | str) -> Column:
    """Encode bytes as lowercase hex, making any record key printable and preserving sort order."""
    # Avoid ``F.lower``: it makes every executor load ICU's case tables, which takes seconds.
    return translate(F.hex(data), "ABCDEF", "abcdef")
