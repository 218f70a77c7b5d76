"""Arithmetic and formatting for ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    hour,
    lit,
    localtimestamp,
    minute,
    rpad,
    second,
    timestamp_add,
    unix_micros,
    when,
)


def timestamp_ntz_literal(value: str | datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and triggers."""
    return f"{to_micros(duration)} microseconds"


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds, exact across the full range of years."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def to_utc_ntz(ts: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(ts), timestamp_ntz_literal("1970-01-01")
    )


def utc_now() -> Column:
    """Return the start time of the query or micro-batch as a UTC ``timestamp_ntz``."""
    return to_utc_ntz(current_timestamp())


def window_start(ts: Column, duration: timedelta) -> Column:
    """Return the start of the midnight-aligned tumbling window of ``duration`` containing ``ts``.

    Unlike ``F.window``, this keeps rows with a null timestamp and never duplicates rows.
    """
    seconds, fraction = divmod(duration, timedelta(seconds=1))
    if fraction or seconds <= 0 or timedelta(days=1) % duration:
        raise ValueError(
            f"a slot must be whole seconds that divide a day, not {duration}"
        )
    second_of_day = hour(ts) * 3600 + minute(ts) * 60 + second(ts)
    midnight = ts.cast("date").cast("timestamp_ntz")
    return midnight + (second_of_day - second_of_day % seconds).cast("interval second")


def format_timestamp(ts: Column | None = None) -> Column:
    """Format ``ts`` (default: now) as ``YYYY-MM-DD HH:MM:SS.ffffff``, omitting a zero fraction."""
    text = (localtimestamp() if ts is None else ts).cast("string")
    # The cast drops trailing zeros from the fractional seconds, so pad them back.
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
