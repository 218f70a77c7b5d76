"""DuckDB SQL for the expected publishing results, excluding run-dependent IDs and positions."""

from eventferry.plans.event_sql import entries, format_event_time

READING_ORDER = "ORDER BY reading_time NULLS LAST, reading_id"
_READING = (
    f"device_id, device_name, age, {format_event_time('reading_time')} AS event_time"
)


def _is_number(text: str) -> str:
    return f"coalesce(regexp_full_match({text}, '0|[1-9][0-9]{{0,17}}'), false)"


PUBLISHED_READINGS = f"""
SELECT 99 + row_number() OVER ({READING_ORDER}) AS event_offset, 'device' AS record_key,
    'device' AS event_publisher, {_READING}
FROM device_readings"""

STREAMED_READINGS = f"SELECT * EXCLUDE (event_offset) FROM ({PUBLISHED_READINGS})"

READINGS_BY_RUN = f"""
SELECT CASE WHEN reading_time < '2025-03-15' THEN 1 ELSE 2 END AS run_number,
    99 + row_number() OVER (PARTITION BY run_number {READING_ORDER}) AS event_offset, {_READING}
FROM device_readings"""

BATCHED_READINGS = f"""
WITH placed AS (
    SELECT *, time_bucket(INTERVAL 30 SECOND, reading_time) AS slot,
        row_number() OVER (PARTITION BY slot {READING_ORDER}) - 1 AS place
    FROM device_readings)
SELECT 99 + dense_rank() OVER (ORDER BY slot NULLS LAST, place // 100) AS event_offset,
    (place % 100)::INTEGER AS entry_index,
    (count(*) OVER (PARTITION BY slot, place // 100))::INTEGER AS entry_count,
    {format_event_time("slot")} AS event_time, device_id, device_name, age
FROM placed"""

REPLAYED_ENTRIES = f"""
SELECT event_id, event_offset, {_is_number("event_offset")} AS offset_is_number, event_publisher,
    event_time, entry_index, device_id, {_is_number("device_id")} AS id_is_number, device_name, age
FROM {entries("landed_events")}
WHERE coalesce(event_id, event_offset, event_publisher, event_time) IS NOT NULL
    OR event_data IS NOT NULL"""

READINGS_BY_KEY = f"""
SELECT device_id::VARCHAR AS record_key,
    CASE WHEN device_id IS NOT NULL
        THEN row_number() OVER (PARTITION BY device_id {READING_ORDER}) END AS key_position,
    reading_id, device_name, age
FROM device_readings"""

UNCHANGED_EVENTS_TABLE = "SELECT * FROM events"
