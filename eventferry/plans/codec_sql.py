"""DuckDB SQL for the expected results of the individual encoding and decoding steps."""

from eventferry.plans.event_sql import (
    ALL_EVENTS,
    HEADER_COLUMNS,
    POSITION_COLUMNS,
    entries,
    format_event_time,
    decode_utf8,
)
from eventferry.plans.ingest_sql import DATA_TEXT
from eventferry.plans.publish_sql import READING_ORDER


def _uuid(seed_expr: str) -> str:
    digest = f"md5({seed_expr})"
    return f"""concat_ws('-', {digest}[1:8], {digest}[9:12], '4' || {digest}[14:16],
        '8' || {digest}[18:20], {digest}[21:32])"""


VALUE_TEXTS = f'SELECT topic, {POSITION_COLUMNS}, {decode_utf8("record_value")} AS "json" FROM topic_records'

PARSED_LEAVES = f"""
SELECT topic, {POSITION_COLUMNS}, readable, {HEADER_COLUMNS}, entry_index, device_id, device_name, age
FROM {entries(ALL_EVENTS)}"""

EXPANDED_EVENTS = f"""
SELECT topic, {POSITION_COLUMNS}, event_id AS eventId, event_offset AS eventOffset,
    event_publisher AS eventPublisher, {DATA_TEXT} AS data, event_time AS eventTime
FROM {ALL_EVENTS}"""

READING_COUNTERS = f"""
SELECT reading_id, reading_time, 99 + row_number() OVER ({READING_ORDER}) AS event_offset
FROM device_readings"""

READING_IDS = f"""
SELECT reading_id, {_uuid("'device:' || reading_id")} AS event_id FROM device_readings"""

READING_TIMES = f"SELECT reading_id, {format_event_time('reading_time')} AS event_time FROM device_readings"

ENVELOPE_LEAVES = f"""
SELECT reading_id, {_uuid("'preview:' || event_offset")} AS event_id, event_offset,
    'device' AS event_publisher, {format_event_time("reading_time")} AS event_time, 1 AS entry_count,
    device_id, device_name, age
FROM (SELECT *, 99 + row_number() OVER ({READING_ORDER}) AS event_offset FROM device_readings)"""

ENCODED_ENVELOPES = f"""
SELECT reading_id,
    json_object('eventId', event_id, 'eventOffset', event_offset, 'eventPublisher', event_publisher,
        'data', json_object('devices',
            [json_object('deviceId', device_id, 'name', device_name, 'age', age)]),
        'eventTime', event_time)::VARCHAR AS value_text,
    strlen(value_text) AS value_bytes
FROM ({ENVELOPE_LEAVES})"""
