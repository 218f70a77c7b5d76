"""DuckDB SQL for the expected results of the ingest plans."""

from eventferry.plans.event_sql import (
    COUNTER,
    DEVICE_RECORDS,
    FOLDER_EVENTS,
    HEADER_COLUMNS,
    HEADER_COLUMNS_WITH_COUNT,
    POSITION_COLUMNS,
    TOPIC_EVENTS,
    VALID_TIME,
    entries,
    int_member,
    json_member,
    parse_events,
    extract_sightings,
    text_member,
    decode_utf8,
)


def _in_log_at(cutoff: str) -> str:
    """Return a SQL predicate for whether a record was already in the log at ``cutoff``.

    True if its offset is at most the highest offset in its partition timestamped before ``cutoff``.
    """
    return f"""coalesce(record_offset <= max(record_offset) FILTER (record_timestamp < '{cutoff}')
        OVER (PARTITION BY record_partition), false)"""


def _json_member(key: str, value_expr: str) -> str:
    return f"""'"{key}":' || {value_expr}"""


def _json_object(*members: str) -> str:
    return f"'{{' || concat_ws(',', {', '.join(members)}) || '}}'"


_OFFSET_RANGE_COLUMNS = """record_partition, min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    count(*) AS line_count"""

_ELEMENT_TEXT = _json_object(
    _json_member("deviceId", "to_json(entry.device_id)"),
    _json_member("name", "to_json(entry.device_name)"),
    _json_member("age", "entry.age"),
)
_LIST_TEXT = f"""'[' || array_to_string(list_transform(event_data.devices,
    lambda entry: CASE WHEN entry IS NULL THEN 'null' ELSE {_ELEMENT_TEXT} END), ',') || ']'"""
DATA_TEXT = f"""CASE WHEN event_data IS NOT NULL
    THEN {_json_object(_json_member("devices", _LIST_TEXT))} END"""
_LINE_TEXT = _json_object(
    _json_member("eventId", "to_json(event_id)"),
    _json_member("eventOffset", "to_json(event_offset)"),
    _json_member("eventPublisher", "to_json(event_publisher)"),
    _json_member("data", DATA_TEXT),
    _json_member("eventTime", "to_json(event_time)"),
)

LANDED_ENTRIES = f"""
SELECT {HEADER_COLUMNS_WITH_COUNT}, entry_index, device_id, device_name, age FROM {entries(TOPIC_EVENTS)}"""

LANDED_LINE_TEXTS = f"SELECT {_LINE_TEXT} AS line FROM {TOPIC_EVENTS}"

CAPTURED_RECORDS = f"""
SELECT topic, {POSITION_COLUMNS}, record_timestamp, timestamp_type, {decode_utf8("record_key")} AS key_text,
    {decode_utf8("record_value")} AS value_text, octet_length(record_value) AS value_bytes
FROM topic_records"""

DEVICE_ROWS = f"""
SELECT {POSITION_COLUMNS}, entry_index, event_id, {COUNTER} AS event_counter, event_publisher, device_id,
    device_name, age, {VALID_TIME} AS event_ts, event_ts::DATE AS event_date
FROM {extract_sightings(TOPIC_EVENTS)}"""

RECORD_VALIDATION_RESULTS = f"""
SELECT {POSITION_COLUMNS},
    CASE WHEN record_value IS NULL THEN 'tombstone'
        WHEN NOT readable THEN 'unreadable'
        WHEN coalesce(event_id, '') = '' THEN 'no_id'
        WHEN {VALID_TIME} IS NULL THEN 'bad_time'
        WHEN coalesce(len(list_filter(event_data.devices, lambda e: e.device_id IS NOT NULL)), 0)
            = 0 THEN 'no_device'
        WHEN len(list_filter(elements, lambda element:
            json_type({json_member("element", "age")}) <> 'NULL'
            AND {int_member("element", "age")} IS NULL)) > 0 THEN 'bad_age'
        ELSE 'ok' END AS verdict,
    event_id,
    CASE WHEN verdict <> 'ok' THEN octet_length(record_value) END AS quarantined_bytes
FROM {TOPIC_EVENTS}"""

_RENAMED_QUARANTINE = rf"""(
    SELECT {POSITION_COLUMNS}, encode(list_reduce(
        ['eventId', 'eventOffset', 'eventPublisher', 'data', 'eventTime', 'devices', 'deviceId',
            'name', 'age'],
        lambda json, name: regexp_replace(json, '"' || name || '"\s*:', '"' || name || '":', 'gi'),
        {decode_utf8("record_value")})) AS renamed
    FROM {DEVICE_RECORDS}
    SEMI JOIN (SELECT * FROM ({RECORD_VALIDATION_RESULTS}) WHERE verdict <> 'ok') USING ({POSITION_COLUMNS}))"""

REPAIRED_ENTRIES = rf"""
WITH mended AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(event_time, '[\d-]{{10}}[T ][\d:]{{8}}(\.\d{{1,6}})?Z?')
            THEN replace(event_time[:19], 'T', ' ')
                || replace('.' || rpad(rtrim(event_time[21:], 'Z'), 6, '0'), '.000000', '')
            END AS event_time),
        {text_member("elements[entry_index + 1]", "age")} AS written_age,
        try_cast(regexp_extract(written_age, '^(-?\d+)(\.0+)?$', 1) AS INTEGER) AS whole_age
    FROM {entries(parse_events(_RENAMED_QUARANTINE, "renamed"))})
SELECT {POSITION_COLUMNS}, {HEADER_COLUMNS}, entry_index, device_id, device_name, whole_age AS age
FROM mended WHERE event_id <> '' AND {VALID_TIME} IS NOT NULL
WINDOW record AS (PARTITION BY {POSITION_COLUMNS})
QUALIFY count(device_id) OVER record > 0
    AND count(written_age) OVER record = count(whole_age) OVER record"""

LINES_AFTER_BACKLOG = f"SELECT {HEADER_COLUMNS_WITH_COUNT} FROM {TOPIC_EVENTS} QUALIFY NOT {_in_log_at('2025-03-10')}"

RANGES_AFTER_BACKLOG = f"""
SELECT {_OFFSET_RANGE_COLUMNS} FROM (SELECT * FROM {DEVICE_RECORDS} QUALIFY NOT {_in_log_at("2025-03-10")})
GROUP BY ALL"""

LINES_BY_RUN = f"""
SELECT CASE WHEN {_in_log_at("2025-03-14")} THEN 1 ELSE 2 END AS run_number, {HEADER_COLUMNS_WITH_COUNT}
FROM {TOPIC_EVENTS}"""

RANGES_BY_BATCH = f"""
SELECT batch_id, {_OFFSET_RANGE_COLUMNS}
FROM (SELECT *, (NOT {_in_log_at("2025-03-14")})::BIGINT AS batch_id FROM {DEVICE_RECORDS})
GROUP BY ALL"""

LINES_PER_EVENT_ID = (
    f"SELECT event_id, count(*) AS line_count FROM {TOPIC_EVENTS} GROUP BY ALL"
)

LINES_PER_MICRO_BATCH = f"""
SELECT (row_number() OVER (ORDER BY min(record_timestamp)))::INTEGER AS batch_number,
    count(*) AS line_count, count(DISTINCT nullif(event_id, '')) AS distinct_ids
FROM {TOPIC_EVENTS}
GROUP BY record_timestamp < '2025-03-12', record_timestamp < '2025-03-17'"""

UPGRADED_ENTRIES = f"""
WITH runs AS (SELECT *, NOT {_in_log_at("2025-03-16")} AS upgraded FROM {TOPIC_EVENTS})
SELECT event_id, CASE WHEN upgraded THEN {text_member("document", "firmware")} END AS firmware,
    entry_index, device_id, age,
    CASE WHEN upgraded THEN {int_member("elements[entry_index + 1]", "battery")} END AS battery
FROM {extract_sightings("runs")}"""

LINES_FROM_SAVED_OFFSETS = f"""
WITH saved AS (
    SELECT record_partition, arg_max(end_offset, batch_id) AS end_offset FROM checkpoint_offsets
    WHERE topic = 'devices' AND committed_at IS NOT NULL GROUP BY ALL)
SELECT {POSITION_COLUMNS}, {HEADER_COLUMNS_WITH_COUNT} FROM {TOPIC_EVENTS} LEFT JOIN saved USING (record_partition)
WHERE record_offset >= coalesce(end_offset, record_offset)"""

SKIPPED_LINES = f"""
WITH start AS (
    SELECT record_partition, end_offset FROM checkpoint_offsets WHERE topic = 'devices'
    QUALIFY batch_id = min(batch_id) OVER ())
SELECT {POSITION_COLUMNS}, {HEADER_COLUMNS_WITH_COUNT} FROM {TOPIC_EVENTS} JOIN start USING (record_partition)
WHERE record_offset < end_offset"""

RECOVERED_LINES = f"""
SELECT {HEADER_COLUMNS_WITH_COUNT} FROM {TOPIC_EVENTS}
ANTI JOIN (SELECT event_id FROM {FOLDER_EVENTS} WHERE event_id <> '') USING (event_id)"""
