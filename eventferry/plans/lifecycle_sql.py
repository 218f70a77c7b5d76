"""DuckDB SQL for the expected results of the delivery, restore, retention and erasure jobs."""

from eventferry.plans.event_sql import (
    DEVICE_RECORDS,
    HEADER_COLUMNS,
    HEADER_COLUMNS_WITH_COUNT,
    POSITION_COLUMNS,
    TOPIC_EVENTS,
    VALID_TIME,
    parse_line_events,
    parse_events,
    filter_timestamped_events,
)

_EVENT = f"json_array({HEADER_COLUMNS}, event_data)"
_STORED_EVENTS = parse_line_events(
    """(SELECT object_id, uploaded_at, object_content AS file_content FROM exported_objects
    WHERE octet_length(object_content) = size_bytes AND md5(object_content) = etag)"""
)

RECORD_OUTCOMES = f"""
WITH judged AS (
    SELECT {POSITION_COLUMNS}, record_timestamp, {HEADER_COLUMNS_WITH_COUNT},
        coalesce(event_id <> '' AND {VALID_TIME} IS NOT NULL
            AND len(list_filter(event_data.devices, lambda e: e.device_id IS NOT NULL)) > 0,
            false) AS valid
    FROM {TOPIC_EVENTS}),
delivered AS (
    SELECT * FROM judged WHERE valid
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY record_timestamp, {POSITION_COLUMNS}) = 1)
SELECT {POSITION_COLUMNS},
    CASE WHEN delivered.valid THEN 'delivered' WHEN every.valid THEN 'duplicate' ELSE 'rejected' END
        AS outcome,
    {HEADER_COLUMNS}, entry_count
FROM (SELECT {POSITION_COLUMNS}, valid FROM judged) every LEFT JOIN delivered USING ({POSITION_COLUMNS})"""

RESTORED_EVENTS = f"""
SELECT object_id, line_number,
    CASE WHEN event_id <> '' THEN count(*) OVER (PARTITION BY {_EVENT}) ELSE 1 END AS copies,
    {HEADER_COLUMNS_WITH_COUNT}
FROM {_STORED_EVENTS} WHERE readable
QUALIFY coalesce(event_id, '') = ''
    OR row_number() OVER (PARTITION BY {_EVENT} ORDER BY uploaded_at, object_id, line_number) = 1"""

EXPIRED_DATES = f"""
WITH stored AS (SELECT DISTINCT {_EVENT} AS held FROM {_STORED_EVENTS} WHERE readable)
SELECT event_ts::DATE AS event_date, count(*) AS row_count, count(held) AS held_rows,
    count(*) = count(held) AS removable
FROM {filter_timestamped_events("landed_events")} LEFT JOIN stored ON held = {_EVENT}
WHERE DATE '2025-03-22' - event_ts::DATE > 30
GROUP BY 1"""

_FILE_SEGMENTS = r"""(
    SELECT file_path, place, pieces[place] <> '' AS is_line,
        (pieces[place] || CASE WHEN place < len(pieces) THEN '\x0A' ELSE '' END) AS piece,
        piece::BLOB AS line
    FROM (
        SELECT *, generate_subscripts(pieces, 1) AS place FROM (
            SELECT file_path, string_split(file_content::VARCHAR, '\x0A') AS pieces
            FROM landed_files WHERE file_path LIKE '%.json')))"""

ERASED_UNITS = f"""
WITH deleted AS (
    SELECT record_key FROM {DEVICE_RECORDS} WHERE record_key IS NOT NULL
    QUALIFY record_value IS NULL AND row_number() OVER (PARTITION BY record_key
        ORDER BY record_timestamp DESC, record_partition DESC, record_offset DESC) = 1),
units AS (
    SELECT 'archive' AS kind, coalesce(({VALID_TIME})::DATE::VARCHAR, 'undated') AS unit_name,
        count(record_key) AS erased, count(*) AS total, NULL AS sha256
    FROM landed_events LEFT JOIN deleted ON record_key = encode(event_publisher) GROUP BY 2
    UNION ALL
    SELECT 'folder', file_path, count(record_key), count(*) FILTER (is_line),
        sha256(string_agg(IF(record_key IS NULL, piece, ''), '' ORDER BY place)::BLOB)
    FROM {parse_events(_FILE_SEGMENTS, "line")} LEFT JOIN deleted ON record_key = encode(event_publisher)
    GROUP BY 2)
SELECT kind AS place, unit_name, erased, total - erased AS remaining, sha256
FROM units WHERE erased > 0"""
