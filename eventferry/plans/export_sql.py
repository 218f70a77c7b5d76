"""DuckDB SQL for the expected results of the export plans."""

from eventferry.plans.event_sql import (
    HEADER_COLUMNS_WITH_COUNT,
    IS_EXPORTABLE,
    TOPIC_EVENTS,
    parse_line_events,
)
from eventferry.plans.publish_sql import PUBLISHED_READINGS

EXPORTABLE_FILES = f"(SELECT * FROM landed_files WHERE {IS_EXPORTABLE})"
_SIZE = "octet_length(file_content)"
_URL = "'https://store.example/v1/acct/landing/' || file_path AS object_url"

EXPORTED_OBJECTS = f"""
SELECT file_path AS object_name, {_URL}, {_SIZE} AS size_bytes, sha256(file_content) AS sha256
FROM {EXPORTABLE_FILES}"""

BACKED_UP_OBJECTS = f"""
SELECT file_path AS object_name, {_SIZE} AS size_bytes, md5(file_content) AS etag
FROM landed_files"""

TOP_LEVEL_FILES = f"""
SELECT file_path AS file_name, {_SIZE} AS size_bytes, sha256(file_content) AS sha256,
    file_path LIKE '%.json' AS is_json
FROM landed_files WHERE file_path NOT LIKE '%/%'"""

EXPORTABLE_LISTING = (
    f"SELECT file_path, modified_at, size_bytes FROM {EXPORTABLE_FILES}"
)

OBJECT_URLS = f"SELECT file_path AS object_name, {_URL} FROM {EXPORTABLE_FILES}"

RESUME_ACTIONS = f"""
SELECT coalesce(file_path, o.object_name) AS object_name,
    CASE WHEN file_path IS NULL THEN 'kept'
        WHEN o.object_name IS NULL THEN 'created'
        WHEN o.size_bytes = {_SIZE} AND o.etag = md5(file_content) THEN 'skipped'
        ELSE 'replaced' END AS action,
    coalesce({_SIZE}, o.size_bytes) AS size_bytes,
    coalesce(md5(file_content), o.etag) AS etag,
    CASE WHEN action IN ('created', 'replaced') THEN {_SIZE} ELSE 0 END AS bytes_sent
FROM {EXPORTABLE_FILES}
FULL JOIN (SELECT * FROM stored_objects WHERE container = 'landing') o
    ON o.object_name = file_path"""

COMMITTED_UPLOADS = f"""
SELECT file_path, batch_id,
    CASE WHEN file_content IS NULL THEN 'missing'
        WHEN {_SIZE} <> logged.size_bytes THEN 'damaged' ELSE 'uploaded' END AS status,
    CASE WHEN status = 'uploaded' THEN {_SIZE} END AS stored_bytes,
    CASE WHEN status = 'uploaded' THEN sha256(file_content) END AS sha256
FROM (SELECT DISTINCT * FROM sink_commits) logged LEFT JOIN landed_files USING (file_path)"""

STORED_LINES_BY_ORIGIN = f"""
SELECT origin, event_id, count(*) AS line_count FROM (
    SELECT 'earlier' AS origin, event_id FROM {parse_line_events(EXPORTABLE_FILES)}
    UNION ALL SELECT 'ingested', event_id FROM {TOPIC_EVENTS})
GROUP BY ALL"""

STORED_LINES = f"SELECT {HEADER_COLUMNS_WITH_COUNT} FROM {TOPIC_EVENTS}"

# Event IDs are omitted because each run generates new ones.
STORED_READINGS = f"""
SELECT event_offset::VARCHAR AS event_offset, event_publisher, device_id::VARCHAR AS device_id,
    device_name, age, event_time
FROM ({PUBLISHED_READINGS})"""
