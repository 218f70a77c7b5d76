"""DuckDB SQL equivalents of the landing folder reports."""

from eventferry.plans.event_sql import (
    COMMITTED_FILES,
    FOLDER_EVENTS,
    HEADER_COLUMNS_WITH_COUNT,
    IS_EXPORTABLE,
    TOPIC_EVENTS,
    VALID_TIME,
)

LANDED_LINES = f"""
SELECT file_path, line_number, readable, {HEADER_COLUMNS_WITH_COUNT},
    event_data.devices[1].device_id AS first_device_id
FROM {FOLDER_EVENTS}"""

FILE_INDEX = f"""
WITH lines AS (SELECT *, {VALID_TIME} AS event_ts FROM {FOLDER_EVENTS})
SELECT file_path, count(line) AS line_count, count(*) FILTER (NOT readable) AS unreadable_lines,
    count(event_ts) AS timed_lines,
    min(event_ts) AS min_event_time, max(event_ts) AS max_event_time,
    list_unique(flatten(list(list_transform(event_data.devices, lambda e: e.device_id))))::BIGINT
        AS distinct_devices
FROM {COMMITTED_FILES} LEFT JOIN lines USING (file_path) GROUP BY 1"""

COMMIT_AUDIT = f"""
WITH audit AS (
    SELECT file_path, file_content, logged_bytes, octet_length(file_content) AS actual_bytes,
        CASE WHEN logged_bytes = actual_bytes THEN 'ok'
            WHEN logged_bytes <> actual_bytes THEN 'damaged'
            WHEN actual_bytes IS NULL THEN 'missing'
            WHEN {IS_EXPORTABLE} THEN 'orphan' ELSE 'other' END AS status
    FROM landed_files
    FULL JOIN (SELECT DISTINCT file_path, size_bytes AS logged_bytes FROM sink_commits)
        USING (file_path))
SELECT file_path, status, logged_bytes, actual_bytes,
    CASE WHEN status = 'orphan' AND actual_bytes > 0
        THEN min(file_path) FILTER (status = 'ok') OVER (PARTITION BY file_content) END AS copy_of
FROM audit"""

REMOVABLE_FILES = f"""
WITH exported AS (
    SELECT file_path, 'exported' AS reason, o.size_bytes AS freed_bytes
    FROM landed_files JOIN stored_objects o ON object_name = file_path AND container = 'landing'
        AND o.size_bytes = octet_length(file_content) AND etag = md5(file_content)
    WHERE {IS_EXPORTABLE}
        AND modified_at < (SELECT max(modified_at) FROM landed_files) - INTERVAL 72 HOUR)
SELECT * FROM exported
UNION ALL
SELECT file_path, 'checksum', octet_length(file_content) FROM landed_files
WHERE file_path IN (SELECT '.' || file_path || '.crc' FROM exported)"""

EXPORT_BACKLOG = f"""
WITH files AS (
    SELECT octet_length(file_content) AS size, modified_at::DATE AS landed,
        CASE WHEN uploaded_at IS NOT NULL THEN greatest(uploaded_at, modified_at)::DATE END exported
    FROM landed_files LEFT JOIN stored_objects ON object_name = file_path AND container = 'landing'
    WHERE {IS_EXPORTABLE}),
dates AS (SELECT DISTINCT unnest([landed, exported]) AS report_date FROM files)
SELECT report_date, count(*) FILTER (landed = report_date) AS files_landed,
    count(*) FILTER (exported = report_date) AS files_exported,
    count(*) FILTER (exported IS NULL OR exported > report_date) AS files_pending,
    coalesce(sum(size) FILTER (exported IS NULL OR exported > report_date), 0)::BIGINT bytes_pending
FROM dates JOIN files ON landed <= report_date GROUP BY 1"""

EVENT_COPIES = f"""
SELECT event_id, count(*) FILTER (place = 'topic') AS topic_copies,
    count(*) FILTER (place = 'folder') AS folder_copies,
    count(*) FILTER (place = 'archive') AS archive_copies,
    CASE folder_copies + archive_copies
        WHEN 0 THEN 'unlanded' WHEN 1 THEN 'stored_once' ELSE 'stored_repeatedly' END AS status
FROM (
    SELECT event_id, 'topic' AS place FROM {TOPIC_EVENTS}
    UNION ALL SELECT event_id, 'folder' FROM {FOLDER_EVENTS}
    UNION ALL SELECT event_id, 'archive' FROM landed_events)
WHERE event_id <> '' GROUP BY 1"""

EVENT_FRESHNESS = f"""
WITH intact AS (
    SELECT file_path, uploaded_at FROM landed_files JOIN stored_objects stored
    ON object_name = file_path AND container = 'landing'
        AND stored.size_bytes = octet_length(file_content) AND etag = md5(file_content)),
events AS (
    SELECT committed_at::DATE AS commit_date, {VALID_TIME} AS event_ts, committed_at AS landed,
        uploaded_at AS exported
    FROM {FOLDER_EVENTS}
    JOIN (SELECT DISTINCT file_path, committed_at FROM sink_commits) USING (file_path)
    LEFT JOIN intact USING (file_path)
    WHERE event_ts IS NOT NULL),
daily AS (
    SELECT commit_date, stage, count(*) AS n,
        list_sort(list(epoch_us(reached_at) - epoch_us(event_ts))) AS ages
    FROM events UNPIVOT (reached_at FOR stage IN (landed, exported)) GROUP BY ALL)
SELECT commit_date, stage, n AS event_count, ages[(n * 50 + 99) // 100] AS p50_us,
    ages[(n * 95 + 99) // 100] AS p95_us, ages[(n * 99 + 99) // 100] AS p99_us
FROM daily"""

BACKUP_STATUSES = """
SELECT object_name,
    CASE WHEN backup.container IS NULL THEN 'not_backed_up'
        WHEN original.container IS NULL THEN 'only_in_backup'
        WHEN original.size_bytes <> backup.size_bytes THEN 'different'
        WHEN original.etag <> backup.etag THEN 'different'
        WHEN original.etag = backup.etag THEN 'identical' ELSE 'unverified' END AS status,
    original.size_bytes, backup.size_bytes AS backup_bytes
FROM (SELECT * FROM stored_objects WHERE container = 'landing') original
FULL JOIN (SELECT * FROM stored_objects WHERE container = 'landing-backup') backup
    USING (object_name)"""

RESTORE_SOURCES = """
WITH lost AS (
    SELECT DISTINCT file_path, c.size_bytes AS logged_bytes,
        octet_length(file_content) AS actual_bytes
    FROM sink_commits c LEFT JOIN landed_files USING (file_path)
    WHERE actual_bytes IS DISTINCT FROM logged_bytes)
SELECT *, CASE WHEN actual_bytes IS NULL THEN 'missing' ELSE 'damaged' END AS status,
    (SELECT min(container) FROM stored_objects
        WHERE object_name = file_path AND size_bytes = logged_bytes
            AND container IN ('landing', 'landing-backup')) AS restore_from
FROM lost"""
