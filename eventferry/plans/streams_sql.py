"""DuckDB batch queries for the expected final results of the streaming jobs."""

from eventferry.plans.archive_sql import TIMED_SIGHTINGS
from eventferry.plans.event_sql import (
    DEVICE_RECORDS,
    HEADER_COLUMNS_WITH_COUNT,
    POSITION_COLUMNS,
    TOPIC_EVENTS,
    extract_sightings,
    filter_timestamped_events,
)

_SIGHTINGS = f"SELECT device_id, device_name, age, event_ts FROM {extract_sightings(filter_timestamped_events(TOPIC_EVENTS))}"

DEDUPLICATED_EVENTS = f"""
SELECT {POSITION_COLUMNS}, {HEADER_COLUMNS_WITH_COUNT} FROM {TOPIC_EVENTS}
QUALIFY coalesce(event_id, '') = ''
    OR row_number() OVER (PARTITION BY event_id ORDER BY record_timestamp, {POSITION_COLUMNS}) = 1"""

WINDOW_COUNTS = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start, event_publisher,
    count(*) FILTER (record_timestamp <= event_ts + INTERVAL 2 HOUR) AS on_time_count,
    count(*) FILTER (record_timestamp > event_ts + INTERVAL 2 HOUR) AS late_count
FROM {filter_timestamped_events(TOPIC_EVENTS)} GROUP BY 1, 2"""

ACTIVE_DEVICES = f"""
SELECT window_start, count(DISTINCT device_id) AS active_devices, count(*) AS sightings FROM (
    SELECT device_id,
        time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45])) window_start
    FROM ({_SIGHTINGS}))
GROUP BY 1"""

DEVICE_SESSIONS = f"""
WITH marked AS (
    SELECT *, event_ts >= lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts)
        + INTERVAL 5 MINUTE AS after_pause
    FROM ({_SIGHTINGS})),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY device_id ORDER BY event_ts) AS number
    FROM marked)
SELECT device_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) sightings
FROM numbered GROUP BY device_id, number"""

DEVICE_STATES = f"""
SELECT device_id, device_name, age, min(event_ts) OVER device AS first_seen, event_ts AS last_seen,
    count(*) OVER device AS sightings
FROM ({TIMED_SIGHTINGS} UNION ALL {_SIGHTINGS})
WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (PARTITION BY device_id
    ORDER BY event_ts DESC, device_name DESC NULLS LAST, age DESC NULLS LAST) = 1"""

SILENCE_ALERTS = f"""
SELECT lower(hex(record_key)) AS key_hex, record_timestamp AS silent_since,
    lead(record_timestamp) OVER (PARTITION BY record_key ORDER BY record_timestamp) AS resumed_at
FROM {DEVICE_RECORDS}
QUALIFY record_key IS NOT NULL
    AND coalesce(resumed_at, max(record_timestamp) OVER ()) > silent_since + INTERVAL 24 HOUR"""

NEW_DEVICES = f"""
SELECT device_id, record_timestamp AS first_seen, event_id, event_publisher, device_name
FROM {extract_sightings(TOPIC_EVENTS)}
ANTI JOIN (SELECT device_id FROM {extract_sightings("landed_events")}) USING (device_id)
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY record_timestamp, {POSITION_COLUMNS}, entry_index) = 1"""

EXPORT_DEADLINES = """
SELECT file_path, committed_at, uploaded_at,
    epoch_us(uploaded_at) - epoch_us(committed_at) AS wait_us, uploaded_at IS NULL AS overdue
FROM (SELECT DISTINCT file_path, committed_at FROM sink_commits)
LEFT JOIN stored_objects ON object_name = file_path AND container = 'landing'
    AND uploaded_at BETWEEN committed_at AND committed_at + INTERVAL 6 HOUR"""

# Exact counts that the heavy-hitter sketch approximates.
SIGHTINGS_PER_DEVICE = f"""
SELECT device_id, count(*) AS sightings FROM {extract_sightings(TOPIC_EVENTS)} GROUP BY 1"""
