"""DuckDB SQL for the expected results of the archive loads and reports."""

from eventferry.plans.event_sql import (
    COUNTER,
    ENTRY_COUNT,
    HEADER_COLUMNS,
    HEADER_COLUMNS_WITH_COUNT,
    POSITION_COLUMNS,
    TOPIC_EVENTS,
    VALID_TIME,
    entries,
    parse_line_events,
    extract_sightings,
    filter_timestamped_events,
)

_EVENT = f"{HEADER_COLUMNS}, event_data"

TIMED_SIGHTINGS = f"""
SELECT device_id, device_name, age, event_ts FROM {extract_sightings(filter_timestamped_events("landed_events"))}"""

LOAD_SUMMARY = f"""
WITH loadable AS (
    SELECT file_content, CASE WHEN committed_at < '2025-03-04' THEN 1 ELSE 2 END AS load_number
    FROM landed_files JOIN (SELECT DISTINCT * FROM sink_commits) logged USING (file_path)
    WHERE logged.size_bytes = octet_length(file_content))
SELECT load_number, ({VALID_TIME})::DATE AS event_date, count(*) AS row_count,
    coalesce(sum({ENTRY_COUNT}), 0)::BIGINT AS entry_count
FROM (
    SELECT 0 AS load_number, {_EVENT} FROM landed_events
    UNION ALL SELECT load_number, {_EVENT} FROM {parse_line_events("loadable")})
GROUP BY 1, 2"""

MERGED_EVENTS = f"""
WITH incoming AS (
    SELECT {_EVENT} FROM {TOPIC_EVENTS} WHERE event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id
        ORDER BY record_timestamp DESC, record_partition DESC, record_offset DESC) = 1),
held AS (
    SELECT event_id, list(DISTINCT json_array({_EVENT})) versions FROM landed_events GROUP BY 1),
merged AS (
    SELECT {_EVENT}, 'kept' AS action FROM landed_events ANTI JOIN incoming USING (event_id)
    UNION ALL
    SELECT {_EVENT}, CASE WHEN versions IS NULL THEN 'inserted'
        WHEN versions = [json_array({_EVENT})] THEN 'unchanged' ELSE 'updated' END
    FROM incoming LEFT JOIN held USING (event_id))
SELECT {HEADER_COLUMNS_WITH_COUNT}, list_sum(list_transform(event_data.devices, lambda e: e.age))::BIGINT AS age_sum,
    action
FROM merged"""


def _count_entries_missing(field: str) -> str:
    missing_entries = f"list_filter(event_data.devices, lambda e: e.{field} IS NULL)"
    return f"coalesce(sum(len({missing_entries})), 0)::BIGINT"


FIELD_QUALITY = f"""
SELECT event_publisher, count(*) AS row_count,
    count(*) FILTER (coalesce({HEADER_COLUMNS}) IS NULL AND event_data IS NULL) AS all_null,
    count(*) - count(nullif(event_id, '')) AS no_id,
    count(*) - count({COUNTER}) AS bad_counter,
    count(*) - count({VALID_TIME}) AS bad_time,
    count(*) - count(nullif({ENTRY_COUNT}, 0)) AS no_entries,
    coalesce(sum({ENTRY_COUNT}), 0)::BIGINT AS entry_count,
    {_count_entries_missing("device_id")} AS no_device_id,
    {_count_entries_missing("device_name")} AS no_name,
    {_count_entries_missing("age")} AS no_age
FROM landed_events GROUP BY 1"""

ACTIVITY_ROLLUP = f"""
WITH numbered AS MATERIALIZED (
    SELECT *, ({VALID_TIME})::DATE AS event_date, row_number() OVER () AS row FROM landed_events)
SELECT ['date_publisher', 'date', 'publisher', 'total'][grouping(event_date, event_publisher) + 1]
        AS grain,
    event_date, event_publisher, count(DISTINCT row) AS event_count,
    count(DISTINCT nullif(event_id, '')) AS distinct_events, count(device_id) AS sightings,
    count(DISTINCT device_id) AS distinct_devices, avg(age) FILTER (device_id IS NOT NULL) mean_age
FROM {entries("numbered")} GROUP BY CUBE (event_date, event_publisher) HAVING count(*) > 0"""

PRODUCER_RUNS = f"""
WITH counted AS (
    SELECT DISTINCT event_publisher, event_ts, {COUNTER} AS counter FROM {filter_timestamped_events("landed_events")}
    WHERE event_publisher IS NOT NULL AND counter IS NOT NULL),
marked AS (
    SELECT *, coalesce(counter <= lag(counter) OVER (
        PARTITION BY event_publisher ORDER BY event_ts, counter), true) AS restarts
    FROM counted),
numbered AS (
    SELECT *, count(*) FILTER (restarts) OVER (
        PARTITION BY event_publisher ORDER BY event_ts, counter) AS run_number
    FROM marked)
SELECT event_publisher, run_number, min(event_ts) AS started_at, max(event_ts) AS ended_at,
    min(counter) AS first_counter, max(counter) AS last_counter, count(*) AS event_count,
    greatest(max(counter) - 99, 0) - count(*) FILTER (counter >= 100) AS missing_count
FROM numbered GROUP BY 1, 2"""

DEVICE_HISTORY = f"""
WITH kept AS (
    SELECT * FROM ({TIMED_SIGHTINGS}) QUALIFY row_number() OVER (PARTITION BY device_id, event_ts
        ORDER BY device_name DESC NULLS LAST, age DESC NULLS LAST) = 1),
marked AS (
    SELECT *, json_array(device_name, age) IS DISTINCT FROM lag(json_array(device_name, age))
        OVER (PARTITION BY device_id ORDER BY event_ts) AS changes
    FROM kept),
numbered AS (
    SELECT *, count(*) FILTER (changes) OVER (PARTITION BY device_id ORDER BY event_ts)
        AS version_number
    FROM marked)
SELECT device_id, version_number, device_name, age, min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY device_id ORDER BY version_number) AS valid_to,
    count(*) AS sightings
FROM numbered GROUP BY 1, 2, 3, 4"""

DEVICE_SITES = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT device_id, event_publisher FROM {extract_sightings("landed_events")}
    WHERE event_publisher IS NOT NULL),
neighbours AS (
    SELECT DISTINCT a.event_publisher, b.event_publisher AS neighbour
    FROM links a JOIN links b USING (device_id)),
reached AS (
    SELECT event_publisher, min(device_id) AS origin FROM links GROUP BY 1
    UNION SELECT neighbour, origin FROM reached JOIN neighbours USING (event_publisher)),
located AS (
    SELECT * FROM links
    JOIN (SELECT event_publisher, min(origin) AS site_id FROM reached GROUP BY 1)
        USING (event_publisher))
SELECT DISTINCT device_id, site_id, count(DISTINCT device_id) OVER site AS site_devices,
    count(DISTINCT event_publisher) OVER site AS site_publishers
FROM located WINDOW site AS (PARTITION BY site_id)"""

# Exact results that the sketches and the Bloom filter approximate.
EXACT_DISTINCT_DEVICES = f"""
SELECT DISTINCT event_ts::DATE AS event_date, count(*) OVER day AS sightings,
    count(DISTINCT device_id) OVER day AS day_devices,
    count(DISTINCT device_id) OVER (ORDER BY event_ts::DATE RANGE INTERVAL 6 DAY PRECEDING)
        AS week_devices
FROM ({TIMED_SIGHTINGS}) WINDOW day AS (PARTITION BY event_ts::DATE)"""

EXACT_SEEN_EVENTS = f"""
SELECT {POSITION_COLUMNS}, event_id,
    event_id IN (SELECT event_id FROM landed_events WHERE event_id <> '') AS maybe_archived
FROM {TOPIC_EVENTS} WHERE event_id <> ''"""
