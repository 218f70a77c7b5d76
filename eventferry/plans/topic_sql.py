"""DuckDB SQL equivalents of the topic and consumer reports."""

from eventferry.plans.event_sql import (
    ALL_EVENTS,
    POSITION_COLUMNS,
    TOPIC_EVENTS,
    filter_timestamped_events,
)

_VALUE_BYTES = "coalesce(sum(octet_length(record_value)), 0)::BIGINT"

DELAYS = f"""
SELECT topic, {POSITION_COLUMNS}, event_publisher, event_ts, record_timestamp::DATE AS record_date,
    epoch_us(record_timestamp) - epoch_us(event_ts) AS delay_us
FROM {filter_timestamped_events(ALL_EVENTS)}"""


def _percentile(value: str, percent: int, window: str = "") -> str:
    return f"list_sort(list({value}) {window})[ceil(count(*) {window} * {percent} / 100)::BIGINT]"


FIELD_PROFILE = f"""
WITH RECURSIVE nodes AS (
    SELECT {POSITION_COLUMNS}, record_timestamp, NULL::VARCHAR AS field_path, document AS node
    FROM {TOPIC_EVENTS} WHERE readable
    UNION ALL
    SELECT {POSITION_COLUMNS}, record_timestamp, unnest(CASE json_type(node)
        WHEN 'ARRAY' THEN list_transform(json_extract(node, '$[*]'),
            lambda element: struct_pack(path := field_path || '[]', child := element))
        ELSE list_transform(json_keys(node), lambda name: struct_pack(
            path := concat_ws('.', field_path, name),
            child := list_reverse(json_extract(node, '$.*'))[
                list_position(list_reverse(json_keys(node)), name)])) END, max_depth := 2)
    FROM nodes)
SELECT field_path,
    CASE WHEN regexp_full_match(node, '-?[0-9]+') THEN 'integer'
        WHEN json_type(node) = 'DOUBLE' THEN 'float'
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        ELSE lower(json_type(node)) END AS json_type,
    count(DISTINCT ({POSITION_COLUMNS})) AS record_count,
    min(record_timestamp) AS first_seen, max(record_timestamp) AS last_seen,
    field_path IN ('eventId', 'eventOffset', 'eventPublisher', 'eventTime', 'data', 'data.devices',
        'data.devices[]', 'data.devices[].deviceId', 'data.devices[].name', 'data.devices[].age')
        AS in_schema
FROM nodes WHERE field_path IS NOT NULL GROUP BY 1, 2"""

OFFSET_GAPS = """
SELECT topic, record_partition, lag(record_offset) OVER log + 1 AS first_missing,
    record_offset - 1 AS last_missing, record_offset - first_missing AS missing_count,
    lag(record_timestamp) OVER log AS before_timestamp, record_timestamp AS after_timestamp
FROM topic_records
WINDOW log AS (PARTITION BY topic, record_partition ORDER BY record_offset)
QUALIFY missing_count > 0"""

PARTITION_SKEW = f"""
WITH loads AS (
    SELECT topic, record_partition, count(*) AS record_count, {_VALUE_BYTES} AS value_bytes,
        count(DISTINCT record_key) AS distinct_keys, count(*) - count(record_key) AS keyless_records
    FROM topic_records GROUP BY ALL),
tops AS (
    SELECT topic, record_partition, lower(hex(record_key)) AS top_key_hex, count(*) AS records
    FROM topic_records WHERE record_key IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY topic, record_partition ORDER BY records DESC, top_key_hex) = 1)
SELECT loads.*, top_key_hex, coalesce(records, 0) AS top_key_records,
    record_count / avg(record_count) OVER (PARTITION BY topic) AS load_ratio
FROM loads LEFT JOIN tops USING (topic, record_partition)"""

LATEST_BY_KEY = f"""
SELECT topic, lower(hex(record_key)) AS key_hex, {POSITION_COLUMNS}, record_timestamp, event_id,
    count(*) OVER (PARTITION BY topic, record_key) - 1 AS superseded
FROM {ALL_EVENTS} WHERE record_key IS NOT NULL
QUALIFY record_value IS NOT NULL AND row_number() OVER (PARTITION BY topic, record_key
    ORDER BY record_timestamp DESC, record_partition DESC, record_offset DESC) = 1"""

CONSUMER_LAG = """
WITH saved AS (
    SELECT topic, record_partition, arg_max(end_offset, batch_id) AS committed_offset
    FROM checkpoint_offsets WHERE committed_at IS NOT NULL GROUP BY ALL),
placed AS (
    SELECT *, record_offset >= coalesce(committed_offset, record_offset) AS unread,
        record_timestamp < max(record_timestamp) OVER () - INTERVAL 2 HOUR AS expired
    FROM topic_records LEFT JOIN saved USING (topic, record_partition))
SELECT topic, record_partition, committed_offset, max(record_offset) + 1 AS log_end_offset,
    count(*) FILTER (unread) AS unread_records,
    coalesce(sum(octet_length(record_value)) FILTER (unread), 0)::BIGINT AS unread_bytes,
    min(record_timestamp) FILTER (unread) AS oldest_unread,
    count(*) FILTER (unread AND expired) AS expired_records
FROM placed WHERE topic IN (SELECT topic FROM checkpoint_offsets) GROUP BY ALL"""

BATCH_STATS = f"""
WITH assigned AS (
    SELECT topic, {POSITION_COLUMNS}, min(batch_id) AS batch_id
    FROM topic_records JOIN checkpoint_offsets USING (topic, record_partition)
    WHERE end_offset > record_offset GROUP BY ALL),
contents AS (
    SELECT batch_id, topic, record_partition, count(*) AS records, {_VALUE_BYTES} AS size,
        min(record_timestamp) AS oldest
    FROM assigned JOIN topic_records USING (topic, {POSITION_COLUMNS})
    WHERE batch_id > (SELECT min(batch_id) FROM checkpoint_offsets) GROUP BY ALL)
SELECT batch_id, coalesce(sum(records), 0)::BIGINT AS record_count,
    coalesce(sum(size), 0)::BIGINT AS value_bytes,
    coalesce(max(records), 0) AS largest_partition_records,
    max(epoch_us(planned_at) - epoch_us(oldest)) AS max_wait_us,
    CASE WHEN count(committed_at) = count(*)
        THEN epoch_us(max(committed_at)) - epoch_us(min(planned_at)) END AS duration_us
FROM checkpoint_offsets LEFT JOIN contents USING (batch_id, topic, record_partition) GROUP BY ALL"""

DAILY_DELAYS = f"""
SELECT event_publisher, record_date, count(*) AS event_count, min(delay_us) AS min_us,
    {_percentile("delay_us", 50)} AS p50_us, {_percentile("delay_us", 95)} AS p95_us,
    {_percentile("delay_us", 99)} AS p99_us, max(delay_us) AS max_us
FROM ({DELAYS}) WHERE topic = 'devices' GROUP BY 1, 2"""

OUT_OF_ORDER_STATS = f"""
WITH trailed AS (
    SELECT event_publisher, greatest(0, epoch_us(max(event_ts) OVER (
        PARTITION BY event_publisher, record_partition ORDER BY record_offset))
        - epoch_us(event_ts)) AS lateness
    FROM ({DELAYS})
    WHERE topic = 'devices' AND event_publisher IS NOT NULL AND delay_us >= -86400000000)
SELECT event_publisher, count(*) AS event_count, count(*) FILTER (lateness > 0) AS late_count,
    count(*) FILTER (lateness > 30000000) AS late_over_30s,
    count(*) FILTER (lateness > 7200000000) AS late_over_2h, max(lateness) AS max_lateness_us
FROM trailed GROUP BY ALL"""

DUPLICATES = f"""
SELECT event_id, count(*) AS copies,
    count(DISTINCT json_array(event_offset, event_publisher, event_data, event_time)) AS versions,
    min(record_timestamp) AS first_seen, max(record_timestamp) AS last_seen
FROM {TOPIC_EVENTS} WHERE event_id <> '' GROUP BY 1 HAVING copies > 1"""

CLOCK_DRIFT = f"""
WITH medians AS (
    SELECT event_publisher, record_date, {_percentile("delay_us", 50)} / 1e6 AS delay_s,
        record_date - min(record_date) OVER (PARTITION BY event_publisher) AS days
    FROM ({DELAYS})
    WHERE topic = 'devices' AND event_publisher IS NOT NULL AND abs(delay_us) <= 86400000000
    GROUP BY 1, 2)
SELECT event_publisher, count(*) AS day_count, min(record_date) AS first_date,
    regr_intercept(delay_s, days) AS base_delay_s, regr_slope(delay_s, days) AS drift_s_per_day
FROM medians GROUP BY 1 HAVING day_count >= 3"""

TRAFFIC_ANOMALIES = f"""
WITH days AS (
    SELECT topic, unnest((SELECT list(DISTINCT record_timestamp::DATE) FROM topic_records)) AS day
    FROM (SELECT DISTINCT topic FROM topic_records)),
hours AS (SELECT topic, day + to_hours(unnest(range(24))) AS hour_start FROM days),
counts AS (
    SELECT topic, hour_start, count(record_offset) AS record_count
    FROM hours LEFT JOIN (
        SELECT *, date_trunc('hour', record_timestamp) AS hour_start FROM topic_records)
        USING (topic, hour_start)
    GROUP BY ALL),
usual AS (
    SELECT *, {_percentile("record_count", 50, "OVER alike")} AS usual_count
    FROM counts WINDOW alike AS (PARTITION BY topic, hour(hour_start)))
SELECT *, {_percentile("abs(record_count - usual_count)", 50, "OVER alike")} AS usual_deviation,
    CASE WHEN record_count - usual_count > 5 * greatest(usual_deviation, 1) THEN 'high'
        WHEN usual_count - record_count > 5 * greatest(usual_deviation, 1) THEN 'low'
        ELSE 'normal' END AS verdict
FROM usual WINDOW alike AS (PARTITION BY topic, hour(hour_start))"""
