"""Compare every plan that has an exact result with its reference SQL query."""

import pytest

from eventferry.plans import (
    archive,
    archive_sql,
    codec,
    codec_sql,
    export,
    export_sql,
    ingest,
    ingest_sql,
    landing,
    landing_sql,
    lifecycle,
    lifecycle_sql,
    publish,
    publish_sql,
    streams,
    streams_sql,
    topic,
    topic_sql,
)
from tests.support import assert_same_rows, run_sql

EXACT_MATCH_CASES = [
    (ingest.job_ingest, ingest_sql.LANDED_ENTRIES),
    (ingest.sink_json_stream, ingest_sql.LANDED_LINE_TEXTS),
    (ingest.source_topic_stream, ingest_sql.CAPTURED_RECORDS),
    (ingest.ingest_device_table, ingest_sql.DEVICE_ROWS),
    (ingest.ingest_quarantine, ingest_sql.RECORD_VALIDATION_RESULTS),
    (ingest.quarantine_redrive, ingest_sql.REPAIRED_ENTRIES),
    (ingest.job_ingest_from_latest, ingest_sql.LINES_AFTER_BACKLOG),
    (ingest.stream_start_latest, ingest_sql.RANGES_AFTER_BACKLOG),
    (ingest.job_ingest_restart, ingest_sql.LINES_BY_RUN),
    (ingest.stream_checkpoint_resume, ingest_sql.RANGES_BY_BATCH),
    (ingest.stream_append_mode, ingest_sql.LINES_PER_EVENT_ID),
    (ingest.stream_trigger_interval, ingest_sql.LINES_PER_MICRO_BATCH),
    (ingest.ingest_schema_upgrade, ingest_sql.UPGRADED_ENTRIES),
    (ingest.ingest_from_saved_offsets, ingest_sql.LINES_FROM_SAVED_OFFSETS),
    (ingest.ingest_backfill_skipped, ingest_sql.SKIPPED_LINES),
    (ingest.ingest_after_lost_checkpoint, ingest_sql.RECOVERED_LINES),
    (publish.publish_batched_envelopes, publish_sql.BATCHED_READINGS),
    (publish.publish_archive_replay, publish_sql.REPLAYED_ENTRIES),
    (publish.json_round_trip_any_schema, publish_sql.UNCHANGED_EVENTS_TABLE),
    (export.job_export, export_sql.EXPORTED_OBJECTS),
    (export.sink_object_store, export_sql.BACKED_UP_OBJECTS),
    (export.source_landed_files, export_sql.TOP_LEVEL_FILES),
    (export.filter_file_suffix, export_sql.EXPORTABLE_LISTING),
    (export.object_url, export_sql.OBJECT_URLS),
    (export.job_export_resume, export_sql.RESUME_ACTIONS),
    (export.export_committed_stream, export_sql.COMMITTED_UPLOADS),
    (export.job_export_then_ingest, export_sql.STORED_LINES_BY_ORIGIN),
    (export.job_ingest_to_store, export_sql.STORED_LINES),
    (codec.project_value_string, codec_sql.VALUE_TEXTS),
    (codec.json_parse_typed, codec_sql.PARSED_LEAVES),
    (codec.project_struct_expand, codec_sql.EXPANDED_EVENTS),
    (codec.sequence_event_offset, codec_sql.READING_COUNTERS),
    (codec.event_id_uuid, codec_sql.READING_IDS),
    (codec.event_time_text, codec_sql.READING_TIMES),
    (codec.project_event_envelope, codec_sql.ENVELOPE_LEAVES),
    (codec.json_encode_bytes, codec_sql.ENCODED_ENVELOPES),
    (topic.json_field_census, topic_sql.FIELD_PROFILE),
    (topic.topic_offset_gaps, topic_sql.OFFSET_GAPS),
    (topic.topic_partition_skew, topic_sql.PARTITION_SKEW),
    (topic.topic_latest_by_key, topic_sql.LATEST_BY_KEY),
    (topic.consumer_lag, topic_sql.CONSUMER_LAG),
    (topic.checkpoint_batch_stats, topic_sql.BATCH_STATS),
    (topic.delivery_delay_daily, topic_sql.DAILY_DELAYS),
    (topic.out_of_order_events, topic_sql.OUT_OF_ORDER_STATS),
    (topic.duplicate_events, topic_sql.DUPLICATES),
    (topic.publisher_clock_drift, topic_sql.CLOCK_DRIFT),
    (topic.traffic_anomalies, topic_sql.TRAFFIC_ANOMALIES),
    (landing.landed_json_read, landing_sql.LANDED_LINES),
    (landing.landed_file_index, landing_sql.FILE_INDEX),
    (landing.landing_commit_audit, landing_sql.COMMIT_AUDIT),
    (landing.landing_cleanup, landing_sql.REMOVABLE_FILES),
    (landing.export_backlog_daily, landing_sql.EXPORT_BACKLOG),
    (landing.event_freshness_daily, landing_sql.EVENT_FRESHNESS),
    (landing.store_backup_audit, landing_sql.BACKUP_STATUSES),
    (landing.landing_restore_plan, landing_sql.RESTORE_SOURCES),
    (landing.reconcile_event_copies, landing_sql.EVENT_COPIES),
    (archive.archive_load_files, archive_sql.LOAD_SUMMARY),
    (archive.archive_merge_events, archive_sql.MERGED_EVENTS),
    (archive.archive_field_quality, archive_sql.FIELD_QUALITY),
    (archive.archive_activity_rollup, archive_sql.ACTIVITY_ROLLUP),
    (archive.producer_runs, archive_sql.PRODUCER_RUNS),
    (archive.device_history, archive_sql.DEVICE_HISTORY),
    (archive.device_sites, archive_sql.DEVICE_SITES),
    (streams.stream_dedup_events, streams_sql.DEDUPLICATED_EVENTS),
    (streams.stream_window_counts, streams_sql.WINDOW_COUNTS),
    (streams.stream_active_devices, streams_sql.ACTIVE_DEVICES),
    (streams.stream_device_sessions, streams_sql.DEVICE_SESSIONS),
    (streams.stream_device_state_upsert, streams_sql.DEVICE_STATES),
    (streams.stream_silence_alerts, streams_sql.SILENCE_ALERTS),
    (streams.stream_new_devices, streams_sql.NEW_DEVICES),
    (streams.stream_export_deadline, streams_sql.EXPORT_DEADLINES),
    (lifecycle.job_clean_delivery, lifecycle_sql.RECORD_OUTCOMES),
    (lifecycle.job_store_to_table, lifecycle_sql.RESTORED_EVENTS),
    (lifecycle.archive_retention, lifecycle_sql.EXPIRED_DATES),
    (lifecycle.job_erase_publishers, lifecycle_sql.ERASED_UNITS),
]


@pytest.mark.parametrize(
    ("plan", "sql"),
    EXACT_MATCH_CASES,
    ids=[plan.__name__ for plan, _ in EXACT_MATCH_CASES],
)
def test_plan_matches_sql(data_dir, plan, sql, plan_result):
    assert_same_rows(plan_result, run_sql(sql, data_dir))


# Plans that use a different code path when the input is range-partitioned or too large to
# broadcast.
SIZE_DEPENDENT_PLANS = [
    ingest.job_ingest_restart,
    ingest.ingest_from_saved_offsets,
    publish.publish_batched_envelopes,
    publish.publish_archive_replay,
    export.job_export_resume,
    topic.consumer_lag,
    topic.delivery_delay_daily,
    landing.landing_commit_audit,
    archive.archive_merge_events,
    archive.producer_runs,
    archive.device_history,
    archive.device_sites,
    landing.reconcile_event_copies,
    lifecycle.job_erase_publishers,
]


@pytest.mark.parametrize("plan", SIZE_DEPENDENT_PLANS)
def test_plan_matches_sql_on_large_input_code_paths(
    spark, awkward_dir, many_chunks, monkeypatch, plan
):
    monkeypatch.setattr("eventferry.operators.joins.MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        plan(spark, awkward_dir).toArrow(),
        run_sql(dict(EXACT_MATCH_CASES)[plan], awkward_dir),
    )
