"""Tests for ingest job restarts, crashes and recovery, using synthetic records."""

import json
import logging
import os
import shutil
import signal
import threading
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from eventferry.jobs import ingest, recovery
from eventferry.sources.commit_log import committed_files
from eventferry.sources.feeds import deliver
from eventferry.sources.landing import read_landed
from eventferry.sources.topics import EARLIEST, LATEST, FolderTopic
from eventferry.streaming.control import (
    AVAILABLE_NOW,
    LostCheckpointError,
    LostOutputError,
    wait_until_caught_up,
    finish,
    run_until_stopped,
)
from eventferry.streaming.progress import ProgressRecorder, compute_offset_lag
from tests.samples import START, make_event_value, record, table
from tests.support import column, read_folder_bytes, delete_last_commit, to_tuples


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def arrive(spark, topic):
    """Return a function that publishes records with ``<partition>/<offset>`` event IDs."""

    def publish_records(*offsets, partition=0):
        rows = [
            record(n, make_event_value(f"{partition}/{n}"), partition=partition)
            for n in offsets
        ]
        deliver(table(spark, "topic_records", rows), topic.path)

    return publish_records


@pytest.fixture
def run(spark, topic, landing, checkpoint):
    """Return a function that ingests the available records and returns all landed event IDs."""

    def run_ingest(start=EARLIEST, checkpoint=checkpoint):
        records_df = topic.stream(spark, checkpoint, start)
        finish(
            ingest.start_ingest(records_df, landing, checkpoint, trigger=AVAILABLE_NOW)
        )
        return column(read_landed(spark, landing), "eventId")

    return run_ingest


def read_part_files(folder):
    return {
        name: data
        for name, data in read_folder_bytes(folder).items()
        if name.startswith("part-")
    }


def test_writes_plain_unpartitioned_json_lines_without_record_metadata(
    spark, topic, landing, run
):
    rows = [
        record(
            0, b'{"eventOffset": 100, "data": {"devices": [{"deviceId": 4}]}, "x": 1}'
        )
    ]
    rows += [record(1, None), record(2, make_event_value("elsewhere"), topic="Devices")]
    deliver(table(spark, "topic_records", rows), topic.path)
    run()
    files = read_part_files(landing)
    assert all(name.endswith(".json") and "/" not in name for name in files)
    assert sorted(b"".join(files.values()).splitlines()) == [
        b'{"eventOffset":"100","data":{"devices":[{"deviceId":"4"}]}}',
        b"{}",
    ]


def test_restarts_only_append_and_ignore_uncommitted_files(arrive, run, landing):
    arrive(0, 1)
    run()
    initial_files = read_part_files(landing)
    Path(landing, "leftover.json").write_bytes(make_event_value("never committed"))
    arrive(2)
    assert run() == run() == ["0/0", "0/1", "0/2"]
    assert initial_files.items() < read_part_files(landing).items()


def test_batch_replayed_after_crash_is_written_once(arrive, run, checkpoint):
    arrive(0)
    run()
    delete_last_commit(checkpoint)
    arrive(1)
    assert run() == ["0/0", "0/1"]


def test_latest_starting_offsets_are_pinned_on_first_run(arrive, run):
    arrive(5, 6)
    assert run(LATEST) == []
    arrive(7)
    arrive(0, partition=1)
    assert run(LATEST) == run(EARLIEST) == ["0/7", "1/0"]


def test_existing_checkpoint_overrides_latest(arrive, run):
    arrive(0)
    run(EARLIEST)
    arrive(1)
    assert run(LATEST) == ["0/0", "0/1"]


def test_unstarted_stream_does_not_pin_starting_offsets(
    spark, topic, checkpoint, arrive, run
):
    arrive(0, 1)
    topic.stream(spark, checkpoint, LATEST)
    assert run(EARLIEST) == ["0/0", "0/1"]


@pytest.mark.parametrize("broadcast_bytes", [1, 10_000], ids=["salted", "broadcast"])
def test_lost_checkpoint_is_detected_and_recovered(
    spark, topic, landing, arrive, run, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "eventferry.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    arrive(0, 1)
    run()
    arrive(2)
    Path(landing, "leftover.json").write_bytes(make_event_value("0/2"))
    initial_files = read_folder_bytes(landing)
    with pytest.raises(LostCheckpointError):
        run(checkpoint=str(tmp_path / "blank"))

    committed_files_df = committed_files(spark, landing)
    paths = str(tmp_path / "recovered"), str(tmp_path / "new-checkpoint")
    for _ in range(2):
        finish(
            recovery.start_recovery(
                topic, committed_files_df, *paths, trigger=AVAILABLE_NOW
            )
        )
    assert column(read_landed(spark, paths[0]), "eventId") == ["0/2"]
    assert read_folder_bytes(landing) == initial_files

    arrive(3)
    finish(
        ingest.start_ingest(
            topic.stream(spark, paths[1]), *paths, trigger=AVAILABLE_NOW
        )
    )
    assert column(read_landed(spark, paths[0]), "eventId") == ["0/2", "0/3"]


def test_rejects_checkpoint_restored_from_stale_backup(arrive, run, checkpoint):
    arrive(0)
    run()
    backup = shutil.copytree(checkpoint, f"{checkpoint}-backup")
    arrive(1)
    run()
    with pytest.raises(LostCheckpointError):
        run(checkpoint=backup)


def test_rejects_checkpoint_reuse_with_different_output_path(
    spark, topic, arrive, run, checkpoint
):
    arrive(0)
    run()
    with pytest.raises(LostOutputError):
        ingest.start_ingest(
            topic.stream(spark, checkpoint), f"{checkpoint}-landing", checkpoint
        )


@pytest.fixture
def offset_log(spark):
    """Offset log of a consumer that started at 1, committed 2 and crashed before committing 4."""
    batches = [(0, 1, START), (1, 2, START), (2, 4, None)]
    rows = [
        (batch_id, "devices", 0, end, START, committed_at)
        for batch_id, end, committed_at in batches
    ]
    return table(spark, "checkpoint_offsets", rows)


def test_takeover_replays_uncommitted_batch_once(
    spark, topic, landing, checkpoint, arrive, offset_log
):
    arrive(0, 1, 2, 3)
    arrive(0, partition=1)
    for _ in range(2):
        finish(
            recovery.start_takeover(
                topic, offset_log, landing, checkpoint, trigger=AVAILABLE_NOW
            )
        )
    assert column(read_landed(spark, landing), "eventId") == ["0/2", "0/3", "1/0"]


def test_backfill_rerun_replaces_previous_output(topic, landing, arrive, offset_log):
    arrive(0, 1, 2)
    arrive(0, partition=1)
    for _ in range(2):
        assert column(
            recovery.backfill_skipped(topic, offset_log, landing), "eventId"
        ) == ["0/0"]


@pytest.mark.parametrize(
    ("start_job", "subfolder"),
    [
        (ingest.start_capture, "topic=devices/record_date=2025-03-08"),
        (ingest.start_device_table, "event_date=1970-01-01"),
    ],
)
def test_tables_are_partitioned_by_date(
    spark, topic, landing, checkpoint, start_job, subfolder
):
    rows = [record(0, make_event_value("e", "1970-01-01 00:00:00", [1]))]
    deliver(table(spark, "topic_records", rows), topic.path)
    for _ in range(2):
        records_df = topic.stream(spark, checkpoint, EARLIEST)
        finish(start_job(records_df, landing, checkpoint, trigger=AVAILABLE_NOW))
        delete_last_commit(checkpoint)
    assert spark.read.parquet(landing).count() == 1
    assert Path(landing, subfolder).is_dir()


def test_default_trigger_interval_is_thirty_seconds(
    spark, topic, landing, checkpoint, arrive
):
    arrive(0)
    query = ingest.start_ingest(topic.stream(spark, checkpoint), landing, checkpoint)
    interval_ms = query._jsq.streamingQuery().trigger().intervalMs()
    query.stop()
    assert interval_ms == 30_000


def test_rejects_missing_paths_and_invalid_start_offsets(
    spark, topic, landing, checkpoint, arrive
):
    arrive(0)
    records_df = topic.stream(spark, checkpoint, EARLIEST)
    for paths in [(None, checkpoint), (landing, "")]:
        with pytest.raises(ValueError):
            ingest.start_ingest(records_df, *paths)
    with pytest.raises(ValueError):
        topic.stream(spark, checkpoint, "yesterday")


def test_sigterm_stops_ingest_gracefully(spark, topic, landing, checkpoint, arrive):
    arrive(0, 1)
    records_df = topic.stream(spark, checkpoint, EARLIEST)
    query = ingest.start_ingest(
        records_df, landing, checkpoint, trigger="200 milliseconds"
    )
    wait_until_caught_up(query)
    original_handler = signal.getsignal(signal.SIGTERM)
    threading.Timer(1, os.kill, [os.getpid(), signal.SIGTERM]).start()
    run_until_stopped(query)
    assert not query.isActive and signal.getsignal(signal.SIGTERM) == original_handler
    assert read_landed(spark, landing).count() == 2


def test_run_until_stopped_propagates_query_errors(
    spark, topic, landing, checkpoint, arrive
):
    arrive(0)
    invalid_cast_df = topic.stream(spark, checkpoint, EARLIEST).select(
        col("topic").cast("int")
    )
    with pytest.raises(StreamingQueryException):
        run_until_stopped(ingest.land_json(invalid_cast_df, landing, checkpoint))


def test_progress_recorder_accumulates_across_restarts_and_logs_warnings(
    spark, topic, landing, checkpoint, arrive, caplog
):
    metrics_dir = f"{landing}-metrics"
    arrive(0, 1, 2)
    for offsets in [(), (3, 4), (5,)]:
        arrive(*offsets)
        recorder = ProgressRecorder(
            spark, topic, checkpoint, metrics_dir, timedelta(milliseconds=1)
        )
        records_df = recorder.observe(topic.stream(spark, checkpoint, LATEST))
        with recorder.recording():
            finish(
                ingest.start_ingest(
                    records_df, landing, checkpoint, trigger=AVAILABLE_NOW
                )
            )
    count_cols = ["input_records", "total_records", "backlog_records"]
    metrics_df = recorder.read().select("batch_id", *count_cols)
    assert sorted(to_tuples(metrics_df)) == [(0, 0, 0, 0), (1, 2, 2, 0), (2, 1, 3, 0)]
    log_levels = [
        entry.levelno for entry in caplog.records if "eventferry" in entry.name
    ]
    assert log_levels == [logging.WARNING] * 3


def test_backlog_counts_each_segment_once(
    spark, topic, landing, checkpoint, arrive, monkeypatch
):
    counted_segments = []
    original_count = FolderTopic.count_since_start

    def count_spy(self, spark, checkpoint, paths):
        counted_segments.extend(Path(path).name for path in paths)
        return original_count(self, spark, checkpoint, paths)

    monkeypatch.setattr(FolderTopic, "count_since_start", count_spy)
    for offset in range(3):
        arrive(offset)
    throttled_topic = FolderTopic(topic.path, options={"maxFilesPerTrigger": "1"})
    recorder = ProgressRecorder(
        spark, throttled_topic, checkpoint, f"{landing}-metrics"
    )
    records_df = recorder.observe(throttled_topic.stream(spark, checkpoint, EARLIEST))
    with recorder.recording():
        finish(
            ingest.start_ingest(records_df, landing, checkpoint, trigger=AVAILABLE_NOW)
        )
    assert counted_segments == [f"segment-{index:010d}" for index in range(3)]
    assert column(recorder.read().filter("input_records > 0"), "backlog_records") == [
        0,
        1,
        2,
    ]


def test_offset_lag_is_latest_minus_processed_offsets():
    latest = {"devices": {"0": 10, "1": 4}}
    processed = {"devices": {"0": 7, "1": 4}}
    assert compute_offset_lag(json.dumps(latest), json.dumps(processed)) == 3
    assert compute_offset_lag(None, json.dumps(processed)) is None
