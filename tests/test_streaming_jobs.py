"""Test that streaming jobs match their batch results regardless of batching, order or retries."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from eventferry.jobs.ingest import ValidatingIngest
from eventferry.plans import streams_sql
from eventferry.plans.event_sql import TOPIC_EVENTS, VALID_TIME
from eventferry.plans.workspace import select_line_headers
from eventferry.schemas import POSITION_COLUMNS
from eventferry.sources.dataset import Dataset
from eventferry.sources.feeds import deliver, stream_feed
from eventferry.sources.topics import EARLIEST, FolderTopic
from eventferry.streaming.alerts import ExportDeadlineMonitor, InactivityAlerts
from eventferry.streaming.control import AVAILABLE_NOW, LostCheckpointError, finish
from eventferry.streaming.dedup import DeduplicatingIngest
from eventferry.streaming.devices import (
    DeviceStates,
    HeavyHitterDetector,
    NewDeviceDetector,
)
from eventferry.streaming.replay import split_into_equal_intervals
from eventferry.streaming.windows import ActiveDevices, DeviceSessions, WindowCounts
from tests.samples import START, make_event_value, record, table
from tests.support import (
    assert_same_rows,
    to_multiset,
    column,
    delete_last_commit,
    run_sql,
    to_tuples,
)


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def feed(spark, tmp_path, checkpoint):
    """Return a function that runs a job once per input batch.

    Each run simulates a crash just before Spark commits its micro-batch.
    """
    topic = FolderTopic(str(tmp_path / "topic"))

    def run_job(job, batches):
        for batch_df in batches:
            deliver(batch_df, topic.path)
            finish(
                job.start(
                    topic.stream(spark, checkpoint, EARLIEST), checkpoint, AVAILABLE_NOW
                )
            )
            delete_last_commit(checkpoint)
        return job

    return run_job


def make_time_ordered_batches(dataset, num_batches=4):
    batches = split_into_equal_intervals(
        dataset.stored_records(), "record_timestamp", num_batches
    )
    return [dataset.spark.read.parquet(batch.path) for batch in batches]


def make_out_of_order_batches(dataset):
    batch_index = pmod(F.hash("record_offset"), lit(3))
    return [dataset.records().filter(batch_index == i) for i in range(3)]


def assert_matches_sql(df, sql, dataset):
    assert_same_rows(df.toArrow(), run_sql(sql, dataset.folder))


def test_deduplication(spark, data, out, feed):
    job = feed(DeduplicatingIngest(spark, out), make_time_ordered_batches(data))
    assert_matches_sql(
        select_line_headers(job.read(), POSITION_COLUMNS),
        streams_sql.DEDUPLICATED_EVENTS,
        data,
    )


def test_deduplication_reads_each_record_once(spark, data, out, checkpoint):
    stream_df = data.topic().stream(spark, checkpoint, EARLIEST)
    query = finish(
        DeduplicatingIngest(spark, out).start(stream_df, checkpoint, AVAILABLE_NOW)
    )
    input_row_count = sum(progress.numInputRows for progress in query.recentProgress)
    assert input_row_count == data.table("topic_records").count()


def test_deduplication_drops_late_duplicate_with_earlier_timestamp(spark, out, feed):
    duplicates = [
        record(0, make_event_value("e")),
        record(1, make_event_value("e"), START - timedelta(days=9)),
    ]
    batches = [table(spark, "topic_records", [duplicate]) for duplicate in duplicates]
    assert column(
        feed(DeduplicatingIngest(spark, out), batches).read(), "record_offset"
    ) == [0]


def test_quarantine_preserves_original_records(spark, data, out, feed):
    job = feed(
        ValidatingIngest(spark, f"{out}/ok", f"{out}/bad"),
        make_out_of_order_batches(data),
    )
    landed_df = job.read()
    quarantined_df = job.quarantine.read()
    assert to_multiset(landed_df.select(*POSITION_COLUMNS)) + to_multiset(
        quarantined_df.select(*POSITION_COLUMNS)
    ) == to_multiset(data.records().select(*POSITION_COLUMNS))
    assert to_multiset(quarantined_df.select(data.records().columns)) <= to_multiset(
        data.records()
    )
    assert quarantined_df.select("verdict").distinct().count() == 6


def test_window_counts(spark, data, out, feed):
    job = feed(
        WindowCounts(spark, f"{out}/counts", f"{out}/aside"),
        make_out_of_order_batches(data),
    )
    assert_matches_sql(job.read(), streams_sql.WINDOW_COUNTS, data)
    late_or_missing_time_sql = f"""SELECT record_partition, record_offset FROM {TOPIC_EVENTS}
        WHERE coalesce(record_timestamp > {VALID_TIME} + INTERVAL 2 HOUR, true)"""
    assert_matches_sql(
        job.set_aside.read().select(*POSITION_COLUMNS), late_or_missing_time_sql, data
    )


def test_active_devices(spark, data, out, feed):
    job = feed(ActiveDevices(spark, out), make_out_of_order_batches(data))
    assert_matches_sql(job.read(), streams_sql.ACTIVE_DEVICES, data)


def test_sessions(spark, data, out, feed):
    job = feed(DeviceSessions(spark, out), make_out_of_order_batches(data))
    assert_matches_sql(job.read(), streams_sql.DEVICE_SESSIONS, data)


def test_late_event_merges_two_sessions(spark, out, feed):
    def make_batches_at(*minutes):
        values = {
            n: make_event_value("e", START + timedelta(minutes=n), [7]) for n in minutes
        }
        return [
            table(
                spark,
                "topic_records",
                [record(n, value) for n, value in values.items()],
            )
        ]

    job = DeviceSessions(spark, out)
    assert column(feed(job, make_batches_at(0, 8, 13)).read(), "sightings") == [1, 1, 1]
    assert column(feed(job, make_batches_at(4)).read(), "sightings") == [1, 3]


def test_device_states(spark, data, out, feed):
    job = DeviceStates(spark, out)
    job.initialize(data.table("landed_events"))
    assert_matches_sql(
        feed(job, make_out_of_order_batches(data)).read(),
        streams_sql.DEVICE_STATES,
        data,
    )


def test_new_devices(spark, data, out, feed):
    job = NewDeviceDetector(spark, out)
    job.initialize(data.table("landed_events"))
    assert_matches_sql(
        feed(job, make_time_ordered_batches(data)).read(), streams_sql.NEW_DEVICES, data
    )


def test_inactivity_alerts(spark, data, out, feed):
    job = feed(InactivityAlerts(spark, out), make_time_ordered_batches(data, 7))
    assert_matches_sql(job.read(), streams_sql.SILENCE_ALERTS, data)


def test_inactivity_alert_opens_on_stream_time_and_closes_when_activity_resumes(
    spark, out, feed
):
    job = InactivityAlerts(spark, out)

    def send_and_get_alerts(hours, key):
        new_record = record(hours, None, START + timedelta(hours=hours), key=key)
        return to_tuples(
            feed(job, [table(spark, "topic_records", [new_record])]).read()
        )

    assert send_and_get_alerts(0, b"a") == send_and_get_alerts(24, None) == []
    assert (
        send_and_get_alerts(25, None)
        == send_and_get_alerts(26, None)
        == [("61", START, None)]
    )
    assert send_and_get_alerts(30, b"a") == [("61", START, START + timedelta(hours=30))]


@pytest.mark.parametrize("step", [1, -1], ids=["commits first", "uploads first"])
def test_export_deadline(spark, data, out, checkpoint, tmp_path, step):
    job = ExportDeadlineMonitor(spark, out)
    table_names = ["sink_commits", "stored_objects"]
    for name in table_names:
        (tmp_path / name).mkdir()
    for name in table_names[::step]:
        deliver(data.table(name), str(tmp_path / name))
        streams = [
            stream_feed(spark, str(tmp_path / source), data.table(source).schema)
            for source in table_names
        ]
        finish(job.start(*streams, checkpoint, AVAILABLE_NOW))
        delete_last_commit(checkpoint)
    assert_matches_sql(job.read(), streams_sql.EXPORT_DEADLINES, data)


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, out, feed
):
    device_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 260 = 1 THEN -2 ELSE id END"
    value_expr = (
        f"""concat('{{"data":{{"devices":[{{"deviceId":', {device_expr}, '}}]}}}}')"""
    )
    batches = [
        spark.range(start_id, start_id + 100_000).selectExpr(
            "'devices' AS topic", f"CAST({value_expr} AS BINARY) AS record_value"
        )
        for start_id in (0, 100_000)
    ]
    [(device_id, estimate, total)] = to_tuples(
        feed(HeavyHitterDetector(spark, out), batches).read()
    )
    assert (device_id, total) == ("-1", 200_000)
    assert abs(estimate - 1000) <= 200


def test_resuming_existing_table_from_empty_checkpoint_raises(
    spark, data, out, feed, tmp_path
):
    job = feed(DeviceSessions(spark, out), [data.records()])
    empty_checkpoint = str(tmp_path / "blank")
    with pytest.raises(LostCheckpointError):
        job.start(
            data.topic().stream(spark, empty_checkpoint, EARLIEST),
            empty_checkpoint,
            AVAILABLE_NOW,
        )
