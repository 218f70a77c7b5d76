"""Test publishing to a folder-backed topic with synthetic readings."""

import json
from datetime import timedelta

import pytest
from pyspark.sql.functions import collect_list

from eventferry.jobs import publish
from eventferry.operators.decode import parse_events
from eventferry.schemas import READING_SCHEMA
from eventferry.sources.dataset import Dataset
from eventferry.sources.feeds import deliver, stream_feed
from eventferry.sources.topics import FolderTopic
from eventferry.streaming.control import AVAILABLE_NOW, finish
from tests.samples import START, record, table
from tests.support import (
    assert_same_rows,
    read_folder_bytes,
    delete_last_commit,
    to_tuples,
)


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def make_readings_df(spark, *ids):
    rows = [(n, n % 3, f"name-{n}", None, START + timedelta(seconds=n)) for n in ids]
    return table(spark, "device_readings", rows)


def sent(spark, topic):
    records = topic.read(spark).sort("record_partition", "record_offset").collect()
    return [json.loads(row.record_value) for row in records]


def test_published_record_matches_wire_format(spark, topic):
    producer = publish.Producer(publisher="gw", key="k", first_counter=7)
    publish.publish_readings(make_readings_df(spark, 4), topic, producer)
    [row] = topic.read(spark).collect()
    assert (row.topic, row.record_partition, row.record_offset) == ("devices", 0, 0)
    assert row.record_key == b"k"
    event = json.loads(row.record_value)
    assert list(event.items())[1:] == [
        ("eventOffset", 7),
        ("eventPublisher", "gw"),
        ("data", {"devices": [{"deviceId": 1, "name": "name-4", "age": None}]}),
        ("eventTime", "2025-03-08 00:00:04"),
    ]


def test_publish_appends_after_max_offset_and_preserves_existing_files(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), partitions=4)
    existing_records = [record(41, b"{}", partition=n) for n in range(4)] + [
        record(99, b"{}", topic="other")
    ]
    deliver(table(spark, "topic_records", existing_records), topic.path)
    for ids in [range(30), [30], range(31, 60)]:
        files_before = read_folder_bytes(tmp_path)
        publish.publish_rows(make_readings_df(spark, *ids), topic, "reading_id")
        assert files_before.items() < read_folder_bytes(tmp_path).items()
    offsets_df = (
        topic.read(spark).groupBy("record_partition").agg(collect_list("record_offset"))
    )
    assert sum(len(offsets) for _, offsets in to_tuples(offsets_df)) == 64
    assert all(
        sorted(offsets) == list(range(41, 41 + len(offsets)))
        for _, offsets in to_tuples(offsets_df)
    )


def test_publish_cleans_up_intermediate_tables(spark, topic, tmp_path, monkeypatch):
    shared_dir = tmp_path / "shared"
    monkeypatch.setattr(
        "eventferry.sources.folders._shared_folder", lambda _: str(shared_dir)
    )
    publish.publish_readings(make_readings_df(spark, 1, 2), topic)
    publish.publish_rows(make_readings_df(spark, 3), topic, "device_id")
    assert len(sent(spark, topic)) == 3
    assert list(shared_dir.iterdir()) == []


def test_publish_raises_on_send_failure(spark, tmp_path):
    (tmp_path / "file").touch()
    with pytest.raises(Exception, match="not a directory|Mkdirs failed"):
        publish.publish_readings(
            make_readings_df(spark, 1), FolderTopic(str(tmp_path / "file" / "topic"))
        )


def test_envelopes_are_batched_by_time_window_and_max_entries(spark, topic):
    readings_df = make_readings_df(spark, 0, 1, 2, 3, 4, 10, 25)
    publish.publish_batched(
        readings_df, topic, slot=timedelta(seconds=10), max_entries=2
    )
    events = sent(spark, topic)
    assert [event["eventOffset"] for event in events] == [100, 101, 102, 103, 104]
    assert [event["eventTime"][-2:] for event in events] == [
        "00",
        "00",
        "00",
        "10",
        "20",
    ]
    assert [len(event["data"]["devices"]) for event in events] == [2, 2, 1, 1, 1]


def test_archive_replay_round_trips(spark, topic, awkward_dir):
    archive_df = Dataset(spark, awkward_dir).table("landed_events")
    publish.replay_archive(archive_df, topic)
    replayed_df = parse_events(topic.read(spark)).drop("readable")
    assert_same_rows(replayed_df.toArrow(), archive_df.dropna("all").toArrow())


def test_streaming_publish_resumes_counter_after_crash(
    spark, topic, checkpoint, tmp_path
):
    feed_path = str(tmp_path / "readings")
    for ids in [(5, 6), (), (1, 2, 3)]:
        deliver(make_readings_df(spark, *ids), feed_path)
        stream_df = stream_feed(spark, feed_path, READING_SCHEMA)
        finish(
            publish.start_publish(stream_df, topic, checkpoint, trigger=AVAILABLE_NOW)
        )
        delete_last_commit(checkpoint)
    actual = [
        (event["eventOffset"], event["eventTime"][-1]) for event in sent(spark, topic)
    ]
    assert actual == [(100, "5"), (101, "6"), (102, "1"), (103, "2"), (104, "3")]


def test_streaming_publish_sends_rows_exactly_once(spark, topic, checkpoint, tmp_path):
    feed_path = str(tmp_path / "rows")
    for start_id in (0, 3):
        deliver(spark.range(start_id, start_id + 3), feed_path)
        stream_df = stream_feed(spark, feed_path, "id bigint")
        options = {"order_by": ["id"], "trigger": AVAILABLE_NOW}
        finish(
            publish.start_publish_rows(stream_df, topic, checkpoint, "id", **options)
        )
        delete_last_commit(checkpoint)
    assert sent(spark, topic) == [{"id": n} for n in range(6)]
