"""Tests that job output is unchanged when every task fails partway through its first attempt."""

import json
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from eventferry.jobs.ingest import start_ingest
from eventferry.jobs.publish import publish_rows
from eventferry.sources.commit_log import committed_files
from eventferry.sources.feeds import deliver
from eventferry.sources.files import read_lines, upload
from eventferry.sources.landing import read_landed
from eventferry.sources.stores import FolderStore
from eventferry.sources.topics import EARLIEST, FolderTopic
from eventferry.streaming.control import AVAILABLE_NOW, finish
from eventferry.streaming.dedup import DeduplicatingIngest
from tests.samples import make_event_value, landed_file, record, table
from tests.support import column, read_folder_bytes, settings

IDS = [f"{n:03d}" for n in range(200)]


@pytest.fixture
def flaky(spark, tmp_path):
    """Yield a pass-through transform whose tasks emit all rows, then fail on the first attempt."""
    failure_marker = tmp_path / "a-task-died"

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise ConnectionError("executor lost")

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert failure_marker.exists()


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def make_topic_stream(spark, topic, checkpoint, ids):
    records = [
        record(offset, make_event_value(event_id))
        for offset, event_id in enumerate(ids)
    ]
    deliver(table(spark, "topic_records", records).repartition(2), topic.path)
    return topic.stream(spark, checkpoint, EARLIEST)


def test_ingest_writes_each_record_exactly_once(
    spark, flaky, topic, checkpoint, tmp_path
):
    records_df = flaky(make_topic_stream(spark, topic, checkpoint, IDS))
    landing = str(tmp_path / "landing")
    finish(start_ingest(records_df, landing, checkpoint, trigger=AVAILABLE_NOW))
    assert column(read_landed(spark, landing), "eventId") == IDS
    assert read_lines(committed_files(spark, landing)).count() == len(IDS)


def test_deduplication_keeps_first_occurrence(
    spark, flaky, topic, checkpoint, tmp_path
):
    job = DeduplicatingIngest(spark, str(tmp_path / "landing"))
    records_df = flaky(make_topic_stream(spark, topic, checkpoint, IDS * 2))
    finish(job.start(records_df, checkpoint, AVAILABLE_NOW))
    assert column(job.read(), "record_offset") == list(range(len(IDS)))


def test_publish_produces_no_offset_gaps_or_duplicates(spark, flaky, topic):
    publish_rows(flaky(spark.range(0, 200, 1, 2)), topic, "id")
    records_df = topic.read(spark)
    assert column(records_df, "record_offset") == list(range(200))
    ids = [json.loads(value)["id"] for value in column(records_df, "record_value")]
    assert sorted(ids) == list(range(200))


def test_interrupted_upload_leaves_no_partial_object(spark, tmp_path):
    class FailingSource:
        def __init__(self, source):
            self.source = source

        def read(self, size):
            if self.source.tell():
                raise ConnectionError("executor lost")
            return self.source.read(1)

    class FlakyStore(FolderStore):
        @contextmanager
        def connect(self, container):
            def put_or_fail(name, source, size):
                assert not Path(tmp_path, container, name).exists()
                is_first_attempt = TaskContext.get().attemptNumber() == 0
                put(name, FailingSource(source) if is_first_attempt else source, size)

            with FolderStore.connect(self, container) as put:
                yield put_or_fail

    contents = {f"{event_id}.json": make_event_value(event_id) for event_id in IDS}
    files_df = table(
        spark, "landed_files", [landed_file(*item) for item in contents.items()]
    )
    assert (
        upload(
            files_df.repartition(2, col("file_path")), FlakyStore(str(tmp_path)), "c"
        )
        == 200
    )
    assert read_folder_bytes(tmp_path / "c") == contents
