"""End-to-end test of the publish, ingest and export streams running concurrently."""

import json
from contextlib import ExitStack

from eventferry.jobs.export import CommittedExport
from eventferry.jobs.ingest import start_ingest
from eventferry.jobs.publish import start_publish
from eventferry.schemas import READING_SCHEMA
from eventferry.sources.commit_log import stream_commit_log
from eventferry.sources.feeds import deliver, stream_feed
from eventferry.sources.stores import FolderStore
from eventferry.sources.topics import FolderTopic
from eventferry.streaming.control import wait_until_caught_up
from tests.samples import START, table
from tests.support import column, read_folder_bytes, settings

INTERVAL = "100 milliseconds"


def test_each_reading_is_exported_exactly_once(spark, tmp_path):
    def get_path(name):
        return str(tmp_path / name)

    for dir_name in ("readings", "topic"):
        (tmp_path / dir_name).mkdir()
    topic = FolderTopic(get_path("topic"))
    store = FolderStore(get_path("store"))
    export_job = CommittedExport(spark, get_path("landing"), store, get_path("ledger"))
    compaction_conf = {"spark.sql.streaming.fileSink.log.compactInterval": "2"}
    with settings(spark, compaction_conf), ExitStack() as stack:
        # Start downstream queries first so that each one starts before it has any input.
        commits_df = stream_commit_log(spark, get_path("landing"))
        export_query = export_job.start(commits_df, get_path("export"), INTERVAL)
        stack.callback(export_query.stop)
        records_df = topic.stream(spark, get_path("ingest"))
        ingest_query = start_ingest(
            records_df, get_path("landing"), get_path("ingest"), trigger=INTERVAL
        )
        stack.callback(ingest_query.stop)
        readings_df = stream_feed(spark, get_path("readings"), READING_SCHEMA)
        publish_query = start_publish(
            readings_df, topic, get_path("publish"), trigger=INTERVAL
        )
        stack.callback(publish_query.stop)

        for start_id in range(0, 50, 10):
            rows = [(n, n, None, None, START) for n in range(start_id, start_id + 10)]
            deliver(table(spark, "device_readings", rows), get_path("readings"))
            wait_until_caught_up(publish_query)
        wait_until_caught_up(ingest_query)
        wait_until_caught_up(export_query)

    objects = read_folder_bytes(tmp_path / "store/landing")
    events = [
        json.loads(line)
        for content in objects.values()
        for line in content.splitlines()
    ]
    pairs = [
        (event["eventOffset"], event["data"]["devices"][0]["deviceId"])
        for event in events
    ]
    assert sorted(pairs) == [(str(100 + n), str(n)) for n in range(50)]
    assert column(export_job.ledger.read(), "file_path") == sorted(objects)
