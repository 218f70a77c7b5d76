"""Exports and the flows that end in one, on files made up for the tests."""

import gzip
import hashlib
import json
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from io import BytesIO
from pathlib import Path

import pytest
from pyspark.errors import PythonException, StreamingQueryException

from eventferry.jobs import export, flows
from eventferry.jobs.clean_feed import CleanFeedPipeline
from eventferry.jobs.ingest import start_ingest
from eventferry.reports.store import freshness
from eventferry.sources.commit_log import (
    UnknownLayoutError,
    read_commit_log,
    stream_commit_log,
)
from eventferry.sources.dataset import Dataset
from eventferry.sources.feeds import deliver
from eventferry.sources.files import (
    read_lines,
    list_folder,
    read_numbered_lines,
    read_folder,
    upload,
)
from eventferry.sources.stores import FolderStore, TokenRejectedError
from eventferry.sources.tables import SnapshotTable
from eventferry.sources.topics import EARLIEST, FolderTopic
from eventferry.streaming.control import (
    AVAILABLE_NOW,
    LostCheckpointError,
    wait_until_caught_up,
    finish,
)
from tests.samples import START, make_event_value, landed_file, record, table
from tests.support import (
    column,
    read_folder_bytes,
    delete_last_commit,
    settings,
    to_tuples,
)

EXPORTED_FILES = {"a.json": b"{}\n", "_b.json": b"\xff\x00", ".c.json": b"{}\n"}
EXPORTED_FILES["사본 [1]%20+#.json"] = b""
EXCLUDED_FILES = {
    "A.JSON": b"{}",
    "a.json.gz": gzip.compress(b"{}"),
    "old/d.json": b"{}",
}


@pytest.fixture
def route(tmp_path, checkpoint):
    topic = FolderTopic(str(tmp_path / "topic"))
    store = FolderStore(str(tmp_path / "my store"))
    return flows.PipelineRoute(topic, str(tmp_path / "landing"), checkpoint, store)


@pytest.fixture
def blocked_store(tmp_path):
    (tmp_path / "a-file").touch()
    return FolderStore(str(tmp_path / "a-file"))


def stored(route):
    return read_folder_bytes(Path(route.store.address, route.container))


def read_stored_lines(route):
    return sorted(b"".join(stored(route).values()).splitlines())


def write_files(folder, files):
    for name, content in files.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(content)


def publish_events(spark, route, *ids):
    """Put events on the topic, and return the lines that they land as."""
    lines = [b'{"eventId":"%d"}' % n for n in ids]
    deliver(table(spark, "topic_records", map(record, ids, lines)), route.topic.path)
    return lines


def run_ingest(spark, route):
    records = route.topic.stream(spark, route.checkpoint, EARLIEST)
    finish(
        start_ingest(records, route.landing, route.checkpoint, trigger=AVAILABLE_NOW)
    )


def test_names_and_bytes_are_unchanged_and_a_rerun_overwrites(spark, route):
    write_files(route.landing, EXPORTED_FILES | EXCLUDED_FILES)
    assert export.export_folder(spark, route.landing, route.store) == 4
    assert stored(route) == EXPORTED_FILES
    write_files(route.landing, {"a.json": b"1"})
    export.export_folder(spark, route.landing, route.store)
    assert stored(route) == EXPORTED_FILES | {"a.json": b"1"}


def test_an_export_leaves_the_listing_of_a_flat_folder_to_the_tasks(
    spark, route, monkeypatch
):
    def walk(*_):
        raise AssertionError("the folder was listed outside a task")

    for name in ("has_child", "child_names"):
        monkeypatch.setattr(f"eventferry.sources.folders.{name}", walk)
    write_files(route.landing, EXPORTED_FILES | EXCLUDED_FILES | {"batch=1.json": b"1"})
    export.export_folder(spark, route.landing, route.store)
    assert stored(route) == EXPORTED_FILES | {"batch=1.json": b"1"}


def test_connections_stage_their_objects_apart_and_leave_nothing_behind(tmp_path):
    store = FolderStore(f"file:{tmp_path}")
    staged_in = set()

    class WatchedSource(BytesIO):
        def read(self, size):
            staged = (
                path for path in (tmp_path / ".uploads").rglob("*") if path.is_file()
            )
            staged_in.update(path.parent for path in staged)
            return super().read(size)

    with store.connect("c") as put, store.connect("c") as other_put:
        put("a", WatchedSource(b"1"), 1)
        other_put("b", WatchedSource(b"2"), 1)
    assert len(staged_in) == 2
    assert read_folder_bytes(tmp_path) == {"c/a": b"1", "c/b": b"2"}
    assert list((tmp_path / ".uploads").iterdir()) == []


def test_compressed_files_are_neither_packed_nor_unpacked(spark, route):
    write_files(route.landing, EXCLUDED_FILES)
    files = read_folder(spark, route.landing, recursive=True)
    assert dict(to_tuples(files.select("file_path", "file_content"))) == EXCLUDED_FILES
    upload(files, route.store, route.container)
    assert stored(route) == EXCLUDED_FILES


@pytest.mark.parametrize("block_bytes", [7, 1000, 1 << 20])
def test_long_files_are_read_in_blocks_that_give_each_line_once(
    spark, route, monkeypatch, block_bytes
):
    monkeypatch.setattr("eventferry.sources.files.BLOCK_BYTES", block_bytes)
    written = [b"%d\r" % n for n in range(1, 25_001)] + [b"x" * 5000, b"last"]
    write_files(route.landing, {"long": b"\n\n".join(written)})
    _, places, lines = zip(
        *sorted(to_tuples(read_lines(list_folder(spark, route.landing))))
    )
    assert list(lines) == written
    assert len(set(places)) == len(written)
    numbered = to_tuples(
        read_numbered_lines(list_folder(spark, route.landing), keep=())
    )
    assert sorted(numbered) == list(enumerate(written, 1))


def test_subfolders_are_listed_by_separate_tasks(spark, route):
    names = [f"{day}/{hour}/a.json" for day in range(12) for hour in range(2)]
    write_files(route.landing, dict.fromkeys([*names, "top.json"], b"{}"))
    listed = list_folder(spark, route.landing, recursive=True)
    assert column(listed, "file_path") == sorted([*names, "top.json"])
    assert listed.selectExpr("spark_partition_id()").distinct().count() > 2


def test_an_upload_logs_in_again_when_its_token_expires(spark, route):
    tokens = []

    class ExpiringStore(FolderStore):
        """The n-th token is good for the files whose names begin with a digit below n."""

        renews_token = True

        def for_tasks(self, qualify):
            tokens.append(len(tokens) + 1)
            return super().for_tasks(qualify)

        @contextmanager
        def connect(self, container):
            def put_while_valid(name, source, size):
                if int(name[0]) >= tokens[-1]:
                    raise TokenRejectedError("HTTP 401")
                put(name, source, size)

            with super().connect(container) as put:
                yield put_while_valid

    contents = {f"{n % 3}-{n}.json": b"%d" % n for n in range(6)}
    write_files(route.landing, contents)
    store = ExpiringStore(route.store.address)
    assert export.export_folder(spark, route.landing, store) == 6
    assert (stored(route), tokens) == (contents, [1, 2, 3])
    with pytest.raises(TokenRejectedError, match="1 files are not sent"):
        upload(
            table(spark, "landed_files", [landed_file("9.json", b"{}")]), store, "other"
        )


@pytest.mark.parametrize("read", [read_commit_log, stream_commit_log])
def test_files_without_any_record_of_commits_are_refused(spark, route, read):
    write_files(route.landing, {".hidden": b""})
    read(spark, route.landing)
    write_files(route.landing, {"a.json": b"{}"})
    with pytest.raises(UnknownLayoutError):
        read(spark, route.landing)


def test_a_failed_upload_fails_the_job(spark, blocked_store):
    files = table(spark, "landed_files", [landed_file("a.json", b"{}")])
    with pytest.raises(PythonException):
        export.export_files(files, blocked_store)


@pytest.mark.parametrize("committed_only", [False, True])
def test_a_missing_folder_is_an_error(spark, route, committed_only):
    with pytest.raises(FileNotFoundError):
        export.export_folder(
            spark, route.landing, route.store, committed_only=committed_only
        )


def test_a_name_cannot_leave_the_container(spark, route):
    files = table(spark, "landed_files", [landed_file("../escaped.json", b"{}")])
    with pytest.raises(PythonException, match="not a path inside"):
        upload(files, route.store, route.container)


def test_resuming_sends_only_what_is_missing_and_then_nothing(
    spark, route, awkward_dir, tmp_path
):
    data = Dataset(spark, awkward_dir)
    files = data.table("landed_files")
    listing = SnapshotTable(spark, str(tmp_path / "listing"))
    plan = export.resume_export(
        files, data.table("stored_objects"), route.store, listing
    )
    contents = dict(to_tuples(files.select("file_path", "file_content")))
    needed = column(plan.filter("action IN ('created', 'replaced')"), "object_name")
    assert plan.select("action").distinct().count() == 4
    assert stored(route) == {name: contents[name] for name in needed}

    untouched = FolderStore(str(tmp_path / "second"))
    again = export.resume_export(files, listing.read(), untouched, listing)
    assert set(column(again, "action")) == {"skipped", "kept"}
    assert column(again, "object_name") == column(plan, "object_name")
    assert read_folder_bytes(untouched.address) == {}


def test_following_a_real_commit_log_through_its_compaction(spark, route, tmp_path):
    job = export.CommittedExport(
        spark, route.landing, route.store, str(tmp_path / "ledger")
    )
    own_checkpoint = str(tmp_path / "export-checkpoint")

    def follow():
        finish(
            job.start(
                stream_commit_log(spark, route.landing), own_checkpoint, AVAILABLE_NOW
            )
        )

    def land(number):
        [line] = publish_events(spark, route, number)
        run_ingest(spark, route)
        [path] = (
            path
            for path in Path(route.landing).glob("part-*")
            if line in path.read_bytes()
        )
        return path

    with settings(spark, {"spark.sql.streaming.fileSink.log.compactInterval": "2"}):
        first = land(0)
        write_files(
            route.landing, {"leftover.json": make_event_value("never committed")}
        )
        follow()
        cut_short = land(1)
        removed = land(2)
        last = land(3)
    cut_short.write_bytes(b"{")
    removed.unlink()
    follow()
    assert stored(route) == {path.name: path.read_bytes() for path in (first, last)}
    assert column(job.ledger.read(), "batch_id") == [0, 1, 2, 3]
    problems = dict(to_tuples(job.problems().select("file_path", "status")))
    assert problems == {cut_short.name: "damaged", removed.name: "missing"}
    assert column(read_commit_log(spark, route.landing), "batch_id") == [0, 1, 2, 3]

    entries = stream_commit_log(spark, route.landing).writeStream.format("memory")
    finish(entries.queryName("log_entries").trigger(availableNow=True).start())
    assert column(spark.table("log_entries"), "batch_id") == [0, 1, 2, 3]


def test_a_clean_feed_whose_export_failed_delivers_each_event_once(
    spark, route, blocked_store, tmp_path
):
    def run(route, *ids):
        records = [record(n, make_event_value(f"e{n % 3}", START, [1])) for n in ids]
        deliver(table(spark, "topic_records", records), route.topic.path)
        CleanFeedPipeline(spark, route, str(tmp_path / "feed")).run()

    with pytest.raises(PythonException):
        run(replace(route, store=blocked_store), 0, 1)
    run(route, 2, 3)
    run(route)
    assert [json.loads(line)["record_offset"] for line in read_stored_lines(route)] == [
        0,
        1,
        2,
    ]


def test_a_clean_feed_fetches_each_record_once(spark, route, tmp_path, monkeypatch):
    queries = []
    monkeypatch.setattr(
        "eventferry.jobs.clean_feed.finish", lambda q: queries.append(finish(q))
    )
    records = [record(n, make_event_value(f"e{n}", START, [1])) for n in range(5)]
    deliver(table(spark, "topic_records", records), route.topic.path)
    CleanFeedPipeline(spark, route, str(tmp_path / "feed")).run()
    assert sum(batch.numInputRows for batch in queries[0].recentProgress) == 5


def test_a_clean_feed_accounts_for_more_repeated_ids_than_it_can_broadcast(
    spark, route, tmp_path, monkeypatch
):
    monkeypatch.setattr("eventferry.operators.joins.MAX_BROADCAST_BYTES", 0)
    feed = CleanFeedPipeline(spark, route, str(tmp_path / "feed"))
    ids = ["a", "b", "a", None, "b", "c", "c", "d", "a", "a"]
    records = [
        record(n, make_event_value(name, START, [1])) for n, name in enumerate(ids)
    ]
    for batch in (records[:4], records[4:]):
        deliver(table(spark, "topic_records", batch), route.topic.path)
        feed.run()
    assert [json.loads(line)["record_offset"] for line in read_stored_lines(route)] == [
        0,
        1,
        5,
        7,
    ]
    set_aside = [
        (0, n, "rejected" if n == 3 else "duplicate") for n in (2, 3, 4, 6, 8, 9)
    ]
    assert sorted(to_tuples(feed.set_aside.read())) == set_aside


def test_stale_short_and_unverified_objects_do_not_count_as_exported(spark):
    content = make_event_value("e", START)
    later = START + timedelta(seconds=1)
    size = len(content)
    etag = hashlib.md5(content).hexdigest()
    held = {
        "ok": (size, etag),
        "stale": (size, "0"),
        "short": (1, etag),
        "unknown": (size, None),
    }
    files = table(spark, "landed_files", [landed_file(name, content) for name in held])
    commits = table(spark, "sink_commits", [(name, 0, size, START) for name in held])
    listed = [(name, "landing", *described, later) for name, described in held.items()]
    report = freshness(files, commits, table(spark, "stored_objects", listed))
    assert sorted(to_tuples(report.select("stage", "event_count", "p50_us"))) == [
        ("exported", 1, 1_000_000),
        ("landed", 4, 0),
    ]


def test_a_start_uploads_what_the_start_before_landed(spark, route):
    lines = publish_events(spark, route, 1, 2)
    for expected in ([], lines):
        finish(
            flows.export_then_ingest(
                spark, route, start=EARLIEST, trigger=AVAILABLE_NOW
            )
        )
        assert read_stored_lines(route) == expected


def test_a_failed_export_starts_no_ingest(spark, route, blocked_store):
    publish_events(spark, route, 1)
    write_files(route.landing, {"a.json": b"{}"})
    with pytest.raises(PythonException):
        flows.export_then_ingest(
            spark, replace(route, store=blocked_store), start=EARLIEST
        )
    assert not Path(route.checkpoint).exists()


def test_batches_reach_the_store_while_the_ingest_runs(spark, route):
    lines = publish_events(spark, route, 1, 2)
    query = flows.start_ingest_to_store(
        spark, route, start=EARLIEST, trigger="50 milliseconds"
    )
    try:
        for number in (3, 4):
            wait_until_caught_up(query)
            assert read_stored_lines(route) == lines
            lines += publish_events(spark, route, number)
        wait_until_caught_up(query)
    finally:
        query.stop()


def test_a_batch_whose_upload_failed_is_delivered_once_by_the_retry(
    spark, route, blocked_store
):
    def run(route):
        finish(
            flows.start_ingest_to_store(
                spark, route, start=EARLIEST, trigger=AVAILABLE_NOW
            )
        )

    lines = publish_events(spark, route, 1, 2)
    with pytest.raises(StreamingQueryException):
        run(replace(route, store=blocked_store))
    run(route)
    delete_last_commit(route.checkpoint)
    run(route)
    assert read_stored_lines(route) == lines
    with pytest.raises(LostCheckpointError):
        run(replace(route, checkpoint=f"{route.checkpoint}-blank"))


def test_a_route_needs_a_destination(route):
    with pytest.raises(ValueError, match="no store and no container"):
        replace(route, store=None, container="")
