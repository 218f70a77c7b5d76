"""End-to-end tests that run every CLI subcommand against local folders."""

import shlex
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from eventferry import cli
from eventferry.cli import options
from eventferry.cli.jobs import STREAMING_JOBS
from eventferry.cli.reports import REPORTS, WEEK_START
from eventferry.jobs.archive import read_archive
from eventferry.sources.dataset import Dataset
from eventferry.sources.feeds import deliver
from eventferry.sources.files import list_objects
from eventferry.sources.stores import FolderStore
from eventferry.sources.topics import FolderTopic
from tests.samples import START, make_event_value, record, table
from tests.support import to_multiset, column, read_folder_bytes, to_tuples

CAPTURED_RECORDS_ARGS = "--record-folder DATA/topic_records.parquet"
OFFSET_LOG_ARGS = "--offset-log DATA/checkpoint_offsets.parquet"
TOPIC_ARGS = "--record-folder TMP/topic"
LANDING_ARGS = "--landing TMP/in"
STORE_ARGS = "--store TMP/store"
RUN_ONCE_ARGS = "--checkpoint TMP/checkpoint --once"
CONSUME_ALL_ARGS = f"{CAPTURED_RECORDS_ARGS} {RUN_ONCE_ARGS} --start earliest"


def run_line(line, data_dir, folder):
    """Run a command line, replacing DATA with the dataset path and TMP with the output folder."""
    args = [arg.replace("DATA", data_dir) for arg in shlex.split(line)]
    cli.main([arg.replace("TMP", str(folder)) for arg in args])


@pytest.fixture
def run(spark, captured_dir, tmp_path):
    return partial(run_line, data_dir=captured_dir, folder=tmp_path)


@pytest.fixture
def data(spark, captured_dir):
    return Dataset(spark, captured_dir)


def count_output_lines(folder):
    files = read_folder_bytes(folder).items()
    return sum(
        content.count(b"\n") for name, content in files if f"/{name}".count("/part-")
    )


@pytest.fixture(scope="module")
def deployment(spark, captured_dir, tmp_path_factory):
    """Publish, ingest, export and archive the readings, then return the output folder."""
    folder = tmp_path_factory.mktemp("deployment")
    for line in [
        f"publish --table DATA/device_readings.parquet {TOPIC_ARGS} --first-counter 1",
        f"ingest {TOPIC_ARGS} {LANDING_ARGS} {RUN_ONCE_ARGS} --start earliest --metrics TMP/metrics",
        f"export-commits {LANDING_ARGS} {STORE_ARGS} --output TMP/ledger --checkpoint TMP/export --once",
        f"archive {LANDING_ARGS} --output TMP/archive",
    ]:
        run_line(line, captured_dir, folder)
    return folder


def test_pipeline_delivers_readings_to_store_and_archive(spark, data, deployment):
    run = partial(run_line, data_dir=data.folder, folder=deployment)
    reading_count = data.table("device_readings").count()
    run(f"export {LANDING_ARGS} {STORE_ARGS} --container all")
    run(f"export --committed TMP/in {STORE_ARGS} --container logged")
    run(f"compact {LANDING_ARGS} --output TMP/compacted")
    for folder in ("store/all", "store/logged", "store/landing", "compacted"):
        assert count_output_lines(deployment / folder) == reading_count
    counters = column(spark.read.parquet(str(deployment / "archive")), "event_offset")
    assert sorted(map(int, counters)) == list(range(1, reading_count + 1))
    assert column(spark.read.json(str(deployment / "metrics")), "total_records") == [
        reading_count
    ]

    replay_args = "--record-folder TMP/again"
    run(f"replay --archive TMP/archive {replay_args}")
    run(f"publish --table DATA/device_readings.parquet {replay_args} --batched")
    run(
        f"recover {replay_args} --old-landing TMP/in --landing TMP/new --checkpoint TMP/recovery --once"
    )
    record_count = FolderTopic(str(deployment / "again")).read(spark).count()
    assert 0 < count_output_lines(deployment / "new") == record_count - reading_count


@pytest.fixture
def report(spark, data, deployment, tmp_path):
    """Return a function that runs a report on the deployment and reads its output."""

    def run_report(line):
        run_line(f"report {line} --output {tmp_path}/report", data.folder, deployment)
        return spark.read.parquet(f"{tmp_path}/report")

    return run_report


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (
            f"commit-audit {LANDING_ARGS}",
            "status = IF(file_path LIKE '%.json', 'ok', 'other')",
        ),
        (
            f"export-backlog {LANDING_ARGS} {STORE_ARGS}",
            "files_landed + files_exported > 0",
        ),
        (
            f"event-copies {TOPIC_ARGS} {LANDING_ARGS} --archive TMP/archive",
            "folder_copies = topic_copies",
        ),
        (f"freshness {LANDING_ARGS} {STORE_ARGS}", "p50_us BETWEEN 0 AND p99_us"),
        (f"backup-audit {STORE_ARGS}", "status = 'not_backed_up'"),
        (f"landed-lines {LANDING_ARGS}", "readable AND line_number > 0"),
        (f"file-index {LANDING_ARGS}", "line_count > 0 AND unreadable_lines = 0"),
        (f"partition-skew {TOPIC_ARGS}", "top_key_records = record_count"),
        (f"lag {CAPTURED_RECORDS_ARGS} {OFFSET_LOG_ARGS}", "log_end_offset > 0"),
        ("producer-runs --archive TMP/archive", "run_number = 1 AND first_counter = 1"),
        (
            "dropout-risk --archive TMP/archive --week-from 2025-03-22",
            "risk BETWEEN 0 AND 1",
        ),
    ],
    ids=lambda text: text.split()[0],
)
def test_reports_read_live_deployment(report, line, expected):
    assert set(to_tuples(report(line).selectExpr(expected))) == {(True,)}


def test_every_report_runs_with_required_options(data, deployment, tmp_path):
    args_by_group = {
        options.add_topic: CAPTURED_RECORDS_ARGS,
        options.add_offset_log: OFFSET_LOG_ARGS,
        options.add_landing: LANDING_ARGS,
        options.add_objects: STORE_ARGS,
        options.add_backed_up_objects: STORE_ARGS,
        options.add_archive: "--archive TMP/archive",
        options.add_exported: "--exported DATA/exported_objects.parquet",
        WEEK_START.add_options: "--week-from 2025-03-22",
    }

    def run_report(command):
        args = " ".join(
            args_by_group.get(group, "") for group in set(command.option_groups)
        )
        line = f"report {command.name} {args} --output {tmp_path / command.name}"
        run_line(line, data.folder, deployment)
        return (tmp_path / command.name / "_SUCCESS").exists()

    with ThreadPoolExecutor(8) as pool:
        assert all(
            pool.map(
                run_report,
                (command for command in REPORTS if command.name != "tracked"),
            )
        )


@pytest.mark.parametrize("what", STREAMING_JOBS)
def test_tracked_table_can_be_read_back(spark, run, tmp_path, what):
    run(f"track {what} {CONSUME_ALL_ARGS} --output TMP/table")
    run(f"report tracked {what} --table TMP/table --output TMP/rows")
    assert not spark.read.parquet(str(tmp_path / "rows")).isEmpty()


def test_export_resume_skips_intact_and_replaces_corrupt_objects(
    spark, data, deployment, tmp_path
):
    line = f"export-resume {LANDING_ARGS} --store {tmp_path}/store --output {tmp_path}/listing"
    run_line(line, data.folder, deployment)
    [object_path] = (tmp_path / "store/landing").iterdir()
    original_content = object_path.read_bytes()
    original_mtime = object_path.stat().st_mtime_ns
    run_line(line, data.folder, deployment)
    assert object_path.stat().st_mtime_ns == original_mtime
    object_path.write_bytes(original_content[::-1])
    run_line(line, data.folder, deployment)
    assert object_path.read_bytes() == original_content


def test_export_deadline_monitor_reads_real_commit_log(spark, data, deployment, report):
    uploads_df = list_objects(spark, FolderStore(str(deployment / "store")), "landing")
    deliver(uploads_df, str(deployment / "uploads"))
    command = (
        f"export-deadline {LANDING_ARGS} --uploads TMP/uploads --output TMP/deadlines"
    )
    run_line(f"{command} --checkpoint TMP/watch --once", data.folder, deployment)
    assert column(
        report("tracked export-deadline --table TMP/deadlines"), "overdue"
    ) == [False]


def test_publishes_and_ingests_table_with_custom_schema(spark, run, data, tmp_path):
    topic_args = "--record-folder TMP/topic --topic clicks --partitions 3"
    run(
        f"publish-rows --table DATA/events.parquet {topic_args} --key-column user_id --order-by ts"
    )
    run(
        f"ingest {topic_args} --landing TMP/in {RUN_ONCE_ARGS} --start earliest --schema 'event_id bigint'"
    )
    landed_df = spark.read.json(str(tmp_path / "in"))
    assert to_multiset(landed_df) == to_multiset(
        data.table("events").select("event_id")
    )


@pytest.mark.parametrize(
    "command", ["publish-stream", "publish-rows-stream --key-column age"]
)
def test_streaming_publish_sends_all_rows(spark, run, data, tmp_path, command):
    run(
        f"{command} --table DATA/device_readings.parquet --record-folder TMP/topic {RUN_ONCE_ARGS}"
    )
    published_df = FolderTopic(str(tmp_path / "topic")).read(spark)
    assert published_df.count() == data.table("device_readings").count()


def test_superseded_lists_counter_state_only_for_committed_batches(
    spark, run, tmp_path, capsys
):
    for reading_id in range(3):
        deliver(
            table(spark, "device_readings", [(reading_id, 1, "a", 7, START)]),
            f"{tmp_path}/new",
        )
        run(f"publish-stream --table TMP/new {TOPIC_ARGS} {RUN_ONCE_ARGS}")
    run("superseded counters --folder TMP/checkpoint")
    assert capsys.readouterr().out == f"{tmp_path}/checkpoint/counters/1\n"


def test_repeated_redrive_writes_repaired_record_once(spark, run, tmp_path):
    # Synthetic invalid values: the first can be repaired, the second cannot.
    values = [
        b'{"EVENTID":"a","eventTime":"2025-03-08T10:00:00.25Z",'
        b'"data":{"devices":[{"deviceId":1,"age":%s}]}}' % age
        for age in (b'"7"', b"7.5")
    ]
    deliver(
        table(spark, "topic_records", map(record, [0, 1], values)),
        str(tmp_path / "topic"),
    )
    run(
        f"track validated {TOPIC_ARGS} {RUN_ONCE_ARGS} --start earliest --output TMP/out"
    )
    for _ in range(2):
        run(
            f"redrive --quarantine TMP/out/quarantine {LANDING_ARGS} --checkpoint TMP/redrive --once"
        )
    assert column(spark.read.text(str(tmp_path / "in")), "value") == [
        '{"record_partition":0,"record_offset":0,"eventId":"a",'
        '"data":{"devices":[{"deviceId":"1","age":7}]},"eventTime":"2025-03-08 10:00:00.250000"}'
    ]


@pytest.mark.parametrize(
    ("line", "landing", "landed", "recovered"),
    [
        (f"ingest-to-store {LANDING_ARGS} --store TMP/first", "TMP/in", 4, 1),
        ("track deduplicated --output TMP/in", "TMP/in", 3, 1),
        ("track validated --output TMP/in", "TMP/in/ok", 3, 1),
    ],
)
def test_batch_folders_are_exported_compacted_archived_and_recovered(
    spark, run, tmp_path, line, landing, landed, recovered
):
    for offset, ids in [(0, ["a", None]), (2, ["a", "b"])]:
        records = [
            record(offset + i, make_event_value(event_id, START, [1]))
            for i, event_id in enumerate(ids)
        ]
        deliver(table(spark, "topic_records", records), str(tmp_path / "topic"))
        run(f"{line} {TOPIC_ARGS} {RUN_ONCE_ARGS} --start earliest")
    export_args = (
        f"--landing {landing} --output TMP/ledger --checkpoint TMP/follow --once"
    )
    commands = [
        f"export --landing {landing} {STORE_ARGS} --container all",
        f"export --committed {landing} {STORE_ARGS} --container logged",
        f"export-commits {export_args} {STORE_ARGS} --container followed",
        f"compact --landing {landing} --output TMP/compacted",
        f"archive --landing {landing} --output TMP/archive",
        f"recover {TOPIC_ARGS} --old-landing {landing} --landing TMP/new --checkpoint TMP/again --once",
    ]
    for command in commands:
        run(command)
    for folder in ("store/all", "store/logged", "store/followed", "compacted"):
        assert count_output_lines(tmp_path / folder) == landed
    assert read_archive(spark, str(tmp_path / "archive")).count() == landed
    assert count_output_lines(tmp_path / "new") == recovered


def test_erase_updates_archive_and_store_and_supersedes_old_partitions(
    spark, run, tmp_path, capsys
):
    values = [
        make_event_value(name, START, eventPublisher=name) for name in ("gone", "stays")
    ]
    records = [*map(record, [0, 1], values), record(2, None, key=b"gone")]
    deliver(table(spark, "topic_records", records).coalesce(1), str(tmp_path / "topic"))
    run(
        f"ingest-to-store {TOPIC_ARGS} {LANDING_ARGS} {STORE_ARGS} {RUN_ONCE_ARGS} --start earliest"
    )
    run(f"archive {LANDING_ARGS} --output TMP/archive")
    run(
        f"erase {TOPIC_ARGS} --archive TMP/archive --landing TMP/store/landing {STORE_ARGS}"
    )
    assert column(read_archive(spark, str(tmp_path / "archive")), "event_id") == [
        None,
        "stays",
    ]
    [object_content] = read_folder_bytes(tmp_path / "store").values()
    assert b"stays" in object_content and b"gone" not in object_content
    capsys.readouterr()
    run("superseded archive --folder TMP/archive")
    assert (
        capsys.readouterr().out
        == f"{tmp_path}/archive/load_number=1/event_date=2025-03-08\n"
    )


def test_flow_runs_end_to_end(run, data, tmp_path):
    path_args = "--record-folder TMP/topic --landing TMP/in --checkpoint TMP/c --store TMP/store"
    run(f"flow --table DATA/device_readings.parquet {path_args}")
    assert (
        count_output_lines(tmp_path / "store") == data.table("device_readings").count()
    )


@pytest.mark.parametrize("command", ["export-then-ingest", "ingest-to-store"])
def test_services_export_all_records_by_second_run(run, data, tmp_path, command):
    for _ in range(2):
        run(
            f"{command} {CAPTURED_RECORDS_ARGS} --landing TMP/in --store TMP/store {RUN_ONCE_ARGS} --start earliest"
        )
    assert count_output_lines(tmp_path / "store") == data.records().count()


@pytest.mark.parametrize(
    "line",
    [
        f"capture {CONSUME_ALL_ARGS} --topic devices,Devices --output TMP/out",
        f"device-table {CONSUME_ALL_ARGS} --output TMP/out",
        f"take-over {CAPTURED_RECORDS_ARGS} {RUN_ONCE_ARGS} {OFFSET_LOG_ARGS} --landing TMP/out",
        f"backfill {CAPTURED_RECORDS_ARGS} {OFFSET_LOG_ARGS} --output TMP/out",
        "export --file-table DATA/landed_files.parquet --store TMP/out",
        "export-resume --file-table DATA/landed_files.parquet --store TMP/out"
        " --listing DATA/stored_objects.parquet --output TMP/listing",
        f"merge {CAPTURED_RECORDS_ARGS} --archive DATA/landed_events.parquet --output TMP/out",
        f"clean-feed {CAPTURED_RECORDS_ARGS} {LANDING_ARGS} --checkpoint TMP/c --store TMP/out --output TMP/feed",
        "restore --exported DATA/exported_objects.parquet --output TMP/out",
        "plan consumer_lag DATA --output TMP/out",
    ],
    ids=lambda line: line.partition(" --")[0],
)
def test_command_writes_its_output(run, tmp_path, line):
    run(line)
    assert any(path.stat().st_size for path in (tmp_path / "out").rglob("part-*"))


def test_brokers_and_record_folder_are_mutually_exclusive(run):
    with pytest.raises(SystemExit):
        run(
            f"ingest {CAPTURED_RECORDS_ARGS} --brokers broker.example:9092 --landing TMP/in {RUN_ONCE_ARGS}"
        )


@pytest.mark.parametrize(
    "words", [[], ["report"], ["ingest"], ["report", "lag"], ["plan"]]
)
def test_help(words, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*words, "--help"])
    assert capsys.readouterr().out.startswith("usage: eventferry")
