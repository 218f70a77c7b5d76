"""CLI commands for jobs that move events or maintain derived tables."""

from argparse import Namespace
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventferry import schemas
from eventferry.cli import options
from eventferry.cli.options import AddOptions, Command, CommandHandler, option, path
from eventferry.jobs import erasure, export, flows, ingest, publish, recovery, redrive
from eventferry.jobs.archive import Archive, read_archive
from eventferry.jobs.clean_feed import CleanFeedPipeline
from eventferry.jobs.compaction import DEFAULT_FILE_BYTES, compact
from eventferry.jobs.ingest import ValidatingIngest
from eventferry.jobs.restore import RestoredEvents
from eventferry.sources.commit_log import (
    committed_files,
    read_commit_log,
    stream_commit_log,
)
from eventferry.sources.feeds import read_feed, stream_feed
from eventferry.sources.tables import SnapshotTable, UpsertTable
from eventferry.streaming.alerts import ExportDeadlineMonitor, InactivityAlerts
from eventferry.streaming.control import run_until_stopped
from eventferry.streaming.dedup import DeduplicatingIngest
from eventferry.streaming.devices import (
    DeviceStates,
    HeavyHitterDetector,
    NewDeviceDetector,
)
from eventferry.streaming.progress import ProgressRecorder
from eventferry.streaming.windows import ActiveDevices, DeviceSessions, WindowCounts

JOBS: list[Command] = []

# Streaming job factories for the ``track`` command. Each takes a session and an output folder.
STREAMING_JOBS = {
    "validated": lambda spark, out: ValidatingIngest(
        spark, f"{out}/ok", f"{out}/quarantine"
    ),
    "deduplicated": DeduplicatingIngest,
    "window-counts": lambda spark, out: WindowCounts(
        spark, f"{out}/counts", f"{out}/set-aside"
    ),
    "active-devices": ActiveDevices,
    "sessions": DeviceSessions,
    "device-states": DeviceStates,
    "new-devices": NewDeviceDetector,
    "heavy-devices": HeavyHitterDetector,
    "silence": InactivityAlerts,
}


def job(
    name: str, *option_groups: AddOptions
) -> Callable[[CommandHandler], CommandHandler]:
    """Register the decorated function as a command, using its docstring as the help text."""

    def register(handler: CommandHandler) -> CommandHandler:
        JOBS.append(Command(name, handler.__doc__, option_groups, handler))
        return handler

    return register


def _load_initial_events(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.archive:
        return read_archive(spark, args.archive)
    return spark.createDataFrame([], schemas.ARCHIVED_EVENT_SCHEMA)


def _show_invalid_files(files: DataFrame) -> None:
    if count := files.count():
        print(f"{count} committed files are missing or damaged:")
        files.show(truncate=False)


@job(
    "publish",
    options.add_producer,
    option("--batched", action="store_true", help="up to 100 readings per event"),
)
def run_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of readings as JSON events with sequence numbers."""
    publish_fn = publish.publish_batched if args.batched else publish.publish_readings
    publish_fn(
        spark.read.parquet(args.table),
        options.topic(args),
        options.build_producer(args),
    )


@job("publish-stream", options.add_producer, options.add_trigger)
def run_publish_stream(spark: SparkSession, args: Namespace) -> None:
    """Publish readings as their files arrive in a folder."""
    query = publish.start_publish(
        stream_feed(spark, args.table, schemas.READING_SCHEMA),
        options.topic(args),
        args.checkpoint,
        options.build_producer(args),
        trigger=options.trigger(args),
    )
    run_until_stopped(query)


@job("publish-rows", options.add_keyed_table)
def run_publish_rows(spark: SparkSession, args: Namespace) -> None:
    """Publish the rows of any table as JSON objects, keyed by a column."""
    df = spark.read.parquet(args.table)
    publish.publish_rows(
        df, options.topic(args), args.key_column, order_by=args.order_by
    )


@job("publish-rows-stream", options.add_keyed_table, options.add_trigger)
def run_publish_rows_stream(spark: SparkSession, args: Namespace) -> None:
    """Publish a table's rows as new files arrive, inferring the schema from existing files."""
    query = publish.start_publish_rows(
        stream_feed(spark, args.table, read_feed(spark, args.table).schema),
        options.topic(args),
        args.checkpoint,
        args.key_column,
        order_by=args.order_by,
        trigger=options.trigger(args),
    )
    run_until_stopped(query)


@job("replay", options.add_archive, options.add_topic)
def run_replay(spark: SparkSession, args: Namespace) -> None:
    """Republish archived events with their original IDs and timestamps."""
    publish.replay_archive(read_archive(spark, args.archive), options.topic(args))


@job(
    "ingest",
    options.add_consumer,
    options.add_landing,
    option("--schema", metavar="DDL", help="instead of the device event schema"),
    option("--metrics", metavar="PATH", help="folder for the metrics of every batch"),
)
def run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a topic into JSON Lines files."""
    schema = StructType.fromDDL(args.schema) if args.schema else schemas.EVENT_SCHEMA

    def ingest_records(records: DataFrame) -> None:
        query = ingest.start_ingest(
            records,
            args.landing,
            args.checkpoint,
            schema=schema,
            trigger=options.trigger(args),
        )
        run_until_stopped(query)

    if not args.metrics:
        ingest_records(options.records(spark, args))
        return
    interval = timedelta(seconds=args.interval)
    recorder = ProgressRecorder(
        spark, options.topic(args), args.checkpoint, args.metrics, interval
    )
    with recorder.recording():
        ingest_records(recorder.observe(options.records(spark, args)))


@job("capture", options.add_consumer, options.add_output)
def run_capture(spark: SparkSession, args: Namespace) -> None:
    """Store raw topic records, partitioned by topic and date."""
    query = ingest.start_capture(
        options.records(spark, args),
        args.output,
        args.checkpoint,
        trigger=options.trigger(args),
    )
    run_until_stopped(query)


@job("device-table", options.add_consumer, options.add_output)
def run_device_table(spark: SparkSession, args: Namespace) -> None:
    """Ingest a topic into a flat table of device rows."""
    query = ingest.start_device_table(
        options.records(spark, args),
        args.output,
        args.checkpoint,
        trigger=options.trigger(args),
    )
    run_until_stopped(query)


@job(
    "track",
    option("what", choices=STREAMING_JOBS),
    options.add_consumer,
    options.add_output,
    option(
        "--archive",
        metavar="PATH",
        help="where device-states and new-devices start from",
    ),
)
def run_track(spark: SparkSession, args: Namespace) -> None:
    """Keep a table derived from a topic current; ``report tracked`` reads it."""
    streaming_job = STREAMING_JOBS[args.what](spark, args.output)
    if isinstance(streaming_job, (DeviceStates, NewDeviceDetector)):
        streaming_job.initialize(_load_initial_events(spark, args))
    records = options.records(spark, args)
    run_until_stopped(
        streaming_job.start(records, args.checkpoint, options.trigger(args))
    )


@job(
    "take-over",
    options.add_topic,
    options.add_offset_log,
    options.add_trigger,
    options.add_landing,
)
def run_take_over(spark: SparkSession, args: Namespace) -> None:
    """Ingest from a stopped consumer's last committed offsets."""
    query = recovery.start_takeover(
        options.topic(args),
        options.offset_log(spark, args),
        args.landing,
        args.checkpoint,
        trigger=options.trigger(args),
    )
    run_until_stopped(query)


@job("backfill", options.add_topic, options.add_offset_log, options.add_output)
def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the records that a consumer skipped."""
    recovery.backfill_skipped(
        options.topic(args), options.offset_log(spark, args), args.output
    )


@job(
    "recover",
    options.add_topic,
    options.add_trigger,
    path("--old-landing", "the folder that lost its checkpoint"),
    options.add_landing,
)
def run_recover(spark: SparkSession, args: Namespace) -> None:
    """After checkpoint loss, ingest records missing from the old landing folder into a new one."""
    old_files = committed_files(spark, args.old_landing)
    query = recovery.start_recovery(
        options.topic(args),
        old_files,
        args.landing,
        args.checkpoint,
        trigger=options.trigger(args),
    )
    run_until_stopped(query)


@job(
    "redrive",
    path("--quarantine", "the quarantine folder of track validated"),
    options.add_trigger,
    options.add_landing,
)
def run_redrive(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined records and ingest those that now pass validation."""
    records = stream_feed(spark, args.quarantine, ingest.QUARANTINED_RECORD)
    query = redrive.start_redrive(
        records, args.landing, args.checkpoint, trigger=options.trigger(args)
    )
    run_until_stopped(query)


@job("export", options.add_files, options.add_store)
def run_export(spark: SparkSession, args: Namespace) -> None:
    """Upload the top-level .json files of a folder."""
    export.export_files(options.files(spark, args), options.store(args), args.container)


@job("export-resume", options.add_files, options.add_objects, options.add_output)
def run_export_resume(spark: SparkSession, args: Namespace) -> None:
    """Upload only files that are missing or stale in the store, and write the updated listing."""
    files = options.files(spark, args)
    objects = options.objects(spark, args)
    listing = SnapshotTable(spark, args.output)
    plan = export.resume_export(
        files, objects, options.store(args), listing, args.container
    )
    plan.groupBy("action").count().show()


@job(
    "export-commits",
    options.add_landing,
    options.add_store,
    options.add_trigger,
    path("--output", "the ledger of uploaded, missing and damaged files"),
)
def run_export_commits(spark: SparkSession, args: Namespace) -> None:
    """Stream a landing folder's commit log and upload each committed file once."""
    store = options.store(args)
    exporter = export.CommittedExport(
        spark, args.landing, store, args.output, args.container
    )
    commits = stream_commit_log(spark, args.landing)
    run_until_stopped(exporter.start(commits, args.checkpoint, options.trigger(args)))
    _show_invalid_files(exporter.problems())


@job(
    "export-deadline",
    options.add_landing,
    path("--uploads", "folder to which Parquet rows of stored objects are added"),
    options.add_container,
    option("--hours", type=float, default=6, help="default: %(default)s"),
    options.add_trigger,
    options.add_output,
)
def run_export_deadline(spark: SparkSession, args: Namespace) -> None:
    """Flag committed files that are not uploaded by the deadline."""
    deadline = timedelta(hours=args.hours)
    monitor = ExportDeadlineMonitor(
        spark, args.output, container=args.container, deadline=deadline
    )
    commits = stream_commit_log(spark, args.landing)
    uploads = stream_feed(spark, args.uploads, schemas.STORED_OBJECT_SCHEMA)
    run_until_stopped(
        monitor.start(commits, uploads, args.checkpoint, options.trigger(args))
    )


@job("export-then-ingest", options.add_consumer, options.add_landing, options.add_store)
def run_export_then_ingest(spark: SparkSession, args: Namespace) -> None:
    """Upload the landing folder's existing files, then ingest into it."""
    route = options.route(args)
    trigger = options.trigger(args)
    run_until_stopped(
        flows.export_then_ingest(spark, route, start=args.start, trigger=trigger)
    )


@job("ingest-to-store", options.add_consumer, options.add_landing, options.add_store)
def run_ingest_to_store(spark: SparkSession, args: Namespace) -> None:
    """Ingest a topic and upload each micro-batch as soon as it is written."""
    route = options.route(args)
    trigger = options.trigger(args)
    run_until_stopped(
        flows.start_ingest_to_store(spark, route, start=args.start, trigger=trigger)
    )


@job(
    "flow",
    options.add_producer,
    options.add_landing,
    options.add_checkpoint,
    options.add_store,
)
def run_flow(spark: SparkSession, args: Namespace) -> None:
    """Publish readings, ingest them and export the files."""
    readings = spark.read.parquet(args.table)
    flows.publish_ingest_export(
        readings, options.route(args), options.build_producer(args)
    )


@job(
    "compact",
    options.add_landing,
    options.add_output,
    option(
        "--max-bytes", type=int, default=DEFAULT_FILE_BYTES, help="default: %(default)s"
    ),
)
def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a landing folder's committed files into larger files per day."""
    compact(committed_files(spark, args.landing), args.output, max_bytes=args.max_bytes)


@job("archive", options.add_landing, options.add_output)
def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Append a landing folder's newly committed files to the archive."""
    archive = Archive(spark, args.output)
    load_number = archive.load(args.landing, read_commit_log(spark, args.landing))
    print("nothing to load" if load_number is None else f"wrote load {load_number}")
    _show_invalid_files(archive.rejected())


@job(
    "merge",
    options.add_topic,
    options.add_output,
    option(
        "--archive", metavar="PATH", help="the events that a new output starts with"
    ),
)
def run_merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a topic's events by ID into the archive written by the ``archive`` command."""
    archive = Archive(spark, args.output)
    archive.initialize(_load_initial_events(spark, args))
    archive.merge(options.topic(args).read(spark)).groupBy("action").count().show()


@job(
    "clean-feed",
    options.add_topic,
    options.add_landing,
    options.add_checkpoint,
    options.add_store,
    path("--output", "the folder for set-aside records and compacted files"),
)
def run_clean_feed(spark: SparkSession, args: Namespace) -> None:
    """Validate, deduplicate and ingest available records, then compact and export them."""
    CleanFeedPipeline(spark, options.route(args), args.output).run()


@job("restore", options.add_exported, options.add_output)
def run_restore(spark: SparkSession, args: Namespace) -> None:
    """Rebuild an events table from exported objects and report any corruption."""
    restored = RestoredEvents(spark, args.output)
    restored.rebuild(spark.read.parquet(args.exported))
    restored.problems.read().groupBy("problem").count().show()


@job(
    "erase",
    options.add_topic,
    options.add_archive,
    options.add_files,
    options.add_store,
)
def run_erase(spark: SparkSession, args: Namespace) -> None:
    """Erase deleted publishers from the archive and upload the files with their records removed."""
    archive = Archive(spark, args.archive)
    if not archive.part_numbers():
        raise FileNotFoundError(f"{args.archive} holds no load to erase from")
    deleted_publishers = erasure.find_deleted_publishers(
        options.topic(args).read(spark)
    )
    erasure.erase_from_archive(archive, deleted_publishers).show()
    files = options.files(spark, args)
    store = options.store(args)
    erasure.erase_from_files(files, deleted_publishers, store, args.container).show(
        truncate=False
    )


@job(
    "superseded",
    option("what", choices=["archive", "versions", "counters", *STREAMING_JOBS]),
    path(
        "--folder", "the job's output folder; for counters, the publisher's checkpoint"
    ),
)
def run_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print obsolete paths that can be cleaned up because no reader or retry needs them."""
    if args.what == "counters":
        obsolete_paths = publish.list_obsolete_counter_files(spark, args.folder)
    elif args.what in STREAMING_JOBS:
        job_attrs = vars(STREAMING_JOBS[args.what](spark, args.folder)).values()
        tables = (
            table
            for table in job_attrs
            if isinstance(table, SnapshotTable | UpsertTable)
        )
        obsolete_paths = [part for table in tables for part in table.superseded()]
    else:
        table_cls = Archive if args.what == "archive" else SnapshotTable
        obsolete_paths = table_cls(spark, args.folder).superseded()
    for obsolete_path in obsolete_paths:
        print(obsolete_path)
