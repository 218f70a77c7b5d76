"""Plans that run the export jobs and the pipelines that write to the object store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from eventferry.functions import files as file_functions
from eventferry.jobs import export, flows
from eventferry.jobs.export import DEFAULT_CONTAINER
from eventferry.operators.decode import HEADER_COLUMNS, entries, parse_events, headers
from eventferry.plans.workspace import Workspace
from eventferry.schemas import COMMIT_SCHEMA
from eventferry.sources import folders
from eventferry.sources.dataset import Dataset
from eventferry.sources.feeds import stream_feed
from eventferry.sources.files import digests, read_lines, list_folder, upload
from eventferry.sources.stores import FolderStore
from eventferry.sources.tables import SnapshotTable
from eventferry.sources.topics import EARLIEST
from eventferry.streaming.control import AVAILABLE_NOW, finish
from eventferry.streaming.replay import (
    split_into_equal_intervals,
    replay_live,
    replay_with_restarts,
)

# Base URL shown in reports for objects in the folder-backed store.
STORE_ADDRESS = "https://store.example/v1/acct"


def _name_and_url_columns(address: str) -> list[Column]:
    url = file_functions.object_url(address, DEFAULT_CONTAINER, col("file_path"))
    return [col("file_path").alias("object_name"), url.alias("object_url")]


def _restore_landing(workspace: Workspace, files: DataFrame) -> None:
    """Write the captured files to the workspace's landing folder."""
    parent, _, name = workspace.landing.rpartition("/")
    folders.create(workspace.spark, workspace.landing)
    upload(files, FolderStore(parent), name)


def job_export(
    spark: SparkSession, data_dir: str, *, address: str = STORE_ADDRESS
) -> DataFrame:
    """Upload the landing folder's top-level JSON files and return one row per stored object."""
    workspace = Workspace(spark, "export")
    export.export_files(Dataset(spark, data_dir).table("landed_files"), workspace.store)
    return digests(workspace.stored(), "sha256").select(
        *_name_and_url_columns(address), "size_bytes", "sha256"
    )


def sink_object_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the landing folder recursively and return the resulting container listing."""
    workspace = Workspace(spark, "backup")
    upload(
        Dataset(spark, data_dir).table("landed_files"),
        workspace.store,
        DEFAULT_CONTAINER,
    )
    return export.to_object_listing(workspace.stored())


def source_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a restored landing folder with file sizes and checksums, flagging exportable files."""
    workspace = Workspace(spark, "folder")
    _restore_landing(workspace, Dataset(spark, data_dir).table("landed_files"))
    files = digests(list_folder(spark, workspace.landing), "sha256")
    flagged_files = files.withColumn("is_json", file_functions.is_exportable())
    return flagged_files.withColumnRenamed("file_path", "file_name")


def filter_file_suffix(
    spark: SparkSession, data_dir: str, *, suffix: str = ".json"
) -> DataFrame:
    """List the exportable files without reading their content."""
    files = Dataset(spark, data_dir).table("landed_files")
    return files.filter(file_functions.is_exportable(suffix=suffix)).drop(
        "file_content"
    )


def object_url(
    spark: SparkSession, data_dir: str, *, address: str = STORE_ADDRESS
) -> DataFrame:
    """Return the destination object name and URL for each exportable file."""
    return filter_file_suffix(spark, data_dir).select(_name_and_url_columns(address))


def job_export_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the interrupted export, uploading only missing and stale objects."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "export-resume")
    listing = SnapshotTable(spark, workspace.path("listing"))
    files = data.table("landed_files")
    objects = data.table("stored_objects")
    return export.resume_export(files, objects, workspace.store, listing)


def export_committed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files by streaming the commit log, with a restart halfway through.

    Return each committed file's export status with its stored object's size and checksum.
    """
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "export-commits")
    files = data.table("landed_files")
    job = export.CommittedExport(
        spark, files, workspace.store, workspace.path("ledger")
    )
    log_path = workspace.path("commits")
    replay_with_restarts(
        split_into_equal_intervals(data.table("sink_commits"), "committed_at"),
        log_path,
        lambda trigger: job.start(
            stream_feed(spark, log_path, COMMIT_SCHEMA), workspace.checkpoint, trigger
        ),
    )
    stored_objects = digests(workspace.stored(), "sha256").withColumnRenamed(
        "size_bytes", "stored_bytes"
    )
    ledger = job.ledger.read().select("file_path", "batch_id", "status")
    return ledger.join(stored_objects, "file_path", "left")


def job_export_then_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the export-then-ingest service twice; stored lines per origin and event id."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "service")
    _restore_landing(workspace, data.table("landed_files"))
    route = workspace.route(data.topic())
    for _ in range(2):
        finish(
            flows.export_then_ingest(
                spark, route, start=EARLIEST, trigger=AVAILABLE_NOW
            )
        )
    existing_files = data.table("landed_files").select(
        "file_path", lit("earlier").alias("origin")
    )
    objects = (
        workspace.stored()
        .join(existing_files, "file_path", "left")
        .fillna({"origin": "ingested"})
    )
    event_ids = parse_events(
        read_lines(objects, ["origin"]), ["event_id"], keep=["origin"], value="line"
    )
    return event_ids.groupBy("origin", "event_id").agg(count("*").alias("line_count"))


def job_ingest_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the device topic to the store in micro-batches and return one row per stored line."""
    workspace = Workspace(spark, "to-store")
    replay_live(
        split_into_equal_intervals(
            Dataset(spark, data_dir).stored_records(), "record_timestamp"
        ),
        workspace.topic.path,
        lambda trigger: flows.start_ingest_to_store(
            spark, workspace.route(), start=EARLIEST, trigger=trigger
        ),
    )
    return headers(workspace.stored_events())


def job_publish_ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, ingest and export the readings, and return one row per stored line."""
    workspace = Workspace(spark, "flow")
    flows.publish_ingest_export(
        Dataset(spark, data_dir).table("device_readings"), workspace.route()
    )
    return entries(workspace.stored_events(), HEADER_COLUMNS).select(
        "event_offset",
        "event_id",
        "event_publisher",
        "device_id",
        "device_name",
        "age",
        "event_time",
    )
