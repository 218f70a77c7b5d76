"""Plans that run the event delivery, restore, retention and erasure jobs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, size, zeroifnull

from eventferry.functions.files import split_lines
from eventferry.jobs import erasure, restore
from eventferry.jobs.archive import Archive, date_name
from eventferry.jobs.clean_feed import CleanFeedPipeline
from eventferry.jobs.export import DEFAULT_CONTAINER
from eventferry.operators.decode import expand, headers, flatten_struct
from eventferry.plans.workspace import Workspace, select_line_headers
from eventferry.schemas import POSITION_COLUMNS, POSITIONED_EVENT_SCHEMA
from eventferry.sources.dataset import Dataset
from eventferry.sources.files import (
    select_files_by_path,
    read_lines,
    upload,
    with_content,
)
from eventferry.sources.folders import materialize, scratch
from eventferry.sources.tables import SnapshotTable
from eventferry.streaming.replay import split_into_equal_intervals


def job_clean_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic through the clean feed in two batches and return each record's outcome."""
    workspace = Workspace(spark, "clean-feed")
    feed = CleanFeedPipeline(spark, workspace.route(), workspace.path("feed"))
    for batch in split_into_equal_intervals(
        Dataset(spark, data_dir).stored_records(), "record_timestamp"
    ):
        batch.deliver(workspace.topic.path)
        feed.run()
    lines = flatten_struct(
        read_lines(workspace.stored(), keep=()), POSITIONED_EVENT_SCHEMA, value="line"
    )
    stored = expand(lines, "event").withColumn("outcome", lit("delivered"))
    delivered = select_line_headers(stored, [*POSITION_COLUMNS, "outcome"])
    return delivered.unionByName(feed.set_aside.read(), allowMissingColumns=True)


def job_store_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild events from exported objects and return each with its source and copy count."""
    restored = restore.RestoredEvents(spark, scratch(spark, "restored"))
    events = restored.rebuild(Dataset(spark, data_dir).table("exported_objects"))
    return headers(events, ["object_id", "line_number", "copies"])


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = date(2025, 3, 22),
    retention: timedelta = restore.DEFAULT_RETENTION,
) -> DataFrame:
    """Return the archive's expired dates and write the list of those that are safe to delete."""
    data = Dataset(spark, data_dir)
    archived = data.spread("landed_events")
    objects = data.table("exported_objects")
    dates = materialize(
        restore.expired_dates(archived, objects, today, retention), "expired"
    )
    removable = SnapshotTable(spark, scratch(spark, "removable-dates"))
    removable.write(dates.filter("removable").select("event_date"))
    return dates


def job_erase_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted publishers from copies of the archive and landing folder.

    Return one row per modified date partition or file.
    """
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark, "erasure")
    archive = Archive(spark, workspace.path("archive"))
    archive.initialize(data.table("landed_events"))
    upload(data.table("landed_files"), workspace.store, DEFAULT_CONTAINER)

    publishers = erasure.find_deleted_publishers(data.stored_records())
    dates = erasure.erase_from_archive(archive, publishers)
    paths = erasure.erase_from_files(
        workspace.stored(), publishers, workspace.store, DEFAULT_CONTAINER
    )

    remaining_counts = archive.read().groupBy(date_name().alias("date_name")).count()
    archive_summary = dates.join(remaining_counts, "date_name", "left").select(
        lit("archive"), "date_name", "erased", zeroifnull("count"), lit(None)
    )
    changed = with_content(
        select_files_by_path(f"{workspace.store.address}/{DEFAULT_CONTAINER}", paths)
    )
    file_stats = changed.select(
        "file_path",
        size(split_lines(col("file_content"))).alias("lines"),
        sha2("file_content", 256).alias("sha256"),
    )
    folder_summary = paths.join(file_stats, "file_path").select(
        lit("folder"), "file_path", "erased", "lines", "sha256"
    )
    return archive_summary.union(folder_summary).toDF(
        "place", "unit_name", "erased", "remaining", "sha256"
    )
