"""Reports and maintenance jobs for the captured landing folder."""

from pyspark.sql import DataFrame, SparkSession

from eventferry.jobs.compaction import compact
from eventferry.reports import landing, store
from eventferry.sources.dataset import Dataset
from eventferry.sources.files import filter_by_paths
from eventferry.sources.folders import scratch
from eventferry.sources.tables import SnapshotTable


def landed_json_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse committed files into typed events, with the file path and line number."""
    return landing.landed_lines(Dataset(spark, data_dir).committed_files())


def landed_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an index of counts and event-time ranges for the committed files."""
    data = Dataset(spark, data_dir)
    index = filter_by_paths(
        landing.file_index(data.table("landed_files")), data.committed_names()
    )
    return SnapshotTable(spark, scratch(spark, "file-index")).replace(index)


def landed_compaction(
    spark: SparkSession, data_dir: str, *, max_bytes: int = 1 << 20
) -> DataFrame:
    """Compact committed files by day and reconcile the output lines with the input."""
    data = Dataset(spark, data_dir)
    files = data.table("landed_files")
    committed = data.committed_names()
    compacted = compact(
        files, scratch(spark, "compacted"), only=committed, max_bytes=max_bytes
    )
    return landing.compaction_summary(files, compacted, only=committed)


def landing_commit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the landing folder against its commit log for missing, corrupt and orphaned files."""
    data = Dataset(spark, data_dir)
    return landing.commit_audit(data.table("landed_files"), data.table("sink_commits"))


def landing_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the list of files that are past retention and have a verified export."""
    data = Dataset(spark, data_dir)
    removable = store.removable_files(
        data.table("landed_files"), data.table("stored_objects")
    )
    return SnapshotTable(spark, scratch(spark, "removable")).replace(removable)


def export_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and bytes pending export at the end of each day."""
    data = Dataset(spark, data_dir)
    return store.export_backlog(
        data.table("landed_files"), data.table("stored_objects")
    )


def event_freshness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily latency from event time to the landing folder and to the object store."""
    data = Dataset(spark, data_dir)
    commits = data.table("sink_commits")
    objects = data.table("stored_objects")
    return store.freshness(data.table("landed_files"), commits, objects)


def store_backup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the backup container for missing objects and content mismatches."""
    return store.backup_audit(Dataset(spark, data_dir).table("stored_objects"))


def landing_restore_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing and corrupt files, each with a container that has an intact copy, if any."""
    data = Dataset(spark, data_dir)
    commits = data.table("sink_commits")
    objects = data.table("stored_objects")
    return store.restore_plan(data.table("landed_files"), commits, objects)


def reconcile_event_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the copies of each event ID in the topic, landing folder and archive."""
    data = Dataset(spark, data_dir)
    files = data.table("landed_files")
    archived = data.table("landed_events")
    return landing.event_copies(
        data.records(), files, archived, only=data.committed_names()
    )
