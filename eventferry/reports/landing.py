"""Landing folder reports: file contents and reconciliation with the commit log and the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    crc32,
    get,
    lit,
    some,
    when,
)

from eventferry.functions.fields import has_id, parse_event_time
from eventferry.functions.files import is_exportable
from eventferry.jobs.export import commit_status
from eventferry.operators.decode import entries, parse_events, headers
from eventferry.operators.joins import lookup_join
from eventferry.sources.files import (
    digests,
    read_lines,
    read_numbered_lines,
    filter_by_paths,
)
from eventferry.sources.folders import materialize
from eventferry.sources.landing import read_landed_ids


def landed_lines(files: DataFrame) -> DataFrame:
    """Parse each line into a flat event with its file path, line number and ``readable`` flag."""
    events = parse_events(
        read_numbered_lines(files), keep=["file_path", "line_number"], value="line"
    )
    first_device = get("event_data.devices", 0)["device_id"].alias("first_device_id")
    return headers(events, ["file_path", "line_number", "readable"], [first_device])


def file_index(files: DataFrame) -> DataFrame:
    """Compute line counts, the event time range and the distinct device count per file.

    Readers that filter by time can use the range for data skipping.
    """
    events = parse_events(
        read_lines(files), ["event_data", "event_time"], ["file_path"], value="line"
    )
    device_entries = entries(
        events.withColumn("time", parse_event_time()), ["file_path", "readable", "time"]
    )
    # Each line explodes into one row per device, so count only its first row.
    is_first_entry = coalesce("entry_index", lit(0)) == 0
    file_stats = device_entries.groupBy("file_path").agg(
        count_if(is_first_entry).alias("line_count"),
        count_if(is_first_entry & ~col("readable")).alias("unreadable_lines"),
        count_if(is_first_entry & col("time").isNotNull()).alias("timed_lines"),
        F.min("time").alias("min_event_time"),
        F.max("time").alias("max_event_time"),
        count_distinct("device_id").alias("distinct_devices"),
    )
    return files.select("file_path").join(file_stats, "file_path", "left").fillna(0)


def commit_audit(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Reconcile the landing folder with its commit log.

    ``status`` is ``ok``, ``damaged``, ``missing``, ``orphan`` or ``other``. An orphan is an
    exportable file that no batch committed. If it duplicates an intact file, as after a task retry,
    ``copy_of`` names that file. Files are compared by SHA-256, so no content is shuffled.
    """
    actual_files = digests(files, "sha256").withColumnRenamed(
        "size_bytes", "actual_bytes"
    )
    committed_files = commits.selectExpr(
        "file_path", "size_bytes AS logged_bytes"
    ).distinct()
    status = (
        when(col("logged_bytes").isNotNull(), commit_status("ok"))
        .when(is_exportable(), "orphan")
        .otherwise("other")
    )
    reconciled = actual_files.join(committed_files, "file_path", "full").withColumn(
        "status", status
    )
    audit = materialize(reconciled, "audit")
    is_nonempty_orphan = (col("status") == "orphan") & (col("actual_bytes") > 0)
    per_digest = audit.groupBy("sha256").agg(
        F.min(when(col("status") == "ok", col("file_path"))).alias("copy_of"),
        some(is_nonempty_orphan).alias("is_copied"),
    )
    originals = materialize(per_digest.filter("is_copied"), "originals")
    orphans = lookup_join(audit.filter(is_nonempty_orphan), originals, ["sha256"])
    return (
        audit.filter(~is_nonempty_orphan)
        .unionByName(orphans, allowMissingColumns=True)
        .select("file_path", "status", "logged_bytes", "actual_bytes", "copy_of")
    )


def event_copies(
    records: DataFrame,
    files: DataFrame,
    archived_events: DataFrame,
    only: DataFrame | None = None,
) -> DataFrame:
    """Count each event id on the topic, in the files and in the archive, shuffling only ids.

    ``status`` is ``unlanded``, ``stored_once`` or ``stored_repeatedly``. ``only`` optionally
    restricts which files are counted.
    """
    events_by_location = {
        "topic": parse_events(records, ["event_id"]),
        "folder": read_landed_ids(files, only),
        "archive": archived_events,
    }
    topic_ids, folder_ids, archive_ids = (
        events.filter(has_id()).select("event_id", lit(location).alias("place"))
        for location, events in events_by_location.items()
    )
    copy_counts = [
        count_if(col("place") == location).alias(f"{location}_copies")
        for location in events_by_location
    ]
    stored_count = col("folder_copies") + col("archive_copies")
    status = (
        when(stored_count == 0, "unlanded")
        .when(stored_count == 1, "stored_once")
        .otherwise("stored_repeatedly")
    )
    all_ids = topic_ids.union(folder_ids).union(archive_ids)
    return all_ids.groupBy("event_id").agg(*copy_counts).withColumn("status", status)


def compaction_summary(
    source_files: DataFrame, compacted_files: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Summarize a compaction per date: the source file count and output file statistics.

    ``line_checksum`` is the sum of each line's CRC-32, so it is independent of line order.
    """
    dated_files = source_files.withColumn("file_date", col("modified_at").cast("date"))
    nonempty_files = (
        read_lines(dated_files, ["file_date", "file_path"])
        .select("file_date", "file_path")
        .distinct()
    )
    source_stats = (
        filter_by_paths(nonempty_files, only)
        .groupBy("file_date")
        .agg(count("*").alias("source_files"))
    )
    file_columns = ["file_date", "file_path", "size_bytes"]
    output_stats = (
        read_lines(compacted_files, file_columns)
        .groupBy(*file_columns)
        .agg(count("*").alias("lines"), F.sum(crc32("line")).alias("checksum"))
        .groupBy("file_date")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.sum("checksum").alias("line_checksum"),
            count("*").alias("output_files"),
        )
    )
    return source_stats.join(output_stats, "file_date")
