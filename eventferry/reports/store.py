"""Object store reports: landing file cleanup, export backlog, freshness, backup and recovery."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from eventferry.functions.files import is_exportable
from eventferry.functions.times import micros_between, timestamp_ntz_literal
from eventferry.jobs.export import (
    DEFAULT_CONTAINER,
    to_object_listing,
    check_commits,
    filter_by_container,
)
from eventferry.operators.decode import parse_events, filter_timestamped_events
from eventferry.operators.joins import lookup_join
from eventferry.operators.ordering import exact_percentiles
from eventferry.sources.files import actual_size, read_lines
from eventferry.sources.folders import materialize

BACKUP_CONTAINER = "landing-backup"


def _get_upload_times(objects: DataFrame, container: str) -> DataFrame:
    return filter_by_container(objects, container).selectExpr(
        "object_name AS file_path", "uploaded_at"
    )


def removable_files(
    files: DataFrame,
    objects: DataFrame,
    container: str = DEFAULT_CONTAINER,
    min_age: timedelta = timedelta(hours=72),
) -> DataFrame:
    """List old files with a verified export, and their checksum files. Nothing is deleted.

    Age is relative to the newest file, so stalled ingestion does not cause every file to expire.
    """
    (latest_mtime,) = files.agg(F.max("modified_at")).first()
    expired_files = files.filter(
        is_exportable()
        & (col("modified_at") < timestamp_ntz_literal(latest_mtime) - lit(min_age))
    )
    exported = to_object_listing(expired_files).join(
        filter_by_container(objects, container),
        ["object_name", "size_bytes", "etag"],
        "left_semi",
    )
    candidates = exported.selectExpr(
        "stack(2, object_name, 'exported', size_bytes,"
        " concat('.', object_name, '.crc'), 'checksum', NULL) AS (file_path, reason, own_bytes)"
    )
    checksum_files = files.filter(is_exportable(suffix=".crc")).select(
        "file_path", actual_size(files).alias("checksum_bytes")
    )
    freed_bytes = coalesce("own_bytes", "checksum_bytes").alias("freed_bytes")
    sized_candidates = candidates.join(checksum_files, "file_path", "left").select(
        "file_path", "reason", freed_bytes
    )
    return sized_candidates.dropna(subset="freed_bytes")


def export_backlog(
    files: DataFrame, objects: DataFrame, container: str = DEFAULT_CONTAINER
) -> DataFrame:
    """Count files landed and exported per day, with the running backlog in files and bytes."""
    file_sizes = files.filter(is_exportable()).select(
        "file_path", "modified_at", actual_size(files).alias("size")
    )
    backlog_changes = file_sizes.join(
        _get_upload_times(objects, container), "file_path", "left"
    ).selectExpr(
        "stack(2, modified_at, 1, 0, size,"
        " nvl2(uploaded_at, greatest(uploaded_at, modified_at), NULL), 0, 1, -size)"
        " AS (time, landed, exported, size)"
    )
    daily = (
        backlog_changes.filter(col("time").isNotNull())
        .groupBy(col("time").cast("date").alias("report_date"))
        .agg(
            F.sum("landed").alias("files_landed"),
            F.sum("exported").alias("files_exported"),
            F.sum("size").alias("net_bytes"),
        )
    )
    # Only one row per calendar day remains, so an unpartitioned window is safe.
    running_window = Window.orderBy("report_date")
    return daily.withColumns(
        {
            "files_pending": F.sum(col("files_landed") - col("files_exported")).over(
                running_window
            ),
            "bytes_pending": F.sum("net_bytes").over(running_window),
        }
    ).drop("net_bytes")


def freshness(
    files: DataFrame,
    commits: DataFrame,
    objects: DataFrame,
    container: str = DEFAULT_CONTAINER,
) -> DataFrame:
    """Compute exact percentiles of event age at the ``landed`` and ``exported`` stages.

    This is the end-to-end latency seen by readers of the folder and the store. It is reported per
    commit date, for events with a valid time in committed files. A file counts as exported only if
    the stored object matches its size and MD5; a null etag never matches.
    """
    commit_times = commits.select("file_path", "committed_at").distinct()
    verified_objects = objects.join(
        to_object_listing(files), ["object_name", "size_bytes", "etag"], "left_semi"
    )
    file_times = materialize(
        commit_times.join(
            _get_upload_times(verified_objects, container), "file_path", "left"
        ),
        "log",
    )
    events = filter_timestamped_events(
        parse_events(read_lines(files), ["event_time"], ["file_path"], value="line")
    )
    stages = lookup_join(
        events.select("file_path", "event_ts"), file_times, ["file_path"]
    ).selectExpr(
        "CAST(committed_at AS DATE) AS commit_date",
        "stack(2, 'landed', committed_at, 'exported', uploaded_at) AS (stage, reached_at)",
        "event_ts",
    )
    keys = ["commit_date", "stage"]
    age = micros_between(col("event_ts"), col("reached_at"))
    ages = materialize(stages.dropna().select(*keys, age.alias("age_us")), "ages")
    daily = exact_percentiles(
        ages, keys, "age_us", {"p50_us": 50, "p95_us": 95, "p99_us": 99}
    )
    return daily.withColumnRenamed("row_count", "event_count")


def backup_audit(
    objects: DataFrame,
    container: str = DEFAULT_CONTAINER,
    backup: str = BACKUP_CONTAINER,
) -> DataFrame:
    """Reconcile a container with its backup by object name.

    ``status`` is ``identical``, ``different``, ``unverified`` (equal sizes, but an etag is
    unknown), ``not_backed_up`` or ``only_in_backup``.
    """

    def get_object_field(container_name: str, column: str) -> Column:
        return F.max(when(col("container") == container_name, col(column)))

    size = get_object_field(container, "size_bytes")
    backup_size = get_object_field(backup, "size_bytes")
    is_identical = (size == backup_size) & (
        get_object_field(container, "etag") == get_object_field(backup, "etag")
    )
    status = (
        when(backup_size.isNull(), "not_backed_up")
        .when(size.isNull(), "only_in_backup")
        .when(is_identical.isNull(), "unverified")
        .when(is_identical, "identical")
        .otherwise("different")
    )
    by_name = objects.filter(col("container").isin(container, backup)).groupBy(
        "object_name"
    )
    return by_name.agg(
        status.alias("status"),
        size.alias("size_bytes"),
        backup_size.alias("backup_bytes"),
    )


def restore_plan(
    files: DataFrame,
    commits: DataFrame,
    objects: DataFrame,
    container: str = DEFAULT_CONTAINER,
    backup: str = BACKUP_CONTAINER,
) -> DataFrame:
    """List ``missing`` or ``damaged`` committed files and the container to restore each from.

    ``restore_from`` is the first of ``container`` and ``backup`` whose object has the committed
    size. If it is null, the events can only be recovered from the topic or its capture, if at all.
    """
    committed_files = commits.select("file_path", "size_bytes").distinct()
    files_to_restore = check_commits(committed_files, files, "ok").filter(
        col("status") != "ok"
    )
    restore_sources = (
        objects.filter(col("container").isin(container, backup))
        .withColumnsRenamed({"object_name": "file_path", "size_bytes": "logged_bytes"})
        .groupBy("file_path", "logged_bytes")
        .agg(min_by("container", col("container") == backup).alias("restore_from"))
    )
    return files_to_restore.join(restore_sources, ["file_path", "logged_bytes"], "left")
