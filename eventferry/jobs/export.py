"""Export: copy landed files to an object store container, preserving names and contents.

``files`` is always a files table: either from ``list_landing_files`` or one with inline content.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from eventferry.functions.files import is_exportable
from eventferry.functions.times import utc_now
from eventferry.sources.commit_log import (
    committed_files,
    list_landing_files,
    select_logged_files,
)
from eventferry.sources.files import (
    FileSource,
    actual_size,
    digests,
    select_files_by_path,
    upload,
)
from eventferry.sources.folders import materialize, scratch_scope
from eventferry.sources.stores import ObjectStore
from eventferry.sources.tables import AppendTable, SnapshotTable
from eventferry.streaming.control import DEFAULT_INTERVAL, start_foreach_batch_sink
from eventferry.streaming.state import deduplicate_by_first_arrival

DEFAULT_CONTAINER = "landing"


def export_files(
    files: DataFrame, store: ObjectStore, container: str = DEFAULT_CONTAINER
) -> int:
    """Upload top-level ``.json`` files in parallel and return the count. Reruns re-upload all."""
    return upload(files.filter(is_exportable()), store, container)


def export_folder(
    spark: SparkSession,
    folder: str,
    store: ObjectStore,
    container: str = DEFAULT_CONTAINER,
    *,
    committed_only: bool = False,
) -> int:
    """Run ``export_files`` on a folder. ``committed_only`` skips orphan files from failed tasks."""
    files = (
        committed_files(spark, folder)
        if committed_only
        else list_landing_files(spark, folder)
    )
    return export_files(files, store, container)


def filter_by_container(objects: DataFrame, container: str) -> DataFrame:
    """Filter an object store listing to one container."""
    return objects.filter(col("container") == container)


def to_object_listing(files: DataFrame) -> DataFrame:
    """Convert files to an object store listing: ``object_name``, ``size_bytes`` and ``etag``."""
    return digests(files, "md5").toDF("object_name", "size_bytes", "etag")


def plan_resume(
    files: DataFrame, objects: DataFrame, container: str = DEFAULT_CONTAINER
) -> DataFrame:
    """Plan a resumed export, returning each object's action and resulting metadata.

    ``action`` is ``created``, ``replaced``, ``skipped`` (up to date) or ``kept`` (no source file).
    Only digests are shuffled, never file contents.
    """
    digest = struct("size_bytes", "etag")
    local = to_object_listing(files.filter(is_exportable())).select(
        "object_name", digest.alias("local")
    )
    stored = filter_by_container(objects, container).select(
        "object_name", digest.alias("stored"), "uploaded_at"
    )
    action = (
        when(col("local").isNull(), "kept")
        .when(col("stored").isNull(), "created")
        .when(col("local") == col("stored"), "skipped")
        .otherwise("replaced")
    )
    needs_upload = col("action").isin("created", "replaced")
    final_digest = coalesce("local", "stored")
    return (
        local.join(stored, "object_name", "full")
        .withColumn("action", action)
        .select(
            "object_name",
            "action",
            final_digest["size_bytes"].alias("size_bytes"),
            final_digest["etag"].alias("etag"),
            when(needs_upload, final_digest["size_bytes"])
            .otherwise(0)
            .alias("bytes_sent"),
            when(needs_upload, utc_now())
            .otherwise(col("uploaded_at"))
            .alias("uploaded_at"),
        )
    )


def resume_export(
    files: DataFrame,
    objects: DataFrame,
    store: ObjectStore,
    listing: SnapshotTable,
    container: str = DEFAULT_CONTAINER,
) -> DataFrame:
    """Upload only missing and stale objects, write the new ``listing`` and return the plan."""
    plan = materialize(plan_resume(files, objects, container), "export-plan")
    to_upload = plan.filter(col("action").isin("created", "replaced"))
    upload(
        select_files_by_path(files, to_upload.selectExpr("object_name AS file_path")),
        store,
        container,
    )
    new_listing = plan.withColumn("container", lit(container))
    listing.write(
        new_listing.select(
            "object_name", "container", "size_bytes", "etag", "uploaded_at"
        )
    )
    return plan.drop("uploaded_at")


def commit_status(ok_status: str) -> Column:
    """Compare logged and actual sizes, returning ``missing``, ``damaged`` or ``ok_status``."""
    return (
        when(col("actual_bytes").isNull(), "missing")
        .when(col("actual_bytes") != col("logged_bytes"), "damaged")
        .otherwise(ok_status)
    )


def check_commits(commits: DataFrame, source: FileSource, ok_status: str) -> DataFrame:
    """Validate distinct commit log entries against the files, adding both sizes and a ``status``.

    Only paths and sizes are joined. For a folder source, only the logged paths are looked up.
    """
    files = select_logged_files(source, commits) if isinstance(source, str) else source
    actual_sizes = files.select("file_path", actual_size(files).alias("actual_bytes"))
    logged_files = commits.withColumnRenamed("size_bytes", "logged_bytes")
    return logged_files.join(actual_sizes, "file_path", "left").withColumn(
        "status", commit_status(ok_status)
    )


class CommittedExport:
    """Streams a commit log and uploads each committed file once, skipping failed tasks' output.

    ``source`` is a files table or a folder, in which each batch accesses only its own files.
    ``ledger`` is an audit table with one row per logged file, including missing and damaged ones.
    """

    LEDGER = "file_path string, batch_id bigint, logged_bytes bigint, actual_bytes bigint, status string"

    def __init__(
        self,
        spark: SparkSession,
        source: FileSource,
        store: ObjectStore,
        ledger_path: str,
        container: str = DEFAULT_CONTAINER,
    ):
        self.source = source
        self.store = store
        self.container = container
        self.ledger = AppendTable(spark, ledger_path, self.LEDGER)

    def start(
        self, commits: DataFrame, checkpoint: str, trigger: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start exporting from a stream of commit log entries, which may contain duplicates."""
        new_commits = deduplicate_by_first_arrival(
            commits, ["file_path"], ["batch_id", "size_bytes"]
        )
        return start_foreach_batch_sink(
            new_commits, self._upload, checkpoint, output=self.ledger, trigger=trigger
        )

    def problems(self) -> DataFrame:
        """Return the logged files that were missing or damaged."""
        return self.ledger.read().filter(col("status") != "uploaded")

    def _upload(self, commits: DataFrame, batch_id: int) -> None:
        with scratch_scope(commits.sparkSession):
            # Materialize first: the batch comes from the state store and is self-joined below.
            commits = materialize(commits, "commits")
            statuses = materialize(
                check_commits(commits, self.source, "uploaded"), "checked"
            )
            valid_commits = statuses.filter(col("status") == "uploaded")
            upload(
                select_logged_files(self.source, valid_commits),
                self.store,
                self.container,
            )
            self.ledger.append(statuses, batch_id)
