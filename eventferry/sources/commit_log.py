"""Identify the committed files in a landing folder, for both supported layouts.

A file sink writes a flat folder and lists its files in a commit log. Spark uses this log when
it reads the folder, but cannot read the log itself as data. Jobs that handle each batch
themselves write a ``batch=<n>`` subfolder instead, which is committed as soon as it exists. In both
layouts a file is identified by its base name, which is unique and is also its object store name.
"""

import json
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    to_json,
    url_decode,
    url_encode,
    when,
)
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from eventferry.functions.files import line_bytes, split_lines
from eventferry.sources import folders
from eventferry.sources.files import (
    BLOCK_BYTES,
    FileSource,
    select_files_by_path,
    read_lines,
    list_folder,
)
from eventferry.sources.stores import Root

# Pickle by value so that workers can run the streaming source without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COMMIT_LOG = "_spark_metadata"
BATCH_FOLDER_PREFIX = "batch="
NO_BATCH = -1

_HIDDEN_PREFIXES = (".", "_")
_LOG_VERSION = b"v1"
_BATCH_PATH_PATTERN = rf"^{BATCH_FOLDER_PREFIX}([0-9]+)(?:/([^/]+))?$"


class UnknownLayoutError(RuntimeError):
    """Raised when a folder contains data but has neither a commit log nor batch folders."""


def _parse_batch_id(log_file: str) -> int:
    """Parse a name like ``7`` or ``9.compact``. Return ``NO_BATCH`` for checksum and temp files."""
    stem = log_file.removesuffix(".compact")
    return int(stem) if stem.isdigit() else NO_BATCH


def get_latest_batch_id(spark: SparkSession, log_path: str) -> int:
    """Return the latest batch ID in a Spark metadata log folder, or ``NO_BATCH``."""
    return max(
        map(_parse_batch_id, folders.child_names(spark, log_path)), default=NO_BATCH
    )


def get_latest_committed_batch_id(spark: SparkSession, folder: str) -> int:
    """Return the latest batch ID in the folder's commit log, or ``NO_BATCH``."""
    return get_latest_batch_id(spark, f"{folder}/{COMMIT_LOG}")


def _has_batch_folders(spark: SparkSession, folder: str) -> bool:
    has_commit_log = folders.exists(spark, f"{folder}/{COMMIT_LOG}")
    return not has_commit_log and folders.has_child(
        spark, folder, f"{BATCH_FOLDER_PREFIX}*"
    )


def _require_known_layout(spark: SparkSession, folder: str) -> None:
    is_known_layout = folders.exists(
        spark, f"{folder}/{COMMIT_LOG}"
    ) or _has_batch_folders(spark, folder)
    if not is_known_layout and folders.has_child(spark, folder, "[^._]*"):
        raise UnknownLayoutError(
            f"{folder} holds data, but neither a commit log nor batch folders"
        )


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a files table of the top level and batch folders, including uncommitted files."""
    if folders.exists(spark, f"{folder}/{COMMIT_LOG}"):
        return list_folder(spark, folder)
    # Let the executors discover batch folders. Checking here would scan an entire flat folder.
    return _list_with_batch_folders(spark, folder).drop("batch_id")


def _list_with_batch_folders(
    spark: SparkSession, folder: str, after: int = NO_BATCH
) -> DataFrame:
    batch_id, file_name = (
        regexp_extract("file_path", _BATCH_PATH_PATTERN, group) for group in (1, 2)
    )
    is_nested = col("file_path").contains("/")
    subfolder = when(is_nested, concat(lit(BATCH_FOLDER_PREFIX), batch_id))
    is_new_batch = batch_id.try_cast("bigint") > after
    files = list_folder(spark, folder, recursive=is_new_batch).filter(
        ~is_nested | is_new_batch
    )
    return files.withColumns(
        {
            "file_path": when(is_nested, file_name).otherwise(col("file_path")),
            "folder": concat_ws("/", "folder", subfolder),
            "batch_id": batch_id.try_cast("bigint"),
        }
    )


def read_commit_log(
    spark: SparkSession, folder: str, after: int = NO_BATCH
) -> DataFrame:
    """Return one log entry per file committed after batch ``after`` (all files by default).

    Spark compacts old log files into later ones and then deletes them, so for old files
    ``batch_id`` and ``committed_at`` come from the oldest log file that still lists them. Batch
    folders have no separate metadata, so deleted or truncated files cannot be detected there.
    """
    if not folders.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    _require_known_layout(spark, folder)
    if _has_batch_folders(spark, folder):
        files = _list_with_batch_folders(spark, folder, after)
        data_files = files.filter(
            "batch_id >= 0 AND size_bytes > 0 AND file_path RLIKE '^[^._]'"
        )
        return data_files.selectExpr(
            "file_path", "batch_id", "size_bytes", "modified_at AS committed_at"
        )
    log_files = list_folder(spark, f"{folder}/{COMMIT_LOG}", missing_ok=True)
    completed_logs = log_files.filter(
        col("file_path").rlike(r"^[0-9]+(\.compact)?$")
    ).withColumns(
        {
            "batch_id": substring_index("file_path", ".", 1).try_cast("bigint"),
            "committed_at": col("modified_at"),
        }
    )
    entries = _parse_log_entries(
        read_lines(completed_logs, ["batch_id", "committed_at"])
    )
    min_exprs = [
        F.min(column).alias(column)
        for column in ("batch_id", "size_bytes", "committed_at")
    ]
    return entries.groupBy("file_path").agg(*min_exprs).filter(col("batch_id") > after)


def stream_commit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's commit entries. A file may be emitted again after log compaction."""
    _require_known_layout(spark, folder)
    spark.dataSource.register(_CommitLogDataSource)
    reader = spark.readStream.format(_CommitLogDataSource.name())
    blocks = reader.option("folder", folders.qualify_path(spark, folder)).load()
    lines = blocks.withColumn("line", explode(split_lines(col("entries"))))
    return _parse_log_entries(lines.withColumn("line", line_bytes(col("line"))))


def select_logged_files(source: FileSource, entries: DataFrame) -> DataFrame:
    """Return the files of ``source`` listed in the log ``entries``, which must be distinct."""
    if isinstance(source, str) and _has_batch_folders(entries.sparkSession, source):
        return select_files_by_path(
            source, entries, subfolder=concat(lit(BATCH_FOLDER_PREFIX), "batch_id")
        )
    return select_files_by_path(source, entries)


def committed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a files table of the committed files that still exist in the folder."""
    return select_logged_files(folder, read_commit_log(spark, folder))


def build_log_files(commits: DataFrame) -> DataFrame:
    """Build one commit log file per batch from a table of log entries."""
    encoded_path = replace(url_encode("file_path"), lit("+"), lit("%20"))
    size = col("size_bytes").alias("size")
    action = lit("add").alias("action")
    entry = struct(encoded_path.alias("path"), size, action)
    content = concat_ws("\n", lit(_LOG_VERSION.decode()), collect_set(to_json(entry)))
    batches = commits.groupBy(col("batch_id").cast("string").alias("file_path"))
    return batches.agg(content.cast("binary").alias("file_content"))


def _parse_log_entries(lines: DataFrame) -> DataFrame:
    """Parse commit log lines into one row per file entry."""
    text = col("line").cast("string")
    entry = from_json(text, "path string, size bigint")
    # Paths are logged as URIs, where a plus sign is literal and must not be decoded as a space.
    file_name = url_decode(
        regexp_replace(substring_index(entry["path"], "/", -1), r"\+", "%2B")
    )
    return lines.filter(text.startswith("{")).select(
        file_name.alias("file_path"),
        "batch_id",
        entry["size"].alias("size_bytes"),
        "committed_at",
    )


class _CommitLogDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "file_sink_commit_log"

    def schema(self) -> str:
        return "batch_id bigint, committed_at timestamp_ntz, entries binary"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _CommitLogStreamReader(self.options["folder"])


class _CommitLogStreamReader(DataSourceStreamReader):
    """Reads one log file block or batch folder per task, using the sink's batch IDs as offsets."""

    def __init__(self, folder: str):
        self.folder = folder
        self.log = f"{folder}/{COMMIT_LOG}"

    def initialOffset(self) -> dict:
        return {"batch": NO_BATCH}

    def latestOffset(self) -> dict:
        return {
            "batch": max(self._log_files() or self._batch_folders(), default=NO_BATCH)
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        log_files = self._log_files()
        batch_ids = range(start["batch"] + 1, end["batch"] + 1)
        if not log_files:
            return [InputPartition((batch_id, None)) for batch_id in batch_ids]
        return [
            InputPartition((batch_id, (name, modified_at, block_start)))
            for batch_id, (name, modified_at, size) in log_files.items()
            if batch_id in batch_ids
            for block_start in range(
                self._first_new_byte(log_files, batch_id), size, BLOCK_BYTES
            )
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        batch_id, block = partition.value
        if block:
            name, modified_at, start = block
            rows = [
                (
                    batch_id,
                    modified_at,
                    Root.open(self.log).whole_lines(name, start, BLOCK_BYTES),
                )
            ]
        else:
            files = Root.open(f"{self.folder}/{BATCH_FOLDER_PREFIX}{batch_id}").files()
            rows = [
                (
                    batch_id,
                    modified_at,
                    json.dumps({"path": quote(name), "size": size}).encode(),
                )
                for name, modified_at, size in files
                if size and not name.startswith(_HIDDEN_PREFIXES)
            ]
        fields = {
            "batch_id": pa.int64(),
            "committed_at": pa.timestamp("us"),
            "entries": pa.binary(),
        }
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(fields)))

    def _log_files(self) -> dict[int, tuple[str, int, int]]:
        files = Root.open(self.log).files()
        return {
            batch_id: file
            for file in files
            if (batch_id := _parse_batch_id(file[0])) != NO_BATCH
        }

    def _batch_folders(self) -> list[int]:
        names = (name for name, _, _ in Root.open(self.folder).entries())
        return [
            int(name[len(BATCH_FOLDER_PREFIX) :])
            for name in names
            if name.startswith(BATCH_FOLDER_PREFIX)
        ]

    def _first_new_byte(
        self, log_files: dict[int, tuple[str, int, int]], batch_id: int
    ) -> int:
        """Return the byte offset at which a batch's new entries start in its log file.

        A compacted file starts with all earlier entries, whose length is derived from the sizes of
        the log files it replaced. If one of those is missing, or the last old entry is not at the
        expected offset, return 0 so that the whole file is read.
        """
        name, replaced_logs = log_files[batch_id][0], []
        for prev_id in reversed(range(batch_id if name.endswith(".compact") else 0)):
            if prev_id not in log_files:
                return 0
            replaced_logs.append(
                (log_files[prev_id][0], log_files[prev_id][2] - len(_LOG_VERSION))
            )
            if replaced_logs[-1][0].endswith(".compact"):
                break
        non_empty_logs = [(log_name, size) for log_name, size in replaced_logs if size]
        if not non_empty_logs:
            return 0
        (latest_name, size), offset = non_empty_logs[0], len(_LOG_VERSION) + sum(
            size for _, size in non_empty_logs
        )
        root = Root.open(self.log)
        tail_size = min(size, 1024)
        with root.read(latest_name) as prev_file, root.read(name) as compact_file:
            if offset > compact_file.size():
                return 0
            tail = prev_file.read_at(tail_size, prev_file.size() - tail_size)
            return (
                offset
                if compact_file.read_at(tail_size, offset - tail_size) == tail
                else 0
            )
