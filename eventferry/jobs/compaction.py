"""Compact many small landed files into a few large ones per day, preserving line contents."""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    floor,
    octet_length,
    pmod,
    regexp_extract,
    shiftright,
    struct,
    when,
    xxhash64,
)

from eventferry.operators.joins import lookup_join
from eventferry.operators.parallelism import get_shuffle_partitions
from eventferry.sources.files import (
    has_content,
    concat_line_runs,
    split_line_runs,
    read_lines,
    list_folder,
    filter_by_paths,
)
from eventferry.sources.folders import materialize, scratch_scope
from eventferry.sources.tables import SnapshotTable

DEFAULT_FILE_BYTES = 32 << 20
# A shard is the unit of work that one task packs at a time. Its last file is only partly filled.
FILES_PER_SHARD = 8
# On-disk files are packed in runs of consecutive lines. Output is about one run under the limit.
RUNS_PER_FILE = 32


def _assign_bins(lines: DataFrame, only: DataFrame | None, max_bytes: int) -> DataFrame:
    """Assign each line to a ``bin`` within its date.

    Short lines are hashed into a number of shards based on their total size. Medium lines, of a
    quarter to half the limit, are paired within the date. Each longer line gets its own bin. Bins
    are computed from a first pass that keeps only sizes.
    """
    size = col("size")
    is_short = size * 4 <= max_bytes
    is_long = size * 2 > max_bytes
    lines = lines.withColumns(
        {
            "short_bytes": when(is_short, size),
            "medium": when(~is_short & ~is_long, col("line_place")),
        }
    )
    sizes = lines.groupBy("file_date", "file_path", "medium").agg(
        F.sum("short_bytes").alias("short")
    )
    sizes = materialize(filter_by_paths(sizes, only), "sizes")
    shard_count = ceil(F.sum("short") / (FILES_PER_SHARD * max_bytes)).alias("shards")
    shards_per_date = materialize(sizes.groupBy("file_date").agg(shard_count), "shards")
    lines = lookup_join(filter_by_paths(lines, only), shards_per_date, ["file_date"])

    # There are at most two medium lines per output file, few enough for a per-date window.
    row_number = F.row_number().over(
        Window.partitionBy("file_date").orderBy("file_path", "medium")
    )
    pair_id = ceil(row_number / 2).alias("pair")
    medium_pairs = sizes.filter("medium IS NOT NULL").select(
        "file_path", "medium", pair_id
    )
    lines = lookup_join(lines, medium_pairs, ["file_path", "medium"], "left")
    # Hash by block so that adjacent lines share a shard but a very large file is still split.
    shard_id = pmod(xxhash64("file_path", shiftright("line_place", 10)), "shards")
    long_line_key = when(is_long, struct("file_path", "line_place"))
    return lines.withColumn(
        "bin", struct(when(is_short, shard_id), "pair", long_line_key)
    )


def _group_by_output_file(binned: DataFrame, max_bytes: int) -> GroupedData:
    """Group binned lines by output file.

    Each shard is split into byte ranges, one per file, and short lines are assigned by start
    offset. The split size is ``max_bytes`` less the longest line, so a line crossing a boundary
    still fits. It is at least three quarters of the limit, so files average more than half full.
    """
    bin_window = Window.partitionBy("file_date", "bin").orderBy(
        "file_path", "line_place"
    )
    full_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    split_size = max_bytes - F.max("short_bytes").over(full_window) + 1
    start_offset = F.sum("short_bytes").over(running_window) - col("short_bytes")
    assigned = binned.withColumn("new_file", floor(start_offset / split_size))
    return assigned.groupBy("file_date", "bin", "new_file")


def pack_lines(
    files: DataFrame, max_bytes: int, only: DataFrame | None = None
) -> DataFrame:
    """Return each output file's ``file_date`` and LF-joined lines, using a single shuffle.

    For on-disk files, a run of consecutive lines is packed as one line. Unless the run is short,
    only its location is shuffled, and the task that builds the output file reads the bytes.
    """
    if max_bytes < 1:
        raise ValueError("the size limit must be positive")
    dated_files = files.withColumn("file_date", col("modified_at").cast("date"))
    keep_columns = ["file_date", "file_path"]
    # Casting to string neither validates nor changes the bytes.
    if has_content(files):
        lines = read_lines(dated_files, keep_columns).withColumn(
            "size", octet_length("line").cast("bigint") + 1
        )
        content = concat_ws("\n", collect_list(col("line").cast("string")))
        output_files = _group_by_output_file(
            _assign_bins(lines, only, max_bytes), max_bytes
        )
        return output_files.agg(content.alias("value")).select("value", "file_date")
    runs = split_line_runs(
        filter_by_paths(dated_files, only), max_bytes // RUNS_PER_FILE, keep_columns
    )
    binned = _assign_bins(materialize(runs, "runs"), None, max_bytes)
    # Repartition explicitly: AQE would size tasks by the location metadata, not the bytes to read.
    binned = binned.repartition(
        get_shuffle_partitions(files.sparkSession), "file_date", "bin"
    )
    output_files = _group_by_output_file(binned, max_bytes).agg(
        collect_list("run").alias("runs")
    )
    contents = concat_line_runs(output_files.select("file_date", "runs"))
    return contents.select(
        col("file_content").cast("string").alias("value"), "file_date"
    )


def compact(
    files: DataFrame,
    folder: str,
    *,
    only: DataFrame | None = None,
    max_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Compact the files' lines into one partition per ``modified_at`` date.

    ``only`` optionally restricts the input paths. No output file exceeds ``max_bytes`` unless it
    holds a single line. Source files are not modified, and a rerun supersedes the earlier output.
    Returns the output files, with ``file_date``.
    """
    spark = files.sparkSession
    options = {"maxRecordsPerFile": "1", "lineSep": "\n", "compression": "none"}
    table = SnapshotTable(
        spark, folder, file_format="text", partition_by=["file_date"], options=options
    )
    with scratch_scope(spark):
        table.write(pack_lines(files, max_bytes, only))
    return read_compacted_files(spark, folder)


def read_compacted_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files written to ``folder`` by the latest ``compact``, with ``file_date``."""
    snapshot_path = SnapshotTable(spark, folder).current_path()
    partition_date = regexp_extract(
        "file_path", "^file_date=([^/]+)/part-", 1
    ).try_cast("date")
    files = list_folder(spark, snapshot_path, recursive=True).withColumn(
        "file_date", partition_date
    )
    return files.filter(col("file_date").isNotNull())
