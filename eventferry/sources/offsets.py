"""Topic offsets, represented as DataFrames of ``(topic, record_partition, end_offset)``."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    lit,
    max_by,
    min_by,
    substring_index,
)

from eventferry.functions.times import to_utc_ntz
from eventferry.operators.joins import lookup_join
from eventferry.schemas import PARTITION_COLUMNS

# Sentinel batch ID for a consumer's starting offsets in its offset log.
START_MARKER = -1
# Scan bounds are only an optimization, so keeping those that prune the most records is enough.
MAX_SCAN_BOUNDS = 16


def read_offset_log(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the checkpoint of a stream with one Kafka source as one row per batch and partition.

    ``committed_at`` is null for uncommitted batches. Spark retains the starting offsets
    indefinitely, but only the most recent batches (``spark.sql.streaming.minBatchesToRetain``).
    """
    start_df = _read_log_entries(spark, f"{checkpoint}/sources/0").selectExpr(
        f"{START_MARKER}L AS batch_id",
        "last_line",
        "written_at",
        "written_at AS committed_at",
    )
    commits_df = _read_log_entries(spark, f"{checkpoint}/commits").selectExpr(
        "batch_id", "written_at AS committed_at"
    )
    batches_df = _read_log_entries(spark, f"{checkpoint}/offsets").join(
        commits_df, "batch_id", "left"
    )
    offset_map = from_json(
        "last_line", "map<string, map<string, bigint>>", {"mode": "FAILFAST"}
    )
    return (
        batches_df.unionByName(start_df)
        .select("*", explode(offset_map).alias("topic", "ends"))
        .select("*", explode("ends").alias("record_partition", "end_offset"))
        .withColumn("record_partition", col("record_partition").cast("bigint"))
        .withColumnRenamed("written_at", "planned_at")
        .select(
            "batch_id", *PARTITION_COLUMNS, "end_offset", "planned_at", "committed_at"
        )
    )


def _read_log_entries(spark: SparkSession, log_path: str) -> DataFrame:
    """Read one row per checkpoint log file. With a single source, the last line has its offsets."""
    entries_df = spark.read.text(log_path, wholetext=True).select(
        col("_metadata.file_name").try_cast("bigint").alias("batch_id"),
        substring_index("value", "\n", -1).alias("last_line"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("written_at"),
    )
    return entries_df.filter(col("batch_id").isNotNull())


def end_offsets(records_df: DataFrame) -> DataFrame:
    """Return the exclusive end offset of each partition."""
    return records_df.groupBy(*PARTITION_COLUMNS).agg(
        (F.max("record_offset") + 1).alias("end_offset")
    )


def committed_offsets(offset_log_df: DataFrame) -> DataFrame:
    """Return each partition's ``end_offset`` as of the consumer's latest committed batch."""
    committed_df = offset_log_df.filter(col("committed_at").isNotNull())
    return committed_df.groupBy(*PARTITION_COLUMNS).agg(
        max_by("end_offset", "batch_id").alias("end_offset")
    )


def starting_offsets(offset_log_df: DataFrame) -> DataFrame:
    """Return a consumer's starting partitions and offsets, from each topic's earliest batch."""
    earliest_df = offset_log_df.groupBy(*PARTITION_COLUMNS).agg(
        F.min("batch_id").alias("batch_id"),
        min_by("end_offset", "batch_id").alias("end_offset"),
    )
    with_min_batch_df = earliest_df.withColumn(
        "lowest", F.min("batch_id").over(Window.partitionBy("topic"))
    )
    return with_min_batch_df.filter("batch_id = lowest").select(
        *PARTITION_COLUMNS, "end_offset"
    )


def with_end_offset(
    records_df: DataFrame, offsets_df: DataFrame, sample_df: DataFrame | None = None
) -> DataFrame:
    """Add the ``end_offset`` of each record's partition, or null if it is not in ``offsets_df``."""
    end_offsets_df = offsets_df.select(
        "topic", col("record_partition").cast("bigint"), "end_offset"
    )
    return lookup_join(
        records_df, end_offsets_df, PARTITION_COLUMNS, "left", sample=sample_df
    )


def is_unread() -> Column:
    """Match records at or above ``end_offset``, or without one. Use after ``with_end_offset``."""
    return col("end_offset").isNull() | (col("record_offset") >= col("end_offset"))


def filter_unread_records(
    records_df: DataFrame, offsets_df: DataFrame, sample_df: DataFrame | None = None
) -> DataFrame:
    """Return the records not yet consumed as of ``offsets_df``. Streams require ``sample_df``."""
    pruned_df = records_df.filter(_lower_bound_predicate(offsets_df))
    return (
        with_end_offset(pruned_df, offsets_df, sample_df)
        .filter(is_unread())
        .select(records_df.columns)
    )


def _lower_bound_predicate(offsets_df: DataFrame) -> Column:
    """Build a predicate that all unread records satisfy and that can be pushed down to the scan.

    A range of consecutive partitions has no unread records below its minimum offset. Partitions
    outside the range, including those missing from ``offsets_df``, pass through. Older partitions
    have higher offsets than those added later, so prefixes of a range get their own tighter bounds.
    """
    offset_rows = (
        offsets_df.dropna().groupBy(*PARTITION_COLUMNS).min("end_offset").collect()
    )
    bounds: list[tuple[str, int, int, int]] = []
    for topic, partition, end_offset in sorted(offset_rows):
        first_partition = partition
        min_offset = end_offset
        if bounds and (bounds[-1][0], bounds[-1][2] + 1) == (topic, partition):
            _, first_partition, _, min_offset = bounds[-1]
            if min_offset <= end_offset:
                bounds.pop()
        bounds.append((topic, first_partition, partition, min(min_offset, end_offset)))
    bounds.sort(key=lambda bound: (bound[2] - bound[1] + 1) * bound[3], reverse=True)
    partition_col = col("record_partition")
    predicate = lit(True)
    for topic, first_partition, last_partition, min_offset in bounds[:MAX_SCAN_BOUNDS]:
        is_out_of_range = (
            (col("topic") != topic)
            | (partition_col < first_partition)
            | (partition_col > last_partition)
        )
        predicate &= is_out_of_range | (col("record_offset") >= min_offset)
    return predicate


def filter_consumed_records(records_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return the records already consumed as of ``offsets_df``."""
    # Unlike the join, a literal bound is pushed down, letting the scan skip newer row groups.
    (max_offset,) = offsets_df.agg(F.max("end_offset")).first()
    pruned_df = records_df.filter(col("record_offset") < lit(max_offset))
    return (
        with_end_offset(pruned_df, offsets_df)
        .filter(~is_unread())
        .select(records_df.columns)
    )
