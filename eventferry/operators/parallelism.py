"""Choose task counts where Spark's sizing by compressed bytes gives too little parallelism."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from eventferry.session import is_local

SHUFFLE_SETTING = "spark.sql.shuffle.partitions"
ADAPTIVE_SHUFFLE_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Parquet bytes per task. Events decompress about 5x, and JSON work costs far more than the scan.
MIN_TASK_BYTES = 96 << 10
MAX_TASK_BYTES = 64 << 20
# Spark's minimum file split size (``spark.sql.files.openCostInBytes``).
SMALLEST_SPLIT_BYTES = 4 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's maximum shuffle partition count, with at least one per core.

    An unconfigured local session gets one per core instead of Spark's default of 200.
    """
    cores = spark.sparkContext.defaultParallelism
    configured = spark.conf.get(ADAPTIVE_SHUFFLE_SETTING, None) or spark.conf.get(
        SHUFFLE_SETTING, None
    )
    if configured is None and is_local(spark):
        return cores
    return max(int(configured or spark.conf.get(SHUFFLE_SETTING)), cores)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count that scales with input size, using all cores unless it is tiny."""
    spark = df.sparkSession
    size_bytes = _estimate_size_bytes(df)
    bytes_per_core = size_bytes / spark.sparkContext.defaultParallelism
    task_bytes = min(max(bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES)
    return min(
        max(math.ceil(size_bytes / task_bytes), 1), get_shuffle_partitions(spark)
    )


def get_repartition_count(df: DataFrame) -> int | None:
    """Return a target partition count if a stored table's splits leave cores idle, else None."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(df)
    if not 4 * MIN_TASK_BYTES < size_bytes < cores * MAX_TASK_BYTES:
        return None
    if (
        size_bytes >= cores * SMALLEST_SPLIT_BYTES
        and 2 * _count_non_empty_splits(df) > cores
    ):
        return None
    return estimate_task_count(df)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a stored table if needed for expensive per-row work. Large tables are skipped."""
    partition_count = get_repartition_count(df)
    return df.repartition(partition_count) if partition_count else df


def _count_non_empty_splits(df: DataFrame) -> int:
    """Count the input splits that contain rows.

    A Parquet row group is read by a single task, so any other splits it spans stay empty.
    """
    return df.select(spark_partition_id()).distinct().count()


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")``, which has no Python accessor."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
