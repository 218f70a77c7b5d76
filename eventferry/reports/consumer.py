"""Consumer lag and batch statistics, computed by comparing the offset log with the topic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lit, struct, when

from eventferry.functions.fields import value_size_bytes
from eventferry.functions.times import micros_between, timestamp_ntz_literal
from eventferry.operators.ordering import with_preceding_extreme
from eventferry.schemas import PARTITION_COLUMNS
from eventferry.sources.offsets import committed_offsets, is_unread, with_end_offset


def _select_record_sizes(records: DataFrame) -> DataFrame:
    size = value_size_bytes().alias("size")
    return records.select(*PARTITION_COLUMNS, "record_offset", "record_timestamp", size)


def lag(
    records: DataFrame, offset_log: DataFrame, retention: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Report lag and unread records past ``retention`` per partition of the consumed topics."""
    (latest_timestamp,) = records.agg(F.max("record_timestamp")).first()
    records_with_offsets = with_end_offset(
        _select_record_sizes(records), committed_offsets(offset_log)
    )
    unread = is_unread()
    expired = col("record_timestamp") < timestamp_ntz_literal(latest_timestamp) - lit(
        retention
    )
    per_partition = records_with_offsets.groupBy(*PARTITION_COLUMNS).agg(
        F.max("end_offset").alias("committed_offset"),
        (F.max("record_offset") + 1).alias("log_end_offset"),
        count_if(unread).alias("unread_records"),
        F.sum(when(unread, col("size")).otherwise(0)).alias("unread_bytes"),
        F.min(when(unread, col("record_timestamp"))).alias("oldest_unread"),
        count_if(unread & expired).alias("expired_records"),
    )
    # Use an inner join: a semi join would be pushed below the aggregation and run on every record.
    return per_partition.join(offset_log.select("topic").distinct(), "topic")


def _with_consumer_batch(records: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Add ``batch``: the partition's first logged batch with an end offset above the record's.

    Batch end offsets are unioned with the records, and a running minimum in descending offset
    order assigns each record to its batch. A range join would compare every record with every
    batch of its partition.
    """
    batch_ends = offset_log.groupBy(
        *PARTITION_COLUMNS, col("end_offset").alias("record_offset")
    ).agg(F.min(struct("batch_id", "planned_at")).alias("ending"))
    merged = with_preceding_extreme(
        records.unionByName(batch_ends, allowMissingColumns=True),
        "batch",
        F.min,
        col("ending"),
        keys=PARTITION_COLUMNS,
        position=-col("record_offset"),
    )
    return merged.filter("ending IS NULL AND batch IS NOT NULL")


def batch_stats(records: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Report each logged batch's size, skew, maximum wait and duration, for trigger tuning.

    The first batch only marks the starting offsets; the records before them were skipped.
    """
    (first_batch_id,) = offset_log.agg(F.min("batch_id")).first()
    per_partition = (
        _with_consumer_batch(_select_record_sizes(records), offset_log)
        .filter(col("batch.batch_id") > lit(first_batch_id))
        .groupBy("batch.batch_id", "batch.planned_at", *PARTITION_COLUMNS)
        .agg(
            count("*").alias("records"),
            F.sum("size").alias("size"),
            F.min("record_timestamp").alias("oldest"),
        )
    )
    per_batch = per_partition.groupBy("batch_id").agg(
        F.sum("records").alias("record_count"),
        F.sum("size").alias("value_bytes"),
        F.max("records").alias("largest_partition_records"),
        F.max(micros_between(col("oldest"), col("planned_at"))).alias("max_wait_us"),
    )
    is_committed = every(col("committed_at").isNotNull())
    duration = when(
        is_committed, micros_between(F.min("planned_at"), F.max("committed_at"))
    )
    durations = offset_log.groupBy("batch_id").agg(duration.alias("duration_us"))
    count_columns = ["record_count", "value_bytes", "largest_partition_records"]
    return per_batch.join(durations, "batch_id", "right").fillna(0, count_columns)
