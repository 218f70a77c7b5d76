"""Replay captured rows through a streaming job to simulate micro-batches and restarts."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventferry.functions.times import timestamp_ntz_literal
from eventferry.operators.parallelism import spread
from eventferry.sources import feeds, folders
from eventferry.sources.offsets import end_offsets, is_unread, with_end_offset
from eventferry.streaming.control import (
    AVAILABLE_NOW,
    cached,
    wait_until_caught_up,
    finish,
)

# Callable that starts the job with the given trigger.
StartJob = Callable[[str], StreamingQuery]

REPLAY_INTERVAL = "20 milliseconds"


@dataclass(frozen=True)
class ReplayBatch:
    """A batch of rows staged in a scratch folder for replay."""

    spark: SparkSession
    path: str
    schema: StructType

    def deliver(self, feed: str) -> None:
        """Atomically move the staged files to the feed. Triggers a micro-batch even if empty."""
        if folders.exists(self.spark, self.path):
            with feeds.new_segment(self.spark, feed) as segment:
                folders.move(self.spark, self.path, segment)
        else:
            feeds.deliver(self.spark.createDataFrame([], self.schema), feed)


def _write_replay_batches(df: DataFrame, num_batches: int) -> list[ReplayBatch]:
    """Write all replay batches in one pass, partitioned by the ``wave`` column."""
    spark = df.sparkSession
    schema = df.drop("wave").schema
    path = f"{folders.scratch(spark, 'waves')}/rows"
    df.write.partitionBy("wave").parquet(path, compression=folders.DENSE_CODEC)
    return [
        ReplayBatch(spark, f"{path}/wave={index}", schema)
        for index in range(num_batches)
    ]


def split_at_times(
    df: DataFrame, time_column: str, cutoffs: Sequence[str | datetime]
) -> list[ReplayBatch]:
    """Split ``df`` into disjoint batches at ascending ``cutoffs``. Null times go in the last."""
    cutoff_flags = (
        when(col(time_column) < timestamp_ntz_literal(cutoff), 0).otherwise(1)
        for cutoff in cutoffs
    )
    return _write_replay_batches(
        spread(df).withColumn("wave", sum(cutoff_flags, lit(0))), len(cutoffs) + 1
    )


def split_into_equal_intervals(
    df: DataFrame, time_column: str, num_batches: int = 2
) -> list[ReplayBatch]:
    """Split ``df`` into ``num_batches`` batches that cover equal time intervals."""
    min_time, max_time = df.agg(F.min(time_column), F.max(time_column)).first()
    if min_time is None:
        min_time = max_time = datetime(1970, 1, 1)
    return split_at_times(
        df,
        time_column,
        [
            min_time + (max_time - min_time) / num_batches * i
            for i in range(1, num_batches)
        ],
    )


def split_log_at(records_df: DataFrame, cutoff: str | datetime) -> list[ReplayBatch]:
    """Split the log into a snapshot as of ``cutoff`` and the records appended afterwards.

    Producer timestamps can be out of offset order, so each partition is split after its highest
    offset with a timestamp before ``cutoff``.
    """
    before_cutoff_df = records_df.filter(
        col("record_timestamp") < timestamp_ntz_literal(cutoff)
    )
    batch_index = is_unread().cast("int").alias("wave")
    with cached(end_offsets(before_cutoff_df)) as end_offsets_df:
        joined_df = with_end_offset(spread(records_df), end_offsets_df)
        return _write_replay_batches(
            joined_df.select(*records_df.columns, batch_index), 2
        )


def replay_with_restarts(
    batches: Iterable[ReplayBatch], feed: str, start_job: StartJob
) -> None:
    """Deliver each batch while the job is stopped, then run the job until it has caught up."""
    for batch in batches:
        batch.deliver(feed)
        finish(start_job(AVAILABLE_NOW))


def replay_live(
    batches: Sequence[ReplayBatch],
    feed: str,
    start_job: StartJob,
    interval: str = REPLAY_INTERVAL,
) -> None:
    """Start the job once, deliver each batch after the previous one is processed, then stop it."""
    folders.create(batches[0].spark, feed)
    query = start_job(interval)
    try:
        for batch in batches:
            batch.deliver(feed)
            wait_until_caught_up(query)
    finally:
        query.stop()
