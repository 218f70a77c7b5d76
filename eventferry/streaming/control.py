"""Utilities to start and stop streaming queries and validate their checkpoints."""

import signal
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventferry.operators.parallelism import SHUFFLE_SETTING, get_shuffle_partitions
from eventferry.sources import folders
from eventferry.sources.commit_log import (
    get_latest_batch_id,
    get_latest_committed_batch_id,
)
from eventferry.sources.tables import PartitionedTable

DEFAULT_INTERVAL = "30 seconds"
# Trigger value that processes all available data and then stops the query.
AVAILABLE_NOW = "available-now"

_STREAMING = "org.apache.spark.sql.execution.streaming"
# State is never evicted, so keep it on disk in RocksDB with changelog checkpointing. Row count
# tracking is disabled because it costs a lookup per write.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted volume, the default checkpoint file manager spawns several processes per rename.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

_query_start_lock = threading.Lock()


class LostCheckpointError(RuntimeError):
    """Raised when the output contains batches that are missing from the checkpoint."""


class LostOutputError(RuntimeError):
    """Raised when batches committed in the checkpoint are missing from the output."""


def validate_checkpoint_not_behind(
    spark: SparkSession, checkpoint: str, output: str, output_batch_id: int
) -> None:
    """Raise if the checkpoint is behind ``output_batch_id``, the latest batch in ``output``.

    A new or restored checkpoint would reuse existing batch ids. The sink would treat those batches
    as retries and silently drop their rows.
    """
    if output_batch_id > get_latest_batch_id(spark, f"{checkpoint}/offsets"):
        raise LostCheckpointError(
            f"{output} holds batch {output_batch_id}, which checkpoint {checkpoint} never planned; "
            "restore the checkpoint, or recover into a new folder"
        )


def _validate_checkpoint_matches_output(
    spark: SparkSession, checkpoint: str, output: str, output_batch_id: int
) -> None:
    """Raise if the checkpoint is behind or ahead of its output."""
    validate_checkpoint_not_behind(spark, checkpoint, output, output_batch_id)
    if output_batch_id < get_latest_batch_id(spark, f"{checkpoint}/commits"):
        raise LostOutputError(
            f"checkpoint {checkpoint} has committed batches that {output} lacks; "
            "a new output needs a new checkpoint"
        )


def _build_stream_writer(
    stream_df: DataFrame, checkpoint: str, trigger: str
) -> DataStreamWriter:
    writer = stream_df.writeStream.option(
        "checkpointLocation", folders.get_checkpoint_path(checkpoint)
    )
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_file_sink(
    stream_df: DataFrame,
    folder: str,
    checkpoint: str,
    *,
    file_format: str,
    trigger: str = DEFAULT_INTERVAL,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that appends ``stream_df`` to files in ``folder``, exactly once."""
    if not folder:
        raise ValueError("a file sink needs a folder")
    writer = (
        _build_stream_writer(stream_df, checkpoint, trigger)
        .format(file_format)
        .options(**(options or {}))
    )
    spark = stream_df.sparkSession
    _validate_checkpoint_matches_output(
        spark, checkpoint, folder, get_latest_committed_batch_id(spark, folder)
    )
    with _apply_stream_defaults(spark, checkpoint):
        return writer.start(
            folder, outputMode="append", partitionBy=list(partition_by) or None
        )


def start_foreach_batch_sink(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    output: PartitionedTable | None = None,
    trigger: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start an update-mode query that calls ``process_batch(rows, batch_id)`` per micro-batch.

    ``output`` is the table that ``process_batch`` writes last. A batch already written to it is
    considered complete and is skipped if Spark retries it after a crash.
    """
    spark = stream_df.sparkSession
    writer = _build_stream_writer(stream_df, checkpoint, trigger).outputMode("update")
    if output is not None:
        _validate_checkpoint_matches_output(
            spark, checkpoint, output.path, output.last_part()
        )

    def process_batch_once(rows: DataFrame, batch_id: int) -> None:
        if output is not None and output.has_part(batch_id):
            # Stateful operators only commit their state if the batch's rows are consumed.
            rows.write.format("noop").mode("append").save()
        else:
            process_batch(rows, batch_id)

    with _apply_stream_defaults(spark, checkpoint):
        return writer.foreachBatch(process_batch_once).start()


@contextmanager
def _apply_stream_defaults(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    defaults = {
        **STATE_STORE_SETTINGS,
        SHUFFLE_SETTING: str(get_shuffle_partitions(spark)),
    }
    if folders.qualify_path(spark, checkpoint).startswith("file:"):
        defaults |= MOUNTED_CHECKPOINT_SETTINGS
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block, e.g. to write a micro-batch to multiple sinks."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded query to terminate, propagating any error. Always stop it on exit."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def wait_until_caught_up(query: StreamingQuery) -> None:
    """Wait until a running query has processed everything that arrived before this call."""
    # The first wait can return early if an in-flight trigger polled for input before this call.
    query.processAllAvailable()
    query.processAllAvailable()


def run_until_stopped(
    query: StreamingQuery, *, grace_seconds: float = 25.0, poll_seconds: float = 0.2
) -> None:
    """Block until the query terminates or SIGINT or SIGTERM arrives, propagating any query error.

    After a signal, the in-flight batch has ``grace_seconds`` to commit. An interrupted batch is
    reprocessed on restart.
    """
    stop_requested = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = [
        signal.signal(signum, lambda *_: stop_requested.set()) for signum in signals
    ]
    try:
        while not query.awaitTermination(poll_seconds):
            if stop_requested.is_set():
                grace_seconds -= poll_seconds
                if grace_seconds <= 0 or not query.status["isTriggerActive"]:
                    break
    finally:
        query.stop()
        for signum, handler in zip(signals, previous_handlers):
            signal.signal(signum, handler)
    if query.exception():
        raise query.exception()
