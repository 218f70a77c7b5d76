"""Record throughput, batch duration and backlog of a streaming ingest, and warn on slow batches."""

import json
import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from eventferry.sources import feeds, folders
from eventferry.sources.topics import FolderTopic, Topic

logger = logging.getLogger(__name__)

BATCH_METRICS_SCHEMA = (
    "batch_id bigint, started_at timestamp_ntz, input_records bigint, input_bytes bigint, "
    "total_records bigint, backlog_records bigint, duration_ms bigint, "
    "records_per_second double, outlasted_interval boolean"
)


def compute_offset_lag(
    latest_json: str | None, processed_json: str | None
) -> int | None:
    """Return the total lag between two Kafka JSON offset maps, or None if either is unknown."""
    try:
        latest_offsets = json.loads(latest_json)
        processed_offsets = json.loads(processed_json)
        return sum(
            max(latest_offset - processed_offsets.get(topic, {}).get(partition, 0), 0)
            for topic, partitions in latest_offsets.items()
            for partition, latest_offset in partitions.items()
        )
    except (TypeError, ValueError, AttributeError):
        return None


class ProgressRecorder(StreamingQueryListener):
    """Writes one JSON metrics file per micro-batch of the query that uses ``checkpoint``.

    Start the job on ``recorder.observe(records_df)`` inside ``with recorder.recording():``.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        checkpoint: str,
        folder: str,
        interval: timedelta = timedelta(seconds=30),
    ):
        self._session = spark
        self._topic = topic
        self._checkpoint = checkpoint
        self._folder = folder
        self._interval = interval
        self._observation = f"intake of {checkpoint}"
        self._counted: set[str] = set()
        self._delivered = 0
        self._running: set[str] = set()
        self._changed = threading.Condition()

    def observe(self, records_df: DataFrame) -> DataFrame:
        """Attach record and byte counts as observed metrics, avoiding an extra scan."""
        total_bytes = F.sum(octet_length("record_value")).alias("bytes")
        return records_df.observe(
            self._observation, count("*").alias("records"), total_bytes
        )

    @contextmanager
    def recording(self, drain_seconds: float = 60.0) -> Iterator[None]:
        """Register the listener for the block, then wait for the stopped query's final events."""
        folders.create(self._session, self._folder)
        self._session.streams.addListener(self)
        try:
            yield
            with self._changed:
                self._changed.wait_for(lambda: not self._running, drain_seconds)
        finally:
            self._session.streams.removeListener(self)

    def read(self) -> DataFrame:
        """Return one row of metrics per recorded batch, across restarts."""
        return self._session.read.schema(BATCH_METRICS_SCHEMA).json(self._folder)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        metadata = (
            folders.read_json(self._session, f"{self._checkpoint}/metadata") or {}
        )
        if metadata.get("id") == str(event.id):
            with self._changed:
                self._running.add(str(event.runId))

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        is_monitored_query = self._observation in progress.observedMetrics
        if is_monitored_query and not folders.exists(
            self._session, self._file(progress.batchId)
        ):
            folders.write_json(
                self._session, self._file(progress.batchId), self._measure(progress)
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(str(event.runId))
            self._changed.notify_all()

    def _file(self, batch_id: int) -> str:
        return f"{self._folder}/batch-{batch_id}.json"

    def _measure(self, progress: StreamingQueryProgress) -> dict:
        input_metrics = progress.observedMetrics[self._observation]
        previous_metrics = (
            folders.read_json(self._session, self._file(progress.batchId - 1)) or {}
        )
        total_records = (
            previous_metrics.get("total_records", 0) + input_metrics["records"]
        )
        duration_ms = progress.durationMs["triggerExecution"]
        exceeded_interval = timedelta(milliseconds=duration_ms) > self._interval
        if exceeded_interval:
            logger.warning(
                "batch %d took %d ms, longer than the trigger interval of %s",
                progress.batchId,
                duration_ms,
                self._interval,
            )
        return {
            "batch_id": progress.batchId,
            "started_at": progress.timestamp.removesuffix("Z"),
            "input_records": input_metrics["records"],
            "input_bytes": input_metrics["bytes"] or 0,
            "total_records": total_records,
            "backlog_records": self._backlog(progress, total_records),
            "duration_ms": duration_ms,
            "records_per_second": 1000 * input_metrics["records"] / max(duration_ms, 1),
            "outlasted_interval": exceeded_interval,
        }

    def _backlog(
        self, progress: StreamingQueryProgress, total_records: int
    ) -> int | None:
        """Compute the backlog from Kafka offsets, or by counting each folder segment once."""
        if not isinstance(self._topic, FolderTopic):
            return compute_offset_lag(
                progress.sources[0].latestOffset, progress.sources[0].endOffset
            )
        if new_segments := sorted(
            feeds.list_segment_paths(self._session, self._topic.path) - self._counted
        ):
            self._delivered += self._topic.count_since_start(
                self._session, self._checkpoint, new_segments
            )
            self._counted.update(new_segments)
        return self._delivered - total_records
