"""Streaming alerts for inactive publishers and files that miss their export deadline."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from eventferry.functions.fields import to_hex
from eventferry.functions.times import (
    format_interval,
    micros_between,
    timestamp_ntz_literal,
)
from eventferry.jobs.export import DEFAULT_CONTAINER, filter_by_container
from eventferry.sources.tables import UpsertTable
from eventferry.streaming.control import (
    DEFAULT_INTERVAL,
    cached,
    start_foreach_batch_sink,
)


class InactivityAlerts:
    """Opens an alert when a key is inactive for over ``silence``, and closes it when it resumes.

    The current time is the topic's event time: its maximum record timestamp so far. Records must
    arrive in timestamp order across batches. An open alert has a null ``resumed_at``.
    """

    ALERT = "key_hex string, silent_since timestamp_ntz, resumed_at timestamp_ntz"
    HEARD = "key_hex string, last timestamp_ntz"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        silence: timedelta = timedelta(hours=24),
    ):
        self.alerts = UpsertTable(
            spark, f"{path}/alerts", self.ALERT, self._merge_alerts
        )
        self.last_heard = UpsertTable(
            spark, f"{path}/last-heard", self.HEARD, self._merge_heard
        )
        self.silence = silence

    def start(
        self, records_df: DataFrame, checkpoint: str, trigger: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start a query that updates the alerts from a stream of records."""
        activity_df = records_df.select("record_key", "record_timestamp")
        return start_foreach_batch_sink(
            activity_df, self._update, checkpoint, output=self.alerts, trigger=trigger
        )

    def read(self) -> DataFrame:
        """Return all alerts, both open and closed."""
        return self.alerts.read()

    def _update(self, activity_df: DataFrame, batch_id: int) -> None:
        last_seen_df = self.last_heard.read(as_of=batch_id - 1).selectExpr(
            "key_hex", "last AS first", "last", "false AS is_new"
        )
        with cached(self._spans(activity_df).unionByName(last_seen_df)) as spans_df:
            self.last_heard.upsert(
                spans_df.filter("is_new").select("key_hex", "last"), batch_id
            )
            self.alerts.upsert(self._changed_alerts(spans_df), batch_id)

    def _spans(self, activity_df: DataFrame) -> DataFrame:
        """Return each key's first and last timestamp per tumbling window of length ``silence``.

        A gap within one window is too short to trigger an alert. Records with a null key are
        kept because they advance the topic's event time.
        """
        time_window = window("record_timestamp", format_interval(self.silence))
        spans_df = activity_df.groupBy("record_key", time_window).agg(
            F.min("record_timestamp").alias("first"),
            F.max("record_timestamp").alias("last"),
        )
        key_hex = to_hex("record_key").alias("key_hex")
        return spans_df.select(key_hex, "first", "last", lit(True).alias("is_new"))

    def _changed_alerts(self, spans_df: DataFrame) -> DataFrame:
        """Return the alerts opened or closed by this batch, excluding unchanged open alerts."""
        is_old = ~col("is_new")
        current_time, previous_time = spans_df.agg(
            F.max("last"), F.max(when(is_old, col("last")))
        ).first()
        key_window = Window.partitionBy("key_hex").orderBy("first")
        gaps_df = spans_df.filter(col("key_hex").isNotNull()).withColumns(
            {
                "silent_since": F.max("last").over(key_window),
                "resumed_at": lead("first").over(key_window),
            }
        )
        deadline = col("silent_since") + lit(self.silence)
        is_timed_out = (
            coalesce("resumed_at", timestamp_ntz_literal(current_time)) > deadline
        )
        is_still_open = (
            is_old
            & col("resumed_at").isNull()
            & (timestamp_ntz_literal(previous_time) > deadline)
        )
        return gaps_df.filter(is_timed_out & ~is_still_open).select(
            "key_hex", "silent_since", "resumed_at"
        )

    @staticmethod
    def _merge_heard(last_seen_df: DataFrame) -> DataFrame:
        return last_seen_df.groupBy("key_hex").agg(F.max("last").alias("last"))

    @staticmethod
    def _merge_alerts(alerts_df: DataFrame) -> DataFrame:
        grouped_alerts = alerts_df.groupBy("key_hex", "silent_since")
        return grouped_alerts.agg(F.min("resumed_at").alias("resumed_at"))


class ExportDeadlineMonitor:
    """Matches file commits with uploads. A file is ``overdue`` until an on-time upload is seen.

    A stream-stream outer join would require a watermark and drop late data from the lagging
    stream. Instead, both streams are unioned and aggregated per file, so either may arrive first.
    """

    TABLE = (
        "file_path string, committed_at timestamp_ntz, uploaded_at timestamp_ntz, "
        "wait_us bigint, overdue boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        container: str = DEFAULT_CONTAINER,
        deadline: timedelta = timedelta(hours=6),
    ):
        self.table = UpsertTable(spark, path, self.TABLE, self._merge)
        self.container = container
        self.deadline = deadline

    def start(
        self,
        commits_df: DataFrame,
        objects_df: DataFrame,
        checkpoint: str,
        trigger: str = DEFAULT_INTERVAL,
    ) -> StreamingQuery:
        """Start a query that matches streams of commit log entries and uploaded objects."""
        uploads_df = filter_by_container(objects_df, self.container).selectExpr(
            "object_name AS file_path", "uploaded_at"
        )
        combined_df = commits_df.select("file_path", "committed_at").unionByName(
            uploads_df, allowMissingColumns=True
        )
        file_times_df = combined_df.groupBy("file_path").agg(
            F.min("committed_at").alias("committed_at"),
            F.min("uploaded_at").alias("uploaded_at"),
        )
        committed_at = col("committed_at")
        uploaded_at = col("uploaded_at")
        is_on_time = uploaded_at.between(
            committed_at, committed_at + lit(self.deadline)
        )
        status_df = (
            file_times_df.filter(committed_at.isNotNull())
            .withColumn("uploaded_at", when(is_on_time, uploaded_at))
            .withColumn("wait_us", micros_between(committed_at, uploaded_at))
            .withColumn("overdue", uploaded_at.isNull())
        )
        return start_foreach_batch_sink(
            status_df, self.table.upsert, checkpoint, output=self.table, trigger=trigger
        )

    def read(self) -> DataFrame:
        """Return the export status, with one row per committed file."""
        return self.table.read()

    @staticmethod
    def _merge(status_df: DataFrame) -> DataFrame:
        """Merge to one row per file. A matched upload supersedes an earlier overdue row."""
        min_exprs = [
            F.min(name).alias(name) for name in status_df.columns if name != "file_path"
        ]
        return status_df.groupBy("file_path").agg(*min_exprs)
