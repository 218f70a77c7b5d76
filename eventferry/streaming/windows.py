"""Event-time windowing and sessionization that never drop late events.

Publisher clock skew can reach years, so one event could advance a watermark past all others. These
jobs use no watermark: each batch produces a partial result that is merged into an ``UpsertTable``.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from eventferry.functions.fields import parse_event_time
from eventferry.functions.times import format_interval, window_start
from eventferry.jobs.ingest import json_table
from eventferry.operators.decode import (
    decode,
    parse_events,
    extract_timestamped_sightings,
)
from eventferry.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    POSITION_COLUMNS,
    POSITIONED_EVENT_SCHEMA,
)
from eventferry.sources.tables import UpsertTable
from eventferry.streaming.control import (
    DEFAULT_INTERVAL,
    cached,
    start_foreach_batch_sink,
)
from eventferry.streaming.state import aggregate_updated_keys


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _extract_sightings(records_df: DataFrame) -> DataFrame:
    return extract_timestamped_sightings(
        parse_events(records_df, ["event_data", "event_time"])
    )


class WindowCounts:
    """Counts each publisher's on-time and late events per tumbling event-time window.

    Late events and those without a valid timestamp are also written to a quarantine table
    (``set_aside``) for inspection.
    """

    COUNTS = (
        "window_start timestamp_ntz, event_publisher string, on_time_count bigint, "
        "late_count bigint"
    )
    SET_ASIDE = StructType(
        [StructField("reason", StringType()), *POSITIONED_EVENT_SCHEMA]
    )

    def __init__(
        self,
        spark: SparkSession,
        counts_path: str,
        quarantine_path: str,
        *,
        width: timedelta = timedelta(minutes=5),
        late_after: timedelta = timedelta(hours=2),
    ):
        self.counts = UpsertTable(spark, counts_path, self.COUNTS, self._merge)
        self.set_aside = json_table(spark, quarantine_path, self.SET_ASIDE)
        self.width = width
        self.late_after = late_after

    def start(
        self, records_df: DataFrame, checkpoint: str, trigger: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query that upserts event counts per window."""
        events_df = self._with_reason(records_df)
        return start_foreach_batch_sink(
            events_df, self._count, checkpoint, output=self.counts, trigger=trigger
        )

    def read(self) -> DataFrame:
        """Return the current counts, including the latest windows."""
        return self.counts.read()

    def _with_reason(self, records_df: DataFrame) -> DataFrame:
        """Add a quarantine ``reason``, keeping ``record_value`` only for the few rows with one."""
        events_df = parse_events(
            records_df,
            ["event_publisher", "event_time"],
            [*ARRIVAL_ORDER_COLUMNS, "record_value"],
        )
        delay = col("record_timestamp") - col("event_ts")
        is_late = delay > lit(self.late_after)
        quarantined_value = when(col("reason").isNotNull(), col("record_value"))
        return (
            events_df.withColumn("event_ts", parse_event_time())
            .withColumn(
                "reason", when(delay.isNull(), "no_valid_time").when(is_late, "late")
            )
            .withColumn("record_value", quarantined_value)
            .select(
                *POSITION_COLUMNS,
                "event_publisher",
                "event_ts",
                "reason",
                "record_value",
            )
        )

    def _count(self, events_df: DataFrame, batch_id: int) -> None:
        is_quarantined = col("reason").isNotNull()
        with cached(events_df):
            quarantined_df = decode(
                events_df.filter(is_quarantined), keep=["reason", *POSITION_COLUMNS]
            )
            self.set_aside.append(quarantined_df, batch_id)
            counts_df = events_df.filter(col("event_ts").isNotNull()).select(
                window_start(col("event_ts"), self.width).alias("window_start"),
                "event_publisher",
                (~is_quarantined).cast("bigint").alias("on_time_count"),
                is_quarantined.cast("bigint").alias("late_count"),
            )
            self.counts.upsert(counts_df, batch_id)

    @staticmethod
    def _merge(counts_df: DataFrame) -> DataFrame:
        grouped = counts_df.groupBy("window_start", "event_publisher")
        return grouped.agg(*_sum_columns("on_time_count", "late_count"))


class ActiveDevices:
    """Maintains exact distinct device counts and sighting counts per sliding window.

    The state store tracks the devices seen in each window, so a batch only adds new ones. Each
    window's total sighting count is stored under a null device id and increases monotonically.
    """

    TABLE = "window_start timestamp_ntz, active_devices bigint, sightings bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        width: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
    ):
        self.table = UpsertTable(spark, path, self.TABLE, self._merge)
        self.width = width
        self.slide = slide

    def start(
        self, records_df: DataFrame, checkpoint: str, trigger: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query that upserts active device counts per window."""
        window = F.window(
            "event_ts", format_interval(self.width), format_interval(self.slide)
        )
        sightings_df = _extract_sightings(records_df).select(
            window["start"].alias("window_start"), "device_id"
        )
        exploded_df = sightings_df.withColumn(
            "device_id", explode(array("device_id", lit(None)))
        )
        updated_keys_df = aggregate_updated_keys(
            exploded_df, sightings_df.columns, count("*").alias("sightings")
        )
        is_new_device = col("is_new") & col("device_id").isNotNull()
        updates_df = updated_keys_df.select(
            "window_start",
            is_new_device.cast("bigint").alias("active_devices"),
            "sightings",
        )
        return start_foreach_batch_sink(
            updates_df,
            self.table.upsert,
            checkpoint,
            output=self.table,
            trigger=trigger,
        )

    def read(self) -> DataFrame:
        """Return the current counts, including the latest windows."""
        return self.table.read()

    @staticmethod
    def _merge(updates_df: DataFrame) -> DataFrame:
        total_sightings = F.max("sightings").alias("sightings")
        return updates_df.groupBy("window_start").agg(
            *_sum_columns("active_devices"), total_sightings
        )


def merge_sessions(pieces: DataFrame, pause: timedelta) -> DataFrame:
    """Merge each device's partial sessions when the gap between them is less than ``pause``.

    Partial sessions that start in the same time bucket of length ``pause`` belong to one session
    and are pre-aggregated before the shuffle. Even for a hot device, the window function
    therefore sees at most one row per bucket.
    """
    session_aggregates = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *_sum_columns("sightings"),
    ]
    time_bucket = F.window("session_start", format_interval(pause))["start"].alias(
        "stretch"
    )
    preaggregated_df = pieces.groupBy("device_id", time_bucket).agg(*session_aggregates)
    device_window = Window.partitionBy("device_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        preaggregated_df.withColumn(
            "after_pause", col("session_start") - max_previous_end >= lit(pause)
        )
        .withColumn("session", count_if("after_pause").over(device_window))
        .groupBy("device_id", "session")
        .agg(*session_aggregates)
        .drop("session")
    )


class DeviceSessions:
    """Sessionizes each device's activity. A late event can merge two existing sessions."""

    TABLE = "device_id string, session_start timestamp_ntz, session_end timestamp_ntz, sightings bigint"

    def __init__(
        self, spark: SparkSession, path: str, *, pause: timedelta = timedelta(minutes=5)
    ):
        self.table = UpsertTable(
            spark, path, self.TABLE, partial(merge_sessions, pause=pause)
        )

    def start(
        self, records_df: DataFrame, checkpoint: str, trigger: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query that upserts device sessions."""
        partial_sessions_df = _extract_sightings(records_df).selectExpr(
            "device_id",
            "event_ts AS session_start",
            "event_ts AS session_end",
            "1L AS sightings",
        )
        return start_foreach_batch_sink(
            partial_sessions_df,
            self.table.upsert,
            checkpoint,
            output=self.table,
            trigger=trigger,
        )

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return self.table.read()
