"""Streaming views of the device fleet: latest state, new devices and heavy hitters."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, struct
from pyspark.sql.streaming import StreamingQuery

from eventferry.operators.decode import (
    parse_events,
    extract_sightings,
    extract_timestamped_sightings,
)
from eventferry.schemas import ARRIVAL_ORDER_COLUMNS
from eventferry.sources import feeds
from eventferry.sources.tables import AppendTable, UpsertTable
from eventferry.streaming.control import DEFAULT_INTERVAL, start_foreach_batch_sink
from eventferry.streaming.state import deduplicate_by_first_arrival


class DeviceStates:
    """Tracks each device's latest name and age by event time, regardless of arrival order."""

    TABLE = (
        "device_id string, device_name string, age int, first_seen timestamp_ntz, "
        "last_seen timestamp_ntz, sightings bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, self.TABLE, self._merge)

    def initialize(self, archive_df: DataFrame) -> None:
        """Bootstrap the table from archived events, unless it is already initialized."""
        self.table.initialize(self._states(archive_df))

    def start(
        self, records_df: DataFrame, checkpoint: str, trigger: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query that upserts device states."""
        states_df = self._states(parse_events(records_df, ["event_data", "event_time"]))
        return start_foreach_batch_sink(
            states_df, self.table.upsert, checkpoint, output=self.table, trigger=trigger
        )

    def read(self) -> DataFrame:
        """Return the latest state, one row per device."""
        return self.table.read()

    @staticmethod
    def _states(events_df: DataFrame) -> DataFrame:
        return extract_timestamped_sightings(events_df).selectExpr(
            "device_id",
            "device_name",
            "age",
            "event_ts AS first_seen",
            "event_ts AS last_seen",
            "1L AS sightings",
        )

    @staticmethod
    def _merge(states_df: DataFrame) -> DataFrame:
        latest = F.max(struct("last_seen", "device_name", "age"))
        return states_df.groupBy("device_id").agg(
            latest["device_name"].alias("device_name"),
            latest["age"].alias("age"),
            F.min("first_seen").alias("first_seen"),
            latest["last_seen"].alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        )


class NewDeviceDetector:
    """Emits one row per previously unknown device when it first appears on the topic.

    Known devices seed the state store in the first batch, as sightings with null record metadata
    that sort before all others. Later batches do not read them again.
    """

    ANNOUNCEMENT = (
        "device_id string, first_seen timestamp_ntz, event_id string, event_publisher string, "
        "device_name string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.announcements = AppendTable(
            spark, f"{path}/announcements", self.ANNOUNCEMENT
        )
        self._known = f"{path}/known"

    def initialize(self, archive_df: DataFrame) -> None:
        """Bootstrap the known devices from archived events, unless already initialized."""
        if not feeds.list_segment_names(archive_df.sparkSession, self._known):
            feeds.deliver(
                extract_sightings(archive_df).select("device_id").distinct(),
                self._known,
            )

    def start(
        self, records_df: DataFrame, checkpoint: str, trigger: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query that detects new devices. Call ``initialize`` first."""
        event_columns = ["event_id", "event_publisher"]
        events_df = parse_events(
            records_df, [*event_columns, "event_data"], keep=ARRIVAL_ORDER_COLUMNS
        )
        known_devices_df = feeds.stream_feed(
            records_df.sparkSession, self._known, "device_id string"
        )
        first_sightings_df = deduplicate_by_first_arrival(
            extract_sightings(
                events_df, [*ARRIVAL_ORDER_COLUMNS, *event_columns]
            ).unionByName(known_devices_df, allowMissingColumns=True),
            ["device_id"],
            [*ARRIVAL_ORDER_COLUMNS, "entry_index", *event_columns, "device_name"],
        )
        new_devices_df = first_sightings_df.filter(
            col("record_offset").isNotNull()
        ).selectExpr(
            "device_id", "record_timestamp AS first_seen", *event_columns, "device_name"
        )
        return start_foreach_batch_sink(
            new_devices_df,
            self.announcements.append,
            checkpoint,
            output=self.announcements,
            trigger=trigger,
        )

    def read(self) -> DataFrame:
        """Return the new devices detected so far."""
        return self.announcements.read()


class HeavyHitterDetector:
    """Detects the most frequent devices on the topic, with only a frequent-items sketch as state.

    Every device with at least ``share`` of all sightings is reported, and none with less than
    ``share - error``. Estimates are off by at most ``error`` times the total sighting count.
    """

    REPORT = "device_id string, estimated_sightings bigint, total_sightings bigint"
    # The sketch's error is at most 3.5 divided by its number of counters; size it for error / 2.
    COUNTERS_PER_INVERSE_ERROR = 7

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        share: float = 0.005,
        error: float = 0.001,
    ):
        if not 0 < error < share:
            raise ValueError("the error must be positive and below the reported share")
        self.reports = AppendTable(spark, path, self.REPORT)
        self.share = share
        self.error = error

    def start(
        self, records_df: DataFrame, checkpoint: str, trigger: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query that writes a heavy-hitter report per micro-batch."""
        max_heavy_hitters = math.ceil(1 / (self.share - self.error))
        num_counters = max(
            math.ceil(self.COUNTERS_PER_INVERSE_ERROR / self.error), max_heavy_hitters
        )
        summary_df = extract_sightings(parse_events(records_df, ["event_data"])).agg(
            expr(f"approx_top_k(device_id, {max_heavy_hitters}, {num_counters})").alias(
                "top"
            ),
            count("*").alias("total_sightings"),
        )
        return start_foreach_batch_sink(
            summary_df, self._report, checkpoint, output=self.reports, trigger=trigger
        )

    def read(self) -> DataFrame:
        """Return the latest report, which covers the whole stream so far."""
        return self.reports.read_parts(self.reports.part_numbers()[-1:])

    def _report(self, summary_df: DataFrame, batch_id: int) -> None:
        top_devices = inline("top").alias("device_id", "estimated_sightings")
        threshold = col("total_sightings") * (self.share - self.error / 2)
        heavy_hitters_df = summary_df.select(top_devices, "total_sightings").filter(
            col("estimated_sightings") >= threshold
        )
        self.reports.append(heavy_hitters_df, batch_id)
