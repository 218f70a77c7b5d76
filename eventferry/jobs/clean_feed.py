"""Clean feed: export valid, deduplicated events as compacted files and track excluded records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from eventferry.functions.fields import has_id, parse_event_time
from eventferry.jobs.compaction import DEFAULT_FILE_BYTES, compact, read_compacted_files
from eventferry.jobs.flows import PipelineRoute
from eventferry.jobs.ingest import json_table
from eventferry.operators.decode import flatten_struct
from eventferry.operators.joins import sparse_lookup_join
from eventferry.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    POSITION_COLUMNS,
    POSITIONED_EVENT_SCHEMA,
)
from eventferry.sources import folders
from eventferry.sources.commit_log import select_logged_files, read_commit_log
from eventferry.sources.files import upload, with_content
from eventferry.sources.tables import AppendTable, PartitionedTable, SnapshotTable
from eventferry.sources.topics import EARLIEST, StartPosition
from eventferry.streaming.control import AVAILABLE_NOW, finish, start_foreach_batch_sink
from eventferry.streaming.dedup import with_duplicate_markers


class CleanFeedPipeline:
    """Validates, deduplicates and lands one topic, then compacts and exports the landed files.

    ``set_aside`` lists excluded records: ``rejected`` if they lack an id, a valid time or a device,
    and ``duplicate`` if an earlier valid record has the same id. ``folder`` holds that table and
    the compacted files.
    """

    SET_ASIDE = "record_partition bigint, record_offset bigint, outcome string"

    def __init__(
        self,
        spark: SparkSession,
        route: PipelineRoute,
        folder: str,
        max_bytes: int = DEFAULT_FILE_BYTES,
    ):
        self.spark = spark
        self.route = route
        self.max_bytes = max_bytes
        self.landed = json_table(spark, route.landing, POSITIONED_EVENT_SCHEMA)
        self.set_aside = AppendTable(spark, f"{folder}/set-aside", self.SET_ASIDE)
        # Each compaction covers the batches since the previous one, keyed by its last batch id.
        self._shipments = PartitionedTable(spark, f"{folder}/compacted")

    def run(self, start: StartPosition = EARLIEST) -> None:
        """Process all available records. Failures propagate, and the next run resumes from there."""
        self._ingest(start)
        self._export()
        self._compact()
        self._export()

    def _ingest(self, start: StartPosition) -> None:
        checkpoint = self.route.checkpoint
        events = flatten_struct(
            self.route.topic.stream(self.spark, checkpoint, start),
            keep=ARRIVAL_ORDER_COLUMNS,
        )
        is_valid = (
            has_id("event.eventId")
            & parse_event_time("event.eventTime").isNotNull()
            & (array_size(array_compact("event.data.devices.deviceId")) > 0)
        )
        keyed_events, markers = with_duplicate_markers(
            events, when(is_valid, col("event.eventId"))
        )
        events_and_markers = keyed_events.unionByName(markers, allowMissingColumns=True)
        query = start_foreach_batch_sink(
            events_and_markers,
            self._land,
            checkpoint,
            output=self.landed,
            trigger=AVAILABLE_NOW,
        )
        finish(query)

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, deduplicating on ids and positions to avoid shuffling unique events."""
        with folders.scratch_scope(self.spark):
            batch_df = folders.materialize(batch_df, "batch", folders.DENSE_CODEC)
            keyed_rows = batch_df.filter("event_id IS NOT NULL")
            first_arrival = when(
                count("was_landed") == 0, F.min(struct(*ARRIVAL_ORDER_COLUMNS))
            )
            # Markers are counted too, so ids seen in earlier batches are detected as duplicates.
            id_counts = keyed_rows.groupBy("event_id").agg(
                count("*").alias("mentions"), first_arrival.alias("first")
            )
            duplicate_ids = folders.materialize(
                id_counts.filter("mentions > 1"), "repeated"
            )
            valid_events = keyed_rows.filter("was_landed IS NULL")
            valid_events = sparse_lookup_join(
                valid_events, duplicate_ids, ["event_id"], "left"
            )
            is_first = isnull("mentions") | struct(*ARRIVAL_ORDER_COLUMNS).eqNullSafe(
                col("first")
            )
            rejected = batch_df.filter("event_id IS NULL").select(
                *POSITION_COLUMNS, lit("rejected")
            )
            duplicates = valid_events.filter(~is_first).select(
                *POSITION_COLUMNS, lit("duplicate")
            )
            self.set_aside.append(
                rejected.union(duplicates).toDF(*POSITION_COLUMNS, "outcome"), batch_id
            )
            self.landed.append(
                valid_events.filter(is_first).select(*POSITION_COLUMNS, "event.*"),
                batch_id,
            )

    def _last_shipment(self) -> int:
        """Return the last batch id of the latest completed compaction, or -1 if there is none."""
        for batch_id in reversed(self._shipments.part_numbers()):
            if SnapshotTable(
                self.spark, self._shipments.part_path(batch_id)
            ).part_numbers():
                return batch_id
        return -1

    def _compact(self) -> None:
        last_compacted = self._last_shipment()
        last_landed = self.landed.last_part()
        if last_landed > last_compacted:
            commits = read_commit_log(
                self.spark, self.landed.path, after=last_compacted
            )
            with folders.scratch_scope(self.spark):
                files = folders.materialize(
                    select_logged_files(self.landed.path, commits), "unshipped"
                )
                compact(
                    files,
                    self._shipments.part_path(last_landed),
                    max_bytes=self.max_bytes,
                )

    def _export(self) -> None:
        """Upload the latest compaction unless marked as sent. Retries reuse the object names."""
        batch_id = self._last_shipment()
        compacted_path = self._shipments.part_path(batch_id)
        if batch_id >= 0 and not folders.exists(self.spark, f"{compacted_path}/_sent"):
            files = with_content(read_compacted_files(self.spark, compacted_path))
            object_name = regexp_replace(
                "file_path", r"^file_date=(.+)/(.+)\.txt$", "$1/$2.json"
            )
            objects = files.withColumn("file_path", object_name)
            uploaded_count = upload(objects, self.route.store, self.route.container)
            folders.write_json(self.spark, f"{compacted_path}/_sent", uploaded_count)
