"""Topics of keyed records, backed by Kafka or a Parquet folder, with a common record schema."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, pmod, shiftright, xxhash64

from eventferry import schemas
from eventferry.functions.times import to_utc_ntz, utc_now
from eventferry.operators.joins import sample_for_skew
from eventferry.operators.ordering import with_sequence
from eventferry.schemas import PARTITION_COLUMNS
from eventferry.sources import feeds, folders
from eventferry.sources.offsets import (
    end_offsets,
    filter_consumed_records,
    filter_unread_records,
)
from eventferry.sources.tables import SnapshotTable

DEVICE_TOPIC = "devices"
EARLIEST = "earliest"
LATEST = "latest"

# EARLIEST, LATEST, or a DataFrame of (topic, record_partition, end_offset) with the first offset
# to read in each partition. Partitions missing from it are read from their earliest offset.
StartPosition = str | DataFrame

KAFKA_FORMAT = "kafka"
MAX_RECORDS_PER_TASK = 2_000_000
_KAFKA_EARLIEST = -2
_OFFSET_BLOCK_BITS = 9


class Topic(Protocol):
    """Interface that jobs use to read from and write to a topic."""

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = LATEST
    ) -> DataFrame:
        """Read the topic as a stream. ``start`` only applies when ``checkpoint`` is new."""

    def read(self, spark: SparkSession, before: DataFrame | None = None) -> DataFrame:
        """Batch-read all records, or only those below an ``end_offset`` listed in ``before``."""

    def send(
        self,
        df: DataFrame,
        key: Column,
        value: Column,
        *,
        order_by: Sequence[Column | str] = (),
        position: Column | None = None,
        token: str | None = None,
    ) -> None:
        """Append one record per row, with binary ``key`` and ``value``. Raise on failure.

        ``order_by`` orders the records within each key. Without it the order is unspecified,
        though ``position`` may supply one as an existing zero-based, gapless sequence number.
        ``token`` is an idempotency key: topics that support it ignore repeated sends.
        """


def _validate_start_position(start: StartPosition) -> None:
    if isinstance(start, str) and start not in (EARLIEST, LATEST):
        raise ValueError(
            f"start must be {EARLIEST!r}, {LATEST!r} or a table, not {start!r}"
        )


def _starting_offsets_table(spark: SparkSession, checkpoint: str) -> SnapshotTable:
    path = folders.get_checkpoint_path(checkpoint, "start-offsets")
    return SnapshotTable(spark, path, schemas.END_OFFSET_SCHEMA)


def _require_single_topic(name: str | None) -> str:
    if not name or "," in name:
        raise ValueError("records can be sent to exactly one topic")
    return name


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for running without a broker.

    Concurrent writers are not supported. ``name`` is a topic, a comma-separated list, or None for
    all topics in the folder. ``options`` are passed to Spark's file source, for example
    ``maxBytesPerTrigger``. ``tasks`` repartitions the records across that many tasks, which
    improves parallelism for a few small files at the cost of a shuffle.
    """

    path: str
    name: str | None = DEVICE_TOPIC
    partitions: int = 1
    options: Mapping[str, str] = field(default_factory=dict)
    tasks: int | None = None

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = LATEST
    ) -> DataFrame:
        """Stream the folder. File sources have no starting offsets, so a join applies ``start``."""
        _validate_start_position(start)
        records_df = feeds.stream_feed(
            spark, self.path, schemas.RECORD_SCHEMA, self.options
        )
        self._save_start(spark, checkpoint, start)
        return self._shared_out(
            self._from_saved_start(self._subscribed(records_df), checkpoint)
        )

    def read(self, spark: SparkSession, before: DataFrame | None = None) -> DataFrame:
        """Batch-read all records, or only those below an ``end_offset`` listed in ``before``."""
        records_df = self._held(spark)
        return self._shared_out(
            records_df
            if before is None
            else filter_consumed_records(records_df, before)
        )

    def count_since_start(
        self, spark: SparkSession, checkpoint: str, paths: Sequence[str]
    ) -> int:
        """Count subscribed records in ``paths`` at or after the checkpoint's starting offsets."""
        records_df = self._subscribed(
            feeds.read_feed(spark, list(paths), schemas.RECORD_SCHEMA)
        )
        return self._from_saved_start(records_df, checkpoint).count()

    def send(
        self,
        df: DataFrame,
        key: Column,
        value: Column,
        *,
        order_by: Sequence[Column | str] = (),
        position: Column | None = None,
        token: str | None = None,
    ) -> None:
        """Send records exactly once, committing them atomically as one segment of the folder."""
        spark = df.sparkSession
        topic = _require_single_topic(self.name)
        suffix = f"-{token}" if token else ""
        segments = feeds.list_segment_names(spark, self.path)
        if token and any(segment.endswith(suffix) for segment in segments):
            return
        base_offsets = self._next_offsets(spark, segments)
        base_offset = get(lit(base_offsets), col("_partition").cast("int"))
        record_cols = [
            (base_offset + col("_position")).cast("bigint").alias("record_offset"),
            col("_partition").cast("bigint").alias("record_partition"),
            lit(topic).alias("topic"),
            key.alias("record_key"),
            value.alias("record_value"),
            utc_now().alias("record_timestamp"),
            lit(0).alias("timestamp_type"),
        ]
        with folders.scratch_scope(spark), feeds.new_segment(
            spark, self.path, suffix
        ) as segment:
            sequenced_df = self._placed(df, coalesce(key, value), order_by, position)
            sequenced_df.select(record_cols).write.parquet(segment)
            folders.write_json(spark, f"{segment}/_first-offsets-{topic}", base_offsets)

    def _held(self, spark: SparkSession) -> DataFrame:
        return self._subscribed(
            feeds.read_feed(spark, self.path, schemas.RECORD_SCHEMA)
        )

    def _shared_out(self, records_df: DataFrame) -> DataFrame:
        """Repartition by offset block so that each task sees few dates and writes few files."""
        if not self.tasks:
            return records_df
        block_id = shiftright("record_offset", _OFFSET_BLOCK_BITS) + col(
            "record_partition"
        )
        return records_df.repartitionById(
            self.tasks, pmod(block_id, lit(self.tasks)).cast("int")
        )

    def _subscribed(self, df: DataFrame) -> DataFrame:
        if self.name is None:
            return df
        return df.filter(col("topic").isin(self.name.split(",")))

    def _save_start(
        self, spark: SparkSession, checkpoint: str, start: StartPosition
    ) -> None:
        """Save the starting offsets in the checkpoint, unless a query has already run on it."""
        if folders.exists(spark, f"{checkpoint}/metadata"):
            return
        offsets_table = _starting_offsets_table(spark, checkpoint)
        if isinstance(start, DataFrame):
            numeric_cols = [
                col(name).cast("bigint") for name in ("record_partition", "end_offset")
            ]
            offsets_table.write(start.select("topic", *numeric_cols))
        elif start == LATEST:
            offsets_table.write(end_offsets(self._held(spark)))
        elif offsets_table.part_numbers():
            offsets_table.write(offsets_table.read().limit(0))

    def _from_saved_start(self, records_df: DataFrame, checkpoint: str) -> DataFrame:
        spark = records_df.sparkSession
        offsets_table = _starting_offsets_table(spark, checkpoint)
        if not offsets_table.part_numbers():
            return records_df
        sample_df = (
            sample_for_skew(self._held(spark)) if records_df.isStreaming else None
        )
        return filter_unread_records(
            records_df, self._subscribed(offsets_table.read()), sample_df
        )

    def _placed(
        self,
        df: DataFrame,
        partition_key: Column,
        order_by: Sequence[Column | str],
        position: Column | None,
    ) -> DataFrame:
        """Add ``_partition`` by hashing ``partition_key``, and a zero-based ``_position`` in it."""
        if self.partitions == 1:
            partitioned_df = df.withColumn("_partition", lit(0))
            if position is None or order_by:
                return with_sequence(partitioned_df, "_position", order_by)
            return partitioned_df.withColumn("_position", position)
        partitioned_df = df.withColumn(
            "_partition", pmod(xxhash64(partition_key), lit(self.partitions))
        )
        sort_cols = list(order_by) or ([] if position is None else [position])
        return with_sequence(
            partitioned_df, "_position", sort_cols, partition_by=["_partition"]
        )

    def _next_offsets(self, spark: SparkSession, segments: list[str]) -> list[int]:
        """Return each partition's next offset. After a ``send``, only its segment is scanned."""
        if not folders.child_names(spark, self.path):
            return [0] * self.partitions
        scan_path, offsets = self.path, {}
        if segments:
            latest_segment = f"{self.path}/{segments[-1]}"
            base_offsets = (
                folders.read_json(spark, f"{latest_segment}/_first-offsets-{self.name}")
                or []
            )
            if len(base_offsets) >= self.partitions:
                scan_path, offsets = latest_segment, dict(enumerate(base_offsets))
        records_df = self._subscribed(
            feeds.read_feed(spark, scan_path, schemas.RECORD_SCHEMA)
        )
        end_offsets_df = end_offsets(
            records_df.filter(col("record_partition").between(0, self.partitions - 1))
        )
        offsets.update(
            (row.record_partition, row.end_offset) for row in end_offsets_df.collect()
        )
        return [offsets.get(partition, 0) for partition in range(self.partitions)]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, accessed through Spark's ``spark-sql-kafka`` connector.

    ``name`` is a topic, a comma-separated list, or None for all topics. The connector requires
    explicit starting offsets to cover every partition, so starting from saved offsets needs the
    partition count, ``partitions``. ``options`` are passed to the connector, for example
    ``maxOffsetsPerTrigger``. The first send creates the topic if the broker allows auto-creation.
    """

    bootstrap_servers: str
    name: str | None = DEVICE_TOPIC
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(
        self, spark: SparkSession, checkpoint: str, start: StartPosition = LATEST
    ) -> DataFrame:
        """Subscribe to the topic. The connector ignores ``start`` if a checkpoint exists."""
        _validate_start_position(start)
        if not isinstance(start, str):
            if not self.partitions:
                raise ValueError(
                    "a start from saved offsets needs the topic's partition count"
                )
            default_offsets = dict.fromkeys(range(self.partitions), _KAFKA_EARLIEST)
            saved_offsets = self._by_topic(start)
            topics = self.name.split(",") if self.name else saved_offsets
            start = json.dumps(
                {
                    topic: default_offsets | saved_offsets.get(topic, {})
                    for topic in topics
                }
            )
        options = {
            **self._read_options(spark),
            **self._subscription(),
            "startingOffsets": start,
        }
        return self._as_records(
            spark.readStream.format(KAFKA_FORMAT).options(**options).load()
        )

    def read(self, spark: SparkSession, before: DataFrame | None = None) -> DataFrame:
        """Batch-read all records, or only those below an ``end_offset`` listed in ``before``."""
        topic_options = self._subscription()
        if before is not None:
            ending_offsets = self._by_topic(before)
            if not ending_offsets:
                return spark.createDataFrame([], schemas.RECORD_SCHEMA)
            assignment = {
                topic: sorted(partitions)
                for topic, partitions in ending_offsets.items()
            }
            topic_options = {
                "assign": json.dumps(assignment),
                "endingOffsets": json.dumps(ending_offsets),
            }
        options = {
            **self._read_options(spark),
            **topic_options,
            "startingOffsets": EARLIEST,
        }
        return self._as_records(
            spark.read.format(KAFKA_FORMAT).options(**options).load()
        )

    def send(
        self,
        df: DataFrame,
        key: Column,
        value: Column,
        *,
        order_by: Sequence[Column | str] = (),
        position: Column | None = None,
        token: str | None = None,
    ) -> None:
        """Send records from all tasks in parallel, with at-least-once delivery.

        Kafka only preserves order per producer, so ``order_by`` sends each key from a single
        task. Event publishing does not use it, because the event counter encodes the order.
        """
        if order_by:
            df = df.repartition(coalesce(key, value)).sortWithinPartitions(*order_by)
        key_value_df = df.select(key.alias("key"), value.alias("value"))
        options = {**self._connection(), "topic": _require_single_topic(self.name)}
        key_value_df.write.format(KAFKA_FORMAT).options(**options).mode("append").save()

    def _connection(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.bootstrap_servers}

    def _read_options(self, spark: SparkSession) -> dict[str, str]:
        """Build read options that split large partitions, which otherwise get one task each."""
        parallelism_options = {
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            "maxRecordsPerPartition": str(MAX_RECORDS_PER_TASK),
        }
        return parallelism_options | self._connection()

    def _subscription(self) -> dict[str, str]:
        return {"subscribe": self.name} if self.name else {"subscribePattern": ".*"}

    def _by_topic(self, offsets_df: DataFrame) -> dict[str, dict[int, int]]:
        """Collect offsets into the connector's ``{topic: {partition: offset}}`` format."""
        if self.name:
            offsets_df = offsets_df.filter(col("topic").isin(self.name.split(",")))
        offsets_by_topic: dict[str, dict[int, int]] = {}
        for topic, partition, offset in (
            offsets_df.groupBy(*PARTITION_COLUMNS).max("end_offset").collect()
        ):
            offsets_by_topic.setdefault(topic, {})[partition] = offset
        return offsets_by_topic

    @staticmethod
    def _as_records(kafka_df: DataFrame) -> DataFrame:
        return kafka_df.select(
            col("offset").alias("record_offset"),
            col("partition").cast("bigint").alias("record_partition"),
            "topic",
            col("key").alias("record_key"),
            col("value").alias("record_value"),
            to_utc_ntz(col("timestamp")).alias("record_timestamp"),
            col("timestampType").alias("timestamp_type"),
        )
