"""Streaming ingest that deduplicates resent events by event id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, shiftright, struct, when
from pyspark.sql.streaming import StreamingQuery

from eventferry.functions.fields import has_id
from eventferry.jobs.ingest import json_table
from eventferry.operators.decode import flatten_struct
from eventferry.operators.parallelism import get_shuffle_partitions
from eventferry.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    POSITION_COLUMNS,
    POSITIONED_EVENT_SCHEMA,
)
from eventferry.streaming.control import DEFAULT_INTERVAL, start_foreach_batch_sink
from eventferry.streaming.state import aggregate_updated_keys


def with_duplicate_markers(
    df: DataFrame, event_id: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``event_id`` added, and a marker for each id seen in an earlier batch.

    Two branches of a stream would normally each read and parse the source. These two reuse one
    shuffle instead, which partitions by blocks of adjacent offsets and so cannot be skewed.
    """
    keyed_df = df.withColumn("event_id", event_id)
    shuffled_df = keyed_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), _offset_block_hash()
    )
    # Spark reuses an exchange only if its plan is identical in both branches. Observing all
    # columns prevents their projections and filters from being pushed down below it.
    shuffled_df = shuffled_df.observe(
        "parsed", *(count(name).alias(name) for name in shuffled_df.columns)
    )
    ids_df = aggregate_updated_keys(
        shuffled_df.filter("event_id IS NOT NULL"), ["event_id"]
    )
    # A union preserves the column aliases of its first branch and drops those of the other.
    # Re-aliasing above the shuffle keeps the two plans identical below it.
    aliased_df = shuffled_df.select(
        *(col(name).alias(name) for name in shuffled_df.columns)
    )
    return aliased_df, ids_df.filter("NOT is_new").select(
        "event_id", lit(True).alias("was_landed")
    )


def _offset_block_hash() -> Column:
    return F.hash("record_partition", shiftright("record_offset", 8))


class DeduplicatingIngest:
    """Ingests the first record for each event id, and all records without an id.

    Duplicates are dropped however late they arrive. The state store holds ids, not events. Each
    batch is unioned with markers for ids seen in earlier batches, and a single aggregation selects
    the first record per unmarked id. Hot ids are thus partially aggregated before shuffling by id.
    """

    def __init__(self, spark: SparkSession, landing: str):
        self.landed = json_table(spark, landing, POSITIONED_EVENT_SCHEMA)

    def start(
        self, records_df: DataFrame, checkpoint: str, trigger: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the streaming query that appends deduplicated events to the landing table."""
        events_df = flatten_struct(records_df, keep=["topic", *ARRIVAL_ORDER_COLUMNS])
        event_id = when(has_id("event.eventId"), col("event.eventId"))
        candidates_df, markers_df = with_duplicate_markers(events_df, event_id)
        # Key records without an id by their position so that they are never deduplicated.
        fallback_key = when(
            isnull("event_id"), struct("topic", *POSITION_COLUMNS)
        ).alias("loner")
        candidates_df = candidates_df.select(
            "event_id",
            fallback_key,
            struct(*ARRIVAL_ORDER_COLUMNS, "event").alias("copy"),
        )
        union_df = candidates_df.unionByName(markers_df, allowMissingColumns=True)
        return start_foreach_batch_sink(
            union_df, self._land, checkpoint, output=self.landed, trigger=trigger
        )

    def read(self) -> DataFrame:
        """Return the events ingested so far, with their log positions."""
        return self.landed.read()

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        aggregated_df = batch_df.groupBy("event_id", "loner").agg(
            F.min("copy").alias("first"), count("was_landed").alias("markers")
        )
        deduplicated_df = aggregated_df.filter("markers = 0").select("first.*")
        self.landed.append(
            deduplicated_df.select(*POSITION_COLUMNS, "event.*"), batch_id
        )
