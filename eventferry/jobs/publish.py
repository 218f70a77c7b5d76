"""Publish tables and streams to a topic as keyed JSON records."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from eventferry.functions.envelope import (
    DEFAULT_PUBLISHER,
    FIRST_COUNTER,
    build_device_entry,
    build_envelope,
    deterministic_uuid,
    to_json_number_or_string,
    build_payload,
)
from eventferry.functions.json_text import encode_json
from eventferry.functions.times import window_start, format_timestamp
from eventferry.operators.ordering import with_sequence
from eventferry.schemas import EVENT_COLUMNS
from eventferry.sources import folders
from eventferry.sources.commit_log import get_latest_batch_id
from eventferry.sources.topics import Topic
from eventferry.streaming.control import DEFAULT_INTERVAL, start_foreach_batch_sink


@dataclass(frozen=True)
class Producer:
    """Configuration for one producer run: publisher name, record key and starting counter.

    Event ids are derived from ``run_id`` and the counter. They differ between runs but are stable
    across task retries, so consumers can deduplicate resent records.
    """

    publisher: str = DEFAULT_PUBLISHER
    key: str = DEFAULT_PUBLISHER
    first_counter: int = FIRST_COUNTER
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)

    def event_id(self, counter: Column) -> Column:
        """Return the deterministic event id for ``counter`` in this run."""
        return deterministic_uuid(self.run_id, counter)

    def event(self, position: Column, devices: Column, event_time: Column) -> Column:
        """Build the envelope for the event at zero-based ``position`` in this run."""
        counter = position + self.first_counter
        publisher = lit(self.publisher)
        return build_envelope(
            self.event_id(counter),
            counter,
            publisher,
            build_payload(devices),
            format_timestamp(event_time),
        )


def _reading_entry() -> Column:
    return build_device_entry(col("device_id"), col("device_name"), col("age"))


def reading_order() -> list[Column]:
    """Return the sort order for publishing readings: by time with nulls last, then by id."""
    return [asc_nulls_last("reading_time"), asc("reading_id")]


def build_reading_events(readings: DataFrame, producer: Producer) -> DataFrame:
    """Add a send ``position`` and a single-device ``event`` to each reading."""
    event = producer.event(
        col("position"), array(_reading_entry()), col("reading_time")
    )
    return with_sequence(readings, "position", reading_order()).withColumn(
        "event", event
    )


def build_batched_events(
    readings: DataFrame, producer: Producer, slot: timedelta, max_entries: int
) -> DataFrame:
    """Group each time window's readings into envelopes of up to ``max_entries`` entries.

    Returns one row per envelope, with columns ``position`` and ``event``.
    """
    if max_entries < 1:
        raise ValueError("an envelope must have room for at least one reading")
    windowed_df = readings.withColumn("slot", window_start(col("reading_time"), slot))
    ranked_df = with_sequence(
        windowed_df, "place", reading_order(), partition_by=["slot"]
    )
    ranked_entry = struct("place", _reading_entry().alias("entry"))
    batches_df = ranked_df.groupBy(
        "slot", expr(f"place DIV {max_entries:d}").alias("list")
    ).agg(sort_array(collect_list(ranked_entry))["entry"].alias("devices"))
    sequenced_df = with_sequence(
        batches_df, "position", [asc_nulls_last("slot"), "list"]
    )
    event = producer.event(col("position"), col("devices"), col("slot"))
    return sequenced_df.select("position", event.alias("event"))


def _encode_key(key: Column) -> Column:
    return key.cast("string").cast("binary")


def _send_events(
    events: DataFrame, topic: Topic, key: str, token: str | None = None
) -> None:
    value = encode_json(col("event"))
    topic.send(
        events, _encode_key(lit(key)), value, position=col("position"), token=token
    )


def publish_readings(
    readings: DataFrame, topic: Topic, producer: Producer | None = None
) -> None:
    """Publish one event per reading, with a sequence number and timestamp."""
    producer = producer or Producer()
    with folders.scratch_scope(readings.sparkSession):
        _send_events(build_reading_events(readings, producer), topic, producer.key)


def publish_batched(
    readings: DataFrame,
    topic: Topic,
    producer: Producer | None = None,
    *,
    slot: timedelta = timedelta(seconds=30),
    max_entries: int = 100,
) -> None:
    """Publish one or more multi-device envelopes per time window to reduce the record count."""
    producer = producer or Producer()
    with folders.scratch_scope(readings.sparkSession):
        _send_events(
            build_batched_events(readings, producer, slot, max_entries),
            topic,
            producer.key,
        )


def publish_rows(
    df: DataFrame,
    topic: Topic,
    key: str,
    *,
    order_by: Sequence[str] = (),
    token: str | None = None,
) -> None:
    """Publish each row as a JSON object, keyed by column ``key`` cast to a string.

    If ``order_by`` is given, records with the same key are sorted by those columns, nulls last.
    """
    value = encode_json(struct(*(f"`{name}`" for name in df.columns)))
    sort_cols = [asc_nulls_last(name) for name in order_by]
    topic.send(df, _encode_key(col(key)), value, order_by=sort_cols, token=token)


def replay_archive(
    events: DataFrame, topic: Topic, key: str = DEFAULT_PUBLISHER
) -> None:
    """Republish archived events in wire format, so that ingesting them yields the same rows.

    All-null rows represent values that could not be parsed and are skipped.
    """

    def to_wire_entry(entry: Column) -> Column:
        wire_entry = build_device_entry(
            to_json_number_or_string(entry["device_id"]),
            entry["device_name"],
            entry["age"],
        )
        return when(entry.isNotNull(), wire_entry)

    data = col("event_data")
    event = build_envelope(
        col("event_id"),
        to_json_number_or_string(col("event_offset")),
        col("event_publisher"),
        when(
            data.isNotNull(), build_payload(transform(data["devices"], to_wire_entry))
        ),
        col("event_time"),
    )
    non_null_df = events.select(*EVENT_COLUMNS).dropna("all")
    topic.send(non_null_df, _encode_key(lit(key)), encode_json(event))


def start_publish(
    readings: DataFrame,
    topic: Topic,
    checkpoint: str,
    producer: Producer | None = None,
    *,
    trigger: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Publish a stream of readings with a counter that continues across batches and restarts.

    Each batch's starting counter is saved in the checkpoint, so a retry sends the same events.
    """
    spark = readings.sparkSession
    producer = producer or Producer()
    run_producer = replace(
        producer,
        run_id=_get_or_create_checkpoint_value(
            spark, checkpoint, "run-id", producer.run_id
        ),
    )
    _get_or_create_checkpoint_value(
        spark, checkpoint, "counters/0", producer.first_counter
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_counter = folders.read_json(spark, f"{checkpoint}/counters/{batch_id}")
        with folders.scratch_scope(spark):
            events = build_reading_events(
                batch_df, replace(run_producer, first_counter=first_counter)
            )
            _get_or_create_checkpoint_value(
                spark,
                checkpoint,
                f"counters/{batch_id + 1}",
                first_counter + events.count(),
            )
            _send_events(
                events,
                topic,
                run_producer.key,
                token=f"{run_producer.run_id}-{batch_id}",
            )

    return start_foreach_batch_sink(
        readings, publish_batch, checkpoint, trigger=trigger
    )


def start_publish_rows(
    df: DataFrame,
    topic: Topic,
    checkpoint: str,
    key: str,
    *,
    order_by: Sequence[str] = (),
    trigger: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Run ``publish_rows`` on a stream; ``order_by`` applies within each micro-batch."""
    run_id = _get_or_create_checkpoint_value(
        df.sparkSession, checkpoint, "run-id", uuid.uuid4().hex
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        publish_rows(
            batch_df, topic, key, order_by=order_by, token=f"{run_id}-{batch_id}"
        )

    return start_foreach_batch_sink(df, publish_batch, checkpoint, trigger=trigger)


def _get_or_create_checkpoint_value(
    spark: SparkSession, checkpoint: str, name: str, default: str | int
) -> str | int:
    """Return the checkpoint value stored under ``name``, initializing it to ``default`` if absent."""
    path = folders.get_checkpoint_path(checkpoint, name)
    stored_value = folders.read_json(spark, path)
    if stored_value is not None:
        return stored_value
    folders.write_json(spark, path, default)
    return default


def list_obsolete_counter_files(spark: SparkSession, checkpoint: str) -> list[str]:
    """List the ``start_publish`` counter files for batches that can no longer be retried."""
    counters_dir = f"{checkpoint}/counters"
    last_committed_id = get_latest_batch_id(spark, f"{checkpoint}/commits")
    batch_ids = (
        int(name) for name in folders.child_names(spark, counters_dir) if name.isdigit()
    )
    return [
        f"{counters_dir}/{batch_id}"
        for batch_id in sorted(batch_ids)
        if 0 < batch_id < last_committed_id
    ]
