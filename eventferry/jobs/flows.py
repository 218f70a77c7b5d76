"""Pipelines that chain publishing, ingest and export behind one entry point."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from eventferry.jobs.export import DEFAULT_CONTAINER, export_files, export_folder
from eventferry.jobs.ingest import json_table, start_ingest
from eventferry.jobs.publish import Producer, publish_readings
from eventferry.operators.decode import decode
from eventferry.schemas import EVENT_SCHEMA
from eventferry.sources import folders
from eventferry.sources.files import list_folder
from eventferry.sources.stores import ObjectStore
from eventferry.sources.topics import EARLIEST, LATEST, StartPosition, Topic
from eventferry.streaming.control import (
    AVAILABLE_NOW,
    DEFAULT_INTERVAL,
    finish,
    validate_checkpoint_not_behind,
    start_foreach_batch_sink,
)


@dataclass(frozen=True)
class PipelineRoute:
    """A pipeline's source topic, landing folder, checkpoint and object store container."""

    topic: Topic
    landing: str
    checkpoint: str
    store: ObjectStore
    container: str = DEFAULT_CONTAINER

    def __post_init__(self) -> None:
        missing = [name for name, value in vars(self).items() if not value]
        if missing:
            raise ValueError(f"the route has no {' and no '.join(missing)}")


def export_then_ingest(
    spark: SparkSession,
    route: PipelineRoute,
    *,
    start: StartPosition = LATEST,
    trigger: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Upload every ``.json`` file in the landing folder, then start ingesting into it.

    Files landed by this run are uploaded by the next. If the export fails, ingest does not start.
    """
    folders.create(spark, route.landing)
    export_folder(spark, route.landing, route.store, route.container)
    records = route.topic.stream(spark, route.checkpoint, start)
    return start_ingest(records, route.landing, route.checkpoint, trigger=trigger)


def start_ingest_to_store(
    spark: SparkSession,
    route: PipelineRoute,
    *,
    start: StartPosition = LATEST,
    trigger: str = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Start an ingest that uploads each micro-batch's files before the next batch begins.

    Each batch is committed before upload. A retry re-uploads the existing files under the same
    names, so the container never holds duplicated lines or files from an incomplete write.
    """
    landing_table = json_table(spark, route.landing, EVENT_SCHEMA)
    validate_checkpoint_not_behind(
        spark, route.checkpoint, route.landing, landing_table.last_part()
    )

    def write_and_export_batch(events: DataFrame, batch_id: int) -> None:
        landing_table.append(events, batch_id)
        files = list_folder(spark, landing_table.part_path(batch_id)).filter(
            col("size_bytes") > 0
        )
        export_files(files, route.store, route.container)

    events = decode(route.topic.stream(spark, route.checkpoint, start))
    return start_foreach_batch_sink(
        events, write_and_export_batch, route.checkpoint, trigger=trigger
    )


def publish_ingest_export(
    readings: DataFrame, route: PipelineRoute, producer: Producer | None = None
) -> None:
    """Publish readings to the topic, ingest them into the landing folder and export the files."""
    spark = readings.sparkSession
    publish_readings(readings, route.topic, producer)
    records = route.topic.stream(spark, route.checkpoint, EARLIEST)
    finish(
        start_ingest(records, route.landing, route.checkpoint, trigger=AVAILABLE_NOW)
    )
    export_folder(
        spark, route.landing, route.store, route.container, committed_only=True
    )
