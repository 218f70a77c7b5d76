"""Scratch directories for the inputs and outputs of a single plan run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from eventferry.jobs.export import DEFAULT_CONTAINER
from eventferry.jobs.flows import PipelineRoute
from eventferry.jobs.ingest import start_ingest
from eventferry.operators.decode import event_columns, parse_events, headers
from eventferry.schemas import EVENT_SCHEMA
from eventferry.sources import folders
from eventferry.sources.files import read_lines, list_container
from eventferry.sources.landing import read_landed
from eventferry.sources.stores import FolderStore
from eventferry.sources.topics import EARLIEST, FolderTopic, StartPosition, Topic
from eventferry.streaming.control import AVAILABLE_NOW


class Workspace:
    """An empty topic, landing folder, checkpoint and object store in the shared scratch space."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = folders.scratch(spark, label)
        self.topic = FolderTopic(self.path("topic"))
        self.landing = self.path("landing")
        self.checkpoint = self.path("checkpoint")
        self.store = FolderStore(self.path("store"))

    def path(self, name: str) -> str:
        """Return the path for ``name`` under the workspace root."""
        return f"{self.root}/{name}"

    def route(self, topic: Topic | None = None) -> PipelineRoute:
        """Build a route from ``topic`` (default: ``self.topic``) to the landing folder and store."""
        return PipelineRoute(
            topic or self.topic, self.landing, self.checkpoint, self.store
        )

    def records(
        self, topic: Topic | None = None, start: StartPosition = EARLIEST
    ) -> DataFrame:
        """Stream ``topic`` (default: ``self.topic``) using the workspace's checkpoint."""
        return (topic or self.topic).stream(self.spark, self.checkpoint, start)

    def start_ingest(
        self,
        trigger: str = AVAILABLE_NOW,
        *,
        topic: Topic | None = None,
        start: StartPosition = EARLIEST,
        schema: StructType = EVENT_SCHEMA,
        keep: Sequence[str] = (),
    ) -> StreamingQuery:
        """Start or resume the basic ingest query that writes to the landing folder."""
        records = self.records(topic, start)
        return start_ingest(
            records,
            self.landing,
            self.checkpoint,
            schema=schema,
            keep=keep,
            trigger=trigger,
        )

    def landed(self, schema: StructType = EVENT_SCHEMA) -> DataFrame:
        """Read the committed lines from the landing folder."""
        return read_landed(self.spark, self.landing, schema)

    def stored(self) -> DataFrame:
        """List the object store's default container as a DataFrame of files."""
        return list_container(self.spark, self.store, DEFAULT_CONTAINER)

    def stored_events(self) -> DataFrame:
        """Parse each line of the stored objects into an event."""
        return parse_events(read_lines(self.stored(), keep=()), value="line")


def select_line_headers(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map the JSON field names of landed lines to event columns, then apply ``headers``."""
    return headers(lines.select(*keep, *event_columns()), keep)
