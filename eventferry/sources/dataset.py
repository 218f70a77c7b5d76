"""Read a dataset folder containing one ``<table>.parquet`` file or folder per captured table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eventferry import schemas
from eventferry.operators.parallelism import get_repartition_count, spread
from eventferry.sources.feeds import stream_feed
from eventferry.sources.files import select_files_by_path
from eventferry.sources.topics import DEVICE_TOPIC, FolderTopic

TABLE_SCHEMAS = {
    "topic_records": schemas.RECORD_SCHEMA,
    "device_readings": schemas.READING_SCHEMA,
    "landed_events": schemas.ARCHIVED_EVENT_SCHEMA,
    "landed_files": schemas.FILE_SCHEMA,
    "sink_commits": schemas.COMMIT_SCHEMA,
    "stored_objects": schemas.STORED_OBJECT_SCHEMA,
    "checkpoint_offsets": schemas.OFFSET_LOG_SCHEMA,
    "exported_objects": schemas.EXPORTED_OBJECT_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Tables captured from a deployment, which the plans read in place of the live sources."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table's Parquet file or folder."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table, inferring its schema if it is not in ``TABLE_SCHEMAS``."""
        return self.spark.read.load(self.path(name), "parquet", TABLE_SCHEMAS.get(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table so expensive per-row work uses all cores, even if it is one small file."""
        return spread(self.table(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table's files as a stream without copying them."""
        return stream_feed(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def committed_names(self) -> DataFrame:
        """Return the distinct file paths in the commit log."""
        return self.table("sink_commits").select("file_path").distinct()

    def committed_files(self) -> DataFrame:
        """Return the landed files in the commit log. Use when most of their content is needed."""
        return select_files_by_path(self.table("landed_files"), self.committed_names())

    def topic(self, name: str | None = DEVICE_TOPIC) -> FolderTopic:
        """Expose the captured records as a topic to subscribe to, without copying them."""
        num_partitions = get_repartition_count(self.table("topic_records"))
        return FolderTopic(self.path("topic_records"), name, tasks=num_partitions)

    def records(self) -> DataFrame:
        """Read the device topic's records, partitioned for parsing on all cores."""
        return self.topic().read(self.spark)

    def stored_records(self) -> DataFrame:
        """Read the device topic's records, keeping the table's input splits."""
        return FolderTopic(self.path("topic_records")).read(self.spark)
