"""Read a landing folder's JSON Lines files as typed events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from eventferry.functions.fields import has_id
from eventferry.operators.decode import parse_events
from eventferry.operators.joins import lookup_join
from eventferry.schemas import EVENT_SCHEMA
from eventferry.sources.commit_log import read_commit_log
from eventferry.sources.files import read_lines, filter_by_paths
from eventferry.sources.folders import materialize


def read_landed(
    spark: SparkSession, folder: str, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Read one row per landed line. Spark uses the commit log to skip files from failed writes."""
    return spark.read.schema(schema).json(folder)


def read_landed_batches(
    spark: SparkSession, folder: str, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Read lines like ``read_landed``, adding the ``batch_id`` that wrote each one."""
    lines = read_landed(spark, folder, schema).withColumn(
        "file_path", col("_metadata.file_name")
    )
    batch_lookup = materialize(
        read_commit_log(spark, folder).select("file_path", "batch_id"), "log"
    )
    return lookup_join(lines, batch_lookup, ["file_path"]).drop("file_path")


def read_landed_ids(files: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return the ``event_id`` of each line that has one, optionally only for files in ``paths``."""
    event_ids = parse_events(
        read_lines(files), ["event_id"], ["file_path"], value="line"
    ).filter(has_id())
    return filter_by_paths(event_ids, paths).select("event_id")
