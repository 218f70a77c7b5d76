"""Read and write feeds: append-only folders of Parquet files that can be read as a stream."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventferry.sources import folders

_SEGMENT_PREFIX = "segment-"


def read_feed(
    spark: SparkSession, path: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read a feed or selected segments, inferring the schema if ``schema`` is omitted."""
    return spark.read.load(path, "parquet", schema, recursiveFileLookup=True)


def stream_feed(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the feed from its first file. ``path`` may also be a single Parquet file."""
    if folders.is_file(spark, path):
        # The file source requires a folder or a glob, so match the single file with a glob.
        parent, _, name = folders.qualify_path(spark, path).rpartition("/")
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.options(**(options or {})).parquet(path)


def list_segment_paths(spark: SparkSession, path: str) -> set[str]:
    """Return the paths of the files and folders appended to the feed. All are immutable."""
    if folders.is_file(spark, path):
        return {path}
    return {
        f"{path}/{name}"
        for name in folders.child_names(spark, path)
        if name[0] not in "._"
    }


def list_segment_names(spark: SparkSession, path: str) -> list[str]:
    """Return the feed's segment names, oldest first."""
    return [
        name
        for name in folders.child_names(spark, path)
        if name.startswith(_SEGMENT_PREFIX)
    ]


@contextmanager
def new_segment(spark: SparkSession, path: str, suffix: str = "") -> Iterator[str]:
    """Yield a staging path and atomically publish it as the feed's next segment on success."""
    latest_segment = list_segment_names(spark, path)[-1:]
    segment_id = int(latest_segment[0].split("-")[1]) + 1 if latest_segment else 0
    with folders.staged(
        spark, f"{path}/{_SEGMENT_PREFIX}{segment_id:010d}{suffix}"
    ) as staging_path:
        yield staging_path


def deliver(df: DataFrame, path: str) -> None:
    """Atomically append ``df`` to the feed, unchanged, as a new segment."""
    with new_segment(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
