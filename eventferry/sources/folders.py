"""Shared file system utilities: scratch space, small metadata files and atomic publishing.

Everything goes through Hadoop's ``FileSystem``, so any URI that Spark can read works. Like
Spark's own streaming checkpoints, ``staged`` relies on an atomic rename.
"""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from eventferry.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# For scratch tables of full events, whose random IDs Snappy cannot compress.
DENSE_CODEC = "zstd"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with scheme and authority, so it resolves identically on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    """Create the folder unless ``path`` already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path) and not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names in a metadata folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Concatenate in the JVM to avoid a Py4J call per entry: a stream's folders gain one per batch.
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    children = file_util.stat2Paths(file_system.listStatus(hadoop_path))
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(children).mkString("\n")
    )
    return sorted(child.rpartition("/")[2] for child in joined_paths.splitlines())


def has_child(spark: SparkSession, path: str, pattern: str) -> bool:
    """Return whether any name in the folder matches a glob pattern."""
    file_system, hadoop_path = _resolve(spark, path)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return (
        file_system.exists(hadoop_path)
        and len(file_system.listStatus(hadoop_path, glob_filter)) > 0
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if ``target`` exists."""
    file_system, destination = _resolve(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(f"{target} was written by someone else in the meantime")
    create(spark, destination.getParent().toString())
    if not file_system.rename(_resolve(spark, source)[1], destination):
        raise OSError(f"cannot rename {source} to {target}")


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path and ``move`` it to ``target`` if the block succeeds.

    Readers never see partial output.
    """
    staging_path = (
        f"{qualify_path(spark, target).rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
    )
    yield staging_path
    move(spark, staging_path, target)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small payload to a new file."""
    with staged(spark, path) as staging_path:
        file_system, hadoop_path = _resolve(spark, staging_path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a small JSON value to a new file."""
    write_bytes(spark, path, json.dumps(value).encode() + b"\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Return the value written by ``write_json``, or None if the file does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def get_checkpoint_path(checkpoint: str, *parts: str) -> str:
    """Join ``parts`` to ``checkpoint``, which is required so Spark does not use a local folder."""
    if not checkpoint:
        raise ValueError("a stream needs a checkpoint folder on durable storage")
    return "/".join([checkpoint, *parts])


def scratch(spark: SparkSession, label: str) -> str:
    """Create a scratch folder that is shared by all executors and deleted on application exit."""
    folder = f"{_shared_folder(spark)}/eventferry-{label}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")
    file_system.deleteOnExit(hadoop_path)
    _scoped_scratch_paths.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Required for long-running streams."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scratch_paths:
            file_system, hadoop_path = _resolve(spark, folder)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="eventferry-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame, label: str, codec: str | None = None) -> DataFrame:
    """Compute ``df`` once into a scratch table that survives executor loss, and read it back."""
    spark = df.sparkSession
    path = f"{scratch(spark, label)}/rows"
    df.write.parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)
