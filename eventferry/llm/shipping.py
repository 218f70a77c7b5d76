"""Distribute package code to Python workers and cache expensive objects on them."""

import io
import zipfile
from collections.abc import Callable
from contextvars import Context
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

import eventferry
from eventferry.sources import folders

_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package sources to executors via shared storage, once per application."""
    package_dir = Path(eventferry.__file__).parent
    sc = spark.sparkContext
    with _lock:
        # If the package is not a directory, it came from an archive shipped by ``--py-files``.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        # Create this outside any ``scratch_scope`` so executors added later can still fetch the file.
        staging_dir = Context().run(folders.scratch, spark, "code")
        path = folders.qualify_path(spark, f"{staging_dir}/{package_dir.name}-code.zip")
        folders.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args: object
) -> Callable[[], T]:
    """Return a getter for tasks that lazily evaluates ``factory(*args)`` once per worker.

    The result is cached in a broadcast value, which a worker keeps between tasks and releases when
    it moves to another job. The object is therefore reused without staying in memory indefinitely.
    """
    cache = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in cache.value:
            cache.value["built"] = factory(*cache.value["arguments"])
        return cache.value["built"]

    return get_or_create
