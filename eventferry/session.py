"""SparkSession setup and default configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every Column call triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch that runs several queries can need more than the default 100 generated
    # classes, and would then recompile all of them in every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("eventferry")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode: one process, one disk and a fixed core count."""
    return spark.sparkContext.master.partition("[")[0] == "local"
