"""Registry of the plans that the CLI can run, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventferry.plans import (
    archive,
    codec,
    export,
    ingest,
    landing,
    lifecycle,
    publish,
    streams,
    topic,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        archive,
        codec,
        export,
        ingest,
        landing,
        lifecycle,
        publish,
        streams,
        topic,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
