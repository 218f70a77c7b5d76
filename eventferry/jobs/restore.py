"""Restore events from the object store and find archive dates that are safe to expire.

``objects`` has one row per upload, with the size and etag reported by the store and the downloaded
content. Only objects whose content matches both the size and the etag are used.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    md5,
    octet_length,
    some,
    struct,
    when,
)

from eventferry.functions.fields import event_digest, has_id
from eventferry.operators.decode import parse_events, filter_timestamped_events
from eventferry.schemas import EVENT_COLUMNS
from eventferry.sources.files import read_numbered_lines
from eventferry.sources.folders import materialize, scratch_scope
from eventferry.sources.tables import SnapshotTable

DEFAULT_RETENTION = timedelta(days=30)


def object_integrity_error() -> Column:
    """Return ``lost``, ``wrong_size``, ``no_etag`` or ``wrong_etag``, or null for a valid object."""
    content = col("object_content")
    return (
        when(content.isNull(), "lost")
        .when(~octet_length(content).eqNullSafe(col("size_bytes")), "wrong_size")
        .when(col("etag").isNull(), "no_etag")
        .when(md5(content) != col("etag"), "wrong_etag")
    )


def stored_events(objects: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each line of the valid objects into an event with its ``line_number``."""
    valid_objects = objects.filter(object_integrity_error().isNull())
    lines = read_numbered_lines(
        valid_objects.withColumnRenamed("object_content", "file_content"), keep
    )
    return parse_events(lines, keep=[*keep, "line_number"], value="line")


class RestoredEvents:
    """Tables of the ``events`` restored from an object store and the ``problems`` found in it."""

    def __init__(self, spark: SparkSession, path: str):
        self.events = SnapshotTable(spark, f"{path}/events")
        self.problems = SnapshotTable(spark, f"{path}/problems")

    def rebuild(self, objects: DataFrame) -> DataFrame:
        """Overwrite both tables and return the events with their lineage and ``copies`` count.

        Events with an id are deduplicated on all fields, keeping the earliest upload. Events
        without an id are all kept, since duplicates cannot be distinguished from separate events.
        """
        lineage_cols = ["uploaded_at", "object_id", "line_number"]
        with scratch_scope(objects.sparkSession):
            lines = materialize(
                stored_events(objects, lineage_cols[:2]), "stored-lines"
            )
            integrity_errors = objects.select(
                "object_id", object_integrity_error().alias("problem")
            ).dropna()
            parse_errors = lines.filter("NOT readable").select(
                "object_id", lit("unreadable").alias("problem"), "line_number"
            )
            self.problems.write(
                integrity_errors.unionByName(parse_errors, allowMissingColumns=True)
            )

            deduplicated_events = (
                lines.filter(has_id())
                .groupBy(*EVENT_COLUMNS)
                .agg(
                    F.min(struct(*lineage_cols)).alias("first"),
                    count("*").alias("copies"),
                )
                .select("first.*", "copies", *EVENT_COLUMNS)
            )
            events_without_id = lines.filter(col("readable") & ~has_id()).withColumn(
                "copies", lit(1)
            )
            return self.events.replace(
                deduplicated_events.union(
                    events_without_id.select(deduplicated_events.columns)
                )
            )


def expired_dates(
    archived_events: DataFrame,
    objects: DataFrame,
    today: date,
    retention: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Return archive dates past ``retention``, marked ``removable`` if the store has all their rows.

    Events without a valid timestamp never expire. Only the digests of expired events are shuffled.
    This function does not delete anything.
    """

    def get_expired_digests(events: DataFrame, is_stored: bool) -> DataFrame:
        dated_events = filter_timestamped_events(events).withColumn(
            "event_date", col("event_ts").cast("date")
        )
        return dated_events.filter(col("event_date") < lit(today - retention)).select(
            "event_date",
            event_digest().alias("digest"),
            lit(is_stored).alias("is_stored"),
        )

    digests = get_expired_digests(archived_events, False).union(
        get_expired_digests(stored_events(objects), True)
    )
    digest_counts = digests.groupBy("event_date", "digest").agg(
        count_if(~col("is_stored")).alias("rows"), some("is_stored").alias("is_held")
    )
    grouped_by_date = digest_counts.filter("rows > 0").groupBy("event_date")
    return grouped_by_date.agg(
        F.sum("rows").alias("row_count"),
        expr("sum(IF(is_held, rows, 0))").alias("held_rows"),
    ).withColumn("removable", col("row_count") == col("held_rows"))
