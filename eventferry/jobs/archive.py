"""The event archive: incremental loads of landed files, and upserts of corrected events."""

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    every,
    explode,
    expr,
    from_json,
    lit,
    max_by,
    struct,
    try_element_at,
    zeroifnull,
)

from eventferry.functions.fields import event_digest, has_id, parse_event_time
from eventferry.jobs.export import check_commits
from eventferry.operators.decode import parse_events
from eventferry.operators.joins import sample_for_skew, sparse_lookup_join
from eventferry.schemas import (
    ARCHIVED_EVENT_SCHEMA,
    ARRIVAL_ORDER_COLUMNS,
    EVENT_COLUMNS,
)
from eventferry.sources import folders
from eventferry.sources.commit_log import select_logged_files
from eventferry.sources.files import FileSource, read_lines
from eventferry.sources.tables import PartitionedTable, SnapshotTable

UNDATED = "undated"


def date_name() -> Column:
    """Return ``event_date`` as a string, or ``UNDATED`` for events without a valid time."""
    return coalesce(col("event_date").cast("string"), lit(UNDATED))


def partition_by_date(events: DataFrame) -> DataFrame:
    """Add ``event_date`` and rebalance on it, colocating each date but splitting skewed ones."""
    dated_events = events.withColumn("event_date", parse_event_time().cast("date"))
    return dated_events.hint("rebalance", "event_date")


class Archive(PartitionedTable):
    """Nested events in Parquet, partitioned as ``load_number=<n>/event_date=<date>``.

    A load's rows and its source file list are committed by a single atomic rename. An interrupted
    load therefore leaves no partial output, and retrying it creates no duplicates.

    A merge or an erasure is a load that rewrites some date partitions and marks them as superseded
    in earlier loads. After that, use ``read`` instead of reading the files directly.
    """

    label = "load_number"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{ARCHIVED_EVENT_SCHEMA}, load_number int, event_date date"
        )
        self._statuses = SnapshotTable(spark, f"{self.path}/_file-statuses")

    def initialize(self, events: DataFrame) -> None:
        """Store events from an earlier archive as load 0, unless a load already exists."""
        if not self.part_numbers():
            self._add(0, partition_by_date(events))

    def load(self, source: FileSource, commits: DataFrame) -> int | None:
        """Append new committed files and return the load number, or None if nothing was loaded.

        Logged files that are missing or have the wrong size are reported by ``rejected`` and
        rechecked by the next load.
        """
        logged_files = commits.select("file_path", "batch_id", "size_bytes").distinct()
        pending_files = logged_files.join(self.loaded_files(), "file_path", "left_anti")
        statuses = self._statuses.replace(
            check_commits(pending_files, source, "loadable")
        )
        loadable_files = statuses.filter("status = 'loadable'")
        if loadable_files.isEmpty():
            return None
        events = parse_events(
            read_lines(select_logged_files(source, loadable_files), keep=()),
            value="line",
        )
        load_number = max(self.last_part(), 0) + 1
        self._add(load_number, partition_by_date(events), sources=loadable_files)
        return load_number

    def merge(self, records: DataFrame) -> DataFrame:
        """Upsert the records' events by id, and return each ``event_id`` with its ``action``.

        An event replaces all rows with its id. The action is ``inserted``, ``updated`` or, if all
        those rows were identical to it, ``unchanged``. Rows are compared by digest, so only date
        partitions with replaced rows are read in full, and they go through a single join.
        """
        join_keys = ["event_id"]
        incoming = folders.materialize(latest_events(records), "incoming")
        incoming_digests = incoming.select("event_id", event_digest().alias("digest"))
        existing_digests = self.read().select(
            "event_id", "event_date", event_digest().alias("held")
        )
        matches = sparse_lookup_join(
            existing_digests,
            incoming_digests,
            join_keys,
            sample=sample_for_skew(self.read()),
        )
        match_stats = matches.groupBy("event_id").agg(
            every(col("held") == col("digest")).alias("equal"),
            count("*").alias("rows"),
            collect_set(date_name()).alias("dates"),
        )
        outcomes = folders.materialize(
            incoming_digests.select(join_keys).join(match_stats, join_keys, "left"),
            "outcomes",
        )
        changes = outcomes.filter("equal IS NOT TRUE OR rows > 1")
        if not changes.isEmpty():
            affected_dates = changes.select(explode("dates")).distinct().collect()
            replaced_ids = changes.filter("rows > 0").select(join_keys)
            upserts = incoming.join(changes, join_keys, "left_semi")
            self.rewrite(
                [date for (date,) in affected_dates],
                without=replaced_ids,
                added=upserts,
            )
        action = expr(
            "CASE equal WHEN true THEN 'unchanged' WHEN false THEN 'updated' END"
        )
        return outcomes.select(
            "event_id", coalesce(action, lit("inserted")).alias("action")
        )

    def rewrite(
        self, dates: Collection[str], without: DataFrame, added: DataFrame | None = None
    ) -> None:
        """Atomically rewrite ``dates``, deleting rows matching ``without`` and inserting ``added``.

        ``dates`` use the ``date_name`` format. Existing files for other dates are not modified.
        """
        rows = self.read().filter(date_name().isin(list(dates))).drop("load_number")
        rows = sparse_lookup_join(rows, without, without.columns, "left_anti")
        if added is not None:
            rows = rows.unionByName(partition_by_date(added))
        self._add(self.last_part() + 1, rows, renewed=dates)

    def rejected(self) -> DataFrame:
        """Return the logged files that the latest load found ``missing`` or ``damaged``."""
        return self._statuses.read().filter("status != 'loadable'")

    def read(self) -> DataFrame:
        """Return the events as of the latest committed load, pruning superseded partitions."""
        latest_load = self.last_part()
        first_loads = from_json(
            lit(json.dumps(self._first_loads(latest_load))), "map<string, int>"
        )
        first_valid_load = zeroifnull(try_element_at(first_loads, date_name()))
        rows = self._load([self.path] if latest_load >= 0 else [])
        return rows.filter(col("load_number").between(first_valid_load, latest_load))

    def superseded(self) -> list[str]:
        """List superseded partition paths. Erased rows stay on disk until these are deleted."""
        first_loads = self._first_loads(self.last_part())
        return [
            f"{self.part_path(load_number)}/{name}"
            for load_number in self.part_numbers()
            for name in folders.child_names(self.spark, self.part_path(load_number))
            if name.startswith("event_date=")
            and load_number < first_loads.get(_parse_partition_date(name), 0)
        ]

    def loaded_files(self) -> DataFrame:
        """Return the paths of all files loaded so far."""
        paths = [
            f"{self.part_path(n)}/_source/files" for n in self.part_numbers() if n > 0
        ]
        return self.spark.read.load(paths, "parquet", "file_path string")

    def _first_loads(self, load_number: int) -> dict[str, int]:
        """Map each rewritten date to its earliest valid load, as of ``load_number``."""
        return (
            folders.read_json(self.spark, f"{self.part_path(load_number)}/_first-loads")
            or {}
        )

    def _add(
        self,
        load_number: int,
        dated_events: DataFrame,
        sources: DataFrame | None = None,
        renewed: Collection[str] = (),
    ) -> None:
        first_loads = self._first_loads(load_number - 1) | dict.fromkeys(
            renewed, load_number
        )
        with folders.staged(self.spark, self.part_path(load_number)) as staging_path:
            self._write_events(dated_events, staging_path)
            folders.create(self.spark, f"{staging_path}/_source/files")
            if sources is not None:
                sources.select("file_path").write.parquet(
                    f"{staging_path}/_source/files", "append"
                )
            if first_loads:
                folders.write_json(
                    self.spark, f"{staging_path}/_first-loads", first_loads
                )

    @staticmethod
    def _write_events(dated_events: DataFrame, path: str) -> None:
        dated_events.select(*EVENT_COLUMNS, "event_date").write.partitionBy(
            "event_date"
        ).parquet(path)


def _parse_partition_date(folder_name: str) -> str:
    value = folder_name.partition("=")[2]
    return value if value[0].isdigit() else UNDATED


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read events from an ``Archive`` or any other Parquet table of events."""
    archive = Archive(spark, path)
    return archive.read() if archive.part_numbers() else spark.read.parquet(path)


def latest_events(records: DataFrame) -> DataFrame:
    """Return the latest event for each event id, by record arrival order."""
    events = parse_events(records, keep=ARRIVAL_ORDER_COLUMNS).filter(has_id())
    value_columns = [name for name in EVENT_COLUMNS if name != "event_id"]
    latest = max_by(struct(*value_columns), struct(*ARRIVAL_ORDER_COLUMNS)).alias(
        "latest"
    )
    return events.groupBy("event_id").agg(latest).select("event_id", "latest.*")
