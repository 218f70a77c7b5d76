"""Load and reporting pipelines for the captured event archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_compact, col, lit, zeroifnull

from eventferry.functions.fields import has_id
from eventferry.functions.times import timestamp_ntz_literal
from eventferry.jobs.archive import Archive
from eventferry.operators.bloom import BloomFilter
from eventferry.operators.decode import parse_events, headers
from eventferry.operators.joins import lookup_join, sample_for_skew
from eventferry.reports import archive as summaries
from eventferry.reports import devices
from eventferry.schemas import POSITION_COLUMNS
from eventferry.sources.dataset import Dataset
from eventferry.sources.folders import scratch
from eventferry.sources.tables import SnapshotTable


def archive_load_files(
    spark: SparkSession, data_dir: str, *, first_load_at: str = "2025-03-04"
) -> DataFrame:
    """Load committed files in three runs (the last a no-op) and count rows per load and date."""
    dataset = Dataset(spark, data_dir)
    files = dataset.table("landed_files")
    commits = dataset.table("sink_commits")
    archive = Archive(spark, scratch(spark, "archive"))
    archive.initialize(dataset.table("landed_events"))
    for visible_commits in (
        commits.filter(col("committed_at") < timestamp_ntz_literal(first_load_at)),
        commits,
        commits,
    ):
        archive.load(files, visible_commits)
    return summaries.load_summary(archive.read())


def archive_merge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the device topic into a copy of the archive and summarize each resulting row."""
    dataset = Dataset(spark, data_dir)
    archive = Archive(spark, scratch(spark, "archive"))
    archive.initialize(dataset.table("landed_events"))
    actions = archive.merge(dataset.records())
    age_sum = aggregate(
        array_compact("event_data.devices.age"),
        lit(None).cast("bigint"),
        lambda total, age: zeroifnull(total) + age,
    )
    merged = headers(archive.read(), after=[age_sum.alias("age_sum")])
    return lookup_join(merged, actions, ["event_id"], "left").fillna({"action": "kept"})


def archive_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and malformed fields per publisher."""
    return summaries.field_quality(Dataset(spark, data_dir).table("landed_events"))


def archive_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and devices by day and publisher, with subtotals and a grand total."""
    return summaries.activity_rollup(Dataset(spark, data_dir).table("landed_events"))


def producer_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report producer runs and the events lost in each."""
    return summaries.producer_runs(Dataset(spark, data_dir).table("landed_events"))


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of each device's reported name and age as validity periods."""
    history = devices.history(Dataset(spark, data_dir).table("landed_events"))
    return SnapshotTable(spark, scratch(spark, "history")).replace(history)


def device_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site of each device."""
    return devices.sites(Dataset(spark, data_dir).table("landed_events"))


def device_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices by the time of day at which they report."""
    return devices.activity_clusters(Dataset(spark, data_dir).table("landed_events"))


def device_dropout_risk(
    spark: SparkSession, data_dir: str, *, score_at: date = date(2025, 3, 1)
) -> DataFrame:
    """Score each device's risk of being inactive in the coming week."""
    return devices.dropout_risk(
        Dataset(spark, data_dir).table("landed_events"), score_at
    )


def approx_distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily and weekly distinct device counts."""
    sketches = devices.build_daily_sketches(
        Dataset(spark, data_dir).table("landed_events")
    )
    stored_sketches = SnapshotTable(spark, scratch(spark, "sketches")).replace(sketches)
    return devices.estimate_distinct_devices(stored_sketches)


def approx_seen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of archived event ids and probe it with ids from the device topic."""

    def extract_event_ids(records: DataFrame) -> DataFrame:
        return (
            parse_events(records, ["event_id"], keep=POSITION_COLUMNS)
            .filter(has_id())
            .drop("readable")
        )

    dataset = Dataset(spark, data_dir)
    archived = dataset.table("landed_events").filter(has_id())
    bloom_filter = BloomFilter.build(
        archived, "event_id", f"{scratch(spark, 'seen')}/filter"
    )
    records = dataset.records()
    return bloom_filter.probe(
        extract_event_ids(records),
        "event_id",
        "maybe_archived",
        extract_event_ids(sample_for_skew(records)),
    )
