"""Reports on the captured topic and its consumer."""

from pyspark.sql import DataFrame, SparkSession

from eventferry.functions.fields import to_hex
from eventferry.operators.decode import parse_events
from eventferry.reports import consumer, delivery, topic, traffic
from eventferry.schemas import POSITION_COLUMNS
from eventferry.sources.dataset import Dataset
from eventferry.sources.folders import scratch
from eventferry.sources.tables import SnapshotTable


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types on the device topic, including those not in the schema."""
    return topic.field_census(Dataset(spark, data_dir).records())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each partition."""
    return topic.offset_gaps(Dataset(spark, data_dir).table("topic_records"))


def topic_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure partition skew caused by the distribution of record keys."""
    return topic.partition_skew(Dataset(spark, data_dir).table("topic_records"))


def topic_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of the latest record per key and return a summary of each record."""
    latest = topic.latest_by_key(Dataset(spark, data_dir).table("topic_records"))
    snapshot = SnapshotTable(spark, scratch(spark, "latest")).replace(latest)
    metadata_cols = ["topic", "key_hex", *POSITION_COLUMNS, "record_timestamp"]
    keyed = snapshot.withColumn("key_hex", to_hex("record_key"))
    events = parse_events(keyed, ["event_id"], keep=[*metadata_cols, "superseded"])
    return events.select(*metadata_cols, "event_id", "superseded")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stopped consumer's lag for each partition."""
    data = Dataset(spark, data_dir)
    return consumer.lag(data.table("topic_records"), data.table("checkpoint_offsets"))


def checkpoint_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, skew and wait time of each batch in the consumer's offset log."""
    data = Dataset(spark, data_dir)
    return consumer.batch_stats(
        data.table("topic_records"), data.table("checkpoint_offsets")
    )


def delivery_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact delivery delay percentiles per publisher and day."""
    return delivery.daily_delays(Dataset(spark, data_dir).records())


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate delivery delay percentiles per topic and day."""
    return delivery.estimated_delays(Dataset(spark, data_dir).spread("topic_records"))


def out_of_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and lateness of out-of-order events per publisher."""
    return delivery.disorder(Dataset(spark, data_dir).records())


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs that were delivered more than once."""
    return delivery.duplicates(Dataset(spark, data_dir).records())


def publisher_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's clock offset and drift relative to record timestamps."""
    return delivery.clock_drift(Dataset(spark, data_dir).records())


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day's hourly record counts for each partition."""
    return traffic.forecast(Dataset(spark, data_dir).table("topic_records"))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's hourly record counts with their baseline and flag anomalies."""
    return traffic.anomalies(Dataset(spark, data_dir).table("topic_records"))
