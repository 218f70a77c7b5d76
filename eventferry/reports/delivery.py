"""Event delivery reports: delay, out-of-order events, duplicates and publisher clock drift."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    regr_slope,
    struct,
    unix_date,
)

from eventferry.functions.fields import has_id
from eventferry.functions.times import to_micros, micros_between
from eventferry.operators.decode import parse_events, filter_timestamped_events
from eventferry.operators.ordering import exact_percentiles, with_preceding_extreme
from eventferry.schemas import EVENT_COLUMNS, PARTITION_COLUMNS
from eventferry.sources.folders import materialize

# A larger gap between event time and record timestamp indicates a bad timestamp, not a delay.
MAX_PLAUSIBLE_DELAY = timedelta(hours=24)
# A KLL sketch of this size takes about 100 kB and has a normalized rank error of about 0.07%.
SKETCH_SIZE = 4096


def delays(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute ``delay_us`` from event time to record timestamp, for events with a valid time."""
    events = parse_events(
        records, ["event_publisher", "event_time"], [*keep, "record_timestamp"]
    )
    return filter_timestamped_events(events).select(
        *keep,
        "event_publisher",
        "event_ts",
        col("record_timestamp").cast("date").alias("record_date"),
        micros_between(col("event_ts"), col("record_timestamp")).alias("delay_us"),
    )


def _daily_percentiles(event_delays: DataFrame, **percents: int) -> DataFrame:
    keys = ["event_publisher", "record_date"]
    # Materialize first, because the sort reads its input twice and parsing is expensive.
    projected = materialize(event_delays.select(*keys, "delay_us"), "delays")
    return exact_percentiles(projected, keys, "delay_us", percents)


def daily_delays(records: DataFrame) -> DataFrame:
    """Compute exact delay percentiles per publisher and record date."""
    daily = _daily_percentiles(
        delays(records), min_us=0, p50_us=50, p95_us=95, p99_us=99, max_us=100
    )
    return daily.withColumnRenamed("row_count", "event_count")


def estimated_delays(
    records: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate delay percentiles per topic and record date, in one pass with bounded memory."""
    sketches = (
        delays(records, keep=["topic"])
        .groupBy("topic", "record_date")
        .agg(
            count("*").alias("event_count"),
            kll_sketch_agg_bigint("delay_us", SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = [
        struct(
            lit(percent).alias("percentile"),
            "event_count",
            kll_sketch_get_quantile_bigint("sketch", lit(percent / 100)).alias(
                "delay_us"
            ),
        )
        for percent in percents
    ]
    return sketches.select("topic", "record_date", inline(array(*estimates)))


def disorder(records: DataFrame) -> DataFrame:
    """Measure lateness against the publisher's running maximum event time in each partition.

    This shows how long a consumer has to wait for late events. Timestamps far in the future are
    excluded, as they would make all subsequent events look late.
    """
    keys = ["event_publisher", *PARTITION_COLUMNS]
    plausible_delays = delays(
        records, keep=[*PARTITION_COLUMNS, "record_offset"]
    ).filter(col("delay_us") >= -to_micros(MAX_PLAUSIBLE_DELAY))
    event_times = materialize(
        plausible_delays.dropna(subset=keys).drop("record_date", "delay_us"), "times"
    )
    with_running_max = with_preceding_extreme(
        event_times,
        "newest",
        F.max,
        col("event_ts"),
        keys=keys,
        position=col("record_offset"),
    )
    lateness = col("lateness")
    lateness_expr = greatest(micros_between(col("event_ts"), col("newest")), lit(0))
    return (
        with_running_max.withColumn("lateness", lateness_expr)
        .groupBy("event_publisher")
        .agg(
            count("*").alias("event_count"),
            count_if(lateness > 0).alias("late_count"),
            count_if(lateness > to_micros(timedelta(seconds=30))).alias(
                "late_over_30s"
            ),
            count_if(lateness > to_micros(timedelta(hours=2))).alias("late_over_2h"),
            F.max(lateness).alias("max_lateness_us"),
        )
    )


def duplicates(records: DataFrame) -> DataFrame:
    """Find event ids delivered more than once. Multiple versions indicate conflicting payloads."""
    events = parse_events(records, keep=["record_timestamp"]).filter(has_id())
    versions = events.groupBy(*EVENT_COLUMNS).agg(
        count("*").alias("copies"),
        F.min("record_timestamp").alias("first_seen"),
        F.max("record_timestamp").alias("last_seen"),
    )
    per_id = versions.groupBy("event_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return per_id.filter(col("copies") > 1)


def clock_drift(records: DataFrame, min_days: int = 3) -> DataFrame:
    """Estimate publisher clock offset and drift with a least-squares fit of daily median delays."""
    plausible_delays = delays(records).filter(
        col("event_publisher").isNotNull()
        & (F.abs("delay_us") <= to_micros(MAX_PLAUSIBLE_DELAY))
    )
    day = unix_date("record_date")
    median = col("median_us") / 1e6
    slope = regr_slope(median, day)
    fits = (
        _daily_percentiles(plausible_delays, median_us=50)
        .groupBy("event_publisher")
        .agg(
            count("*").alias("day_count"),
            F.min("record_date").alias("first_date"),
            (avg(median) + slope * (F.min(day) - avg(day))).alias("base_delay_s"),
            slope.alias("drift_s_per_day"),
        )
    )
    return fits.filter(col("day_count") >= min_days)
