"""Event archive reports: data quality, activity rollups and producer runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    get,
    greatest,
    grouping_id,
    lit,
    when,
)

from eventferry.functions.envelope import FIRST_COUNTER
from eventferry.functions.fields import (
    parse_counter,
    entry_count,
    has_id,
    parse_event_time,
)
from eventferry.operators.decode import (
    pushdown_barrier,
    extract_sightings,
    filter_timestamped_events,
)
from eventferry.operators.ordering import collapse_runs
from eventferry.schemas import EVENT_COLUMNS

# Aggregation grains, indexed by the grouping id of the (date, publisher) cube.
GRAINS = ["date_publisher", "date", "publisher", "total"]


def field_quality(events: DataFrame) -> DataFrame:
    """Count the missing and malformed fields accepted by permissive parsing, per publisher."""

    def null_safe_sum(count: Column) -> Column:
        return F.sum(coalesce(count, lit(0)))

    def count_entries_missing(field: str) -> Column:
        null_entries = F.filter(
            "event_data.devices", lambda entry: entry[field].isNull()
        )
        return null_safe_sum(array_size(null_entries))

    all_null = expr(" AND ".join(f"{name} IS NULL" for name in EVENT_COLUMNS))
    return events.groupBy("event_publisher").agg(
        F.count("*").alias("row_count"),
        count_if(all_null).alias("all_null"),
        count_if(~has_id()).alias("no_id"),
        count_if(parse_counter().isNull()).alias("bad_counter"),
        count_if(parse_event_time().isNull()).alias("bad_time"),
        count_if(coalesce(entry_count(), lit(0)) == 0).alias("no_entries"),
        null_safe_sum(entry_count()).alias("entry_count"),
        count_entries_missing("device_id").alias("no_device_id"),
        count_entries_missing("device_name").alias("no_name"),
        count_entries_missing("age").alias("no_age"),
    )


def activity_rollup(events: DataFrame) -> DataFrame:
    """Aggregate events and devices by date and publisher, with subtotals and a grand total.

    Events and sightings are cubed separately so that each cube has a single exact distinct count.
    Spark partitions it by the counted ids, so even the grand total is computed in parallel.
    """
    keys = ["event_date", "event_publisher"]
    dated_events = events.withColumn("event_date", parse_event_time().cast("date"))
    grain = get(lit(GRAINS), grouping_id().cast("int")).alias("grain")
    event_cube = dated_events.cube(*keys).agg(
        grain,
        F.count("*").alias("event_count"),
        count_distinct(when(has_id(), col("event_id"))).alias("distinct_events"),
    )
    sighting_cube = (
        extract_sightings(dated_events, keys)
        .cube(*keys)
        .agg(
            grain,
            F.count("*").alias("sightings"),
            count_distinct("device_id").alias("distinct_devices"),
            avg("age").alias("mean_age"),
        )
    )
    count_columns = ["event_count", "distinct_events", "sightings", "distinct_devices"]
    return (
        event_cube.unionByName(sighting_cube, allowMissingColumns=True)
        .groupBy("grain", *keys)
        .agg(*(F.max(name).alias(name) for name in [*count_columns, "mean_age"]))
        .fillna(0, count_columns)
    )


def producer_runs(events: DataFrame, first_counter: int = FIRST_COUNTER) -> DataFrame:
    """Split each publisher's events into runs at counter resets; count missing events per run."""
    counters = filter_timestamped_events(events).select(
        "event_publisher",
        "event_ts",
        pushdown_barrier(parse_counter()).alias("counter"),
    )
    runs = collapse_runs(
        counters.dropna().distinct(),
        ["event_publisher"],
        ["event_ts", "counter"],
        breaks=lambda previous, current: current["counter"] <= previous["counter"],
        tallies={"expected_count": lambda row: row["counter"] >= first_counter},
    )
    expected_total = greatest(col("last.counter") - first_counter + 1, lit(0))
    return runs.withColumn(
        "missing_count", expected_total - col("expected_count")
    ).selectExpr(
        "event_publisher",
        "run_number",
        "first.event_ts AS started_at",
        "last.event_ts AS ended_at",
        "first.counter AS first_counter",
        "last.counter AS last_counter",
        "row_count AS event_count",
        "missing_count",
    )


def load_summary(archived_events: DataFrame) -> DataFrame:
    """Count the rows and device entries of an ``Archive`` per load and event date."""
    return archived_events.groupBy("load_number", "event_date").agg(
        F.count("*").alias("row_count"),
        F.sum(coalesce(entry_count(), lit(0))).alias("entry_count"),
    )
