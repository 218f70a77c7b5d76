"""Hourly topic traffic reports: next-day forecast and anomaly detection."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    greatest,
    hour,
    inline,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    sort_array,
    str_to_map,
    struct,
    transform,
    when,
    zeroifnull,
)

from eventferry.schemas import PARTITION_COLUMNS
from eventferry.sources.folders import materialize

HOURS_PER_DAY = 24
SATURDAY = 5


def _hourly_counts(records: DataFrame, *keys: str) -> tuple[DataFrame, list[date]]:
    """Return record counts per key, date and hour, and the sorted dates (few enough to collect)."""
    timestamp = col("record_timestamp")
    by_hour = records.groupBy(
        *keys, timestamp.cast("date").alias("day"), hour(timestamp).alias("hour")
    )
    counts = materialize(by_hour.agg(F.count("*").alias("records")), "hourly")
    return counts, sorted(row.day for row in counts.select("day").distinct().collect())


def _fill_missing_hours(per_hour: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key and hour of the day, with nulls for hours that have no records."""
    all_hours = explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))
    grid = per_hour.select(*keys).distinct().withColumn("hour", all_hours)
    return grid.join(per_hour, [*keys, "hour"], "left")


def _hour_start(day: Column) -> Column:
    return day.cast("timestamp_ntz") + col("hour").cast("interval hour")


def _date_map_literal(days: list[date], values: list[float]) -> Column:
    """Build a map literal from dates to doubles."""
    pairs = ",".join(f"{day}:{value!r}" for day, value in zip(days, values))
    return str_to_map(lit(pairs or None).cast("string")).cast("map<date, double>")


def _day_weights(days: list[date], target_date: date) -> list[float]:
    """Compute each day's per-record contribution to the target date's slope and weekend terms.

    Every partition has the same design matrix, so ridge regression is the same linear map of the
    counts for all of them. The hourly intercepts are unpenalized, so it only involves the two
    centred features.
    """
    features = np.array(
        [
            [(day - days[0]).days, day.weekday() >= SATURDAY]
            for day in [*days, target_date]
        ],
        dtype=float,
    )
    centred = features - features[:-1].mean(axis=0)
    x_train, x_target = centred[:-1], centred[-1]
    regularized_gram = HOURS_PER_DAY * x_train.T @ x_train + np.eye(2)
    return (x_train @ np.linalg.solve(regularized_gram, x_target)).tolist()


def forecast(records: DataFrame) -> DataFrame:
    """Forecast each partition's hourly record counts for the day after the last record.

    The model has an intercept per hour of the day, a daily slope and a weekend effect, the last
    two with a ridge penalty of 1.
    """
    counts, days = _hourly_counts(records, *PARTITION_COLUMNS)
    days = days or [date.min]
    target_date = days[-1] + timedelta(days=1)
    weight = _date_map_literal(days, _day_weights(days, target_date))[col("day")]
    per_hour = counts.groupBy(*PARTITION_COLUMNS, "hour").agg(
        (F.sum("records") / len(days)).alias("level"),
        F.sum(col("records") * weight).alias("trend"),
    )
    trend = F.sum("trend").over(Window.partitionBy(*PARTITION_COLUMNS))
    return _fill_missing_hours(per_hour, *PARTITION_COLUMNS).select(
        *PARTITION_COLUMNS,
        _hour_start(lit(str(target_date))).alias("forecast_hour"),
        greatest(coalesce("level", lit(0.0)) + trend, lit(0.0)).alias(
            "expected_records"
        ),
    )


def _lower_median(values: Column) -> Column:
    return get(sort_array(values), shiftright(array_size(values) - 1, 1))


def anomalies(records: DataFrame, factor: int = 5) -> DataFrame:
    """Compare each hourly record count with the median for that topic and hour of the day.

    An hour is ``high`` or ``low`` if it deviates by more than ``factor`` times the median absolute
    deviation (MAD), which is robust to replay bursts and outages.
    """
    counts, days = _hourly_counts(records, "topic")
    all_days = from_json(lit(str([str(day) for day in days])), "array<date>")
    per_hour = counts.groupBy("topic", "hour").agg(
        map_from_entries(collect_list(struct("day", "records"))).alias("by_day")
    )
    series = col("series")
    median = col("usual_count")
    deviations = transform(series, lambda count: F.abs(count - median))
    hourly_stats = (
        _fill_missing_hours(per_hour, "topic")
        .withColumn(
            "series", transform(all_days, lambda d: zeroifnull(col("by_day")[d]))
        )
        .withColumn("usual_count", _lower_median(series))
        .withColumn("usual_deviation", _lower_median(deviations))
        .select("*", inline(arrays_zip(all_days, series)).alias("day", "record_count"))
    )
    residual = col("record_count") - median
    threshold = factor * greatest("usual_deviation", lit(1))
    status = (
        when(residual > threshold, "high")
        .when(residual < -threshold, "low")
        .otherwise("normal")
    )
    return hourly_stats.select(
        "topic",
        _hour_start(col("day")).alias("hour_start"),
        "record_count",
        "usual_count",
        "usual_deviation",
        status.alias("verdict"),
    )
