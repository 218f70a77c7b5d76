"""Device reports from the archive: history, counts, sites, activity clusters and dropout risk."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    log1p,
    sequence,
    struct,
    when,
    xxhash64,
)

from eventferry.operators.clustering import refine_clusters
from eventferry.operators.components import connected_components
from eventferry.operators.decode import extract_sightings, extract_timestamped_sightings
from eventferry.operators.joins import lookup_join
from eventferry.operators.ordering import collapse_runs
from eventferry.sources.folders import materialize

# A HyperLogLog sketch of 2 ** 14 registers takes at most 16 kB, with about 0.8% relative error.
SKETCH_BITS = 14
DAY_PARTS = ("night", "morning", "afternoon", "evening")
WEEK = timedelta(days=7)


def history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each device's name and age, without gaps or overlaps."""
    states = (
        extract_timestamped_sightings(events)
        .groupBy("device_id", "event_ts")
        .agg(F.max(struct("device_name", "age")).alias("state"))
    )
    versions = collapse_runs(
        states,
        ["device_id"],
        ["event_ts", "state"],
        breaks=lambda previous, current: previous["state"] != current["state"],
    )
    return versions.selectExpr(
        "device_id",
        "run_number AS version_number",
        "first.state.*",
        "first.event_ts AS valid_from",
        "following.event_ts AS valid_to",
        "row_count AS sightings",
    )


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Compute the sighting count and a mergeable HLL sketch of device ids per event date."""
    by_date = extract_timestamped_sightings(events).groupBy(
        col("event_ts").cast("date").alias("event_date")
    )
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("device_id"), SKETCH_BITS)
    return by_date.agg(count("*").alias("sightings"), sketch.alias("sketch"))


def estimate_distinct_devices(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct devices from ``build_daily_sketches`` output."""
    week_end = explode(sequence("event_date", date_add("event_date", WEEK.days - 1)))
    weekly_counts = (
        sketches.select(week_end.alias("event_date"), "sketch")
        .groupBy("event_date")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("week_devices"))
    )
    daily_counts = sketches.withColumn(
        "day_devices", hll_sketch_estimate("sketch")
    ).drop("sketch")
    return daily_counts.join(weekly_counts, "event_date")


def sites(events: DataFrame) -> DataFrame:
    """Group devices into sites: the connected components of the device-publisher graph.

    Each device is reduced to edges from its minimum publisher (``home``) to all of its publishers.
    Components are therefore computed over publishers, which are far fewer than devices.
    """
    sightings = extract_sightings(events, [col("event_publisher").alias("node")])
    links = materialize(
        sightings.select("device_id", "node").dropna().distinct(), "links"
    )
    home_publishers = materialize(
        links.groupBy("device_id").agg(F.min("node").alias("home")), "homes"
    )
    edges = (
        links.join(home_publishers, "device_id")
        .selectExpr("home AS a", "node AS b")
        .distinct()
    )
    device_stats = home_publishers.groupBy("home").agg(
        F.min("device_id").alias("least_device"), count("*").alias("devices")
    )
    components = connected_components(edges).withColumnRenamed("node", "home")
    publishers = materialize(
        components.join(device_stats, "home", "left"), "publishers"
    )
    site_stats = publishers.groupBy("component").agg(
        F.min("least_device").alias("site_id"),
        F.sum("devices").alias("site_devices"),
        count("*").alias("site_publishers"),
    )
    publisher_sites = lookup_join(
        publishers.select("home", "component"), site_stats, ["component"]
    )
    return lookup_join(
        home_publishers, publisher_sites.drop("component"), ["home"]
    ).drop("home")


def activity_clusters(events: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Cluster devices by their shares of sightings in the four quarters of the day.

    Clusters are initialized from each device's peak quarter, so the result is deterministic.
    """
    quarter = floor(hour("event_ts") / 6)
    shares = [
        avg((quarter == i).cast("int")).alias(name) for i, name in enumerate(DAY_PARTS)
    ]
    profiles = extract_timestamped_sightings(events).groupBy("device_id").agg(*shares)
    peak_quarter = (
        array_position(array(*DAY_PARTS), greatest(*DAY_PARTS)).cast("int") - 1
    )
    return refine_clusters(profiles, DAY_PARTS, peak_quarter, tolerance)


def dropout_risk(
    events: DataFrame,
    score_at: date,
    train_at: date | None = None,
    penalty: float = 0.01,
) -> DataFrame:
    """Predict each device's probability of being inactive for the week starting at ``score_at``.

    A logistic regression is trained on recent sightings and idle days, with labels from the week
    starting at ``train_at`` (by default a week before ``score_at``). Features for both cutoffs
    are computed in a single scan.
    """
    train_at = train_at or score_at - WEEK
    is_inactive = _sightings_in_week_before(train_at + WEEK) == 0
    device_features = materialize(
        extract_timestamped_sightings(events)
        .withColumn("day", col("event_ts").cast("date"))
        .groupBy("device_id")
        .agg(
            _features_at(train_at).alias("past"),
            _features_at(score_at).alias("present"),
            is_inactive.cast("double").alias("label"),
        ),
        "features",
    )
    training_data = device_features.select("past.*", "label").dropna()
    scoring_data = device_features.select("device_id", "present.*").dropna()
    return scoring_data.withColumn("risk", _fit_risk_model(training_data, penalty))


def _sightings_in_week_before(cutoff: date) -> Column:
    return count_if((col("day") >= cutoff - WEEK) & (col("day") < cutoff))


def _features_at(cutoff: date) -> Column:
    """Build the features as of ``cutoff``. ``idle_days`` is null without an earlier sighting."""
    last_day = F.max(when(col("day") < cutoff, col("day")))
    return struct(
        _sightings_in_week_before(cutoff).alias("recent_sightings"),
        datediff(lit(cutoff), last_day).alias("idle_days"),
    )


def _fit_risk_model(training_data: DataFrame, penalty: float) -> Column:
    """Fit the model and return a scoring expression, or a constant given fewer than two classes."""
    min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lit(min_label).cast("double")
    features = [log1p("recent_sightings"), log1p("idle_days")]
    # There are few distinct feature combinations, so fit on distinct rows weighted by count.
    weighted_rows = training_data.groupBy(training_data.columns).count()
    model = LogisticRegression(
        weightCol="count",
        regParam=penalty,
        standardization=False,
        tol=1e-14,
        maxIter=200,
    ).fit(weighted_rows.withColumn("features", array_to_vector(array(*features))))
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
