"""Test plans that SQL cannot fully verify, using invariants, bounds and brute-force references."""

import math
import re
import zlib
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta

import numpy as np
import pytest

from eventferry.plans import (
    archive,
    archive_sql,
    export,
    export_sql,
    ingest,
    landing,
    publish,
    publish_sql,
    streams,
    streams_sql,
    topic,
    topic_sql,
)
from eventferry.plans.event_sql import COMMITTED_FILES, DEVICE_RECORDS
from tests.support import assert_same_rows, run_sql, to_tuples

UUID_PATTERN = re.compile(
    "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
)


def assert_columns_match_sql(result, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert_same_rows(result.select(expected.column_names), expected)


def assert_distinct_uuids(result):
    ids = result["event_id"].to_pylist()
    assert len(set(ids)) == len(ids)
    assert all(map(UUID_PATTERN.fullmatch, ids))


def group_values_by_key(rows):
    """Group the last value of each row, using the preceding values as the key."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


def test_publish_adds_event_metadata_to_every_reading(spark, data_dir, many_chunks):
    result = publish.job_publish(spark, data_dir).toArrow()
    assert_columns_match_sql(result, publish_sql.PUBLISHED_READINGS, data_dir)
    assert_distinct_uuids(result)


def test_producer_restart_resets_counter_but_continues_record_offsets(spark, data_dir):
    result = publish.job_publish_restart(spark, data_dir).toArrow()
    assert_columns_match_sql(result, publish_sql.READINGS_BY_RUN, data_dir)
    assert_distinct_uuids(result)
    in_send_order = result.sort_by(
        [("run_number", "ascending"), ("event_offset", "ascending")]
    )
    assert in_send_order["record_offset"].to_pylist() == list(range(result.num_rows))


def test_streaming_publish_assigns_contiguous_event_offsets(spark, data_dir):
    result = publish.publish_stream(spark, data_dir).toArrow()
    assert_columns_match_sql(result, publish_sql.STREAMED_READINGS, data_dir)
    assert_distinct_uuids(result)
    assert sorted(result["event_offset"].to_pylist()) == list(
        range(100, 100 + result.num_rows)
    )


def test_end_to_end_pipeline_stores_every_reading(spark, data_dir):
    result = export.job_publish_ingest_export(spark, data_dir).toArrow()
    assert_columns_match_sql(result, export_sql.STORED_READINGS, data_dir)
    assert_distinct_uuids(result)


def test_keyed_publish_keeps_each_key_in_one_partition_and_in_order(
    spark, data_dir, many_chunks
):
    result = publish.sink_topic_keyed(spark, data_dir).toArrow()
    assert_columns_match_sql(result, publish_sql.READINGS_BY_KEY, data_dir)
    partitions_by_key = group_values_by_key(
        to_tuples(result.select(["record_key", "record_partition"]))
    )
    assert all(
        len(set(partitions)) == 1
        for key, partitions in partitions_by_key.items()
        if key != (None,)
    )
    offsets_by_partition = group_values_by_key(
        to_tuples(result.select(["record_partition", "record_offset"]))
    )
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_partition.values()
    )
    assert set(offsets_by_partition) <= {(partition,) for partition in range(8)}
    assert len(partitions_by_key) < 200 or len(offsets_by_partition) == 8


def test_progress_metrics_account_for_every_record(spark, data_dir):
    batches = ingest.stream_progress_metrics(spark, data_dir).sort("batch_id").collect()
    totals_sql = (
        f"SELECT count(*), sum(octet_length(record_value)) FROM {DEVICE_RECORDS}"
    )
    [(record_count, total_bytes)] = to_tuples(run_sql(totals_sql, data_dir))
    assert [batch.batch_id for batch in batches] == [0, 1, 2, 3]
    assert (
        sum(batch.input_records for batch in batches)
        == batches[-1].total_records
        == record_count
    )
    assert sum(batch.input_bytes for batch in batches) == total_bytes
    for batch in batches:
        assert batch.backlog_records == record_count - batch.total_records
        assert batch.outlasted_interval == (batch.duration_ms > 250)
        assert batch.started_at is not None


def test_compaction_preserves_every_line(spark, data_dir):
    files_sql = f"SELECT modified_at::DATE, file_content FROM {COMMITTED_FILES}"
    expected = {}
    for (day,), contents in group_values_by_key(
        to_tuples(run_sql(files_sql, data_dir))
    ).items():
        lines = [line for content in contents for line in content.split(b"\n") if line]
        source_file_count = sum(bool(content.strip(b"\n")) for content in contents)
        if lines:
            size = sum(map(len, lines)) + len(lines)
            expected[day] = [
                source_file_count,
                len(lines),
                size,
                sum(map(zlib.crc32, lines)),
                1,
            ]
    actual = {
        day: stats
        for day, *stats in to_tuples(landing.landed_compaction(spark, data_dir))
    }
    assert actual == expected


def test_approx_distinct_devices_is_within_tolerance(spark, data_dir):
    exact = sorted(to_tuples(run_sql(archive_sql.EXACT_DISTINCT_DEVICES, data_dir)))
    estimated = sorted(to_tuples(archive.approx_distinct_devices(spark, data_dir)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_delay_quantiles_have_bounded_rank_error(spark, data_dir):
    delays_sql = f"SELECT topic, record_date, delay_us FROM ({topic_sql.DELAYS})"
    delays = group_values_by_key(to_tuples(run_sql(delays_sql, data_dir)))
    estimates = to_tuples(topic.approx_delay_quantiles(spark, data_dir))
    expected_keys = [(*key, percent) for key in delays for percent in (50, 90, 99)]
    assert sorted(row[:3] for row in estimates) == sorted(expected_keys)
    for topic_name, day, percent, count, estimate in estimates:
        sorted_delays = sorted(delays[topic_name, day])
        ranks = [
            rank for rank, delay in enumerate(sorted_delays, 1) if delay == estimate
        ]
        assert count == len(sorted_delays)
        assert (
            min(abs(rank - count * percent / 100) for rank in ranks)
            <= 0.005 * count + 1
        )


def test_heavy_hitters_are_reported_within_error_bounds(spark, data_dir):
    counts = dict(to_tuples(run_sql(streams_sql.SIGHTINGS_PER_DEVICE, data_dir)))
    total = sum(counts.values())
    reported = to_tuples(streams.approx_heavy_devices(spark, data_dir))
    heavy_hitters = {
        device for device, count in counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters and heavy_hitters <= {device for device, _, _ in reported}
    for device, estimate, reported_total in reported:
        assert reported_total == total
        assert counts[device] >= 0.004 * total
        assert abs(estimate - counts[device]) <= 0.001 * total


def test_approx_seen_events_has_no_false_negatives(spark, data_dir):
    exact = sorted(to_tuples(run_sql(archive_sql.EXACT_SEEN_EVENTS, data_dir)))
    approx = sorted(to_tuples(archive.approx_seen_events(spark, data_dir)))
    assert [row[:3] for row in approx] == [row[:3] for row in exact]
    assert all(
        approx_row[3] for approx_row, exact_row in zip(approx, exact) if exact_row[3]
    )
    new_ids = {exact_row[2] for exact_row in exact if not exact_row[3]}
    assert (
        len({row[2] for row in approx if row[3]} & new_ids) <= 0.01 * len(new_ids) + 5
    )


def test_forecast_matches_full_ridge_regression(spark, data_dir):
    timestamps = "SELECT topic, record_partition, record_timestamp FROM topic_records"
    by_partition = group_values_by_key(to_tuples(run_sql(timestamps, data_dir)))
    days = sorted(
        {ts.date() for timestamps in by_partition.values() for ts in timestamps}
    )
    forecast_date = days[-1] + timedelta(days=1)

    def build_features(day, hour):
        return [*np.eye(24)[hour], (day - days[0]).days, day.weekday() >= 5]

    buckets = [(day, hour) for day in days for hour in range(24)]
    design_matrix = np.vstack(
        [[build_features(*bucket) for bucket in buckets], np.eye(26)[24:]]
    )
    expected = {}
    for partition, timestamps in by_partition.items():
        counts = Counter((ts.date(), ts.hour) for ts in timestamps)
        weights = np.linalg.lstsq(
            design_matrix, [*(counts[bucket] for bucket in buckets), 0, 0]
        )[0]
        for hour in range(24):
            start = datetime.combine(forecast_date, time(hour))
            expected[*partition, start] = max(
                weights @ build_features(forecast_date, hour), 0
            )
    actual = {
        row[:3]: row[3] for row in to_tuples(topic.traffic_forecast(spark, data_dir))
    }
    assert actual == pytest.approx(expected, abs=1e-8)


def get_sighting_times_by_device(data_dir):
    sightings = run_sql(
        f"SELECT device_id, event_ts FROM ({archive_sql.TIMED_SIGHTINGS})", data_dir
    )
    return {
        device: timestamps
        for (device,), timestamps in group_values_by_key(to_tuples(sightings)).items()
    }


def test_clusters_converge_and_are_no_worse_than_busiest_quarter_baseline(
    spark, data_dir
):
    rows = sorted(to_tuples(archive.device_activity_clusters(spark, data_dir)))
    times = dict(sorted(get_sighting_times_by_device(data_dir).items()))
    quarter_counts = [
        np.bincount([t.hour // 6 for t in times[device]], minlength=4)
        for device in times
    ]
    shares = np.array([counts / counts.sum() for counts in quarter_counts])
    assert [row[0] for row in rows] == list(times)
    assert np.allclose([row[1:5] for row in rows], shares)

    def compute_distances(labels):
        """Return each point's squared distance to its assigned centroid and to the nearest one."""
        cluster_ids, assignments = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [shares[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
        )
        distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(shares)), assignments], distances.min(axis=1)

    labels = np.array([row[5] for row in rows])
    assigned_distances, nearest_distances = compute_distances(labels)
    assert set(labels) <= {0, 1, 2, 3}
    assert np.allclose([row[6] for row in rows], assigned_distances)
    assert (assigned_distances - nearest_distances).max() <= 0.005 + 1e-12
    assert (
        assigned_distances.sum()
        <= compute_distances(shares.argmax(axis=1))[0].sum() + 1e-9
    )


def test_dropout_risk_matches_logistic_regression_fit_by_newtons_method(
    spark, data_dir
):
    times = get_sighting_times_by_device(data_dir)

    def build_features(cutoff):
        for device, timestamps in sorted(times.items()):
            ages = [(cutoff - ts.date()).days for ts in timestamps]
            if max(ages) > 0:
                recent_count = sum(0 < age <= 7 for age in ages)
                idle_days = min(age for age in ages if age > 0)
                yield device, recent_count, idle_days, not any(
                    -7 < age <= 0 for age in ages
                )

    def build_design_matrix(rows):
        return np.array(
            [
                [1, math.log1p(recent_count), math.log1p(idle_days)]
                for _, recent_count, idle_days, _ in rows
            ]
        )

    train_rows = list(build_features(date(2025, 2, 22)))
    scoring_rows = list(build_features(date(2025, 3, 1)))
    inputs = build_design_matrix(train_rows)
    labels = np.array([row[3] for row in train_rows])
    weights = np.zeros(3)
    penalty = np.diag([0, 0.01, 0.01])
    for _ in range(30):
        risks = 1 / (1 + np.exp(-inputs @ weights))
        gradient = inputs.T @ (risks - labels) / len(train_rows) + penalty @ weights
        hessian = (inputs.T * risks * (1 - risks)) @ inputs / len(train_rows) + penalty
        weights -= np.linalg.solve(hessian, gradient)

    actual = sorted(to_tuples(archive.device_dropout_risk(spark, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in scoring_rows]
    expected = 1 / (1 + np.exp(-build_design_matrix(scoring_rows) @ weights))
    assert [row[3] for row in actual] == pytest.approx(expected, rel=1e-6)
