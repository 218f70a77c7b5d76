from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, transform

from eventferry.functions.envelope import deterministic_uuid
from eventferry.functions.files import (
    is_exportable,
    line_bytes,
    object_url,
    split_lines,
)
from eventferry.functions.times import (
    to_micros,
    micros_between,
    timestamp_ntz_literal,
    window_start,
    format_timestamp,
    utc_now,
)
from tests.support import column, settings


def values(spark, *columns):
    return list(spark.range(1).select(*columns).first())


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Kathmandu"])
def any_zone(spark, request):
    with settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_format_timestamp_matches_python_str(spark, any_zone):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, micros) for micros in (0, 1, 120_000, 999_999)
    ]
    timestamps.append(datetime(1, 1, 1))
    assert values(
        spark, *(format_timestamp(timestamp_ntz_literal(ts)) for ts in timestamps)
    ) == list(map(str, timestamps))
    assert values(spark, format_timestamp(timestamp_ntz_literal(None))) == [None]


def test_current_timestamp_is_naive_utc(spark, any_zone):
    formatted, now = values(spark, format_timestamp(), utc_now())
    assert datetime.fromisoformat(formatted).tzinfo is None
    assert abs(now.replace(tzinfo=UTC) - datetime.now(UTC)) < timedelta(minutes=5)


def test_micros_between_is_exact_across_dst_and_full_datetime_range(spark, any_zone):
    spans = [
        (datetime(2025, 3, 9, 1), datetime(2025, 3, 9, 2, 30)),
        (datetime.max, datetime.min),
    ]
    actual = values(
        spark,
        *(
            micros_between(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
            for start, end in spans
        ),
    )
    assert actual == [to_micros(end - start) for start, end in spans]


def test_window_start_is_inclusive_and_preserves_nulls(spark, any_zone):
    expected_starts = {
        "2025-03-09 02:30:29.999999": datetime(2025, 3, 9, 2, 30),
        "2025-03-09 02:30:30": datetime(2025, 3, 9, 2, 30, 30),
        "1969-12-31 23:59:59.5": datetime(1969, 12, 31, 23, 59, 30),
        None: None,
    }
    start_cols = [
        window_start(timestamp_ntz_literal(ts), timedelta(seconds=30))
        for ts in expected_starts
    ]
    assert values(spark, *start_cols) == list(expected_starts.values())


@pytest.mark.parametrize("seconds", [0, -30, 0.5, 7])
def test_window_duration_must_evenly_divide_a_day(spark, seconds):
    with pytest.raises(ValueError):
        window_start(col("time"), timedelta(seconds=seconds))


def test_deterministic_uuid(spark):
    ids = values(
        spark,
        deterministic_uuid("device", lit(0)),
        deterministic_uuid("device", lit(None)),
    )
    assert ids == ["6f9bd1f7-247a-42e8-86f7-33f5ea14f634", None]


def test_only_top_level_json_files_are_exportable(spark):
    included = ["a.json", ".json", "_a.json"]
    excluded = ["A.JSON", "a.json.gz", "old/a.json", "ajson"]
    paths_df = spark.createDataFrame(
        [(path,) for path in included + excluded], "file_path string"
    )
    assert column(paths_df.filter(is_exportable()), "file_path") == sorted(included)


def test_object_url_is_unescaped_and_requires_all_components(spark):
    names = ("a %#.json", None)
    urls = [object_url("https://store.example/v1/", "c", lit(name)) for name in names]
    assert values(spark, *urls) == ["https://store.example/v1/c/a %#.json", None]
    with pytest.raises(ValueError):
        object_url("https://store.example", "", lit("a"))


def test_split_lines_splits_only_on_line_feeds_and_preserves_bytes(spark):
    non_newline_bytes = bytes(range(256)).replace(b"\n", b"")
    content = b"\n\na\r\n" + non_newline_bytes + b"\n\nlast"
    lines = transform(split_lines(lit(content)), line_bytes)
    assert values(spark, lines) == [[b"a\r", non_newline_bytes, b"last"]]
