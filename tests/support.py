"""Helpers for comparing Spark and DuckDB results and working with small test inputs."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the dataset's tables as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    return Counter(to_tuples(data))


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [value for (value,) in df.select(name).sort(name).collect()]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and float rounding errors."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types

    def non_float_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def sort_rows(table: pa.Table) -> list[tuple]:
        return sorted(to_tuples(table), key=lambda row: (non_float_key(row), repr(row)))

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    count_diff = Counter(map(non_float_key, actual_rows))
    count_diff.subtract(map(non_float_key, expected_rows))
    assert [item for item in count_diff.items() if item[1]] == []
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for actual_value, expected_value in zip(actual_row, expected_row):
            if repr(actual_value) != repr(expected_value):
                assert math.isclose(
                    actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-7
                ), (actual_row, expected_row)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written so far by a local session."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def delete_last_commit(checkpoint: str) -> None:
    """Delete the latest commit to simulate a crash between the sink write and Spark's commit."""
    commits_dir = Path(checkpoint) / "commits"
    latest_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(latest_batch_id)).unlink()
    (commits_dir / f".{latest_batch_id}.crc").unlink(missing_ok=True)


def read_folder_bytes(folder: Path | str) -> dict[str, bytes]:
    """Read a folder recursively and return file contents keyed by relative path."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}
