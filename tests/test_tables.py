"""Test output tables and scratch folders under retries and failures."""

import shutil
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, when

from eventferry.sources import folders
from eventferry.sources.tables import AppendTable, SnapshotTable, UpsertTable
from tests.support import column, to_tuples


def with_failing_last_row(df):
    """Return a DataFrame that raises an error when its last row (id 9) is evaluated."""
    return df.withColumn("id", when(df.id == 9, raise_error("lost")).otherwise(df.id))


def test_retried_batch_is_appended_once(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().count() == 0
    table.append(spark.range(3), 0)
    with pytest.raises(PySparkException):
        table.append(with_failing_last_row(spark.range(3, 10)), 1)
    assert column(table.read(), "id") == [0, 1, 2]
    for _ in range(2):
        table.append(spark.range(3, 10), 1)
    assert column(table.read(), "id") == list(range(10))
    assert spark.read.parquet(table.path).count() == 10


def test_snapshot_replace_is_atomic(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    first_snapshot_df = table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(with_failing_last_row(spark.range(10)))
    assert column(table.read(), "id") == [0, 1]
    table.replace(spark.range(5, 6))
    assert (column(first_snapshot_df, "id"), column(table.read(), "id")) == (
        [0, 1],
        [5],
    )
    assert table.superseded() == [table.part_path(0)]


def test_upserts_are_idempotent_and_unaffected_by_deleting_superseded_parts(
    spark, tmp_path
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def make_batch(batch_id):
        return spark.range(batch_id + 1).selectExpr("id AS key", "1L AS n")

    table = UpsertTable(spark, str(tmp_path), "key bigint, n bigint", sum_by_key)
    assert table.read().count() == 0
    for _ in range(2):
        table.initialize(make_batch(0))
    for batch_id in range(11):
        for _ in range(2):
            table.upsert(make_batch(batch_id), batch_id)
        for part_path in table.superseded():
            shutil.rmtree(part_path)
        for version in (batch_id - 1, batch_id):
            expected = {key: version + 1 - key for key in range(version + 1)} | {
                0: version + 2
            }
            assert dict(to_tuples(table.read(as_of=version))) == expected
    assert table.part_numbers() == [7, 9, 10]


def test_staged_write_does_not_overwrite_existing_path(spark, tmp_path):
    json_path = str(tmp_path / "note")
    assert folders.read_json(spark, json_path) is None
    folders.write_json(spark, json_path, {"정": [1]})
    with pytest.raises(FileExistsError):
        folders.write_json(spark, json_path, "other")
    assert folders.read_json(spark, json_path) == {"정": [1]}


def test_scratch_is_created_in_shared_folder_and_deleted_on_scope_exit(spark):
    unscoped_dir = Path(urlsplit(folders.scratch(spark, "lasting")).path)
    with folders.scratch_scope(spark):
        scoped_dir = Path(urlsplit(folders.scratch(spark, "passing")).path)
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert unscoped_dir.parent == Path(urlsplit(shared_dir).path)
