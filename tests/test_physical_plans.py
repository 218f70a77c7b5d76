"""Test the physical plan properties required to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, spark_partition_id, xxhash64

from eventferry.functions.files import is_exportable
from eventferry.jobs.archive import Archive
from eventferry.jobs.ingest import device_rows
from eventferry.operators.decode import decode
from eventferry.operators.joins import lookup_join, sparse_lookup_join
from eventferry.operators.parallelism import get_repartition_count
from eventferry.operators.sieve import PagedBloomFilter, quarter_bit_mask
from eventferry.plans import archive, export, ingest, landing
from eventferry.reports import delivery, topic
from eventferry.schemas import END_OFFSET_SCHEMA, POSITION_COLUMNS
from eventferry.sources.dataset import Dataset
from eventferry.sources.files import read_folder
from eventferry.sources.offsets import filter_unread_records
from tests.samples import record, write_dataset
from tests.support import to_multiset, column, settings, to_tuples


@pytest.fixture
def data(spark, captured_dir):
    return Dataset(spark, captured_dir)


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


def largest_task_share(df):
    partition_sizes = column(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("transform", [decode, device_rows, delivery.delays])
def test_values_are_parsed_once_in_jvm_without_shuffle(data, explain, transform):
    plan = explain(transform(data.records()))
    assert plan.count("from_json(StructField(event") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_ingest_pushes_down_topic_filter_and_prunes_columns(data, explain):
    plan = explain(decode(data.records()), "formatted")
    assert "EqualTo(topic,devices)" in plan
    assert "ReadSchema: struct<topic:string,record_value:binary>" in plan


def test_backfill_pushes_down_end_offset_filter(spark, data, explain):
    end_offsets_df = spark.createDataFrame(
        [("devices", 0, 5), ("devices", 1, 70)], END_OFFSET_SCHEMA
    )
    assert "LessThan(record_offset,70)" in explain(
        data.topic().read(spark, end_offsets_df), "formatted"
    )


def test_report_parses_only_required_fields(data, explain):
    assert "deviceId" not in explain(delivery.delays(data.records()))


def test_metadata_reports_prune_payload_columns(data, explain):
    assert "record_value" not in explain(topic.offset_gaps(data.table("topic_records")))
    paths_df = data.table("landed_files").filter(is_exportable()).select("file_path")
    assert "file_content" not in explain(paths_df)


@pytest.fixture
def shuffles(spark, captured_dir, monkeypatch, capsys):
    """Return a function that runs a plan with broadcast joins disabled.

    The function returns the input columns of every shuffle across all actions.
    """
    monkeypatch.setattr("eventferry.operators.joins.MAX_BROADCAST_BYTES", 0)
    dataframe_cls = type(spark.range(0))

    def wrap_with_explain(action):
        def explain_and_run(df):
            df.explain("formatted")
            return action(df)

        return explain_and_run

    for name in ("collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, wrap_with_explain(getattr(dataframe_cls, name))
        )
    monkeypatch.setattr(
        dataframe_cls, "write", property(wrap_with_explain(dataframe_cls.write.fget))
    )

    def get_shuffled_columns(plan):
        capsys.readouterr()
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plan(spark, captured_dir).toArrow()
        return re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)

    return get_shuffled_columns


@pytest.mark.parametrize(
    ("plan", "moves"),
    [
        (landing.landed_file_index, 0),
        (landing.event_freshness_daily, 0),
        (landing.reconcile_event_copies, 0),
        (landing.landed_compaction, 0),
        (ingest.ingest_after_lost_checkpoint, 0),
        (export.job_export_resume, 1),
        (export.export_committed_stream, 2),
        (archive.archive_load_files, 2),
    ],
)
def test_file_content_is_shuffled_only_once_per_upload_or_load(shuffles, plan, moves):
    assert sum("file_content" in columns for columns in shuffles(plan)) == moves


def test_merge_shuffles_archived_events_once(spark, data, shuffles, tmp_path):
    event_archive = Archive(spark, str(tmp_path))
    event_archive.initialize(data.table("landed_events"))
    shuffle_inputs = shuffles(lambda *_: event_archive.merge(data.records()))
    # One shuffle is for the archived events; the other partitions incoming events by date.
    assert (
        sum(
            "event_data" in columns and "event_date" in columns
            for columns in shuffle_inputs
        )
        == 2
    )


def test_start_offset_filter_is_pushed_down_and_keeps_unlisted_partitions(
    spark, explain, tmp_path
):
    positions = [
        (partition, offset) for partition in range(4) for offset in (1, 10, 100)
    ]
    records = [
        record(offset, None, partition=partition) for partition, offset in positions
    ]
    stored_df = Dataset(
        spark, write_dataset(tmp_path, topic_records=records)
    ).stored_records()
    end_offsets = [("devices", 0, 70), ("devices", 1, 5), ("devices", 3, 101)]
    unread_df = filter_unread_records(
        stored_df, spark.createDataFrame(end_offsets, END_OFFSET_SCHEMA)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        pushed_filters = re.search("PushedFilters.*", explain(unread_df, "formatted"))[
            0
        ]
    assert all(
        f"GreaterThanOrEqual(record_offset,{end})" in pushed_filters
        for *_, end in end_offsets
    )
    assert sorted(to_tuples(unread_df.select(*POSITION_COLUMNS))) == [
        (0, 100),
        (1, 10),
        (1, 100),
        (2, 1),
        (2, 10),
        (2, 100),
    ]


def test_folder_of_unknown_size_is_not_broadcast(spark, explain, tmp_path):
    files_df = read_folder(spark, str(tmp_path))
    assert "Broadcast" not in explain(
        files_df.join(read_folder(spark, str(tmp_path)), "file_path")
    )


def test_lookup_join_salts_hot_key_when_too_large_to_broadcast(
    spark, explain, monkeypatch, many_chunks
):
    monkeypatch.setattr("eventferry.operators.joins.MAX_BROADCAST_BYTES", 1000)
    df = spark.range(0, 90_000, 1, 64).selectExpr("IF(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(90_000).selectExpr("id AS key", "string(id) AS name")
    joined_df = lookup_join(df, lookup_df, ["key"])
    assert "Broadcast" not in explain(joined_df)
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_join_matches_plain_join_when_too_large_to_broadcast(
    spark, monkeypatch, how
):
    monkeypatch.setattr("eventferry.operators.joins.MAX_BROADCAST_BYTES", 0)
    df = spark.range(5000).selectExpr("id AS number", "nullif(int(id DIV 2), 7) AS key")
    lookup_df = spark.range(0, 3000, 10).selectExpr("id AS key", "string(id) AS name")
    assert to_multiset(sparse_lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_paged_bloom_filter_matches_all_members_with_few_false_positives(spark):
    word = xxhash64("id")
    bits = quarter_bit_mask(F.hash("id"))
    bloom_filter = PagedBloomFilter.of(
        spark.range(1000).select(word.alias("word"), bits.alias("bits"))
    )
    absent_df, candidates_df = bloom_filter.split(spark.range(50_000), word, bits)
    assert column(candidates_df, "id")[:1000] == list(range(1000))
    assert 50_000 - absent_df.count() == candidates_df.count() < 1100


@pytest.mark.parametrize(
    ("row_group_bytes", "is_shared"), [(1 << 30, True), (16 << 10, False)]
)
def test_table_is_repartitioned_for_parsing_only_with_too_few_row_groups(
    spark, tmp_path, monkeypatch, row_group_bytes, is_shared
):
    monkeypatch.setattr("eventferry.operators.parallelism.SMALLEST_SPLIT_BYTES", 1024)
    path = str(tmp_path / "table")
    df = spark.range(0, 100_000, 1, 1).select(
        md5(col("id").cast("string")).alias("text")
    )
    df.write.option("parquet.block.size", row_group_bytes).parquet(path)
    with settings(spark, {"spark.sql.files.openCostInBytes": "1024"}):
        assert bool(get_repartition_count(spark.read.parquet(path))) == is_shared
