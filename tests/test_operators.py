"""Compare the distributed operators with their single-task or plain Python equivalents."""

import random
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    md5,
    row_number,
    sort_array,
    struct,
)

from eventferry.operators.bloom import BloomFilter
from eventferry.operators.clustering import refine_clusters
from eventferry.operators.components import connected_components
from eventferry.operators.joins import lookup_join
from eventferry.operators.ordering import (
    collapse_runs,
    exact_percentiles,
    with_preceding_extreme,
    with_sequence,
)
from tests.support import to_multiset, column, read_folder_bytes, to_tuples

pytestmark = pytest.mark.usefixtures("many_chunks")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with key 0 in half the rows, some null keys and many duplicate values."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, 0, None, 1, rng.randrange(40)]),
            position,
            rng.choice([1, 1, 1, 2, 9]),
        )
        for position in rng.sample(range(-3000, 3000), 2000)
    ]
    return spark.createDataFrame(rows, "key int, position bigint, value int")


@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("input_partitions", [1, 13])
def test_sequence_matches_row_number(skewed, keys, input_partitions):
    order_by = [desc("value"), "position"]
    df = skewed.repartition(input_partitions)
    expected = row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) + 99
    numbered_df = with_sequence(df, "number", order_by, partition_by=keys, start=100)
    assert to_multiset(numbered_df) == to_multiset(
        skewed.withColumn("number", expected)
    )


def test_sequence_splits_identical_rows_across_partitions(spark):
    identical_df = spark.range(0, 800, 1, 8).select(lit(1).alias("same"))
    numbered_df = with_sequence(identical_df, "n", ["same"])
    assert column(numbered_df, "n") == list(range(800))
    assert len(numbered_df.inputFiles()) > 4


def test_percentiles_use_nearest_rank_method(skewed):
    percents = {"low": 0, "median": 50, "tail": 99, "high": 100}
    expected = set()
    for key, positions in to_tuples(
        skewed.groupBy("key").agg(collect_list("position"))
    ):
        count, sorted_positions = len(positions), sorted(positions)
        ranks = [max(-(-count * percent // 100), 1) for percent in percents.values()]
        expected.add((key, count, *(sorted_positions[rank - 1] for rank in ranks)))
    assert (
        set(to_tuples(exact_percentiles(skewed, ["key"], "position", percents)))
        == expected
    )


@pytest.mark.parametrize("extreme", [F.min, F.max])
def test_preceding_extreme_matches_window_aggregate(skewed, extreme):
    df = skewed.withColumn("value", F.hash("position")).withColumn(
        "position", expr("position DIV 3")
    )
    ordered_window = Window.partitionBy("key").orderBy("position")
    preceding_window = ordered_window.rangeBetween(Window.unboundedPreceding, -1)
    actual_df = with_preceding_extreme(
        df, "seen", extreme, df.value, keys=["key"], position=df.position, block_bits=4
    )
    assert to_multiset(actual_df) == to_multiset(
        df.withColumn("seen", extreme("value").over(preceding_window))
    )


@pytest.mark.parametrize(
    "value", ["value", "int(position DIV 2500)"], ids=["short", "long"]
)
def test_collapse_runs_merges_across_chunks(skewed, value):
    df = skewed.withColumn("value", expr(value))
    expected = []
    grouped_df = df.groupBy("key").agg(collect_list(struct("position", "value")))
    for key, group_rows in grouped_df.collect():
        runs = [
            list(run) for _, run in groupby(sorted(group_rows), lambda row: row.value)
        ]
        for run_number, (run, next_run) in enumerate(zip(runs, [*runs[1:], [None]]), 1):
            negative_count = sum(row.position < 0 for row in run)
            expected.append(
                (
                    key,
                    run_number,
                    len(run),
                    negative_count,
                    run[0],
                    run[-1],
                    next_run[0],
                )
            )
    runs = collapse_runs(
        df,
        ["key"],
        ["position", "value"],
        breaks=lambda previous, current: previous["value"] != current["value"],
        tallies={"negative": lambda row: row["position"] < 0},
    )
    assert sorted(map(tuple, runs.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [1, 10_000], ids=["salted", "broadcast"])
def test_lookup_join_matches_plain_join(
    spark, skewed, monkeypatch, how, broadcast_bytes
):
    monkeypatch.setattr(
        "eventferry.operators.joins.MAX_BROADCAST_BYTES", broadcast_bytes
    )
    lookup_rows = [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    lookup_df = spark.createDataFrame(lookup_rows, "key bigint, name string")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert to_multiset(joined_df) == to_multiset(skewed.join(lookup_df, "key", how))


def test_connected_components_finds_chain_star_and_isolated_node(spark):
    components = [
        [f"chain-{i}" for i in range(300)],
        [f"spoke-{i}" for i in range(100)],
        ["alone"],
    ]
    chain, spokes, _ = components
    edges = [
        *zip(chain, chain[1:]),
        *((spoke, spokes[0]) for spoke in spokes),
        ("alone", "alone"),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a string, b string"))
    actual_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert column(actual_df, "nodes") == sorted(map(sorted, components))


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    ids_df = spark.range(400_000).select(
        "id", md5(col("id").cast("string")).alias("text")
    )
    is_member = col("id") < 200_000
    BloomFilter.build(ids_df.filter(is_member), "text", str(tmp_path / "filter"))
    probed_df = BloomFilter(spark, str(tmp_path / "filter")).probe(
        ids_df, "text", "maybe"
    )
    hits = dict(to_tuples(probed_df.groupBy(is_member).agg(count_if("maybe"))))
    assert hits[True] == 200_000
    assert hits[False] < 0.003 * 200_000
    assert sum(map(len, read_folder_bytes(tmp_path).values())) < 3 * 200_000


def test_refine_clusters_recovers_from_poor_initialization(spark):
    points_df = spark.range(100).selectExpr(
        "id", "IF(id < 30, 0D, 5D) + id / 1000 AS x"
    )
    refined_df = refine_clusters(
        points_df, ["x"], (col("id") < 80).cast("int"), tolerance=1e-9
    )
    assert column(refined_df.filter("cluster_id = 1"), "id") == list(range(30))
