"""Connected components by randomized contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from eventferry.sources.folders import materialize


def connected_components(edges: DataFrame, *, ordered_passes: int = 0) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to a ``component``, identified by a member node.

    Each pass merges every node into its lowest-hash neighbour, shrinking the graph by a constant
    factor regardless of its diameter. All joins read materialized tables, so lineage stays short
    and adaptive execution can split the skewed partitions of high-degree nodes.

    The first ``ordered_passes`` use the lowest node id instead. This has no convergence rate
    guarantee, but resolves star graphs centred on their lowest id in a single pass.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    merges = []
    for seed in count():
        targets = _find_merge_targets(edges, seed if seed >= ordered_passes else None)
        merges.append(materialize(targets, "merges"))
        edges = materialize(_contract_edges(edges, merges[-1]), "edges")
        if edges.isEmpty():
            break

    # Compose the mappings from the smallest graph to the largest, so the total cost stays close
    # to that of the first pass.
    labels = merges.pop()
    for previous_targets in reversed(merges):
        labels = _compose_targets(previous_targets, labels)
    return labels.withColumnRenamed("target", "component")


def _find_merge_targets(edges: DataFrame, seed: int | None) -> DataFrame:
    """Find each node's ``target``: the minimum of itself and its neighbours, by hash if seeded."""
    ranks = {
        column: lit(0) if seed is None else xxhash64(column, lit(seed))
        for column in "ab"
    }
    ranked = [struct(rank, col(column).alias("node")) for column, rank in ranks.items()]
    endpoint = explode(array("a", "b")).alias("node")
    candidates = edges.select(least(*ranked).alias("offer"), endpoint)
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _compose_targets(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two node-to-target mappings: apply ``first``, then ``second`` where it matches."""
    next_targets = second.selectExpr("node AS target", "target AS onward")
    joined = first.join(next_targets, "target", "left")
    return joined.select("node", coalesce("onward", "target").alias("target"))


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace endpoints with their merge targets, dropping self-loops and duplicate edges."""
    remapped = edges.join(targets.selectExpr("node AS a", "target AS new_a"), "a").join(
        targets.selectExpr("node AS b", "target AS new_b"), "b"
    )
    non_loops = remapped.filter("new_a != new_b")
    return non_loops.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
