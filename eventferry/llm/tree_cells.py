"""Distribute signature trees across tasks in cells of bounded size.

A tree with too many sets for one task is split into parts. A cell is either one part, traversed
against itself, or two parts, traversed against each other.

``members_df`` has one row per set in each tree, keyed by ``band`` and ``root``, with the set's
``set_id`` and ``size`` and the tree's number of ``parts``. ``process_batch`` receives batches of
complete cells, each sorted by part and size, and yields edges ``(a, b)`` connecting matching sets.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from eventferry.llm.batches import Batches, map_batches
from eventferry.llm.signature_trees import Pairs
from eventferry.operators.components import connected_components
from eventferry.operators.joins import lookup_join
from eventferry.operators.parallelism import get_shuffle_partitions
from eventferry.sources.folders import materialize

TREE_KEYS = ("band", "root")
CELL_KEYS = (*TREE_KEYS, "low_part", "high_part")

BatchProcessor = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def traverse_all(
    members_df: DataFrame, process_batch: BatchProcessor, schema: str
) -> DataFrame:
    """Traverse all pairs of parts, comparing each pair of sets in a tree in exactly one cell."""
    num_parts = col("parts")
    return _traverse(
        members_df,
        _hash_partition_id(num_parts),
        sequence(lit(0), num_parts - 1),
        process_batch,
        schema,
    )


def connect(
    members_df: DataFrame, process_batch: BatchProcessor, schema: str
) -> DataFrame:
    """Return each linked ``node`` and its ``component``, as an all-pairs comparison per tree would.

    The first pass compares each part only with itself and the next part, which connects a cluster
    of near duplicates at a cost linear in its size. Sets in a tree's largest component need no
    further comparison with each other, so the second pass compares only the remaining sets against
    all parts. ``members_df`` is read multiple times.
    """
    current_part = col("part")
    num_parts = col("parts")
    adjacent_parts = sequence(
        greatest(current_part - 1, lit(0)), least(current_part + 1, num_parts - 1)
    )
    edges_df = _traverse(
        members_df, _hash_partition_id(num_parts), adjacent_parts, process_batch, schema
    )
    components_df = compute_components(edges_df)

    multipart_df = members_df.filter(num_parts > 1).join(
        components_df.toDF("set_id", "component"), "set_id", "left"
    )
    multipart_df = multipart_df.withColumn("component", coalesce("component", "set_id"))
    tree_stats_df = (
        multipart_df.groupBy(*TREE_KEYS, "component")
        .count()
        .groupBy(*TREE_KEYS)
        .agg(
            max_by("component", "count").alias("largest"),
            (F.max("count") / F.sum("count")).alias("settled"),
        )
    )
    unresolved_trees_df = materialize(tree_stats_df.filter("settled < 1"), "unsettled")
    if unresolved_trees_df.isEmpty():
        return components_df
    is_unresolved = col("component") != col("largest")
    resolved_fraction = col("settled")
    num_unresolved_parts = ceil(num_parts * (1 - resolved_fraction))
    num_resolved_parts = ceil(num_parts * resolved_fraction)
    part = when(is_unresolved, _hash_partition_id(num_unresolved_parts)).otherwise(
        num_unresolved_parts + _hash_partition_id(num_resolved_parts)
    )
    paired_parts = sequence(
        lit(0),
        num_unresolved_parts - 1 + when(is_unresolved, num_resolved_parts).otherwise(0),
    )
    edges_df = _traverse(
        lookup_join(multipart_df, unresolved_trees_df, TREE_KEYS),
        part,
        paired_parts,
        process_batch,
        schema,
    )
    return compute_components(edges_df.select("a", "b").union(components_df))


def compute_components(edges_df: DataFrame) -> DataFrame:
    """Compute and materialize the connected components of the edges emitted by the tasks.

    The edges form stars around the minimum id in a cell. They are deduplicated first because a
    cluster of near duplicates appears in many trees, which all emit mostly the same edges.
    """
    distinct_edges_df = edges_df.select("a", "b").distinct()
    return materialize(
        connected_components(distinct_edges_df, ordered_passes=3), "components"
    )


def _hash_partition_id(num_parts: Column) -> Column:
    return pmod(xxhash64("set_id"), num_parts)


def _traverse(
    members_df: DataFrame,
    part: Column,
    paired_parts: Column,
    process_batch: BatchProcessor,
    schema: str,
) -> DataFrame:
    current_part = col("part")
    other_part = col("other_part")
    cells_df = (
        members_df.withColumn("part", part)
        .withColumn("other_part", explode(paired_parts))
        .withColumns(
            {
                "low_part": least(current_part, other_part),
                "high_part": greatest(current_part, other_part),
            }
        )
        .drop("parts", "other_part")
    )
    # Set the partition count explicitly: AQE coalesces by bytes, a poor proxy for a cell's cost.
    partitioned_df = cells_df.repartition(
        get_shuffle_partitions(members_df.sparkSession), *CELL_KEYS
    )

    def process_partition(batches: Batches) -> Batches:
        for batch in _rebatch_by_cell(batches):
            yield from process_batch(batch)

    sorted_df = partitioned_df.sortWithinPartitions(
        *CELL_KEYS, "part", "size", "set_id"
    )
    return map_batches(sorted_df, process_partition, schema)


def group_offsets(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Return the offsets delimiting groups of consecutive rows with equal values in ``columns``."""
    key_changed = np.logical_or.reduce(
        [np.diff(batch[name].to_numpy()) != 0 for name in columns]
    )
    return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))


def plan_subtree_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, Pairs]:
    """Return the offsets of one subtree per part of each cell and the subtree pairs to traverse."""
    subtree_offsets = group_offsets(batch, *CELL_KEYS, "part")
    cell_offsets = group_offsets(batch, *CELL_KEYS)
    first_subtree = np.searchsorted(subtree_offsets, cell_offsets)
    left = first_subtree[:-1]
    right = first_subtree[1:] - 1
    is_cross_part = (batch["low_part"].to_numpy() != batch["high_part"].to_numpy())[
        cell_offsets[:-1]
    ]
    is_complete = is_cross_part == (left != right)
    return subtree_offsets, (left[is_complete], right[is_complete])


def _rebatch_by_cell(batches: Batches) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_cell_start = group_offsets(combined, *CELL_KEYS)[-2]
        if last_cell_start:
            yield combined[:last_cell_start]
        pending = [combined[last_cell_start:]]
    yield from pending
