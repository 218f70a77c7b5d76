"""Order-dependent operators that avoid processing an entire table or key in a single task.

A window partition runs in a single task, however many rows it has. These operators split the
ordered rows into chunks of bounded size, process the chunks in parallel, and use one summary row
per chunk to propagate state across chunk boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from eventferry.operators.joins import join_null_safe
from eventferry.operators.parallelism import estimate_task_count
from eventferry.sources.folders import materialize

# Takes the previous and current rows and returns whether the current row starts a new run.
BoundaryPredicate = Callable[[Column, Column], Column]

BLOCK_BITS = 14


def _range_partition(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` by ``sort_keys`` into evenly sized partitions.

    The input partition id breaks ties, so even large groups of equal rows are split. The explicit
    partition count stops adaptive execution from coalescing them because they compress well.
    Range boundaries are sampled and vary between actions: materialize the result before reuse.
    """
    with_source = df.withColumn("_source", spark_partition_id())
    return with_source.repartitionByRange(
        estimate_task_count(df), *sort_keys, "_source"
    ).drop("_source")


def with_sequence(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    *,
    partition_by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Number rows consecutively from ``start``, like ``row_number`` but with one parallel sort.

    The sorted rows are materialized, so the numbers are stable across actions and retries.
    If ``order_by`` is empty, rows are numbered in unspecified order without range partitioning.
    """
    sort_keys = [*partition_by, *order_by]
    chunks = _range_partition(df, sort_keys) if order_by else df
    ordered = chunks.sortWithinPartitions(*sort_keys) if sort_keys else chunks
    id_columns = {
        "_chunk": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = materialize(ordered.withColumns(id_columns), "sequence")
    chunk_stats = indexed.groupBy(*partition_by, "_chunk").agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    if partition_by:
        chunk_window = Window.partitionBy(*partition_by).orderBy("_chunk")
        offset = F.sum("_rows").over(chunk_window) - col("_rows") - col("_first")
        offsets = chunk_stats.select(*partition_by, "_chunk", offset.alias("_shift"))
        indexed = join_null_safe(indexed, offsets, [*partition_by, "_chunk"])
    else:
        indexed = indexed.withColumn("_shift", _chunk_offset(chunk_stats))
    numbered = indexed.withColumn(output_column, col("_place") + col("_shift") + start)
    return numbered.drop("_chunk", "_place", "_shift")


def _chunk_offset(chunk_stats: DataFrame) -> Column:
    """Look up chunk offsets in a literal; ``chunk_stats`` has one row per shuffle partition."""
    offsets, preceding_rows = {}, 0
    for chunk, row_count, first_id in sorted(chunk_stats.collect()):
        offsets[chunk] = preceding_rows - first_id
        preceding_rows += row_count
    dense_offsets = [
        offsets.get(chunk, 0) for chunk in range(max(offsets, default=0) + 1)
    ]
    return get(from_json(lit(str(dense_offsets)), "array<bigint>"), "_chunk")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``row_count`` and nearest-rank percentiles of a non-null ``value_column`` per key.

    ``percentiles`` maps output columns to percents. Each selects the value at ascending position
    ``ceil(n * percent / 100)``, so 0 is the minimum, 50 the lower median and 100 the maximum.
    """
    ranked = with_sequence(
        df.select(*keys, value_column), "_rank", [*keys, value_column]
    )
    groups = ranked.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.min("_rank").alias("_first")
    )
    target_ranks = groups.withColumn(
        "_percent", explode(lit(sorted(set(percentiles.values()))))
    )
    target_ranks = target_ranks.selectExpr(
        "row_count",
        "_percent",
        "_first + greatest((row_count * _percent + 99) DIV 100, 1) - 1 AS _rank",
    )
    percentile_aggs = [
        F.max(when(col("_percent") == percent, col(value_column))).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        ranked.join(target_ranks, "_rank")
        .groupBy(*keys, "row_count")
        .agg(*percentile_aggs)
    )


def with_preceding_extreme(
    df: DataFrame,
    output_column: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    position: Column,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add ``agg_func`` (``F.min`` or ``F.max``) of ``value`` over each key's preceding positions.

    ``position`` must be an integer with few duplicates per key, such as a record offset. This
    bounds the row count of each block of ``2 ** block_bits`` positions without sampling.
    """
    bucketed = df.withColumns(
        {"_at": position, "_block": shiftright(position, block_bits), "_value": value}
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*preceding_frame)
    )
    block_stats = bucketed.groupBy(*keys, "_block").agg(
        agg_func("_value").alias("_value")
    )
    # Prepend a synthetic row to each block, holding the aggregate of all preceding blocks.
    prefix_rows = block_stats.withColumns(
        {
            "_value": agg_func("_value").over(block_window),
            "_at": shiftleft("_block", block_bits) - 1,
            "_carried": lit(True),
        }
    )
    row_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_at")
        .rangeBetween(*preceding_frame)
    )
    return (
        bucketed.unionByName(prefix_rows, allowMissingColumns=True)
        .withColumn(output_column, agg_func("_value").over(row_window))
        .filter(col("_carried").isNull())
        .select(*df.columns, output_column)
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    breaks: BoundaryPredicate,
    tallies: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Aggregate each key's rows into runs, splitting where ``breaks(previous, current)`` is true.

    Rows are ordered by ``fields``, which must be unique per key and are passed to ``breaks`` as
    structs. Returns one row per run with its keys, a 1-based ``run_number``, ``row_count``, its
    ``first`` and ``last`` rows, the row ``following`` it, and a count of matching rows for each
    predicate in ``tallies``.
    """
    counts = {"row_count": F.count("*")}
    counts |= {
        name: count_if(predicate(col("_row")))
        for name, predicate in (tallies or {}).items()
    }
    chunks = _range_partition(df.select(*keys, *fields), [*keys, *fields]).select(
        *keys, spark_partition_id().alias("_chunk"), struct(*fields).alias("_row")
    )
    partial_runs = materialize(
        _collapse_runs_within_chunks(chunks, keys, breaks, counts), "runs"
    )
    return (
        join_null_safe(
            partial_runs,
            _resolve_chunk_boundaries(partial_runs, keys, breaks),
            [*keys, "_chunk"],
        )
        .groupBy(*keys, (col("_first_run") + col("_piece")).alias("run_number"))
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            max_by(coalesce("following", "_after_chunk"), "_chunk").alias("following"),
        )
    )


def _collapse_runs_within_chunks(
    chunks: DataFrame,
    keys: Sequence[str],
    breaks: BoundaryPredicate,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each chunk into partial runs, one row each, indexed by a 0-based ``_piece``."""
    row_window = Window.partitionBy(*keys, "_chunk").orderBy("_row")
    cumulative_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    neighbours = {
        "_previous": lag("_row").over(row_window),
        "_next": lead("_row").over(row_window),
    }
    is_boundary = col("_previous").isNotNull() & breaks(col("_previous"), col("_row"))
    return (
        chunks.withColumns(neighbours)
        .withColumn("_piece", count_if(is_boundary).over(cumulative_window))
        .groupBy(*keys, "_chunk", "_piece")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min("_row").alias("first"),
            F.max("_row").alias("last"),
            max_by("_next", "_row").alias("following"),
        )
    )


def _resolve_chunk_boundaries(
    partial_runs: DataFrame, keys: Sequence[str], breaks: BoundaryPredicate
) -> DataFrame:
    """For each key and chunk, return its first run number and the first row of the next chunk.

    The first partial run continues the previous chunk's last run unless ``breaks`` separates them.
    """
    chunk_window = Window.partitionBy(*keys).orderBy("_chunk")
    previous_row = lag("last").over(chunk_window)
    starts_new_run = (previous_row.isNull() | breaks(previous_row, col("first"))).cast(
        "int"
    )
    chunk_stats = partial_runs.groupBy(*keys, "_chunk").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("_piece").alias("_breaks"),
    )
    return chunk_stats.withColumn("_runs", starts_new_run + col("_breaks")).select(
        *keys,
        "_chunk",
        (F.sum("_runs").over(chunk_window) - col("_breaks")).alias("_first_run"),
        lead("first").over(chunk_window).alias("_after_chunk"),
    )
