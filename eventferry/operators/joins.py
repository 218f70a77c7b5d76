"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from eventferry.operators.parallelism import get_shuffle_partitions
from eventferry.operators.sieve import PagedBloomFilter, quarter_bit_mask

MAX_BROADCAST_BYTES = 64 << 20
MIN_HOT_KEY_FRACTION = 0.0001
SAMPLE_FRACTION = 0.01

# Per-row and per-field overhead in a broadcast hash table, excluding variable-width data.
_ROW_BYTES = 48
_FIELD_BYTES = 16
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    The lookup table is broadcast if its measured size is small enough. Otherwise hot keys are
    salted: their rows are distributed across all tasks, and only their lookup rows are replicated.
    Adaptive execution is no substitute, as it detects skew by compressed size and so misses
    partitions full of duplicates.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup table is read twice,
    so materialize it first if it is expensive to compute. If ``df`` is streaming or expensive to
    compute, pass a ``sample`` for hot key detection.
    """
    if _measure_broadcast_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), list(on), how)
    return _salted_join(df, lookup, on, how, sample)


def sparse_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` optimized for wide rows that rarely match, such as files or documents.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead,
    and only rows that pass it are shuffled. Joins that keep unmatched rows read ``df`` twice.
    """
    if _measure_broadcast_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), list(on), how)
    key_hash = _key_hash(on)
    mask = quarter_bit_mask(shiftright(key_hash, 48))
    bloom_filter = PagedBloomFilter.of(
        lookup.select(key_hash.alias("word"), mask.alias("bits"))
    )
    unmatched, candidates = bloom_filter.split(df, key_hash, mask)
    joined = _salted_join(
        candidates, lookup, on, how, sample_for_skew(df) if sample is None else sample
    )
    if how in ("left", "left_anti"):
        return joined.unionByName(unmatched, allowMissingColumns=True)
    return joined


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    sample: DataFrame | None,
) -> DataFrame:
    task_count = get_shuffle_partitions(df.sparkSession)
    hot_hashes = _find_hot_key_hashes(
        sample_for_skew(df) if sample is None else sample, on, task_count
    )
    salt_count = when(_key_hash(on).isin(hot_hashes), task_count).otherwise(1)
    salted = df.withColumn("_salt", spark_partition_id() % salt_count)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. The sample affects salting, never the join result."""
    return df.sample(SAMPLE_FRACTION, seed=0)


def _measure_broadcast_bytes(df: DataFrame) -> int:
    """Estimate the memory needed to broadcast ``df``, using a full scan."""
    row_bytes = lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += zeroifnull(octet_length(col(field.name).cast("string")))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _key_hash(on: Sequence[str]) -> Column:
    """Hash the join keys as strings, so that equal int and bigint values get the same hash."""
    return xxhash64(*(col(name).cast("string") for name in on))


def _find_hot_key_hashes(
    sample: DataFrame, on: Sequence[str], task_count: int
) -> list[int]:
    """Return hashes of keys that may exceed one task's share of rows (about one key per task)."""
    hashes = sample.select(_key_hash(on).alias("key"))
    return hashes.freqItems(
        ["key"], support=max(1 / (task_count + 1), MIN_HOT_KEY_FRACTION)
    ).first()[0]


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join using null-safe equality on the join keys."""
    right_keys = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
