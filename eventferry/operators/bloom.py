"""A split-block Bloom filter stored as a table, so it never has to fit on one machine.

Each value hashes to one block of four 64-bit words and sets two bits in each word. The filter is
built with an aggregation and probed with a join on the block index.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from eventferry.operators.joins import lookup_join
from eventferry.sources import folders

WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
# 16 bits per value (2.5 bytes with the block index) give a false positive rate of about 0.13%.
VALUES_PER_BLOCK = 16

_SCHEMA = ", ".join(f"{name} bigint" for name in ("block", *WORD_COLUMNS))


def _block_index(value: Column, block_count: int) -> Column:
    return pmod(xxhash64(value), lit(block_count))


def _bit_masks() -> list[Column]:
    """Build one mask per word, using 10 bits of ``_hash`` to set one bit in each 32-bit half."""
    return [
        expr(
            f"shiftleft(1L, CAST(shiftright(_hash, {10 * word_index}) & 31 AS INT))"
            f" | shiftleft(1L, CAST(shiftright(_hash, {10 * word_index + 5}) & 31 AS INT) + 32)"
        )
        for word_index in range(len(WORD_COLUMNS))
    ]


def _with_hash_columns(df: DataFrame, column: str, block_count: int) -> DataFrame:
    value = col(column)
    mask_hash = xxhash64(lit("bits"), value)
    return df.withColumns(
        {"block": _block_index(value, block_count), "_hash": mask_hash}
    )


class BloomFilter:
    """A persisted Bloom filter for approximate membership tests with no false negatives."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def build(cls, df: DataFrame, column: str, path: str) -> "BloomFilter":
        """Build a filter over ``column``, sized by row count, and write it to a new directory."""
        spark = df.sparkSession
        block_count = max(math.ceil(df.count() / VALUES_PER_BLOCK), 1)
        words = [
            bit_or(mask).alias(name) for name, mask in zip(WORD_COLUMNS, _bit_masks())
        ]
        blocks = (
            _with_hash_columns(df, column, block_count).groupBy("block").agg(*words)
        )
        with folders.staged(spark, path) as staging_path:
            blocks.write.option("parquet.enable.dictionary", "false").parquet(
                staging_path
            )
            folders.write_json(spark, f"{staging_path}/_block-count", block_count)
        return cls(spark, path)

    def probe(
        self,
        df: DataFrame,
        column: str,
        output_column: str,
        sample: DataFrame | None = None,
    ) -> DataFrame:
        """Add ``output_column``: true if the value may be in the set, false if definitely not.

        ``sample`` is used to detect hot keys; see ``lookup_join``.
        """
        block_count = folders.read_json(self.spark, f"{self.path}/_block-count")
        blocks = self.spark.read.schema(_SCHEMA).parquet(self.path)
        all_bits_set = lit(True)
        for name, mask in zip(WORD_COLUMNS, _bit_masks()):
            all_bits_set &= col(name).bitwiseAND(mask).eqNullSafe(mask)
        if sample is not None:
            sample = _with_hash_columns(sample, column, block_count)
        hashed = _with_hash_columns(df, column, block_count)
        probed = lookup_join(hashed, blocks, ["block"], "left", sample=sample)
        return probed.select(*df.columns, all_bits_set.alias(output_column))
