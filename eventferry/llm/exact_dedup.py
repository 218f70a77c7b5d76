"""Exact deduplication with a two-pass Bloom filter, using only DataFrame operations.

The first pass inserts the hash of every text into a Bloom filter and keeps the bits that were set
more than once. The second probes these bits for every row. A row with any bit missing is guaranteed
to be unique and skips the shuffle; only the remaining rows are shuffled by their full SHA-256.

Texts are compared after collapsing each run of ASCII whitespace to a single space. They are not
trimmed, and null is treated as an empty string.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    col,
    conv,
    count,
    isnull,
    lit,
    min_by,
    regexp_replace,
    sha2,
    shiftleft,
    struct,
    substring,
    when,
)

from eventferry.llm.batches import named, pack_columns, unpack_columns
from eventferry.operators.decode import pushdown_barrier
from eventferry.operators.joins import lookup_join
from eventferry.operators.sieve import QUARTERS, PagedBloomFilter, quarter_bit_mask
from eventferry.sources.folders import materialize

# Matches any whitespace run except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """Return the lowercase hex SHA-256 of a text, with whitespace runs collapsed to one space."""
    return sha2(regexp_replace(text, _WHITESPACE_PATTERN, " "), 256)


def _digest_slice_to_long(start: int, length: int) -> Column:
    return conv(substring("text_sha256", start, length), 16, 10).cast("bigint")


def _bloom_word_and_mask(word_count: int) -> tuple[Column, Column]:
    """Map the digest to a 64-bit filter word and a mask with one bit set in each quarter."""
    return _digest_slice_to_long(1, 15) % word_count, quarter_bit_mask(
        _digest_slice_to_long(16, 4)
    )


def _repeated_bits(quarter: int) -> Column:
    """Return the bits in one quarter of a word that may have been set more than once.

    If the bits set an even number of times account for all collisions, no bit was set three times
    and these are exactly the repeated bits. Otherwise any set bit may be repeated.
    """
    quarter_mask = shiftleft(lit(0xFFFF).cast("bigint"), 16 * quarter)
    seen = col("seen").bitwiseAND(quarter_mask)
    even = seen.bitwiseAND(bitwise_not("odd"))
    return when(col("hashes") == bit_count(seen) + bit_count(even), even).otherwise(
        seen
    )


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """A Bloom filter of the bits set by multiple rows, sized at one word per input row."""

    repeats: PagedBloomFilter
    word_count: int

    @classmethod
    def build(cls, digests: DataFrame) -> Self:
        """Build the filter from a materialized table of ``text_sha256`` (first pass)."""
        word_count = max(digests.count(), 1)
        masks = digests.select(*_bloom_word_and_mask(word_count)).toDF("word", "mask")
        words = masks.groupBy("word").agg(
            bit_or("mask").alias("seen"),
            bit_xor("mask").alias("odd"),
            count("*").alias("hashes"),
        )
        repeats = words.select("word", sum(map(_repeated_bits, QUARTERS)).alias("bits"))
        repeats = materialize(
            repeats.filter(bit_count("bits") >= len(QUARTERS)), "repeats"
        )
        return cls(PagedBloomFilter.of(repeats), word_count)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into guaranteed unique rows and duplicate candidates (second pass)."""
        return self.repeats.split(df, *_bloom_word_and_mask(self.word_count))


def mark_copies(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    keep: Sequence[str] = ()
) -> DataFrame:
    """Annotate every row with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest id among the ``group_size`` rows with the same text, and ``kept``
    is true if the row has that id, so identical rows get identical annotations. Null ids sort
    last. Texts are hashed once and never shuffled.
    """
    packed = pack_columns(docs, text, keep or [id_column], id=named(id_column))
    digests = materialize(_with_text_digest(packed), "digests")
    unique, candidates = DuplicateBloomFilter.build(digests).split(digests)
    groups = candidates.groupBy("text_sha256").agg(
        F.min("id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = lookup_join(candidates, materialize(groups, "groups"), ["text_sha256"])
    singletons = unique.withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("bigint")}
    )
    is_kept = col("id").eqNullSafe(col("keep_id")).alias("kept")
    return unpack_columns(
        singletons.unionByName(grouped), "keep_id", "group_size", is_kept, "text_sha256"
    )


def drop_copies(
    docs: DataFrame, *, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the smallest id and all its columns.

    Null ids sort last. Each task partially aggregates its duplicates before the shuffle, so a
    heavily duplicated text does not cause skew.
    """
    hashed = _with_text_digest(
        pack_columns(docs, text, docs.columns, id=named(id_column))
    )
    bloom_filter = DuplicateBloomFilter.build(
        materialize(hashed.select("text_sha256"), "digests")
    )
    unique, candidates = bloom_filter.split(hashed)
    nulls_last = struct(isnull("id"), "id")
    deduplicated = candidates.groupBy("text_sha256").agg(
        min_by("row", nulls_last).alias("row")
    )
    return unpack_columns(unique.select("row").union(deduplicated.select("row")))


def _with_text_digest(df: DataFrame) -> DataFrame:
    return df.select(
        "row", "id", pushdown_barrier(text_digest(col("text"))).alias("text_sha256")
    )
