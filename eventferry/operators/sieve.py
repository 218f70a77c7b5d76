"""A size-bounded Bloom filter that is broadcast, so rows can be tested without a shuffle.

Each entry sets some ``bits`` in one 64-bit ``word``. Words are packed into dense pages, which use
a fifth of the memory of one row per word. A saturated filter gives more false positives, but
never false negatives.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

PAGE_BITS = 6
PAGE_WORDS = 1 << PAGE_BITS
# 64 MiB, enough for about 50 million entries at a 2% false positive rate.
MAX_PAGES = 1 << 17
QUARTERS = range(4)


def quarter_bit_mask(hash_value: Column) -> Column:
    """Build a mask with one bit set in each quarter of a word, from the low 16 bits of a hash."""
    powers = lit([1 << bit for bit in range(16)]).cast("array<bigint>")
    bit_indices = (
        shiftright(hash_value, 4 * quarter).bitwiseAND(15).cast("int")
        for quarter in QUARTERS
    )
    return sum(shiftleft(get(powers, bit), 16 * n) for n, bit in enumerate(bit_indices))


@dataclass(frozen=True)
class PagedBloomFilter:
    """A Bloom filter that splits rows into definite non-matches and candidate matches."""

    pages: DataFrame
    page_count: int

    @classmethod
    def of(cls, entries: DataFrame) -> Self:
        """Build from ``(word, bits)`` rows, with one word per entry up to ``MAX_PAGES`` pages."""
        page_count = min(entries.count() // PAGE_WORDS + 1, MAX_PAGES)
        page, slot = _word_address(col("word"), page_count)
        slot_masks = entries.groupBy(page.alias("_page"), slot.alias("slot")).agg(
            bit_or("bits").alias("bits")
        )
        sparse_pages = slot_masks.groupBy("_page").agg(
            map_from_entries(collect_list(struct("slot", "bits"))).alias("filled")
        )
        slots = sequence(lit(0), lit(PAGE_WORDS - 1))
        words = transform(
            slots, lambda slot: zeroifnull(try_element_at("filled", slot))
        )
        return cls(sparse_pages.select("_page", words.alias("_words")), page_count)

    def split(
        self, df: DataFrame, word: Column, mask: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into ``(unmatched, candidates)`` by whether all ``mask`` bits are set."""
        page, slot = _word_address(word, self.page_count)
        probed = df.join(broadcast(self.pages), page == col("_page"), "left")
        is_candidate = get("_words", slot).bitwiseAND(mask).eqNullSafe(mask)
        unmatched, candidates = (
            probed.filter(cond) for cond in (~is_candidate, is_candidate)
        )
        return unmatched.drop("_page", "_words"), candidates.drop("_page", "_words")


def _word_address(word: Column, page_count: int) -> tuple[Column, Column]:
    page = shiftrightunsigned(word, PAGE_BITS) % page_count
    return page, word.bitwiseAND(PAGE_WORDS - 1).cast("int")
