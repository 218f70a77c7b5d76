"""Word shingle sets, with the digests, prefixes and bitmap signatures used in similarity joins."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from eventferry.llm import arrays
from eventferry.llm.arrays import EncodedWords

HASH_BITS = 57
# A token's lowest bits index the frequency table; the next bits select its bitmap position.
SLOT_BITS = 22
# A set in band b has at most 2 ** b tokens and a bitmap of 2 ** (b + 1) bits.
MIN_BAND = 5

_MAX_SHINGLE_LENGTH = 63


def frequency_slots(tokens: np.ndarray) -> np.ndarray:
    """Return each token's index in the frequency table."""
    return tokens & (1 << SLOT_BITS) - 1


@dataclass(frozen=True)
class ShingleSets:
    """A batch of shingle sets, with each set's ``tokens`` sorted in ascending order.

    A token encodes a shingle's length and a hash of its words, so that longer shingles sort first.
    Long shingles are rarer, so this order alone puts the more selective shingles at the front.
    """

    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Self:
        """Build sets of ASCII-lowercased ``width``-word shingles. A shorter text is one shingle."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        is_start = (words.remaining() >= width) | (
            arrays.positions_within_rows(words.bounds) == 0
        )
        word_lengths = pc.binary_length(words.vocabulary).to_numpy()
        lengths = words.window_sums(word_lengths, np.ones(width, np.int64))
        hashes = (words.window_hashes(width) >> 64 - HASH_BITS).view(np.int64)
        tokens = (
            _MAX_SHINGLE_LENGTH - np.minimum(lengths, _MAX_SHINGLE_LENGTH) << HASH_BITS
            | hashes
        )[is_start]
        bounds = arrays.filter_offsets(is_start, words.bounds)
        for start, end in pairwise(bounds):
            tokens[start:end].sort()
        is_first_occurrence = (np.diff(tokens, prepend=-1) != 0) | (
            arrays.positions_within_rows(bounds) == 0
        )
        return cls(
            tokens[is_first_occurrence],
            arrays.filter_offsets(is_first_occurrence, bounds),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of tokens in each set."""
        return np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Equal sets have equal digests."""
        return [
            xxh3_128_digest(self.tokens[start:end])
            for start, end in pairwise(self.bounds)
        ]

    def shared_tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens that occur in multiple sets and the number of sets containing each."""
        tokens, counts = np.unique(self.tokens, return_counts=True)
        return tokens[counts > 1], counts[counts > 1]

    def rarest(self, frequencies: np.ndarray, threshold: Fraction) -> pa.Array:
        """Return each set's rarest tokens for prefix filtering. Similar sets share at least one."""
        token_frequencies = frequencies[frequency_slots(self.tokens)]
        sorted_tokens = np.empty_like(self.tokens)
        for start, end in pairwise(self.bounds):
            order = np.argsort(token_frequencies[start:end], kind="stable")
            sorted_tokens[start:end] = self.tokens[start:end][order]
        max_distance = 1 - threshold
        max_unmatched = self.sizes * max_distance.numerator // max_distance.denominator
        in_prefix = arrays.positions_within_rows(self.bounds) <= np.repeat(
            max_unmatched, self.sizes
        )
        return arrays.to_list_array(
            sorted_tokens[in_prefix], arrays.filter_offsets(in_prefix, self.bounds)
        )

    def bitmaps(self, widths: np.ndarray) -> np.ndarray:
        """Return the concatenated bitmap bytes. Widths are in bits and must be powers of two >= 64."""
        starts = arrays.sizes_to_offsets(widths)
        bit_indices = self.tokens >> SLOT_BITS & np.repeat(widths - 1, self.sizes)
        bits = np.zeros(starts[-1], bool)
        bits[np.repeat(starts[:-1], self.sizes) + bit_indices] = True
        return np.packbits(bits)

    def signatures(self) -> pa.Array:
        """Return each set's bitmap at its band's width. OR-ing the halves folds it down one band."""
        bands = np.maximum(np.frexp(self.sizes - 1)[1], MIN_BAND).astype(np.int64)
        widths = 2 << bands
        return arrays.to_binary_array(
            self.bitmaps(widths), arrays.sizes_to_offsets(widths // 8)
        )

    def exact_bitmaps(self) -> np.ndarray:
        """Return one row of 64-bit words per set, with a dedicated bit for each shared token."""
        _, inverse, counts = np.unique(
            self.tokens, return_inverse=True, return_counts=True
        )
        is_shared = (counts > 1)[inverse]
        bit_indices = (np.cumsum(counts > 1) - 1)[inverse[is_shared]].astype(np.uint64)
        bitmaps = np.zeros(
            (len(self.sizes), np.count_nonzero(counts > 1) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            bitmaps,
            (arrays.row_indices(self.bounds)[is_shared], bit_indices >> 6),
            1 << (bit_indices & 63),
        )
        return bitmaps
