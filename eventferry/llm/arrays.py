"""Helpers for ragged arrays within a task, stored as flat values plus row ``offsets``."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the row offsets of a string or binary array without nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values into a single binary value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def filter_offsets(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the row offsets after filtering the values by ``mask``."""
    return np.searchsorted(np.flatnonzero(mask), offsets)


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_within_rows(offsets: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def count_true_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.diff(filter_offsets(mask, offsets))


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row's values with ``ufunc``, returning 0 for empty rows."""
    result = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.diff(offsets) > 0
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def byte_lookup_table(chars: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte, that is true for these ASCII characters."""
    return np.isin(np.arange(256), list(chars.encode("ascii")))


def to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    """Convert a bit-packed Arrow boolean array to a NumPy mask."""
    return booleans.to_numpy(zero_copy_only=False)


def lookup_indices(values: pa.Array, keys: pa.Array) -> np.ndarray:
    """Return each key's index in ``values``, or -1 if absent. Expects a few distinct ``keys``."""
    # Build the hash table on ``keys``, the smaller side.
    matches = pc.index_in(values, value_set=keys)
    result = np.full(len(keys), -1)
    result[matches.drop_null().to_numpy()] = np.flatnonzero(
        to_numpy_mask(matches.is_valid())
    )
    return result


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace (space, U+0009 to U+000D) and return the words and row offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    return tokens.values.filter(non_empty), filter_offsets(
        non_empty, tokens.offsets.to_numpy()
    )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words: ``codes`` index a ``vocabulary``, so each word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split the texts with ``split_words`` and dictionary-encode the words."""
        words, offsets = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def remaining(self) -> np.ndarray:
        """Count the words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.codes)
        )

    def window_sums(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of vocabulary ``values`` over the window starting at each word.

        A window has one word per weight and is truncated at the end of a text.
        """
        word_values = values[self.codes]
        remaining = self.remaining()
        sums = word_values * weights[0]
        for step, weight in enumerate(weights[1:], 1):
            sums[:-step] += word_values[step:] * weight * (remaining[:-step] > step)
        return sums

    def window_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the window starting at each word, deterministic across tasks."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        odd_weights = [xxh3_64_intdigest(b"", seed=step) | 1 for step in range(width)]
        return self.window_sums(hashes, np.array(odd_weights, np.uint64))
