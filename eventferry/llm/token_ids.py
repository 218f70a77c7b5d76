"""Tokenize Arrow batches into token ids packed as little-endian unsigned 32-bit integers.

Training data loaders memory-map this format, and Spark can hash and slice it as binary data.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    regexp_extract_all,
    substring,
    transform,
)
from tokenizers import Tokenizer

from eventferry.llm import arrays

ID_TYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Cache size limit: about two million words and their token ids.
MEMO_BYTES = 64 << 20
WORDS_PER_CALL = 4096

_ASCII_SPACE = arrays.byte_lookup_table(" \t\n\v\f\r")
# The last two UTF-8 bytes of each non-ASCII whitespace character. The highest is U+3000.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in map(chr, range(0x80, 0x3001))
    if char.isspace()
]


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR]) / name)


def unpack_ids(ids: Column) -> Column:
    """Decode packed token ids into an array of integers."""

    def parse_id(hex_digits: Column) -> Column:
        big_endian = concat(
            *(substring(hex_digits, start, 2) for start in (7, 5, 3, 1))
        )
        return conv(big_endian, 16, 10).cast("bigint")

    return transform(regexp_extract_all(F.hex(ids), lit(".{8}"), 0), parse_id)


def unpack_ids_to_numpy(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed token ids into a flat NumPy array and its row offsets."""
    data, offsets = arrays.to_byte_buffer(ids)
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError("packed ids take four bytes each")
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


class WordwiseEncoder:
    """Runs a tokenizer once per distinct word rather than once per occurrence.

    Texts are split wherever ASCII whitespace follows a non-whitespace character. The ids match
    those from encoding the full text as long as the tokenizer also splits at these positions, as
    byte-level and end-of-word BPE tokenizers do.
    """

    def __init__(self, tokenizer: Tokenizer):
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._memo = pa.table(dict.fromkeys(["word", "ids"], pa.array([], pa.binary())))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, without special tokens."""
        data, text_offsets = arrays.to_byte_buffer(texts)
        split_offsets = _find_split_offsets(data, text_offsets)
        words = arrays.to_binary_array(data, split_offsets).dictionary_encode()
        ids, id_offsets = arrays.to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return arrays.to_binary_array(
            ids, id_offsets[np.searchsorted(split_offsets, text_offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of distinct words, tokenizing only cache misses.

        The cache grows by appending chunks and is never copied in full.
        """
        matches = pc.index_in(self._memo["word"], value_set=words)
        hit_indices = matches.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(matches.is_valid())
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        word_batches = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        new_ids = pa.chunked_array(
            map(self._tokenize, word_batches), pa.binary()
        ).combine_chunks()
        # Evict the newest entries, since frequent words tend to be cached first.
        if self._memo.nbytes > MEMO_BYTES:
            self._memo = self._memo[: len(self._memo) * 3 // 4]
        self._memo = pa.concat_tables(
            [self._memo, pa.table({"word": new_words, "ids": new_ids})]
        )
        ids = pa.concat_arrays([*cached_ids.chunks, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        word_strings = words.cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(
            word_strings, add_special_tokens=False
        )
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return arrays.to_binary_array(
            ids.values.to_numpy().astype(ID_TYPE), ids.offsets.to_numpy()
        )


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text boundaries and word ends."""
    is_space = _ASCII_SPACE[data]
    word_ends = np.flatnonzero(is_space[2:] & ~is_space[1:-1]) + 2
    suffixes = data[word_ends - 2].astype(np.uint16) << 8 | data[word_ends - 1]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[word_ends[~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = True
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
