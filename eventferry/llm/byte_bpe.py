"""Byte-level BPE encoding and decoding with the tokenizers library, using a token rank file.

The library merges characters, so every byte is first mapped to one printable character. Decoding
maps them back. A token may contain a partial character; offsets and decoded text account for this.
"""

import base64
import codecs
from collections.abc import Sequence
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, struct
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from eventferry.llm import arrays
from eventferry.llm.batches import (
    BATCH_BYTES,
    ID_COLUMNS,
    map_texts,
    named,
    pack_columns,
    unpack_columns,
)
from eventferry.llm.shipping import cache_per_worker
from eventferry.llm.token_ids import WordwiseEncoder, unpack_ids_to_numpy

# Pre-tokenizes into contractions, letters, digits, symbols and whitespace. Merges never span matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def build_byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, else to the next unused one from U+0100."""
    fallback_chars = map(chr, count(0x100))
    latin1_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in latin1_chars
    ]


class ByteCodec:
    """Byte-level BPE codec that applies the merge producing the lowest-ranked token first."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        byte_to_char = build_byte_alphabet()
        vocabulary = {
            "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        merges = [
            (token[:split_index], token[split_index:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for split_index in range(1, len(token))
            if token[:split_index] in vocabulary and token[split_index:] in vocabulary
        ]
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(pattern), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self._encoder = WordwiseEncoder(tokenizer)

        char_to_byte = {char: byte for byte, char in enumerate(byte_to_char)}
        # The extra entry after the last rank is the fallback for out-of-vocabulary ids.
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (
            max(vocabulary.values()) + 2
        )
        for token, rank in vocabulary.items():
            token_bytes[rank] = bytes(map(char_to_byte.get, token))
        self._spellings = pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        return self._encoder.encode(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        token_ids, row_offsets = unpack_ids_to_numpy(ids)
        tokens = self._spellings.take(np.minimum(token_ids, len(self._spellings) - 1))
        data, token_offsets = arrays.to_byte_buffer(tokens)
        return arrays.to_binary_array(data, token_offsets[row_offsets])

    def offsets(self, ids: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each token's start and end in code points. Tokens sharing a character overlap."""
        token_ids, row_offsets = unpack_ids_to_numpy(ids)
        data, vocab_offsets = arrays.to_byte_buffer(self._spellings)
        is_char_start = data & 0xC0 != 0x80
        char_offsets = arrays.sizes_to_offsets(
            arrays.count_true_per_row(is_char_start, vocab_offsets)[token_ids]
        )
        text_start = np.repeat(char_offsets[row_offsets[:-1]], np.diff(row_offsets))
        starts = (
            char_offsets[:-1]
            - text_start
            - (~is_char_start[vocab_offsets[:-1]])[token_ids]
        )
        ends = char_offsets[1:] - text_start
        return tuple(
            arrays.to_list_array(positions.astype(np.int32), row_offsets)
            for positions in (starts, ends)
        )


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    *,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
    text: str = "text",
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Tokenize each text into packed ``ids``, ``n_tokens``, and token ``starts`` and ``ends``.

    ``ranks_path`` is a file with one base64 token and its rank per line. ``pattern`` must not match
    across the end of a word (see ``WordwiseEncoder``). Special tokens are treated as ordinary text,
    and null or empty text produces no ids. With ``round_trip``, the same task also decodes the ids
    into the binary column ``decoded``. No shuffle is required.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, ByteCodec, Path(ranks_path).read_bytes(), pattern
    )
    output_ddl = "ids binary, n_tokens bigint, starts array<int>, ends array<int>"

    def encode(texts: pa.Array) -> dict:
        codec = get_codec()
        ids = codec.encode(texts)
        starts, ends = codec.offsets(ids)
        return {
            "ids": ids,
            "n_tokens": pc.list_value_length(starts).cast(pa.int64()),
            "starts": starts,
            "ends": ends,
            "decoded": codec.decode(ids) if round_trip else None,
        }

    output_ddl += ", decoded binary" if round_trip else ""
    encoded_df = map_texts(
        pack_columns(docs, text, keep), encode, output_ddl, BATCH_BYTES
    )
    return unpack_columns(encoded_df, *encoded_df.drop("row").columns)


def decode_ids(
    df: DataFrame,
    ranks_path: str,
    *,
    ids: str = "ids",
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Decode packed ids to ``decoded`` bytes, then split those into ``head``, ``text`` and ``tail``.

    A slice of a longer token sequence may start or end mid-character. ``head`` and ``tail`` hold
    those bytes, so one row's tail and the next row's head form the complete character. Null ids are
    treated as empty. Out-of-vocabulary ids and other invalid sequences decode to U+FFFD.
    """
    get_codec = cache_per_worker(
        df.sparkSession, ByteCodec, Path(ranks_path).read_bytes()
    )

    def decode(packed_ids: pa.Array) -> dict:
        decoded = get_codec().decode(packed_ids)
        heads, texts, tails = zip(*map(_decode_partial_utf8, decoded.to_pylist()))
        return {"decoded": decoded, "head": heads, "text": texts, "tail": tails}

    packed_df = df.select(
        struct(*map(named, keep)).alias("row"),
        coalesce(named(ids), lit(b"")).alias("text"),
    )
    decoded_df = map_texts(
        packed_df, decode, "decoded binary, head binary, text string, tail binary"
    )
    return unpack_columns(decoded_df, "decoded", "head", "text", "tail")


def _decode_partial_utf8(data: bytes) -> tuple[bytes, str, bytes]:
    head_length = len(data[:3]) - len(data[:3].lstrip(_CONTINUATION_BYTES))
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    text = decoder.decode(data[head_length:])
    return data[:head_length], text, decoder.getstate()[0]
