"""Sequence packing using shortest-pack-first histogram packing (Krell et al., 2021).

Documents are split into chunks no longer than one sequence. The packing plan is a count of
patterns computed from the chunk length histogram alone, so its cost depends on the sequence length
rather than the corpus size. Chunks and slots are then sorted by length and matched by rank.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    posexplode,
    rpad,
    struct,
    when,
)
from tokenizers import Tokenizer

from eventferry.llm import arrays
from eventferry.llm.batches import (
    ID_COLUMNS,
    map_texts,
    named,
    pack_columns,
    unpack_columns,
)
from eventferry.llm.shipping import cache_per_worker
from eventferry.llm.token_ids import ID_TYPE, WordwiseEncoder, unpack_ids_to_numpy
from eventferry.operators.ordering import with_sequence
from eventferry.sources.folders import materialize

SEQUENCE_LENGTH = 2048

# The layout of one sequence, as ordered (chunk length, chunk count) pairs.
Pattern = tuple[tuple[int, int], ...]

_SLOT_COLUMNS = (
    "length",
    "repeats",
    "first_offset",
    "first_sequence",
    "first_rank",
    "end_rank",
)


def _encoder(definition: bytes) -> WordwiseEncoder:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    return WordwiseEncoder(tokenizer)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    text: str = "text",
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into full-length chunks plus a remainder.

    Each chunk has its packed ``ids`` and its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens. A null or empty text produces one chunk containing only ``end_id``.
    Special token strings are encoded as plain text. The tokenizer must split at the end of each
    word (see ``WordwiseEncoder``).
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, _encoder, Path(tokenizer_path).read_bytes()
    )
    end_bytes = np.array(end_id, ID_TYPE).tobytes()

    def chunk_batch(texts: pa.Array) -> dict:
        encoded = pc.binary_join_element_wise(
            get_encoder().encode(texts), end_bytes, b""
        )
        ids, bounds = unpack_ids_to_numpy(encoded)
        chunk_bounds = arrays.sizes_to_offsets(-(-np.diff(bounds) // sequence_length))
        starts = (
            bounds[arrays.row_indices(chunk_bounds)]
            + arrays.positions_within_rows(chunk_bounds) * sequence_length
        )
        chunks = arrays.to_binary_array(ids, np.append(starts, len(ids)))
        return {
            "doc_tokens": np.diff(bounds),
            "pieces": arrays.to_list_array(chunks, chunk_bounds),
        }

    output_schema = "doc_tokens bigint, pieces array<binary>"
    tokenized = map_texts(pack_columns(docs, text, keep), chunk_batch, output_schema)
    chunks = tokenized.select(
        "row", "doc_tokens", posexplode("pieces").alias("number", "ids")
    )
    start = col("number").cast("bigint") * sequence_length
    length = least(col("doc_tokens") - start, lit(sequence_length))
    return unpack_columns(
        chunks, start.alias("start"), length.alias("length"), "ids", "doc_tokens"
    )


def plan_patterns(
    histogram: Mapping[int, int], sequence_length: int
) -> Counter[Pattern]:
    """Return the number of sequences per pattern used to pack the chunks in ``histogram``.

    Chunks are placed longest first into the patterns with the most remaining capacity. New
    sequences are opened only when no existing one has room. Each length adds at most three patterns.
    """
    by_capacity: defaultdict[int, Counter[Pattern]] = defaultdict(Counter)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and (capacity := max(by_capacity, default=0)) >= length:
            pattern, n_sequences = by_capacity[capacity].popitem()
            n_placed = min(n_sequences, remaining)
            if n_placed < n_sequences:
                by_capacity[capacity][pattern] = n_sequences - n_placed
            if not by_capacity[capacity]:
                del by_capacity[capacity]
            by_capacity[capacity - length][_extend_pattern(pattern, length)] += n_placed
            remaining -= n_placed
        max_repeats = sequence_length // length
        for repeats, n_sequences in (
            (max_repeats, remaining // max_repeats),
            (remaining % max_repeats, 1),
        ):
            if repeats and n_sequences:
                by_capacity[sequence_length - repeats * length][
                    ((length, repeats),)
                ] += n_sequences
    return Counter(
        {pattern: n for bucket in by_capacity.values() for pattern, n in bucket.items()}
    )


def _extend_pattern(pattern: Pattern, length: int) -> Pattern:
    last_length, repeats = pattern[-1]
    return (
        (*pattern[:-1], (last_length, repeats + 1))
        if last_length == length
        else (*pattern, (length, 1))
    )


def _build_slot_table(patterns: Counter[Pattern]) -> pa.Table:
    """Build one row per pattern and chunk length, with the range of chunk ranks assigned to it.

    Each pattern has fewer than ``sqrt(2 * sequence_length)`` distinct lengths, which bounds the
    table size.
    """
    runs, first_sequence = [], 0
    for pattern, n_sequences in sorted(patterns.items(), reverse=True):
        offset = 0
        for length, repeats in pattern:
            runs.append(
                (length, repeats, offset, first_sequence, repeats * n_sequences)
            )
            offset += length * repeats
        first_sequence += n_sequences
    *columns, chunk_counts = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    ranks = arrays.sizes_to_offsets(chunk_counts)
    return pa.table([*columns, ranks[:-1], ranks[1:]], names=_SLOT_COLUMNS)


def assign_chunks_to_sequences(
    chunks: DataFrame,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    order_by: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Add a contiguous, zero-based ``sequence_id`` and each chunk's ``offset`` in that sequence.

    Chunks of equal ``length`` are ranked by ``order_by`` in a distributed sort, which stays
    parallel even when lengths are heavily skewed. Ties get distinct slots in arbitrary order.
    Raises ``ValueError`` if any length is null or outside 1 to ``sequence_length``.
    """
    rows = chunks.select(
        struct(*map(named, chunks.columns)).alias("row"),
        struct(*map(named, order_by)).alias("order"),
        "length",
    )
    rows = materialize(rows, "pieces")
    valid_length = when(col("length").between(1, sequence_length), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {sequence_length} tokens long"
        )
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, sequence_length))
    )
    ranked = with_sequence(rows, "rank", ["length", "order"])
    assigned_chunks = ranked.join(broadcast(slots), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return unpack_columns(
        assigned_chunks,
        expr("first_sequence + (rank - first_rank) DIV repeats").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % repeats * length").alias("offset"),
    )


def padded_length(n_tokens: Column, sequence_length: int = SEQUENCE_LENGTH) -> Column:
    """Return ``n_tokens`` if it is a power of two, otherwise the full ``sequence_length``."""
    return when(bit_count(n_tokens) == 1, n_tokens).otherwise(sequence_length)


def build_sequences(
    assigned_chunks: DataFrame,
    *,
    pad_id: int = 0,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Build one row per sequence with packed, padded ``ids``, ``n_tokens`` and chunk ``offsets``."""
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    n_bytes = (
        padded_length(col("n_tokens"), sequence_length).cast("int") * ID_TYPE.itemsize
    )
    ids = rpad(concatenated_ids, n_bytes, lit(np.array(pad_id, ID_TYPE).tobytes()))
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )
