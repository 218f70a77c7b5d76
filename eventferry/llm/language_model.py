"""Score texts with a byte-level language model trained on the corpus by context-tree weighting.

Each text is tokenized into words, with ASCII letters lowercased, followed by one end token. The
byte model encodes the words joined by single spaces, with LF as the end token. A smoothed unigram
model over the same tokens serves as the baseline.

Both models are tables that grow with the corpus and stay distributed. Only a fixed number of their
most frequent entries are broadcast to the scoring tasks. The rest are looked up with a join, which
therefore has no hot keys. No text is shuffled.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from eventferry.llm import arrays
from eventferry.llm.batches import (
    ID_COLUMNS,
    Batches,
    map_batches,
    map_texts,
    pack_columns,
    slice_batches,
    unpack_columns,
)
from eventferry.llm.context_trees import MAX_DEPTH, gram_log_probabilities
from eventferry.sources.folders import materialize

DEPTH = 4
SMOOTHING = 0.1
# Broadcast limits for scoring tasks: 16 MiB of n-grams and at most 22 MiB of words.
FREQUENT_GRAMS = 1 << 20
FREQUENT_WORDS = 1 << 19
FREQUENT_WORD_BYTES = 32

_END_MARKER = "\n"


def _extract_ngrams(
    words: pa.Array, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per encoded byte, and row offsets. End markers left-pad each text."""
    joined = pc.binary_join(arrays.to_list_array(words, offsets), " ")
    data, padded_offsets = arrays.to_byte_buffer(
        pc.binary_join_element_wise(_END_MARKER * depth, joined, _END_MARKER, "")
    )
    ngrams = np.zeros(len(data), np.int64)
    for lag in reversed(range(depth + 1)):
        ngrams <<= 8
        ngrams[lag:] |= data[: len(data) - lag]
    is_encoded = np.ones(len(data), bool)
    is_encoded[padded_offsets[:-1, None] + np.arange(depth)] = False
    return ngrams[is_encoded], padded_offsets - depth * np.arange(len(padded_offsets))


def _count(df: DataFrame, depth: int) -> DataFrame:
    """Count each ``word`` and ``gram`` in training texts (``count``) and all texts (``uses``)."""

    def count_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            for training in (True, False):
                texts = batch["text"].filter(pc.equal(batch["training"], training))
                if not len(texts):
                    continue
                words, offsets = arrays.split_words(
                    pc.ascii_lower(texts.cast(pa.string()))
                )
                tokens = pa.concat_arrays([words, pa.repeat(_END_MARKER, len(texts))])
                word, counts = tokens.value_counts().flatten()
                yield build_batch(
                    word, pa.nulls(len(word), pa.int64()), counts.to_numpy(), training
                )
                ngram, counts = np.unique(
                    _extract_ngrams(words, offsets, depth)[0], return_counts=True
                )
                yield build_batch(
                    pa.nulls(len(ngram), pa.string()), pa.array(ngram), counts, training
                )

    def build_batch(
        word: pa.Array, ngram: pa.Array, counts: np.ndarray, training: bool
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"word": word, "gram": ngram, "count": counts * training, "uses": counts}
        )

    schema = "word string, gram bigint, count bigint, uses bigint"
    partial_counts = map_batches(
        df.select("text", "training"), count_batches, schema
    ).groupBy("word", "gram")
    return partial_counts.agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )


def _select_most_frequent(entries: DataFrame, limit: int) -> DataFrame:
    """Filter on the lowest power-of-two ``uses`` cutoff that leaves at most ``limit`` entries."""
    magnitude = length(F.bin("uses"))
    running_total = 0
    for bit_length, count in sorted(
        entries.groupBy(magnitude).count().collect(), reverse=True
    ):
        running_total += count
        if running_total > limit:
            return entries.filter(magnitude > bit_length)
    return entries


def _score_frequent(
    df: DataFrame, words: DataFrame, ngrams: DataFrame, depth: int
) -> DataFrame:
    """Compute each text's partial scores from the given words and n-grams, listing the misses."""
    tables = (words.select("word", "count"), ngrams.select("gram", "log10"))
    broadcast_tables = df.sparkSession.sparkContext.broadcast(
        [table.toArrow() for table in tables]
    )

    def score_batch(texts: pa.Array) -> dict:
        word_table, ngram_table = broadcast_tables.value
        batch_words, word_offsets = arrays.split_words(pc.ascii_lower(texts))
        batch_ngrams, ngram_offsets = _extract_ngrams(batch_words, word_offsets, depth)
        counts, rare_words = _lookup_values(
            batch_words, word_offsets, *word_table.columns
        )
        log_probs, rare_ngrams = _lookup_values(
            pa.array(batch_ngrams), ngram_offsets, *ngram_table.columns
        )
        log_weights = np.nan_to_num(np.log10(counts + SMOOTHING), copy=False)
        return {
            "n_words": np.diff(word_offsets),
            "n_bytes": np.diff(ngram_offsets),
            "n_known": arrays.count_true_per_row(counts > 0, word_offsets),
            "log_weight": arrays.reduce_rows(np.add, log_weights, word_offsets),
            "score": arrays.reduce_rows(
                np.add, np.nan_to_num(log_probs, copy=False), ngram_offsets
            ),
            "rare_words": rare_words,
            "rare_grams": rare_ngrams,
        }

    output_schema = (
        "n_words bigint, n_bytes bigint, n_known bigint, log_weight double, score double, "
        "rare_words array<string>, rare_grams array<bigint>"
    )
    return map_texts(df.drop("training"), score_batch, output_schema)


def _lookup_values(
    query_keys: pa.Array,
    offsets: np.ndarray,
    keys: pa.ChunkedArray,
    values: pa.ChunkedArray,
) -> tuple[np.ndarray, pa.Array]:
    """Return the value for each query key (NaN if missing) and each row's list of missing keys."""
    encoded = query_keys.dictionary_encode()
    indices = arrays.lookup_indices(keys, encoded.dictionary)
    dictionary_values = (
        values.take(pa.array(indices, mask=indices < 0)).to_numpy().astype(float)
    )
    results = dictionary_values[encoded.indices.to_numpy()]
    is_missing = np.isnan(results)
    return results, arrays.to_list_array(
        query_keys.filter(is_missing), arrays.filter_offsets(is_missing, offsets)
    )


def _add_rare_scores(
    scores: DataFrame, words: DataFrame, ngrams: DataFrame
) -> DataFrame:
    """Complete the partial scores by joining the words and n-grams that were not broadcast."""
    scores = materialize(
        scores.withColumn("key", monotonically_increasing_id()), "scores"
    )
    rare_words = scores.select("key", explode("rare_words").alias("word")).join(
        words, "word"
    )
    rare_ngrams = scores.select("key", explode("rare_grams").alias("gram")).join(
        ngrams, "gram"
    )
    word_scores = rare_words.groupBy("key").agg(
        count_if(col("count") > 0).alias("more_n_known"),
        F.sum(log10(col("count") + SMOOTHING)).alias("more_log_weight"),
    )
    ngram_scores = rare_ngrams.groupBy("key").agg(F.sum("log10").alias("more_score"))
    totals = {
        name: col(name) + zeroifnull(f"more_{name}")
        for name in ("n_known", "log_weight", "score")
    }
    return (
        scores.join(word_scores, "key", "left")
        .join(ngram_scores, "key", "left")
        .withColumns(totals)
    )


def score_texts(
    docs: DataFrame,
    training: Column,
    *,
    depth: int = DEPTH,
    text: str = "text",
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Train on the rows where ``training`` is true, then score every row.

    ``score`` is the text's log10 probability under the byte model with contexts of up to ``depth``
    bytes, and ``bits_per_byte`` is its code length per byte. ``base_score`` is its log10
    probability under the unigram model. ``n_known`` counts how many of the text's ``n_tokens``
    occur in the training data, which has ``train_tokens`` tokens in total.

    A null or empty text consists of only the end token. Duplicate rows each count in training.
    Without training rows, every byte costs eight bits.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    packed = pack_columns(docs, text, keep, training=training.eqNullSafe(True))
    counts = materialize(_count(packed, depth), "counts")
    words = counts.filter("word IS NOT NULL").drop("gram")
    ngram_counts = counts.filter("gram IS NOT NULL").drop("word")
    ngrams = materialize(gram_log_probabilities(ngram_counts, depth), "grams")

    short_words = words.filter(octet_length("word") <= FREQUENT_WORD_BYTES)
    frequent = _select_most_frequent(
        short_words, FREQUENT_WORDS
    ), _select_most_frequent(ngrams, FREQUENT_GRAMS)
    scored = _add_rare_scores(_score_frequent(packed, *frequent, depth), words, ngrams)

    train_count = col("count")
    is_end = col("word") == _END_MARKER
    totals = words.agg(
        F.sum(train_count), count_if(train_count > 0), F.sum(when(is_end, train_count))
    ).first()
    train_tokens, vocab_size, end_count = (value or 0 for value in totals)
    n_tokens = col("n_words") + 1
    log_weights = col("log_weight") + math.log10(end_count + SMOOTHING)
    log_total = math.log10(train_tokens + SMOOTHING * (vocab_size + 1))
    return unpack_columns(
        scored,
        n_tokens.alias("n_tokens"),
        (col("n_known") + int(end_count > 0)).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        (log_weights - n_tokens * log_total).alias("base_score"),
        "score",
        (-col("score") * math.log2(10) / col("n_bytes")).alias("bits_per_byte"),
    )
