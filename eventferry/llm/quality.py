"""Document quality filtering based on line classification.

A conditional random field labels each line as content or boilerplate, using neighbouring lines as
context. A document is kept if it meets the word count, repetition and content share thresholds.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, xxhash64

from eventferry.llm import arrays
from eventferry.llm.batches import ID_COLUMNS, map_texts, pack_columns, unpack_columns
from eventferry.llm.chain_model import LinearChainModel
from eventferry.llm.labels import sample_labelled_texts
from eventferry.llm.line_features import FEATURES, LineFeatures

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
MAX_TRAINING_CHAINS = 3_000
CHAIN_LINES = 64

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_training_chains: int = MAX_TRAINING_CHAINS,
    id_column: str = "doc_id",
    text: str = "text",
) -> LinearChainModel:
    """Train a line classifier from document-level labels, where 1 means good quality.

    Notices and duplicate lines are labelled as boilerplate. So are lines from low-quality
    documents, unless an initial per-line model classifies them as content. Documents are split into
    chains of ``CHAIN_LINES`` lines, and at most ``max_training_chains`` are sampled by hash.
    Duplicate rows count once. With no labels, the model classifies every line as content.
    To train on hand-labelled lines, call ``LinearChainModel.fit`` directly.
    """

    def split_into_chains(texts: pa.Array) -> dict:
        lines = LineFeatures.of(texts)
        is_chain_start = arrays.positions_within_rows(lines.bounds) % CHAIN_LINES == 0
        chain_bounds = np.append(np.flatnonzero(is_chain_start), len(is_chain_start))
        chains = arrays.to_list_array(
            lines.features.ravel(), chain_bounds * len(FEATURES)
        )
        return {
            "chains": arrays.to_list_array(
                chains, arrays.filter_offsets(is_chain_start, lines.bounds)
            )
        }

    sample = sample_labelled_texts(
        docs, labels, label, max_training_chains, id_column=id_column, text=text
    )
    chains = map_texts(sample, split_into_chains, "chains array<array<double>>").select(
        "label", "draw", posexplode("chains").alias("number", "chain")
    )
    shuffled = chains.distinct().orderBy(xxhash64("draw", "number"))
    table = shuffled.limit(max_training_chains).toArrow()
    sampled_chains = table["chain"].combine_chunks()
    sizes = sampled_chains.value_lengths().to_numpy() // len(FEATURES)
    features = sampled_chains.flatten().to_numpy().reshape(-1, len(FEATURES))
    is_boilerplate = features[
        :, [FEATURES.index("notice"), FEATURES.index("duplicate")]
    ].any(1)
    in_good_doc = np.repeat(table["label"].to_numpy() == 1, sizes)
    per_line_bounds = np.arange(len(features) + 1)
    per_line_model = LinearChainModel.fit(
        features, (in_good_doc & ~is_boilerplate).astype(int), per_line_bounds
    )
    is_content = (
        in_good_doc | per_line_model.decode(features, per_line_bounds)
    ) & ~is_boilerplate
    return LinearChainModel.fit(
        features, is_content.astype(int), arrays.sizes_to_offsets(sizes)
    )


def evaluate_quality(
    docs: DataFrame,
    model: LinearChainModel,
    *,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
    min_content_share: float = MIN_CONTENT_SHARE,
    text: str = "text",
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return the ``COUNTS``, ``base_failed``, ``kept`` and line classification results per row.

    ``n_repeat_words`` counts the words covered by 5-grams that occur more than once in the text.
    ``base_failed`` flags too few words or too much repetition. ``content_share`` is the fraction of
    word characters in content lines, and ``boilerplate_lines`` lists the other lines' zero-based
    indices. A text with no words has all-zero counts and fails. Does not trigger a shuffle.
    """

    def compute_metrics(texts: pa.Array) -> dict:
        lines = LineFeatures.of(texts)
        is_content = model.decode(lines.features, lines.bounds)
        content_chars = arrays.reduce_rows(
            np.add, lines.word_chars * is_content, lines.bounds
        )
        boilerplate_lines = arrays.to_list_array(
            lines.numbers[~is_content], arrays.filter_offsets(~is_content, lines.bounds)
        )
        share = content_chars / np.maximum(lines.counts["word_chars"], 1)
        return {
            **lines.counts,
            "content_share": share,
            "boilerplate_lines": boilerplate_lines,
        }

    output_fields = [f"{name} bigint" for name in COUNTS]
    output_fields += ["content_share double", "boilerplate_lines array<bigint>"]
    metrics = map_texts(
        pack_columns(docs, text, keep), compute_metrics, ", ".join(output_fields)
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    passes_filter = ~base_failed & (col("content_share") >= min_content_share)
    flag_columns = (base_failed.alias("base_failed"), passes_filter.alias("kept"))
    return unpack_columns(
        metrics, *COUNTS, *flag_columns, "content_share", "boilerplate_lines"
    )
