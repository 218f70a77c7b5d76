"""Character-level Markov models of random strings and identifiers, and their training samples."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    format_string,
    get,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    stack,
    substr,
    translate,
    trim,
    unhex,
    upper,
    xxhash64,
)

from eventferry.llm import arrays
from eventferry.llm.batches import sanitize_text

MAX_SAMPLES = 40_000
SAMPLE_DOCUMENTS = 1_000

# Common words in source code identifiers, for corpora that contain little code.
CODE_WORDS = """
    abstract access account adapter add address api application array async auth back background
    base block buffer build button cache callback check class client code column command component
    config connection content context controller convert count create current data database debug
    default delete device directory display document download element enable error event exception
    execute export factory field file filter find format function get global group handler header
    helper http image impl import index init input instance interface item job json key layout
    length library line link list load local log main manager map max message method model module
    name network next node number object option output package page param parse path policy private
    process project property provider public query queue read remove request resource response
    result row schema search server service session set size source start status storage stream
    string system table target task template test text thread timeout type update url user util
    validate value version view window worker write
""".split()

# The model alphabet, grouped by character class. The last class represents all other characters
# and also serves as start-of-string padding.
_CHAR_CLASSES = ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ")
_CHAR_CLASSES += (string.digits, "_-/.", "+=", " ")
_ALPHABET = "".join(_CHAR_CLASSES)
_SYMBOL_OF_BYTE = np.array(
    [_ALPHABET.find(chr(byte)) % len(_ALPHABET) for byte in range(256)]
)
_START_PADDING = "  "
# Each context is smoothed with this many pseudo-counts from the next shorter context.
_PSEUDO_COUNTS = 20
# Interpolation weight of the character-class model, so that words from languages missing from the
# training samples are still scored as words.
_CLASS_WEIGHT = 0.3


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios (random vs. ordinary) for each character given the previous two."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> Self:
        """Train both models on all rows of ``token`` and the boolean label ``is_random``.

        Spark counts the trigrams, which the alphabet limits to about a third of a million. Rows
        containing a null are ignored. With no rows, every log ratio is 0.
        """
        normalized = regexp_replace("token", r"[^A-Za-z0-9_/.+=-]", " ")
        trigrams = regexp_extract_all(
            concat(lit(_START_PADDING), normalized), lit("(?=(...))")
        )
        transitions = samples.select("is_random", explode(trigrams).alias("triple"))
        counts = transitions.groupBy("triple").agg(
            count_if("is_random").alias("random"),
            count_if(~col("is_random")).alias("ordinary"),
        )
        table = counts.toArrow()
        trigram_bytes, _ = arrays.to_byte_buffer(
            table["triple"].cast(pa.string()).combine_chunks()
        )
        indices = tuple(_SYMBOL_OF_BYTE[trigram_bytes].reshape(-1, 3).T)
        p_random, p_ordinary = (
            _smoothed_probabilities(indices, table[name])
            for name in ("random", "ordinary")
        )
        return cls(np.log2(p_random / p_ordinary).astype(np.float32))

    def bits(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's log-likelihood ratio in bits; positive means more likely random."""
        data, offsets = arrays.to_byte_buffer(
            pc.binary_join_element_wise(_START_PADDING, tokens, "")
        )
        symbols = _SYMBOL_OF_BYTE[data]
        ratios = self.log_ratios[
            np.roll(symbols, 2), np.roll(symbols, 1), symbols
        ].astype(float)
        ratios[arrays.positions_within_rows(offsets) < len(_START_PADDING)] = 0
        return arrays.reduce_rows(np.add, ratios, offsets)


def _smoothed_probabilities(
    indices: tuple[np.ndarray, ...], observed_counts: pa.ChunkedArray
) -> np.ndarray:
    counts = np.zeros((len(_ALPHABET),) * 3)
    counts[indices] = observed_counts.to_numpy()
    class_sizes = np.array([len(chars) for chars in _CHAR_CLASSES])
    class_offsets = arrays.sizes_to_offsets(class_sizes)
    class_counts = counts
    class_ids = arrays.row_indices(class_offsets)
    for axis in range(3):
        class_counts = np.add.reduceat(class_counts, class_offsets[:-1], axis)
    class_probs = (
        _interpolate_probabilities(class_counts)[
            np.ix_(class_ids, class_ids, class_ids)
        ]
        / class_sizes[class_ids]
    )
    return (1 - _CLASS_WEIGHT) * _interpolate_probabilities(
        counts
    ) + _CLASS_WEIGHT * class_probs


def _interpolate_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return probabilities of the last axis given the others, backing off to shorter contexts."""
    backoff_probs = (
        _interpolate_probabilities(counts.sum(0))
        if counts.ndim > 1
        else 1 / len(counts)
    )
    return (counts + _PSEUDO_COUNTS * backoff_probs) / (
        counts.sum(-1, keepdims=True) + _PSEUDO_COUNTS
    )


def generate_labelled_samples(
    docs: DataFrame,
    *,
    text: str = "text",
    max_samples: int = MAX_SAMPLES,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Generate up to ``max_samples`` labelled tokens for training without reviewed findings.

    The ordinary half consists of phrases formatted as identifiers and paths. The phrases come from
    about ``sample_documents`` texts and from ``CODE_WORDS``. The random half encodes the phrases'
    hashes in the alphabets used by secret keys, so the model contains no real secrets.
    """
    sanitized = sanitize_text(text)
    sampled_docs = docs.filter(
        pmod(xxhash64(sanitized), max(docs.count(), 1)) < sample_documents
    )
    word_runs = regexp_extract_all(
        lower(sanitized), lit(r"\b(?:[a-z]{1,30}\b ?){1,3}"), 0
    )
    corpus_phrases = sampled_docs.select(explode(word_runs).alias("run")).select(
        trim("run").alias("phrase")
    )
    code_words = [_choose_by_hash(lit(CODE_WORDS), col("id"), lit(i)) for i in range(3)]
    code_phrases = docs.sparkSession.range(max_samples // 8).select(
        concat_ws(" ", *code_words)
    )
    sampled_phrases = (
        corpus_phrases.distinct()
        .orderBy(xxhash64("phrase"))
        .limit(3 * max_samples // 8)
    )
    phrase = col("phrase")
    samples = stack(
        lit(2),
        _generate_identifier(phrase),
        lit(False),
        _random_string(phrase),
        lit(True),
    )
    return sampled_phrases.union(code_phrases).select(
        samples.alias("token", "is_random")
    )


def _choose_by_hash(choices: Column, *keys: Column) -> Column:
    return get(choices, pmod(F.hash(*keys), size(choices)))


def _generate_identifier(phrase: Column) -> Column:
    joined = replace(phrase, lit(" "))
    pascal_case = replace(initcap(phrase), lit(" "))
    delimited = [replace(phrase, lit(" "), lit(separator)) for separator in "_-/"]
    camel_case = concat(left(joined, lit(1)), substr(pascal_case, lit(2)))
    styles = array(
        joined, pascal_case, camel_case, *delimited, upper(joined), upper(delimited[0])
    )
    number = pmod(xxhash64(phrase), 40)
    numeric_suffixes = [format_string(fmt, number) for fmt in ("%d", "_v%d", "-20%02d")]
    suffixes = array(*numeric_suffixes, *[lit("")] * 9)
    return concat(
        _choose_by_hash(styles, phrase),
        _choose_by_hash(suffixes, phrase, lit("ending")),
    )


def _random_string(phrase: Column) -> Column:
    hex_digest = sha2(phrase, 224)
    base64_digest = base64(unhex(hex_digest))
    alphanumeric = translate(base64_digest, "+/=", "")
    url_safe = translate(base64_digest, "+/=", "-_")
    case_variants = [upper(hex_digest), upper(alphanumeric), lower(alphanumeric)]
    return _choose_by_hash(
        array(hex_digest, base64_digest, alphanumeric, url_safe, *case_variants), phrase
    )
