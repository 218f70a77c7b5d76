"""Extract per-text counts for the quality rules, along with per-line features."""

import string
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventferry.llm import arrays
from eventferry.llm.arrays import EncodedWords

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"
# Phrases that indicate legal notices or page boilerplate, and the word limit for such a line.
NOTICE_PATTERN = (
    r"all rights reserved|copyright|©|licen[sc]ed? under|under the .{0,40}licen[sc]e|cookies"
    r"|privacy policy|terms of (use|service)|subscribe|sign (in|up)|log in|read more|click here"
)
NOTICE_WORDS = 25

FEATURES = (
    "bias",
    "log_words",
    "short",
    "word_length",
    "symbol_rate",
    "capital_rate",
    "digit_rate",
    "exclamation_rate",
    "ends_sentence",
    "stutter_rate",
    "repeat_rate",
    "duplicate",
    "notice",
    "first",
    "last",
)

_SYMBOL = arrays.byte_lookup_table(SYMBOLS)
_CAPITAL = arrays.byte_lookup_table(string.ascii_uppercase)
_DIGIT = arrays.byte_lookup_table(string.digits)
_SENTENCE_END = r"""[.?!。？！]["')”»]?$"""


@dataclass(frozen=True)
class LineFeatures:
    """Features of the non-blank lines in a batch of texts.

    ``counts`` are per text and ``bounds`` holds each text's line offsets; the rest are per line.
    """

    counts: dict[str, np.ndarray]
    bounds: np.ndarray
    numbers: np.ndarray
    word_chars: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split on LF and extract features. Line ``numbers`` start at 0 and count blank lines."""
        raw_lines = pc.split_pattern(texts, "\n")
        raw_offsets = raw_lines.offsets.to_numpy()
        raw_words = EncodedWords.of(raw_lines.values)
        has_words = np.diff(raw_words.bounds) > 0
        lines = raw_lines.values.filter(has_words)
        offsets = arrays.filter_offsets(has_words, raw_offsets)
        words = replace(
            raw_words,
            bounds=arrays.sizes_to_offsets(np.diff(raw_words.bounds)[has_words]),
        )
        data, byte_offsets = arrays.to_byte_buffer(lines)

        word_count = np.diff(words.bounds)
        lengths = pc.utf8_length(words.vocabulary).to_numpy().astype(np.int64)
        word_chars = arrays.reduce_rows(np.add, lengths[words.codes], words.bounds)
        symbol_count = arrays.count_true_per_row(_SYMBOL[data], byte_offsets)
        is_repeated = _in_repeated_window(replace(words, bounds=words.bounds[offsets]))
        repeat_count = arrays.count_true_per_row(is_repeated, words.bounds)
        is_duplicate = _is_duplicate_line(lines, offsets)
        repeats_previous = np.diff(words.codes, prepend=-1) == 0
        repeats_previous[words.bounds[:-1]] = False
        last_words = words.vocabulary.take(words.codes[words.bounds[1:] - 1])
        exclamation_count = arrays.count_true_per_row(data == ord("!"), byte_offsets)
        is_first = arrays.positions_within_rows(offsets) == 0

        features = {
            "bias": np.ones(len(lines)),
            "log_words": np.log(np.minimum(word_count, 200)) / 4,
            "short": word_count <= 3,
            "word_length": np.minimum(word_chars / word_count, 20) / 10,
            "symbol_rate": np.minimum(symbol_count / word_count, 1),
            "capital_rate": arrays.count_true_per_row(_CAPITAL[data], byte_offsets)
            / word_chars,
            "digit_rate": arrays.count_true_per_row(_DIGIT[data], byte_offsets)
            / word_chars,
            "exclamation_rate": np.minimum(exclamation_count / word_count, 1),
            "ends_sentence": arrays.to_numpy_mask(
                pc.match_substring_regex(last_words, _SENTENCE_END)
            ),
            "stutter_rate": arrays.count_true_per_row(repeats_previous, words.bounds)
            / word_count,
            "repeat_rate": repeat_count / word_count,
            "duplicate": is_duplicate,
            "notice": _is_notice(lines, word_count),
            "first": is_first,
            "last": np.roll(is_first, -1),
        }
        line_counts = {
            "n_words": word_count,
            "word_chars": word_chars,
            "n_symbols": symbol_count,
            "n_dup_lines": is_duplicate.astype(np.int64),
            "n_repeat_words": repeat_count,
        }
        return cls(
            {
                name: arrays.reduce_rows(np.add, values, offsets)
                for name, values in line_counts.items()
            },
            offsets,
            arrays.positions_within_rows(raw_offsets)[has_words],
            word_chars,
            np.column_stack([features[name] for name in FEATURES]),
        )


def _in_repeated_window(words: EncodedWords) -> np.ndarray:
    """Return a mask of the words inside a window that occurs more than once in the same text."""
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    text_indices = arrays.row_indices(words.bounds).astype(np.uint64)
    hashes = (words.window_hashes(REPEAT_WINDOW) + text_indices)[starts]
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    repeated_starts = starts[
        arrays.to_numpy_mask(pc.is_in(pa.array(hashes), duplicate_hashes))
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for step in range(REPEAT_WINDOW):
        is_covered[repeated_starts + step] = True
    return is_covered


def _is_duplicate_line(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    keys = (
        arrays.row_indices(offsets) << 32 | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _is_notice(lines: pa.Array, word_count: np.ndarray) -> np.ndarray:
    is_notice = word_count <= NOTICE_WORDS
    matches = pc.match_substring_regex(
        lines.filter(is_notice), NOTICE_PATTERN, ignore_case=True
    )
    is_notice[np.flatnonzero(is_notice)] = arrays.to_numpy_mask(matches)
    return is_notice
