"""Brute-force reference implementations of the operators, for small test inputs."""

import base64
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from eventferry.llm.byte_bpe import SPLIT_PATTERN


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def jaccard_components(
    texts: dict, shingle_size: int, min_similarity: str
) -> dict[int, tuple]:
    """Map each id to its shingle count, the smallest id in its connected component, and its degree."""
    shingles = {}
    for doc_id, text in texts.items():
        words = split_lowercase_words(text)
        shingles[doc_id] = {
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
        }
        shingles[doc_id].discard("")
    neighbours = defaultdict(set)
    threshold = Fraction(min_similarity)
    for a, b in combinations(shingles, 2):
        intersection_size = len(shingles[a] & shingles[b])
        if intersection_size and intersection_size >= threshold * (
            len(shingles[a]) + len(shingles[b]) - intersection_size
        ):
            neighbours[a].add(b)
            neighbours[b].add(a)
    component_ids = {}
    for root_id in sorted(shingles):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbours[doc_id]
    return {
        doc_id: (len(shingles[doc_id]), component_ids[doc_id], len(neighbours[doc_id]))
        for doc_id in shingles
    }


def coded_bits(text: str | None, depth: int) -> list[tuple[bytes, str, int]]:
    """Return ``(context, bit_prefix, bit)`` for each bit of the encoded text.

    The context holds the preceding bytes, most recent first. The prefix holds the earlier bits of
    the current byte.
    """
    data = b"\n" * depth + " ".join(split_lowercase_words(text)).encode() + b"\n"
    return [
        (
            data[offset - depth : offset][::-1],
            f"{data[offset]:08b}"[:bit_index],
            int(f"{data[offset]:08b}"[bit_index]),
        )
        for offset in range(depth, len(data))
        for bit_index in range(8)
    ]


def weighted_probability(
    history: list[tuple[bytes, int]], level: int, depth: int
) -> Fraction:
    """Compute the exact context tree weighting (CTW) probability with a sequential KT estimator."""
    kt_estimate, bit_counts = Fraction(1), [0, 0]
    for _, bit in history:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
    if level == depth:
        return kt_estimate
    children = defaultdict(list)
    for context, bit in history:
        children[context[level]].append((context, bit))
    split_probability = math.prod(
        weighted_probability(child_history, level + 1, depth)
        for child_history in children.values()
    )
    return (kt_estimate + split_probability) / 2


def context_tree_score(
    training_texts: list[str | None], text: str | None, depth: int
) -> float:
    """Sum the log10 probabilities of the bits in ``text``, each P(training + bit) / P(training)."""
    histories = defaultdict(list)
    for training_text in training_texts:
        for context, bit_prefix, bit in coded_bits(training_text, depth):
            histories[bit_prefix].append((context, bit))
    return sum(
        math.log10(
            weighted_probability([*histories[bit_prefix], (context, bit)], 0, depth)
            / weighted_probability(histories[bit_prefix], 0, depth)
        )
        for context, bit_prefix, bit in coded_bits(text, depth)
    )


@cache
def rank_encoding(path: str) -> tiktoken.Encoding:
    pairs = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def whole_text_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer
