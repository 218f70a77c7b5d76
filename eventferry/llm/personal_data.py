"""PII detection using bootstrapped contextual extraction (based on Agichtein and Gravano, 2000).

Strict rules find seed identifiers. Context patterns are extracted from the words around each seed
and each other candidate identifier. Spark then alternates between scoring the two sides of the
bipartite graph of patterns and distinct identifiers: a pattern has high confidence if its
identifiers are known to be of one kind, and an identifier is accepted if it occurs in
high-confidence patterns. This finds PII that the rules miss, such as a phone number without a
country code after "call us on".
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    product,
    sort_array,
    struct,
    try_divide,
    when,
)
from xxhash import xxh3_64_intdigest

from eventferry.llm import arrays
from eventferry.llm.batches import ID_COLUMNS, map_texts, pack_columns, unpack_columns
from eventferry.llm.spans import SPANS_SCHEMA, Span
from eventferry.operators.joins import lookup_join
from eventferry.sources.folders import materialize

# Seed rules. (*SKIP) avoids quadratic retries without changing the matches: if a run of characters
# fails to match from its start, it also fails from every later position.
RULES = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
KINDS = tuple(RULES)

# Candidate identifiers: email addresses, including obfuscated "at" and "dot"; colon-separated hex
# groups; and seven or more digits with optional separators or a short letter prefix.
_CANDIDATE_PATTERN = regex.compile(
    r"(?<![\w.%+-])(?P<address>[\w.%+-]++(?:@|\x20?[\[(]at[\])]\x20?)"
    r"[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)*+)"
    r"|(?<!\w)(?P<number>[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){3,7}"
    r"|(?:[A-Z]{1,4}-?|\+?\(?)[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+)"
)
_PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"
_LETTERS = regex.compile(r"\p{L}+")
_CONTEXT_CHARS = 48
_MENTIONS_SCHEMA = "array<struct<kind: string, start: int, end: int, instance: bigint, patterns: array<string>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and weights for scoring context patterns.

    A pattern's confidence for a kind is ``support / (support + penalty)``. Support is the total
    weight of its identifiers of that kind. The penalty is ``prior``, plus the weight of other kinds
    times ``conflict_weight``, plus the number of unknown identifiers times ``unknown_weight``.
    Seeds have weight 1. Discovered identifiers are weighted by their confidence times
    ``discovered_weight`` to limit semantic drift.
    """

    iterations: int = 3
    min_confidence: float = 0.8
    prior: float = 2.0
    conflict_weight: float = 2.0
    unknown_weight: float = 0.2
    discovered_weight: float = 0.8


def _is_valid_match(kind: str, match: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0").zfill(3) for octet in match.split("."))
        return all(len(octet) == 3 and octet <= "255" for octet in octets)
    digits = [int(character) for character in match if character.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_seed_spans(text: str) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that pass validation for its kind."""
    return [
        Span(kind, *match.span(), by_rule=True, score=1.0)
        for kind, rule in RULES.items()
        for match in rule.finditer(text)
        if _is_valid_match(kind, match[0])
    ]


def _extract_mentions(text: str, seeds: list[Span]) -> Iterator[tuple]:
    """Yield the seed mentions, then the candidates that overlap no seed, with a null kind."""
    covered = bytearray(len(text))
    for kind, start, end, *_ in seeds:
        covered[start:end] = b"\1" * (end - start)
        yield _build_mention(
            text, kind, "address" if kind == "email" else "number", start, end
        )
    for match in _CANDIDATE_PATTERN.finditer(text):
        if covered.find(1, *match.span()) < 0:
            yield _build_mention(text, None, match.lastgroup, *match.span())


def _build_mention(
    text: str, kind: str | None, shape: str, start: int, end: int
) -> tuple:
    before = _LETTERS.findall(text[max(start - _CONTEXT_CHARS, 0) : start].lower())
    after = _LETTERS.findall(text[end : end + _CONTEXT_CHARS].lower())
    contexts = (
        (before[-1:], []),
        (before[-2:], []),
        (before[-1:], after[:1]),
        ([], after[:2]),
    )
    patterns = {
        " ".join([*left, f"<{shape}>", *right]) for left, right in filter(any, contexts)
    }
    # Hash identifiers so the graph tables do not store them in plain text.
    instance = xxh3_64_intdigest(text[start:end].lower().encode()) >> 1
    return kind, start, end, instance, sorted(patterns)


def _scan(texts: pa.Array) -> dict:
    seeds = [()] * len(texts)
    mentions = [()] * len(texts)
    for row in np.flatnonzero(
        arrays.to_numpy_mask(pc.match_substring_regex(texts, _PREFILTER_PATTERN))
    ):
        text = texts[row].as_py()
        seeds[row] = find_seed_spans(text)
        mentions[row] = list(_extract_mentions(text, seeds[row]))
    return {"seeds": seeds, "mentions": mentions}


def _select_confident_patterns(
    edges: DataFrame, known_instances: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Score patterns from known identifiers' weights and keep those reaching ``min_confidence``."""
    labelled_edges = lookup_join(edges, known_instances, ["instance"], "left")
    pattern_stats = labelled_edges.groupBy("pattern").agg(
        count_if(isnull("kind")).alias("unknown"),
        F.sum("weight").alias("known"),
        *(
            F.sum(when(labelled_edges.kind == kind, labelled_edges.weight)).alias(kind)
            for kind in KINDS
        ),
    )
    best = greatest(
        *(struct(col(kind).alias("weight"), lit(kind).alias("kind")) for kind in KINDS)
    )
    penalty = (
        config.prior
        + config.conflict_weight * (col("known") - best.weight)
        + config.unknown_weight * col("unknown")
    )
    confidence = try_divide(best.weight, best.weight + penalty)
    scored = pattern_stats.select(
        "pattern", best.kind.alias("kind"), confidence.alias("confidence")
    )
    return scored.filter(col("confidence") >= config.min_confidence)


def _select_confident_instances(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each instance's most likely ``kind``, scored by a noisy-OR of pattern confidences."""
    votes = lookup_join(edges, patterns, ["pattern"]).groupBy("instance", "kind")
    scored = votes.agg((1 - product(1 - col("confidence"))).alias("score"))
    best = scored.groupBy("instance").agg(F.max(struct("score", "kind")).alias("best"))
    return best.select("instance", "best.kind", "best.score")


def _bootstrap_identifiers(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Alternately score patterns and identifiers, stopping early once the accepted count stalls."""
    pairs = mentions.select("instance", explode("patterns").alias("pattern"))
    edges = materialize(pairs.distinct(), "edges")
    seeds = (
        mentions.filter("kind IS NOT NULL")
        .groupBy("instance")
        .agg(F.min("kind").alias("kind"))
    )
    seeds = materialize(seeds.withColumn("weight", lit(1.0)), "seeds")
    candidate_edges = lookup_join(
        edges, seeds.select("instance"), ["instance"], "left_anti"
    )
    discovered = seeds.withColumnRenamed("weight", "score").limit(0)
    count = 0
    for _ in range(config.iterations):
        weighted = discovered.withColumn(
            "score", col("score") * config.discovered_weight
        )
        patterns = materialize(
            _select_confident_patterns(edges, seeds.union(weighted), config), "patterns"
        )
        discovered = materialize(
            _select_confident_instances(candidate_edges, patterns), "instances"
        )
        previous_count, count = count, discovered.count()
        if count <= previous_count:
            break
    return discovered


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    *,
    text: str = "text",
    keep: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Return the ``spans`` of emails, IP addresses, card numbers and phone numbers in each row.

    Seed spans have ``by_rule`` set and a score of 1. Discovered spans never overlap a seed and use
    their confidence as the score. Identifier-pattern edges are deduplicated, so duplicate texts do
    not inflate confidence. A null or empty text has no spans. Use ``spans.redact`` to remove the
    detected spans from the text.
    """
    scanned = map_texts(
        pack_columns(docs, text, keep),
        _scan,
        f"seeds {SPANS_SCHEMA}, mentions {_MENTIONS_SCHEMA}",
    )
    scanned = materialize(
        scanned.withColumn("key", monotonically_increasing_id()), "mentions"
    )
    mentions = scanned.select("key", inline("mentions"))
    candidates = mentions.filter("kind IS NULL").drop("kind")
    span = struct("kind", "start", "end", lit(False).alias("by_rule"), "score")
    discovered = lookup_join(
        candidates, _bootstrap_identifiers(mentions, config), ["instance"]
    ).groupBy("key")
    discovered = materialize(
        discovered.agg(sort_array(collect_list(span)).alias("added")), "added"
    )
    spans = coalesce(concat("seeds", "added"), "seeds").alias("spans")
    return unpack_columns(lookup_join(scanned, discovered, ["key"], "left"), spans)
