"""Secret detection using regex rules and character-level Markov models that flag random strings."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from eventferry.llm import arrays
from eventferry.llm.batches import ID_COLUMNS, map_texts, pack_columns, unpack_columns
from eventferry.llm.markov import RandomnessModel
from eventferry.llm.spans import SPANS_SCHEMA, Span, with_updated_text, redact_spans

# Maps each kind to (regex, minimum secret length). Capture group 1 is the secret.
RULES = {
    "assign": (
        r"(?i:password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM = "random"
KINDS = (*RULES, RANDOM)

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
# Numbers and UUIDs look random but are public by design.
_ALLOWLIST_PATTERN = re.compile(
    r"[0-9+/_-]+|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", re.IGNORECASE
)


def _find_matches(texts: pa.Array, pattern: str) -> list[tuple[int, re.Match]]:
    """Return all (row index, match) pairs, using Arrow to prefilter to the few matching texts."""
    compiled = re.compile(pattern, re.ASCII)
    rows = np.flatnonzero(
        arrays.to_numpy_mask(pc.match_substring_regex(texts, pattern))
    )
    return [
        (row, match) for row in rows for match in compiled.finditer(texts[row].as_py())
    ]


@dataclass(frozen=True)
class SecretScanner:
    """Detects ``RULES`` matches and other random-looking runs of 16 or more base64-like characters.

    A run is considered random if its log-likelihood ratio under ``model`` reaches ``min_bits`` in
    total and ``min_bits_per_character`` on average. Scanning does not trigger a shuffle.
    """

    model: RandomnessModel
    min_bits: float = 20.0
    min_bits_per_character: float = 1.0

    def find(
        self, docs: DataFrame, *, text: str = "text", keep: Sequence[str] = ID_COLUMNS
    ) -> DataFrame:
        """Return each row's ``spans``, scored by the secret's log-likelihood ratio in bits.

        A rule's span covers its full match, including the key name for ``assign``. A ``random``
        span is added unless rule matches fully cover it. A null or empty text has no spans.
        """
        rows = pack_columns(docs, text, keep)
        detections = map_texts(
            rows, lambda texts: {"spans": self._spans(texts)}, f"spans {SPANS_SCHEMA}"
        )
        return unpack_columns(detections, "spans")

    def redact(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Replace secrets with ``[SECRET]``, preserving all rows, columns and assignment keys."""

        def redact_batch(texts: pa.Array) -> dict:
            secrets = self._spans(texts, rule_group=1)
            redactions = (
                [span._replace(kind="secret") for span in spans] for spans in secrets
            )
            pairs = zip(texts, redactions)
            updated_texts = [
                redact_spans(original.as_py(), spans) if spans else None
                for original, spans in pairs
            ]
            return {"text": updated_texts}

        redacted = map_texts(
            pack_columns(docs, text, docs.columns), redact_batch, "text string"
        )
        return with_updated_text(redacted, text)

    def _spans(self, texts: pa.Array, rule_group: int = 0) -> list[list[Span]]:
        spans = [[] for _ in range(len(texts))]
        # A text never has more code points than bytes, so its coverage mask fits in its byte range.
        data, bounds = arrays.to_byte_buffer(texts)
        covered = np.zeros(len(data), bool)
        for kind, (pattern, min_length) in RULES.items():
            valid_matches = [
                hit
                for hit in _find_matches(texts, pattern)
                if len(hit[1][1]) >= min_length
            ]
            for (row, match), bits in zip(
                valid_matches, self._bits(valid_matches, group=1)
            ):
                spans[row].append(
                    Span(kind, *match.span(rule_group), by_rule=True, score=bits)
                )
                covered[bounds[row] :][slice(*match.span())] = True
        candidates = _find_matches(texts, _CANDIDATE_PATTERN)
        for (row, match), bits in zip(candidates, self._bits(candidates, group=0)):
            if (
                bits >= max(self.min_bits, self.min_bits_per_character * len(match[0]))
                and not _ALLOWLIST_PATTERN.fullmatch(match[0])
                and not covered[bounds[row] :][slice(*match.span())].all()
            ):
                spans[row].append(
                    Span(RANDOM, *match.span(), by_rule=False, score=bits)
                )
        return spans

    def _bits(self, matches: list[tuple[int, re.Match]], group: int) -> np.ndarray:
        return self.model.bits(
            pa.array([match[group] for _, match in matches], pa.string())
        )
