"""Text spans: schema, sorting, summary columns and redaction."""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from eventferry.llm.batches import (
    Batches,
    map_batches,
    named,
    pack_columns,
    slice_batches,
    unpack_columns,
)

SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, by_rule: boolean, score: double>>"
)


class Span(NamedTuple):
    """A half-open code point range ``[start, end)`` detected by a rule or a model."""

    kind: str
    start: int
    end: int
    by_rule: bool
    score: float


def sort_by_position(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, then by the order of their kind in ``kinds``."""
    return _sort_spans(spans, lambda span: (span.start, _kind_rank(span, kinds)))


def sort_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by the order of their kind in ``kinds``, then by start offset."""
    return _sort_spans(spans, lambda span: (_kind_rank(span, kinds), span.start))


def _kind_rank(span: Column, kinds: Sequence[str]) -> Column:
    return array_position(lit(list(kinds)), span.kind)


def _sort_spans(
    spans: Column, key: Callable[[Column], tuple[Column, Column]]
) -> Column:
    keyed_spans = transform(
        spans, lambda span: struct(array(*key(span)), span.alias("span"))
    )
    return sort_array(keyed_spans)["span"]


def span_summary_columns(spans: Column, rule_kinds: Sequence[str]) -> list[Column]:
    """Build the summary columns for an array of spans.

    ``n_<kind>`` and ``base_sha256`` cover only rule-based spans. ``spans`` serializes all spans
    into one string.
    """

    def serialize_spans(span_array: Column) -> Column:
        entries = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_rule_spans(kind: str) -> Column:
        return size(F.filter(rule_spans, lambda span: span.kind == kind)).cast("bigint")

    rule_spans = F.filter(spans, lambda span: span.by_rule)
    return [
        *(count_rule_spans(kind).alias(f"n_{kind}") for kind in rule_kinds),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans merge and use the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def redact(docs: DataFrame, *, text: str = "text", spans: str = "spans") -> DataFrame:
    """Redact the ``spans`` in each text using ``redact_spans``. Null texts stay null."""

    def redact_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            texts = [
                (
                    redact_spans(row_text.as_py(), (Span(**span) for span in row_spans))
                    if row_spans
                    else None
                )
                for row_text, row_spans in zip(
                    batch["text"], batch["spans"].to_pylist()
                )
            ]
            yield pa.record_batch(
                {"row": batch["row"], "text": pa.array(texts, pa.string())}
            )

    packed_df = pack_columns(docs, text, docs.columns, spans=named(spans))
    redacted_df = map_batches(
        packed_df,
        redact_batches,
        StructType([packed_df.schema["row"]]).add("text", "string"),
    )
    return with_updated_text(redacted_df, text)


def with_updated_text(packed_df: DataFrame, text: str) -> DataFrame:
    """Unpack the columns in their original order, updating ``text`` with any non-null new value."""
    updated_df = unpack_columns(
        packed_df, coalesce("text", col("row")[text]).alias(text)
    )
    return updated_df.select(*map(named, packed_df.schema["row"].dataType.names))
