"""Tests for PII and secret detection. All addresses, numbers and credentials are fake."""

import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventferry.llm import spans
from eventferry.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    find_seed_spans,
)
from eventferry.llm.plans import train_secret_scanner
from eventferry.llm.secret_scan import KINDS
from tests.llm import brute_force
from tests.llm.samples import (
    collect_sorted_by_id,
    make_documents_df,
    make_edge_case_texts,
)
from tests.support import to_multiset

PII_FRAGMENTS = (
    "a|b.c|@|.|_|-|+|(|)|1|0255|256|1.2.3|4111111111111111|5550100|😀|٣| ".split("|")
)
SECRET_FRAGMENTS = (
    "Token|API_KEY|paſſword|passwd|=|:|'|\"|.|AKIA|😀|G| |0123abcd|Z9Z9Z9Z".split("|")
)


def extract_span_texts(texts, spans_df, *, by_rule):
    return [
        [
            (s["kind"], text[s["start"] : s["end"]])
            for s in row["spans"]
            if s["by_rule"] == by_rule
        ]
        for text, row in zip(texts, collect_sorted_by_id(spans_df), strict=True)
    ]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_seed_spans_match_brute_force(text):
    assert [span[:3] for span in find_seed_spans(text)] == brute_force.personal_spans(
        text
    )


def test_long_runs_are_scanned_in_linear_time():
    text = f"{'7' * 300_000} {'0' * 9000}1.2.3.4 {'a' * 300_000} a@b.c_d@e.f"
    assert [span.kind for span in find_seed_spans(text)] == ["email", "email", "ip"]


def test_bootstrapping_iteratively_learns_contexts_and_identifiers(spark):
    texts = [
        "hotline 020 7946 0999",
        "Write to jo [at] mail [dot] example",
        "order 020 7946 0998",
    ]
    texts += [f"Please call us on +1 202 555 01{n:02d} today" for n in range(60)]
    texts += [
        f"call us on 020 7946 00{n:02d}; hotline: 020 7946 00{n:02d}" for n in range(20)
    ]
    texts += [
        f"write to user{n}@mail.example about order {1234567 + n}" for n in range(20)
    ]
    texts += ["order +1 202 555 0199"] * 30
    docs = make_documents_df(spark, texts)
    learned_spans = extract_span_texts(texts, find_personal_data(docs), by_rule=False)
    assert learned_spans[:3] == [
        [("phone", "020 7946 0999")],
        [("email", "jo [at] mail [dot] example")],
        [],
    ]
    assert [len(row) for row in learned_spans[3:]] == [0] * 60 + [2] * 20 + [0] * 50
    first_iteration_spans = extract_span_texts(
        texts, find_personal_data(docs, BootstrapConfig(iterations=1)), by_rule=False
    )
    assert first_iteration_spans == [[], *learned_spans[1:]]


def test_redaction_covers_full_text_and_changes_only_pii(spark):
    texts = make_edge_case_texts()
    pii_texts = [
        *texts,
        f"{texts[-1]} 😀 a@b.example, 10.0.0.1",
        "4111111111111111@b.example",
    ]
    redacted_texts = [*texts, f"{texts[-1]} 😀 [EMAIL], [IP]", "[EMAIL]"]
    docs, expected_df = (
        make_documents_df(spark, values) for values in (pii_texts, redacted_texts)
    )
    spans_df = find_personal_data(docs.union(docs), keep=docs.columns)
    assert to_multiset(spans.redact(spans_df).drop("spans")) == to_multiset(
        expected_df.union(expected_df).drop("spans")
    )


@pytest.fixture(scope="module")
def scanner(corpus):
    return train_secret_scanner(corpus.table("documents"))


def test_rule_based_secret_spans_match_brute_force(spark, scanner):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(SECRET_FRAGMENTS, [1] * 13 + [5, 5], k=60))
        for _ in range(2000)
    ]
    texts += [
        text and f"{text} secret: '{'f' * 20}'" for text in make_edge_case_texts()
    ]
    spans_df = scanner.find(make_documents_df(spark, texts))
    rows = collect_sorted_by_id(
        spans_df.withColumn("spans", spans.sort_by_position(spans_df.spans, KINDS))
    )
    actual = [
        [tuple(span.values())[:3] for span in row["spans"] if span["by_rule"]]
        for row in rows
    ]
    assert actual == list(map(brute_force.secret_spans, texts))
    assert {kind for row in actual for kind, _, _ in row} == {"assign", "access", "hex"}


def test_detects_unseen_random_strings_but_not_unseen_identifiers(spark, scanner):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + symbols for symbols in ("", "+/", "-_")
    ]
    alphabets += [string.ascii_uppercase + "234567", "0123456789ABCDEF"]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 60
    ]
    identifiers = """
        calculateMonthlyInvoiceTotals MAXIMUM_RETRY_BACKOFF_SECONDS internationalization
        usr/share/fonts/truetype/liberation quarterly-earnings-summary-2024 Donaudampfschifffahrt
        AbstractSingletonProxyFactoryBean 4111111111111111 123e4567-e89b-12d3-a456-426614174000
    """.split()
    texts = [f"see {token} here" for token in [*identifiers, *keys]]
    learned_spans = extract_span_texts(
        texts, scanner.find(make_documents_df(spark, texts)), by_rule=False
    )
    assert learned_spans[: len(identifiers)] == [[]] * len(identifiers)
    assert (
        sum(
            row == [("random", key)]
            for row, key in zip(learned_spans[len(identifiers) :], keys)
        )
        > 0.95 * 300
    )
    assert scanner.model.bits(pa.array([""])).tolist() == [0]


def test_redacting_secrets_keeps_all_rows_and_columns(spark, scanner):
    texts = [None, "", "clean", f"😀 token = {'0a' * 10} and AKIA{'Q7' * 8}."]
    expected_df = make_documents_df(
        spark, [None, "", "clean", "😀 token = [SECRET] and [SECRET]."]
    )
    redacted_df = scanner.redact(make_documents_df(spark, texts))
    assert redacted_df.dtypes == expected_df.dtypes and to_multiset(
        redacted_df
    ) == to_multiset(expected_df)
