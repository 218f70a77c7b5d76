"""Tests for the byte-level model against a recursive reference, and for the unigram baseline."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullif

from eventferry.llm.language_model import score_texts
from tests.llm.brute_force import context_tree_score, split_lowercase_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_edge_case_texts,
    generate_prose,
)


def test_scores_match_brute_force_when_most_lookups_use_join(spark, monkeypatch):
    monkeypatch.setattr("eventferry.llm.language_model.FREQUENT_GRAMS", 30)
    monkeypatch.setattr("eventferry.llm.language_model.FREQUENT_WORDS", 5)
    texts = [
        *EDGE_CASE_TEXTS,
        "abab abab abba",
        "abab abab abba",
        "Abab two unseen",
        "x",
    ]
    train_texts = texts[:-2]
    scored_df = score_texts(
        make_documents_df(spark, texts), nullif("doc_id", lit(12)) < 13, depth=2
    )
    train_counts = Counter(
        token for text in train_texts for token in [*split_lowercase_words(text), None]
    )
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    for text, row in zip(texts, collect_sorted_by_id(scored_df), strict=True):
        token_counts = [
            train_counts[token] for token in [*split_lowercase_words(text), None]
        ]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row["train_tokens"] == train_counts.total()
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert row["score"] == pytest.approx(
            context_tree_score(train_texts, text, 2), rel=1e-8
        )


def test_holdout_prose_has_fewer_bits_per_byte_than_shuffled_text(spark):
    rng = random.Random(5)
    prose = generate_prose(rng, 300)
    texts = [prose, "".join(rng.sample(prose, len(prose))), *make_edge_case_texts()]
    rows = collect_sorted_by_id(
        score_texts(make_documents_df(spark, texts), col("doc_id") >= 2)
    )
    assert rows[0]["bits_per_byte"] < 2.5 < 5 < rows[1]["bits_per_byte"]
    assert rows[-1]["n_known"] == rows[-1]["n_tokens"] == 400_001


def test_untrained_model_scores_eight_bits_per_byte(spark):
    rows = collect_sorted_by_id(
        score_texts(make_documents_df(spark, ["some words", None]), lit(False), depth=0)
    )
    assert [row["bits_per_byte"] for row in rows] == pytest.approx([8, 8])
    assert [row["base_score"] for row in rows] == pytest.approx([0, 0])
