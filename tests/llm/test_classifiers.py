"""Holdout accuracy tests for the toxicity and quality classifiers. Abusive texts are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from eventferry.llm.chain_model import LinearChainModel
from eventferry.llm.plans import train_toxicity_model
from eventferry.llm.quality import COUNTS, fit_line_model, evaluate_quality
from eventferry.llm.toxic_features import (
    FEATURES,
    PADDING_BYTES,
    PADDING_WORDS,
    feature_matrix,
)
from eventferry.llm.toxicity import ToxicityModel
from tests.llm.brute_force import quality_counts
from tests.llm.samples import (
    collect_sorted_by_id,
    make_documents_df,
    make_edge_case_texts,
    generate_prose,
    make_df_with_extra_columns,
)
from tests.support import to_multiset, column

HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 3 = 1"


@pytest.fixture(scope="module")
def toxicity(corpus):
    """Train a toxicity model with the holdout labels flipped to expose any label leakage."""
    flipped_label = expr(f"IF({HOLDOUT_PREDICATE}, 1 - toxic, toxic)")
    labels = corpus.table("labels").withColumn("toxic", flipped_label)
    return train_toxicity_model(corpus.table("documents"), labels)


def test_toxicity_model_classifies_holdout_documents(corpus, toxicity):
    scored_df = toxicity.score(corpus.table("documents")).join(
        corpus.table("labels"), "doc_id"
    )
    confusion_matrix = to_multiset(
        scored_df.filter(HOLDOUT_PREDICATE).select("toxic", "predicted")
    )
    assert confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]


def test_scores_edge_case_texts_and_drops_only_toxic_rows(spark, toxicity):
    docs = make_documents_df(
        spark, ["you stupid, worthless idiot", *make_edge_case_texts()]
    )
    docs = docs.union(docs)
    assert all(0 <= score <= 1 for score in column(toxicity.score(docs), "score"))
    assert to_multiset(toxicity.drop_toxic(docs)) == to_multiset(
        docs.filter("doc_id > 0")
    )


def test_learns_stem_from_rare_variants_and_ignores_duplicates(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_prose(rng, 30)} {f'zorg{n}' * (n % 4 == 0)}" for n in range(800)
    ]
    texts += [f"{texts[0]} bystander"] * 40
    label_rows = [(n, int("zorg" in text)) for n, text in enumerate(texts)]
    labels = spark.createDataFrame(
        [*label_rows, (0, 0), (1, None), (None, 1)], "doc_id long, toxic int"
    )
    model = ToxicityModel.fit(make_documents_df(spark, texts), labels, tree_count=3)
    assert "bystander" not in model.lexicon
    unseen_texts = [
        f"{generate_prose(rng, 30)} {word}" for word in ("ZORGLING!", "bystander")
    ]
    assert [
        row["predicted"]
        for row in collect_sorted_by_id(
            model.score(make_documents_df(spark, unseen_texts))
        )
    ] == [1, 0]


def test_duplicate_ids_do_not_dominate_training_sample(spark):
    rng = random.Random(0)
    texts = [f"{generate_prose(rng, 30)} {'idiot' * (n % 2)}" for n in range(60)]
    duplicate_id_rows = [(-1, "bystander")] * 500 + [
        (-1, f"{generate_prose(rng, 9)} onlooker") for _ in range(500)
    ]
    labels = spark.range(-1, 60).selectExpr("id AS doc_id", "pmod(id, 2) AS toxic")
    docs = make_df_with_extra_columns(spark, [*enumerate(texts), *duplicate_id_rows])
    model = ToxicityModel.fit(docs, labels, max_training_rows=61, tree_count=2)
    assert not model.lexicon
    assert [
        row["predicted"]
        for row in collect_sorted_by_id(model.score(make_documents_df(spark, texts)))
    ] == [0, 1] * 30


def test_features_detect_obfuscation_and_respect_text_boundaries():
    texts = [
        "",
        "an 1d10t, s.t.u.p.i.d looooser f*ck",
        "YOU are a moron!",
        "moron",
        "you",
    ]
    empty, obfuscated, targeted, *single_word_rows = (
        dict(zip(FEATURES, row)) for row in feature_matrix(pa.array(texts), {})
    )
    assert not any(empty.values())
    assert (obfuscated["insult_hits"], obfuscated["obfuscation_rate"]) == (
        3,
        4 / (5 + PADDING_WORDS),
    )
    assert targeted["second_person_proximity"] == 1 / 3
    assert targeted["capital_rate"] == 3 / (16 + PADDING_BYTES)
    assert [row["second_person_proximity"] for row in single_word_rows] == [0, 0]


@pytest.mark.parametrize("seed", range(5))
def test_decoding_and_gradient_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = LinearChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    offsets = np.array([0, 1, 1, 8, 12])
    features = rng.normal(size=(12, 3))
    labels = rng.integers(2, size=12)

    def compute_sufficient_stats(rows, path):
        transition_counts = np.bincount(
            [2 * a + b for a, b in pairwise(path)], minlength=4
        )
        return np.concatenate([np.array(path) @ rows, transition_counts])

    best_labels, gradient = [], 0
    for start, end in pairwise(offsets):
        paths = list(product([0, 1], repeat=end - start))
        path_stats = np.array(
            [compute_sufficient_stats(features[start:end], path) for path in paths]
        )
        weights = np.exp(
            path_stats @ np.concatenate([model.weights, model.transitions.ravel()])
        )
        best_labels += paths[weights.argmax()]
        expected_stats = weights @ path_stats / sum(weights)
        gradient += (
            compute_sufficient_stats(features[start:end], labels[start:end])
            - expected_stats
        )
    assert model.decode(features, offsets).tolist() == best_labels
    assert model.gradient(features, labels, offsets) == pytest.approx(gradient)


@pytest.fixture(scope="module")
def line_model(corpus):
    labels = corpus.table("labels").filter(f"NOT {HOLDOUT_PREDICATE}")
    return fit_line_model(corpus.table("documents"), labels)


def test_quality_filter_classifies_holdout_documents(corpus, line_model):
    quality_df = evaluate_quality(corpus.table("documents"), line_model)
    quality_df = quality_df.join(corpus.table("labels"), "doc_id")
    confusion_matrix = to_multiset(
        quality_df.filter(f"{HOLDOUT_PREDICATE} AND NOT base_failed").select(
            "quality", "kept"
        )
    )
    assert confusion_matrix[0, False] >= max(9 * confusion_matrix[0, True], 1)
    assert confusion_matrix[1, False] == 0


def test_duplicate_rows_do_not_change_line_model(corpus, line_model):
    docs = corpus.table("documents")
    labels = corpus.table("labels").filter(f"NOT {HOLDOUT_PREDICATE}")
    model = fit_line_model(docs.union(docs.filter("doc_id % 2 = 0")), labels)
    assert model.weights == pytest.approx(line_model.weights)
    assert model.transitions == pytest.approx(line_model.transitions)


def test_quality_counts_match_brute_force(spark, line_model):
    rng = random.Random(0)
    fragments = ["a ", "b ", "\n", "é#\t"]
    texts = make_edge_case_texts() + [
        "".join(rng.choices(fragments, k=rng.randrange(50))) for _ in range(300)
    ]
    quality_df = evaluate_quality(make_documents_df(spark, texts), line_model)
    for text, row in zip(texts, collect_sorted_by_id(quality_df), strict=True):
        word_count, *_, repeat_count = expected = quality_counts(text)
        assert tuple(row[name] for name in COUNTS) == expected
        assert row["base_failed"] == (word_count < 10 or 5 * repeat_count > word_count)
        assert not (row["base_failed"] and row["kept"])


def test_quality_filter_keeps_documents_by_content_ratio(spark, line_model):
    rng = random.Random(0)

    def make_page(content_words, menu_words):
        menu = " | ".join(generate_prose(rng, menu_words).split())
        content = " ".join(generate_prose(rng, content_words).split())
        return "\n".join([menu, "", content, "All rights reserved."])

    rows = collect_sorted_by_id(
        evaluate_quality(
            make_documents_df(spark, [make_page(80, 12), make_page(30, 90)]), line_model
        )
    )
    assert [row["boilerplate_lines"] for row in rows] == [[0, 3], [0, 3]]
    assert [row["kept"] for row in rows] == [True, False]
