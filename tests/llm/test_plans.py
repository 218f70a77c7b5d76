"""Tests for the predefined plans and the corpus pipeline. Injected texts are synthetic."""

import hashlib
import random

import pytest

import corpus_pipeline
from eventferry.llm import plans, plans_sql
from eventferry.llm.__main__ import main
from eventferry.sources.folders import materialize
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, generate_prose, write_corpus
from tests.support import assert_same_rows, column, run_sql, to_tuples

EXACT_MATCH_CASES = [
    (plans.exact_copies, plans_sql.EXACT_COPIES),
    (plans.archived_pages, plans_sql.ARCHIVED_PAGES),
    (plans.similar_documents, plans_sql.SIMILAR_DOCUMENTS),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *[generate_prose(random.Random(0), 300)] * 3,
    f"token={'0f' * 9} 1.1.1.1 a@b.example",
]


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), TEXTS)


@pytest.fixture(scope="module")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.mark.parametrize("data_dir", ["captured", "odd_corpus"], indirect=True)
@pytest.mark.parametrize(
    ("plan", "sql"),
    EXACT_MATCH_CASES,
    ids=[plan.__name__ for plan, _ in EXACT_MATCH_CASES],
)
def test_plan_matches_sql(data_dir, plan, sql, plan_result):
    assert_same_rows(plan_result, run_sql(sql, data_dir))


@pytest.mark.parametrize("data_dir", ["captured", "odd_corpus"], indirect=True)
@pytest.mark.parametrize(
    ("plan", "find"),
    [
        (plans.personal_data_spans, brute_force.personal_spans),
        (plans.secret_spans, brute_force.secret_spans),
    ],
)
def test_span_summaries_match_brute_force(data_dir, plan, find, plan_result):
    texts = dict(to_tuples(run_sql("SELECT doc_id, text FROM documents", data_dir)))
    assert plan_result.num_rows == len(texts)
    for doc_id, *counts, digest, serialized_spans in to_tuples(plan_result):
        expected = [":".join(map(str, span)) for span in find(texts[doc_id])]
        assert (sum(counts), serialized_spans) == (len(expected), ",".join(expected))
        assert digest == hashlib.sha256(serialized_spans.encode()).hexdigest()


@pytest.mark.parametrize(
    ("data_dir", "rows"),
    [("odd_corpus", len(TEXTS)), ("empty_corpus", 0)],
    indirect=["data_dir"],
)
@pytest.mark.parametrize("plan", plans.PLANS)
def test_plan_returns_result_for_every_row_without_labels(plan, rows, plan_result):
    assert plan_result.num_rows == rows
    required_columns = set(plan_result.column_names) - {"refers_to"}
    assert not any(plan_result[name].null_count for name in required_columns)


@pytest.mark.parametrize(
    ("data_dir", "kept"),
    [("odd_corpus", [0, 2, 4, 5, 7, 8, 9, 10, 13]), ("empty_corpus", [])],
    indirect=["data_dir"],
)
@pytest.mark.parametrize("plan", [corpus_pipeline.run])
def test_pipeline_packs_first_occurrence_of_each_edge_case_text(
    plan, kept, plan_result
):
    assert sorted(plan_result["doc_id"].to_pylist()) == kept


def test_each_stage_drops_or_redacts_its_injected_document(spark, corpus):
    clean_text, other_text = (
        generate_prose(random.Random(seed), 200) for seed in range(2)
    )
    injected_texts = {
        -5: clean_text,
        -4: f"{other_text} you stupid worthless idiot",
        -3: clean_text.replace(" ", "  "),
        -2: f"{clean_text} Thanks.",
        -1: f"{other_text} password={'0f' * 9}",
    }
    docs = corpus.table("documents").filter("doc_id < 50")
    rows = [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in injected_texts.items()
    ]
    extra_columns = [
        "map('a', 1) AS row",
        "NULL AS features",
        "array(struct(now() AS `a.b`)) AS score",
    ]
    docs = docs.union(spark.createDataFrame(rows, docs.schema)).selectExpr(
        "*", *extra_columns
    )
    expected_dtypes = docs.dtypes
    remaining_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus.folder), "stage")
        assert docs.dtypes == expected_dtypes
        remaining_ids_by_stage.append(column(docs.filter("doc_id < 0"), "doc_id"))
    assert remaining_ids_by_stage == [
        [-5, -3, -2, -1],
        [-5, -2, -1],
        [-5, -1],
        [-5, -1],
    ]
    actual = sorted(
        to_tuples(docs.filter("doc_id < 0").select("doc_id", "text", "n_chars"))
    )
    assert actual == [
        (-5, clean_text, len(clean_text)),
        (-1, f"{other_text} password=[SECRET]", len(other_text) + 18),
    ]


def test_cli_writes_result_to_parquet(spark, captured_dir, tmp_path):
    main(["exact_copies", captured_dir, str(tmp_path / "copies")])
    assert spark.read.parquet(str(tmp_path / "copies")).count() == 200
