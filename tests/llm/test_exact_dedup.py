"""Tests for exact deduplication and its pre-shuffle Bloom filter."""

import re

import pytest
from pyspark.sql.functions import expr

from eventferry.llm.exact_dedup import (
    DuplicateBloomFilter,
    drop_copies,
    mark_copies,
    text_digest,
)
from tests.llm.samples import LONG_WORD, make_df_with_extra_columns
from tests.support import to_multiset, column

ROWS = [
    (5, "a b"),
    (3, "a\t\n b"),
    (3, "a\t\n b"),
    (None, "a  b"),
    (4, "a b "),
    (6, "a b"),
]
ROWS += [(8, None), (7, ""), (9, LONG_WORD), (10, LONG_WORD + "!"), (None, "nameless")]


def test_marks_each_row_with_min_id_of_its_duplicate_group(spark):
    marked_df = mark_copies(make_df_with_extra_columns(spark, ROWS)).drop("text_sha256")
    assert to_multiset(marked_df) == {
        (5, 3, 4, False): 1,
        (3, 3, 4, True): 2,
        (None, 3, 4, False): 1,
        (4, 4, 1, True): 1,
        (6, 6, 1, True): 1,
        (8, 7, 2, False): 1,
        (7, 7, 2, True): 1,
        (9, 9, 1, True): 1,
        (10, 10, 1, True): 1,
        (None, None, 1, True): 1,
    }


def test_dedup_keeps_one_complete_row_per_text(spark):
    docs = make_df_with_extra_columns(spark, ROWS)
    deduped_df = drop_copies(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert column(deduped_df, "doc_id") == [None, 3, 4, 6, 7, 9, 10]
    assert to_multiset(deduped_df) <= to_multiset(docs)


def test_output_column_replaces_passthrough_column_with_same_name(spark):
    marked_df = mark_copies(
        make_df_with_extra_columns(spark, [(1, "a")]), keep=["a.b", "kept", "id"]
    )
    assert marked_df.columns == [
        "a.b",
        "id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
    ]


@pytest.mark.parametrize(
    ("max_pages", "most_suspects"), [(1 << 17, 3_600), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_pages, most_suspects
):
    monkeypatch.setattr("eventferry.operators.sieve.MAX_PAGES", max_pages)
    # IDs below 3,000 are duplicates: 500 texts occur twice, 300 three times and one 1,100 times.
    text_expr = """CASE WHEN id < 1000 THEN id DIV 2 WHEN id < 1900 THEN 1000 + id % 300
        WHEN id < 3000 THEN -1 ELSE id END"""
    digests_df = spark.range(30_000).withColumn(
        "text_sha256", text_digest(expr(f"string({text_expr})"))
    )
    unique_df, candidates_df = DuplicateBloomFilter.build(digests_df).split(digests_df)
    assert column(candidates_df, "id")[:3000] == list(range(3000))
    assert 30_000 - unique_df.count() == candidates_df.count() < most_suspects


def test_no_python_runs_on_the_executors(corpus, capsys):
    for operator in (mark_copies, drop_copies):
        operator(corpus.table("documents")).explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)
