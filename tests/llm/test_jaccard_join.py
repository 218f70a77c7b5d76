"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from eventferry.llm.jaccard_join import JaccardJoin
from eventferry.llm.shingles import ShingleSets
from eventferry.llm.signature_trees import SignatureForest
from eventferry.llm.tree_cells import (
    CELL_KEYS,
    compute_components,
    connect,
    group_offsets,
)
from eventferry.operators.components import connected_components
from tests.llm.brute_force import jaccard_components
from tests.llm.samples import (
    LONG_WORD,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    make_df_with_extra_columns,
)
from tests.support import to_multiset, column, to_tuples


def generate_near_duplicates(
    rng: random.Random, num_words: int, count: int
) -> list[str]:
    """Generate texts that each replace, insert or delete up to two words of an earlier text."""
    variants = [generate_prose(rng, num_words).split()]
    while len(variants) < count:
        words = list(rng.choice(variants))
        for _ in range(rng.randint(0, 2)):
            index = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[index : index + rng.randint(0, 1)] = generate_prose(rng, 1).split()[
                : rng.randint(0, 1)
            ]
        variants.append(words)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize(
    ("width", "similarity", "is_crowded", "count_links"),
    [(3, "0.9", True, False), (5, "0.8", True, True), (1, "0.35", False, True)],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, similarity, is_crowded, count_links
):
    if is_crowded:
        monkeypatch.setattr("eventferry.llm.jaccard_join.PART_SETS", 7)
        monkeypatch.setattr("eventferry.operators.joins.MAX_BROADCAST_BYTES", 0)
    rng = random.Random(width)
    shared_prefix = generate_prose(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_WORD,
        *(f"{shared_prefix} {generate_prose(rng, n)}" for n in range(1, 30)),
    ]
    for num_words, count in [
        (2, 10),
        (20, 30),
        (34, 30),
        (66, 80),
        (130, 30),
        (1030, 6),
    ]:
        texts += generate_near_duplicates(rng, num_words, count)
    rng.shuffle(texts)
    join = JaccardJoin(width, float(similarity))
    components_df = join.components(
        make_documents_df(spark, texts), count_links=count_links
    )
    expected = jaccard_components(dict(enumerate(texts)), width, similarity)
    assert sorted(to_tuples(components_df)) == [
        (n, *row[: 2 + count_links]) for n, row in expected.items()
    ]


def test_connects_near_duplicate_cluster_without_comparing_all_partition_pairs(spark):
    max_cell_size = 100
    rows_processed = spark.sparkContext.accumulator(0)

    def link_all_but_last(cells):
        rows_processed.add(len(cells))
        for start, end in pairwise(group_offsets(cells, *CELL_KEYS)):
            ids = [
                set_id
                for set_id in cells["set_id"][start:end].tolist()
                if set_id < 2999
            ]
            assert len(ids) <= max_cell_size
            chain = pa.array(ids, pa.int64())
            yield pa.record_batch({"a": chain[:-1], "b": chain[1:]})

    members = spark.range(3000).selectExpr(
        "0 band", "0 root", "id set_id", "9 size", "100 parts"
    )
    labels = connect(members, link_all_but_last, "a bigint, b bigint")
    assert to_tuples(labels.groupBy("component").count().select("count")) == [(2999,)]
    assert rows_processed.value < 5 * 3000


def test_deduplicates_edges_before_computing_components(spark, monkeypatch):
    edge_counts = []

    def connected_components_spy(edges, **options):
        edge_counts.append(edges.count())
        return connected_components(edges, **options)

    monkeypatch.setattr(
        "eventferry.llm.tree_cells.connected_components", connected_components_spy
    )
    edges = spark.range(1000).selectExpr("0L AS a", "id % 10 + 1 AS b", "id AS links")
    assert sorted(to_tuples(compute_components(edges))) == [
        (node, 0) for node in range(11)
    ]
    assert edge_counts == [10]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(0)
    letters = "a b c d e f g h i j"
    long_prefix = " ".join(map(str, range(300_000)))
    rows = [
        (3, letters),
        (2, letters[:-2].upper()),
        (2, letters[:-2].upper()),
        (1, letters[:-6]),
    ]
    rows += [
        (None, letters),
        (4, None),
        (5, ""),
        (6, long_prefix),
        (7, f"{long_prefix} {generate_prose(rng, 9)}"),
    ]
    rows += [(8, " ".join(map(str, range(340_000)))), *[(3, letters)] * 50_000]
    docs = make_df_with_extra_columns(spark, rows)
    join = JaccardJoin(shingle_words=1, similarity=0.9)
    deduped_df = join.drop_near_copies(docs)
    assert deduped_df.dtypes == docs.dtypes and to_multiset(deduped_df) <= to_multiset(
        docs
    )
    assert column(deduped_df, "doc_id") == [None, 1, 2, 2, 4, 5, 6, 8]


def test_traversal_prunes_unrelated_pairs_and_keeps_similar_pairs():
    rng = random.Random(0)
    texts = [
        text
        for _ in range(40)
        for text in generate_near_duplicates(rng, rng.randint(90, 110), 3)
    ]
    sets = ShingleSets.of(pa.array(texts), 3)
    bitmaps = (
        sets.bitmaps(np.full(len(texts), 2048)).view(np.uint64).reshape(len(texts), -1)
    )
    forest = SignatureForest(bitmaps, sets.sizes, np.array([0, len(texts)]))
    tree = np.array([0])
    candidate_batches = forest.candidates((tree, tree), Fraction(1, 2))
    pairs = [pair for batch in candidate_batches for pair in zip(*batch)]
    assert sorted(pairs) == [
        (a, b) for a, b in combinations(range(120), 2) if a // 3 == b // 3
    ]
