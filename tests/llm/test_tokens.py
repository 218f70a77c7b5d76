"""Tests for byte-level BPE against tiktoken and sequence packing against whole-text tokenization."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from eventferry.llm import packing
from eventferry.llm.byte_bpe import ByteCodec, decode_ids, encode_texts
from eventferry.llm.plans import BYTE_RANKS, PACKING_TOKENIZER
from eventferry.llm.token_ids import WordwiseEncoder, unpack_ids, vocabulary_file
from tests.llm.brute_force import rank_encoding, whole_text_tokenizer
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_edge_case_texts,
    generate_prose,
    make_df_with_extra_columns,
)
from tests.support import to_tuples

EDGE_CASE_TEXT_STRATEGY = st.text(" \t\n\r\x1c\x85\xa0 　'stlaé́Σ9.정😀") | st.text()


@pytest.fixture(scope="module")
def ranks():
    return vocabulary_file(BYTE_RANKS)


@pytest.fixture(scope="module")
def tokenizer():
    return vocabulary_file(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def codec(ranks):
    with open(ranks, "rb") as file:
        return ByteCodec(file.read())


def numbers(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(deadline=None, derandomize=True, max_examples=200)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
def test_wordwise_encoding_matches_whole_text_encoding(codec, ranks, tokenizer, texts):
    text_array = pa.array(texts, pa.string())
    reference_tokenizer = whole_text_tokenizer(tokenizer)
    assert list(map(numbers, codec.encode(text_array).tolist())) == [
        rank_encoding(ranks).encode_ordinary(text) for text in texts
    ]
    assert list(
        map(numbers, WordwiseEncoder(reference_tokenizer).encode(text_array).tolist())
    ) == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(codec, ranks, monkeypatch):
    monkeypatch.setattr("eventferry.llm.token_ids.MEMO_BYTES", 500)
    for seed in range(4):
        text = generate_prose(random.Random(seed), 300)
        [ids] = codec.encode(pa.array([text])).tolist()
        assert numbers(ids) == rank_encoding(ranks).encode_ordinary(text)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    texts = make_edge_case_texts()
    encoded_df = encode_texts(make_documents_df(spark, texts), ranks, round_trip=True)
    decoded_df = decode_ids(encoded_df, ranks)
    for text, row, decoded_row in zip(
        texts,
        collect_sorted_by_id(encoded_df),
        collect_sorted_by_id(decoded_df),
        strict=True,
    ):
        text = text or ""
        assert numbers(row["ids"]) == rank_encoding(ranks).encode_ordinary(text)
        assert row["decoded"] == decoded_row["decoded"] == text.encode()
        assert (decoded_row["head"], decoded_row["text"], decoded_row["tail"]) == (
            b"",
            text,
            b"",
        )
        assert (
            row["starts"]
            == rank_encoding(ranks).decode_with_offsets(numbers(row["ids"]))[1]
        )
        assert row["ends"][-1:] == [len(text)][: len(text)]


def test_character_split_across_tokens_can_be_reassembled(spark, ranks):
    encoded_df = encode_texts(make_documents_df(spark, ["a정b"]), ranks)
    assert to_tuples(encoded_df.select("starts", "ends")) == [
        ([0, 1, 1, 1, 2], [1, 2, 2, 2, 3])
    ]
    slices_expr = """stack(4, 0, substr(ids, 1, 8), 1, substr(ids, 9), 2, NULL, 3, X'FFFFFF7F')
        AS (doc_id, ids)"""
    decoded_df = decode_ids(encoded_df.selectExpr(slices_expr), ranks).sort("doc_id")
    assert to_tuples(decoded_df.select("head", "text", "tail")) == [
        (b"", "a", b"\xec"),
        (b"\xa0\x95", "b", b""),
        (b"", "", b""),
        (b"", "\N{REPLACEMENT CHARACTER}", b""),
    ]


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_packing_assigns_each_chunk_once_with_bounded_pattern_count(histogram):
    patterns = packing.plan_patterns(histogram, 64)
    assigned_counts = Counter()
    for pattern, num_sequences in patterns.items():
        assert sum(length * repeats for length, repeats in pattern) <= 64
        assigned_counts.update(
            {length: repeats * num_sequences for length, repeats in pattern}
        )
    assert assigned_counts == histogram
    assert len(patterns) <= 3 * len(histogram)


def test_packing_assigns_each_length_to_pattern_with_most_free_space():
    assert packing.plan_patterns({7: 2, 6: 2, 3: 3, 2: 7}, 10) == {
        ((6, 1), (3, 1)): 2,
        ((7, 1), (3, 1)): 1,
        ((7, 1), (2, 1)): 1,
        ((2, 5),): 1,
        ((2, 1),): 1,
    }


def test_sequences_contain_every_token_once_with_little_padding(
    spark, tokenizer, many_chunks
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 20_000),
        *(generate_prose(rng, rng.randint(1, 90)) for _ in range(300)),
    ]
    texts += ["a length that many documents share"] * 200
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id")]
    chunks_df = packing.tokenize_and_chunk(
        make_df_with_extra_columns(spark, rows),
        tokenizer,
        end_id=1,
        sequence_length=128,
    )
    assigned_df = packing.assign_chunks_to_sequences(chunks_df, sequence_length=128)
    sequences_df = packing.build_sequences(assigned_df, pad_id=7, sequence_length=128)
    sequences = to_tuples(
        sequences_df.sort("sequence_id").select(unpack_ids(col("ids")), "n_tokens")
    )

    reconstructed = defaultdict(dict)
    token_counts = Counter()
    for chunk in assigned_df.sort("sequence_id", "offset").collect():
        assert chunk.offset == token_counts[chunk.sequence_id]
        token_counts[chunk.sequence_id] += chunk.length
        ids = sequences[chunk.sequence_id][0][
            chunk.offset : chunk.offset + chunk.length
        ]
        reconstructed[chunk.doc_id].update(enumerate(ids, chunk.start))
    encode = whole_text_tokenizer(tokenizer).encode
    expected = [
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    assert reconstructed == {doc_id: dict(enumerate(ids)) for doc_id, ids in expected}
    assert (
        token_counts.total()
        == sum(len(ids) for _, ids in expected)
        > 0.98 * 128 * len(sequences)
    )
    for ids, num_tokens in sequences:
        assert ids[num_tokens:] == (
            [] if num_tokens.bit_count() == 1 else [7] * (128 - num_tokens)
        )


def test_rejects_chunks_with_oversized_or_null_length(spark):
    chunks_df = spark.createDataFrame(
        [(0, 0, 9), (1, 0, None)], "doc_id int, start int, length int"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.assign_chunks_to_sequences(chunks_df, sequence_length=8)
