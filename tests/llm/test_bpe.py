"""Test that tree-reduced BPE matches tiktoken's token IDs and decodes to the original bytes."""

from __future__ import annotations

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    read_rows,
)
from touchline.llm.bpe import Vocabulary, decode_tokens, encode, encode_texts
from touchline.llm.pieces import character_classes
from touchline.llm.queries import load_multilingual_vocabulary, token_round_trips

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHARACTER_CLASSES = character_classes()
BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return load_multilingual_vocabulary()


def tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected(vocabulary):
    return tiktoken_encoder(vocabulary)


EDGE_CASE_FRAGMENTS = st.lists(
    st.sampled_from([*"'  \n\u00a0stlrevmda1.é漢", "'ll", "ing", "the"]), max_size=40
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(EDGE_CASE_FRAGMENTS.map("".join) | st.text(), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_encode_matches_tiktoken_for_any_text_and_leaf_size(
    vocabulary, expected, texts, leaf_bytes
):
    encoded = encode(pa.array(texts), vocabulary, CHARACTER_CLASSES, leaf_bytes)
    assert encoded.to_pylist() == [expected(text) for text in texts]


def test_window_expands_to_cover_cascading_merge_shifts():
    doubling_vocab = Vocabulary([*BYTE_TOKENS, b"ba", b"aa", b"aaaa", b"aaaaaaaa"])
    texts = [prefix + "a" * count for prefix in ("", "b") for count in range(150)]
    encoded = encode(pa.array(texts), doubling_vocab, CHARACTER_CLASSES, leaf_bytes=3)
    assert encoded.to_pylist() == list(map(tiktoken_encoder(doubling_vocab), texts))


@pytest.mark.parametrize(
    "tokens", [BYTE_TOKENS[1:], [*BYTE_TOKENS, b"abc"], [*BYTE_TOKENS, b"abc", b"ab"]]
)
def test_vocabulary_rejects_invalid_merge_ranks(tokens):
    with pytest.raises(ValueError):
        Vocabulary(tokens)


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, expected):
    long_word = "".join(random.Random(1).choices("etaoinshrdlu", k=200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        long_word,
        " " * 50_001 + "x",
        random_text(1, 100_000),
    ]
    docs = documents(spark, [(None, text) for text in texts * 2]).withColumn(
        "token_ids", F.lit(0)
    )
    rows = decode_tokens(encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.token_ids == expected(row.text or "") and row.n_tokens == len(
            row.token_ids
        )
        assert row.decoded == (row.text or "").encode()


def test_null_token_ids_decode_to_empty_bytes(spark, vocabulary, expected):
    ids_df = spark.createDataFrame(
        [(None,), ([None, *expected("ab cd")],)], "token_ids array<int>"
    )
    assert sorted(
        row.decoded for row in decode_tokens(ids_df, vocabulary).collect()
    ) == [b"", b"ab cd"]


def test_round_trip_digests_match_tiktoken(spark, small_sample_dir, expected):
    rows = collect_by_id(token_round_trips(spark, small_sample_dir))
    for doc in read_rows(small_sample_dir, "documents"):
        ids = expected(doc["text"])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = [
            hashlib.sha256(data).hexdigest() for data in (packed, doc["text"].encode())
        ]
        assert rows[doc["doc_id"]][1:] == (len(ids), *digests)
