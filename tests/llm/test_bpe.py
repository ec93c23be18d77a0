"""Tests for BPE encoding parity with tiktoken and lossless round-trip decoding."""

import hashlib
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, values_sorted_by
from tests.support import read_stored_rows, values
from tunelens.llm import bpe, queries, recipes

TEXTS = [
    None,
    "",
    " ",
    "it's  I'LL\t\n\n  x \r\n",
    "<|endoftext|> is plain text",
    "naïve 日本語 😀👍🏽 \x00\x1c\x85\xa0  ٣²",
    "a" * 20_001,
    "=" * 999 + " " * 300,
    "many words, " * 50_000,
    *["a repeated row"] * 2,
]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return recipes.vocabulary(tokenizer_dir)


def tiktoken_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    docs = make_documents_df(spark, TEXTS).withColumns(
        dict.fromkeys(["token_ids", "decoded"], F.lit(1))
    )
    actual = bpe.decode(bpe.encode(docs, vocabulary, shard_bytes=1_000), vocabulary)
    encode = tiktoken_encoder(vocabulary)
    expected = [
        (i, encode(text or ""), (text or "").encode()) for i, text in enumerate(TEXTS)
    ]
    assert values(actual, "doc_id", "token_ids", "decoded") == expected
    assert (
        values(bpe.round_trip(docs, vocabulary), "doc_id", "token_ids", "decoded")
        == expected
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("aaabbb ", max_size=40), min_size=1, max_size=4),
)
def test_encoding_matches_tiktoken_for_arbitrary_merge_ranks(tokens, texts):
    token_bytes = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    vocabulary = bpe.Vocabulary.of(
        {token: rank for rank, token in enumerate(token_bytes)}
    )
    actual = bpe.encode_texts(pa.array(texts), vocabulary).to_pylist()
    assert actual == list(map(tiktoken_encoder(vocabulary), texts))


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [None, [], [64, 65], [64, None], [-1], [50_256], [2**31 - 1]]
    encoded = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    )
    decoded = values_sorted_by(bpe.decode(encoded.coalesce(1), vocabulary), "decoded")
    assert decoded == [None, b"", b"ab", None, None, None, None]


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary.of({b"a": 0})


def test_query_returns_digests_for_every_document(spark, sample_dir, vocabulary):
    encode = tiktoken_encoder(vocabulary)
    expected = []
    for doc_id, text in values(
        read_stored_rows(sample_dir, "documents"), "doc_id", "text"
    ):
        ids = encode(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    actual = queries.bpe_round_trip(spark, sample_dir)
    assert values(actual, *actual.columns) == expected
