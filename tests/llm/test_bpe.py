"""Tests for byte-level BPE, using the tiktoken and tokenizers libraries as references."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm import bpe, queries, tokenizing
from clicktide.llm.perfect_hash import PerfectHashMap
from tests.llm.odd_rows import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\n\t\r\x0b\x1c\x85  　 ''.,-1²asé漢́",
    "ll",
    "re",
    "the",
    "\U0001f600",
]
TEXT_BLOCKS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=8,
)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def library_encoder():
    return tokenizing.load_encoder_factory(
        tokenizing.resolve_vocabulary_path(queries.TOKENIZER_FILE)
    )()


@settings(deadline=None)
@given(st.sets(st.binary(max_size=6), min_size=1, max_size=60))
def test_hash_is_minimal_and_perfect(keys):
    table = PerfectHashMap({key: value for value, key in enumerate(keys)})
    assert (
        sorted(map(table.slot, keys))
        == list(map(table.get, keys))
        == list(range(len(keys)))
    )
    assert table.get(b"longer than any key") is None


@settings(deadline=None, max_examples=300)
@given(texts=TEXT_BLOCKS)
def test_chunk_caching_preserves_token_ids(
    vocabulary, library_encoder, tiktoken_encoding, texts
):
    expected = [
        pack_token_ids(tiktoken_encoding.encode_ordinary(text)) for text in texts
    ]
    assert vocabulary.encoder()(pa.array(texts)).to_pylist() == expected
    assert library_encoder(pa.array(texts)).to_pylist() == expected


def test_cache_eviction_preserves_token_ids(vocabulary, tiktoken_encoding, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 0)
    encoder = vocabulary.encoder()
    for text in ("one unheardof word", "another unheardof word"):
        assert encoder(pa.array([text]))[0].as_py() == pack_token_ids(
            tiktoken_encoding.encode_ordinary(text)
        )


def test_query_digests_match_tiktoken(spark, corpus, texts, tiktoken_encoding):
    def build_expected_row(text):
        ids = tiktoken_encoding.encode_ordinary(text)
        return (
            len(ids),
            hashlib.sha256(pack_token_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = {
        row.doc_id: row[1:] for row in queries.token_round_trip(spark, corpus).collect()
    }
    assert rows == {doc_id: build_expected_row(text) for doc_id, text in texts.items()}


def test_round_trip_handles_edge_case_texts(spark, vocabulary, tiktoken_encoding):
    decoded_df = bpe.decode(
        bpe.encode(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), vocabulary
        ),
        vocabulary,
    )
    assert collect_by_doc_id(decoded_df, "token_ids") == [
        pack_token_ids(tiktoken_encoding.encode_ordinary(text or ""))
        for text in EDGE_CASE_TEXTS
    ]
    assert collect_by_doc_id(decoded_df, "decoded") == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []


@pytest.mark.parametrize("ids", [pack_token_ids([50_256]), b"\x01"])
def test_decode_rejects_invalid_token_ids(vocabulary, ids):
    with pytest.raises(ValueError):
        vocabulary.decode(pa.array([ids]))
