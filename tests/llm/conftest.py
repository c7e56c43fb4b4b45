"""Fixtures for the corpus operator tests."""

from __future__ import annotations

import base64

import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from clicktide.llm.bpe import SPLIT_PATTERN, Vocabulary
from clicktide.llm.queries import RANK_FILE, TOKENIZER_FILE
from clicktide.llm.tokenizing import resolve_vocabulary_path


@pytest.fixture(scope="session")
def corpus(shop_logs) -> str:
    """Return a data directory with documents, labels, pages and embeddings."""
    return shop_logs


@pytest.fixture(scope="session")
def texts(corpus) -> dict[int, str]:
    """Return the corpus texts keyed by ``doc_id``."""
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(resolve_vocabulary_path(RANK_FILE))


@pytest.fixture(scope="session")
def tiktoken_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split, resolve_vocabulary_path(RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(TOKENIZER_FILE)))
    tokenizer.encode_special_tokens = True
    return tokenizer
