"""Byte-level BPE with a two-tier lookup.

Pre-tokens that exactly match a vocabulary entry are resolved with a minimal perfect hash. The rest are merged from
their bytes using a linked list and a heap of candidate pairs, so even very long words take O(n log n) time.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.batches import (
    map_column_batches,
    flatten_bytes,
    concat_binary_ranges,
    cache_per_worker,
    sanitize_text,
)
from clicktide.llm.perfect_hash import PerfectHashMap
from clicktide.llm.tokenizing import ID_TYPE, TOKENIZER_BLOCK_BYTES, CachingEncoder

# Pre-tokenization regex used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """A BPE vocabulary mapping byte strings to ranks. A rank is both the token ID and its position in merge order."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        self.size = max(ranks.values()) + 1
        self._ranks = dict(ranks)
        self._whole_tokens = PerfectHashMap(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(self.size)), pa.large_binary()
        )

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encoder(self) -> CachingEncoder:
        """Create an encoder, with its own cache, that maps a block of texts to token IDs."""
        return CachingEncoder(self._encode_chunks)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each packed sequence of token IDs to bytes."""
        data, offsets = flatten_bytes(token_ids)
        if np.any(offsets % ID_TYPE.itemsize):
            raise ValueError("Token ids must be whole 32-bit integers")
        ids = data.view(ID_TYPE)
        if (
            ids.max(initial=0) >= self.size
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("A token id is not in the vocabulary")
        return concat_binary_ranges(tokens, offsets // ID_TYPE.itemsize)

    def _encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        pretokenize = regex.compile(SPLIT_PATTERN).findall
        get_rank = self._whole_tokens.get
        for chunk in chunks:
            ids: list[int] = []
            for piece in map(str.encode, pretokenize(chunk)):
                rank = get_rank(piece)
                ids += self._merge(piece) if rank is None else (rank,)
            yield struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, piece: bytes) -> list[int]:
        """Apply all BPE merges, lowest rank first and leftmost on ties. Segments are indexed by start offset."""
        get_rank, size = self._ranks.get, len(piece)
        next_start = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if middle >= end or next_start[middle] != end:
                continue
            # Point the removed segment past the end to invalidate stale heap entries that reference it.
            next_start[start], next_start[middle], prev_start[end] = (
                end,
                size + 1,
                start,
            )
            if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))
        return [
            get_rank(piece[start:end])
            for start, end in enumerate(next_start)
            if end <= size
        ]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` (little-endian 32-bit integers) and ``n_tokens``, with no special-token handling.

    With ``round_trip``, also add ``decoded`` as :func:`decode` would, without a second UDF call. No rows are dropped
    or truncated; null or empty text yields no IDs. Existing columns with the same names are replaced.
    """
    get_encoder = cache_per_worker(docs.sparkSession, vocabulary.encoder)

    def create_processor():
        encoder = get_encoder()

        def encode_block(texts: pa.Array) -> list[pa.Array]:
            token_ids = encoder(texts)
            return (
                [token_ids, vocabulary.decode(token_ids)] if round_trip else [token_ids]
            )

        return encode_block

    output_ddl = (
        "token_ids binary, decoded binary" if round_trip else "token_ids binary"
    )
    encoded = map_column_batches(
        docs,
        sanitize_text(text_col),
        output_ddl,
        create_processor,
        TOKENIZER_BLOCK_BYTES,
    )
    return encoded.withColumn(
        "n_tokens", F.expr(f"length(token_ids) DIV {ID_TYPE.itemsize}")
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the token bytes. Null input yields empty bytes; an unknown ID raises an error.

    The result is binary because a token sequence may end in the middle of a multi-byte character.
    """
    ids = F.coalesce(token_ids_col, F.lit(b""))
    return map_column_batches(
        encoded, ids, "decoded binary", lambda: lambda block: [vocabulary.decode(block)]
    )
