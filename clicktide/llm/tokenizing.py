"""Batch text encoding with a cache, so that each distinct word is tokenized only once.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, the layout that training data loaders
memory-map.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clicktide.llm.batches import unflatten_bytes, flatten_bytes, concat_binary_ranges

ID_TYPE = np.dtype("<u4")
# Larger than other operators' blocks, since a larger block has fewer distinct words per byte.
TOKENIZER_BLOCK_BYTES = 2 << 20

# False for the lead byte of any UTF-8 sequence that may be whitespace.
_NO_SPACE_LEAD = ~np.isin(
    np.arange(256), list(b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3")
)
_CACHE_BYTES = 40 << 20
_CACHE = pa.schema([("chunk", pa.string()), ("ids", pa.binary())])


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``). Only the driver reads the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class CachingEncoder:
    """Encodes texts with a function that maps text chunks to token ids, keeping its results in a bounded cache.

    The cache is an Arrow table, which uses a fifth of the memory per word that a ``dict`` would.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[bytes]]) -> None:
        self._encode_chunks = encode_chunks
        self._cache = _CACHE.empty_table()

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        data, offsets = flatten_bytes(texts)
        boundaries = _chunk_boundaries(data, offsets)
        chunks = (
            unflatten_bytes(data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        encoded = self._ids_of(chunks.dictionary.cast(pa.string()))
        return concat_binary_ranges(
            encoded.take(chunks.indices), np.searchsorted(boundaries, offsets)
        )

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        if self._cache.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to appear first.
            self._cache = self._cache[: len(self._cache) // 2]
        matches = pc.index_in(self._cache["chunk"], distinct_chunks)
        cached_indices = matches.drop_null().to_numpy()
        cached_ids = self._cache["ids"].filter(matches.is_valid())
        new_indices = np.delete(np.arange(len(distinct_chunks)), cached_indices)
        new_chunks = distinct_chunks.take(new_indices)
        new_ids = pa.array(
            self._encode_chunks(new_chunks.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        self._cache = pa.concat_tables(
            [self._cache, pa.table([new_chunks, new_ids], schema=_CACHE)]
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.append(cached_indices, new_indices))
        )


def load_encoder_factory(path: str | Path) -> Callable[[], CachingEncoder]:
    """Load a ``tokenizers`` byte-level BPE file and return a factory that creates its encoder inside a task.

    Special token strings are encoded as ordinary text, so that a document cannot inject a control token.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    splitter = config["pre_tokenizer"] or {}
    is_plain = (
        splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
    )
    if (
        not is_plain
        or config["normalizer"]
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    # Byte-level tokens use one character per byte, so string length equals byte length.
    vocabulary = config["model"]["vocab"]
    token_lengths = np.bincount(
        list(vocabulary.values()), list(map(len, vocabulary))
    ).astype(np.int64)

    def create_encoder() -> CachingEncoder:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_chunks(chunks: list[str], batch_size: int = 1000) -> Iterable[bytes]:
            for start in range(0, len(chunks), batch_size):
                batch = chunks[start : start + batch_size]
                (encoding,) = tokenizer.encode_batch_fast(
                    [batch], is_pretokenized=True, add_special_tokens=False
                )
                ids, (_, offsets) = np.array(encoding.ids, ID_TYPE), flatten_bytes(
                    pa.array(batch)
                )
                bounds = np.searchsorted(
                    np.cumsum(token_lengths[ids]), offsets, "right"
                )
                yield from unflatten_bytes(ids, bounds * ID_TYPE.itemsize).to_numpy(
                    zero_copy_only=False
                )

        return CachingEncoder(encode_chunks)

    return create_encoder


def _chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets at which the byte-level pre-tokenizer is guaranteed to split.

    Its regex always splits between an ASCII letter and an ASCII non-letter. When non-whitespace follows, it also splits
    before a space and after a single line feed. The two sides of such a boundary are tokenized independently.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    is_boundary[spaces] |= _NO_SPACE_LEAD[data[spaces + 1]]
    is_boundary[newlines + 1] |= (
        _NO_SPACE_LEAD[data[newlines + 1]]
        & _NO_SPACE_LEAD[data[newlines - 1]]
        & (data[newlines - 1] < 0x80)
    )
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
