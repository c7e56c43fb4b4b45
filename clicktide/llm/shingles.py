"""Build sets of 64-bit word shingle hashes and compute their exact intersection sizes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from clicktide.llm.batches import blocks, mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COLUMNS_PER_PRODUCT = 1024


class ShingleSets(NamedTuple):
    """Concatenated sorted shingle sets for a batch of texts. Set ``i`` is ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build each text's set of distinct shingles of ``shingle_words`` words. A shorter text yields one shingle.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text without words yields an empty set.
        """
        parts = [cls._of_block(block, shingle_words) for block in blocks(texts)]
        sizes = np.concatenate([np.diff(part.bounds) for part in parts])
        return cls(
            np.concatenate([part.hashes for part in parts]),
            np.append(0, np.cumsum(sizes)),
        )

    @classmethod
    def _of_block(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        word_hashes, bounds = _word_hashes(texts)
        word_counts = np.diff(bounds)
        remaining_words = np.repeat(bounds[1:], word_counts) - np.arange(
            len(word_hashes)
        )
        shingles = word_hashes.copy()
        for shift in range(1, shingle_words):
            shingles *= _HASH_MULTIPLIER
            shingles[:-shift] += word_hashes[shift:] * (
                remaining_words[:-shift] > shift
            )
        shingles, counts = mix64(shingles), np.maximum(
            word_counts - shingle_words + 1, np.minimum(word_counts, 1)
        )
        sorted_hashes = np.concatenate(
            [
                np.sort(shingles[i : i + n])
                for i, n in zip(bounds[:-1], counts, strict=True)
            ]
        )
        offsets = np.append(0, np.cumsum(counts))
        distinct_mask = np.ones(len(sorted_hashes), bool)
        distinct_mask[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        distinct_mask[offsets[:-1][counts > 0]] = True
        return cls(
            sorted_hashes[distinct_mask],
            np.append(0, np.cumsum(distinct_mask))[offsets],
        )

    def intersections(self, rows: slice) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes for the sets in ``rows``, with set sizes on the diagonal."""
        bounds = self.bounds[rows.start : rows.stop + 1]
        hashes = self.hashes[bounds[0] : bounds[-1]]
        sizes = np.diff(bounds)
        order = np.argsort(hashes, kind="stable")
        is_duplicate = np.append(False, np.diff(hashes[order]) == 0)
        # Only shingles shared by multiple sets get a column in the incidence matrix.
        shared = is_duplicate | np.roll(is_duplicate, -1)
        set_ids = np.repeat(np.arange(len(sizes)), sizes)[order[shared]]
        columns = np.cumsum(~is_duplicate[shared]) - 1
        intersection_sizes = np.zeros((len(sizes), len(sizes)), np.int64)
        num_columns = columns.max(initial=-1) + 1
        for start in range(0, num_columns, _COLUMNS_PER_PRODUCT):
            chunk = slice(
                *np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT])
            )
            incidence = np.zeros(
                (len(sizes), min(num_columns - start, _COLUMNS_PER_PRODUCT)), np.float32
            )
            incidence[set_ids[chunk], columns[chunk] - start] = 1
            intersection_sizes += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersection_sizes, sizes)
        return intersection_sizes


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.large_binary())
    # Leading or trailing whitespace yields an empty word.
    nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return (
        hashes[encoded.indices.to_numpy()[nonempty]],
        np.append(0, np.cumsum(nonempty))[word_lists.offsets.to_numpy()],
    )
