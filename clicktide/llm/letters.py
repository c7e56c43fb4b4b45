"""Encode blocks of texts as arrays of lowercase code points for word and n-gram feature extraction."""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex

from clicktide.llm.batches import mix64

_HASH_BASE = 0x9E3779B97F4A7C15


class EncodedTexts(NamedTuple):
    """Concatenated texts with one code per character: the lowercase code point for a letter, otherwise 0.

    Text ``i`` lies strictly between ``bounds[i]`` and ``bounds[i + 1]``, both of which index zero separators.
    """

    codes: np.ndarray
    bounds: np.ndarray

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end offsets of each run of letters."""
        boundaries = np.flatnonzero(np.diff(self.codes != 0)) + 1
        return boundaries[::2], boundaries[1::2]

    def hashes(self, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
        """Return the 64-bit hashes of the spans from ``starts`` to each array of offsets in ``ends``."""
        size = len(self.codes)
        powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        prefix_sums = np.cumsum(powers * self.codes)
        # Dividing by the power at a span's start makes its polynomial hash independent of position.
        inverse_powers = powers[size - starts] * np.uint64(
            pow(_HASH_BASE, -size, 1 << 64)
        )
        return [
            mix64((prefix_sums[end - 1] - prefix_sums[starts - 1]) * inverse_powers)
            for end in ends
        ]


class Alphabet:
    """Lookup table from Unicode letters and combining marks to their lowercase forms. Build one per task."""

    def __init__(self) -> None:
        code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
        characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        self._lower = np.zeros_like(code_points)
        for match in regex.finditer(r"[\p{L}\p{M}]+", characters):
            self._lower[slice(*match.span())] = code_points[slice(*match.span())]
        for capital in regex.findall(r"[\p{Lu}\p{Lt}]", characters):
            self._lower[ord(capital)] = ord(capital.lower()[0])

    def read(self, texts: pa.Array) -> EncodedTexts:
        """Encode a block of texts as lowercase code points."""
        strings = texts.to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )
        return EncodedTexts(
            self._lower.take(code_points),
            np.cumsum([0, *(len(text) + 1 for text in strings)]),
        )
