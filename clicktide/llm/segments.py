"""Find the maximal scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# Pseudocount, in segments, that shrinks the fitted decay towards its theoretical value of 1 for log-odds scores.
_PRIOR_SEGMENTS = 20


class Segment(NamedTuple):
    """An inclusive index range from ``first`` to ``last`` and its total ``score``."""

    first: int
    last: int
    score: float


def maximal_segments(scores: Iterable[float]) -> list[Segment]:
    """Return all disjoint maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    A segment is maximal if neither trimming nor extending it improves it.
    """
    # Each candidate holds its first and last index, the cumulative score before and after it, and the index of the
    # nearest earlier candidate that starts at a lower cumulative score.
    candidates: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for last, score in enumerate(scores):
        first, start_total, total = last, total, total + score
        if score <= 0:
            continue
        lower_idx = len(candidates) - 1
        while lower_idx >= 0:
            prev_first, _, prev_start_total, prev_end_total, prev_lower_idx = (
                candidates[lower_idx]
            )
            if prev_start_total < start_total:
                if prev_end_total >= total:
                    break
                first, start_total = prev_first, prev_start_total
                del candidates[lower_idx:]
            lower_idx = prev_lower_idx
        candidates.append((first, last, start_total, total, lower_idx))
    return [
        Segment(first, last, end_total - start_total)
        for first, last, start_total, end_total, _ in candidates
    ]


class ExtremeValueLaw(NamedTuple):
    """Karlin-Altschul null distribution of segment scores.

    The expected number of segments scoring above ``s`` by chance in ``n`` items is ``n * exp(log_rate - decay * s)``.
    """

    decay: float
    log_rate: float

    @classmethod
    def fit(
        cls, background_scores: np.ndarray, num_items: int, min_score: float
    ) -> ExtremeValueLaw:
        """Fit an exponential tail to the upper half of the segment scores seen in ``num_items`` background items."""
        threshold = (
            float(np.median(background_scores)) if len(background_scores) else min_score
        )
        excess = background_scores[background_scores >= threshold] - threshold
        decay = float(
            (len(excess) + _PRIOR_SEGMENTS) / (np.sort(excess).sum() + _PRIOR_SEGMENTS)
        )
        return cls(
            decay,
            float(np.log((len(excess) + 1) / (num_items + 1))) + decay * threshold,
        )

    def surprise(self, scores: np.ndarray, num_items: int) -> np.ndarray:
        """Return the negative log Gumbel probability that the top segment in ``num_items`` items reaches each score."""
        log_expected = self.log_rate + np.log(max(num_items, 1)) - self.decay * scores
        # Far in the tail the probability equals the expected count, which would underflow outside log space.
        clipped = np.clip(log_expected, -30, 30)
        return np.maximum(clipped - log_expected, 0) - np.log(
            -np.expm1(-np.exp(clipped))
        )
