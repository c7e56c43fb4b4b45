"""Toxic passage detection using maximum-scoring segments of word log-odds.

Each word is scored with the log-odds that it comes from a toxic text: high for words in a learned lexicon and slightly
negative for all others. A linear scan finds all maximal segments, an extreme-value distribution fitted to clean texts
determines which are significant for the text's length, and their total surprisal is calibrated to a probability. An
insult is therefore detected even in a long text, while scattered chance matches do not accumulate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.batches import (
    map_column_batches,
    mix64,
    iter_task_blocks,
    sanitize_text,
)
from clicktide.llm.letters import Alphabet, EncodedTexts
from clicktide.llm.segments import ExtremeValueLaw, maximal_segments
from clicktide.session import ScratchSpace

_STEM_LETTERS = 5
# Lexicon thresholds: a term's minimum log-likelihood ratio against independence (p < 0.0001) and minimum log-odds.
_MIN_EVIDENCE = 8.0
_MIN_LOG_ODDS = 1.5
_MAX_BACKGROUND = -1e-3
_OUTPUT_SCHEMA = "score double, passages array<struct<start: bigint, end: bigint, log_odds: double, p_value: double>>"


class Words(NamedTuple):
    """The words in a block of texts. Text ``i`` covers the word indices ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    stems: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, encoded: EncodedTexts) -> Words:
        """Hash each word and its stem, and record the word's offsets within its text."""
        starts, ends = encoded.word_spans()
        hashes, stems = encoded.hashes(
            starts, ends, np.minimum(ends, starts + _STEM_LETTERS)
        )
        first_word_indices = np.searchsorted(starts, encoded.bounds)
        text_offsets = np.repeat(encoded.bounds[:-1] + 1, np.diff(first_word_indices))
        return cls(
            hashes,
            mix64(stems),
            starts - text_offsets,
            ends - text_offsets,
            first_word_indices,
        )


class Lexicon(NamedTuple):
    """Sorted hashes of toxic words and stems, their log-odds, and the background log-odds for all other words."""

    terms: np.ndarray
    log_odds: np.ndarray
    background: float

    def segments(self, words: Words) -> list[list[tuple[int, int, float]]]:
        """Return each text's maximal segments as ``(start, end, score)`` tuples."""
        word_scores = self._look_up(words.hashes)
        scores = np.where(word_scores > 0, word_scores, self._look_up(words.stems))
        hits = np.flatnonzero(scores)
        hits_by_text = np.split(hits, np.searchsorted(hits, words.first[1:-1]))
        return [
            self._scan(words, indices, scores[indices]) if len(indices) else []
            for indices in hits_by_text
        ]

    def _scan(
        self, words: Words, indices: np.ndarray, scores: np.ndarray
    ) -> list[tuple[int, int, float]]:
        # No segment ends within a run of non-lexicon words, so collapse each run into one item.
        items = np.empty(2 * len(indices) - 1)
        items[::2], items[1::2] = scores, (np.diff(indices) - 1) * self.background
        return [
            (
                int(words.starts[indices[first // 2]]),
                int(words.ends[indices[last // 2]]),
                score,
            )
            for first, last, score in maximal_segments(items.tolist())
        ]

    def _look_up(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.terms):
            return np.zeros(len(hashes))
        indices = np.searchsorted(self.terms[:-1], hashes)
        return np.where(self.terms[indices] == hashes, self.log_odds[indices], 0.0)


class ToxicityModel(NamedTuple):
    """A lexicon, the null distribution of segment scores, a p-value threshold, and logistic calibration parameters."""

    lexicon: Lexicon
    chance: ExtremeValueLaw
    significance: float
    intercept: float = 0.0
    slope: float = 0.0

    def weigh(self, scores: list[float], n_words: int) -> tuple[float, np.ndarray]:
        """Return a text's surprisal and the p-value of each segment.

        The surprisal is the sum over significant segments, or the maximum if none is significant.
        """
        if not scores:
            return 0.0, np.zeros(0)
        surprisal = self.chance.surprise(np.array(scores), n_words)
        p_values = np.exp(-surprisal)
        return (
            max(surprisal[p_values <= self.significance].sum(), surprisal.max()),
            p_values,
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 100_000,
    prior: float = 2.0,
    significance: float = 0.05,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` labels are used, sampled by a hash of their id, and the lexicon holds at most ``max_terms``
    terms. ``prior`` is the Dirichlet pseudo-count per term, split in proportion to class size. Null labels and ids are
    ignored, and examples are deduplicated by id, keeping the greatest text and label. Unless both classes are present,
    the lexicon is empty and every text scores the smoothed share of toxic examples, or 0.5 if there are no examples.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = F.broadcast(
        deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    labelled = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    labelled = (
        labelled.groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.store(labelled, "toxicity-examples")
        lexicon = _learn_lexicon(
            scratch.store(_word_counts(examples), "toxicity-counts"), max_terms, prior
        )
        return _calibrate(examples, lexicon, significance)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its significant ``passages``.

    A passage has ``start`` and ``end`` offsets in code points, ``log_odds`` and ``p_value``. Every row is kept and
    scored independently on its full text. A null or empty text gets no passages and the lowest score. Existing columns
    with the same names are replaced.
    """

    def create_scorer():
        alphabet = Alphabet()

        def score_batch(texts: pa.Array) -> tuple[np.ndarray, list]:
            words = Words.of(alphabet.read(texts))
            surprisals = []
            passages = []
            for segments, n_words in zip(
                model.lexicon.segments(words), np.diff(words.first), strict=True
            ):
                surprisal, p_values = model.weigh(
                    [log_odds for *_, log_odds in segments], n_words
                )
                surprisals.append(surprisal)
                significant = np.flatnonzero(p_values <= model.significance)
                passages.append(
                    [(*segments[index], p_values[index]) for index in significant]
                )
            return (
                _logistic(model.intercept + model.slope * np.log1p(surprisals)),
                passages,
            )

        return score_batch

    return map_column_batches(
        docs, sanitize_text(text_col), _OUTPUT_SCHEMA, create_scorer
    )


def _word_counts(examples: DataFrame) -> DataFrame:
    """Compute each word's document frequency in ``toxic`` and ``clean`` texts.

    Counts are deduplicated by context: texts in which the word first occurs between the same two words count once.
    Otherwise a toxic text with a thousand duplicates would make all its words look toxic.
    """

    def extract_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        for block in iter_task_blocks(batches):
            words = Words.of(alphabet.read(block["text"]))
            text_indices = np.repeat(
                np.arange(len(block), dtype=np.uint64), np.diff(words.first)
            )
            same_text = text_indices[1:] == text_indices[:-1]
            context = np.zeros_like(words.hashes)
            context[1:] += words.hashes[:-1] * same_text
            context[:-1] += mix64(words.hashes[1:]) * same_text
            _, indices = np.unique(words.hashes + text_indices, return_index=True)
            toxic = block["toxic"].take(text_indices[indices])
            keys = [
                words.hashes[indices].view(np.int64),
                words.stems[indices].view(np.int64),
                context[indices].astype(np.int32),
            ]
            yield pa.record_batch([*keys, toxic], ["term", "stem", "context", "toxic"])

    occurrences = examples.mapInArrow(
        extract_first_occurrences,
        "term bigint, stem bigint, context int, toxic boolean",
    ).distinct()
    return occurrences.groupBy("term", "stem").agg(
        F.expr("count_if(toxic) AS toxic"), F.expr("count_if(NOT toxic) AS clean")
    )


def _learn_lexicon(counts: DataFrame, max_terms: int, prior: float) -> Lexicon:
    """Select significantly toxic words and stems. Stem counts aggregate only words that do not qualify on their own."""
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in ("toxic", "clean")]
    n_toxic, n_clean = counts.agg(*totals).first()
    if not n_toxic or not n_clean:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0), _MAX_BACKGROUND)
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_share = n_toxic / (n_toxic + n_clean)

    def divergence(count: Column, expected_share: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / (toxic + clean) / expected_share)
        ).otherwise(0)

    llr = divergence(toxic, toxic_share) + divergence(clean, 1 - toxic_share)
    log_odds = F.log(
        (toxic / toxic_share + prior) / (clean / (1 - toxic_share) + prior)
    )
    is_significant = (llr >= _MIN_EVIDENCE) & (log_odds >= _MIN_LOG_ODDS)
    stems = (
        counts.filter(~is_significant).groupBy(F.col("stem").alias("term")).agg(*totals)
    )
    top_terms = (
        counts.drop("stem")
        .unionByName(stems)
        .filter(is_significant)
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
    )
    hashes, weights, toxic_counts, clean_counts = map(
        np.asarray, top_terms.select("term", log_odds, toxic, clean).toArrow().columns
    )
    background = np.log1p(-toxic_counts.sum() / (n_toxic + 1)) - np.log1p(
        -clean_counts.sum() / (n_clean + 1)
    )
    order = np.argsort(hashes.view(np.uint64))
    return Lexicon(
        hashes.view(np.uint64)[order],
        weights[order],
        min(float(background), _MAX_BACKGROUND),
    )


def _calibrate(
    examples: DataFrame, lexicon: Lexicon, significance: float
) -> ToxicityModel:
    """Fit the null distribution to the clean examples' segments, and the logistic calibration to all examples."""

    def create_segment_scorer():
        alphabet = Alphabet()

        def score_segments(texts: pa.Array) -> tuple[np.ndarray, list]:
            words = Words.of(alphabet.read(texts))
            return np.diff(words.first), [
                [score for *_, score in segments]
                for segments in lexicon.segments(words)
            ]

        return score_segments

    scored = map_column_batches(
        examples,
        F.col("text"),
        "n_words bigint, scores array<double>",
        create_segment_scorer,
    ).drop("text")
    rows = sorted(scored.collect())
    clean_rows = [row for row in rows if not row.toxic]
    clean_scores = np.array([score for row in clean_rows for score in row.scores])
    null_distribution = ExtremeValueLaw.fit(
        clean_scores, sum(row.n_words for row in clean_rows), _MIN_LOG_ODDS
    )
    model = ToxicityModel(lexicon, null_distribution, significance)
    log_surprisals = np.log1p([model.weigh(row.scores, row.n_words)[0] for row in rows])
    intercept, slope = _fit_logistic(
        log_surprisals, np.array([row.toxic for row in rows], float)
    )
    return model._replace(intercept=intercept, slope=max(slope, 0.0))


def _fit_logistic(
    feature: np.ndarray, labels: np.ndarray, ridge: float = 0.1, n_iter: int = 50
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method. The ridge penalty keeps both finite for separable classes."""
    design = np.column_stack([np.ones(len(feature)), feature])
    weights = np.zeros(2)
    for _ in range(n_iter):
        predicted = _logistic(design @ weights)
        hessian = (design.T * predicted * (1 - predicted)) @ design + ridge * np.eye(2)
        weights += np.linalg.solve(
            hessian, design.T @ (labels - predicted) - ridge * weights
        )
    return float(weights[0]), float(weights[1])


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
