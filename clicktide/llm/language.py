"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword. Each bit has a naive Bayes classifier over character n-grams that separates the languages
coded 1 from those coded -1. The predicted language is the one whose codeword has the lowest loss against the classifier
outputs, with each bit weighted by its accuracy for that language (Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.batches import map_column_batches, blocks, sanitize_text
from clicktide.llm.letters import Alphabet, EncodedTexts
from clicktide.session import ScratchSpace

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Smoothing: the minimum probability of any n-gram in any language, regardless of sample size.
_PROBABILITY_FLOOR = 0.1 / _BUCKETS
_MAX_LANGUAGES = 256
_MAX_EXHAUSTIVE_LANGUAGES = 6
# The margin of a long monolingual text, and the n-gram count at which a text reaches half that margin.
_FULL_MARGIN = 3.0
_HALF_MARGIN_NGRAMS = 20
_CHARS_PER_STEP = 1 << 15
LETTER = r"\p{L}"


class LanguageModel(NamedTuple):
    """An ECOC model: a +1/-1 codeword and bit weights per language, and classifier weights per n-gram bucket."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    votes: np.ndarray

    def margins(self, encoded: EncodedTexts) -> np.ndarray:
        """Return the margin of each bit's classifier for each text."""
        buckets = _ngram_buckets(encoded)
        sums = np.zeros((len(encoded.bounds), self.votes.shape[1]))
        for offset in range(0, buckets.shape[1], _CHARS_PER_STEP):
            chunk = buckets[:, offset : offset + _CHARS_PER_STEP]
            first, last = np.searchsorted(
                encoded.bounds, [offset, offset + chunk.shape[1] - 1]
            )
            starts = np.append(0, encoded.bounds[first:last] + 1 - offset)
            # Sum in double precision so that a text's result does not depend on the other texts in the block.
            sums[first : last + 1] += np.add.reduceat(
                self.votes.take(chunk, axis=0).sum(axis=0), starts, dtype=float
            )
        n_ngrams = np.add.reduceat(
            (buckets < _BUCKETS).sum(axis=0, dtype=np.uint8),
            encoded.bounds[:-1] + 1,
            dtype=float,
        )
        return _FULL_MARGIN * sums[1:] / (n_ngrams[:, None] + _HALF_MARGIN_NGRAMS)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert margins to language probabilities using the weighted logistic loss against each codeword."""
        loss = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return odds / odds.sum(axis=1, keepdims=True)


def code_matrix(n_languages: int) -> np.ndarray:
    """Build well-separated codewords: an exhaustive code for few languages, otherwise the best of 100 random codes."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, max(1 << n_languages >> 1, 2))
        return 1 - 2 * (splits >> np.arange(n_languages)[:, None] & 1)
    n_bits = math.ceil(10 * math.log2(n_languages))
    rng = np.random.default_rng(0)
    balanced_code = np.tile(1 - 2 * (np.arange(n_languages)[:, None] % 2), n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def train_language_model(
    docs: DataFrame, docs_per_language: int = 2000
) -> LanguageModel:
    """Train on ``text`` and ``lang``, sampling about ``docs_per_language`` documents for each of up to 256 languages.

    Rows are sampled by a hash of ``doc_id`` and deduplicated by language and text. Rows with no language or no letters
    are ignored. A model trained on no languages predicts ``und`` for every text.
    """
    labelled = docs.select(
        "doc_id", F.col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna(subset="lang")
    doc_counts = dict(labelled.groupBy("lang").count().take(_MAX_LANGUAGES + 1))
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    count_map = F.create_map(
        *(F.lit(x) for pair in doc_counts.items() for x in pair)
    ).cast("map<string, bigint>")
    is_sampled = (
        F.pmod(F.xxhash64("doc_id"), count_map[F.col("lang")]) < docs_per_language
    )
    sample = (
        labelled.filter(is_sampled & F.col("text").rlike(LETTER))
        .select("lang", "text")
        .distinct()
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.store(sample, "language-examples")
        model = _fit_bits(_ngram_counts(examples))
        return (
            model._replace(reliability=_bit_reliability(examples, model))
            if model.languages
            else model
        )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", min_gap: float = 0.5
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag.

    A prediction is ambiguous if the top two probabilities differ by less than ``min_gap``. Every row is kept and
    classified independently on its full text; ties are broken alphabetically. A text that is null or has no letters is
    ``und`` and ambiguous, with score 0. Existing columns with the same names are overwritten.
    """

    def make_predictor():
        alphabet = Alphabet()
        has_letter = regex.compile(LETTER).search
        labels = np.array([*model.languages, UNDETERMINED], object)

        def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            probs = np.zeros((len(texts), len(model.languages) + 2))
            if model.languages:
                is_valid = np.array(
                    [has_letter(text) is not None for text in texts.to_pylist()]
                )
                probs[:, :-2] = (
                    model.decode(model.margins(alphabet.read(texts))).round(9)
                    * is_valid[:, None]
                )
            second, best = np.sort(probs, axis=1)[:, -2:].T
            return (
                labels[np.where(best > 0, probs.argmax(axis=1), -1)],
                best,
                (best == 0) | (best - second < min_gap),
            )

        return predict

    return map_column_batches(
        docs,
        sanitize_text(text_col),
        "lang_pred string, score double, ambiguous boolean",
        make_predictor,
    )


def _ngram_buckets(encoded: EncodedTexts) -> np.ndarray:
    """Return the hash bucket of each n-gram, indexed by length and end position, or ``_BUCKETS`` if there is none.

    An n-gram never spans words, but may include the separator on either side of its word.
    """
    codes = encoded.codes
    is_letter = encoded.codes != 0
    buckets = np.full((_MAX_NGRAM_LENGTH, len(codes)), _BUCKETS, np.uint32)
    hashes = np.ones(len(codes) + 1, np.uint32)
    valid = is_letter
    for offset in range(min(_MAX_NGRAM_LENGTH, len(codes))):
        hashes = (
            (hashes ^ (hashes >> np.uint32(15)))[:-1] + codes[offset:]
        ) * _HASH_MULTIPLIER
        if offset:
            valid = (
                valid[:-1] | is_letter[1:]
                if offset == 1
                else valid[:-1] & is_letter[offset - 1 : -1]
            )
        buckets[offset, offset:] = np.where(
            valid, hashes >> np.uint32(32 - _BUCKET_BITS), _BUCKETS
        )
    return buckets


def _ngram_counts(examples: DataFrame) -> dict[str, np.ndarray]:
    """Return a histogram of n-gram buckets for each language, with languages in alphabetical order."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        for batch in batches:
            for language in batch["lang"].unique():
                counts = np.zeros(_BUCKETS + 1, np.int64)
                for texts in blocks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    counts += np.bincount(
                        _ngram_buckets(alphabet.read(texts)).ravel(),
                        minlength=len(counts),
                    )
                seen = np.flatnonzero(counts[:-1])
                yield pa.record_batch(
                    [pa.repeat(language, len(seen)), seen, counts[seen]],
                    ["lang", "bucket", "n"],
                )

    partial_counts = examples.mapInArrow(
        count_ngrams, "lang string, bucket bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    histograms = {}
    for language in sorted(totals["lang"].unique().to_pylist()):
        lang_totals = totals.filter(pc.field("lang") == language)
        histograms[language] = np.bincount(
            lang_totals["bucket"], lang_totals["n"], _BUCKETS
        ).astype(np.float32)
    return histograms


def _fit_bits(histograms: dict[str, np.ndarray]) -> LanguageModel:
    """Fit a log-odds classifier per bit, scaled so each class's language nearest the boundary averages 1 or -1."""
    codewords = code_matrix(len(histograms))
    votes = np.zeros((_BUCKETS + 1, codewords.shape[1]), np.float32)
    if len(histograms) > 1:
        freqs = np.stack([counts / counts.sum() for counts in histograms.values()])
        for bit, is_positive in enumerate(codewords.T > 0):
            log_odds = np.log(
                (freqs[is_positive].max(axis=0) + _PROBABILITY_FLOOR)
                / (freqs[~is_positive].max(axis=0) + _PROBABILITY_FLOOR)
            )
            expected = freqs @ log_odds
            min_positive = expected[is_positive].min()
            max_negative = expected[~is_positive].max()
            votes[:-1, bit] = (2 * log_odds - min_positive - max_negative) / max(
                min_positive - max_negative, 0.1
            )
    return LanguageModel(list(histograms), codewords, np.ones(codewords.shape), votes)


def _bit_reliability(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return each bit's smoothed accuracy for each language, normalized to a mean of 1 per language."""

    def make_bit_predictor():
        alphabet = Alphabet()
        return lambda texts: [np.sign(model.margins(alphabet.read(texts))).tolist()]

    signs = map_column_batches(
        examples, F.col("text"), "signs array<double>", make_bit_predictor
    ).select("lang", F.posexplode("signs"))
    mean_sign = np.zeros(model.codewords.shape)
    for language, bit, mean in (
        signs.groupBy("lang", "pos").agg(F.expr("sum(col) / (count(*) + 2)")).collect()
    ):
        mean_sign[model.languages.index(language), bit] = mean
    accuracy = (1 + mean_sign * model.codewords) / 2
    return accuracy / accuracy.mean(axis=1, keepdims=True)
