"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kolcz et al., 2004), using Spark built-ins.

The lexicon contains the terms within an inverse document frequency (IDF) range, which excludes rare, noisy terms. A
signature is the hash of a text's sorted distinct terms within one subset of the lexicon. The first subset is the full
lexicon. The others are random samples of 1/4 down to 1/1024 of it, so an edit leaves some signatures unchanged.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.batches import scratch_name, sanitize_text
from clicktide.operators.joins import broadcast_if_small
from clicktide.session import materialize_and_measure

_TERM = r"[\p{L}\p{M}\p{N}]+"
_FAMILY_BITS = 2
_EXTRA_SUBSET_BITS = 8


class TermLexicon(NamedTuple):
    """A materialized table of 64-bit ``term`` hashes and its row count."""

    terms: DataFrame
    size: int


def term_hashes(text_col: str) -> Column:
    """Return the hashes of a text's distinct terms, where a term is a lowercased run of letters and digits."""
    words = F.regexp_extract_all(F.lower(sanitize_text(text_col)), F.lit(_TERM), 0)
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def subset_families(families: int, seed: int = 0) -> list[list[int]]:
    """Generate families of random subsets as bitmasks. A term is in a subset if the masked bits of its hash are 0.

    The first subset of a family is a superset of the others, so they can be computed without rescanning all terms.
    """
    rng, masks = random.Random(seed), []
    for _ in range(families):
        bits = [1 << bit for bit in rng.sample(range(63), 63)]
        family_mask, other_bits = sum(bits[:_FAMILY_BITS]), bits[_FAMILY_BITS:]
        masks.append(
            [
                family_mask + sum(rng.sample(other_bits, n_extra))
                for n_extra in range(_EXTRA_SUBSET_BITS + 1)
            ]
        )
    return masks


def build_lexicon(
    docs: DataFrame, text_col: str = "text", min_idf: float = 0.0, max_idf: float = 8.0
) -> TermLexicon:
    """Build a lexicon of the terms whose IDF, ``ln(documents / documents with the term)``, is in the given range.

    Every row counts as a document, including duplicates and null or empty texts. A term must appear in a fixed
    fraction of the documents, so the lexicon does not grow with the corpus.

    Frequent terms are kept by default because duplicates inflate the frequency of their own terms: a cluster with more
    than ``exp(-min_idf)`` of the rows would lose all its shared terms, and its members would no longer match.
    """
    doc_freqs = (
        docs.select(F.explode(term_hashes(text_col)).alias("term"))
        .groupBy("term")
        .count()
    )
    in_idf_range = doc_freqs.filter(
        F.log(docs.count() / F.col("count")).between(min_idf, max_idf)
    )
    return TermLexicon(
        *materialize_and_measure(in_idf_range.select("term"), "lexicon", F.count("*"))
    )


def fingerprint(
    docs: DataFrame,
    lexicon: TermLexicon,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    carry: Sequence[str] = (),
    families: int = 10,
) -> DataFrame:
    """Return each document's ``keys`` and ``signatures``: a term count (``terms``) and a ``digest`` per subset.

    Texts with the same terms get the same signatures regardless of order, case and punctuation. A text with no lexicon
    terms falls back to a single term, the hash of all its terms, so such texts do not all match; null and empty texts
    match each other. Rows with equal keys, including null keys, are one document. Other columns are dropped, except
    those in ``carry``, which are aggregated with ``max``. Input already partitioned by a key is not shuffled again.

    Spark sorts all rows that a task aggregates with ``collect_set``. Most of a text's terms are in the lexicon, so they
    stay in one array, and only the few out-of-vocabulary (OOV) terms are collected and then removed from it. A
    document's terms must fit in a task's memory.
    """
    terms_col, pos_col, term_col, lexicon_col = map(
        scratch_name, ("terms", "position", "term", "listed")
    )
    # Exploding a single-element array stops Spark from re-tokenizing the text for each reference to its terms.
    tokenized = docs.select(
        *keys, *carry, F.explode(F.array(term_hashes(text_col))).alias(terms_col)
    )
    with_fallback = F.concat(F.array(F.xxhash64(F.sort_array(terms_col))), terms_col)
    is_fallback = F.col(pos_col) == 0
    exploded = tokenized.select(
        *keys, *carry, terms_col, F.posexplode(with_fallback).alias(pos_col, term_col)
    )
    exploded = exploded.withColumns(
        {name: F.when(is_fallback, F.col(name)) for name in (*carry, terms_col)}
    )

    lookup = broadcast_if_small(lexicon.terms.toDF(lexicon_col), lexicon.size)
    filtered = exploded.join(
        lookup, F.col(term_col) == F.col(lexicon_col), "left"
    ).filter(F.isnull(lexicon_col) | is_fallback)
    oov_terms = F.collect_set(F.when(~is_fallback, F.col(term_col)))
    matched = F.sort_array(
        F.array_except(F.flatten(F.collect_set(terms_col)), oov_terms)
    )
    fallback = F.array(F.min(F.when(is_fallback, F.col(term_col))))
    carry_aggs = [F.max(name).alias(name) for name in carry]
    sorted_terms = filtered.groupBy(*keys).agg(
        F.when(F.size(matched) > 0, matched).otherwise(fallback).alias(terms_col),
        *carry_aggs,
    )

    def filter_by_mask(hashes: Column, mask: Column) -> Column:
        return F.filter(hashes, lambda term_hash: term_hash.bitwiseAND(mask) == 0)

    masks = F.lit(subset_families(families))
    supersets = F.transform(
        masks, lambda family: filter_by_mask(F.col(terms_col), family[0])
    )
    subsets = F.zip_with(
        supersets,
        masks,
        lambda terms, family: F.transform(
            family, lambda mask: filter_by_mask(terms, mask)
        ),
    )
    term_sets = F.concat(F.array(terms_col), F.flatten(subsets))
    signatures = F.transform(
        term_sets,
        lambda terms: F.struct(
            F.size(terms).alias("terms"), F.xxhash64(terms).alias("digest")
        ),
    )
    return sorted_terms.select(*keys, *carry, signatures.alias("signatures"))


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the weighted fraction (0 to 1) of matching signatures, ignoring subsets that are empty in both texts.

    A signature of m terms is unchanged by an edit only if all m terms are, so small subsets get the highest weight.
    The result therefore tracks the fraction of shared terms instead of dropping to 0 after a few edits.
    """

    def compare(left_sig: Column, right_sig: Column) -> Column:
        n_terms = F.greatest(left_sig.terms, right_sig.terms)
        return F.struct(
            F.when(n_terms > 0, F.pow(n_terms, -2)).otherwise(0).alias("weight"),
            (left_sig == right_sig).alias("equal"),
        )

    def accumulate(acc: Column, subset: Column) -> Column:
        return F.array(
            acc[0] + subset.weight * subset.equal.cast("int"), acc[1] + subset.weight
        )

    return F.aggregate(
        F.zip_with(left, right, compare),
        F.lit([0.0, 0.0]),
        accumulate,
        lambda acc: acc[0] / acc[1],
    )


def format_signatures(signatures: Column | str) -> Column:
    """Format signatures as comma-separated hexadecimal ``terms:digest`` pairs, leaving empty subsets blank."""

    def format_signature(sig: Column) -> Column:
        return F.when(
            sig.terms > 0, F.concat_ws(":", F.hex(sig.terms), F.hex(sig.digest))
        ).otherwise("")

    return F.array_join(F.transform(signatures, format_signature), ",")
