"""Tests for I-Match fingerprints, using plain word sets as the reference."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicktide.llm import imatch
from tests.llm.odd_rows import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import (
    to_multiset,
    create_dataframe,
    get_physical_plan,
    count_first_aggregate_input_rows,
)


def extract_words(text: str | None) -> set[str]:
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


@pytest.fixture(scope="module")
def sample(texts) -> list[str]:
    return list(texts.values())[:150]


@pytest.fixture(scope="module")
def lexicon(spark, sample):
    return imatch.build_lexicon(
        with_conflicting_columns(documents(spark, sample)), min_idf=2.0, max_idf=4.5
    )


def test_signatures_match_iff_term_subsets_match(spark, sample, lexicon):
    doc_frequency = Counter(word for text in sample for word in extract_words(text))
    words_in_idf_range = [
        (word,)
        for word, count in doc_frequency.items()
        if 2.0 <= math.log(len(sample) / count) <= 4.5
    ]
    hashes = dict(
        create_dataframe(spark, "word string", words_in_idf_range)
        .select("word", F.xxhash64("word"))
        .collect()
    )
    assert lexicon.size == len(hashes) > 0

    masks = [0, *(mask for family in imatch.subset_families(3) for mask in family)]
    digests = defaultdict(set)
    doc_signatures = collect_by_doc_id(
        imatch.fingerprint(documents(spark, sample), lexicon, families=3), "signatures"
    )
    for text, signatures in zip(sample, doc_signatures, strict=True):
        if terms := {hashes[word] for word in extract_words(text) & hashes.keys()}:
            for mask, signature in zip(masks, signatures, strict=True):
                subset = frozenset(term for term in terms if term & mask == 0)
                assert signature.terms == len(subset)
                digests[subset].add(signature.digest)
    assert (
        len(digests)
        == sum(map(len, digests.values()))
        == len(set.union(*digests.values()))
    )


def test_similarity_decreases_with_edit_size(spark):
    disjoint_docs = [
        [f"w{doc}x{position}" for position in range(200)] for doc in range(20)
    ]
    words, other_words = disjoint_docs[:2]
    versions = [
        words,
        [f"{word.upper()}," for word in reversed(words)],
        *(words[:n] + other_words[n:] for n in (190, 100, 0)),
    ]
    lexicon = imatch.build_lexicon(documents(spark, map(" ".join, disjoint_docs)))
    signatures_df = imatch.fingerprint(
        documents(spark, map(" ".join, versions)), lexicon
    )
    original = F.first("signatures").over(Window.orderBy("doc_id"))
    similarities = collect_by_doc_id(
        signatures_df.withColumn(
            "near", imatch.signature_similarity("signatures", original)
        ),
        "near",
    )
    assert (
        1
        == similarities[0]
        == similarities[1]
        > similarities[2]
        > 0.7
        > similarities[3]
        > 0.1
        > similarities[4]
        == 0
    )


@pytest.mark.parametrize("n_copies", [20, 40, 60])
def test_near_duplicates_stay_similar_at_any_duplicate_rate(spark, n_copies):
    # Synthetic 300-word texts. Each near duplicate has three words unique to it.
    duplicates = [
        [f"c{doc}x{i}" if i // 3 == doc else f"shared{i}" for i in range(300)]
        for doc in range(n_copies)
    ]
    *others, unrelated = [
        [f"w{doc}x{i}" for i in range(300)] for doc in range(61 - n_copies)
    ]
    lexicon = imatch.build_lexicon(
        documents(spark, map(" ".join, [*duplicates, *others, unrelated]))
    )
    versions = [*duplicates, duplicates[0][:150] + unrelated[150:], unrelated]
    signatures_df = imatch.fingerprint(
        documents(spark, map(" ".join, versions)), lexicon
    )
    original = F.first("signatures").over(Window.orderBy("doc_id"))
    *duplicate_scores, half_overlap_score, unrelated_score = collect_by_doc_id(
        signatures_df.withColumn(
            "near", imatch.signature_similarity("signatures", original)
        ),
        "near",
    )
    assert min(duplicate_scores) > 0.7 > half_overlap_score > 0.1 > unrelated_score


def test_edge_case_texts_match_only_with_identical_terms(spark, lexicon):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    formatted_df = imatch.fingerprint(docs_df.union(docs_df), lexicon).withColumn(
        "spelled", imatch.format_signatures("signatures")
    )
    fingerprints = collect_by_doc_id(formatted_df, "spelled")
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        10,
    ]
    assert not re.search("Python|InPandas|InArrow", get_physical_plan(formatted_df))


def test_lexicon_terms_are_not_aggregated_as_separate_rows(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    # Each synthetic text has 200 lexicon words and two words unique to it.
    lexicon_text = " ".join(f"shared{i}" for i in range(200))
    lexicon = imatch.build_lexicon(documents(spark, [lexicon_text]))
    docs_df = documents(spark, [f"{lexicon_text} a{doc} b{doc}" for doc in range(20)])
    assert count_first_aggregate_input_rows(
        imatch.fingerprint(docs_df, lexicon, families=1)
    ) == 20 * (1 + 2)


@pytest.mark.parametrize("lexicon_size", [3, 10**9], ids=["broadcast", "shuffled"])
def test_merges_lexicon_terms_for_duplicate_or_null_keys(
    spark, configure, lexicon_size
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lexicon = imatch.build_lexicon(documents(spark, ["a b c"]))._replace(
        size=lexicon_size
    )
    texts = {
        1: ["a x", "b a y", "a x", "z"],
        None: ["c", None, "x a"],
        2: ["x y", "z"],
        3: [None, ""],
        4: ["c b a"],
    }
    rows = [
        (doc_id, text, position)
        for doc_id, doc_texts in texts.items()
        for position, text in enumerate(doc_texts)
    ]
    docs_df = create_dataframe(spark, "doc_id bigint, text string, place int", rows)
    signatures_df = imatch.fingerprint(docs_df, lexicon, carry=["place"], families=1)

    reference_df = create_dataframe(
        spark,
        "text string",
        [(text,) for text in ("a b", "a c", "a b c", "x y", "z", "")],
    )
    digests = dict(
        reference_df.select(
            "text", F.xxhash64(F.sort_array(imatch.term_hashes("text")))
        ).collect()
    )
    fallback_terms = (min(digests["x y"], digests["z"]), digests[""])
    out_of_lexicon_digest, empty_digest = (
        spark.range(1)
        .select(*(F.expr(f"xxhash64(array({term}L))") for term in fallback_terms))
        .first()
    )
    assert to_multiset(
        signatures_df.selectExpr(
            "doc_id", "place", "signatures[0].terms", "signatures[0].digest"
        )
    ) == to_multiset(
        [
            (1, 3, 2, digests["a b"]),
            (None, 2, 2, digests["a c"]),
            (2, 1, 1, out_of_lexicon_digest),
            (3, 1, 1, empty_digest),
            (4, 0, 3, digests["a b c"]),
        ]
    )


def test_empty_corpus_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert imatch.fingerprint(empty_df, imatch.build_lexicon(empty_df)).collect() == []
