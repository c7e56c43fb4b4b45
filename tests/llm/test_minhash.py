"""Tests for MinHash near-duplicate detection, using brute-force pairwise comparison as the reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from clicktide.llm import linking, queries
from clicktide.llm.minhash import MinHash, drop_near_duplicates, near_duplicate_groups
from clicktide.session import ScratchSpace
from tests.llm.odd_rows import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, create_dataframe


def extract_shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def brute_force_clusters(texts: list[str | None], width: int) -> list[tuple]:
    shingles, components = [extract_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component_id == max_id else component_id
                for component_id in components
            ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(components)
    ]


def make_word_sequence(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def make_edited_text(prefix: str, n_edits: int, seed: int) -> str:
    rng = random.Random(seed)
    words = make_word_sequence(prefix, 0, 150).split()
    for position in rng.sample(range(150), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_query_matches_reference_sql(spark, corpus):
    assert (
        assert_matches_sql(
            queries.near_duplicates(spark, corpus), queries.NEAR_DUPLICATES_SQL, corpus
        )
        > 0
    )


def test_groups_spanning_multiple_blocks_match_brute_force(spark):
    texts = [
        *(make_edited_text("clique", 1, seed) for seed in range(40)),
        *(make_edited_text("clique", 4, seed) for seed in range(10)),
        *(make_edited_text("star", 3, seed) for seed in range(30)),
        make_edited_text("star", 0, 0),
        *(make_word_sequence("chain", 8 * step, 8 * step + 100) for step in range(20)),
        *(
            make_word_sequence("exactly", 0, 104),
            make_word_sequence("exactly", 0, 84),
            make_word_sequence("under", 0, 104),
            make_word_sequence("under", 0, 83),
        ),
        *("Two Words", "two\t\twords ", "two words words", "É b", "é b"),
        *["the same text many times over"] * 30,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts)), MinHash(block_members=8)
    )
    assert to_multiset(groups_df) == to_multiset(brute_force_clusters(texts, 5))


def test_linking_large_near_duplicate_group_scales_linearly(spark, monkeypatch):
    input_row_counts = []
    original_forests = linking._forests

    def spy_on_forests(blocked_df, compare):
        input_row_counts.append(blocked_df.count())
        return original_forests(blocked_df, compare)

    def match_all_pairs(_):
        return lambda row_slice: np.ones((row_slice.stop - row_slice.start,) * 2, bool)

    monkeypatch.setattr(linking, "_forests", spy_on_forests)
    members_df = spark.range(20_000).selectExpr(
        "1L AS group", "id", "0 AS payload", "20000L AS size", "100L AS blocks"
    )
    with ScratchSpace(spark) as scratch:
        links_df = linking.spanning_links(members_df, match_all_pairs, scratch)
        assert links_df.select("a").distinct().count() == 19_999
    assert sum(input_row_counts) < 24_000


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_estimates_are_corrected_for_collisions(bits):
    minhash = MinHash(shingle_words=1, bands=199, bits=bits)
    *_, signatures = minhash.sketch(
        pa.array(
            [
                make_word_sequence("w", start, start + 900)
                for start in (0, 100, 300, 900)
            ]
        )
    )
    packed_signatures = np.frombuffer(b"".join(signatures.to_pylist()), "<u8").reshape(
        4, -1
    )
    assert packed_signatures.shape[1] == -(-minhash.minima * bits // 64)
    assert minhash.estimate(packed_signatures)[0] == pytest.approx(
        [1, 0.8, 0.5, 0], abs=0.09
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    rows = [
        (5, make_edited_text("a", 1, 1)),
        (-2, make_edited_text("a", 1, 2)),
        (7, "x"),
        (7, "x"),
        (None, "x"),
        (8, None),
        (9, None),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, "doc_id bigint, text string", rows).select(
            "text", "doc_id"
        )
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [rows[1], *rows[3:]]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
