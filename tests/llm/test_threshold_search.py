"""Tests for exact top-k search, using brute force as the reference."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm import queries
from clicktide.llm.threshold_search import SortedLists, quantize, top_k_inner_products
from tests.llm.odd_rows import with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset, create_dataframe

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(query_vectors, vectors, k):
    for query_id, query in query_vectors:
        candidates = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        )


def test_query_matches_reference_sql(spark, corpus):
    assert (
        assert_matches_sql(
            queries.nearest_embeddings(spark, corpus),
            queries.NEAREST_EMBEDDINGS_SQL,
            corpus,
        )
        > 0
    )


@settings(deadline=None)
@given(
    st.integers(0, 10_000), st.integers(1, 60), st.integers(1, 4), st.integers(1, 12)
)
def test_search_is_exact_with_ties_and_negative_weights(seed, n_vectors, n_dims, k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (n_vectors, n_dims))
    query_vectors = rng.integers(-2, 3, (5, n_dims))
    indices, scores = SortedLists(vectors).search(query_vectors, k)
    expected = np.argsort(-query_vectors @ vectors.T, axis=1, kind="stable")[:, :k]
    assert (indices == expected).all() and (
        scores == np.take_along_axis(query_vectors @ vectors.T, expected, 1)
    ).all()


def test_search_stops_early_when_threshold_is_met():
    rng = np.random.default_rng(0)
    index = SortedLists(rng.integers(-1000, 1000, (20_000, 2)))
    index.search(np.array([[3, -2]]), 5)
    assert index.scores_computed < 4000


@pytest.mark.parametrize("magnitude", [1, 1 << 29])
def test_sharded_search_handles_duplicate_and_edge_case_rows(spark, magnitude):
    rng = random.Random(1)
    vectors = [
        (n, [rng.randint(-2, 2) * magnitude for _ in range(rng.randint(0, 4))])
        for n in range(-20, 60)
    ]
    vectors += [(0, vectors[20][1])] * 12
    vectors_df = with_conflicting_columns(
        create_dataframe(
            spark, SCHEMA, [*vectors, (None, [9]), (100, None), (105, [1, None])]
        )
    )
    top_k_df = top_k_inner_products(
        vectors_df.filter("vec_id % 5 = 0"),
        vectors_df,
        k=7,
        shard_rows=16,
        block_rows=5,
    )
    assert to_multiset(top_k_df) == to_multiset(
        brute_force_top_k(vectors[:80:5], vectors, 7)
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        ([math.nan],),
        ([-math.inf],),
        ([1.0, None],),
        (None,),
        ([],),
    ]
    quantized = (
        create_dataframe(spark, "x array<float>", rows).select(quantize("x")).collect()
    )
    assert [row[0] for row in quantized] == [[512, -1], None, None, None, None, []]


def test_single_vector_and_empty_input_return_no_rows(spark):
    single_df = create_dataframe(spark, SCHEMA, [(1, [1])])
    empty_df = create_dataframe(spark, SCHEMA, [])
    assert (
        top_k_inner_products(single_df, single_df).collect()
        == top_k_inner_products(empty_df, empty_df).collect()
        == []
    )
