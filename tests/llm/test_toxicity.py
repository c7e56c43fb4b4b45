"""Tests for the toxicity segment scan (against brute force) and model (on held-out labels). Insults are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm import queries
from clicktide.llm.segments import maximal_segments
from clicktide.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.odd_rows import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import create_dataframe

LABELS_SCHEMA = "doc_id bigint, toxic int"
WORDS = [
    prefix + suffix
    for prefix in "bdfgklmnprst"
    for suffix in ("an", "el", "ir", "os", "ut")
]


def generate_text(seed: int, n_words: int, n_insults: int = 0) -> str:
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=n_words) + rng.choices(
        ["grobnik", "snarf"], k=n_insults
    )
    return " ".join(rng.sample(words, len(words)))


def find_maximal_segments(
    scores: list[int], start: int, end: int
) -> list[tuple[int, int, int]]:
    """Find the shortest highest-scoring segment by brute force, then recurse to its left and right."""
    spans = [
        (sum(scores[a : b + 1]), a - b, a, b)
        for a in range(start, end)
        for b in range(a, end)
    ]
    score, _, a, b = max(spans, default=(0, 0, 0, 0))
    return (
        [
            *find_maximal_segments(scores, start, a),
            (a, b, score),
            *find_maximal_segments(scores, b + 1, end),
        ]
        if score > 0
        else []
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(seed, 80, 3 * (seed % 5 == 0)) for seed in range(400)] + [
        f"{generate_text(0, 80, 3)} bystander"
    ] * 100
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(500)
    ] + [(1, None), (None, 1), (5, 0)]
    return train_toxicity(
        with_conflicting_columns(documents(spark, texts)),
        create_dataframe(spark, LABELS_SCHEMA, labels),
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_scan_finds_every_maximal_segment(scores):
    assert maximal_segments(scores) == find_maximal_segments(scores, 0, len(scores))


def test_classifies_held_out_documents(spark, corpus, texts):
    scored_df = queries.toxicity_scores(spark, corpus).join(
        queries.read_table(spark, corpus, "labels"), "doc_id", "left"
    )
    rows = scored_df.collect()
    assert len(rows) == len(texts) and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    clean_predictions, toxic_predictions = (
        [row.predicted for row in rows if row.held_out and row.toxic == label]
        for label in (0, 1)
    )
    assert sum(clean_predictions) <= 0.02 * len(clean_predictions) and sum(
        toxic_predictions
    ) >= 0.6 * len(toxic_predictions)


def test_passage_offsets_are_correct_in_long_text(spark, model):
    insult = "GROBNIK ban snarf, grobnik"
    text = f"\U0001f600 {insult} {generate_text(1, 100_000)} {insult}"
    (row,) = score_toxicity(documents(spark, [text]), model).collect()
    assert row.score > 0.9
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        insult,
        insult,
    ]


def test_duplicate_toxic_texts_do_not_make_neutral_words_toxic(spark, model):
    assert collect_by_doc_id(
        score_toxicity(documents(spark, ["bystander " * 5]), model), "passages"
    ) == [[]]


def test_edge_case_texts_are_not_toxic(spark, model):
    scores = collect_by_doc_id(
        score_toxicity(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), model
        ),
        "score",
    )
    assert (
        len(scores) == len(EDGE_CASE_TEXTS)
        and len(set(scores)) == 1
        and 0 < scores[0] < 0.1
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (4, 0)]])
def test_model_trained_without_toxic_examples_predicts_non_toxic(spark, labels):
    docs_df = documents(spark, EDGE_CASE_TEXTS[:8])
    scores = collect_by_doc_id(
        score_toxicity(
            docs_df,
            train_toxicity(docs_df, create_dataframe(spark, LABELS_SCHEMA, labels)),
        ),
        "score",
    )
    assert all(0 < score <= 0.5 for score in scores)
