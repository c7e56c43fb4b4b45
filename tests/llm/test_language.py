"""Tests for language identification on held-out documents and synthetic languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clicktide.llm import queries
from clicktide.llm.language import (
    LanguageModel,
    code_matrix,
    identify_language,
    train_language_model,
)
from tests.llm.odd_rows import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_dataframe

SCHEMA = "doc_id bigint, text string, lang string"


def generate_text(language: int, seed: int, n_words: int = 60) -> str:
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        language_rng.choice("bdfghklmnprstvz") + language_rng.choice("aeiouäé")
        for _ in range(12)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed % 12, seed), f"l{seed % 12}") for seed in range(360)
    ]
    edge_case_rows = [(None, None, "mute"), (1, "123", "mute"), (2, "text", None)]
    return train_language_model(
        with_conflicting_columns(
            create_dataframe(spark, SCHEMA, rows + edge_case_rows)
        ),
        docs_per_language=20,
    )


def test_identifies_language_of_held_out_documents(spark, corpus, texts):
    docs_df = queries.read_table(spark, corpus, "documents")
    rows = queries.document_languages(spark, corpus).join(docs_df, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == len(texts) and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


@pytest.mark.parametrize("n_languages", [4, 6, 7, 40])
def test_decoding_corrects_bit_errors(n_languages):
    codewords = code_matrix(n_languages)
    min_distance = min(
        (codeword != other).sum()
        for i, codeword in enumerate(codewords)
        for other in codewords[:i]
    )
    margins = codewords.astype(float)
    margins[:, : (min_distance - 1) // 2] *= -1
    decoder = LanguageModel([], codewords, np.ones(codewords.shape), np.zeros(0))
    assert min_distance >= 3 and decoder.decode(margins).argmax(
        axis=1
    ).tolist() == list(range(n_languages))


def test_identifies_twelve_languages_and_flags_mixed_text_as_ambiguous(spark, model):
    texts = [
        *(generate_text(language, 1000) for language in range(12)),
        " ".join(generate_text(n, 7) for n in range(12)),
    ]
    predictions_df = identify_language(documents(spark, texts), model)
    assert collect_by_doc_id(predictions_df, "lang_pred")[:12] == [
        f"l{language}" for language in range(12)
    ]
    assert collect_by_doc_id(predictions_df, "ambiguous") == [False] * 12 + [True]


def test_prediction_uses_full_text_and_ignores_adjacent_rows(spark, model):
    long_text = f"{generate_text(1, 0, 5000)} {generate_text(2, 0, 60_000)}"
    short_text = generate_text(3, 0, 2)
    predictions = identify_language(
        documents(spark, [short_text, long_text, "", short_text]).coalesce(1), model
    ).collect()
    assert predictions[1].lang_pred == "l2" and predictions[0][1:] == predictions[3][1:]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = (
        identify_language(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score, row.ambiguous) for row in rows[:4]] == [
        ("und", 0.0, True)
    ] * 4
    assert (
        all(row.lang_pred in model.languages for row in rows[4:])
        and "mute" not in model.languages
    )
    assert identify_language(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "only one", "en")], ("en", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, rows, expected):
    predictions_df = identify_language(
        documents(spark, ["word"]),
        train_language_model(create_dataframe(spark, SCHEMA, rows)),
    )
    assert to_multiset(predictions_df.select("lang_pred", "score")) == to_multiset(
        [expected]
    )
