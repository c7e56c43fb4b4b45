"""End-to-end pipeline tests with synthetic documents injected into the corpus. The injected credential is fake."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clicktide.llm.queries import read_table
from clicktide.session import materialize
from tests.support import write_parquet

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, document string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
TOXIC, NO_TEXT, NO_LETTERS, COPY, NEAR_COPY, LEAK = range(10_000, 10_006)


@pytest.fixture(scope="module")
def stage_results(spark, corpus, tmp_path_factory):
    """The rows before the first stage and after each."""
    corpus_dir = tmp_path_factory.mktemp("planted")
    docs, labels = (
        [
            tuple(row.values())
            for row in pq.read_table(f"{corpus}/{name}.parquet").to_pylist()
        ]
        for name in ("documents", "labels")
    )
    clean_ids = {doc_id for doc_id, quality, toxic in labels if quality and not toxic}
    text = next(
        text
        for doc_id, text, lang, *_ in docs
        if doc_id in clean_ids and lang == "en" and len(text) > 3000
    )
    injected_texts = {
        TOXIC: f"{text[:300]} stupid worthless idiot, pathetic moron and loser",
        NO_TEXT: None,
        NO_LETTERS: "404 ...",
        COPY: text,
        NEAR_COPY: f"{text} the end",
        LEAK: f"{text[:900]} password=made-up-1234",
    }
    docs += [
        (doc_id, doc_text, "en", None, doc_text and len(doc_text))
        for doc_id, doc_text in injected_texts.items()
    ]
    write_parquet(
        corpus_dir / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [(*row, "mine", "mine") for row in docs],
    )
    write_parquet(corpus_dir / "labels.parquet", LABELS_SCHEMA, labels)

    df = read_table(spark, str(corpus_dir), "documents")
    results = {"input": df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, str(corpus_dir)), name)
        results[name] = df.collect()
    return results, clean_ids


def test_stages_drop_expected_documents_and_keep_clean_ones(stage_results):
    results, clean_ids = stage_results
    input_ids, non_toxic_ids, identified_ids, deduped_ids, redacted_ids, packed_ids = (
        {row.doc_id for row in rows} for rows in results.values()
    )
    assert (
        TOXIC in input_ids - non_toxic_ids
        and {NO_TEXT, NO_LETTERS} <= non_toxic_ids - identified_ids
    )
    assert {
        COPY,
        NEAR_COPY,
    } <= identified_ids - deduped_ids and deduped_ids == redacted_ids == packed_ids
    assert len(clean_ids & identified_ids) >= 0.98 * len(clean_ids)


def test_cleaning_stages_modify_rows_only_to_redact_secrets(stage_results):
    results, _ = stage_results
    assert set(results["near_dedup"]) <= set(results["input"])
    changed_rows = set(results["secret_scan"]) - set(results["near_dedup"])
    assert LEAK in {row.doc_id for row in changed_rows}
    assert all(
        "[REDACTED]" in row.text
        and row.n_chars == len(row.text)
        and row.score == "mine"
        for row in changed_rows
    )


def test_packing_uses_redacted_text(stage_results, library_tokenizer):
    (chunk,) = (row for row in stage_results[0]["packing"] if row.doc_id == LEAK)
    assert library_tokenizer.decode(
        np.frombuffer(chunk.token_ids, "<u4")[:-1].tolist()
    ).endswith(" [REDACTED]")


def test_empty_corpus_returns_no_rows_and_removes_intermediate_output(
    spark, tmp_path, monkeypatch
):
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    write_parquet(tmp_path / "labels.parquet", LABELS_SCHEMA, [])
    monkeypatch.setattr("clicktide.session.shared_folder", lambda _: str(tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    remaining_outputs = {
        path.name.partition("-")[0] for path in (tmp_path / "clicktide").iterdir()
    }
    assert remaining_outputs & dict(corpus_pipeline.STAGES).keys() == {"packing"}
