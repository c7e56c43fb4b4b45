"""Tests for secret scanning and redaction. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string

from clicktide.llm import queries
from clicktide.llm.secret_scan import common_identifiers, redact_secrets, scan_secrets
from tests.llm.odd_rows import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
)

PROSE = (
    "The service reads its settings when it starts, and writes what it did to a log that nobody reads. "
    * 3
)


def random_string(seed: int, length: int = 28) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def reference_scan(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def find_novel_strings(spark, texts, identifiers=()) -> list[list[str]]:
    texts_with_spans = zip(
        texts,
        collect_by_doc_id(scan_secrets(documents(spark, texts), identifiers), "spans"),
        strict=True,
    )
    return [
        [text[start:end] for kind, start, end in spans if kind == "novel"]
        for text, spans in texts_with_spans
    ]


def test_query_digest_and_counts_match_reference_scan(spark, corpus, texts):
    rows = queries.secret_spans(spark, corpus).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        expected = [
            ":".join(map(str, span)) for span in reference_scan(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(expected)
        assert set(expected) <= set(row.spans.split(","))


def test_patterns_handle_boundary_values_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\U0001f600 PassWord' : \"12345678 token=1234567",
        "token=token = abcdefghi, toKen=abcdefghi, ſecret=abcdefghi",
        f"AKIA{'A' * 11} AKIA{'A' * 12} {'f' * 31} {'f' * 32} APIKEY={'0' * 40}",
        f"{EDGE_CASE_TEXTS[-1]} passwd=at-the-very-end",
    ]
    doc_spans = collect_by_doc_id(
        scan_secrets(with_conflicting_columns(documents(spark, texts))), "spans"
    )
    assert [[tuple(s) for s in spans if s.kind != "novel"] for spans in doc_spans] == [
        reference_scan(t or "") for t in texts
    ]


def test_reports_incompressible_strings_in_sensitive_contexts(spark):
    templates = [
        "Authorization: Bearer {}",
        "signingKey = '{}'",
        "db://admin:{}@host/db",
        "the passphrase is {0} ({0})",
    ]
    cases = [
        (template, random_string(seed)) for seed, template in enumerate(templates * 10)
    ]
    cases += [("see {}", f"ghp_{random_string(1, 36)}")]
    cases += [
        ("-----BEGIN PRIVATE KEY-----\n\n" + "\n" * 60 + "{}", random_string(2, 64))
    ]
    texts = [f"{PROSE}{template.format(secret)}\n{PROSE}" for template, secret in cases]
    assert list(map(set, find_novel_strings(spark, texts))) == [
        {secret} for _, secret in cases
    ]


def test_reports_and_redacts_short_or_lowercase_secrets_in_assignments_and_urls(spark):
    # Fake credentials.
    cases = [
        ("smtp://bob:{}@host", "qzxvkwjrtplmnhbg"),
        ("db://admin:{}@host/db", "x7K@9Zr2"),
        ("pwd={}", "x7Kq9Zr2Lm"),
        ("auth: pwd: {}.", "x7Kq9Zr2"),
        ("'signingKey': '{}'", "x7;q(9Zé"),
        (f"?session={'z' * 40}&pwd={{}}", "x7Kq9Zr2Lm"),
        (f"{PROSE}passphrase = {{}}\n{PROSE}", "qzxvkwjrtplmnhbg"),
    ]
    texts = [template.format(secret) for template, secret in cases]
    assert find_novel_strings(spark, texts) == [[secret] for _, secret in cases]
    redacted_texts = collect_by_doc_id(
        redact_secrets(documents(spark, texts)), "redacted"
    )
    assert redacted_texts == [template.format("[REDACTED]") for template, _ in cases]


def test_value_and_enclosing_string_are_reported_as_one_secret(spark):
    assert find_novel_strings(spark, ["pwd=x7Kq9Zr2Lm&T4w="]) == [["x7Kq9Zr2Lm&T4w="]]


def test_ignores_too_short_or_predictable_values(spark):
    texts = [
        "pwd=x7Kq9Zr",
        "pwd=placeholder",
        "smtp://bob:your_password_here@host",
        "http://host:8080/index",
    ]
    assert find_novel_strings(spark, texts) == [[]] * len(texts)


def test_ignores_placeholders_known_identifiers_and_random_strings_without_context(
    spark,
):
    texts = [
        "Authorization: Bearer YOUR_ACCESS_TOKEN_HERE",
        "key: XXXXXXXXXXXXXXXXXXXXXXXX",
        "the key to internationalization",
        f"{PROSE} build {random_string(3)}",
        "loadTenantQuotaV2 = 1\nkey = loadTenantQuotaV3",
    ]
    assert find_novel_strings(spark, texts) == [[]] * len(texts)


def test_compressor_is_primed_with_common_identifiers_but_not_repeated_secrets(spark):
    texts = [f"key = vaultQuorumBlueprint; key = {random_string(4)}"] * 2
    identifiers = common_identifiers(documents(spark, [*texts, None, "usedOnlyOnce"]))
    assert identifiers == ["vaultQuorumBlueprint"]
    assert find_novel_strings(spark, texts)[0] == [
        "vaultQuorumBlueprint",
        random_string(4),
    ]
    assert find_novel_strings(spark, texts, identifiers)[0] == [random_string(4)]


def test_redaction_merges_overlapping_spans_and_preserves_clean_texts(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [f"é token={'a1' * 20} and AKIA{'7' * 16}.", *EDGE_CASE_TEXTS])
    )
    assert collect_by_doc_id(redact_secrets(docs_df), "redacted") == [
        "é [REDACTED] and [REDACTED].",
        *EDGE_CASE_TEXTS,
    ]


def test_handles_invalid_utf8_and_empty_input(spark):
    assert (
        scan_secrets(spark.sql("SELECT CAST(X'FF746F6B656E' AS string) AS text"))
        .select("spans")
        .first()
        .spans
        == []
    )
    assert scan_secrets(documents(spark, [])).collect() == []
