"""Detect and redact credentials.

Three regular expressions match well-known formats. Other candidates are scored by novelty: a string in a sensitive
context is a secret if Zstandard, given a dictionary of the corpus's identifiers and the surrounding text, still needs
nearly a byte per character. Variable names and placeholders compress well because the compressor has already seen them.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.batches import map_column_batches, sanitize_text

PATTERN_KINDS = ("assign", "access", "hex")
NOVEL_KIND = "novel"

_SPANS_SCHEMA = "spans array<struct<kind: string, start: bigint, end: bigint>>"
_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_CHARS = 8
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_RUN = re.compile(r"[0-9a-f]{32,}")

# Keywords that indicate a credential, and well-known issuer token prefixes.
_LABELS = "pass(?:word|wd|phrase)|pwd|secret|token|key|credential|bearer|authorization|auth|signature|session|cookie"
_ISSUER_PREFIXES = (
    "gh[pousr]_|github_pat_|glpat-|sk-|[sr]k_live_|xox[abprs]-|AIza|eyJ|npm_|hf_"
)
_URL_USER = r"://[^\s:/@]+:"
# Strings commonly used in placeholder credentials.
_PLACEHOLDERS = """
    your_api_key_here your_secret_key_here your_access_token_here your_password_here insert_token_here replace_me
    change_me_please placeholder example sample default dummy undefined redacted not_a_real_secret client_secret
    refresh_token private_key public_key session_id authorization credentials environment configuration settings
    os.environ.get process.env abcdefghijklmnopqrstuvwxyz 01234567890
""".split()

# A quoted value ends at its closing quote. An unquoted one is printable ASCII up to a delimiter or next URL parameter.
_QUOTED_VALUE = "|".join(
    rf"(?<={quote})[^\s{quote}]{{8,}}(?={quote})" for quote in "\"'`"
)
_BARE_VALUE = r"""(?:(?!["'`,;()<>\[\]{}]|&\w+=)[!-~]){8,}(?<![.:])"""
_DIRECT_VALUES = (
    re.compile(rf"{_URL_USER}([^\s/]{{8,}}|[^\s:@]{{8,}})@", re.ASCII),
    re.compile(
        rf"""(?i:{_LABELS})s?(?![a-z])\w{{0,32}}["']?[ \t]*[:=][ \t]*["'`]?({_QUOTED_VALUE}|{_BARE_VALUE})""",
        re.ASCII,
    ),
)
_CANDIDATE = re.compile(
    r"[A-Za-z0-9+/][A-Za-z0-9+/_.~!#$%^&*-]{10,}[A-Za-z0-9+/]={0,2}"
)
_PROSE = re.compile(r"[A-Z]?[a-z]+(?:[-./_][A-Z]?[a-z]+)*")
_SECRET_CONTEXT = re.compile(
    rf"(?i:{_LABELS})s?(?![a-z])[^\n]*\s*\Z|{_URL_USER}\Z", re.ASCII
)
_ISSUER_PATTERN = re.compile(_ISSUER_PREFIXES)
_KEY_ARMOR = re.compile(r"-----(BEGIN|END) [A-Z ]{0,24}PRIVATE KEY")
_PREFILTER_PATTERN = "|".join(
    (
        f"(?i:{_LABELS})",
        _ISSUER_PREFIXES,
        _URL_USER,
        _ACCESS_KEY.pattern,
        _HEX_RUN.pattern,
    )
)
_IDENTIFIER = r"\b(?:[A-Za-z][a-z]++(?:_[a-z]{2,}+|[A-Z][a-z]{2,}+){1,8}+|[A-Z]{2,}+(?:_[A-Z]{2,}+){1,8}+)\b"
_MAX_IDENTIFIER_CHARS = 64
_LOOKBEHIND_CHARS = 48
_CONTEXT_CHARS = 256


class Span(NamedTuple):
    """A secret's location as code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def common_identifiers(
    docs: DataFrame, text_col: str = "text", limit: int = 4096
) -> list[str]:
    """Return the top ``limit`` snake-case and camel-case identifiers by document frequency (minimum two documents).

    Identifiers cannot contain digits, so a frequently leaked credential is not mistaken for a common identifier.
    """
    df = docs.select(
        F.explode(
            F.array_distinct(F.regexp_extract_all(text_col, F.lit(_IDENTIFIER), 0))
        ).alias("name")
    )
    doc_counts = (
        df.filter(F.length("name") <= _MAX_IDENTIFIER_CHARS)
        .groupBy("name")
        .count()
        .filter("count > 1")
    )
    return [row.name for row in doc_counts.orderBy(F.desc("count"), "name").take(limit)]


def scan_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    text_col: str = "text",
    min_novelty: float = 0.7,
) -> DataFrame:
    """Add a ``spans`` column with each secret's ``kind``, ``start`` and ``end``, ordered by start and then by kind.

    The kinds are ``assign`` (a password, secret, token or API key with its value of 8 or more characters), ``access``
    (a cloud access key), ``hex`` (32 or more hex digits) and ``novel`` (any other string in a sensitive context that
    needs at least ``min_novelty`` compressed bytes per character, given ``identifiers``). Spans of different kinds may
    overlap.

    All rows, including duplicates, are kept and scanned independently. Null or empty text yields no spans. An existing
    ``spans`` column is overwritten.
    """
    return map_column_batches(
        docs,
        sanitize_text(text_col),
        _SPANS_SCHEMA,
        lambda: _Scanner(identifiers, min_novelty).scan,
    )


def redact_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    text_col: str = "text",
    min_novelty: float = 0.7,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Like :func:`scan_secrets`, but also add ``redacted``, where ``mask`` replaces each group of overlapping spans.

    Null text and text without secrets are passed through unchanged.
    """

    def make_redactor():
        scanner = _Scanner(identifiers, min_novelty)

        def redact(texts: pa.Array) -> tuple[list, list]:
            (row_spans,) = scanner.scan(texts)
            rows = zip(texts, row_spans, strict=True)
            return row_spans, [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in rows
            ]

        return redact

    scanned = map_column_batches(
        docs,
        sanitize_text(text_col),
        f"{_SPANS_SCHEMA}, redacted string",
        make_redactor,
    )
    return scanned.withColumn("redacted", F.coalesce("redacted", text_col))


class _Scanner:
    def __init__(self, identifiers: Sequence[str], min_novelty: float) -> None:
        case_fns = (str.lower, str.upper, lambda name: name.title().replace("_", ""))
        known_text = " ".join(
            [
                *(fn(name) for fn in case_fns for name in _PLACEHOLDERS),
                *reversed(identifiers),
            ]
        )
        zstd_dict = zstandard.ZstdCompressionDict(
            known_text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compress = zstandard.ZstdCompressor(
            level=19, dict_data=zstd_dict, write_content_size=False
        ).compress
        self._min_novelty = min_novelty

    def scan(self, texts: pa.Array) -> tuple[list[list[Span]]]:
        row_spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[row].as_py()
            matches = list(_pattern_spans(text))
            row_spans[row] = sorted(
                [*matches, *self._novel_spans(text, matches)],
                key=lambda span: span.start,
            )
        return (row_spans,)

    def _novel_spans(self, text: str, matches: list[Span]) -> Iterator[Span]:
        covered_mask = bytearray(len(text))
        novel_mask = bytearray(len(text))
        for _, start, end in matches:
            covered_mask[start:end] = b"\1" * (end - start)
        for start, end in _candidate_spans(text):
            if (
                not all(covered_mask[start:end])
                and self._novelty(text, start, end) >= self._min_novelty
            ):
                covered_mask[start:end] = novel_mask[start:end] = b"\1" * (end - start)
        # Merge overlapping candidates into a single span.
        return (
            Span(NOVEL_KIND, *run.span()) for run in re.finditer(b"\1+", novel_mask)
        )

    def _novelty(self, text: str, start: int, end: int) -> float:
        """Return the compressed bytes per character that a candidate adds to its context, ignoring its own repeats."""
        candidate = text[start:end]
        surrounding_text = f"{text[max(start - _CONTEXT_CHARS, 0) : start]} {text[end : end + _CONTEXT_CHARS]} "
        context = surrounding_text.replace(candidate, "").encode()
        # The context can compress a few bytes worse alone than with a suffix, understating a short candidate's cost.
        baseline_size = min(
            len(self._compress(context + suffix.encode()))
            for suffix in ("", candidate[0])
        )
        return (
            len(self._compress(context + candidate.encode())) - baseline_size
        ) / len(candidate)


def _pattern_spans(text: str) -> Iterator[Span]:
    for kind, pattern in zip(
        PATTERN_KINDS, (_ASSIGNMENT, _ACCESS_KEY, _HEX_RUN), strict=True
    ):
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[2]) >= _MIN_ASSIGNED_CHARS:
                yield Span(kind, *match.span())


def _candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield spans that follow a label or URL username, have an issuer prefix, or lie in an armored private key block.

    Any value of 8 or more characters qualifies if it is assigned to a label or is a URL password.
    In the other contexts a candidate needs at least 12 characters and must not look like prose.
    """
    for pattern in _DIRECT_VALUES:
        yield from (match.span(1) for match in pattern.finditer(text))
    markers = list(_KEY_ARMOR.finditer(text))
    marker_starts = [m.start() for m in markers]
    in_key_block = [False, *(m[1] == "BEGIN" for m in markers)]
    for candidate in _CANDIDATE.finditer(text):
        start = candidate.start()
        if not _PROSE.fullmatch(candidate[0]) and (
            in_key_block[bisect(marker_starts, start)]
            or _ISSUER_PATTERN.match(candidate[0])
            or _SECRET_CONTEXT.search(text, max(start - _LOOKBEHIND_CHARS, 0), start)
        ):
            yield candidate.span()


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += (text[cursor:start], mask)
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
