"""Synthetic edge-case documents for testing text operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "123 456 !!!",
    "a",
    "Tied text of six plain words",
    "Tied text of six plain words",
    "nul\x00inside, ẞ İ ǅ and é \U0001f600\U0001f600 漢字    end",
    "it's we'll <|endoftext|>  two  spaces \n\n and a last one ",
    "x" * 50_000,
    " ".join(f"word{number * number % 9973}" for number in range(150_000)),
]

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = "score spans redacted passages token_ids decoded ambiguous term id group digest rank count row _salt".split()


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts, using each text's index as its ``doc_id``."""
    return create_dataframe(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those the operators use."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        value
        for _, value in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row[0]
        )
    ]
