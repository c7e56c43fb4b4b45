"""Row filters for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import (
    STATIC_SUFFIXES,
    is_static_asset,
    all_not_null,
)


def filter_events(events: DataFrame, column: str, *values: str) -> DataFrame:
    """Keep rows where ``column`` equals one of ``values``."""
    return events.filter(F.col(column).isin(*values))


def drop_events(events: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows where ``column`` equals ``value``. Rows where it is null are kept."""
    return events.filter(~F.col(column).eqNullSafe(value))


def drop_static_assets(
    requests: DataFrame, suffixes: Sequence[str] = STATIC_SUFFIXES
) -> DataFrame:
    """Drop requests whose URL is null or ends with one of ``suffixes``."""
    return requests.filter(all_not_null("url") & ~is_static_asset(suffixes))
