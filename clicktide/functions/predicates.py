"""Column predicates for filtering events. String comparisons are case- and whitespace-sensitive."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL suffixes that identify static assets rather than pages.
STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: str) -> Column:
    """Match rows where all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(F.isnotnull(column) for column in columns)


def is_view() -> Column:
    """Match behavior events that are item page views."""
    return F.col("behavior") == "pv"


def is_purchase() -> Column:
    """Match behavior events that are purchases."""
    return F.col("behavior") == "buy"


def is_failed_login() -> Column:
    """Match failed login attempts. Null-safe: a null login state evaluates to false."""
    return F.col("login_state").eqNullSafe("fail")


def is_successful_login() -> Column:
    """Match successful login attempts. Null-safe: a null login state evaluates to false."""
    return F.col("login_state").eqNullSafe("success")


def is_static_asset(suffixes: Sequence[str] = STATIC_SUFFIXES) -> Column:
    """Match requests whose full URL, including the query string, ends with one of ``suffixes``."""
    return any_of(F.col("url").endswith(suffix) for suffix in suffixes)
