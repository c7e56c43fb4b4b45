"""Changelogs for sets of distinct rows, made of retractions (``is_add`` false) and additions (``is_add`` true)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_changelog(df: DataFrame, is_add: bool) -> DataFrame:
    """Mark every row as an addition or as a retraction."""
    return df.select(F.lit(is_add).alias("is_add"), "*")


def net_changes(changes: DataFrame) -> DataFrame:
    """Compact a changelog by canceling out additions and retractions of identical rows."""
    data_cols = [name for name in changes.columns if name != "is_add"]
    net_counts = changes.groupBy(*data_cols).agg(
        F.expr("sum(if(is_add, 1, -1)) AS _balance")
    )
    return net_counts.filter("_balance != 0").select(
        F.expr("_balance > 0 AS is_add"), *data_cols
    )


def retract_changelog(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the changelog that turns ``previous`` into ``current``. Unchanged rows are omitted."""
    return net_changes(
        to_changelog(previous, False).unionByName(to_changelog(current, True))
    )


def apply_changelog(changes: DataFrame) -> DataFrame:
    """Return the snapshot produced by applying all changes to an empty table."""
    return net_changes(changes).filter("is_add").drop("is_add")
