"""Skew-tolerant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import floor_div
from clicktide.session import get_shuffle_partitions

_SAMPLE_FRACTION = 0.02
_MIN_SAMPLES_PER_SALT = 8
_MAX_BROADCAST_ROWS = 500_000
_BYTES_PER_ROW = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly from a shuffle
    and nothing downstream relies on the join's partitioning. A plain join with an aggregate on the same keys does not
    qualify. A null-safe join partitions by its own derived expressions, so it always does.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Estimate from a sample how many salts each hot key needs, and return the counts by key hash.

    A key is hot if it has more than half the rows of an average task, so there are at most two per shuffle partition.
    """
    max_hot_keys = 2 * get_shuffle_partitions(df.sparkSession)
    sample = df.select(F.xxhash64(*keys).alias("key")).sample(_SAMPLE_FRACTION, seed=0)
    counts = dict(
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .take(max_hot_keys + 1)
    )
    samples_per_salt = max(counts.pop(None, 0) / max_hot_keys, _MIN_SAMPLES_PER_SALT)
    return {
        key: math.ceil(count / samples_per_salt)
        for key, count in counts.items()
        if count > samples_per_salt
    }


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` with salting to handle skew without AQE. ``how`` must be an inner or any left join.

    Rows with a hot key are salted by a hash of all their columns, and the matching lookup rows are replicated for each
    salt. The join keys must have the same types on both sides. If ``salts`` is omitted, estimating it takes an extra
    scan of ``df``.
    """
    salts = estimate_salt_counts(df, keys) if salts is None else salts
    if not salts:
        return lookup_join(df, lookup_df, keys, how)
    n_salts = _salt_count_expr(keys, salts)
    salted = df.withColumn("_salt", F.pmod(F.hash("*"), n_salts))
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return lookup_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _salt_count_expr(keys: Sequence[str], salts: Mapping[int, int]) -> Column:
    # Map lookups are linear scans, so an IN check skips the lookup for keys that are not hot.
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
    hot_hashes = ", ".join(f"{h}L" for h in salts)
    map_entries = ", ".join(f"{h}L, {n}" for h, n in salts.items())
    return F.expr(
        f"if({hash_sql} IN ({hot_hashes}), map({map_entries})[{hash_sql}], 1)"
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the limit, which assumes a few fixed-width columns.

    A larger DataFrame is returned unchanged for a shuffle join.
    """
    return F.broadcast(df) if n_rows <= _MAX_BROADCAST_ROWS else df


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``. A small key set is broadcast to avoid shuffling ``df``.

    The keys are counted eagerly, and a row with long strings counts as several rows.
    """
    keys_df, string_cols = keys_df.distinct(), [
        name for name, dtype in keys_df.dtypes if dtype == "string"
    ]
    row_weight = 1 + F.octet_length(F.concat_ws("", *string_cols)) / _BYTES_PER_ROW
    (n_rows,) = keys_df.agg(F.zeroifnull(F.ceil(F.sum(row_weight)))).first()
    return lookup_join(
        df, broadcast_if_small(keys_df, n_rows), keys_df.columns, "left_semi"
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    within_s: int,
) -> DataFrame:
    """Join rows with equal keys where the right timestamp is in ``[left timestamp, left timestamp + within_s)``.

    The time bucket is part of the join key, so only rows that are close in time are compared, and buckets with many
    left rows are salted. Each right row is replicated to two buckets. The two sides must not share column names other
    than the join keys.
    """
    if within_s < 1:
        raise ValueError("within_s must be positive")
    right_bucket = floor_div(right_time_col, within_s)
    bucketed_left = left.dropna(subset=list(keys)).withColumn(
        "_bucket", floor_div(left_time_col, within_s)
    )
    bucketed_right = right.withColumn(
        "_bucket", F.explode(F.array(right_bucket - 1, right_bucket))
    )
    in_interval = (F.col(right_time_col) - F.col(left_time_col)).between(
        0, within_s - 1
    )
    return (
        salted_lookup_join(bucketed_left, bucketed_right, [*keys, "_bucket"])
        .filter(in_interval)
        .drop("_bucket")
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
