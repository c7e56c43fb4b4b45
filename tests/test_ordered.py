"""Tests for per-key lags and running aggregates: results are independent of slice boundaries, and hot keys split evenly."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktide.operators.ordered import (
    EVENT_TIME_ORDER,
    RowOrder,
    preceding_max,
    preceding_min,
    preceding_sum,
)
from tests.support import to_multiset, create_dataframe

SCHEMA = "key bigint, epoch_s bigint, seq bigint, value bigint"
KEYS = [None, 1, 2]
TIMES = [-(2**63), -1, 0, 1, 2**63 - 1]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    events=st.lists(
        st.tuples(
            st.sampled_from(KEYS),
            st.sampled_from(TIMES),
            st.none() | st.integers(-9, 9),
        ),
        min_size=15,
        max_size=40,
    ),
    cut_at=st.lists(
        st.tuples(st.sampled_from(KEYS), st.sampled_from(TIMES), st.integers(-40, 40)),
        max_size=25,
    ),
    descending=st.booleans(),
)
def test_matches_sequential_scan_for_any_slice_boundaries(
    spark, events, cut_at, descending
):
    rows = [(key, time, seq, value) for seq, (key, time, value) in enumerate(events)]
    expected = []
    for key in KEYS:
        preceding_values = []
        for row in sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: row[1:3],
            reverse=descending,
        ):
            non_null = [value for value in preceding_values if value is not None]
            lags = [*reversed(preceding_values), None, None, None][:3]
            expected.append(
                (
                    *row,
                    max(non_null, default=None),
                    min(non_null, default=None),
                    sum(non_null),
                    *lags,
                )
            )
            preceding_values.append(row[3])

    hashes = dict(
        create_dataframe(spark, "key bigint", [(key,) for key in KEYS])
        .select("key", F.xxhash64("key"))
        .collect()
    )
    boundaries = tuple(sorted((hashes[key], time, seq) for key, time, seq in cut_at))
    order = RowOrder(("key",), EVENT_TIME_ORDER, descending, boundaries)
    aggregates = {
        "high": preceding_max("value"),
        "low": preceding_min("value"),
        "total": preceding_sum("value"),
    }
    aggregated_df = order.running(create_dataframe(spark, SCHEMA, rows), **aggregates)
    assert to_multiset(
        order.previous(aggregated_df, "value", ["a", "b", "c"])
    ) == to_multiset(expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_hot_key_with_identical_timestamps_is_split_across_slices(spark, keys):
    row_count = 600_000
    df = spark.range(row_count).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "0L AS epoch_s", "id * id AS seq"
    )
    sliced_df = RowOrder.of(df, keys, EVENT_TIME_ORDER)._with_slice(df)
    assert (
        sliced_df.groupBy(*keys, "_slice").count().agg(F.max("count")).first()[0]
        < row_count / 12
    )


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(600_000).selectExpr("id % 5000 AS key", "id AS seq")
    assert RowOrder.of(df, ["key"], ["seq"]).cuts == ()
