"""Tests comparing each catalog query with its reference SQL."""

from __future__ import annotations

import re
import sys

import pytest

from clicktide.catalog import query_functions
from clicktide.streaming.replay import DELIVERIES_CONFIG_KEY
from tests.support import (
    assert_matches_sql,
    submit_selected_checks,
    get_physical_plan,
    force_hot_key_path,
)

QUERIES = query_functions()
DEFINITIONS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def rows_and_plan_on_shop_logs(request, spark, shop_logs):
    def check_query(name):
        result = QUERIES[name](spark, shop_logs)
        return assert_matches_sql(
            result, DEFINITIONS[name], shop_logs
        ), get_physical_plan(result)

    return submit_selected_checks(request, check_query)


@pytest.fixture(scope="module")
def rows_on_awkward_logs(request, spark, awkward_logs):
    session = spark.newSession()
    session.conf.set(DELIVERIES_CONFIG_KEY, "3")

    def check_query(name):
        return assert_matches_sql(
            QUERIES[name](session, awkward_logs), DEFINITIONS[name], awkward_logs
        )

    with pytest.MonkeyPatch.context() as patch:
        force_hot_key_path(patch)
        return submit_selected_checks(request, check_query)


@pytest.fixture(scope="module")
def rows_on_empty_logs(request, spark, empty_logs):
    return submit_selected_checks(
        request, lambda name: QUERIES[name](spark, empty_logs).collect()
    )


@pytest.mark.parametrize("name", DEFINITIONS)
def test_matches_reference_sql_on_shop_logs(rows_and_plan_on_shop_logs, name):
    row_count, _ = rows_and_plan_on_shop_logs[name].result()
    assert row_count > 0


@pytest.mark.parametrize("name", DEFINITIONS)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    rows_and_plan_on_shop_logs, name
):
    _, plan = rows_and_plan_on_shop_logs[name].result()
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )


def test_leaderboard_uses_single_pruned_scan_and_partial_top_n_before_shuffle(
    spark, shop_logs
):
    leaderboard = QUERIES["hot_items"](spark, shop_logs)
    leaderboard.collect()
    plan = get_physical_plan(leaderboard)
    assert (
        "EqualTo(behavior,pv)" in plan
        and "struct<item_id:bigint,behavior:string,epoch_s:bigint>" in plan
    )
    assert "ReusedExchange" in plan and "row_number(), 5, Partial" in plan


@pytest.mark.parametrize("name", DEFINITIONS)
def test_matches_reference_sql_on_edge_case_logs_with_hot_key_splits_and_restarts(
    rows_on_awkward_logs, name
):
    assert rows_on_awkward_logs[name].result() > 0


@pytest.mark.parametrize("name", QUERIES)
def test_returns_no_rows_on_empty_logs(rows_on_empty_logs, name):
    assert rows_on_empty_logs[name].result() == []
