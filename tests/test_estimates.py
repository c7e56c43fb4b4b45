"""Tests that compare approximate query results with exact results."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide import reports
from clicktide.analytics.audiences import SKETCH_LG_SIZE, audience_overlap
from clicktide.analytics.items import heavy_hitter_items
from clicktide.plans import ads, items, orders, pages, visitors
from clicktide.plans.sql_parts import HOUR_END_MS, SHOP_DAY, build_sliding_windows_sql
from clicktide.streaming.replay import DELIVERIES_CONFIG_KEY
from tests.support import query


@pytest.fixture(params=["shop_logs", "awkward_logs"])
def logs(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def generate_page_views(spark, **column_exprs):
    """Generate enough synthetic page views to push the sketches from exact mode into estimation mode."""
    select_exprs = [f"{expr} AS {name}" for name, expr in column_exprs.items()]
    return spark.range(400_000).selectExpr("'pv' AS behavior", *select_exprs)


def test_visitor_rollup_approximates_exact_counts(spark, logs):
    exact_sql = f"""
        SELECT grain, end_ms, count(DISTINCT user_id) FROM behavior_events,
            (VALUES ('hour', {HOUR_END_MS}), ('day', epoch_ms({SHOP_DAY} + INTERVAL 16 HOUR)), ('all', NULL))
            AS periods(grain, end_ms)
        WHERE behavior = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL GROUP BY ALL"""
    exact_counts = {
        (grain, end_ms): count for grain, end_ms, count in query(logs, exact_sql)
    }
    rows = visitors.visitor_rollup_approx(spark, logs).collect()
    assert len(rows) == len(exact_counts)
    assert all(
        is_close(row.visitors, exact_counts[row.grain, row.window_end_ms])
        for row in rows
    )


def test_visitor_rollup_merges_bounded_sketches_across_runs(spark, tmp_path):
    reports.refresh_visitor_rollup(
        generate_page_views(spark, user_id="id", epoch_s="0L"), str(tmp_path)
    )
    rollup_df = reports.refresh_visitor_rollup(
        generate_page_views(spark, user_id="id + 100000", epoch_s="3600L"),
        str(tmp_path),
    )
    assert is_close(rollup_df.filter("grain = 'all'").first().visitors, 500_000)
    assert (
        spark.read.parquet(str(tmp_path)).agg(F.max(F.length("sketch"))).first()[0]
        <= 2**SKETCH_LG_SIZE + 64
    )


def test_incremental_rollup_matches_full_refresh(spark, tmp_path):
    views_df = generate_page_views(spark, user_id="id", epoch_s="id % 2 * 3600").filter(
        "user_id < 1000"
    )
    full_refresh_rows = reports.refresh_visitor_rollup(
        views_df, f"{tmp_path}/whole"
    ).collect()
    for predicate in ("user_id < 999", "user_id >= 998"):
        incremental_df = reports.refresh_visitor_rollup(
            views_df.filter(predicate), f"{tmp_path}/parts"
        )
    assert set(incremental_df.collect()) == set(full_refresh_rows)


def test_ad_reach_across_restarts(spark, logs, configure):
    configure(DELIVERIES_CONFIG_KEY, 3)
    windowed_sql = build_sliding_windows_sql(
        "FROM ad_click_events WHERE user_id IS NOT NULL", 3600, 300
    )
    exact_sql = f"SELECT province, window_end_ms, count(*), count(DISTINCT user_id) FROM ({windowed_sql}) GROUP BY ALL"
    exact_reach = {row[:3]: row[3] for row in query(logs, exact_sql)}
    rows = ads.ad_reach_approx(spark, logs).collect()
    assert len(rows) == len(exact_reach)
    assert all(is_close(row.reach, exact_reach[row[:3]]) for row in rows)


def test_heavy_hitters_are_within_error_bounds(spark, logs):
    exact_sql = f"""SELECT {SHOP_DAY} AS d, item_id, count(*), sum(count(*)) OVER (PARTITION BY d) FROM behavior_events
                 WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL GROUP BY d, item_id"""
    heavy_hitters = {
        row[:2]: row for row in items.heavy_items_approx(spark, logs).collect()
    }
    for day, item_id, views, day_views in query(logs, exact_sql):
        if row := heavy_hitters.pop((day, item_id), None):
            assert (
                views >= 0.003 * day_views and abs(row.cnt - views) <= 0.001 * day_views
            )
            assert row.day_views == day_views
        else:
            assert views < 0.005 * day_views
    assert not heavy_hitters


def test_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    item_expr = "CASE WHEN id % 200 = 0 THEN -1 WHEN id % 400 = 1 THEN -2 WHEN id >= 390000 THEN -3 ELSE id END"
    estimates = dict(
        heavy_hitter_items(generate_page_views(spark, item_id=item_expr, epoch_s="0L"))
        .select("item_id", "cnt")
        .collect()
    )
    assert estimates == pytest.approx({-1: 2000, -3: 9925}, abs=400)


def test_payment_wait_quantiles(spark, logs):
    waits_sql = f"""
        SELECT {SHOP_DAY}, list(wait_s ORDER BY wait_s) FROM (
            SELECT c.epoch_s, min(p.epoch_s) - c.epoch_s AS wait_s
            FROM order_events c JOIN order_events p USING (order_id)
            WHERE c.event_type = 'create' AND p.event_type = 'pay'
              AND (p.epoch_s > c.epoch_s OR p.epoch_s = c.epoch_s AND p.seq > c.seq)
            GROUP BY c.seq, c.epoch_s)
        GROUP BY ALL"""
    waits_by_day = dict(query(logs, waits_sql))
    rows = orders.payment_wait_quantiles_approx(spark, logs).collect()
    assert {row.create_day: row.waits for row in rows} == {
        day: len(waits) for day, waits in waits_by_day.items()
    }
    for row in rows:
        for quantile, estimate in (
            (0.5, row.p50_s),
            (0.9, row.p90_s),
            (0.99, row.p99_s),
        ):
            ranks = [
                rank
                for rank, wait_s in enumerate(waits_by_day[row.create_day], start=1)
                if wait_s == estimate
            ]
            assert (
                min(abs(rank - quantile * row.waits) for rank in ranks)
                <= 0.005 * row.waits + 1
            )


def test_audience_overlap(spark, logs):
    audiences = defaultdict(set)
    views_sql = "SELECT category_id, user_id FROM behavior_events WHERE behavior = 'pv'"
    for category_id, user_id in query(
        logs, f"{views_sql} AND user_id IS NOT NULL AND category_id IS NOT NULL"
    ):
        audiences[category_id].add(user_id)
    rows = visitors.audience_overlap_approx(spark, logs).collect()
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for a, b, intersection, union in rows:
        exact_union = len(audiences[a] | audiences[b])
        assert is_close(union, exact_union) and is_close(
            intersection, len(audiences[a] & audiences[b]), exact_union
        )
        assert 0 <= intersection <= union


def test_audience_overlap_when_cardinality_exceeds_sketch_size(spark):
    views_df = generate_page_views(
        spark, category_id="CAST(id % 2 AS INT)", user_id="id DIV 2 + id % 2 * 150000"
    )
    (overlap,) = audience_overlap(views_df).collect()
    assert is_close(overlap.combined_visitors, 350_000) and is_close(
        overlap.shared_visitors, 50_000, 350_000
    )


def test_page_importance_matches_exact_pagerank(spark, logs):
    urls_sql = f"SELECT DISTINCT url FROM ({pages.PAGE_REQUESTS_SQL}) WHERE ip IS NOT NULL AND epoch_s IS NOT NULL"
    url_index = {url: i for i, (url,) in enumerate(query(logs, urls_sql))}
    transition_matrix = np.zeros((len(url_index), len(url_index)))
    for source, target, _, probability in query(logs, pages.PAGE_TRANSITIONS_SQL):
        transition_matrix[url_index[target], url_index[source]] = probability
    exact_scores = np.linalg.solve(
        np.eye(len(url_index)) - 0.85 * transition_matrix, np.ones(len(url_index))
    )

    scores = dict(pages.page_importance(spark, logs).collect())
    assert scores == pytest.approx(
        dict(zip(url_index, exact_scores / exact_scores.sum(), strict=True)), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)
