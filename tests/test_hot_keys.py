"""Data skew tests: tasks stay balanced when one key has a third of the rows, even without broadcast joins or AQE."""

from __future__ import annotations

import pytest

from clicktide.analytics import ads, baskets, items, orders, risk
from clicktide.models.login_anomalies import login_anomaly_scores
from clicktide.operators.graph import connected_components, compute_hop_distances
from clicktide.operators.joins import salted_lookup_join
from clicktide.session import ScratchSpace
from tests.support import to_multiset, shuffled_rows

ROWS = 45_000
SKEWED_KEY_EXPR = "if(id % 3 = 0, 0, id)"


def table(spark, **column_exprs: str):
    select_exprs = (f"{expr} AS {name}" for name, expr in column_exprs.items())
    return spark.range(ROWS, numPartitions=4).selectExpr("id AS seq", *select_exprs)


def logins(spark, user_id_expr: str, ip_expr: str):
    return table(
        spark,
        user_id=user_id_expr,
        ip=f"string({ip_expr})",
        login_state="'fail'",
        epoch_s="0L",
    )


CASES = {
    "one address": lambda spark: risk.abuse_rings(logins(spark, "id", SKEWED_KEY_EXPR)),
    "one hub": lambda spark: compute_hop_distances(
        table(spark, node="id", hub=SKEWED_KEY_EXPR).drop("seq"),
        spark.range(1).toDF("node"),
    ),
    "one transaction": lambda spark: orders.payment_exceptions(
        table(
            spark,
            order_id="id",
            event_type="'pay'",
            tx_id=f"string({SKEWED_KEY_EXPR})",
            epoch_s="0L",
        )
    ),
    "one clicker": lambda spark: ads.click_purchase_matches(
        table(spark, user_id=SKEWED_KEY_EXPR, ad_id="1L", epoch_s="0L"),
        table(spark, user_id="id", item_id="1L", behavior="'buy'", epoch_s="1L").filter(
            "seq < 100"
        ),
    ),
    "one account": lambda spark: login_anomaly_scores(
        logins(spark, SKEWED_KEY_EXPR, "1")
    ),
    "one buyer": lambda spark: baskets.items_bought_together(
        table(spark, user_id=SKEWED_KEY_EXPR, item_id="id DIV 2", behavior="'buy'")
    ),
    "one viewer": lambda spark: items.hot_items_by_visitors(
        table(
            spark,
            user_id=SKEWED_KEY_EXPR,
            item_id=SKEWED_KEY_EXPR,
            behavior="'pv'",
            epoch_s="id % 3600",
        )
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_tasks_are_balanced(spark, configure, case):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    with shuffled_rows(spark) as stage_row_counts:
        CASES[case](spark).write.format("noop").mode("append").save()
    large_stages = [
        rows_per_task
        for rows_per_task in stage_row_counts
        if sum(rows_per_task) > ROWS / 4
    ]
    assert (
        large_stages
        and max(
            max(rows_per_task) / sum(rows_per_task) for rows_per_task in large_stages
        )
        < 0.2
    )
    assert max(map(sum, stage_row_counts)) < 10 * ROWS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(6000).selectExpr(
        "id", "array(NULL, 1, 2, id)[int(id % 4)] AS key"
    )
    lookup_df = spark.sql(
        "SELECT * FROM VALUES (NULL, 'null'), (1L, 'hot'), (3L, 'cold') AS (key, name)"
    )
    assert to_multiset(
        salted_lookup_join(skewed_df, lookup_df, ["key"], how)
    ) == to_multiset(salted_lookup_join(skewed_df, lookup_df, ["key"], how, salts={}))


def test_connected_components_retains_only_last_iteration(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("clicktide.session.shared_folder", lambda _: str(tmp_path))
    with ScratchSpace(spark) as scratch:
        assert (
            connected_components(
                spark.range(9).selectExpr("id AS a", "id + 1 AS b"), scratch
            ).count()
            == 9
        )
        assert len(list(tmp_path.glob("clicktide/*"))) == 1
    assert not list(tmp_path.glob("clicktide/*"))
