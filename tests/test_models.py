"""Model tests: holdout quality, saved artifacts, and small or imbalanced inputs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide.functions.time import DAY_S
from clicktide.models import click_fraud, propensity, recommendations
from clicktide.models.login_anomalies import login_anomaly_scores
from clicktide.models.logistic import LogisticModel
from clicktide.models.segments import SegmentModel
from clicktide.plans import models
from clicktide.sources.logs import AD_CLICKS, BEHAVIOR, LOGINS, read_fraud_verdicts
from clicktide.sources.sinks import read_record
from tests.support import to_multiset, create_dataframe, query

COUNT_COLUMNS = ["page_views", "carts", "favs", "purchases"]


def roc_auc(rows, label_col):
    positives = np.array([row.score for row in rows if row[label_col] is True])[:, None]
    negatives = np.array([row.score for row in rows if row[label_col] is False])
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def test_fraud_scores_and_reloaded_model_meet_auc_threshold(spark, shop_logs, tmp_path):
    rows = models.click_fraud_scores(spark, shop_logs, str(tmp_path)).collect()

    clickers_sql = """SELECT user_id, count(*), any_value(is_fraud) FROM ad_click_events LEFT JOIN ad_user_reviews
                  USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id"""
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        query(shop_logs, clickers_sql)
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert roc_auc(rows, "is_fraud") >= 0.8
    assert read_record(spark, f"{tmp_path}/quality")["roc_auc"] == pytest.approx(
        roc_auc(rows, "is_fraud"), abs=0.005
    )

    features = click_fraud.clicker_features(
        AD_CLICKS.read(spark, shop_logs), BEHAVIOR.read(spark, shop_logs)
    )
    rescored = features.withColumn(
        "score", LogisticModel.load(spark, f"{tmp_path}/model").probability()
    )
    assert (
        roc_auc(
            rescored.join(read_fraud_verdicts(spark, shop_logs), "user_id").collect(),
            "is_fraud",
        )
        >= 0.8
    )


def test_fraud_score_is_independent_of_own_label_and_user_id(
    spark, shop_logs, tmp_path
):
    tables = [
        AD_CLICKS.read(spark, shop_logs),
        BEHAVIOR.read(spark, shop_logs),
        read_fraud_verdicts(spark, shop_logs),
    ]
    user = (
        click_fraud.score_clickers(*tables, f"{tmp_path}/a")
        .where("is_fraud")
        .orderBy("user_id")
        .first()
    )

    tables[2] = tables[2].withColumn(
        "is_fraud", F.col("is_fraud") != (F.col("user_id") == user.user_id)
    )
    renumbered = [table.withColumn("user_id", -F.col("user_id")) for table in tables]
    rescored_user = (
        click_fraud.score_clickers(*renumbered, f"{tmp_path}/b")
        .where(F.col("user_id") == -user.user_id)
        .first()
    )

    assert rescored_user.is_fraud is False
    assert rescored_user.score == pytest.approx(user.score, abs=1e-9)


@pytest.mark.parametrize(
    "verdicts",
    [[], [(7, True)], [(7, False), (1, False)], [(7, True), (1, False), (2, None)]],
)
def test_scores_every_clicker_with_insufficient_labels(
    spark, awkward_logs, tmp_path, verdicts
):
    clicks = AD_CLICKS.read(spark, awkward_logs)
    events = BEHAVIOR.read(spark, awkward_logs)
    labels = create_dataframe(spark, "user_id bigint, is_fraud boolean", verdicts)
    rows = click_fraud.score_clickers(clicks, events, labels, str(tmp_path)).collect()
    assert [(len(rows),)] == query(
        awkward_logs, "SELECT count(DISTINCT user_id) FROM ad_click_events"
    )
    assert all(0 <= row.score <= 1 for row in rows)


BUYERS_SQL = """
    WITH known AS (FROM behavior_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL),
         dated AS (SELECT *, epoch_s >= (SELECT (max(epoch_s) // 86400 - 2) * 86400 FROM known) AS held FROM known)
    SELECT user_id, count(*) FILTER (held AND behavior = 'buy') > 0 FROM dated GROUP BY user_id HAVING bool_or(NOT held)
"""


def test_propensity_meets_auc_threshold_on_holdout_period(spark, shop_logs, tmp_path):
    rows = models.purchase_propensity(spark, shop_logs, str(tmp_path)).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        query(shop_logs, BUYERS_SQL)
    )
    assert roc_auc(rows, "bought") >= 0.62
    assert read_record(spark, f"{tmp_path}/quality")["roc_auc"] == pytest.approx(
        roc_auc(rows, "bought"), abs=0.005
    )
    assert any(LogisticModel.load(spark, f"{tmp_path}/model").weights)


def test_propensity_has_no_leakage_from_holdout_period(spark, shop_logs, tmp_path):
    events = BEHAVIOR.read(spark, shop_logs)
    cutoff_s = (events.agg(F.max("epoch_s")).first()[0] // DAY_S - 2) * DAY_S
    altered = events.withColumn(
        "behavior",
        F.when(F.col("epoch_s") >= cutoff_s, "buy").otherwise(F.col("behavior")),
    )
    scores = [
        dict(
            propensity.score_shoppers(df, f"{tmp_path}/{name}")
            .select("user_id", "score")
            .collect()
        )
        for name, df in (("real", events), ("altered", altered))
    ]
    assert scores[1] == pytest.approx(scores[0], abs=1e-9)


def test_propensity_scores_every_user_in_edge_case_logs(spark, awkward_logs):
    rows = models.purchase_propensity(spark, awkward_logs).collect()
    assert rows and to_multiset(row[:2] for row in rows) == to_multiset(
        query(awkward_logs, BUYERS_SQL)
    )
    assert all(0 <= row.score <= 1 for row in rows)


def split_views_at_cutoff(data_dir):
    views = query(
        data_dir,
        """SELECT user_id, item_id, epoch_s FROM behavior_events
           WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL""",
    )
    cutoff_s = (max(time for _, _, time in views) // DAY_S - 2) * DAY_S
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, item, time in views:
        (train if time < cutoff_s else holdout)[user].add(item)
    return dict(train), holdout


def test_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    spark, shop_logs, tmp_path
):
    recs_by_user = defaultdict(list)
    for row in (
        models.item_recommendations(spark, shop_logs, str(tmp_path))
        .orderBy("row_num")
        .collect()
    ):
        recs_by_user[row.user_id].append(row)

    train, holdout = split_views_at_cutoff(shop_logs)
    viewer_counts = Counter(item for items in train.values() for item in items)
    by_popularity = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))
    assert recs_by_user.keys() == train.keys()
    hits = popularity_hits = 0
    for user, rows in recs_by_user.items():
        items = {row.item_id for row in rows}
        assert [row.row_num for row in rows] == list(range(1, 11))
        assert len(items) == 10 and items <= viewer_counts.keys() - train[user]
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits += len(items & holdout[user])
        popularity_hits += len(
            holdout[user].intersection(
                [i for i in by_popularity if i not in train[user]][:10]
            )
        )
    assert hits > popularity_hits
    assert read_record(spark, f"{tmp_path}/quality") == {
        "hits": hits,
        "popularity_hits": popularity_hits,
    }


@pytest.mark.parametrize("n", [1, 3, 20])
def test_recommendations_match_brute_force_scoring(spark, tiny_slices, tmp_path, n):
    rng = np.random.default_rng(1)
    category_by_item = {item: [1, 2, 3, None][item % 4] for item in range(16)}
    seen = {(0, item) for item in category_by_item} | {
        (int(u), int(i**2 // 16)) for u, i in rng.integers(1, 16, (70, 2))
    }
    views = create_dataframe(
        spark,
        "user_id bigint, item_id bigint, category_id int",
        [(u, i, category_by_item[i]) for u, i in seen] * 2,
    )

    viewer_counts = Counter(item for _, item in seen)
    category_counts = Counter(category_by_item[item] for _, item in seen)
    audience_by_user = {}
    for user in {user for user, _ in seen}:
        user_category_counts = Counter(
            category_by_item[item] for viewer, item in seen if viewer == user
        )
        excess_views = {
            c: count - user_category_counts.total() * (category_counts[c] / len(seen))
            for c, count in user_category_counts.items()
        }
        audience_by_user[user] = max(
            sorted(excess_views, key=lambda c: c or 0), key=excess_views.get
        )
    audience_item_counts = Counter(
        (audience_by_user[user], item) for user, item in seen
    )

    expected = []
    for user, audience in audience_by_user.items():
        unseen = (item for item in viewer_counts if (user, item) not in seen)
        scores = {
            item: audience_item_counts[audience, item]
            + viewer_counts[item] / (len(seen) + 1)
            for item in unseen
        }
        top_items = sorted((-score, item) for item, score in scores.items())[:n]
        expected += [
            (user, rank, item) for rank, (_, item) in enumerate(top_items, start=1)
        ]

    assert to_multiset(
        recommendations.Recommender.fit(views, str(tmp_path)).recommend(n).drop("score")
    ) == to_multiset(expected)


@pytest.mark.parametrize("logs", ["shop_logs", "awkward_logs"])
def test_forecast_covers_last_day_and_beats_mean_baseline(
    spark, request, tmp_path, logs
):
    data_dir = request.getfixturevalue(logs)
    rows = models.page_view_forecast(spark, data_dir, str(tmp_path)).collect()
    expected_rows = query(
        data_dir,
        """WITH views AS (SELECT category_id, floor(epoch_s / 3600)::BIGINT AS h, floor(epoch_s / 86400)::BIGINT AS d
                          FROM behavior_events WHERE behavior = 'pv' AND category_id NOT NULL AND epoch_s NOT NULL),
                span AS (SELECT min(d) AS d0, max(d) AS d1 FROM views),
                means AS (SELECT category_id, d1, count(*) / (24 * (d1 - d0)) AS flat FROM views, span WHERE d < d1
                          GROUP BY category_id, d0, d1)
           SELECT category_id, (d1 * 24 + step + 1) * 3600000,
                  (SELECT count(*) FROM views v WHERE v.category_id = m.category_id AND h = d1 * 24 + step), flat
           FROM means m, range(24) steps(step)""",
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        expected_row[:3] for expected_row in expected_rows
    )
    assert all(math.isfinite(row.forecast) and row.forecast >= 0 for row in rows)

    error = sum(abs(row.forecast - row.actual) for row in rows)
    baseline_error = sum(
        abs(baseline - actual) for _, _, actual, baseline in expected_rows
    )
    metrics = read_record(spark, f"{tmp_path}/quality")
    assert metrics == pytest.approx({"error": error, "baseline_error": baseline_error})
    assert error < baseline_error or logs == "awkward_logs"


@pytest.mark.parametrize("logs", ["shop_logs", "awkward_logs"])
def test_segments_are_compact_and_reloaded_model_reproduces_assignments(
    spark, request, tmp_path, logs
):
    data_dir = request.getfixturevalue(logs)
    segmented = models.visitor_segments(spark, data_dir, str(tmp_path))
    users = segmented.toPandas()

    count_exprs = ", ".join(
        f"count(*) FILTER (behavior = '{behavior}')"
        for behavior in ("pv", "cart", "fav", "buy")
    )
    activity_sql = f"SELECT user_id, {count_exprs} FROM behavior_events WHERE user_id IS NOT NULL GROUP BY user_id"
    assert to_multiset(segmented.drop("segment")) == to_multiset(
        query(data_dir, activity_sql)
    )
    assert set(users.segment) == set(range(5))

    points = np.log1p(users[COUNT_COLUMNS].to_numpy())
    segments = users.segment.to_numpy()
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.9
    assert (
        assigned_sq_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )
    assert to_multiset(
        SegmentModel.load(spark, f"{tmp_path}/model").assign(segmented.drop("segment"))
    ) == to_multiset(segmented)


def test_fewer_distinct_users_than_segments(spark):
    users = create_dataframe(
        spark,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
        [(1, 0, 0, 0), (1, 0, 0, 0), (50, 5, 0, 2)],
    )
    assert [
        row.segment
        for row in SegmentModel.fit(users).assign(users).orderBy("page_views").collect()
    ] == [0, 0, 1]


def test_anomalous_login_score_stays_high_when_repeated(spark):
    # Synthetic account: a week of logins at the same hour from one IP, then a burst of failures from another IP at night.
    normal_logins = [
        (day, 1, "192.0.2.1", "success", day * DAY_S + 3600) for day in range(8)
    ]
    attack_logins = [
        (100 + n, 1, "203.0.113.9", "fail", 7 * DAY_S + 70_000 + n) for n in range(50)
    ]
    scores = dict(
        login_anomaly_scores(
            create_dataframe(spark, LOGINS.schema, normal_logins + attack_logins)
        )
        .select("seq", "score")
        .collect()
    )
    normal_scores = [scores[seq] for seq, *_ in normal_logins]
    assert (
        normal_scores == sorted(normal_scores, reverse=True) and normal_scores[-1] < 0.5
    )
    assert [scores[seq] for seq, *_ in attack_logins] == pytest.approx(
        [math.log2(9 * 6 * 9 * 10 * 9 * 5)] * 50
    )


def test_login_scores_meet_auc_threshold_on_labeled_takeovers(spark, shop_logs):
    reviews = spark.read.parquet(f"{shop_logs}/login_reviews.parquet")
    rows = models.login_anomaly_scores(spark, shop_logs).join(reviews, "seq").collect()
    assert roc_auc(rows, "is_takeover") > 0.85
    assert (
        roc_auc([row for row in rows if row.login_state == "success"], "is_takeover")
        > 0.85
    )
