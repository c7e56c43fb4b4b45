"""Fraud scoring for users who click ads, including those who stay under the daily cap.

Legitimate clicks are infrequent, spread across ads, and lead to shop visits. The features measure how far a user
deviates from that pattern.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import is_purchase, is_view, all_not_null
from clicktide.functions.time import DAY_S, HOUR_S, SHOP_ZONE, floor_div, local_seconds
from clicktide.models.logistic import LogisticModel, ranking_metrics
from clicktide.operators.joins import union_all
from clicktide.session import run_concurrently, materialize
from clicktide.sources.sinks import write_record

FOLDS = 4

_NIGHT_END_S = 6 * HOUR_S
_FEATURES = {
    "log_clicks": "ln(total_clicks)",
    "log_ads": "ln(ads)",
    "top_ad_share": "top_ad_clicks / total_clicks",
    "log_click_hours": "ln(click_hours)",
    "log_peak_clicks": "ln(peak_clicks)",
    "night_share": "night_clicks / total_clicks",
    "visit_share": "visit_clicks / total_clicks",
    "log_views": "log1p(views)",
    "log_other_actions": "log1p(actions - views)",
    "log_purchases": "log1p(purchases)",
}


def clicker_features(clicks: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``user_id``, ``total_clicks`` and the model's input features for each user with at least one click."""
    clicks = clicks.filter(all_not_null("user_id"))
    activity = union_all(
        [
            clicks.selectExpr("user_id", "epoch_s", "true AS is_click"),
            events.filter(all_not_null("user_id")).selectExpr(
                "user_id", "epoch_s", "false AS is_click", "behavior"
            ),
        ]
    )
    hourly_counts = activity.groupBy(
        "user_id", (floor_div("epoch_s", HOUR_S) * HOUR_S).alias("hour_s")
    ).agg(
        F.count_if("is_click").alias("clicks"),
        F.expr("count_if(NOT is_click) AS actions"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_purchase()).alias("purchases"),
    )
    is_night = F.pmod(local_seconds("hour_s", SHOP_ZONE), DAY_S) < _NIGHT_END_S
    activity_stats = hourly_counts.groupBy("user_id").agg(
        F.sum("clicks").alias("total_clicks"),
        F.expr("count_if(clicks > 0) AS click_hours"),
        F.max("clicks").alias("peak_clicks"),
        F.sum(F.when(is_night, F.col("clicks")).otherwise(0)).alias("night_clicks"),
        F.expr("sum(if(actions > 0, clicks, 0)) AS visit_clicks"),
        *(F.sum(name).alias(name) for name in ("actions", "views", "purchases")),
    )
    clicks_per_ad = clicks.groupBy("user_id", "ad_id").count()
    ad_stats = clicks_per_ad.groupBy("user_id").agg(
        F.count("*").alias("ads"), F.max("count").alias("top_ad_clicks")
    )
    feature_exprs = [f"{expr} AS {name}" for name, expr in _FEATURES.items()]
    return activity_stats.join(ad_stats, "user_id").selectExpr(
        "user_id", "total_clicks", *feature_exprs
    )


def score_clickers(
    clicks: DataFrame,
    events: DataFrame,
    labels: DataFrame,
    output_dir: str,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Return ``total_clicks``, the ``is_fraud`` label and an out-of-fold ``score`` for each user with a click.

    Users are assigned to folds by a hash of their features, and each fold is scored by a model trained on the others.
    This prevents label leakage, so the metrics in ``output_dir/quality`` are computed on held-out labels. The model in
    ``output_dir/model`` is trained on all labels, for scoring new users.
    """
    spark = clicks.sparkSession
    users = clicker_features(clicks, events).join(labels, "user_id", "left")
    users = materialize(
        users.withColumn("fold", F.pmod(F.xxhash64(*_FEATURES), n_folds)), "clickers"
    )
    labelled = users.filter(all_not_null("is_fraud"))

    training_sets = [
        labelled,
        *(labelled.filter(F.col("fold") != fold) for fold in range(n_folds)),
    ]
    fit_tasks = [
        partial(LogisticModel.fit, examples, list(_FEATURES), "is_fraud")
        for examples in training_sets
    ]
    model, *fold_models = run_concurrently(spark, *fit_tasks)
    score = F.coalesce(
        *(
            F.when(F.col("fold") == fold, fold_model.probability())
            for fold, fold_model in enumerate(fold_models)
        )
    )
    scored = users.select("user_id", "total_clicks", "is_fraud", score.alias("score"))

    model.save(spark, f"{output_dir}/model")
    write_record(spark, f"{output_dir}/quality", ranking_metrics(scored, "is_fraud"))
    return scored
