"""Model training queries. Models and metrics are saved to ``output_dir``, which defaults to a shared scratch path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.models import (
    click_fraud,
    forecast,
    login_anomalies,
    propensity,
    recommendations,
    segments,
)
from clicktide.plans.sql_parts import SHOP_DAY
from clicktide.session import new_scratch_path
from clicktide.sources.logs import AD_CLICKS, BEHAVIOR, LOGINS, read_fraud_verdicts


def click_fraud_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every ad clicker for fraud using a model trained on labeled accounts."""
    return click_fraud.score_clickers(
        AD_CLICKS.read(spark, data_dir),
        BEHAVIOR.read(spark, data_dir),
        read_fraud_verdicts(spark, data_dir),
        output_dir or new_scratch_path(spark, "click-fraud"),
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each user's purchase propensity for the log's last three days from earlier activity."""
    return propensity.score_shoppers(
        BEHAVIOR.read(spark, data_dir),
        output_dir or new_scratch_path(spark, "propensity"),
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten unseen items per user, holding out the log's last three days from training."""
    events = BEHAVIOR.read(spark, data_dir)
    return recommendations.recommend_items(
        events, output_dir or new_scratch_path(spark, "recommender")
    )


def page_view_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast hourly page views per category for the log's last day from the preceding days."""
    return forecast.forecast_page_views(
        BEHAVIOR.read(spark, data_dir),
        output_dir or new_scratch_path(spark, "forecast"),
    )


def visitor_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each user to one of five activity segments."""
    return segments.segment_visitors(
        BEHAVIOR.read(spark, data_dir),
        output_dir or new_scratch_path(spark, "segments"),
    )


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each login attempt for anomalies against the account's usual hours, IPs and outcomes."""
    return login_anomalies.login_anomaly_scores(LOGINS.read(spark, data_dir))


LOGIN_ANOMALY_SCORES_SQL = f"""
    WITH attempts AS (
        SELECT *, {SHOP_DAY} AS login_day, hour(make_timestamp((epoch_s + 8 * 3600) * 1000000)) // 4 AS day_part,
               coalesce(login_state = 'fail', false) AS failed
        FROM login_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
    ), counted AS (
        SELECT *, dense_rank() OVER (PARTITION BY user_id ORDER BY login_day) - 1 AS known_days,
               dense_rank() OVER (PARTITION BY user_id, day_part ORDER BY login_day) - 1 AS hour_days,
               dense_rank() OVER (PARTITION BY user_id, ip ORDER BY login_day) - 1 AS address_days,
               dense_rank() OVER (PARTITION BY user_id, failed ORDER BY login_day) - 1 AS outcome_days,
               count(DISTINCT user_id) OVER (PARTITION BY ip) AS accounts,
               count(DISTINCT user_id) FILTER (failed) OVER (PARTITION BY ip)
                   - max(failed::INTEGER) OVER (PARTITION BY ip, user_id) AS others_failed
        FROM attempts
    )
    SELECT seq, user_id, ip, login_state, epoch_s, known_days,
           log2((known_days + 1) / (hour_days + 1 / 6)) AS hour_surprise,
           log2((known_days + 1) / (address_days + 1 / 10)) AS address_surprise,
           log2((known_days + 1) / (outcome_days + if(failed, 1, 4) / 5)) AS outcome_surprise,
           if(ip IS NULL, 0, log2(accounts / (accounts - others_failed))) AS address_risk,
           hour_surprise + address_surprise + outcome_surprise + address_risk AS score
    FROM counted
"""
