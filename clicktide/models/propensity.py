"""Purchase propensity: the probability that a user buys in the next few days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import is_purchase, all_not_null
from clicktide.functions.time import DAY_S
from clicktide.models.holdout import holdout_start_s
from clicktide.models.logistic import LogisticModel, ranking_metrics
from clicktide.session import run_concurrently, materialize
from clicktide.sources.sinks import write_record

HORIZON_DAYS = 3

_BEHAVIORS = ("pv", "cart", "fav", "buy")
_HALF_LIFE_S = DAY_S
_FEATURES = [
    *(
        f"{prefix}_{behavior}"
        for behavior in _BEHAVIORS
        for prefix in ("total", "recent")
    ),
    "idle",
]


def shopper_features(events: DataFrame, cutoff_s: int) -> DataFrame:
    """Build features and the ``bought`` label for each user with an event before the cutoff.

    Features use only events before the cutoff and are log-transformed: each behavior's count, its time-decayed count,
    and the days since the user's last event. The label is true if the user made a purchase at or after the cutoff.
    """
    age_s = F.lit(cutoff_s) - F.col("epoch_s")
    events_with_age = events.filter(all_not_null("user_id", "epoch_s")).withColumn(
        "age_s", F.when(age_s > 0, age_s)
    )
    count_exprs = [
        F.expr(
            f"log1p(sum(if(behavior = '{behavior}' AND age_s IS NOT NULL, {weight}, 0))) AS {prefix}_{behavior}"
        )
        for behavior in _BEHAVIORS
        for prefix, weight in (
            ("total", "1"),
            ("recent", f"pow(0.5, age_s / {_HALF_LIFE_S})"),
        )
    ]
    user_features = events_with_age.groupBy("user_id").agg(
        (F.count_if(is_purchase() & F.isnull("age_s")) > 0).alias("bought"),
        *count_exprs,
        F.log1p(F.min("age_s") / DAY_S).alias("idle"),
    )
    return user_features.filter(all_not_null("idle"))


def score_shoppers(
    events: DataFrame, output_path: str, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return each user's propensity score as of ``horizon_days`` before the end of the log, with the ``bought`` label.

    Those last days are held out, and the model is trained with a cutoff one horizon earlier. It is saved to
    ``output_path/model``, and its holdout metrics are written to ``output_path/quality``.
    """
    spark = events.sparkSession
    valid_events = events.filter(all_not_null("user_id", "epoch_s"))
    cutoff_s = holdout_start_s(valid_events, horizon_days)
    train_df = shopper_features(
        valid_events.filter(F.col("epoch_s") < cutoff_s),
        cutoff_s - horizon_days * DAY_S,
    )
    model, holdout_df = run_concurrently(
        spark,
        lambda: LogisticModel.fit(
            materialize(train_df, "shoppers"), _FEATURES, "bought"
        ),
        lambda: materialize(shopper_features(valid_events, cutoff_s), "shoppers"),
    )
    scored = holdout_df.select("user_id", "bought", model.probability().alias("score"))
    model.save(spark, f"{output_path}/model")
    write_record(spark, f"{output_path}/quality", ranking_metrics(scored, "bought"))
    return scored
