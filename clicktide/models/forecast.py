"""Next-day page view forecasts per category and hour, based on daily seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.predicates import is_view, all_not_null
from clicktide.functions.time import DAY_S, HOUR_S, floor_div
from clicktide.session import materialize

_HOURS_PER_DAY = DAY_S // HOUR_S
# Prior strength: the shop-wide hourly profile has the same weight as this many of a category's own views.
_PRIOR_VIEWS = 500.0


def forecast_page_views(events: DataFrame, output_dir: str) -> DataFrame:
    """Forecast the 24 hours of the latest view's UTC day from the preceding days, alongside the ``actual`` views.

    A category's expected views in an hour are its daily mean times the hour's share of the day. That share is smoothed
    toward the shop-wide share, which dominates for sparse categories. The ``forecast`` is the median of a Poisson
    distribution with that mean, which minimizes the absolute error. ``output_dir/quality`` compares the total absolute
    error with a baseline that predicts each category's flat hourly mean.
    """
    views = events.filter(is_view() & all_not_null("category_id", "epoch_s"))
    day = floor_div("epoch_s", DAY_S)
    hour = F.pmod(floor_div("epoch_s", HOUR_S), _HOURS_PER_DAY)
    counts = materialize(
        views.groupBy("category_id", day.alias("day"), hour.alias("hour")).count(),
        "hourly-views",
    )
    first_day, target_day = counts.agg(
        F.zeroifnull(F.min("day")), F.zeroifnull(F.max("day"))
    ).first()
    history = counts.filter(F.col("day") < target_day)
    n_days = max(target_day - first_day, 1)

    shop_views = dict(history.groupBy("hour").sum("count").collect())
    shop_shares = [
        shop_views.get(hour, 0) / max(sum(shop_views.values()), 1)
        for hour in range(_HOURS_PER_DAY)
    ]
    categories = history.select("category_id").distinct()
    grid = categories.select(
        "*", F.posexplode(F.lit(shop_shares)).alias("hour", "shop_share")
    )
    observed = counts.groupBy("category_id", "hour").agg(
        F.sum(F.when(F.col("day") < target_day, F.col("count"))).alias("past"),
        F.sum(F.when(F.col("day") == target_day, F.col("count"))).alias("actual"),
    )
    category_hours = grid.join(observed, ["category_id", "hour"], "left").fillna(
        0, ["past", "actual"]
    )

    total = F.sum("past").over(Window.partitionBy("category_id"))
    mean = (
        total
        / n_days
        * (F.col("past") + F.col("shop_share") * _PRIOR_VIEWS)
        / (total + _PRIOR_VIEWS)
    )
    forecasts = category_hours.select(
        "category_id",
        (
            (F.col("hour").cast("long") + (target_day * _HOURS_PER_DAY + 1))
            * (HOUR_S * 1000)
        ).alias("window_end_ms"),
        "actual",
        F.floor(mean + 1 / 3).cast("double").alias("forecast"),
        (total / (n_days * _HOURS_PER_DAY)).alias("baseline"),
    )
    forecasts = materialize(forecasts, "forecasts")
    errors = forecasts.selectExpr(
        "sum(abs(forecast - actual)) AS error",
        "sum(abs(baseline - actual)) AS baseline_error",
    )
    errors.write.parquet(f"{output_dir}/quality")
    return forecasts.drop("baseline")
