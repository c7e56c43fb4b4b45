"""App marketing analytics by channel. Events are not deduplicated, and null keys form their own group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import all_not_null
from clicktide.functions.time import HOUR_S, floor_div
from clicktide.operators.filters import drop_events, filter_events
from clicktide.operators.joins import lookup_join, union_all
from clicktide.operators.patterns import advance_funnel
from clicktide.operators.windows import SlidingWindows, sliding_counts, tumbling_counts

MARKETING_WINDOWS = SlidingWindows(HOUR_S, 5)
TOTAL = "total"

# Funnel stages after the click, in order. Maps each behavior to its output column.
_LATER_STAGES = {
    "DOWNLOAD": "downloaded",
    "INSTALL": "installed",
    "UNINSTALL": "uninstalled",
}


def filter_promotion_events(events: DataFrame) -> DataFrame:
    """Drop uninstalls and events with a null timestamp, returning ``channel``, ``behavior`` and ``epoch_s``."""
    promotion_events = drop_events(
        events.filter(all_not_null("epoch_ms")), "behavior", "UNINSTALL"
    )
    return promotion_events.select(
        "channel", "behavior", floor_div("epoch_ms", 1000).alias("epoch_s")
    )


def with_total_labels(df: DataFrame) -> DataFrame:
    """Set ``channel`` and ``behavior`` to ``total`` and make them the leading columns."""
    return df.drop("channel", "behavior").select(
        F.lit(TOTAL).alias("channel"), F.lit(TOTAL).alias("behavior"), "*"
    )


def marketing_by_channel(
    events: DataFrame, windows: SlidingWindows = MARKETING_WINDOWS
) -> DataFrame:
    """Count events per ``channel``, ``behavior`` and window, excluding uninstalls."""
    return sliding_counts(
        filter_promotion_events(events), ["channel", "behavior"], windows
    )


def marketing_total(
    events: DataFrame, windows: SlidingWindows = MARKETING_WINDOWS
) -> DataFrame:
    """Count events per window across all channels and behaviors, excluding uninstalls."""
    return with_total_labels(
        sliding_counts(filter_promotion_events(events), (), windows)
    )


def hourly_rollup(events: DataFrame) -> DataFrame:
    """Roll up hourly counts at the ``detail``, ``channel`` and ``total`` grains, with their share of the hour."""
    detail_counts = tumbling_counts(
        filter_promotion_events(events), ["channel", "behavior"]
    )
    group_cols = ["window_end_ms", "channel", "behavior"]
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'detail' WHEN 1 THEN 'channel' ELSE 'total' END AS grain"
    )
    rolled_up = detail_counts.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(grain, F.sum("cnt").alias("cnt"))
    hourly_totals = detail_counts.groupBy("window_end_ms").agg(
        F.sum("cnt").alias("hour_cnt")
    )
    return lookup_join(rolled_up, hourly_totals, ["window_end_ms"]).select(
        "window_end_ms",
        "grain",
        F.when(F.col("grain") == "total", TOTAL)
        .otherwise(F.col("channel"))
        .alias("channel"),
        F.when(F.col("grain") == "detail", F.col("behavior"))
        .otherwise(TOTAL)
        .alias("behavior"),
        "cnt",
        F.expr("cnt / hour_cnt AS hour_share"),
    )


def acquisition_funnel(events: DataFrame) -> DataFrame:
    """Count users at each successive funnel stage (click, download, install, uninstall) by first-click channel."""
    valid_events = events.filter(all_not_null("user_id", "epoch_ms"))
    first_clicks = (
        _filter_channel_clicks(valid_events)
        .groupBy("user_id")
        .agg(F.min(F.struct("epoch_ms", "channel")).alias("click"))
    )
    stage_users = first_clicks.selectExpr(
        "user_id", "click.channel", "click.epoch_ms AS reached_at"
    )
    stages = {"clicked": stage_users}
    for behavior, name in _LATER_STAGES.items():
        stage_users = advance_funnel(
            stage_users,
            filter_events(valid_events, "behavior", behavior),
            ["user_id"],
            F.col("epoch_ms"),
        )
        stages[name] = stage_users
    funnel = union_all(
        [
            users.select("channel", F.lit(name).alias("stage"))
            for name, users in stages.items()
        ]
    )
    return funnel.groupBy("channel").agg(
        *(F.count_if(F.col("stage") == name).alias(name) for name in stages)
    )


def install_attribution(events: DataFrame, lookback_s: int = HOUR_S) -> DataFrame:
    """Attribute each user's first install to their latest click less than ``lookback_s`` before it, if any.

    Timestamp ties are broken by channel in ascending order.
    """
    valid_events = events.filter(all_not_null("user_id", "epoch_ms"))
    installs = (
        filter_events(valid_events, "behavior", "INSTALL")
        .groupBy("user_id")
        .agg(F.min("epoch_ms").alias("install_ms"))
    )
    clicks = lookup_join(
        _filter_channel_clicks(valid_events), installs, ["user_id"]
    ).withColumn("age", F.expr("install_ms - epoch_ms"))
    latest_clicks = (
        clicks.filter(F.col("age").between(0, lookback_s * 1000 - 1))
        .groupBy("user_id")
        .agg(F.min(F.struct("age", "channel")).alias("click"))
    )
    attributed = installs.join(latest_clicks, "user_id", "left")
    return attributed.selectExpr(
        "user_id", "install_ms", "click.channel", "install_ms - click.age AS click_ms"
    )


def _filter_channel_clicks(events: DataFrame) -> DataFrame:
    return filter_events(events, "behavior", "CLICK").filter(all_not_null("channel"))
