"""Ad click analytics: a daily cap to limit click fraud, and reports on the accepted clicks.

The cap applies per user, ad and business day, in arrival order. Clicks are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import is_purchase, all_not_null
from clicktide.functions.time import HOUR_S, MINUTE_S, SHOP_ZONE, local_day
from clicktide.operators.joins import interval_join, union_all
from clicktide.operators.patterns import with_last_match
from clicktide.operators.ranking import top_n_per_group, top_n_per_window
from clicktide.operators.windows import (
    LAST_HOUR_EVERY_5_MINUTES,
    SlidingWindows,
    sliding_counts,
    tumbling_counts,
)

# Maximum accepted clicks per user, ad and day, and the warning emitted when the cap is exceeded.
MAX_DAILY_CLICKS = 100
CAP_WARNING = "click over{cap}times"

CAP_GROUP_KEYS = ("user_id", "ad_id", "click_day")
PURCHASE_WITHIN_S = 15 * MINUTE_S


def valid_clicks_with_day(clicks: DataFrame, time_zone: str = SHOP_ZONE) -> DataFrame:
    """Drop clicks with a null user, ad or timestamp, and add ``click_day``."""
    return clicks.filter(all_not_null("user_id", "ad_id", "epoch_s")).withColumn(
        "click_day", local_day("epoch_s", time_zone)
    )


def daily_click_counts(clicks: DataFrame, time_zone: str = SHOP_ZONE) -> DataFrame:
    """Count ``clicks`` per user, ad and day."""
    return (
        valid_clicks_with_day(clicks, time_zone)
        .groupBy(*CAP_GROUP_KEYS)
        .agg(F.count("*").alias("clicks"))
    )


def cap_ad_clicks(
    clicks: DataFrame, cap: int = MAX_DAILY_CLICKS, time_zone: str = SHOP_ZONE
) -> DataFrame:
    """Keep the first ``cap`` clicks per user, ad and day, and add ``click_day``."""
    return top_n_per_group(
        valid_clicks_with_day(clicks, time_zone), CAP_GROUP_KEYS, ["seq"], cap
    ).drop("row_num")


def cap_warnings(ranked_clicks: DataFrame, cap: int) -> DataFrame:
    """Return a warning for the first click in each group whose ``row_num`` exceeds the cap."""
    warning = F.lit(CAP_WARNING.format(cap=cap)).alias("warning")
    return ranked_clicks.filter(F.col("row_num") == cap + 1).select(
        *CAP_GROUP_KEYS, "seq", "epoch_s", warning
    )


def click_blacklist(
    clicks: DataFrame, cap: int = MAX_DAILY_CLICKS, time_zone: str = SHOP_ZONE
) -> DataFrame:
    """Return a warning for the first click that exceeds ``cap`` per user, ad and day."""
    return cap_warnings(
        top_n_per_group(
            valid_clicks_with_day(clicks, time_zone), CAP_GROUP_KEYS, ["seq"], cap + 1
        ),
        cap,
    )


def blacklisted_users(
    clicks: DataFrame, cap: int = MAX_DAILY_CLICKS, time_zone: str = SHOP_ZONE
) -> DataFrame:
    """Return the distinct users who exceeded the cap for any ad and day."""
    return (
        daily_click_counts(clicks, time_zone)
        .filter(F.col("clicks") > cap)
        .select("user_id")
        .distinct()
    )


def ad_clicks_by_province(
    clicks: DataFrame,
    windows: SlidingWindows = LAST_HOUR_EVERY_5_MINUTES,
    cap: int = MAX_DAILY_CLICKS,
    time_zone: str = SHOP_ZONE,
) -> DataFrame:
    """Count accepted clicks per ``province`` and window."""
    return sliding_counts(cap_ad_clicks(clicks, cap, time_zone), ["province"], windows)


def click_cap_impact(
    clicks: DataFrame, cap: int = MAX_DAILY_CLICKS, time_zone: str = SHOP_ZONE
) -> DataFrame:
    """Count total, accepted and dropped clicks, plus distinct and blacklisted users, per ad and day."""
    daily_counts = daily_click_counts(clicks, time_zone).withColumn(
        "billable", F.least("clicks", F.lit(cap))
    )
    return daily_counts.groupBy("ad_id", "click_day").agg(
        F.sum("clicks").alias("total_clicks"),
        F.sum("billable").alias("accepted"),
        F.expr("sum(clicks - billable) AS dropped"),
        F.count("*").alias("clickers"),
        F.expr("count_if(clicks > billable) AS blacklisted"),
    )


def top_ads_by_province(
    clicks: DataFrame, n: int = 3, cap: int = MAX_DAILY_CLICKS
) -> DataFrame:
    """Return the top ``n`` ads by accepted clicks per province and hour."""
    counts = tumbling_counts(cap_ad_clicks(clicks, cap), ["province", "ad_id"])
    return top_n_per_window(counts, "ad_id", n, groups=["province"])


def purchase_attribution(
    clicks: DataFrame,
    events: DataFrame,
    lookback_s: int = HOUR_S,
    cap: int = MAX_DAILY_CLICKS,
) -> DataFrame:
    """Count accepted clicks, purchases and buyers per ad using last-click attribution.

    A purchase is attributed to the buyer's latest accepted click at the same time or less than ``lookback_s`` earlier.
    """
    accepted_clicks = cap_ad_clicks(clicks, cap).selectExpr(
        "user_id", "epoch_s", "0 AS is_purchase", "seq", "ad_id"
    )
    purchases = _filter_purchases(events).selectExpr(
        "user_id", "epoch_s", "1 AS is_purchase", "seq"
    )
    is_click = F.col("is_purchase") == 0
    matched = with_last_match(
        union_all([accepted_clicks, purchases]),
        ["user_id"],
        "click",
        is_click,
        ["ad_id"],
        ("epoch_s", "is_purchase", "seq"),
    )
    attributed = matched.filter(
        is_click | (F.expr("epoch_s - click.epoch_s") < lookback_s)
    )
    user_counts = attributed.groupBy(
        F.coalesce("ad_id", "click.ad_id").alias("ad_id"), "user_id"
    ).agg(F.count_if(is_click).alias("clicks"), F.sum("is_purchase").alias("bought"))
    return user_counts.groupBy("ad_id").agg(
        F.sum("clicks").alias("accepted_clicks"),
        F.sum("bought").alias("purchases"),
        F.expr("count_if(bought > 0) AS buyers"),
    )


def click_purchase_matches(
    clicks: DataFrame, events: DataFrame, within_s: int = PURCHASE_WITHIN_S
) -> DataFrame:
    """Join each click to the same user's purchases in the next ``within_s`` seconds. The cap is not applied."""
    valid_clicks = clicks.filter(all_not_null("user_id", "epoch_s")).selectExpr(
        "seq AS click_seq", "user_id", "ad_id", "epoch_s AS click_s"
    )
    purchases = _filter_purchases(events).selectExpr(
        "seq AS buy_seq", "user_id", "item_id", "epoch_s AS buy_s"
    )
    matches = interval_join(
        valid_clicks, purchases, ["user_id"], "click_s", "buy_s", within_s
    )
    return matches.selectExpr(
        "click_seq",
        "buy_seq",
        "user_id",
        "ad_id",
        "item_id",
        "buy_s - click_s AS delay_s",
    )


def _filter_purchases(events: DataFrame) -> DataFrame:
    return events.filter(is_purchase() & all_not_null("user_id", "epoch_s"))
