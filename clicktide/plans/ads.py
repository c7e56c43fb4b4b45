"""Queries for ad clicks and the daily click cap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics import ads
from clicktide.plans.sql_parts import (
    HOUR_END_MS,
    PARSED_AD_CLICKS,
    SHOP_DAY,
    build_sliding_windows_sql,
    build_valid_events_sql,
)
from clicktide.sources.logs import AD_CLICKS, BEHAVIOR
from clicktide.streaming.ads import (
    AdClicksByProvinceJob,
    AdReachJob,
    BillableClicksJob,
    ClickBlacklistJob,
    ClickPurchaseJob,
)
from clicktide.streaming.replay import replay


def _build_numbered_clicks_sql(clicks_sql: str) -> str:
    return f"""
        SELECT *, {SHOP_DAY} AS click_day,
               row_number() OVER (PARTITION BY user_id, ad_id, {SHOP_DAY} ORDER BY seq) AS nth
        FROM ({clicks_sql}) WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
    """


def _build_province_counts_sql(clicks_sql: str) -> str:
    windowed_sql = build_sliding_windows_sql(
        _build_numbered_clicks_sql(clicks_sql), 3600, 300
    )
    return f"SELECT province, window_end_ms, count(*) AS cnt FROM ({windowed_sql}) WHERE nth <= 100 GROUP BY ALL"


_NUMBERED_CLICKS = _build_numbered_clicks_sql("FROM ad_click_events")


def cap_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable clicks: the first 100 per user, ad and day."""
    return ads.cap_ad_clicks(AD_CLICKS.read(spark, data_dir))


CAP_AD_CLICKS_SQL = f"SELECT * EXCLUDE (nth) FROM ({_NUMBERED_CLICKS}) WHERE nth <= 100"


def cap_ad_clicks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billable clicks that the streaming job emits from the raw click feed."""
    return replay(BillableClicksJob, spark, AD_CLICKS.lines_feed(data_dir)).result()


CAP_AD_CLICKS_JOB_SQL = f"SELECT * EXCLUDE (nth) FROM ({_build_numbered_clicks_sql(build_valid_events_sql(PARSED_AD_CLICKS))}) WHERE nth <= 100"


def click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's warnings for users who click one ad more than 100 times in a day."""
    return replay(ClickBlacklistJob, spark, AD_CLICKS.feed(data_dir)).result()


CLICK_BLACKLIST_SQL = f"""
    SELECT user_id, ad_id, click_day, seq, epoch_s, 'click over100times' AS warning FROM ({_NUMBERED_CLICKS}) WHERE nth = 101
"""


def ad_clicks_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical billable clicks per province in one-hour windows that slide every five minutes."""
    return ads.ad_clicks_by_province(AD_CLICKS.read(spark, data_dir))


AD_CLICKS_BY_PROVINCE_SQL = _build_province_counts_sql("FROM ad_click_events")


def ad_clicks_by_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable clicks per province and one-hour sliding window by streaming the raw click feed."""
    return replay(AdClicksByProvinceJob, spark, AD_CLICKS.lines_feed(data_dir)).result()


AD_CLICKS_BY_PROVINCE_JOB_SQL = _build_province_counts_sql(
    build_valid_events_sql(PARSED_AD_CLICKS)
)


def click_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count billable and dropped clicks per ad and day."""
    return ads.click_cap_impact(AD_CLICKS.read(spark, data_dir))


CLICK_CAP_IMPACT_SQL = f"""
    SELECT ad_id, click_day, count(*) AS total_clicks, count(*) FILTER (nth <= 100) AS accepted,
           count(*) FILTER (nth > 100) AS dropped, count(DISTINCT user_id) AS clickers,
           count(*) FILTER (nth = 101) AS blacklisted
    FROM ({_NUMBERED_CLICKS}) GROUP BY ALL
"""


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three ads by billable clicks per province and hour."""
    return ads.top_ads_by_province(AD_CLICKS.read(spark, data_dir))


TOP_ADS_BY_PROVINCE_SQL = f"""
    SELECT window_end_ms, province,
           row_number() OVER (PARTITION BY window_end_ms, province ORDER BY cnt DESC, ad_id) AS row_num, ad_id, cnt
    FROM (SELECT {HOUR_END_MS} AS window_end_ms, province, ad_id, count(*) AS cnt
          FROM ({CAP_AD_CLICKS_SQL}) GROUP BY ALL)
    QUALIFY row_num <= 3
"""


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conversions per ad, attributing each purchase to the buyer's last billable click in the preceding hour."""
    return ads.purchase_attribution(
        AD_CLICKS.read(spark, data_dir), BEHAVIOR.read(spark, data_dir)
    )


AD_PURCHASE_ATTRIBUTION_SQL = f"""
    WITH clicks AS ({CAP_AD_CLICKS_SQL}),
         credits AS (SELECT c.ad_id, b.user_id FROM behavior_events b JOIN clicks c
                       ON b.behavior = 'buy' AND c.user_id = b.user_id AND b.epoch_s - c.epoch_s BETWEEN 0 AND 3599
                     QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.epoch_s DESC, c.seq DESC) = 1)
    SELECT ad_id, accepted_clicks, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers
    FROM (SELECT ad_id, count(*) AS accepted_clicks FROM clicks GROUP BY ALL)
    LEFT JOIN (SELECT ad_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM credits GROUP BY ALL)
    USING (ad_id)
"""


def click_purchase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming join of ad clicks to purchases by the same user in the next 15 minutes."""
    return replay(
        ClickPurchaseJob,
        spark,
        AD_CLICKS.feed(data_dir),
        behavior_feed=BEHAVIOR.feed(data_dir),
    ).result()


CLICK_PURCHASE_MATCHES_SQL = """
    SELECT c.seq AS click_seq, b.seq AS buy_seq, user_id, ad_id, item_id, b.epoch_s - c.epoch_s AS delay_s
    FROM ad_click_events c JOIN behavior_events b USING (user_id)
    WHERE behavior = 'buy' AND b.epoch_s - c.epoch_s BETWEEN 0 AND 899
"""


def ad_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's click counts and approximate distinct users per province over the last hour."""
    return replay(AdReachJob, spark, AD_CLICKS.feed(data_dir)).result()
