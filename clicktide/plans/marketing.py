"""Queries for app marketing channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics import marketing
from clicktide.plans.sql_parts import HOUR_END_MS, build_sliding_windows_sql
from clicktide.sources.logs import MARKETING
from clicktide.streaming.marketing import MarketingByChannelJob, MarketingTotalJob
from clicktide.streaming.replay import replay

_COUNTED_EVENTS = """
    SELECT channel, behavior, floor(epoch_ms / 1000)::BIGINT AS epoch_s
    FROM marketing_events WHERE epoch_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
"""
_VALID_EVENTS = (
    "SELECT * FROM marketing_events WHERE user_id IS NOT NULL AND epoch_ms IS NOT NULL"
)


def marketing_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events per channel and behavior in one-hour windows sliding every five seconds."""
    return marketing.marketing_by_channel(MARKETING.read(spark, data_dir))


MARKETING_BY_CHANNEL_SQL = f"""
    SELECT channel, behavior, window_end_ms, count(*) AS cnt FROM ({build_sliding_windows_sql(_COUNTED_EVENTS, 3600, 5)}) GROUP BY ALL
"""


def marketing_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's sliding-window counts per channel and behavior."""
    return replay(MarketingByChannelJob, spark, MARKETING.feed(data_dir)).result()


MARKETING_BY_CHANNEL_JOB_SQL = MARKETING_BY_CHANNEL_SQL


def marketing_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events across all channels in one-hour windows sliding every five seconds."""
    return marketing.marketing_total(MARKETING.read(spark, data_dir))


MARKETING_TOTAL_SQL = f"""
    SELECT 'total' AS channel, 'total' AS behavior, window_end_ms, count(*) AS cnt
    FROM ({build_sliding_windows_sql(_COUNTED_EVENTS, 3600, 5)}) GROUP BY window_end_ms
"""


def marketing_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's total event count per sliding window."""
    return replay(MarketingTotalJob, spark, MARKETING.feed(data_dir)).result()


MARKETING_TOTAL_JOB_SQL = MARKETING_TOTAL_SQL


def marketing_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly event counts by channel and behavior, by channel and overall."""
    return marketing.hourly_rollup(MARKETING.read(spark, data_dir))


MARKETING_HOURLY_ROLLUP_SQL = f"""
    WITH hourly AS (SELECT {HOUR_END_MS} AS window_end_ms, channel, behavior FROM ({_COUNTED_EVENTS}))
    SELECT *, cnt / sum(cnt) OVER (PARTITION BY window_end_ms, grain) AS hour_share FROM (
        SELECT window_end_ms, 'detail' AS grain, channel, behavior, count(*) AS cnt FROM hourly GROUP BY ALL
        UNION ALL SELECT window_end_ms, 'channel', channel, 'total', count(*) FROM hourly GROUP BY ALL
        UNION ALL SELECT window_end_ms, 'total', 'total', 'total', count(*) FROM hourly GROUP BY ALL)
"""


def marketing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each funnel stage (click, download, install, uninstall) by first-click channel."""
    return marketing.acquisition_funnel(MARKETING.read(spark, data_dir))


MARKETING_FUNNEL_SQL = f"""
    WITH e AS ({_VALID_EVENTS}),
         c AS (SELECT user_id, channel, epoch_ms AS t0 FROM e WHERE behavior = 'CLICK' AND channel IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY epoch_ms, channel) = 1),
         d AS (SELECT *, (SELECT min(epoch_ms) FROM e
                          WHERE e.user_id = c.user_id AND behavior = 'DOWNLOAD' AND epoch_ms >= t0) AS t1 FROM c),
         i AS (SELECT *, (SELECT min(epoch_ms) FROM e
                          WHERE e.user_id = d.user_id AND behavior = 'INSTALL' AND epoch_ms >= t1) AS t2 FROM d),
         u AS (SELECT *, (SELECT min(epoch_ms) FROM e
                          WHERE e.user_id = i.user_id AND behavior = 'UNINSTALL' AND epoch_ms >= t2) AS t3 FROM i)
    SELECT channel, count(t0) AS clicked, count(t1) AS downloaded, count(t2) AS installed, count(t3) AS uninstalled
    FROM u GROUP BY ALL
"""


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each user's first install to the last-click channel within a one-hour lookback window."""
    return marketing.install_attribution(MARKETING.read(spark, data_dir))


INSTALL_ATTRIBUTION_SQL = f"""
    SELECT i.user_id, install_ms, channel, epoch_ms AS click_ms
    FROM (SELECT user_id, min(epoch_ms) AS install_ms FROM ({_VALID_EVENTS}) WHERE behavior = 'INSTALL' GROUP BY ALL) i
    LEFT JOIN ({_VALID_EVENTS} AND behavior = 'CLICK' AND channel IS NOT NULL) c
      ON c.user_id = i.user_id AND install_ms - epoch_ms BETWEEN 0 AND 3599999
    QUALIFY row_number() OVER (PARTITION BY i.user_id ORDER BY epoch_ms DESC, channel) = 1
"""
