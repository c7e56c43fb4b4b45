"""Queries for trending items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.analytics import items
from clicktide.operators.ranking import format_leaderboard_report
from clicktide.plans.sql_parts import (
    HIGH_WATER_MARK,
    HOUR_END_MS,
    PARSED_BEHAVIOR,
    build_sliding_windows_sql,
    build_top_n_sql,
    build_valid_events_sql,
)
from clicktide.sources.logs import BEHAVIOR
from clicktide.sources.views import register_events
from clicktide.streaming.items import HotItemsJob, HotItemsOnCloseJob, HotItemsSqlJob
from clicktide.streaming.replay import replay

_VIEWS = "SELECT * FROM behavior_events WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL"
_LINE_VIEWS = (
    f"SELECT * FROM ({build_valid_events_sql(PARSED_BEHAVIOR)}) WHERE behavior = 'pv'"
)


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item in one-hour windows sliding every five minutes."""
    return items.item_view_counts(BEHAVIOR.read(spark, data_dir))


ITEM_VIEW_COUNTS_SQL = f"""
    SELECT item_id, window_end_ms, count(*) AS cnt FROM ({build_sliding_windows_sql(_VIEWS, 3600, 300)}) GROUP BY ALL
"""


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items by views in one-hour windows sliding every five minutes, in batch mode."""
    return items.hot_items(BEHAVIOR.read(spark, data_dir))


HOT_ITEMS_SQL = build_top_n_sql(
    build_sliding_windows_sql(_VIEWS, 3600, 300), "item_id", 5
)


def hot_items_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batch item leaderboard with Spark SQL over a registered view."""
    register_events(
        BEHAVIOR.read(spark, data_dir), "stored_item_events", ["item_id", "behavior"]
    )
    return items.hot_items_sql(spark, "stored_item_events")


HOT_ITEMS_STATEMENT_SQL = HOT_ITEMS_SQL


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items by views per category and hour."""
    return items.hot_items_by_category(BEHAVIOR.read(spark, data_dir))


HOT_ITEMS_BY_CATEGORY_SQL = f"""
    SELECT window_end_ms, category_id,
           row_number() OVER (PARTITION BY window_end_ms, category_id ORDER BY cnt DESC, item_id) AS row_num,
           item_id, cnt
    FROM (SELECT {HOUR_END_MS} AS window_end_ms, category_id, item_id, count(*) AS cnt FROM ({_VIEWS}) GROUP BY ALL)
    QUALIFY row_num <= 5
"""


def hot_items_by_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items by unique visitors in one-hour windows sliding every five minutes."""
    return items.hot_items_by_visitors(BEHAVIOR.read(spark, data_dir))


HOT_ITEMS_BY_VISITORS_SQL = build_top_n_sql(
    build_sliding_windows_sql(f"{_VIEWS} AND user_id IS NOT NULL", 3600, 300),
    "item_id",
    5,
    "count(DISTINCT user_id)",
    "visitors",
)


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window's item leaderboard as a text report."""
    return format_leaderboard_report(
        hot_items(spark, data_dir), "item_id", items.ITEM_LABELS
    )


HOT_ITEMS_REPORT_SQL = f"""
    SELECT window_end_ms,
           repeat('=', 42) || chr(10)
           || '窗口结束时间：' || strftime(make_timestamp(window_end_ms * 1000), '%Y-%m-%d %H:%M:%S.0') || chr(10)
           || string_agg('NO ' || row_num || ': 商品ID= ' || item_id || ' 热门度= ' || cnt || chr(10), '' ORDER BY row_num)
           || repeat('=', 42) || chr(10) || chr(10) AS report
    FROM ({HOT_ITEMS_SQL}) GROUP BY window_end_ms
"""


def hot_items_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of retractions and inserts between consecutive item leaderboards."""
    return items.leaderboard_changelog(hot_items(spark, data_dir))


HOT_ITEMS_CHANGELOG_SQL = f"""
    WITH shown AS ({HOT_ITEMS_SQL}),
         stale AS (SELECT * REPLACE (window_end_ms + 300000 AS window_end_ms) FROM shown)
    SELECT window_end_ms, true AS is_add, row_num, item_id, cnt FROM (FROM shown EXCEPT FROM stale)
    UNION ALL
    SELECT window_end_ms, false, row_num, item_id, cnt FROM (FROM stale EXCEPT FROM shown)
"""


def leaderboard_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run of consecutive windows in which an item ranks in the top five."""
    return items.leaderboard_stays(hot_items(spark, data_dir))


LEADERBOARD_STAYS_SQL = f"""
    SELECT item_id, min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms,
           count(*) AS window_count, min(row_num) AS best_rank, max(cnt) AS peak_cnt
    FROM (SELECT *, window_end_ms - 300000 * row_number() OVER (PARTITION BY item_id ORDER BY window_end_ms) AS stay
          FROM ({HOT_ITEMS_SQL}))
    GROUP BY item_id, stay
"""


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hour's top five items by hour-over-hour increase in views."""
    return items.rising_items(BEHAVIOR.read(spark, data_dir))


RISING_ITEMS_SQL = f"""
    WITH hourly AS (SELECT {HOUR_END_MS} AS window_end_ms, item_id, count(*) AS cnt FROM ({_VIEWS}) GROUP BY ALL),
         gains AS (SELECT h.*, coalesce(p.cnt, 0) AS previous_cnt, h.cnt - coalesce(p.cnt, 0) AS gain
                   FROM hourly h LEFT JOIN hourly p
                     ON p.item_id = h.item_id AND p.window_end_ms = h.window_end_ms - 3600000)
    SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY gain DESC, item_id) AS row_num,
           item_id, cnt, previous_cnt, gain
    FROM gains WHERE gain > 0 QUALIFY row_num <= 5
"""


def heavy_items_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter items (about 0.5% or more of daily views) using bounded memory."""
    return items.heavy_hitter_items(BEHAVIOR.read(spark, data_dir))


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw behavior feed through the streaming job and return its item leaderboard."""
    return replay(HotItemsJob, spark, BEHAVIOR.lines_feed(data_dir)).result()


HOT_ITEMS_JOB_SQL = build_top_n_sql(
    build_sliding_windows_sql(_LINE_VIEWS, 3600, 300), "item_id", 5
)


def hot_items_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item leaderboard materialized from the streaming SQL job's full changelog."""
    return replay(HotItemsSqlJob, spark, BEHAVIOR.lines_feed(data_dir)).result()


HOT_ITEMS_SQL_JOB_SQL = HOT_ITEMS_JOB_SQL


def hot_items_archive_then_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the item leaderboard from stored events, then stream updates from the raw feed."""
    return replay(
        HotItemsJob,
        spark,
        BEHAVIOR.lines_feed(data_dir),
        archive=BEHAVIOR.feed(data_dir).path,
    ).result()


HOT_ITEMS_ARCHIVE_THEN_STREAM_SQL = build_top_n_sql(
    build_sliding_windows_sql(f"{_VIEWS} UNION ALL BY NAME {_LINE_VIEWS}", 3600, 300),
    "item_id",
    5,
)


def hot_items_on_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's item leaderboard as of window close."""
    return replay(HotItemsOnCloseJob, spark, BEHAVIOR.feed(data_dir)).result()


HOT_ITEMS_ON_CLOSE_SQL = build_top_n_sql(
    f"""
    SELECT * FROM ({build_sliding_windows_sql(f"SELECT *, {HIGH_WATER_MARK} AS high_mark FROM behavior_events", 3600, 300)})
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND coalesce(high_mark * 1000 < window_end_ms, true)
    """,
    "item_id",
    5,
)
