"""Trending item analytics on behavior events. Duplicate and late events are included."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.predicates import is_view, all_not_null
from clicktide.functions.time import HOUR_S, SHOP_ZONE, local_day
from clicktide.operators.changelog import net_changes
from clicktide.operators.intervals import merge_intervals
from clicktide.operators.ranking import ReportLabels, top_n_per_window
from clicktide.operators.windows import (
    LAST_HOUR_EVERY_5_MINUTES,
    SlidingWindows,
    distinct_spans,
    event_spans,
    sliding_counts,
    top_n_of_spans,
    tumbling_counts,
)

TOP_ITEMS = 5

# Item report labels, in Chinese: "window end time", "item id" and "popularity".
ITEM_LABELS = ReportLabels(
    window_end="窗口结束时间：", key="商品ID= ", count="热门度= "
)

# Spark SQL leaderboard over a view with item_id, behavior and ts. Pre-aggregates per slide, then sums per window.
VIEW_SPANS_QUERY = """
    SELECT item_id,
           floor(unix_seconds(ts) / :slide_s) + 1 AS first_window,
           floor((unix_seconds(ts) + :size_s) / :slide_s) AS last_window,
           count(*) AS cnt
    FROM {events}
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
"""
RANKING_QUERY = """
    WITH counts AS (
        SELECT number * :slide_s * 1000 AS window_end_ms, item_id, sum(cnt) AS cnt
        FROM {spans} LATERAL VIEW explode(sequence(first_window, last_window)) AS number
        GROUP BY ALL
    ), ranked AS (
        SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num FROM counts
    )
    SELECT window_end_ms, CAST(row_num AS BIGINT) AS row_num, item_id, cnt FROM ranked WHERE row_num <= :n
"""


def filter_item_views(events: DataFrame) -> DataFrame:
    """Keep view events with a non-null item and timestamp."""
    return events.filter(is_view() & all_not_null("item_id", "epoch_s"))


def item_view_counts(
    events: DataFrame, windows: SlidingWindows = LAST_HOUR_EVERY_5_MINUTES
) -> DataFrame:
    """Count views per item and window, returning ``item_id``, ``window_end_ms`` and ``cnt``."""
    return sliding_counts(filter_item_views(events), ["item_id"], windows)


def hot_items(
    events: DataFrame,
    n: int = TOP_ITEMS,
    windows: SlidingWindows = LAST_HOUR_EVERY_5_MINUTES,
) -> DataFrame:
    """Return the top ``n`` items by views per window: ``window_end_ms``, ``row_num``, ``item_id``, ``cnt``."""
    return top_n_of_spans(
        event_spans(filter_item_views(events), windows), "item_id", windows, n
    )


def view_spans_sql(events: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Run :data:`VIEW_SPANS_QUERY` to count views per item and window span."""
    parameters = {"size_s": windows.size_s, "slide_s": windows.slide_s}
    return events.sparkSession.sql(VIEW_SPANS_QUERY, parameters, events=events)


def rank_spans_sql(spans: DataFrame, windows: SlidingWindows, n: int) -> DataFrame:
    """Run :data:`RANKING_QUERY` on the result of :func:`view_spans_sql`."""
    return spans.sparkSession.sql(
        RANKING_QUERY, {"slide_s": windows.slide_s, "n": n}, spans=spans
    )


def hot_items_sql(
    spark: SparkSession,
    view_name: str,
    n: int = TOP_ITEMS,
    windows: SlidingWindows = LAST_HOUR_EVERY_5_MINUTES,
) -> DataFrame:
    """Compute :func:`hot_items` in Spark SQL over a registered table or view."""
    return rank_spans_sql(view_spans_sql(spark.table(view_name), windows), windows, n)


def hot_items_by_category(events: DataFrame, n: int = TOP_ITEMS) -> DataFrame:
    """Return the top ``n`` items by views per category and hour, using the category recorded on each event."""
    counts = tumbling_counts(filter_item_views(events), ["category_id", "item_id"])
    return top_n_per_window(counts, "item_id", n, groups=["category_id"])


def hot_items_by_visitors(
    events: DataFrame,
    n: int = TOP_ITEMS,
    windows: SlidingWindows = LAST_HOUR_EVERY_5_MINUTES,
) -> DataFrame:
    """Return the top ``n`` items per window by distinct ``visitors``, so repeat views cannot inflate the ranking."""
    visitor_spans = distinct_spans(
        filter_item_views(events), ["item_id"], "user_id", windows
    )
    return top_n_of_spans(visitor_spans, "item_id", windows, n).withColumnRenamed(
        "cnt", "visitors"
    )


def leaderboard_changelog(
    leaderboards: DataFrame, windows: SlidingWindows = LAST_HOUR_EVERY_5_MINUTES
) -> DataFrame:
    """Return the changelog of additions and retractions between consecutive windows' leaderboards.

    Each entry is added in its own window and retracted one slide later, so unchanged entries cancel out.
    """
    entry_cols = [name for name in leaderboards.columns if name != "window_end_ms"]
    changes = leaderboards.withColumn("is_add", F.explode(F.lit([True, False])))
    effective_ms = F.col("window_end_ms") + F.when(F.col("is_add"), 0).otherwise(
        windows.slide_s * 1000
    )
    return net_changes(changes.withColumn("window_end_ms", effective_ms)).select(
        "window_end_ms", "is_add", *entry_cols
    )


def leaderboard_stays(
    leaderboards: DataFrame, windows: SlidingWindows = LAST_HOUR_EVERY_5_MINUTES
) -> DataFrame:
    """Merge each item's consecutive leaderboard windows into intervals, with the best rank and peak count."""
    intervals = leaderboards.withColumns(
        {"first_end_ms": F.col("window_end_ms"), "last_end_ms": F.col("window_end_ms")}
    )
    agg_exprs = [
        F.count("*").alias("window_count"),
        F.min("row_num").alias("best_rank"),
        F.max("cnt").alias("peak_cnt"),
    ]
    return merge_intervals(
        intervals,
        ["item_id"],
        "first_end_ms",
        "last_end_ms",
        windows.slide_s * 1000,
        agg_exprs,
    )


def rising_items(events: DataFrame, n: int = TOP_ITEMS) -> DataFrame:
    """Return the top ``n`` items per clock hour by positive hour-over-hour ``gain`` in views."""
    counts = tumbling_counts(filter_item_views(events), ["item_id"]).withColumn(
        "hours_later", F.explode(F.lit([0, 1]))
    )
    window_end = (
        F.col("window_end_ms") + F.col("hours_later") * (HOUR_S * 1000)
    ).alias("window_end_ms")
    hourly_counts = counts.groupBy(window_end, "item_id").agg(
        F.expr("sum(if(hours_later = 0, cnt, 0)) AS cnt"),
        F.expr("sum(if(hours_later = 1, cnt, 0)) AS previous_cnt"),
    )
    gains = hourly_counts.withColumn("gain", F.expr("cnt - previous_cnt")).filter(
        "gain > 0"
    )
    return top_n_per_window(gains, "item_id", n, measure="gain")


def heavy_hitter_items(
    events: DataFrame,
    share: float = 0.005,
    error: float = 0.001,
    time_zone: str = SHOP_ZONE,
) -> DataFrame:
    """Estimate each day's most viewed items using a daily frequent-items sketch instead of exact per-item counts.

    The estimation error is at most ``error`` times the day's views. Every item with at least ``share`` of the views
    is reported, and none with less than ``share - 2 * error``.
    """
    if not 0 < 2 * error < share <= 1:
        raise ValueError("error must be positive and less than half of share")
    # A sketch that tracks m items has an error below 3.5 / m times the input row count.
    n_tracked = math.ceil(3.5 / error)
    n_candidates = math.ceil(1 / (share - 2 * error))
    top_k = F.call_function(
        "approx_top_k",
        F.col("item_id"),
        F.lit(n_candidates),
        F.lit(max(n_tracked, n_candidates)),
    )
    views_by_day = filter_item_views(events).groupBy(
        local_day("epoch_s", time_zone).alias("view_day")
    )
    estimates = views_by_day.agg(
        top_k.alias("top"), F.count("*").alias("day_views")
    ).select("*", F.inline("top"))
    heavy_hitters = estimates.filter(
        F.col("count") >= F.col("day_views") * (share - error)
    )
    return heavy_hitters.selectExpr(
        "view_day", "item AS item_id", "count AS cnt", "day_views"
    )
