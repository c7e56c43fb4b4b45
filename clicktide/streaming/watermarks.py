"""Helpers for streaming aggregations over any event log, using Spark's built-in watermarks and windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import with_event_time
from clicktide.operators.windows import SlidingWindows


def watermark_ascending(events: DataFrame) -> DataFrame:
    """Drop events with a null timestamp and add a watermarked ``ts`` column, for a feed in event-time order.

    The watermark delay is one millisecond, so events that share the latest timestamp are not treated as late.
    """
    return watermark_bounded(events, 0.001)


def watermark_bounded(events: DataFrame, delay_s: float | None) -> DataFrame:
    """Drop events with a null timestamp and add a watermarked ``ts`` column, for an out-of-order feed.

    ``delay_s`` is the maximum expected lateness. ``None`` disables the watermark.
    """
    unit = "s" if "epoch_s" in events.columns else "ms"
    df = with_event_time(
        events.filter(F.isnotnull(f"epoch_{unit}")), f"epoch_{unit}", unit
    )
    return (
        df
        if delay_s is None
        else df.withWatermark("ts", f"{round(delay_s * 1000)} milliseconds")
    )


def count_by_window(
    events: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Count events per ``ts`` window and key, returning ``window_end_ms``, the key columns and ``cnt``.

    In append mode a window is emitted once, when the watermark passes it; in update mode whenever it changes. Spark
    copies each event into all its windows, so keep the overlap small.
    """
    window = F.window("ts", f"{windows.size_s} seconds", f"{windows.slide_s} seconds")
    counts = events.groupBy(window, *keys).agg(F.count("*").alias("cnt"))
    return counts.select(
        F.unix_millis("window.end").alias("window_end_ms"), *keys, "cnt"
    )
