"""Data quality metrics for the feeds: out-of-order arrival and malformed lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.functions.predicates import all_not_null
from clicktide.operators.joins import union_all
from clicktide.operators.lateness import with_high_water_mark
from clicktide.operators.ordered import ARRIVAL_ORDER, RowOrder, preceding_max
from clicktide.sources.lines import (
    LineLayout,
    filter_reject_candidates,
    parse_lines,
    get_rejected_lines,
)

# Zero, the watermark delays of the page and login jobs, the allowed lateness, and that lateness plus one page window.
LAG_THRESHOLDS_S = (0, 1, 3, 60, 660)


def out_of_order_events(events: DataFrame) -> DataFrame:
    """Return out-of-order events with their lag behind the high-water mark, in seconds."""
    out_of_order = with_high_water_mark(events).filter("epoch_s < high_mark_s")
    return out_of_order.selectExpr(
        "seq", "epoch_s", "high_mark_s - epoch_s AS behind_s"
    )


def lateness_profile(
    feeds: Mapping[str, DataFrame], thresholds_s: Sequence[int] = LAG_THRESHOLDS_S
) -> DataFrame:
    """Return each feed's count of timestamped events, count above each lag threshold, and maximum lag."""
    event_times = _union_feeds(
        {name: events.select("seq", "epoch_s") for name, events in feeds.items()}
    )
    valid = event_times.filter(all_not_null("epoch_s"))
    with_high_mark = RowOrder.of(valid, ["feed"], ARRIVAL_ORDER).running(
        valid, high_mark_s=preceding_max("epoch_s")
    )
    lag = F.expr("greatest(high_mark_s - epoch_s, 0)")
    lag_counts = [
        F.count_if(lag > threshold_s).alias(f"over_{threshold_s}s")
        for threshold_s in thresholds_s
    ]
    return with_high_mark.groupBy("feed").agg(
        F.count("*").alias("events"), *lag_counts, F.max(lag).alias("max_lag_s")
    )


def bad_lines(feeds: Mapping[str, tuple[DataFrame, LineLayout]]) -> DataFrame:
    """Return the lines that do not match their feed's layout: ``feed``, ``seq``, ``line``, ``reason``."""
    return _union_feeds(
        {
            name: get_rejected_lines(
                parse_lines(filter_reject_candidates(lines, layout), layout)
            )
            for name, (lines, layout) in feeds.items()
        }
    )


def acceptance_counts(feeds: Mapping[str, DataFrame], rejected: DataFrame) -> DataFrame:
    """Count the ``accepted`` and ``rejected`` lines per feed, given the output of :func:`bad_lines`."""
    line_counts = _union_feeds(
        {name: lines.selectExpr("count(*) AS lines") for name, lines in feeds.items()}
    )
    counts = line_counts.join(rejected.groupBy("feed").count(), "feed", "left")
    return counts.selectExpr(
        "feed", "lines - zeroifnull(count) AS accepted", "zeroifnull(count) AS rejected"
    )


def _union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        [df.select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()]
    )
