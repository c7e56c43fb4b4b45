"""Page view and unique visitor metrics over behavior events. Duplicate and late events are included."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.hashing import BITMAP_BITS, HASH_SEED, visitor_bit_index
from clicktide.functions.predicates import is_purchase, is_view, all_not_null
from clicktide.functions.time import HOUR_S, SHOP_ZONE, local_day
from clicktide.operators.ordered import ARRIVAL_ORDER, RowOrder, preceding_sum
from clicktide.operators.windows import (
    LAST_HOUR_EVERY_5_MINUTES,
    SlidingWindows,
    distinct_spans,
    tumbling_counts,
    tumbling_end_ms,
    sum_per_window,
)

AUDITED_BITMAP_SIZES = (1 << 10, 1 << 20, BITMAP_BITS)


def filter_visitor_views(events: DataFrame) -> DataFrame:
    """Return view events with a non-null user and event time."""
    return events.filter(is_view() & all_not_null("user_id", "epoch_s"))


def page_views(events: DataFrame, size_s: int = HOUR_S) -> DataFrame:
    """Count views per tumbling window: ``window_end_ms``, ``cnt``."""
    return tumbling_counts(events.filter(is_view()), (), size_s)


def page_views_salted(
    events: DataFrame, size_s: int = HOUR_S, num_salts: int = 10
) -> DataFrame:
    """Compute :func:`page_views` with a salted two-stage aggregation, so no task merges all a window's partial counts.

    The salt is a hash of ``seq`` rather than a random number, which keeps task retries deterministic.
    """
    salted = events.filter(is_view()).withColumn(
        "salt", F.pmod(F.xxhash64("seq"), num_salts)
    )
    return (
        tumbling_counts(salted, ["salt"], size_s)
        .groupBy("window_end_ms")
        .agg(F.sum("cnt").alias("cnt"))
    )


def window_visitors(events: DataFrame, size_s: int = HOUR_S) -> DataFrame:
    """Deduplicate views to one row per tumbling window and user."""
    return (
        filter_visitor_views(events)
        .select(tumbling_end_ms(size_s), "user_id")
        .distinct()
    )


def unique_visitors(events: DataFrame, size_s: int = HOUR_S) -> DataFrame:
    """Return the exact distinct visitor count per tumbling window: ``window_end_ms``, ``cnt``."""
    return (
        window_visitors(events, size_s)
        .groupBy("window_end_ms")
        .agg(F.count("*").alias("cnt"))
    )


def sliding_unique_visitors(
    events: DataFrame, windows: SlidingWindows = LAST_HOUR_EVERY_5_MINUTES
) -> DataFrame:
    """Return the exact distinct visitor count per sliding window: ``window_end_ms``, ``cnt``."""
    return sum_per_window(
        distinct_spans(filter_visitor_views(events), (), "user_id", windows),
        (),
        windows,
    )


def visitor_bitmaps(
    events: DataFrame,
    size_s: int = HOUR_S,
    bits: int = BITMAP_BITS,
    seed: int = HASH_SEED,
) -> DataFrame:
    """Build a sparse visitor bitmap of non-zero 64-bit words per window: ``window_end_ms``, ``word``, ``mask``.

    Each window has at most ``bits / 64`` rows, and never more rows than visitors.
    """
    visitor_bits = window_visitors(events, size_s).withColumn(
        "bit", visitor_bit_index("user_id", bits, seed)
    )
    by_word = visitor_bits.groupBy("window_end_ms", F.expr("bit DIV 64 AS word"))
    return by_word.agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS INT))) AS mask"))


def unique_visitors_bitmap(
    events: DataFrame,
    size_s: int = HOUR_S,
    bits: int = BITMAP_BITS,
    seed: int = HASH_SEED,
) -> DataFrame:
    """Estimate visitors per window as the bitmap cardinality ``cnt``. Hash collisions can only cause undercounting."""
    bitmaps = visitor_bitmaps(events, size_s, bits, seed)
    return bitmaps.groupBy("window_end_ms").agg(F.sum(F.bit_count("mask")).alias("cnt"))


def unique_visitors_running(
    events: DataFrame, size_s: int = HOUR_S, bits: int = BITMAP_BITS
) -> DataFrame:
    """Return each view that sets a new bit in its window's bitmap, with the inclusive running count ``cnt``."""
    views = filter_visitor_views(events).select(
        tumbling_end_ms(size_s), "seq", "user_id"
    )
    first_per_user = views.groupBy("window_end_ms", "user_id").agg(
        F.min("seq").alias("seq")
    )
    new_bits = first_per_user.groupBy(
        "window_end_ms", visitor_bit_index("user_id", bits).alias("bit")
    ).agg(F.min("seq").alias("seq"), F.min_by("user_id", "seq").alias("user_id"))
    counts = RowOrder.of(views, ["window_end_ms"], ARRIVAL_ORDER).running(
        new_bits, earlier=preceding_sum(F.lit(1))
    )
    return counts.selectExpr("window_end_ms", "seq", "user_id", "earlier + 1 AS cnt")


def bitmap_audit(
    events: DataFrame, sizes: Sequence[int] = AUDITED_BITMAP_SIZES
) -> DataFrame:
    """Compare exact ``visitors`` with ``bitmap_visitors`` per hour and bitmap size. ``missed`` is the undercount."""
    hashed = window_visitors(events).select(
        "window_end_ms", visitor_bit_index(bits=math.lcm(*sizes)).alias("hash")
    )
    per_size = hashed.withColumn(
        "bits", F.explode(F.lit(list(sizes)).cast("array<bigint>"))
    )
    visitors_per_bit = per_size.groupBy(
        "window_end_ms", "bits", F.expr("hash % bits")
    ).count()
    totals = visitors_per_bit.groupBy("window_end_ms", "bits").agg(
        F.sum("count").alias("visitors"), F.count("*").alias("bitmap_visitors")
    )
    return totals.withColumn("missed", F.expr("visitors - bitmap_visitors"))


def hourly_traffic_summary(events: DataFrame) -> DataFrame:
    """Count views, visitors, new visitors and purchases for each hour with at least one event."""
    viewer = F.when(is_view(), F.col("user_id")).alias("viewer")
    per_viewer = (
        events.filter(all_not_null("epoch_s"))
        .groupBy(tumbling_end_ms(HOUR_S), viewer)
        .agg(
            F.count_if(is_view()).alias("page_views"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )
    # Pre-aggregating to one row per viewer and hour limits skew from very active accounts.
    with_first_hour = per_viewer.withColumn(
        "first_hour", F.min("window_end_ms").over(Window.partitionBy("viewer"))
    )
    summary = with_first_hour.groupBy("window_end_ms").agg(
        F.sum("page_views").alias("page_views"),
        F.count("viewer").alias("visitors"),
        F.expr(
            "count_if(viewer IS NOT NULL AND window_end_ms = first_hour) AS new_visitors"
        ),
        F.sum("purchases").alias("purchases"),
    )
    return summary.withColumn(
        "views_per_visitor", F.try_divide("page_views", "visitors")
    )


def visitor_retention(events: DataFrame, time_zone: str = SHOP_ZONE) -> DataFrame:
    """Compute daily cohort retention: how many of each day's new visitors return ``days_later``."""
    visits = (
        filter_visitor_views(events)
        .select("user_id", local_day("epoch_s", time_zone).alias("day"))
        .distinct()
    )
    with_cohort = visits.withColumn(
        "cohort_day", F.min("day").over(Window.partitionBy("user_id"))
    )
    retained = with_cohort.groupBy(
        "cohort_day", F.datediff("day", "cohort_day").alias("days_later")
    ).agg(F.count("*").alias("visitors"))
    with_cohort_size = retained.withColumn(
        "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
    )
    return with_cohort_size.withColumn("retention", F.expr("visitors / cohort_size"))


def traffic_excluding_users(events: DataFrame, excluded_users: DataFrame) -> DataFrame:
    """Count hourly views and visitors. The ``clean_`` columns omit ``excluded_users``, which must be distinct."""
    per_user = tumbling_counts(events.filter(is_view()), ["user_id"])
    flagged = per_user.join(
        excluded_users.selectExpr("user_id", "true AS excluded"), "user_id", "left"
    )
    return flagged.groupBy("window_end_ms").agg(
        F.sum("cnt").alias("page_views"),
        F.count("user_id").alias("visitors"),
        F.expr("sum(if(excluded, 0, cnt)) AS clean_page_views"),
        F.expr("count(if(excluded, NULL, user_id)) AS clean_visitors"),
    )
