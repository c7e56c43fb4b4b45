"""Audience size estimation using mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.analytics.visitors import filter_visitor_views
from clicktide.functions.predicates import is_view, all_not_null
from clicktide.functions.time import HOUR_S, SHOP_ZONE, day_end_ms, floor_div, local_day
from clicktide.operators.windows import tumbling_end_ms
from clicktide.session import materialize_and_measure, get_shuffle_partitions

# 2^14 entries give HyperLogLog and theta sketches a standard error of about 0.8%.
SKETCH_LG_SIZE = 14

_CATEGORIES_PER_TILE = 256


def hourly_visitor_sketches(
    events: DataFrame, lg_size: int = SKETCH_LG_SIZE
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each hour's visitors, using at most ``2 ** lg_size`` bytes plus a header."""
    views_by_hour = filter_visitor_views(events).groupBy(tumbling_end_ms(HOUR_S))
    return views_by_hour.agg(F.hll_sketch_agg("user_id", lg_size).alias("sketch"))


def roll_up_visitors(sketches: DataFrame, time_zone: str = SHOP_ZONE) -> DataFrame:
    """Merge hourly sketches to estimate ``visitors`` at the ``hour``, ``day`` and ``all`` grains."""
    day = local_day(floor_div("window_end_ms", 1000) - HOUR_S, time_zone)
    period_ends = {
        "hour": F.col("window_end_ms"),
        "day": day_end_ms(day, time_zone),
        "all": F.lit(None).cast("long"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), end.alias("window_end_ms"))
        for grain, end in period_ends.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), "sketch")
        .groupBy("grain", "window_end_ms")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors"))
    )


def audience_overlap(events: DataFrame, lg_size: int = SKETCH_LG_SIZE) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of item categories.

    Each category is first aggregated into one theta sketch, so the cost after the scan is independent of the number
    of users. The overlap matrix is partitioned into square tiles of bounded size, at least one per shuffle partition,
    and each sketch is replicated to the tiles in its row and column.
    """
    views = events.filter(is_view() & all_not_null("user_id", "category_id"))
    audiences = views.groupBy("category_id").agg(
        F.theta_sketch_agg("user_id", lg_size).alias("sketch")
    )
    audiences, n_categories = materialize_and_measure(
        audiences, "audiences", F.count("*")
    )
    tiles_per_axis = math.ceil(
        max(
            math.sqrt(get_shuffle_partitions(events.sparkSession)),
            n_categories / _CATEGORIES_PER_TILE,
        )
    )

    def replicate_sketches(side: str, other_side: str) -> DataFrame:
        return audiences.select(
            F.col("category_id").alias(f"category_{side}"),
            F.col("sketch").alias(f"sketch_{side}"),
            F.pmod(F.hash("category_id"), tiles_per_axis).alias(f"tile_{side}"),
            F.explode(F.sequence(F.lit(0), F.lit(tiles_per_axis - 1))).alias(
                f"tile_{other_side}"
            ),
        ).repartition(tiles_per_axis * tiles_per_axis, "tile_a", "tile_b")

    pairs = (
        replicate_sketches("a", "b")
        .join(replicate_sketches("b", "a").hint("merge"), ["tile_a", "tile_b"])
        .filter("category_a < category_b")
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    union_size = F.theta_sketch_estimate(F.theta_union("sketch_a", "sketch_b", lg_size))
    return pairs.select(
        "category_a",
        "category_b",
        F.least(intersection_size, union_size).alias("shared_visitors"),
        union_size.alias("combined_visitors"),
    )
