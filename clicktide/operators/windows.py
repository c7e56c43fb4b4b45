"""Sliding-window counts that avoid exploding each event into all of its windows.

Window index ``i`` is ``[i * slide - size, i * slide)``. The windows containing an event are consecutive, so an event
is stored as a *span*: a row with ``first_window``, ``last_window`` and a weight ``cnt``. Late-data handling just
clips the span.

Windows are grouped into *blocks* the length of one span, and each span is split at block boundaries into *segments*,
usually two. An aggregation group thus never covers more than one block of a key. Totals within a block are computed
in one of two ways:

* Dense: with a small overlap, a single aggregation computes a sum for every window of the block.
* Sparse: with a large overlap, such as 720 for a one-hour window with a five-second slide, each segment emits a
  positive delta at its start and a negative delta after its end. A running sum then gives a few ranges of windows
  with constant totals.

In both cases only the result is expanded to one row per window.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR_S, MINUTE_S, as_column, floor_div
from clicktide.operators.joins import lookup_join
from clicktide.operators.ranking import top_n_per_group, top_n_per_window

SPAN_SCHEMA = "first_window bigint, last_window bigint, cnt bigint"

_MAX_SUMS_PER_BLOCK = 48
_MAX_BROADCAST_FLOORS = 100_000
_SPANS_PER_TASK = 500_000
_SAMPLE_FRACTION = 0.01
_BUSY_SHARE_OF_TASK = 1 / 8
_MIN_BUSY_SAMPLES = 8
_MAX_BUSY_HASHES = 10_000


@dataclass(frozen=True)
class SlidingWindows:
    """Half-open windows of ``size_s`` seconds that end at every epoch multiple of ``slide_s``."""

    size_s: int
    slide_s: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.size_s:
            raise ValueError("the slide must be positive and no longer than the window")

    @property
    def overlap(self) -> int:
        """The minimum number of windows that contain an event."""
        return self.size_s // self.slide_s

    def first_after(self, epoch_s: Column | str) -> Column:
        """Return the index of the first window that ends after ``epoch_s``."""
        return floor_div(epoch_s, self.slide_s) + 1

    def last_holding(self, epoch_s: Column | str) -> Column:
        """Return the index of the last window that contains ``epoch_s``."""
        return floor_div(as_column(epoch_s) + self.size_s, self.slide_s)

    def end_ms(self, number: Column | str) -> Column:
        """Return the end of the window with index ``number``, in epoch milliseconds."""
        return as_column(number) * (self.slide_s * 1000)


LAST_HOUR_EVERY_5_MINUTES = SlidingWindows(HOUR_S, 5 * MINUTE_S)


def tumbling_end_ms(size_s: int, epoch_s: Column | str = "epoch_s") -> Column:
    """Return ``window_end_ms`` of the tumbling window that contains ``epoch_s``."""
    windows = SlidingWindows(size_s, size_s)
    return windows.end_ms(windows.first_after(epoch_s)).alias("window_end_ms")


def tumbling_counts(
    events: DataFrame, keys: Sequence[str] = (), size_s: int = HOUR_S
) -> DataFrame:
    """Count timestamped events per tumbling window and key. Returns ``window_end_ms``, the keys and ``cnt``."""
    timestamped = events.filter(F.isnotnull("epoch_s"))
    return timestamped.groupBy(tumbling_end_ms(size_s), *keys).agg(
        F.count("*").alias("cnt")
    )


def sliding_counts(
    events: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Count timestamped events per key and sliding window. Returns the keys, ``window_end_ms`` and ``cnt``."""
    return sum_per_window(event_spans(events, windows), keys, windows)


def event_spans(events: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Convert each timestamped event to a span of weight 1 over its windows, preserving other columns."""
    bounds = {
        "first_window": windows.first_after("epoch_s"),
        "last_window": windows.last_holding("epoch_s"),
    }
    return events.filter("epoch_s IS NOT NULL").withColumns(
        {**bounds, "cnt": F.expr("1L")}
    )


def distinct_spans(
    events: DataFrame, keys: Sequence[str], member: str, windows: SlidingWindows
) -> DataFrame:
    """Build spans for a distinct count, so that each ``member`` value counts once per key and window.

    Each of a member's spans is clipped to exclude the windows covered by the previous one. Ordering them takes one
    shuffle, which co-locates a key's spans so they can be partially aggregated before the next shuffle; only hot keys
    are also partitioned by member. A hot member's spans that start in the same block overlap, and are merged into one
    row beforehand.

    Partial aggregation uses memory for every key and block in a task, which with high-cardinality keys is nearly every
    row. The events are therefore counted eagerly, and the spans repartitioned to keep each partition small.
    """
    bounds = ["first_window", "last_window"]
    spans = event_spans(events.filter(F.isnotnull(member)), windows).select(
        *keys, member, *bounds
    )
    num_tasks, is_hot_key, is_hot_member = _estimate_skew(spans, keys, member)
    merged = (
        spans.filter(is_hot_member)
        .groupBy(
            *keys, member, floor_div("first_window", windows.overlap).alias("_block")
        )
        .agg(
            F.min("first_window").alias("first_window"),
            F.max("last_window").alias("last_window"),
        )
        .drop("_block")
    )
    shuffle_key = F.xxhash64(*keys, F.when(is_hot_key, F.col(member)))
    prev_end = F.lag("last_window").over(
        Window.partitionBy(shuffle_key, *keys, member).orderBy(*bounds)
    )
    lagged = (
        spans.filter(~is_hot_member)
        .unionByName(merged)
        .repartition(num_tasks, shuffle_key)
        .withColumn("_covered", prev_end)
    )
    disjoint = clip_spans(lagged, first=F.col("_covered") + 1)
    return disjoint.selectExpr(*keys, "first_window", "last_window", "1L AS cnt")


def clip_spans(
    spans: DataFrame,
    first: Column | int | None = None,
    last: Column | int | None = None,
) -> DataFrame:
    """Restrict spans to the windows from ``first`` to ``last``. A missing or null bound is ignored."""
    bounds = {
        "first_window": F.greatest("first_window", F.lit(first)),
        "last_window": F.least("last_window", F.lit(last)),
    }
    return _drop_empty_spans(spans.withColumns(bounds))


def compact_spans(
    spans: DataFrame, keys: Sequence[str], weights: Sequence[str] = ("cnt",)
) -> DataFrame:
    """Sum the weights of spans with the same key and window range."""
    return spans.groupBy(*keys, "first_window", "last_window").agg(
        *(F.sum(name).alias(name) for name in weights)
    )


def explode_spans(
    spans: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    weights: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Explode each span into one row per window. Returns the keys, ``window_end_ms`` and the weights."""
    exploded = spans.selectExpr(
        "*", "explode(sequence(first_window, last_window)) AS _window"
    )
    return exploded.select(
        *keys, windows.end_ms("_window").alias("window_end_ms"), *weights
    )


def sum_per_window(
    spans: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    weights: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Sum the weights per key and window, keeping only rows where the first weight's total is positive."""
    aggregator = _choose_block_aggregator(keys, windows, weights)
    return aggregator.expand(
        aggregator.summarize(_split_spans_by_block(spans, windows))
    )


def top_n_of_spans(
    spans: DataFrame,
    key: str,
    windows: SlidingWindows,
    n: int,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` keys by total in each window: ``window_end_ms``, groups, ``row_num``, key, ``cnt``.

    If ``n`` keys never fall below some count within a block, a lower count cannot reach the top ``n`` there. This
    lower bound (``_floor``) prunes the long tail of keys before sorting. To limit the broadcast size, only the highest
    lower bounds are used; a block without one has all its keys ranked, so the result is exact either way.
    """
    group_cols = [*groups, "_block"]
    aggregator = _choose_block_aggregator([*groups, key], windows, ["cnt"])
    summary = aggregator.summarize(_split_spans_by_block(spans, windows))
    min_counts = summary.filter("_low > 0").selectExpr(*group_cols, "_low AS _floor")
    thresholds = (
        top_n_per_group(min_counts, group_cols, [F.desc("_floor")], n)
        .filter(f"row_num = {n}")
        .drop("row_num")
    )
    thresholds = F.broadcast(
        thresholds.orderBy(F.desc("_floor")).limit(_MAX_BROADCAST_FLOORS)
    )
    candidates = lookup_join(summary, thresholds, group_cols, "left").filter(
        "_high >= zeroifnull(_floor)"
    )
    return top_n_per_window(aggregator.expand(candidates), key, n, groups=groups)


def _estimate_skew(
    spans: DataFrame, keys: Sequence[str], member: str
) -> tuple[int, Column, Column]:
    """Return the task count and predicates for hot keys and for hot members within a key, using one scan.

    A key or member is hot if a sample suggests it would take up a large share of a task. With no keys, or too many hot
    values to list, all are treated as hot. This only affects how the work is distributed, never the result.
    """

    def get_num_tasks(num_spans: int) -> int:
        return max(
            math.ceil(num_spans / _SPANS_PER_TASK),
            spans.sparkSession.sparkContext.defaultParallelism,
        )

    if not keys:
        return get_num_tasks(spans.count()), F.lit(True), F.lit(True)
    key_hash = F.xxhash64(*keys)
    member_hash = F.xxhash64(*keys, member)
    is_sampled = F.col("_draw") < _SAMPLE_FRACTION
    hashes = spans.withColumn("_draw", F.rand(0)).select(
        F.when(is_sampled, key_hash), F.when(is_sampled, member_hash)
    )
    counts = (
        hashes.toDF("key", "member")
        .rollup("key", "member")
        .agg(F.count("*").alias("n"))
    )
    # Rows outside the sample have null hashes, so the grand total, which sorts first, counts every span.
    top_counts = (
        counts.filter(f"key IS NULL OR n >= {_MIN_BUSY_SAMPLES}")
        .orderBy(F.desc("n"))
        .take(_MAX_BUSY_HASHES)
    )
    total_spans = top_counts[0].n if top_counts else 0
    num_tasks = get_num_tasks(total_spans)
    hot = [
        row
        for row in top_counts
        if row.n / _SAMPLE_FRACTION > _BUSY_SHARE_OF_TASK * total_spans / num_tasks
    ]
    if len(hot) == _MAX_BUSY_HASHES:
        return num_tasks, F.lit(True), F.lit(True)
    hot_keys = [row.key for row in hot if row.key is not None and row.member is None]
    return (
        num_tasks,
        key_hash.isin(hot_keys),
        member_hash.isin([row.member for row in hot if row.member is not None]),
    )


def _drop_empty_spans(spans: DataFrame) -> DataFrame:
    return spans.filter("first_window <= last_window")


def _split_spans_by_block(spans: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Split spans at block boundaries. ``_block`` is a block's first window; ``_from`` and ``_to`` are offsets."""
    block_size = windows.overlap
    block_starts = f"sequence(first_window - pmod(first_window, {block_size}), last_window, {block_size})"
    return spans.selectExpr("*", f"explode({block_starts}) AS _block").selectExpr(
        "*",
        "greatest(first_window - _block, 0) AS _from",
        f"least(last_window - _block, {block_size - 1}) AS _to",
    )


@dataclass(frozen=True)
class _BlockAggregator(ABC):
    """A strategy for summing segments per key and block. The first weight is used to filter windows and to rank."""

    keys: Sequence[str]
    windows: SlidingWindows
    weights: Sequence[str]

    @abstractmethod
    def summarize(self, segments: DataFrame) -> DataFrame:
        """Aggregate segments into a compact summary of window totals.

        Each row has ``_block`` and ``_high``, its maximum total. One row per key and block has ``_low``, the minimum
        total across the block; it is 0 on the other rows.
        """

    @abstractmethod
    def expand(self, summary: DataFrame) -> DataFrame:
        """Expand a summary into per-window rows with the keys, ``window_end_ms`` and the weights."""


class _DenseBlockAggregator(_BlockAggregator):
    """Produces one row per key and block, with an array of totals for each weight."""

    def summarize(self, segments: DataFrame) -> DataFrame:
        def build_window_sums(weight: str) -> Column:
            sum_exprs = (
                f"sum(if(_from <= {i} AND _to >= {i}, {weight}, 0))"
                for i in range(self.windows.overlap)
            )
            return F.expr(f"array({', '.join(sum_exprs)}) AS {weight}")

        primary_weight = self.weights[0]
        blocks = segments.groupBy(*self.keys, "_block").agg(
            *map(build_window_sums, self.weights)
        )
        return blocks.selectExpr(
            "*",
            f"array_min({primary_weight}) AS _low",
            f"array_max({primary_weight}) AS _high",
        )

    def expand(self, summary: DataFrame) -> DataFrame:
        primary_weight, *other_weights = self.weights
        non_empty = summary.selectExpr(
            "*", f"posexplode({primary_weight}) AS (_at, _total)"
        ).filter("_total > 0")
        return non_empty.select(
            *self.keys,
            self.windows.end_ms(F.expr("_block + _at")).alias("window_end_ms"),
            F.col("_total").alias(primary_weight),
            *(F.expr(f"{weight}[_at] AS {weight}") for weight in other_weights),
        )


class _SparseBlockAggregator(_BlockAggregator):
    """Produces one span for each range of windows in a block over which a key's totals are constant."""

    def summarize(self, segments: DataFrame) -> DataFrame:
        block_size = self.windows.overlap
        primary_weight = self.weights[0]
        signed_endpoints = "array(struct(_from AS _at, 1 AS _sign), struct(_to + 1 AS _at, -1 AS _sign))"
        deltas = (
            segments.selectExpr("*", f"inline({signed_endpoints})")
            .filter(f"_at < {block_size}")
            .groupBy(*self.keys, "_block", "_at")
            .agg(
                *(
                    F.expr(f"sum(_sign * {weight}) AS {weight}")
                    for weight in self.weights
                )
            )
        )
        block_window = Window.partitionBy(*self.keys, "_block")
        running_window = block_window.orderBy("_at").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        ranges = deltas.select(
            *self.keys,
            "_block",
            F.expr("_block + _at AS first_window"),
            (
                F.expr("_block - 1")
                + F.lead("_at", 1, block_size).over(block_window.orderBy("_at"))
            ).alias("last_window"),
            *(
                F.sum(weight).over(running_window).alias(weight)
                for weight in self.weights
            ),
        )
        block_min = F.when(
            F.expr("first_window = _block"), F.min(primary_weight).over(block_window)
        ).otherwise(0)
        return ranges.withColumns(
            {"_low": block_min, "_high": F.col(primary_weight)}
        ).filter(f"{primary_weight} > 0")

    def expand(self, summary: DataFrame) -> DataFrame:
        return explode_spans(summary, self.keys, self.windows, self.weights)


def _choose_block_aggregator(
    keys: Sequence[str], windows: SlidingWindows, weights: Sequence[str]
) -> _BlockAggregator:
    use_dense = windows.overlap * len(weights) <= _MAX_SUMS_PER_BLOCK
    return (_DenseBlockAggregator if use_dense else _SparseBlockAggregator)(
        keys, windows, weights
    )
