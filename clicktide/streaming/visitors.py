"""Traffic metrics over the behavior feed. Each job upserts the latest count per key into its ``counts`` table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.analytics.visitors import visitor_bitmaps, filter_visitor_views
from clicktide.functions.hashing import BITMAP_BITS
from clicktide.functions.predicates import is_view
from clicktide.functions.time import HOUR_S
from clicktide.operators.windows import SlidingWindows, tumbling_end_ms
from clicktide.sources.logs import BEHAVIOR
from clicktide.streaming.job import AggregationJob, MicroBatchJob, StreamJob
from clicktide.streaming.tables import BatchTable, UpsertTable
from clicktide.streaming.watermarks import count_by_window

_WINDOW_END_COLUMN = "window_end_ms"


@dataclass
class PageViewsJob(AggregationJob):
    """Count page views per tumbling window."""

    window_s: int = HOUR_S

    log = BEHAVIOR

    def declare_tables(self) -> None:
        self.table = _create_window_counts_table(self)

    def aggregate(self, events: DataFrame) -> DataFrame:
        return count_by_window(
            events.filter(is_view()), (), SlidingWindows(self.window_s, self.window_s)
        )


@dataclass
class CategoryCountsJob(AggregationJob):
    """Count events per tumbling window, category and behavior. Null keys form their own groups."""

    window_s: int = HOUR_S

    log = BEHAVIOR

    def declare_tables(self) -> None:
        schema = "window_end_ms bigint, category_id int, behavior string, cnt bigint"
        self.table = UpsertTable(
            self.spark,
            self.path("counts"),
            schema,
            ["window_end_ms", "category_id", "behavior"],
        )

    def aggregate(self, events: DataFrame) -> DataFrame:
        return count_by_window(
            events,
            ["category_id", "behavior"],
            SlidingWindows(self.window_s, self.window_s),
        )


@dataclass
class UniqueVisitorsJob(MicroBatchJob):
    """Compute the exact distinct visitor count per tumbling window."""

    window_s: int = HOUR_S

    log = BEHAVIOR

    def declare_tables(self) -> None:
        self.counts = _create_window_counts_table(self)
        seen_schema = "window_end_ms bigint, user_id bigint"
        self.seen = BatchTable(
            self.spark, self.path("_state/seen"), seen_schema, extent=_WINDOW_END_COLUMN
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_visitor_views(events).select(
            tumbling_end_ms(self.window_s), "user_id"
        )

    def process(self, events: DataFrame, batch_id: int) -> None:
        self.seen.append_unseen(events, batch_id, ["window_end_ms", "user_id"])
        increments = (
            self.seen.batch(batch_id)
            .groupBy("window_end_ms")
            .agg(F.count("*").alias("cnt"))
        )
        self.counts.add_counts(increments, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass
class BitmapVisitorsJob(MicroBatchJob):
    """Approximate distinct visitors per tumbling window by counting the set bits of a fixed-size bitmap.

    The state stores each set bit once and contains no user IDs. A window's count is emitted whenever it increases.
    """

    window_s: int = HOUR_S
    bits: int = BITMAP_BITS

    log = BEHAVIOR

    def declare_tables(self) -> None:
        self.counts = _create_window_counts_table(self)
        bitmap_schema = "window_end_ms bigint, word bigint, mask bigint"
        self.bitmaps = BatchTable(
            self.spark,
            self.path("_state/bitmaps"),
            bitmap_schema,
            extent=_WINDOW_END_COLUMN,
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_visitor_views(events).select("user_id", "behavior", "epoch_s")

    def process(self, events: DataFrame, batch_id: int) -> None:
        join_keys = ["window_end_ms", "word"]
        batch_bitmaps = visitor_bitmaps(events, self.window_s, self.bits)
        stored_bitmaps = self.bitmaps.near(batch_bitmaps, batch_id, join_keys)
        stored_masks = stored_bitmaps.groupBy(*join_keys).agg(
            F.bit_or("mask").alias("already_set")
        )
        joined = batch_bitmaps.join(stored_masks, join_keys, "left")
        new_bits = joined.withColumn(
            "mask", F.expr("mask & ~zeroifnull(already_set)")
        ).filter("mask != 0")
        self.bitmaps.append(new_bits, batch_id)
        increments = (
            self.bitmaps.batch(batch_id)
            .groupBy("window_end_ms")
            .agg(F.sum(F.bit_count("mask")).alias("cnt"))
        )
        self.counts.add_counts(increments, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


def _create_window_counts_table(job: StreamJob) -> UpsertTable:
    return UpsertTable(
        job.spark,
        job.path("counts"),
        "window_end_ms bigint, cnt bigint",
        [_WINDOW_END_COLUMN],
        extent=_WINDOW_END_COLUMN,
    )
