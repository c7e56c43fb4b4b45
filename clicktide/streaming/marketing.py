"""Sliding-window counts of app marketing events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clicktide.analytics.marketing import (
    MARKETING_WINDOWS,
    with_total_labels,
    filter_promotion_events,
)
from clicktide.operators.windows import SlidingWindows
from clicktide.sources.logs import MARKETING
from clicktide.streaming.job import MicroBatchJob
from clicktide.streaming.tables import BatchTable, UpsertTable, append_all
from clicktide.streaming.windowing import SpanHistory

_KEYS = ("channel", "behavior")
_KEY_SCHEMA = "channel string, behavior string"


@dataclass
class MarketingByChannelJob(MicroBatchJob):
    """Maintain event counts per channel, behavior and sliding window in ``counts``, excluding uninstalls.

    Late events are always counted. Events with a null timestamp are written to ``untimed``.
    """

    window_s: int = MARKETING_WINDOWS.size_s
    slide_s: int = MARKETING_WINDOWS.slide_s

    log = MARKETING
    formats = ("events",)

    def declare_tables(self) -> None:
        schema = f"{_KEY_SCHEMA}, window_end_ms bigint, cnt bigint"
        self.counts = UpsertTable(
            self.spark, self.path("counts"), schema, [*_KEYS, "window_end_ms"]
        )
        self.untimed = BatchTable(self.spark, self.path("untimed"), self.log.schema)
        self.spans = SpanHistory(self.spark, self.path("_state/spans"), _KEY_SCHEMA)

    def counted_events(self, events: DataFrame) -> DataFrame:
        """Return the events to count, with ``channel`` and ``behavior`` set to the values to group by."""
        return filter_promotion_events(events)

    def process(self, events: DataFrame, batch_id: int) -> None:
        windows = SlidingWindows(self.window_s, self.slide_s)
        updated_counts = self.spans.revised_counts(
            self.counted_events(events), _KEYS, windows, batch_id
        )
        append_all(
            {
                self.counts: updated_counts,
                self.untimed: events.filter("epoch_ms IS NULL"),
            },
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass
class MarketingTotalJob(MarketingByChannelJob):
    """Maintain the total event count per sliding window in ``counts``, excluding uninstalls."""

    def counted_events(self, events: DataFrame) -> DataFrame:
        return with_total_labels(filter_promotion_events(events))
