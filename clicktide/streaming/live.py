"""Provisional leaderboards for live dashboards, covering windows that have started but not yet ended."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.analytics.items import TOP_ITEMS, filter_item_views
from clicktide.analytics.pages import PAGE_WINDOWS, TOP_PAGES, filter_page_requests
from clicktide.operators.windows import (
    LAST_HOUR_EVERY_5_MINUTES,
    SlidingWindows,
    clip_spans,
    event_spans,
    top_n_of_spans,
)
from clicktide.sources.logs import ACCESS, BEHAVIOR
from clicktide.streaming.clocks import ConfirmedClock
from clicktide.streaming.job import MicroBatchJob
from clicktide.streaming.tables import BatchTable
from clicktide.streaming.windowing import OpenWindows


@dataclass
class _LiveLeaderboardJob(MicroBatchJob):
    """Append each open window's leaderboard to ``refreshes`` after every micro-batch, timestamped with ``as_of_s``."""

    window_s: int
    slide_s: int
    top_n: int

    key: ClassVar[str]
    key_type: ClassVar[str]

    def declare_tables(self) -> None:
        schema = f"as_of_s bigint, window_end_ms bigint, row_num bigint, {self.key} {self.key_type}, cnt bigint"
        self.refreshes = BatchTable(self.spark, self.path("refreshes"), schema)
        self.open_windows = OpenWindows(
            self.spark, self.path("_state/open_windows"), self.key, self.key_type
        )
        self.clock = ConfirmedClock(self.spark, self.path("_state/clock"))

    def process(self, events: DataFrame, batch_id: int) -> None:
        event_time_s = self.clock.advance(events, batch_id)
        if event_time_s is None:
            return
        windows = SlidingWindows(self.window_s, self.slide_s)
        spans = self.open_windows.extended_by(event_spans(events, windows), batch_id)
        self.open_windows.append(
            self.open_windows.still_open(spans, event_time_s // self.slide_s + 1),
            batch_id,
        )
        # Events far ahead of the event-time clock stay in state and are counted once their windows start.
        active_spans = clip_spans(
            self.open_windows.batch(batch_id),
            last=(event_time_s + self.window_s) // self.slide_s,
        )
        leaderboards = top_n_of_spans(active_spans, self.key, windows, self.top_n)
        self.refreshes.append(
            leaderboards.withColumn("as_of_s", F.lit(event_time_s)), batch_id
        )

    def latest(self) -> DataFrame:
        """Return the leaderboards from the most recent refresh."""
        batch_ids = self.refreshes.batch_ids()
        return (
            self.refreshes.batch(batch_ids[-1]) if batch_ids else self.refreshes.read()
        )

    def result(self) -> DataFrame:
        """Return all refreshes, with the batch ID in the ``refresh`` column."""
        entries = self.refreshes.entries()
        return entries.selectExpr("batch AS refresh", *entries.drop("batch").columns)


@dataclass
class LiveItemsJob(_LiveLeaderboardJob):
    """Publish the most viewed items in each open window, refreshed as events arrive."""

    window_s: int = LAST_HOUR_EVERY_5_MINUTES.size_s
    slide_s: int = LAST_HOUR_EVERY_5_MINUTES.slide_s
    top_n: int = TOP_ITEMS

    log = BEHAVIOR
    key = "item_id"
    key_type = "bigint"

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_item_views(events).select("item_id", "epoch_s")


@dataclass
class LivePagesJob(_LiveLeaderboardJob):
    """Publish the most requested pages in each open window, refreshed as requests arrive."""

    window_s: int = PAGE_WINDOWS.size_s
    slide_s: int = PAGE_WINDOWS.slide_s
    top_n: int = TOP_PAGES

    log = ACCESS
    key = "url"
    key_type = "string"

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_page_requests(events).select("url", "epoch_s")
