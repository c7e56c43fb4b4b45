"""Access log jobs that accept requests within the allowed lateness and route later ones to a side output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clicktide.analytics.pages import (
    PAGE_LABELS,
    PAGE_LATENESS,
    PAGE_WINDOWS,
    TOP_PAGES,
    page_requests_with_high_watermark,
    dropped_late_requests,
)
from clicktide.operators.lateness import LatenessPolicy
from clicktide.operators.windows import (
    SlidingWindows,
    compact_spans,
    top_n_of_spans,
    sum_per_window,
)
from clicktide.session import cached
from clicktide.sources.lines import parse_lines
from clicktide.sources.logs import ACCESS
from clicktide.streaming.clocks import EventClock
from clicktide.streaming.job import MicroBatchJob
from clicktide.streaming.tables import BatchTable, UpsertTable, append_all
from clicktide.streaming.windowing import Leaderboard, OpenWindows

_WEIGHT_COLUMNS = ("cnt", "late_cnt")


@dataclass
class LateRequestsJob(MicroBatchJob):
    """Append page requests to ``late`` if they arrive after all their windows have expired."""

    window_s: int = PAGE_WINDOWS.size_s
    slide_s: int = PAGE_WINDOWS.slide_s
    delay_s: int = PAGE_LATENESS.delay_s
    lateness_s: int = PAGE_LATENESS.lateness_s
    time_zone: str = "UTC"

    log = ACCESS
    rereads_events = True

    @property
    def rule(self) -> LatenessPolicy:
        """The lateness policy that determines when the job's windows fire and expire."""
        return LatenessPolicy(
            SlidingWindows(self.window_s, self.slide_s), self.delay_s, self.lateness_s
        )

    def declare_tables(self) -> None:
        late_schema = (
            "seq bigint, ip string, url string, epoch_s bigint, watermark_s bigint"
        )
        self.late = BatchTable(self.spark, self.path("late"), late_schema)
        self.clock = EventClock(self.spark, self.path("_state/clock"))

    def parse(self, lines: DataFrame) -> DataFrame:
        return parse_lines(lines, self.log.layout, self.time_zone)

    def process(self, events: DataFrame, batch_id: int) -> None:
        self.clock.advance(events, batch_id)
        self.late.append(
            dropped_late_requests(
                page_requests_with_high_watermark(events, self.clock.before(batch_id)),
                self.rule,
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.late.read()


@dataclass
class UrlCountsJob(LateRequestsJob):
    """Maintain request counts per URL and sliding window in ``agg``, upserting counts affected by late requests."""

    def declare_tables(self) -> None:
        super().declare_tables()
        counts_schema = "url string, window_end_ms bigint, cnt bigint, late_cnt bigint"
        self.counts = UpsertTable(
            self.spark, self.path("agg"), counts_schema, ["url", "window_end_ms"]
        )
        self.open_windows = OpenWindows(
            self.spark,
            self.path("_state/open_windows"),
            "url",
            "string",
            _WEIGHT_COLUMNS,
        )

    def process(self, events: DataFrame, batch_id: int) -> None:
        event_time_s = self.clock.advance(events, batch_id)
        if event_time_s is None:
            return
        with cached(
            page_requests_with_high_watermark(events, self.clock.before(batch_id))
        ) as watermarked_requests:
            accepted_spans = compact_spans(
                self.rule.accepted_spans(watermarked_requests), ["url"], _WEIGHT_COLUMNS
            )
            with cached(
                self.open_windows.extended_by(accepted_spans, batch_id)
            ) as spans:
                outputs = {
                    self.late: dropped_late_requests(watermarked_requests, self.rule),
                    self.counts: sum_per_window(
                        spans, ["url"], self.rule.windows, ["fresh", *_WEIGHT_COLUMNS]
                    ),
                    self.open_windows: self.open_windows.still_open(
                        spans, self.rule.last_expired_at(event_time_s) + 1
                    ),
                }
                append_all(outputs | self.further_outputs(events, spans), batch_id)

    def further_outputs(
        self, events: DataFrame, spans: DataFrame
    ) -> dict[BatchTable, DataFrame]:
        """Return additional outputs to publish for a micro-batch, keyed by target table.

        ``spans`` contains all spans of the windows that had not expired at the start of the batch.
        """
        return {}

    def result(self) -> DataFrame:
        return self.counts.read()


@dataclass
class HotPagesJob(UrlCountsJob):
    """Maintain the most requested pages per sliding window in ``ranks`` and ``reports``, updated for late requests.

    Intermediate results are also written: parsed requests to ``data``, counts to ``agg``, and requests that arrived
    after all their windows expired to ``late``.
    """

    top_n: int = TOP_PAGES

    def declare_tables(self) -> None:
        super().declare_tables()
        self.requests = BatchTable(self.spark, self.path("data"), self.log.schema)
        self.leaderboard = Leaderboard(
            self.spark, self.output, "url", "string", PAGE_LABELS
        )
        self.reports = self.leaderboard.reports

    def further_outputs(
        self, events: DataFrame, spans: DataFrame
    ) -> dict[BatchTable, DataFrame]:
        return {
            self.requests: events,
            self.leaderboard: top_n_of_spans(
                spans, "url", self.rule.windows, self.top_n
            ),
        }

    def result(self) -> DataFrame:
        return self.leaderboard.read()
