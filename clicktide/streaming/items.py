"""Streaming item leaderboards for the behavior feed."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from clicktide.analytics.items import (
    ITEM_LABELS,
    TOP_ITEMS,
    filter_item_views,
    rank_spans_sql,
    view_spans_sql,
)
from clicktide.operators.changelog import retract_changelog
from clicktide.operators.lateness import with_high_water_mark
from clicktide.operators.windows import (
    LAST_HOUR_EVERY_5_MINUTES,
    SlidingWindows,
    clip_spans,
    compact_spans,
    event_spans,
    top_n_of_spans,
)
from clicktide.session import cached
from clicktide.sources.feeds import TableFeed
from clicktide.sources.logs import BEHAVIOR
from clicktide.sources.views import register_events
from clicktide.streaming.clocks import EventClock
from clicktide.streaming.job import MicroBatchJob, StreamJob
from clicktide.streaming.tables import BatchTable, ChangelogTable, append_all
from clicktide.streaming.windowing import (
    Leaderboard,
    OpenWindows,
    SpanHistory,
    make_ranked_keys_lookup,
)

_LEADERBOARD_SCHEMA = "window_end_ms bigint, row_num bigint, item_id bigint, cnt bigint"


@dataclass
class HotItemsJob(MicroBatchJob):
    """Maintain the most viewed items per sliding window in ``ranks``, and as text in ``reports``.

    Each micro-batch re-ranks the windows it affects, so late views are always counted. ``archive`` is the path to
    historical typed events that precede the feed. They are backfilled once, before the first micro-batch, so windows
    that span the cutover include both sources.
    """

    window_s: int = LAST_HOUR_EVERY_5_MINUTES.size_s
    slide_s: int = LAST_HOUR_EVERY_5_MINUTES.slide_s
    top_n: int = TOP_ITEMS
    archive: str | None = field(default=None, compare=False)

    log = BEHAVIOR

    def declare_tables(self) -> None:
        self.leaderboard = Leaderboard(
            self.spark, self.output, "item_id", "bigint", ITEM_LABELS
        )
        self.reports = self.leaderboard.reports
        self.views = SpanHistory(
            self.spark, self.path("_state/views"), "item_id bigint"
        )

    def backfill(self, batch_id: int) -> None:
        if not self.archive:
            return
        if self.views.batch_ids() and not self.views.has_batch(batch_id):
            raise RuntimeError(
                "An archive can only be loaded before the first micro-batch."
            )
        self.process(
            self.prepare(TableFeed(self.archive, self.log.schema).read(self.spark)),
            batch_id,
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_item_views(events).select("item_id", "epoch_s")

    def process(self, events: DataFrame, batch_id: int) -> None:
        windows = SlidingWindows(self.window_s, self.slide_s)
        ranked_keys_lookup = make_ranked_keys_lookup(
            self.leaderboard, "item_id", windows, batch_id
        )
        spans = self.views.revise(
            compact_spans(event_spans(events, windows), ["item_id"]),
            batch_id,
            ranked_keys_lookup,
        )
        self.leaderboard.append(
            top_n_of_spans(spans, "item_id", windows, self.top_n), batch_id
        )

    def result(self) -> DataFrame:
        return self.leaderboard.read()


@dataclass
class HotItemsSqlJob(StreamJob):
    """Expose the feed as a SQL view, and publish its item leaderboard to the ``changes`` changelog.

    While the job runs, ``view`` (``item_id``, ``behavior``, ``ts``) can be queried as a stream in the same session.
    The job also reads from this view. Spark does not support ranking on streams, so two SQL queries run on each
    micro-batch: one counts new item views and the other ranks the affected windows. Differences from the published
    rankings are appended to the changelog.
    """

    view: str = field(default="item_events", compare=False)
    window_s: int = LAST_HOUR_EVERY_5_MINUTES.size_s
    slide_s: int = LAST_HOUR_EVERY_5_MINUTES.slide_s
    top_n: int = TOP_ITEMS

    log = BEHAVIOR

    def declare_tables(self) -> None:
        self.changes = ChangelogTable(
            self.spark,
            self.path("changes"),
            _LEADERBOARD_SCHEMA,
            extent="window_end_ms",
        )
        self.views = SpanHistory(
            self.spark, self.path("_state/views"), "item_id bigint"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        events, writers = self.typed_stream()
        register_events(events, self.view, ["item_id", "behavior"])
        return {
            "main": self.spark.table(self.view).writeStream.foreachBatch(self.process),
            **writers,
        }

    def process(self, events: DataFrame, batch_id: int) -> None:
        """Publish the ranking changes for one micro-batch of the view. Idempotent."""
        windows = SlidingWindows(self.window_s, self.slide_s)
        ranked_keys_lookup = make_ranked_keys_lookup(
            self.changes, "item_id", windows, batch_id
        )
        spans = self.views.revise(
            view_spans_sql(events, windows), batch_id, ranked_keys_lookup
        )
        with cached(rank_spans_sql(spans, windows, self.top_n)) as rankings:
            changes = retract_changelog(
                self.changes.near(rankings, batch_id, ["window_end_ms"]), rankings
            )
            self.changes.append(
                changes.sortWithinPartitions("is_add", "window_end_ms", "row_num"),
                batch_id,
            )

    def changelog(self) -> DataFrame:
        """Return all additions and retractions in the order they must be applied."""
        return self.changes.entries().orderBy(
            "batch", "is_add", "window_end_ms", "row_num"
        )

    def result(self) -> DataFrame:
        return self.changes.read()


@dataclass
class HotItemsOnCloseJob(MicroBatchJob):
    """Append each window's most viewed items to ``ranks`` once, when the window closes, with no later updates.

    A window closes when any event arrives with a timestamp at or after the window end. Views that arrive after that
    are dropped from the window as late data, even within the same micro-batch.
    """

    window_s: int = LAST_HOUR_EVERY_5_MINUTES.size_s
    slide_s: int = LAST_HOUR_EVERY_5_MINUTES.slide_s
    top_n: int = TOP_ITEMS

    log = BEHAVIOR
    rereads_events = True

    def declare_tables(self) -> None:
        self.ranks = BatchTable(self.spark, self.path("ranks"), _LEADERBOARD_SCHEMA)
        self.open_windows = OpenWindows(
            self.spark, self.path("_state/open_windows"), "item_id", "bigint"
        )
        self.clock = EventClock(self.spark, self.path("_state/clock"))

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select("seq", "item_id", "behavior", "epoch_s")

    def process(self, events: DataFrame, batch_id: int) -> None:
        event_time_s = self.clock.advance(events, batch_id)
        if event_time_s is None:
            return
        windows = SlidingWindows(self.window_s, self.slide_s)
        watermarked_views = filter_item_views(
            with_high_water_mark(events, self.clock.before(batch_id))
        )
        on_time_spans = clip_spans(
            event_spans(watermarked_views, windows),
            first=windows.first_after("high_mark_s"),
        )
        last_closed_window = event_time_s // self.slide_s
        closing_spans = clip_spans(
            self.open_windows.extended_by(on_time_spans, batch_id),
            last=last_closed_window,
        )
        # A view cannot be late for a window that is still open, so these spans need no high-water mark.
        state_spans = self.open_windows.extended_by(
            event_spans(filter_item_views(events), windows), batch_id
        )
        outputs = {
            self.ranks: self._boards(closing_spans),
            self.open_windows: self.open_windows.still_open(
                state_spans, last_closed_window + 1
            ),
        }
        append_all(outputs, batch_id)

    def flush(self, batch_id: int) -> None:
        self.ranks.append(self._boards(self.open_windows.before(batch_id)), batch_id)

    def result(self) -> DataFrame:
        return self.ranks.read()

    def _boards(self, spans: DataFrame) -> DataFrame:
        return top_n_of_spans(
            spans, "item_id", SlidingWindows(self.window_s, self.slide_s), self.top_n
        )
