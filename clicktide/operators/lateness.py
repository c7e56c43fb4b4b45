"""Per-row watermarks, which make late-data handling independent of micro-batch boundaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.time import MINUTE_S
from clicktide.operators.ordered import ARRIVAL_ORDER, RowOrder, preceding_max
from clicktide.operators.windows import SlidingWindows, clip_spans, event_spans


def with_high_water_mark(events: DataFrame, initial_s: int | None = None) -> DataFrame:
    """Drop events without a timestamp and add ``high_mark_s``, the maximum event time of rows with a smaller ``seq``.

    ``initial_s`` is the maximum event time seen before these rows. Without it the first row's high-water mark is null.
    """
    valid_events = events.filter(F.isnotnull("epoch_s"))
    with_max = RowOrder.of(valid_events, (), ARRIVAL_ORDER).running(
        valid_events, high_mark_s=preceding_max("epoch_s")
    )
    return with_max.withColumn(
        "high_mark_s", F.greatest("high_mark_s", F.lit(initial_s))
    )


@dataclass(frozen=True)
class LatenessPolicy:
    """Watermark delay and allowed lateness for sliding windows over rows with a ``high_mark_s`` column.

    The watermark lags the high-water mark by ``delay_s``. A window *fires* when the watermark reaches its end, accepts
    late events for another ``lateness_s`` and then *expires*.
    """

    windows: SlidingWindows
    delay_s: int = 1
    lateness_s: int = MINUTE_S

    def __post_init__(self) -> None:
        if self.delay_s < 0 or self.lateness_s < 0:
            raise ValueError("delay and lateness must not be negative")

    def watermark_s(self) -> Column:
        """Return the watermark at the time the row arrived."""
        return F.col("high_mark_s") - self.delay_s

    def first_unfired(self) -> Column:
        """Return the first window that had not fired when the row arrived."""
        return self.windows.first_after(self.watermark_s())

    def first_unexpired(self) -> Column:
        """Return the first window that had not expired when the row arrived."""
        return self.windows.first_after(self.watermark_s() - self.lateness_s)

    def last_expired_at(self, high_mark_s: int) -> int:
        """Return the last window that has expired once event time reaches ``high_mark_s``."""
        return (high_mark_s - self.delay_s - self.lateness_s) // self.windows.slide_s

    def is_too_late(self) -> Column:
        """Return whether every window containing the row had expired when it arrived."""
        return self.windows.last_holding("epoch_s") < self.first_unexpired()

    def on_time_spans(self, events: DataFrame) -> DataFrame:
        """Return each event's span of windows that had not fired when it arrived."""
        return clip_spans(event_spans(events, self.windows), first=self.first_unfired())

    def late_spans(self, events: DataFrame) -> DataFrame:
        """Return each event's span of windows that had fired but not expired when it arrived."""
        spans = event_spans(events.filter(F.isnotnull("high_mark_s")), self.windows)
        return clip_spans(
            spans, first=self.first_unexpired(), last=self.first_unfired() - 1
        )

    def accepted_spans(self, events: DataFrame) -> DataFrame:
        """Return both on-time and late spans in a single pass. ``late_cnt`` is 1 for late spans and 0 otherwise."""
        accepted = clip_spans(
            event_spans(events, self.windows), first=self.first_unexpired()
        )
        exploded = accepted.withColumn("late_cnt", F.explode(F.expr("array(0L, 1L)")))
        first_on_time = F.coalesce(self.first_unfired(), "first_window")
        is_late = F.col("late_cnt") == 1
        return clip_spans(
            exploded,
            first=F.when(~is_late, first_on_time),
            last=F.when(is_late, first_on_time - 1),
        )
