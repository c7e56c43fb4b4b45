"""Event-time pattern detection on out-of-order streams with unbounded lateness."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.changelog import apply_changelog, to_changelog, net_changes
from clicktide.operators.joins import union_all
from clicktide.session import cached
from clicktide.streaming.clocks import ConfirmedClock
from clicktide.streaming.extents import Extent
from clicktide.streaming.job import FINAL_BATCH, MicroBatchJob
from clicktide.streaming.tables import (
    BatchTable,
    StateTable,
    ChangelogTable,
    append_all,
)


@dataclass
class DetectorJob(MicroBatchJob):
    """Append each match from a batch detector to ``results`` once, and any later revisions to ``corrections``.

    A micro-batch can only affect matches for its own keys and near its own event times. The detector runs on that
    range of stored events with and without the batch, and the two results are diffed. A match is buffered until event
    time is ``delay_s`` past its decision time, so slightly out-of-order events cause no corrections. Later events are
    still processed: the ``corrections`` changelog then retracts or replaces the published match.
    """

    within_s: int
    delay_s: int = 3

    keys: ClassVar[tuple[str, ...]]
    event_schema: ClassVar[str]
    result_schema: ClassVar[str]
    # The arrival sequence column that identifies a match.
    finding_id: ClassVar[str] = "seq"

    @abstractmethod
    def detect(self, events: DataFrame) -> DataFrame:
        """Return the distinct pattern matches in the prepared events."""

    @abstractmethod
    def decided_s(self) -> Column:
        """Return a match's decision time: the event time after which only late events can change it."""

    def reach_s(
        self, keys: DataFrame, time_ranges: Sequence[Extent], batch_id: int
    ) -> int:
        """Return how many seconds of history to read for ``keys`` on either side of the batch's ``time_ranges``."""
        return self.within_s

    def declare_tables(self) -> None:
        self.results = BatchTable(
            self.spark, self.path("results"), self.result_schema, extent=self.finding_id
        )
        self.corrections = ChangelogTable(
            self.spark, self.path("corrections"), self.result_schema, self.finding_id
        )
        self.waiting = StateTable(
            self.spark, self.path("_state/waiting"), self.corrections.schema
        )
        self.history = BatchTable(
            self.spark, self.path("_state/events"), self.event_schema, extent="epoch_s"
        )
        self.clock = ConfirmedClock(self.spark, self.path("_state/clock"))

    def process(self, events: DataFrame, batch_id: int) -> None:
        self.history.append(events, batch_id)
        event_time_s = self.clock.advance(self.history.batch(batch_id), batch_id)
        if event_time_s is None:
            return
        is_ready = self.decided_s() < F.lit(event_time_s - self.delay_s)
        with cached(self._unpublished_changes(batch_id)) as changes:
            outputs = self._sorted_out(changes.filter(is_ready), batch_id)
            append_all(outputs | {self.waiting: changes.filter(~is_ready)}, batch_id)

    def flush(self, batch_id: int) -> None:
        append_all(self._sorted_out(self.waiting.before(batch_id), batch_id), batch_id)

    def result(self) -> DataFrame:
        """Return the published matches with all corrections applied."""
        if not self.corrections.has_rows_before(FINAL_BATCH + 1):
            return self.results.read()
        return apply_changelog(
            to_changelog(self.results.read(), True).union(
                self.corrections.entries().drop("batch")
            )
        )

    def _sorted_out(
        self, changes: DataFrame, batch_id: int
    ) -> dict[BatchTable, DataFrame]:
        """Route each change to ``corrections`` if its match was already published, otherwise to ``results``."""
        if not self.results.has_rows_before(batch_id):
            return {self.results: changes}
        published = self.results.near(changes, batch_id, [self.finding_id])
        return {
            self.results: changes.join(published, self.finding_id, "left_anti"),
            self.corrections: changes.join(published, self.finding_id, "left_semi"),
        }

    def _unpublished_changes(self, batch_id: int) -> DataFrame:
        new_events = self.history.batch(batch_id)
        if not self.history.has_rows_before(batch_id):
            return to_changelog(self.detect(new_events), True)
        keys = new_events.select(*self.keys)
        time_ranges = self.history.extents_of(batch_id)
        prior_events = self.history.overlapping(
            time_ranges, batch_id, keys, self.reach_s(keys, time_ranges, batch_id)
        )
        # Matches at the range boundaries may be wrong, but they are identical in both runs and cancel out.
        retractions = to_changelog(self.detect(prior_events), False)
        additions = to_changelog(
            self.detect(prior_events.unionByName(new_events)), True
        )
        return net_changes(
            union_all([self.waiting.before(batch_id), retractions, additions])
        )
