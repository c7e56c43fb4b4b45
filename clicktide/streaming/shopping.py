"""Streaming jobs for sessionization and abandoned cart detection over the behavior feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.analytics.shopping import (
    CHECKOUT_WITHIN_S,
    SESSION_GAP_S,
    USER_ITEM_KEYS,
    abandoned_carts,
    filter_cart_and_purchase_events,
    merge_sessions,
    session_fragments,
)
from clicktide.functions.predicates import all_not_null
from clicktide.operators.changelog import retract_changelog
from clicktide.sources.logs import BEHAVIOR
from clicktide.streaming.detection import DetectorJob
from clicktide.streaming.job import MicroBatchJob
from clicktide.streaming.tables import ChangelogTable


@dataclass
class VisitorSessionsJob(MicroBatchJob):
    """Maintain each user's sessions, including open ones, in the ``sessions`` changelog.

    When an event extends a session or a late event merges two, the old rows are retracted and the new row is added.
    """

    gap_s: int = SESSION_GAP_S

    log = BEHAVIOR

    def declare_tables(self) -> None:
        schema = "user_id bigint, start_s bigint, end_s bigint, events bigint, page_views bigint, purchases bigint"
        self.sessions = ChangelogTable(
            self.spark, self.path("sessions"), schema, extent=("start_s", "end_s")
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(all_not_null("user_id", "epoch_s")).select(
            "user_id", "behavior", "epoch_s"
        )

    def process(self, events: DataFrame, batch_id: int) -> None:
        event_intervals = events.selectExpr(
            "user_id", "epoch_s AS start_s", "epoch_s AS end_s"
        )
        candidate_sessions = self.sessions.near(
            event_intervals, batch_id, ["user_id"], reach=self.gap_s
        )
        merged_sessions = merge_sessions(
            session_fragments(events, self.gap_s).unionByName(candidate_sessions),
            self.gap_s,
        )
        self.sessions.append(
            retract_changelog(candidate_sessions, merged_sessions), batch_id
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


@dataclass
class AbandonedCartsJob(DetectorJob):
    """Report items that are added to a cart but not purchased within ``within_s``."""

    within_s: int = CHECKOUT_WITHIN_S

    log = BEHAVIOR
    keys = USER_ITEM_KEYS
    event_schema = (
        "seq bigint, user_id bigint, item_id bigint, behavior string, epoch_s bigint"
    )
    result_schema = "seq bigint, user_id bigint, item_id bigint, cart_s bigint"

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_cart_and_purchase_events(events)

    def detect(self, events: DataFrame) -> DataFrame:
        return abandoned_carts(events, self.within_s)

    def decided_s(self) -> Column:
        return F.col("cart_s") + self.within_s
