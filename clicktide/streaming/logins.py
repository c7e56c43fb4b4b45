"""Streaming jobs that detect brute-force attacks in the login feed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.analytics.logins import (
    BURST_WITHIN_S,
    PAIR_WITHIN_S,
    SEQUENCE_WITHIN_S,
    STREAK_FAILS,
    STREAK_WITHIN_S,
    login_fail_bursts,
    login_fail_pairs,
    login_fail_sequence,
    login_fail_streaks,
    filter_valid_attempts,
)
from clicktide.functions.predicates import any_of, is_failed_login
from clicktide.operators.lateness import with_high_water_mark
from clicktide.session import cached
from clicktide.sources.logs import LOGINS
from clicktide.streaming.clocks import EventClock
from clicktide.streaming.detection import DetectorJob
from clicktide.streaming.extents import Extent
from clicktide.streaming.job import MicroBatchJob
from clicktide.streaming.tables import BatchTable, StateTable, UpsertTable, append_all

_ATTEMPT_COLUMNS = ("seq", "user_id", "login_state", "epoch_s")
_ATTEMPT_SCHEMA = "seq bigint, user_id bigint, login_state string, epoch_s bigint"
_WARNING_SCHEMA = "seq bigint, user_id bigint, first_fail_s bigint, last_fail_s bigint, warning_msg string"


@dataclass
class LoginFailPairsJob(MicroBatchJob):
    """Append a warning to ``warnings`` as soon as a user has two consecutive failed logins in arrival order.

    The state stores the latest attempt of each user with a failed login. Each batch upserts only the users it contains.
    """

    within_s: int = PAIR_WITHIN_S

    log = LOGINS
    rereads_events = True

    def declare_tables(self) -> None:
        self.warnings = BatchTable(self.spark, self.path("warnings"), _WARNING_SCHEMA)
        self.last_attempts = UpsertTable(
            self.spark, self.path("_state/last_attempts"), _ATTEMPT_SCHEMA, ["user_id"]
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_valid_attempts(events).select(*_ATTEMPT_COLUMNS)

    def process(self, events: DataFrame, batch_id: int) -> None:
        previous_failures = self.last_attempts.before(
            batch_id, events.select("user_id")
        ).filter(is_failed_login())
        attempts = events.selectExpr("*", "1 AS fresh").unionByName(
            previous_failures.selectExpr("*", "0 AS fresh")
        )
        latest_per_user = attempts.groupBy("user_id").agg(
            F.expr("max(struct(fresh, seq, login_state, epoch_s)) AS latest"),
            F.expr("min(fresh) = 0 AS was_failing"),
        )
        state_updates = latest_per_user.select(
            "user_id", "was_failing", "latest.*"
        ).filter(is_failed_login() | F.col("was_failing"))
        outputs = {
            self.warnings: login_fail_pairs(
                attempts, self.within_s, order=("fresh", "seq")
            ),
            self.last_attempts: state_updates,
        }
        append_all(outputs, batch_id)

    def result(self) -> DataFrame:
        return self.warnings.read()


@dataclass
class _LoginDetectorJob(DetectorJob):
    """Base class for detecting patterns in each user's login attempts, in event-time order."""

    log = LOGINS
    keys = ("user_id",)
    event_schema = _ATTEMPT_SCHEMA

    def prepare(self, events: DataFrame) -> DataFrame:
        return filter_valid_attempts(events).select(*_ATTEMPT_COLUMNS)

    def decided_s(self) -> Column:
        return F.col("last_fail_s")


@dataclass
class LoginFailSequenceJob(_LoginDetectorJob):
    """Warn about three consecutive failures within ``within_s`` in event time, reporting the ``seq`` of each."""

    within_s: int = SEQUENCE_WITHIN_S

    finding_id = "first_seq"
    result_schema = (
        "first_seq bigint, second_seq bigint, third_seq bigint, user_id bigint, "
        "first_fail_s bigint, last_fail_s bigint, warning_msg string"
    )

    def detect(self, events: DataFrame) -> DataFrame:
        return login_fail_sequence(events, self.within_s)


@dataclass
class LoginFailStreaksJob(_LoginDetectorJob):
    """Warn about ``fails`` consecutive failures within ``within_s`` in event time, however late they arrive."""

    fails: int = STREAK_FAILS
    within_s: int = STREAK_WITHIN_S

    result_schema = _WARNING_SCHEMA

    def detect(self, events: DataFrame) -> DataFrame:
        return login_fail_streaks(events, self.fails, self.within_s)


@dataclass
class LoginFailBurstsJob(_LoginDetectorJob):
    """Warn about ``min_fails`` failures within ``within_s`` seconds of the first, unless the burst is cancelled."""

    min_fails: int = 2
    within_s: int = BURST_WITHIN_S

    result_schema = "seq bigint, user_id bigint, first_fail_s bigint, last_fail_s bigint, fails bigint, warning_msg string"

    def detect(self, events: DataFrame) -> DataFrame:
        return login_fail_bursts(events, self.min_fails, self.within_s)

    def decided_s(self) -> Column:
        return F.col("first_fail_s") + self.within_s

    def reach_s(
        self, keys: DataFrame, time_ranges: Sequence[Extent], batch_id: int
    ) -> int:
        """Return the seconds of history to reprocess on either side of ``time_ranges``.

        One late failure can shift every burst in a continuous attack, so the margin grows until it contains an
        inactivity gap for every user. A gap longer than ``within_s`` is guaranteed once a user has too few distinct
        active seconds to span the margin.
        """
        margin_s = 64 * (self.within_s + 1)
        while True:
            context_events = self.history.overlapping(
                time_ranges, batch_id, keys, margin_s
            )
            margin_events = context_events.filter(
                ~any_of(F.col("epoch_s").between(*extent) for extent in time_ranges)
            )
            user_activity = margin_events.groupBy("user_id").agg(
                F.count_distinct("epoch_s").alias("seconds")
            )
            max_active_seconds = user_activity.agg(
                F.zeroifnull(F.max("seconds"))
            ).first()[0]
            if (max_active_seconds + 1) * self.within_s < margin_s:
                return margin_s
            margin_s *= 16


@dataclass
class PromptLoginStreaksJob(MicroBatchJob):
    """Append streak warnings to ``warnings`` after a watermark delay of ``delay_s``, without retractions.

    Attempts that are ``delay_s`` or more behind the maximum event time across all users are dropped. Results up to
    that watermark are therefore final, and the state only retains the last few seconds of attempts.
    """

    delay_s: int = 3
    fails: int = STREAK_FAILS
    within_s: int = STREAK_WITHIN_S

    log = LOGINS
    rereads_events = True

    def declare_tables(self) -> None:
        self.warnings = BatchTable(self.spark, self.path("warnings"), _WARNING_SCHEMA)
        self.recent = StateTable(
            self.spark, self.path("_state/recent"), _ATTEMPT_SCHEMA
        )
        self.clock = EventClock(self.spark, self.path("_state/clock"))

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select(*_ATTEMPT_COLUMNS)

    def process(self, events: DataFrame, batch_id: int) -> None:
        event_time_s = self.clock.advance(events, batch_id)
        if event_time_s is None:
            return
        watermarked_events = with_high_water_mark(events, self.clock.before(batch_id))
        on_time_events = watermarked_events.filter(
            F.isnull("high_mark_s") | (F.expr("high_mark_s - epoch_s") < self.delay_s)
        )
        watermark_s = event_time_s - self.delay_s
        with cached(
            filter_valid_attempts(on_time_events)
            .select(*_ATTEMPT_COLUMNS)
            .unionByName(self.recent.before(batch_id))
        ) as attempts:
            outputs = {
                self.warnings: self._new_streaks(
                    attempts.filter(F.col("epoch_s") <= watermark_s), batch_id
                ),
                self.recent: attempts.filter(
                    F.col("epoch_s") > watermark_s - self.within_s
                ),
            }
            append_all(outputs, batch_id)

    def flush(self, batch_id: int) -> None:
        self.warnings.append(
            self._new_streaks(self.recent.before(batch_id), batch_id), batch_id
        )

    def result(self) -> DataFrame:
        return self.warnings.read()

    def _new_streaks(self, finalized_attempts: DataFrame, batch_id: int) -> DataFrame:
        """Return the streaks in ``finalized_attempts``, excluding those already emitted by an earlier batch."""
        streaks = login_fail_streaks(finalized_attempts, self.fails, self.within_s)
        previous_time_s = self.clock.before(batch_id)
        return (
            streaks
            if previous_time_s is None
            else streaks.filter(F.col("last_fail_s") > previous_time_s - self.delay_s)
        )
