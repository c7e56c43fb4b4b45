"""Event-time progress tracking across micro-batches."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.functions.time import HOUR_S, LAST_SECOND, floor_div
from clicktide.streaming.tables import BatchMarkers

_MAX_CANDIDATE_TIMES = 64
_BULK_SHARE = 0.95


class EventClock:
    """Track the maximum event time that a job has seen."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._marks = BatchMarkers(spark, path)

    def before(self, batch_id: int) -> int | None:
        """Return the maximum event time before a batch, or ``None`` if no timestamp has been seen."""
        return next(iter(self._marks.before(batch_id)), None)

    def advance(self, events: DataFrame, batch_id: int) -> int | None:
        """Persist and return the maximum event time after a batch."""
        max_time_s = events.agg(
            F.greatest(F.max("epoch_s"), F.lit(self.before(batch_id)))
        ).first()[0]
        if max_time_s is not None:
            self._marks.put(batch_id, max_time_s)
        return max_time_s


class ConfirmedClock:
    """Track the maximum event time that is confirmed by a distinct timestamp at most ``within_s`` earlier.

    A single outlier timestamp cannot advance the clock, even if duplicated. Neither can a cluster of outliers that
    makes up less than 5% of its batch. After a real gap in traffic, the clock advances with a batch's second event
    past the gap. Until a timestamp is confirmed, it falls back to the earliest candidate timestamp.
    """

    def __init__(self, spark: SparkSession, path: str, within_s: int = HOUR_S) -> None:
        self._marks = BatchMarkers(spark, path)
        self._within_s = within_s

    def advance(self, events: DataFrame, batch_id: int) -> int | None:
        """Persist and return the clock value after a batch, or ``None`` if no timestamp has been seen."""
        # Each batch stores its latest timestamp, which the next batch may confirm, and the confirmed time, if any.
        prior_state = self._marks.before(batch_id)
        timestamps = events.select("epoch_s").dropna()
        latest_times = _get_latest_event_times(timestamps)
        if latest_times and (
            len(prior_state) < 2 or latest_times[0] - prior_state[1] > self._within_s
        ):
            if (cutoff_s := self._end_of_bulk(timestamps)) < latest_times[0]:
                latest_times = _get_latest_event_times(
                    timestamps.filter(F.col("epoch_s") <= cutoff_s)
                )
        if not (candidates := sorted({*prior_state, *latest_times})):
            return None
        confirmed_times = [
            later
            for earlier, later in pairwise(candidates)
            if later - earlier <= self._within_s
        ]
        latest_confirmed = sorted([*prior_state[1:], *confirmed_times])[-1:]
        self._marks.put(batch_id, (latest_times or prior_state)[0], *latest_confirmed)
        return (latest_confirmed or candidates)[0]

    def _end_of_bulk(self, timestamps: DataFrame) -> float:
        """The last second before the first stretch of ``within_s`` that follows most of the events and holds none."""
        # Clamping bounds the number of distinct buckets, which determines the memory usage of both aggregates.
        clamped = timestamps.select(
            F.greatest(F.least("epoch_s", F.lit(LAST_SECOND)), F.lit(0)).alias(
                "epoch_s"
            )
        )
        summary = clamped.select(
            floor_div("epoch_s", self._within_s).alias("stretch")
        ).selectExpr(
            f"percentile_disc({_BULK_SHARE}) WITHIN GROUP (ORDER BY stretch) AS bulk",
            "collect_set(stretch) AS busy",
        )
        gaps_sql = "array_except(transform(busy, stretch -> stretch + 1), busy)"
        gap_start_s = (
            summary.selectExpr(
                f"array_min(filter({gaps_sql}, stretch -> stretch > bulk))"
            ).first()[0]
            * self._within_s
        )
        return gap_start_s - 1 if gap_start_s <= LAST_SECOND else math.inf


def _get_latest_event_times(timestamps: DataFrame) -> list[int]:
    return [
        row.epoch_s
        for row in timestamps.distinct()
        .orderBy(F.desc("epoch_s"))
        .take(_MAX_CANDIDATE_TIMES)
    ]
