"""State and output tables for sliding-window jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.operators.ranking import ReportLabels, format_leaderboard_report
from clicktide.operators.windows import (
    SPAN_SCHEMA,
    SlidingWindows,
    clip_spans,
    compact_spans,
    event_spans,
    sum_per_window,
)
from clicktide.streaming.extents import Extent
from clicktide.streaming.tables import BatchTable, StateTable, UpsertTable

RankedKeysLookup = Callable[[Sequence[Extent]], DataFrame]


def make_ranked_keys_lookup(
    rankings: BatchTable, key: str, windows: SlidingWindows, batch_id: int
) -> RankedKeysLookup:
    """Return a function that looks up the keys ranked in the given window ranges before ``batch_id``."""
    slide_ms = windows.slide_s * 1000
    return lambda ranges: rankings.overlapping(
        [Extent(a * slide_ms, b * slide_ms) for a, b in ranges], batch_id
    ).select(key)


class SpanHistory(BatchTable):
    """Pre-aggregated spans from all batches, for windows that allow unbounded lateness. Stored entirely on disk."""

    def __init__(self, spark: SparkSession, path: str, extra_schema: str) -> None:
        super().__init__(
            spark,
            path,
            f"{extra_schema}, {SPAN_SCHEMA}",
            extent=("first_window", "last_window"),
        )

    def revise(
        self,
        spans: DataFrame,
        batch_id: int,
        get_ranked_keys: RankedKeysLookup | None = None,
    ) -> DataFrame:
        """Append a batch's spans and return all spans in the affected window ranges, with ``fresh`` = 1 on new ones.

        Counts never decrease, so re-ranking needs only the keys in this batch and those already on the leaderboards.
        If given, ``get_ranked_keys`` returns the latter for the affected ranges, and all other keys are filtered out.
        """
        self.append(spans, batch_id)
        new_spans = self.batch(batch_id).withColumn("fresh", F.lit(1))
        if not (
            ranges := (
                self.extents_of(batch_id) if self.has_rows_before(batch_id) else []
            )
        ):
            return new_spans
        keys = None
        if get_ranked_keys:
            ranked_keys = get_ranked_keys(ranges)
            keys = ranked_keys.union(new_spans.select(*ranked_keys.columns))
        stored = self.overlapping(ranges, batch_id, keys).withColumn(
            "run", F.explode(F.lit(list(map(list, ranges))))
        )
        clipped_spans = clip_spans(stored, F.col("run")[0], F.col("run")[1]).drop("run")
        return new_spans.unionByName(clipped_spans.withColumn("fresh", F.lit(0)))

    def revised_counts(
        self,
        events: DataFrame,
        keys: Sequence[str],
        windows: SlidingWindows,
        batch_id: int,
    ) -> DataFrame:
        """Add a batch of events and return the updated total for each affected key and window."""
        spans = self.revise(compact_spans(event_spans(events, windows), keys), batch_id)
        return sum_per_window(spans, keys, windows, ["fresh", "cnt"]).drop("fresh")


class OpenWindows(StateTable):
    """State holding the spans of windows that can still change. Closed windows are evicted."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        key_type: str,
        weights: Sequence[str] = ("cnt",),
    ) -> None:
        span_schema = ", ".join(
            f"{name} bigint" for name in ("first_window", "last_window", *weights)
        )
        super().__init__(spark, path, f"{key} {key_type}, {span_schema}")
        self._key, self._weights = key, list(weights)

    def extended_by(self, spans: DataFrame, batch_id: int) -> DataFrame:
        """Union a batch's spans (``fresh`` = 1) with the previous state (``fresh`` = 0)."""
        state = self.before(batch_id)
        return spans.selectExpr(*state.columns, "1 AS fresh").unionByName(
            state.selectExpr("*", "0 AS fresh")
        )

    def still_open(self, spans: DataFrame, first_open_window: int) -> DataFrame:
        """Return the state for the next batch: compacted spans from ``first_open_window`` onward."""
        return compact_spans(
            clip_spans(spans, first=first_open_window), [self._key], self._weights
        )


class Leaderboard(UpsertTable):
    """Per-window leaderboards in ``ranks``, formatted as text in ``reports``. An update replaces a window's ranking."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        key: str,
        key_type: str,
        labels: ReportLabels,
    ) -> None:
        schema = f"window_end_ms bigint, row_num bigint, {key} {key_type}, cnt bigint"
        super().__init__(
            spark,
            f"{output}/ranks",
            schema,
            ["window_end_ms", "row_num"],
            extent="window_end_ms",
        )
        self.reports = UpsertTable(
            spark,
            f"{output}/reports",
            "window_end_ms bigint, report string",
            ["window_end_ms"],
        )
        self._key, self._labels = key, labels

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Upsert complete leaderboards and their reports. Counts never decrease, so every old rank is replaced."""
        super().append(df, batch_id)
        self.reports.append(
            format_leaderboard_report(self.batch(batch_id), self._key, self._labels),
            batch_id,
        )
