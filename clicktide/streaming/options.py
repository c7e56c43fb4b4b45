"""Streaming job options and their validation. An option has the same meaning in every job that accepts it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from clicktide.operators.windows import SlidingWindows

OPTION_DESCRIPTIONS = {
    "archive": "stored typed events that precede the feed",
    "behavior_feed": "typed behavior events, which hold the purchases",
    "bits": "size of each window's bitmap",
    "blacklist_output": "another place for the table of warnings",
    "cap": "clicks accepted per user, ad and day",
    "delay_s": "seconds to wait for events that are out of order",
    "destination": "topic to publish to instead of the folder of messages",
    "fails": "consecutive failures that make a streak",
    "gap_s": "most idle seconds within a session",
    "lateness_s": "seconds for which a window that has fired still takes events",
    "log": "the log that the lines belong to",
    "longest_window_s": "most seconds that a window of the statement spans",
    "merge_every": "micro-batches between two merges of small files",
    "min_fails": "fewest failures that make a burst",
    "sketch_lg_size": "binary logarithm of a sketch's size in bytes",
    "slide_s": "seconds between the ends of windows",
    "statement": "Spark SQL that ranks within time windows and returns window_end_ms",
    "strict": "fail on a bad line instead of setting it aside",
    "target_file_bytes": "size of the files that a merge writes",
    "time_zone": "zone of calendar days, and of times that are written as text",
    "top_n": "ranks per window",
    "view": "name of the SQL view of the feed",
    "window_s": "length of a window in seconds",
    "within_s": "the pattern's time limit in seconds",
}

_POSITIVE_OPTIONS = (
    "bits",
    "fails",
    "longest_window_s",
    "merge_every",
    "min_fails",
    "target_file_bytes",
    "top_n",
    "window_s",
)


def validate_options(spark: SparkSession, options: Mapping[str, object]) -> None:
    """Raise on invalid option values before a job persists them or starts a stream."""
    for name, value in options.items():
        min_value = 1 if name in _POSITIVE_OPTIONS else 0
        if isinstance(value, int) and value < min_value:
            raise ValueError(f"{name} must be at least {min_value}, not {value}")
    if "slide_s" in options:
        SlidingWindows(options["window_s"], options["slide_s"])
    if "time_zone" in options:
        spark.sql(
            "SELECT from_utc_timestamp(TIMESTAMP '2000-01-01', ?)",
            [options["time_zone"]],
        ).collect()
