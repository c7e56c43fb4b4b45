"""Top-N ranking per group and text formatting of leaderboards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.functions.time import floor_div, format_local_time

_NUM_SALTS = 256

# The separator line above and below a report, and the fractional-second suffix of its window end timestamp.
REPORT_SEPARATOR = "=" * 42
REPORT_FRACTION_SUFFIX = ".0"


@dataclass(frozen=True)
class ReportLabels:
    """The labels printed before the window end, each key and each count."""

    window_end: str
    key: str
    count: str


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group in a total order, numbered from 1 in ``row_num``.

    Spark limits every group to ``n`` rows before the shuffle, so a hot group is never sent whole to one task. That
    optimization only applies up to a configured threshold; for larger ``n``, a salted first pass applies the limit.
    """
    if n < 0:
        raise ValueError("n must not be negative")

    def filter_top_n(
        candidates: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return candidates.withColumn("row_num", rank).filter(F.col("row_num") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_n(df, [*groups, F.pmod(F.xxhash64(*df.columns), _NUM_SALTS)])
    return filter_top_n(df, groups).withColumn("row_num", F.col("row_num").cast("long"))


def top_n_per_window(
    counts: DataFrame,
    key: str,
    n: int,
    measure: str = "cnt",
    groups: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` rows per window by descending ``measure``, breaking ties by ascending ``key``.

    If ``groups`` is given, each group is ranked separately within every window.
    """
    group_cols = ["window_end_ms", *groups]
    ranked = top_n_per_group(counts, group_cols, [F.desc(measure), F.asc(key)], n)
    return ranked.select(
        *group_cols,
        "row_num",
        key,
        *(col for col in counts.columns if col not in (*group_cols, key)),
    )


def format_leaderboard_report(
    ranked: DataFrame, key: str, labels: ReportLabels, time_zone: str = "UTC"
) -> DataFrame:
    """Render each window of a ranked table as one block of text, with a line per rank."""
    line = F.format_string(
        "NO %s: %s%s %s%s\n",
        "row_num",
        F.lit(labels.key),
        F.col(key).cast("string"),
        F.lit(labels.count),
        "cnt",
    )
    lines = F.sort_array(F.collect_list(F.struct("row_num", line.alias("text"))))[
        "text"
    ]
    window_end = format_local_time(floor_div("window_end_ms", 1000), time_zone)
    report = F.concat(
        F.lit(f"{REPORT_SEPARATOR}\n{labels.window_end}"),
        window_end,
        F.lit(f"{REPORT_FRACTION_SUFFIX}\n"),
        F.array_join(lines, ""),
        F.lit(f"{REPORT_SEPARATOR}\n\n"),
    )
    return ranked.groupBy("window_end_ms").agg(report.alias("report"))
