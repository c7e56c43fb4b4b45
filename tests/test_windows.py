"""Test window counts and rankings against a brute-force reference that assigns each event to all its windows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clicktide.functions.time import format_local_time
from clicktide.operators import windows as windows_module
from clicktide.operators.ranking import (
    ReportLabels,
    top_n_per_group,
    format_leaderboard_report,
)
from clicktide.operators.windows import (
    SlidingWindows,
    distinct_spans,
    event_spans,
    sliding_counts,
    top_n_of_spans,
    tumbling_counts,
    sum_per_window,
)
from tests.support import to_multiset, create_dataframe, shuffled_rows

SCHEMA = "key int, member int, epoch_s bigint"
WINDOW_SPECS = [
    SlidingWindows(10, 10),
    SlidingWindows(60, 5),
    SlidingWindows(17, 5),
    SlidingWindows(120, 1),
    SlidingWindows(211, 3),
]

_rng = random.Random(3)
EVENTS = [
    (
        int(_rng.expovariate(0.4)),
        _rng.choice([None, 1, 2, 3, 4]),
        _rng.randint(-300, 300),
    )
    for _ in range(500)
]
EVENTS += [(1, 1, None), (1, 1, 9_999_999_999), *EVENTS[:20]]


def assign_to_windows(windows, events=EVENTS):
    for key, member, time in events:
        if time is not None:
            ends = [
                end
                for end in range(time + 1, time + windows.size_s + 1)
                if end % windows.slide_s == 0
            ]
            yield from ((key, end * 1000, member) for end in ends)


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_sliding_counts(spark, windows):
    counts = Counter((key, end) for key, end, _ in assign_to_windows(windows))
    result = sliding_counts(create_dataframe(spark, SCHEMA, EVENTS), ["key"], windows)
    assert to_multiset(result) == to_multiset(
        (*group, count) for group, count in counts.items()
    )


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_distinct_counts(spark, windows):
    counts = Counter(
        (key, end)
        for key, end, member in set(assign_to_windows(windows))
        if member is not None
    )
    spans = distinct_spans(
        create_dataframe(spark, SCHEMA, EVENTS), ["key"], "member", windows
    )
    assert to_multiset(sum_per_window(spans, ["key"], windows)) == to_multiset(
        (*group, count) for group, count in counts.items()
    )


@pytest.mark.parametrize("rows", [10_000, 60_000])
def test_distinct_spans_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(windows_module, "_SPANS_PER_TASK", 1000)
    events = spark.range(rows).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id AS member", "id % 60 AS epoch_s"
    )
    spans = distinct_spans(events, ["key"], "member", SlidingWindows(60, 5)).withColumn(
        "task", F.spark_partition_id()
    )
    task_stats = (
        spans.groupBy("task")
        .agg(F.count("*"), F.expr("sum(last_window - first_window + 1)"))
        .collect()
    )
    assert max(span_count for _, span_count, _ in task_stats) < 1200
    assert sum(window_count for _, _, window_count in task_stats) == 12 * rows


def test_distinct_spans_are_shuffled_once_then_partially_aggregated(spark):
    events = spark.range(20_000).selectExpr(
        "if(id % 5 = 0, 0, id % 500) AS key", "id AS member", "id % 59 AS epoch_s"
    )
    windows = SlidingWindows(60, 5)
    with shuffled_rows(spark) as stages:
        sum_per_window(
            distinct_spans(events, ["key"], "member", windows), ["key"], windows
        ).collect()
    assert sum(map(sum, stages)) < 1.1 * 20_000


@pytest.mark.parametrize("listed", [4, 10_000])
@pytest.mark.parametrize(
    "windows", [SlidingWindows(60, 5), SlidingWindows(17, 5)], ids=str
)
def test_distinct_counts_with_skewed_null_and_duplicate_keys(
    spark, monkeypatch, windows, listed
):
    monkeypatch.setattr(windows_module, "_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(windows_module, "_MAX_BUSY_HASHES", listed)
    hot_member_events = [
        (key, 1, time)
        for key in (None, 1)
        for time in range(-200, 200)
        if time % 150 < 70
    ]
    hot_key_events = [
        (key, member, member % 97) for key in (None, 2) for member in range(200)
    ]
    events = [
        *EVENTS,
        *hot_member_events,
        *hot_key_events,
        *hot_key_events[::3],
        (None, None, 0),
        (None, 1, None),
    ]
    distinct_assignments = set(assign_to_windows(windows, events))
    counts = Counter(
        (key, end) for key, end, member in distinct_assignments if member is not None
    )
    spans = distinct_spans(
        create_dataframe(spark, SCHEMA, events), ["key"], "member", windows
    )
    assert to_multiset(sum_per_window(spans, ["key"], windows)) == to_multiset(
        (*group, count) for group, count in counts.items()
    )


@pytest.mark.parametrize("keys", [[], ["key"]], ids=str)
def test_distinct_spans_is_empty_for_empty_input(spark, keys):
    assert (
        distinct_spans(
            create_dataframe(spark, SCHEMA, []), keys, "member", SlidingWindows(60, 5)
        ).collect()
        == []
    )


@pytest.mark.parametrize("floors", [1, 100_000])
@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_top_n_with_low_and_high_broadcast_limits(spark, monkeypatch, windows, floors):
    monkeypatch.setattr(windows_module, "_MAX_BROADCAST_FLOORS", floors)
    counts_by_window = defaultdict(Counter)
    for key, end, _ in assign_to_windows(windows):
        counts_by_window[end][key] += 1
    expected = [
        (end, rank, key, count)
        for end, counts in counts_by_window.items()
        for rank, (key, count) in enumerate(
            sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:2], start=1
        )
    ]
    assert to_multiset(
        top_n_of_spans(
            event_spans(create_dataframe(spark, SCHEMA, EVENTS), windows),
            "key",
            windows,
            2,
        )
    ) == to_multiset(expected)


def test_event_on_hour_boundary_belongs_to_next_window(spark):
    events = create_dataframe(
        spark, "epoch_s bigint", [(-1,), (3599,), (3600,), (None,)]
    )
    assert to_multiset(tumbling_counts(events)) == to_multiset(
        [(0, 1), (3_600_000, 1), (7_200_000, 1)]
    )


@pytest.mark.parametrize(("size_s", "slide_s"), [(10, 0), (10, 11), (-5, -5)])
def test_rejects_invalid_window_specs(size_s, slide_s):
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(size_s, slide_s)


def test_top_n_per_group_above_spark_window_group_limit_threshold(spark):
    result = top_n_per_group(
        spark.range(9000).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [F.desc("id")],
        1500,
    )
    assert to_multiset(result) == to_multiset(
        (row_id % 2, row_id, (8999 - row_id) // 2 + 1) for row_id in range(6000, 9000)
    )


def test_format_local_time_ignores_session_time_zone_dst_gap(spark, configure):
    configure("spark.sql.session.timeZone", "Europe/Berlin")
    assert (
        spark.range(1_743_301_800, 1_743_301_801)
        .select(format_local_time("id"))
        .first()[0]
        == "2025-03-30 02:30:00"
    )


def test_report_uses_configured_labels_and_time_zone_and_sorts_by_rank(spark):
    entries = [(0, rank, f"/{rank}%s", 20 - rank) for rank in range(11, 0, -1)]
    ranked = create_dataframe(
        spark, "window_end_ms bigint, row_num bigint, url string, cnt bigint", entries
    )
    (row,) = format_leaderboard_report(
        ranked, "url", ReportLabels("until ", "page ", "hits "), "+08:00"
    ).collect()
    lines = [f"NO {rank}: page /{rank}%s hits {20 - rank}" for rank in range(1, 12)]
    assert row.report.split("\n") == [
        "=" * 42,
        "until 1970-01-01 08:00:00.0",
        *lines,
        "=" * 42,
        "",
        "",
    ]
