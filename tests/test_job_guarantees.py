"""Tests for streaming job guarantees on any input: no data loss, no duplicates, and incremental state updates.

All input records are synthetic.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clicktide.catalog import JOBS
from clicktide.sources.feeds import TableFeed, decode_records
from clicktide.sources.logs import LOGINS, ORDERS
from clicktide.streaming.tables import BatchTable
from tests.rig import StreamingJobHarness, make_access_log_line
from tests.support import to_multiset, shuffled_rows, write_parquet

DAY_S = 86_400
RECORDS_SCHEMA = "partition int, offset bigint, millis bigint, value string"


@dataclass
class FileBackedTopic:
    """A fake Kafka topic that streams records from a directory instead of a broker."""

    path: str

    def stream(self, spark):
        records_df = TableFeed(self.path, RECORDS_SCHEMA).stream(spark)
        return decode_records(
            records_df.withColumn("timestamp", F.timestamp_millis("millis"))
        )


def test_file_older_than_one_year_is_ingested_after_restart(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "ingest", log=LOGINS)
    harness.drop("1,a,fail,5")
    os.utime(harness.inbox / "0.log")
    harness.new_job().run()
    job = harness.deliver("2,a,fail,6")
    assert to_multiset(job.result().select("user_id")) == to_multiset([(1,), (2,)])
    with pytest.raises(RuntimeError, match="cannot continue"):
        replace(job, log=ORDERS).run()


@pytest.mark.parametrize(
    ("name", "line"),
    [
        ("hot-items-on-close", lambda epoch_s: f"1,7,1,pv,{epoch_s}"),
        ("hot-pages", lambda epoch_s: make_access_log_line(epoch_s, "/")),
    ],
)
def test_skewed_topic_partitions_do_not_make_on_time_events_late(
    spark, tmp_path, name, line
):
    records = [
        (int(s % 4 > 0), s + 10**6 * (s % 4 == 0), s * 1000, line(s))
        for s in range(1200)
    ]
    write_parquet(tmp_path / "topic" / "0.parquet", RECORDS_SCHEMA, records)
    job = JOBS[name](
        spark,
        FileBackedTopic(f"{tmp_path}/topic"),
        f"{tmp_path}/out",
        window_s=60,
        slide_s=60,
    ).finish()
    assert to_multiset(job.result().select("window_end_ms", "cnt")) == to_multiset(
        (60_000 * n, 60) for n in range(1, 21)
    )


def test_redelivered_record_is_deduplicated(spark, tmp_path):
    for file_index, records in enumerate(
        [[(0, 1, 5, "a"), (1, 1, 5, "a")], [(0, 1, 5, "a"), (0, 2, 6, "b")]]
    ):
        write_parquet(
            tmp_path / "topic" / f"{file_index}.parquet", RECORDS_SCHEMA, records
        )
        job = JOBS["land-messages"](
            spark, FileBackedTopic(f"{tmp_path}/topic"), f"{tmp_path}/out"
        ).run()
    assert to_multiset(job.result().select("line")) == to_multiset(
        [("a",), ("a",), ("b",)]
    )


@pytest.mark.parametrize(
    ("name", "punctual", "late", "final"),
    [
        ("login-fail-bursts", [10, 11], ["1,a,fail,8", "1,a,success,9"], [(10, 11)]),
        ("login-fail-streaks", [10, 11, 12], ["1,a,fail,11"], [(10, 11), (11, 12)]),
    ],
)
def test_warning_is_published_exactly_once_despite_late_events(
    spark, tmp_path, name, punctual, late, final
):
    harness = StreamingJobHarness(spark, tmp_path, name)
    assert (
        harness.deliver(
            *(f"1,a,fail,{epoch_s}" for epoch_s in punctual), "2,a,success,100"
        )
        .results.read()
        .count()
        == 1
    )
    for line in late:
        job = harness.deliver(line)
    assert set(to_multiset(job.finish().results.read().select("seq")).values()) == {1}
    assert to_multiset(
        job.result().select("first_fail_s", "last_fail_s")
    ) == to_multiset(final)


def test_outlier_timestamps_do_not_time_out_new_orders(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "order-pay-timeout")
    harness.drop("9,create,,9999999999", "9,create,,9999999999")
    assert harness.deliver("1,create,,100").result().isEmpty()
    job = harness.deliver("1,pay,a,110").finish()
    assert to_multiset(
        job.results.read().select("order_id", "result_state")
    ) == to_multiset([(1, "paid"), *[(9, "timeout")] * 2])


def test_live_leaderboard_ignores_outlier_timestamp_but_advances_after_confirmed_gap(
    spark, tmp_path
):
    harness = StreamingJobHarness(
        spark, tmp_path, "live-items", window_s=60, slide_s=60
    )
    harness.drop("1,7,1,pv,5", "1,7,1,pv,6")
    harness.drop("1,9,1,pv,9999999998")
    assert to_multiset(harness.deliver("1,7,1,pv,7").latest()) == to_multiset(
        [(7, 60_000, 1, 7, 3)]
    )
    leaderboard_df = harness.deliver(
        "1,9,1,pv,9999999997", "1,9,1,pv,9999999999"
    ).latest()
    assert to_multiset(leaderboard_df.select("item_id", "cnt")) == to_multiset([(9, 3)])


def test_run_retains_one_state_version_and_lists_superseded_versions(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "hot-items-on-close", window_s=60, slide_s=60
    )
    for minute in range(3):
        harness.drop(f"1,7,1,pv,{60 * minute}")
    state_dir = Path(harness.new_job().run().open_windows.path)
    assert [path.name for path in state_dir.iterdir()] == ["batch=2"]
    harness.drop("1,7,1,pv,180")
    job = harness.new_job().finish()
    assert job.superseded_folders() == [f"{state_dir}/batch=2"]
    assert {path.parent.name for path in state_dir.rglob("*.parquet")} == {
        "batch=2"
    } and job.open_windows.read().isEmpty()
    assert job.finish().result().count() == 4


@pytest.mark.parametrize(
    ("name", "line"),
    [
        ("unique-visitors", "{},1,1,pv,10"),
        ("bitmap-visitors", "{},1,1,pv,10"),
        ("hot-items", "1,{},1,pv,10"),
        ("hot-items-sql", "1,{},1,pv,10"),
        ("ad-clicks-by-province", "{},1,p,c,10"),
        ("login-fail-pairs", "{},a,fail,10"),
    ],
)
def test_small_batch_after_large_batch_shuffles_and_writes_only_affected_keys(
    spark, tmp_path, name, line
):
    harness = StreamingJobHarness(spark, tmp_path, name)
    harness.deliver(*(line.format(key * 1001) for key in range(20_000)))
    with shuffled_rows(spark) as stage_row_counts:
        job = harness.deliver(
            *(line.format(key * 1001) for key in range(19_995, 20_005))
        )
    assert 0 < max(map(sum, stage_row_counts)) < 500
    assert all(
        table.batch(1).count() < 500
        for table in vars(job).values()
        if isinstance(table, BatchTable)
    )


@pytest.mark.parametrize("longest_window_s", [None, 60])
def test_custom_sql_result_is_maintained_as_changelog(
    spark, tmp_path, longest_window_s
):
    statement = """
        SELECT unix_millis(window.end) AS window_end_ms, max_by(behavior, (users, behavior)) AS top, '{}' AS braces
        FROM (SELECT window, behavior, count(DISTINCT user_id) AS users
              FROM shop GROUP BY window(ts, '1 minute'), behavior)
        GROUP BY window;
    """
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "ranking-sql",
        statement=statement,
        view="shop",
        longest_window_s=longest_window_s,
    )
    harness.deliver("1,1,1,pv,0", "1,1,1,fav,1", "1,1,1,cart,60", "1,1,1,buy,500")
    job = harness.deliver("2,1,1,fav,59", "2,1,1,cart,61")
    changes = (
        job.changelog()
        .filter("batch = 1")
        .select("is_add", "window_end_ms", "top")
        .collect()
    )
    assert list(map(tuple, changes)) == [(False, 60_000, "pv"), (True, 60_000, "fav")]
    assert to_multiset(job.result()) == to_multiset(
        [(60_000, "fav", "{}"), (120_000, "cart", "{}"), (540_000, "buy", "{}")]
    )
    assert spark.table("shop").isStreaming


def test_archive_compacts_only_day_partitions_with_new_files(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "behavior-archive", merge_every=2)
    harness.drop("1,1,1,pv,5", f"2,1,1,pv,{DAY_S}")
    second_day_files = harness.deliver("3,1,1,pv,6").day(date(1970, 1, 2)).inputFiles()
    job = harness.deliver("4,1,1,pv,7").finish().finish()
    first_day = date(1970, 1, 1)
    second_day = date(1970, 1, 2)
    assert to_multiset(job.merges.entries()) == to_multiset(
        [
            (first_day, 2, 2, 2, 1, 1),
            (second_day, 1, 1, 1, 1, 1),
            (first_day, 3, 2, 3, 1, 2),
        ]
    )
    assert (
        job.day(second_day).inputFiles() == second_day_files
        and len(job.day(first_day).inputFiles()) == 1
    )
    assert (
        to_multiset(job.day(first_day).select("user_id"))
        == to_multiset([(1,), (3,), (4,)])
        and job.day(None).isEmpty()
    )
    superseded_folders = job.superseded_folders()
    active_files = job.result().inputFiles()
    assert len(superseded_folders) == 5 and not any(
        folder in file for folder in superseded_folders for file in active_files
    )


def test_large_day_partition_is_compacted_into_multiple_files(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "behavior-archive", target_file_bytes=10_000, merge_every=1
    )
    (report,) = (
        harness.deliver(*(f"{n},{n * n},1,pv,{n}" for n in range(2000)))
        .merges.read()
        .collect()
    )
    assert report.rows_before == report.rows_after == 2000 and report.files_after > 2
