"""Streaming job tests: output timing, side outputs, state and crash recovery.

All log lines are synthetic.
"""

from __future__ import annotations

import re
import threading
from contextlib import suppress
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from clicktide.catalog import JOBS
from clicktide.operators.windows import SlidingWindows
from clicktide.plans import dashboards
from clicktide.plans.items import HOT_ITEMS_SQL
from clicktide.plans.pages import HOT_PAGES_SQL
from clicktide.sources.feeds import TableFeed, TextFeed
from clicktide.sources.logs import (
    ACCESS,
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    MARKETING,
    ORDERS,
)
from clicktide.streaming.tables import BatchTable
from clicktide.streaming.watermarks import watermark_ascending, count_by_window
from tests.rig import StreamingJobHarness, make_access_log_line
from tests.support import (
    to_multiset,
    submit_selected_checks,
    get_physical_plan,
    query,
    write_parquet,
)

# Two input batches per log. The second has late events, and each has a malformed line.
DELIVERIES = {
    BEHAVIOR.table: (
        ["1,10,1,pv,100", "2,20,1,pv,110", "1,10,1,cart,120", "bad", "1,20,1,pv,3700"],
        [
            "3,20,1,pv,105",
            "1,10,1,buy,130",
            "1,10,1,pv,1900",
            "2,20,1,pv,110",
            "",
            "4,30,1,cart,4000",
            "4,30,1,pv,4000",
        ],
    ),
    ACCESS.table: (
        [make_access_log_line(700, "/a"), "bad", make_access_log_line(730, "/b")],
        [make_access_log_line(701, "/b"), make_access_log_line(0, "/a"), ""],
    ),
    AD_CLICKS.table: (["1,1,p,c,100"] * 99 + ["bad"], ["1,1,q,c,50"] * 3 + [""]),
    LOGINS.table: (
        [
            "1,a,fail,10",
            "1,a,fail,11",
            "1,a,fail,12",
            "bad",
            "2,a,fail,50",
            "2,a,fail,50",
        ],
        ["1,a,success,11", "2,a,fail,51", ""],
    ),
    ORDERS.table: (
        ["1,create,,0", "bad", "2,create,,1000"],
        ["1,pay,t1,5", "2,pay,t2,1001", "3,create,,1002", ""],
    ),
}
OPTIONS = {
    "ranking-sql": {
        "statement": dashboards.UNBOUGHT_CARTS_STATEMENT,
        "longest_window_s": 3600,
    },
    "behavior-archive": {"merge_every": 1},
}


def assert_plan_is_scalable(plan: str) -> None:
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoopJoin", plan
    )
    # Only text file line numbering may use a single partition, as it sorts just one row per file.
    assert all(
        "file_block_start" in child_node
        for child_node in re.findall(r"SinglePartition, ENSURE.*\n(.*)", plan)
    )


@pytest.fixture(scope="module")
def calm_and_crashed_runs(request, spark, tmp_path_factory):
    """Run each job twice: once as a baseline, and once crashing after every write of the second batch.

    The baseline run also checks the physical plan of every DataFrame the job writes.
    """
    base_dir = tmp_path_factory.mktemp("crashes")
    original_append = BatchTable.append
    write_permits: dict[Path, threading.Semaphore] = {}

    def append_or_crash(table, df, batch_id):
        if "calm" in Path(table.path).parts:
            assert_plan_is_scalable(get_physical_plan(df))
        semaphore = next(
            (
                write_permits[parent]
                for parent in Path(table.path).parents
                if parent in write_permits
            ),
            None,
        )
        if semaphore is None or table.has_batch(batch_id):
            return original_append(table, df, batch_id)
        if semaphore.acquire(blocking=False):
            original_append(table, df, batch_id)
        raise OSError("simulated crash")

    def run_with_and_without_crashes(name):
        first_batch, second_batch = DELIVERIES[JOBS[name].log.table]
        baseline, crashing = (
            StreamingJobHarness(spark, root / name, name, **OPTIONS.get(name, {}))
            for root in (base_dir / "calm", base_dir)
        )
        for harness in (baseline, crashing):
            harness.deliver(*first_batch)
            harness.drop(*second_batch)
        for crash_count in range(20):
            write_permits[base_dir / name] = threading.Semaphore(1)
            with suppress(StreamingQueryException):
                crashing.new_job().run()
                del write_permits[base_dir / name]
                return (
                    baseline.new_job().finish(),
                    crashing.new_job().finish(),
                    crash_count,
                )
        raise AssertionError("the job never got past its batch")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(BatchTable, "append", append_or_crash)
        return submit_selected_checks(request, run_with_and_without_crashes)


@pytest.mark.parametrize(
    "name",
    [
        "hot-pages",
        "hot-items",
        "hot-items-sql",
        "hot-items-on-close",
        "page-views",
        "unique-visitors",
        "bitmap-visitors",
        "ad-clicks-by-province",
        "login-fail-pairs",
        "prompt-login-streaks",
        "order-pay-timeout",
        "visitor-sessions",
        "category-counts",
        "order-state",
        "dedupe-events",
        "login-fail-streaks",
        "login-fail-bursts",
        "ranking-sql",
        "behavior-archive",
    ],
)
def test_recovery_from_crash_after_any_write_matches_baseline(
    calm_and_crashed_runs, name
):
    expected, recovered, crash_count = calm_and_crashed_runs[name].result()
    assert crash_count >= 2
    for attribute, table in vars(expected).items():
        if isinstance(table, BatchTable):
            assert to_multiset(getattr(recovered, attribute).read()) == to_multiset(
                table.read()
            ), attribute
    assert to_multiset(
        recovered.rejected.read().select("line", "reason")
    ) == to_multiset([("bad", "short"), ("", "empty")])
    assert not recovered.result().isEmpty()


def test_click_join_is_exactly_once_after_crash_between_writes(
    spark, tmp_path, monkeypatch
):
    clicks = TableFeed(f"{tmp_path}/clicks", AD_CLICKS.schema)
    events = TableFeed(f"{tmp_path}/events", BEHAVIOR.schema)
    write_parquet(
        tmp_path / "clicks" / "0.parquet", clicks.schema, [(1, 7, 5, "p", "c", 100)]
    )
    write_parquet(
        tmp_path / "events" / "0.parquet", events.schema, [(1, 7, 8, 1, "buy", 110)]
    )
    job = JOBS["click-purchases"](spark, clicks, f"{tmp_path}/out", events).run()
    write_parquet(
        tmp_path / "clicks" / "1.parquet", clicks.schema, [(2, 7, 5, "p", "c", 105)]
    )
    write_parquet(
        tmp_path / "events" / "1.parquet", events.schema, [(2, 7, 8, 1, "buy", 102)]
    )
    monkeypatch.setattr(job.matches, "append", None)
    with pytest.raises(StreamingQueryException):
        job.run()
    assert to_multiset(
        replace(job).run().result().select("click_seq", "buy_seq")
    ) == to_multiset([(1, 1), (1, 2), (2, 1)])


def test_retried_batch_line_numbers_are_independent_of_file_splits(
    spark, tmp_path, monkeypatch, configure
):
    harness = StreamingJobHarness(spark, tmp_path, "land-messages")
    harness.deliver(*map(str, range(50)))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "append", None)
        harness.deliver(*map(str, range(50, 200)))
    configure("spark.sql.files.maxPartitionBytes", 100)
    assert to_multiset(harness.deliver("200").result()) == to_multiset(
        (number, str(number)) for number in range(201)
    )


def test_rejects_resuming_state_with_different_parameters_or_job(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, "click-blacklist").new_job().run()
    for incompatible_job in (
        replace(job, time_zone="Asia/Tokyo"),
        JOBS["ad-reach"](spark, job.feed, job.output),
    ):
        with pytest.raises(RuntimeError, match="cannot continue"):
            incompatible_job.run()
    replace(job, blacklist_output=str(tmp_path / "elsewhere")).run()


def test_new_job_rejects_output_with_batches_from_another_job(spark, tmp_path):
    warnings_path = str(tmp_path / "warnings")
    StreamingJobHarness(
        spark, tmp_path / "first", "click-blacklist", blacklist_output=warnings_path
    ).deliver("1,1,p,c,0")
    with pytest.raises(RuntimeError, match="no checkpoint"):
        StreamingJobHarness(
            spark,
            tmp_path / "second",
            "click-blacklist",
            blacklist_output=warnings_path,
        ).deliver("2,2,p,c,0")


@pytest.mark.parametrize(
    "options",
    [{"slide_s": 0}, {"window_s": 60}, {"cap": -1}, {"time_zone": "Mars/Base"}],
)
def test_rejects_invalid_options_before_writing_output(spark, tmp_path, options):
    with pytest.raises((ValueError, PySparkException)):
        StreamingJobHarness(
            spark, tmp_path, "ad-clicks-by-province", **options
        ).new_job()
    assert not (tmp_path / "output").exists()


def test_running_job_processes_new_files_incrementally(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "login-fail-pairs")
    job = harness.new_job()
    (streaming_query,) = job.start(every_s=0)
    for second in range(4):
        harness.drop(f"1,a,fail,{second}")
        streaming_query.processAllAvailable()
        assert job.result().count() == second
    streaming_query.stop()
    assert to_multiset(
        job.last_attempts.read().select("user_id", "epoch_s")
    ) == to_multiset([(1, 3)])


def test_late_view_updates_leaderboard_and_report(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "hot-items", window_s=60, slide_s=60, top_n=1
    )
    harness.deliver("1,10,1,pv,0", "1,20,1,pv,1", "1,30,1,pv,900000")
    job = harness.deliver("1,20,1,pv,2")
    assert to_multiset(job.result()) == to_multiset(
        [(60_000, 1, 20, 2), (900_060_000, 1, 30, 1)]
    )
    assert job.leaderboard.batch(1).count() == 1
    assert (
        "NO 1: 商品ID= 20 热门度= 2\n"
        in dict(job.leaderboard.reports.read().collect())[60_000]
    )


def test_outlier_timestamp_does_not_rewrite_unaffected_windows(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "hot-items", window_s=60, slide_s=60)
    harness.deliver(
        *(f"1,10,1,pv,{1_700_000_040 + minute * 60}" for minute in range(50))
    )
    job = harness.deliver("1,10,1,pv,0", "1,10,1,pv,1700002980")
    assert to_multiset(job.leaderboard.batch(1)) == to_multiset(
        [(60_000, 1, 10, 1), (1_700_003_040_000, 1, 10, 2)]
    )


def test_leaderboard_rejects_archive_added_after_first_batch(
    spark, tmp_path, awkward_logs
):
    job = StreamingJobHarness(spark, tmp_path, "hot-items").deliver("1,10,1,pv,0")
    job.archive = BEHAVIOR.feed(awkward_logs).path
    with pytest.raises(RuntimeError, match="before the first"):
        job.run()


def test_sql_job_emits_retractions_before_inserts_and_registers_view(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "hot-items-sql",
        window_s=60,
        slide_s=60,
        top_n=1,
        view="shop_events",
    )
    harness.deliver("1,10,1,pv,0", "1,20,1,pv,1")
    job = harness.deliver("1,20,1,pv,2")
    entries = job.changelog().select("is_add", "item_id", "cnt").collect()
    assert list(map(tuple, entries)) == [(True, 10, 1), (False, 10, 1), (True, 20, 2)]
    assert spark.table("shop_events").isStreaming
    assert spark.table("shop_events").columns == ["item_id", "behavior", "ts"]


def test_closed_window_is_emitted_once_and_evicted_from_state(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "hot-items-on-close", window_s=60, slide_s=60
    )
    assert harness.deliver("1,10,1,pv,59").result().isEmpty()
    job = harness.deliver("1,20,1,fav,60", "1,10,1,pv,58", "1,30,1,pv,61")
    assert to_multiset(job.result()) == to_multiset([(60_000, 1, 10, 1)])
    assert to_multiset(job.open_windows.read().select("item_id")) == to_multiset(
        [(30,)]
    )
    assert to_multiset(job.finish().finish().result()) == to_multiset(
        [(60_000, 1, 10, 1), (120_000, 1, 30, 1)]
    )
    with pytest.raises(RuntimeError, match="finished"):
        harness.deliver("1,30,1,pv,62")


def test_hot_pages_job_writes_intermediate_and_final_outputs(spark, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        "hot-pages",
        window_s=10,
        slide_s=10,
        delay_s=0,
        lateness_s=20,
        top_n=2,
    )
    harness.deliver(
        make_access_log_line(5, "/old"),
        make_access_log_line(25, "/a"),
        make_access_log_line(35, "/a.css"),
    )
    job = harness.deliver(
        make_access_log_line(26, "/a"), make_access_log_line(6, "/old")
    )
    assert spark.read.parquet(job.path("data")).count() == 5
    assert to_multiset(job.counts.read()) == to_multiset(
        [("/old", 10_000, 1, 0), ("/a", 30_000, 2, 1)]
    )
    assert to_multiset(
        job.late.read().select("seq", "url", "watermark_s")
    ) == to_multiset([(4, "/old", 35)])
    assert to_multiset(job.result()) == to_multiset(
        [(10_000, 1, "/old", 1), (30_000, 1, "/a", 2)]
    )
    assert (
        "NO 1: 页面URL = /a 浏览量 =  2\n"
        in dict(job.leaderboard.reports.read().collect())[30_000]
    )
    assert to_multiset(job.open_windows.read().select("url")) == to_multiset([("/a",)])


def test_live_leaderboards_include_only_open_windows(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, "live-items", window_s=20, slide_s=10, top_n=1
    )
    assert to_multiset(harness.deliver("1,7,1,pv,5").latest()) == to_multiset(
        [(5, 10_000, 1, 7, 1), (5, 20_000, 1, 7, 1)]
    )
    job = harness.deliver("1,8,1,pv,12", "1,7,1,pv,6")
    assert to_multiset(job.latest()) == to_multiset(
        [(12, 20_000, 1, 7, 2), (12, 30_000, 1, 8, 1)]
    )


def test_live_leaderboards_refresh_each_batch_and_converge_to_reference_sql(
    spark, shop_logs
):
    updates = dashboards.live_leaderboard_updates(spark, shop_logs).collect()
    assert len(
        {(row.board, row.refresh, row.window_end_ms) for row in updates}
    ) == 3 * (12 + 120)
    for board, reference_sql in (("items", HOT_ITEMS_SQL), ("pages", HOT_PAGES_SQL)):
        final_rows = [row for row in updates if (row.board, row.refresh) == (board, 2)]
        open_window_rows = query(
            shop_logs,
            f"FROM ({reference_sql}) WHERE window_end_ms > {final_rows[0].as_of_s * 1000}",
        )
        assert to_multiset(row[3:] for row in final_rows) == to_multiset(
            (end, rank, str(key), cnt) for end, rank, key, cnt in open_window_rows
        )


def test_aggregation_counts_arbitrarily_late_events(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "page-views")
    harness.deliver("1,1,1,pv,10", "1,1,1,pv,9000")
    job = harness.deliver("1,1,1,pv,20", "1,1,1,pv,9001")
    assert to_multiset(job.result()) == to_multiset([(3_600_000, 2), (10_800_000, 2)])


def test_ascending_watermark_keeps_events_at_max_event_time(spark, tmp_path):
    write_parquet(tmp_path / "0.parquet", "epoch_s bigint", [(5,), (19,)])
    events = watermark_ascending(
        TableFeed(str(tmp_path), "epoch_s bigint").stream(spark)
    )
    streaming_query = (
        count_by_window(events, (), SlidingWindows(20, 10))
        .writeStream.format("memory")
        .queryName("closed")
        .start()
    )
    streaming_query.processAllAvailable()
    write_parquet(tmp_path / "_1.parquet", "epoch_s bigint", [(19,), (21,)])
    (tmp_path / "_1.parquet").rename(tmp_path / "1.parquet")
    streaming_query.processAllAvailable()
    streaming_query.stop()
    assert to_multiset(spark.table("closed")) == to_multiset([(10_000, 1), (20_000, 3)])


def test_order_status_is_emitted_after_deadline_and_corrected_by_late_payment(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, "order-pay-timeout")

    def get_order_states(job):
        return to_multiset(job.result().select("order_id", "result_state"))

    assert get_order_states(
        harness.deliver("1,create,,0", "2,create,,0")
    ) == to_multiset([])
    assert get_order_states(
        harness.deliver("1,pay,a,30", "3,create,,2000")
    ) == to_multiset([(1, "paid"), (2, "timeout")])
    job = harness.deliver("2,pay,b,899")
    assert get_order_states(job) == to_multiset([(1, "paid"), (2, "paid")])
    assert get_order_states(job.finish()) == to_multiset(
        [(1, "paid"), (2, "paid"), (3, "timeout")]
    )
    published = job.results.read().select("order_id", "result_state")
    assert to_multiset(published) == to_multiset(
        [(1, "paid"), (2, "timeout"), (3, "timeout")]
    )
    corrections = job.corrections.entries().select("is_add", "order_id", "result_state")
    assert to_multiset(corrections) == to_multiset(
        [(False, 2, "timeout"), (True, 2, "paid")]
    )


def test_late_login_failure_shifts_all_subsequent_episode_boundaries(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "login-fail-bursts")
    harness.deliver(*(f"1,a,fail,{second}" for second in range(1, 1500)))
    episodes = (
        harness.deliver("1,a,fail,0")
        .finish()
        .result()
        .select("first_fail_s", "last_fail_s")
    )
    assert to_multiset(episodes) == to_multiset(
        (start, start + 2) for start in range(0, 1500, 3)
    )


def test_prompt_login_streaks_evicts_expired_user_state(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "prompt-login-streaks")
    assert (
        harness.deliver("1,a,fail,10", "1,a,fail,12", "1,a,fail,11").result().isEmpty()
    )
    job = harness.deliver("2,a,fail,100", "1,a,success,11")
    assert to_multiset(
        job.result().select("first_fail_s", "last_fail_s")
    ) == to_multiset([(10, 12)])
    assert to_multiset(job.recent.read().select("user_id")) == to_multiset([(2,)])


def test_marketing_events_with_null_timestamp_go_to_side_output(spark, tmp_path):
    write_parquet(
        tmp_path / "in" / "0.parquet",
        MARKETING.schema,
        [(1, "CLICK", "a", None), (2, None, None, 999)],
    )
    feed = TableFeed(str(tmp_path / "in"), MARKETING.schema)
    job = JOBS["marketing-by-channel"](
        spark, feed, str(tmp_path / "out"), window_s=2, slide_s=1
    ).run()
    assert to_multiset(job.untimed.read()) == to_multiset([(1, "CLICK", "a", None)])
    assert to_multiset(job.result()) == to_multiset(
        [(None, None, 1000, 1), (None, None, 2000, 1)]
    )


def test_publish_and_ingest_round_trip_is_idempotent(spark, tmp_path):
    write_parquet(
        tmp_path / "in" / "0.parquet",
        BEHAVIOR.schema,
        [(1, 7, 8, 9, "pv", 10), (2, 7, 8, 9, "a,b", 10)],
    )
    source_feed = TableFeed(str(tmp_path / "in"), BEHAVIOR.schema)
    for _ in range(2):
        publisher = JOBS["publish-behavior"](spark, source_feed, str(tmp_path / "a"))
        topic = TextFeed(publisher.run().messages.path)
        ingestion = JOBS["ingest"](spark, topic, str(tmp_path / "b"), BEHAVIOR).run()
    assert to_multiset(publisher.unencodable.read().select("seq")) == to_multiset(
        [(2,)]
    )
    assert to_multiset(
        ingestion.result().selectExpr("user_id", "behavior", "unix_seconds(ts)")
    ) == to_multiset([(7, "pv", 10)])


def test_strict_ingestion_fails_entire_batch_on_malformed_line(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, "ingest", log=LOGINS, strict=True)
    with pytest.raises(StreamingQueryException, match="Bad line"):
        harness.deliver("1,a,fail,5", "oops")
    assert harness.new_job().result().isEmpty()


def test_job_without_input_returns_empty_result(spark, tmp_path):
    assert (
        StreamingJobHarness(spark, tmp_path, "login-fail-streaks")
        .new_job()
        .finish()
        .result()
        .collect()
        == []
    )
