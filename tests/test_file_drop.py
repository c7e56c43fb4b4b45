"""Tests for exporting events through a watched directory. All events, including malformed ones, are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clicktide.sources.files import SharedPath
from clicktide.sources.logs import BEHAVIOR
from clicktide.streaming.file_drop import export_and_ingest
from tests.support import to_multiset, create_dataframe, write_parquet

AGES_S = (0, 0, 366 * 86400)
VALID_EVENTS = [(seq, seq, 7, 1, "pv", 100 + seq) for seq in range(30)]
DUPLICATE_AND_BLANK_EVENTS = [VALID_EVENTS[0], (30, 1, 7, 1, None, 5)]
UNPARSABLE_EVENTS = [(31, None, 7, 1, "pv", 5), (32, 1, 7, 1, "pv", -5)]
UNENCODABLE_EVENTS = [(33, 1, 7, 1, "p,v", 5), (None, None, None, None, "p\nv", None)]
EVENTS = [
    *VALID_EVENTS,
    *DUPLICATE_AND_BLANK_EVENTS,
    *UNPARSABLE_EVENTS,
    *UNENCODABLE_EVENTS,
]


def export(events_df, base_dir):
    return export_and_ingest(
        events_df, f"{base_dir}/files", f"{base_dir}/tables", AGES_S
    )


def assert_all_accounted_for(spark, job, base_dir):
    def create_batched_df(rows):
        return create_dataframe(spark, BEHAVIOR.schema, rows).withColumn(
            "batch", F.expr("pmod(xxhash64(seq), 3)")
        )

    expected_df = (
        create_batched_df([*VALID_EVENTS, *DUPLICATE_AND_BLANK_EVENTS])
        .fillna("")
        .select("batch", "user_id", "behavior", "epoch_s")
    )
    assert to_multiset(
        job.events.entries().select(
            "batch", "user_id", "behavior", F.unix_seconds("ts")
        )
    ) == to_multiset(expected_df)
    assert to_multiset(job.rejected.read().drop("seq")) == to_multiset(
        [(",7,1,pv,5", "bad_id"), ("1,7,1,pv,-5", "bad_time")]
    )
    assert to_multiset(
        spark.read.parquet(f"{base_dir}/tables/unwritten")
    ) == to_multiset(create_batched_df(UNENCODABLE_EVENTS))
    assert not list(base_dir.rglob("_staged-*"))


@pytest.mark.parametrize(
    ("rows", "passes"), [(VALID_EVENTS, 1), (EVENTS, 2)], ids=["plain", "odd"]
)
def test_source_is_not_rescanned_per_batch_or_on_rerun(spark, tmp_path, rows, passes):
    rows_read = spark.sparkContext.accumulator(0)
    source_rdd = spark.sparkContext.parallelize(rows, 1).map(
        lambda row: rows_read.add(1) or row
    )
    events_df = spark.createDataFrame(source_rdd, BEHAVIOR.schema)
    for _ in range(2):
        job = export(events_df, tmp_path)
        assert rows_read.value == passes * len(rows)
    unwritten_df = spark.read.parquet(f"{tmp_path}/tables/unwritten")
    assert (
        job.result().count() + job.rejected.read().count() + unwritten_df.count()
        == len(rows)
    )


def test_edge_case_events_keep_batch_assignment_after_interrupted_export(
    spark, tmp_path, monkeypatch
):
    events_df = create_dataframe(spark, BEHAVIOR.schema, EVENTS)
    original_touch = SharedPath.touch

    def fail_on_second_batch(path, name):
        if name == "batch=1/_PUBLISHED":
            raise OSError("interrupted")
        original_touch(path, name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(SharedPath, "touch", fail_on_second_batch)
        export(events_df, tmp_path)
    assert_all_accounted_for(spark, export(events_df, tmp_path), tmp_path)

    first_mtimes, second_mtimes, last_mtimes = (
        [f.stat().st_mtime for f in tmp_path.glob(f"files/batch={n}/part-*")]
        for n in range(3)
    )
    assert (
        max(last_mtimes) + 365 * 86400
        < min(first_mtimes)
        <= max(first_mtimes)
        < min(second_mtimes)
    )


def test_empty_input_publishes_empty_batches(spark, tmp_path):
    write_parquet(tmp_path / "behavior_events.parquet", BEHAVIOR.schema, [])
    assert export(BEHAVIOR.read(spark, tmp_path), tmp_path).result().collect() == []
    assert spark.read.parquet(f"{tmp_path}/tables/unwritten").collect() == []
    assert len(list(tmp_path.glob("files/batch=*/_PUBLISHED"))) == 3
