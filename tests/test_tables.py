"""Tests for the tables written by streaming jobs."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException

from clicktide.sources.files import SharedPath
from clicktide.streaming import tables
from clicktide.streaming.extents import Extent, ExtentIndex
from clicktide.streaming.tables import (
    BatchTable,
    StateTable,
    ChangelogTable,
    UpsertTable,
)
from tests.support import to_multiset, create_dataframe, write_parquet

SCHEMA = "key string, cnt bigint"


def test_append_is_idempotent_and_readable_as_plain_parquet(spark, tmp_path):
    for _ in range(2):
        BatchTable(spark, str(tmp_path), SCHEMA, ("cnt", "cnt")).append(
            create_dataframe(spark, SCHEMA, [("a", 1)]), 0
        )
    assert to_multiset(spark.read.parquet(str(tmp_path))) == to_multiset([("a", 1, 0)])


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(0, 8, numPartitions=4).selectExpr(
                "if(id = 7, raise_error('lost'), id) AS id"
            ),
            0,
        )
    assert table.read().collect() == []
    table.append(spark.range(8), 0)
    assert table.read().count() == 8


def test_upsert_replaces_only_matching_keys(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.append(
        create_dataframe(spark, SCHEMA, [("kept", 1), (None, 1), ("cleared", 1)]), 9
    )
    table.append(create_dataframe(spark, SCHEMA, [(None, 2), ("cleared", None)]), 10)
    assert to_multiset(table.read()) == to_multiset(
        [("kept", 1), (None, 2), ("cleared", None)]
    )


def test_changelog_can_retract_and_reinsert_row(spark, tmp_path):
    table = ChangelogTable(spark, str(tmp_path), SCHEMA)
    for batch_id, is_add in enumerate([True, False, True]):
        table.append(
            create_dataframe(spark, table.schema, [(is_add, None, 1)]), batch_id
        )
        assert table.read().count() == is_add


def test_near_scans_only_earlier_batches_within_range(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint", extent="id")
    for batch_id in range(4):
        table.append(spark.range(batch_id * 100 - 150, batch_id * 100 - 50), batch_id)
    assert table.extents_of(0) == [Extent(-150, -51)]

    nearby = table.near(spark.range(149, 150), before=3, reach=2)
    assert to_multiset(nearby) == to_multiset([(147,), (148,), (149,)])
    assert all("batch=2" in path for path in nearby.inputFiles())


def test_state_table_deletes_old_versions_from_current_run_only(spark, tmp_path):
    StateTable(spark, str(tmp_path), "id bigint").append(spark.range(1), 0)
    table = StateTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(1, 5):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert table.batch_ids() == [0, 3, 4]
    assert to_multiset(table.before(4)) == to_multiset([(3,)])


def test_partially_committed_batch_is_ignored_and_rewritten(spark, tmp_path):
    write_parquet(tmp_path / "batch=0" / "half.parquet", "id bigint", [(0,)])
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert table.read().collect() == []
    table.append(spark.range(2), 0)
    assert to_multiset(table.read()) == to_multiset([(0,), (1,)])


def test_lookup_cost_is_independent_of_batch_count_despite_outlier_timestamps(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path), "id bigint", extent="id")
    list_names = SharedPath.names
    listed = []
    costs = {}
    monkeypatch.setattr(
        SharedPath,
        "names",
        lambda *args: listed.extend(names := list_names(*args)) or names,
    )
    for batch_id in range(30):
        batch_df = spark.range(100 * batch_id, 100 * batch_id + 101, numPartitions=1)
        table.append(
            batch_df.selectExpr(
                f"if(id = {100 * batch_id + 100}, 9999999999, id) AS id"
            ),
            batch_id,
        )
        if batch_id + 1 in (5, 30):
            listed.clear()
            overlapping_df = table.overlapping(
                [Extent(100 * batch_id, 100 * batch_id)], before=batch_id + 1
            )
            costs[batch_id + 1] = (len(overlapping_df.inputFiles()), len(listed))
    # Two batches are scanned: the one containing the value, and the first, whose index entry is coarse.
    assert costs[5][0] == costs[30][0] == 2 and costs[30][1] <= costs[5][1] + 2


def test_extent_index_returns_exactly_the_overlapping_batches(spark, tmp_path):
    rng = random.Random(0)
    index = ExtentIndex(spark, str(tmp_path))
    lower_bounds = [rng.randint(-5000, 5000) for _ in range(40)]
    extents = [
        Extent(low, low + rng.randrange(10 ** rng.randint(0, 4)))
        for low in lower_bounds
    ]
    for batch_id, extent in enumerate(extents[:30]):
        index.put(batch_id, [extent])
    for query_extent in (*extents[30:], Extent(-(2**63), 2**63)):
        assert index.batches([query_extent]) == {
            batch_id
            for batch_id in range(30)
            if extents[batch_id].overlaps(query_extent)
        }


def test_upsert_table_read_starts_from_latest_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_BATCHES_PER_SNAPSHOT", 3)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in range(8):
        table.append(
            create_dataframe(
                spark, SCHEMA, [("always", batch_id), (str(batch_id), 0)]
            ).coalesce(1),
            batch_id,
        )
    assert to_multiset(table.read()) == to_multiset(
        [("always", 7), *((str(batch_id), 0) for batch_id in range(8))]
    )
    assert len(table.read().inputFiles()) == 3
    assert to_multiset(
        table.before(6, create_dataframe(spark, "key string", [("always",)]))
    ) == to_multiset([("always", 5)])
