"""Tests for patterns, episodes, joins, changelogs and graph algorithms on small inputs with known results."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide.operators.changelog import (
    apply_changelog,
    to_changelog,
    retract_changelog,
)
from clicktide.operators.filters import drop_events, drop_static_assets
from clicktide.operators.graph import (
    connected_components,
    compute_hop_distances,
    page_rank,
)
from clicktide.operators.intervals import with_episode_start
from clicktide.operators.joins import interval_join, lookup_join
from clicktide.operators.patterns import match_sequence
from tests.support import to_multiset, create_dataframe, get_physical_plan


def test_drop_events_is_case_sensitive_and_keeps_nulls(spark):
    events = create_dataframe(
        spark, "behavior string", [("UNINSTALL",), ("uninstall",), (None,)]
    )
    assert to_multiset(drop_events(events, "behavior", "UNINSTALL")) == to_multiset(
        [("uninstall",), (None,)]
    )


def test_drop_static_assets_matches_only_exact_url_suffix(spark):
    pages = [
        ("",),
        ("/a.CSS",),
        ("/a.js?v=1",),
        ("/a.json",),
        ("/a.css\n",),
        ("/acss",),
    ]
    requests = create_dataframe(
        spark, "url string", [*pages, ("/a.css",), ("/view?file=a.png",), (None,)]
    )
    assert to_multiset(drop_static_assets(requests)) == to_multiset(pages)


def test_match_sequence_with_distinct_steps_and_composite_key(spark):
    sequences = {
        "direct": "pv cart buy",
        "detour": "pv cart fav buy",
        "reversed": "buy cart pv",
        "twice": "pv pv cart buy",
    }
    rows = [
        (seq, 1, item, step, seq * 2)
        for item, behaviors in sequences.items()
        for seq, step in enumerate(behaviors.split())
    ]
    events = create_dataframe(
        spark,
        "seq bigint, user_id bigint, item string, behavior string, epoch_s bigint",
        rows,
    )
    steps = {name: F.col("behavior") == name for name in ("pv", "cart", "buy")}

    matches = match_sequence(events, ["user_id", "item"], steps, within_s=5)
    assert to_multiset(matches.select("item", "pv.seq", "buy.seq")) == to_multiset(
        [("direct", 0, 2), ("twice", 1, 3)]
    )
    assert match_sequence(events, ["user_id", "item"], steps, within_s=4).isEmpty()


@pytest.mark.parametrize(("length_s", "block_s"), [(2, 7), (2, 1024), (0, 4), (9, 4)])
def test_episodes_across_blocks_match_sequential_scan(spark, length_s, block_s):
    rng, expected = random.Random(length_s), []
    for key, density in (("dense", 1.0), ("gappy", 0.7), (None, 0.2)):
        start = None
        for second in (second for second in range(-150, 150) if rng.random() < density):
            start = second if start is None or second > start + length_s else start
            expected.append((key, second, start))
    events = create_dataframe(
        spark, "key string, epoch_s bigint", [row[:2] for row in expected]
    )
    assert to_multiset(
        with_episode_start(events, ["key"], length_s, block_s)
    ) == to_multiset(expected)


def test_interval_join_finds_each_pair_once(spark):
    rows = [(key, second) for key in (1, 2) for second in range(-12, 12, key)]
    left_df = create_dataframe(spark, "key int, a bigint", rows)
    right_df = create_dataframe(spark, "key int, b bigint", rows)
    expected = [
        (key, a, b)
        for key, a in rows
        for right_key, b in rows
        if key == right_key and 0 <= b - a < 5
    ]
    assert to_multiset(
        interval_join(left_df, right_df, ["key"], "a", "b", 5)
    ) == to_multiset(expected)


def test_lookup_join_allows_aqe_skew_handling_between_aggregations(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    ids_df = spark.range(0, 200_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "if(id % 10 = 0, id, NULL) AS key", "xxhash64(id) AS value"
    )
    totals = (
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("value"), F.max("count"))
    )

    assert max(row[2] for row in totals.collect()) == 180_000
    assert "skew=true" in get_physical_plan(totals)


def test_applying_changelog_to_previous_snapshot_yields_current_snapshot(spark):
    previous = create_dataframe(
        spark,
        "key string, cnt int",
        [("same", 1), (None, 1), ("changed", 1), ("gone", 1)],
    )
    current = create_dataframe(
        spark,
        "key string, cnt int",
        [("same", 1), (None, 1), ("changed", 2), ("new", None)],
    )
    changes = retract_changelog(previous, current)
    assert to_multiset(changes) == to_multiset(
        [
            (False, "changed", 1),
            (False, "gone", 1),
            (True, "changed", 2),
            (True, "new", None),
        ]
    )
    assert to_multiset(
        apply_changelog(to_changelog(previous, True).unionByName(changes))
    ) == to_multiset(current)


def test_connected_components_on_long_chains_and_star_graph(spark):
    shuffled = random.Random(0).sample(range(-100, 100), 200)
    star = [(3000, leaf) for leaf in range(2000, 2050)]
    edges = [*pairwise(shuffled), *pairwise(range(1000, 1100)), *star, (5000, 5000)]
    expected = {
        **dict.fromkeys(range(-99, 100), -100),
        **dict.fromkeys(range(1001, 1100), 1000),
        **dict.fromkeys([*range(2001, 2050), 3000], 2000),
    }
    assert to_multiset(
        connected_components(create_dataframe(spark, "a bigint, b bigint", edges))
    ) == to_multiset(expected.items())


def test_hop_distances_use_nearest_source_and_break_ties_by_smallest_id(spark):
    chain = [50, 1, 2, 3, 40, 4, 5]
    memberships = [
        (node, f"hub{index}")
        for index, pair in enumerate(pairwise(chain))
        for node in pair
    ]
    distances = compute_hop_distances(
        create_dataframe(
            spark, "node bigint, hub string", [*memberships, (8, "apart"), (9, "apart")]
        ),
        create_dataframe(spark, "node bigint", [(50,), (40,), (99,)]),
    )
    sources = [(50, 0, 50), (40, 0, 40), (99, 0, 99)]
    assert to_multiset(distances) == to_multiset(
        [*sources, (1, 1, 50), (2, 2, 40), (3, 1, 40), (4, 1, 40), (5, 2, 40)]
    )


def test_page_rank_with_cycle_self_loop_and_dangling_node(spark):
    edges = [
        (0, 1, 1.0),
        (1, 2, 1.0),
        (2, 0, 1.0),
        (3, 0, 0.25),
        (3, 4, 0.25),
        (3, 5, 0.5),
        (4, 4, 1.0),
    ]
    transition_matrix = np.zeros((7, 7))
    for source, target, probability in edges:
        transition_matrix[target, source] = probability
    exact_scores = np.linalg.solve(np.eye(7) - 0.85 * transition_matrix, np.ones(7))

    nodes = create_dataframe(spark, "node int", [(node,) for node in range(7)])
    scores = page_rank(
        nodes,
        create_dataframe(spark, "source int, target int, probability double", edges),
    )
    assert dict(scores.collect()) == pytest.approx(
        dict(enumerate(exact_scores / exact_scores.sum())), rel=1e-3
    )
