"""Graph algorithms as iterative joins. Every pass is materialized to shared storage to truncate the lineage."""

from __future__ import annotations

import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.joins import (
    lookup_join,
    salted_lookup_join,
    estimate_salt_counts,
    union_all,
)
from clicktide.session import ScratchSpace, materialize, materialize_and_measure

_ITERATIONS_PER_PASS = 6
_RESCALED_PASSES = 8


def connected_components(
    edges: DataFrame, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its ``component``, identified by the smallest node in it.

    A component's smallest node is omitted from the result. This is the alternating large-star and small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and long
    paths are halved in every pass. Each pass replaces the previous output; ``scratch``, if given, owns the final one.
    """
    scratch = scratch or ScratchSpace(edges.sparkSession)
    links = (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    links, changed = scratch.store_and_measure(links, "components", F.count("*") > 0)
    while changed:
        salts = estimate_salt_counts(
            links.selectExpr("explode(array(high, low)) AS node"), ["node"]
        )
        star_edges = _small_star(_large_star(links, salts), salts)
        links, changed = scratch.store_and_measure(
            star_edges, "components", F.max("changed"), superseding=links
        )
    return links.selectExpr("high AS node", "low AS component")


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, salts: Mapping[int, int]) -> DataFrame:
    """Reconnect each node's larger neighbors to its minimum neighbor."""
    joined = salted_lookup_join(
        edges,
        _get_min_neighbors(edges).withColumnRenamed("high", "low"),
        ["low"],
        "left",
        salts,
    )
    return joined.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS changed"
    )


def _small_star(edges: DataFrame, salts: Mapping[int, int]) -> DataFrame:
    """Reconnect each node's other smaller neighbors to its minimum neighbor."""
    reconnected = salted_lookup_join(
        edges, _get_min_neighbors(edges), ["high"], salts=salts
    ).selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "changed OR low != lowest AS changed",
    )
    return reconnected.groupBy("high", "low").agg(F.max("changed").alias("changed"))


def compute_hop_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search, returning ``node``, ``hops`` and the nearest ``source``.

    ``sources`` holds distinct ``node`` values. Two nodes are one hop apart if they share a hub in ``memberships``
    (distinct ``node``, ``hub``). The search traverses this bipartite graph, so node pairs within a hub are never
    generated. Ties between equidistant sources go to the smallest.
    """
    levels = [
        materialize(sources.selectExpr("node", "0 AS hops", "node AS source"), "search")
    ]
    with ScratchSpace(memberships.sparkSession) as scratch:
        stored = scratch.store(memberships, "memberships")
        salts = estimate_salt_counts(stored, ["hub"])
        shared_hubs = stored.groupBy("hub").count().filter("count > 1")
        unvisited = salted_lookup_join(
            stored, shared_hubs.select("hub"), ["hub"], "left_semi", salts
        )
        while True:
            frontier_hubs = (
                lookup_join(unvisited, levels[-1], ["node"])
                .groupBy("hub")
                .agg(F.min("source").alias("source"))
            )
            # All members of a hub are reached at once, so later hops can skip it.
            stored = scratch.store(
                salted_lookup_join(unvisited, frontier_hubs, ["hub"], "left", salts),
                "memberships",
                stored,
            )
            unvisited = stored.filter("source IS NULL").drop("source")
            reached = (
                stored.filter("source IS NOT NULL")
                .groupBy("node")
                .agg(F.min("source").alias("source"))
            )
            # Only the last level needs excluding: the hubs of nodes in earlier levels have already been removed.
            new_nodes = reached.join(levels[-1], "node", "left_anti")
            level, n_nodes = materialize_and_measure(
                new_nodes.select("node", F.lit(len(levels)).alias("hops"), "source"),
                "search",
                F.count("*"),
            )
            if not n_nodes:
                return union_all(levels)
            levels.append(level)


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank ``score`` of each distinct ``node``: its stationary probability in a random walk.

    With probability ``damping`` the walk follows one of the current node's ``edges`` (``source``, ``target``,
    ``probability``). Otherwise, or at a dangling node, it teleports to a random node. The scores solve
    ``score = teleport + damping * inflow`` up to scale. Once an iteration changes no score by more than a fraction of
    ``teleport``, every score is within that fraction of its limit. Iteration stops when this bound guarantees the
    relative ``tolerance``.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and tolerance positive")
    # Node names may be long, so iterate on numeric IDs. Materializing them keeps the IDs stable.
    ids = materialize(
        nodes.select("node", F.monotonically_increasing_id().alias("id")), "walk-nodes"
    )
    for endpoint in ("source", "target"):
        edges = (
            lookup_join(edges, ids.withColumnRenamed("node", endpoint), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("id", endpoint)
        )
    scores = _run_page_rank(ids.selectExpr("id AS node"), edges, damping, tolerance)
    return ids.join(scores.withColumnRenamed("node", "id"), "id").select(
        "node", "score"
    )


def _run_page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    non_dangling = edges.selectExpr(
        "source AS node", f"{damping!r}D AS walks"
    ).distinct()
    # Add a zero-probability self-loop to each node so that nodes without incoming edges are not dropped.
    self_loops = nodes.join(non_dangling, "node", "left").selectExpr(
        "node", "node AS target", "0D AS probability", "1 - zeroifnull(walks) AS jumps"
    )
    transitions = union_all(
        [edges.selectExpr("source AS node", "target", "probability"), self_loops]
    )
    scratch = ScratchSpace(nodes.sparkSession)
    transitions, teleport = scratch.store_and_measure(
        transitions, "walk-edges", F.avg("jumps")
    )
    scores = transitions.filter("jumps IS NOT NULL").selectExpr("node", "1D AS score")
    if teleport is None:
        return scores

    metrics_expr = F.expr(
        "struct(avg(score * jumps) AS jump, sum(score) AS total, max(abs(score - previous)) AS moved)"
    )
    for pass_num in itertools.count(1):
        new_scores = scores
        for _ in range(_ITERATIONS_PER_PASS):
            new_scores = _jacobi_step(transitions, new_scores, teleport, damping)
        scores, metrics = scratch.store_and_measure(
            new_scores, "walk", metrics_expr, superseding=scores
        )
        if metrics["moved"] <= teleport * tolerance / (2 + tolerance):
            scratch.discard(transitions)
            return scores.select(
                "node", (F.col("score") / metrics["total"]).alias("score")
            )
        # Rescaling the teleport term to the scores saves iterations early on. Fixing it later guarantees convergence.
        if pass_num <= _RESCALED_PASSES:
            teleport = metrics["jump"]


def _jacobi_step(
    transitions: DataFrame, scores: DataFrame, teleport: float, damping: float
) -> DataFrame:
    """Run one Jacobi iteration. Self-loops are solved for directly, since they are the slowest to converge."""
    inflow = "sum(if(node = target, 0, score * probability))"
    self_loop_prob = "sum(if(node = target, probability, 0))"
    return (
        lookup_join(transitions, scores.select("node", "score"), ["node"])
        .groupBy("target")
        .agg(
            F.expr(
                f"({teleport!r}D + {damping!r}D * {inflow}) / (1 - {damping!r}D * {self_loop_prob}) AS score"
            ),
            F.expr("max(if(node = target, score, NULL)) AS previous"),
            F.expr("max(jumps) AS jumps"),
        )
        .withColumnRenamed("target", "node")
    )
