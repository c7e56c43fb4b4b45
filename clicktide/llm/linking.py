"""Find the connected members of groups that may be far too large for a single task.

Each group is hash-partitioned into blocks of bounded weight. A task builds a block's adjacency matrix and emits only
a spanning forest, one edge per member, so pairs are never materialized as rows. In a large group, a few anchor members
are replicated to every block. The members connected to the most frequent anchor form the group's core: they are known
to be connected and need no further comparison with each other. Only the remaining members are compared across blocks.
A group of near duplicates therefore takes linear work, and no edge that would merge two components is ever skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.batches import iter_task_blocks
from clicktide.operators.joins import salted_lookup_join
from clicktide.session import ScratchSpace, get_shuffle_partitions

# Takes an array of member payloads and returns a function that maps a slice of it to a boolean adjacency matrix.
Comparer = Callable[[pa.Array], Callable[[slice], np.ndarray]]

_ANCHORS = 16
_CELL = ("group", "row", "column")


def spanning_links(
    members: DataFrame, compare: Comparer, scratch: ScratchSpace
) -> DataFrame:
    """Return edges ``(a, b)`` that span exactly the connected components defined by ``compare`` within each group.

    ``members`` must have a ``group``, an ``id`` unique within the group, the ``payload`` to compare, and the group's
    ``size`` and number of ``blocks``. The result depends on tables stored in ``scratch``.
    """
    members, max_blocks = scratch.store_and_measure(members, "members", F.max("blocks"))
    # Use fewer anchors when large payloads leave only a few members per block.
    is_anchor = f"blocks > 1 AND pmod(xxhash64(id, group, 'anchor'), size) < least({_ANCHORS}, size DIV blocks)"
    assigned = members.withColumn("anchor", F.expr(is_anchor)).selectExpr(
        "*",
        f"explode(if(anchor, sequence(0L, blocks - 1), array({_block_id_expr('blocks')}))) AS row",
        "0L AS column",
    )
    forests = _forests(assigned, compare)
    if (max_blocks or 0) > 1:
        forests = scratch.store(forests, "forests")
        multi_block = members.filter("blocks > 1")
        forests = forests.unionByName(
            _forests(
                _assign_tiles(multi_block, _core_members(forests), scratch), compare
            )
        )
    return forests.filter("id != root").selectExpr("id AS a", "root AS b")


def _block_id_expr(n_blocks: str) -> str:
    return f"pmod(xxhash64(id, group), {n_blocks})"


def _core_members(forests: DataFrame) -> DataFrame:
    """Return the ``group`` and ``id`` of the members rooted at their group's most frequent anchor."""
    anchored = forests.filter("anchored")
    root_counts = anchored.groupBy("group", "root").count()
    top_anchors = root_counts.groupBy("group").agg(
        F.expr("max_by(root, (count, root)) AS root")
    )
    return (
        salted_lookup_join(anchored, top_anchors, ["group", "root"], "left_semi")
        .select("group", "id")
        .distinct()
    )


def _assign_tiles(
    members: DataFrame, core_members: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Assign members to tiles that pair each non-core block with itself, later non-core blocks and all core blocks."""
    flagged = members.join(
        core_members.withColumn("in_core", F.lit(True)), ["group", "id"], "left"
    )
    flagged = scratch.store(flagged, "cores")
    non_core_ratio = "count(*) / max(size)"
    block_counts = (
        flagged.filter("in_core IS NULL")
        .groupBy("group")
        .agg(
            F.expr(f"ceil({non_core_ratio} * max(blocks)) AS n_rows"),
            F.expr(f"ceil((1 - {non_core_ratio}) * max(blocks)) AS n_core"),
        )
    )
    replicated = salted_lookup_join(flagged, block_counts, ["group"]).selectExpr(
        "*",
        f"if(in_core, n_rows + {_block_id_expr('n_core')}, {_block_id_expr('n_rows')}) AS own",
        "explode(sequence(0L, n_rows - 1 + if(in_core, 0, n_core))) AS other",
    )
    return replicated.selectExpr(
        "group",
        "id",
        "payload",
        "least(own, other) AS row",
        "greatest(own, other) AS column",
        "false AS anchor",
    )


def _forests(dealt: DataFrame, compare: Comparer) -> DataFrame:
    """Return each linked member's ``root`` per cell: the first member of its component, with anchors sorted first."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _rebatch_by_cell(batches):
            get_adjacency = compare(batch["payload"])
            roots = np.full(len(batch), -1)
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end - start > 1:
                    _label_components(
                        get_adjacency(slice(start, end)), roots[start:end], start
                    )
            linked = batch.drop_columns("payload").filter(roots >= 0)
            root_indices = roots[roots >= 0]
            columns = [
                linked["group"],
                linked["id"],
                batch["id"].take(root_indices),
                batch["anchor"].take(root_indices),
            ]
            yield pa.record_batch(columns, ["group", "id", "root", "anchored"])

    # Fix the partition count: Spark coalesces partitions by byte size, which greatly underestimates comparison cost.
    n_partitions = get_shuffle_partitions(dealt.sparkSession)
    partitioned = dealt.select(*_CELL, "anchor", "id", "payload").repartition(
        n_partitions, *_CELL
    )
    ordered = partitioned.sortWithinPartitions(*_CELL, F.desc("anchor"), "id")
    return ordered.mapInArrow(
        find_roots, "group bigint, id bigint, root bigint, anchored boolean"
    )


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch sorted rows so that no cell spans two batches, and yield each batch with its cell boundaries."""
    pending = None
    for block in iter_task_blocks(batches):
        pending = block if pending is None else pa.concat_batches([pending, block])
        keys = np.stack([pending[name].to_numpy() for name in _CELL])
        starts = (
            np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        ).tolist()
        if starts:
            yield pending[: starts[-1]], [0, *starts]
            pending = pending[starts[-1] :]
    if pending is not None:
        yield pending, [0, len(pending)]


def _label_components(adjacency: np.ndarray, roots: np.ndarray, first: int) -> None:
    """Label connected components in place using breadth-first search.

    Each linked member's entry in ``roots`` is set to ``first`` plus the lowest row index in its component.
    """
    if adjacency[0].all():
        roots[:] = first
        return
    for start in np.flatnonzero(adjacency.sum(axis=1) > 1):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = first + start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
