"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each task searches one shard
for one block. Neither side is broadcast or collected, so both may be of any size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.session import run_concurrently, get_shuffle_partitions

_QUERIES_PER_BATCH = 256


def quantize(vector_col: str, scale: int = 1024) -> Column:
    """Quantize each component x to ``floor(scale * x)``. A vector with a null or non-finite component becomes null."""
    components = F.col(vector_col).cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` vectors per query: ``query_id``, 1-based ``rank``, ``vec_id`` and inner product ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Self-matches are excluded by
    id, and ties go to the smaller id. Rows with a null id, vector or component are dropped, and shorter vectors are
    zero-padded. Duplicate vectors match once per row; queries are deduplicated by id, keeping the greatest vector. If
    either input is empty, so is the result. A top score that overflows 64 bits raises an error.
    """
    if min(k, shard_rows, block_rows) < 1:
        raise ValueError("k, shard_rows and block_rows must be positive")
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    n_queries, n_vectors = run_concurrently(
        vectors.sparkSession, queries.count, vectors.count
    )
    n_blocks = n_queries // block_rows + 1
    n_shards = n_vectors // shard_rows + 1

    def group_by_cell(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucket = {
            bucket_col: F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")
        }
        replica_ids = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        # Set the partition count explicitly: Spark coalesces partitions by size, but cells are small and CPU-heavy.
        n_partitions = min(
            n_blocks * n_shards, 4 * get_shuffle_partitions(df.sparkSession)
        )
        cells = (
            df.withColumns(bucket)
            .withColumn(replica_col, replica_ids)
            .repartition(n_partitions, "block", "shard")
        )
        return cells.groupBy("block", "shard")

    query_groups = group_by_cell(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector")),
        "block",
        n_blocks,
        "shard",
        n_shards,
    )
    hits = query_groups.cogroup(
        group_by_cell(vectors, "shard", n_shards, "block", n_blocks)
    ).applyInArrow(
        lambda block, shard: _search_cell(block, shard, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """An index over a shard's vectors, with one list of row indices per dimension, sorted by that component."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._lists = np.argsort(vectors, axis=0, kind="stable")
        self._components = np.take_along_axis(vectors, self._lists, axis=0)
        self.scores_computed = 0

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and scores, ordered by descending score and then by row.

        The lists are scanned from both ends, since a negative weight favors low components, and each new row is scored
        in full. The components at the current depth give an upper bound on the score of any unseen row, so a query
        stops as soon as its k-th score exceeds that threshold.
        """
        size = len(self._vectors)
        k, unseen = min(k, size), np.ones(size, bool)
        # Each sort key packs the score and the row index, so ties need no separate handling.
        top_keys = np.zeros((len(queries), k), queries.dtype)
        keys = np.zeros((len(queries), 0), queries.dtype)
        active, depth = np.arange(len(queries)), 0
        while len(active):
            step = slice(depth, min(2 * depth + 1, size))
            weights = queries[active]
            candidates = np.unique([self._lists[step], self._lists[::-1][step]])
            rows = candidates[unseen[candidates]]
            depth = step.stop
            unseen[rows] = False
            self.scores_computed += len(active) * len(rows)
            keys = np.hstack(
                [
                    keys,
                    weights @ self._vectors[rows].T * size
                    + (size - 1 - rows).astype(keys.dtype),
                ]
            )
            if keys.shape[1] < k:
                continue
            keys = np.partition(keys, -k, axis=1)[:, -k:]
            lowest = self._components[depth - 1]
            highest = self._components[-depth]
            threshold = np.maximum(weights * lowest, weights * highest).sum(axis=1)
            done = (keys[:, 0] // size > threshold) | (not unseen.any())
            top_keys[active[done]] = keys[done]
            active, keys = active[~done], keys[~done]
        top_keys = np.sort(top_keys, axis=1)[:, ::-1]
        return (size - 1 - top_keys % size).astype(np.int64), top_keys // size


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _search_cell(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    hits = [np.zeros((3, 0), np.int64)]
    if len(block) and len(shard):
        shard = shard.sort_by("vec_id")
        query_ids = block["vec_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        queries, vectors = _to_exact_matrices(
            block["vector"].combine_chunks(), shard["vector"].combine_chunks()
        )
        index = SortedLists(vectors)
        self_match_counts = np.searchsorted(
            vec_ids, query_ids, "right"
        ) - np.searchsorted(vec_ids, query_ids, "left")
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            rows, scores = index.search(
                queries[batch], k + int(self_match_counts[batch].max())
            )
            hit_query_ids = np.broadcast_to(query_ids[batch, None], rows.shape)
            not_self = vec_ids[rows] != hit_query_ids
            hits.append(
                np.stack(
                    [
                        hit_query_ids[not_self],
                        vec_ids[rows][not_self],
                        scores[not_self].astype(np.int64),
                    ]
                )
            )
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def _to_exact_matrices(
    queries: pa.ListArray, vectors: pa.ListArray
) -> list[np.ndarray]:
    """Zero-pad both sides to the same width, using the fastest dtype that represents every sort key exactly."""
    lengths = [side.value_lengths().to_numpy() for side in (queries, vectors)]
    width = max(1, *(int(side_lengths.max()) for side_lengths in lengths))
    matrices, largest_key = [], width * len(vectors)
    for side, side_lengths in zip((queries, vectors), lengths, strict=True):
        matrix = np.zeros((len(side), width), np.int64)
        matrix[np.arange(width) < side_lengths[:, None]] = side.flatten().to_numpy()
        largest_key *= max(int(matrix.max()), -int(matrix.min())) + 1
        matrices.append(matrix)
    dtype = (
        np.float64
        if largest_key < 1 << 53
        else np.int64 if largest_key < 1 << 63 else object
    )
    return [matrix.astype(dtype) for matrix in matrices]
