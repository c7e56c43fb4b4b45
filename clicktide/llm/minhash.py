"""Near-duplicate detection using b-bit MinHash (Li and Koenig, 2010).

Documents with identical shingle sets are deduplicated first. The rest are bucketed by LSH banding, and Jaccard
similarity within each bucket is estimated by a popcount over the packed low bits of the MinHash values. Documents
connected by these estimates form a candidate group. Only candidate texts are read again, and every edge is verified
against the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clicktide.llm.batches import (
    map_column_batches,
    unflatten_bytes,
    flatten_bytes,
    mix64,
    scratch_name,
    sanitize_text,
)
from clicktide.llm.linking import spanning_links
from clicktide.llm.shingles import ShingleSets
from clicktide.operators.graph import connected_components
from clicktide.operators.joins import broadcast_if_small, salted_lookup_join
from clicktide.session import ScratchSpace, materialize, materialize_and_measure

# How many standard deviations below the threshold an estimate may fall and still be verified against the full sets.
_ESTIMATE_SLACK = 5
_SHINGLES_PER_MEMBER = 1024


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and sketching parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_rows) ** bands``: with the defaults,
    3 in a million at 0.8 and less than one in 10^12 at 0.9. ``block_members`` limits how many documents a task
    compares at once.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    bits: int = 4
    block_members: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.bits not in (1, 2, 4, 8):
            raise ValueError("threshold must be in (0, 1] and bits 1, 2, 4 or 8")
        if min(self.shingle_words, self.bands, self.band_rows, self.block_members) < 1:
            raise ValueError(
                "shingle_words, bands, band_rows and block_members must be positive"
            )

    @property
    def minima(self) -> int:
        """The number of hash functions."""
        return self.bands * self.band_rows

    def sketch(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, list[bytes], pa.Array, pa.Array]:
        """Return each text's shingle count, shingle set digest, LSH bucket per band and packed signature."""
        shingles = ShingleSets.of(texts, self.shingle_words)
        minhashes = self._minima(shingles)
        row_offsets = np.arange(len(texts) + 1)
        buckets = mix64(
            minhashes.reshape(len(texts), self.bands, self.band_rows).sum(axis=2)
        ).view(np.int64)
        low_bits = np.unpackbits(
            minhashes.astype(np.uint8)[..., None],
            axis=2,
            count=self.bits,
            bitorder="little",
        )
        padded = np.pad(
            low_bits.reshape(len(texts), -1),
            [(0, 0), (0, -self.minima * self.bits % 64)],
        )
        packed = np.packbits(padded, axis=1, bitorder="little")
        return (
            np.diff(shingles.bounds),
            list(
                map(xxh3_128_digest, np.split(shingles.hashes, shingles.bounds[1:-1]))
            ),
            pa.ListArray.from_arrays(row_offsets * self.bands, buckets.ravel()),
            unflatten_bytes(packed.ravel(), row_offsets * packed.shape[1]),
        )

    def estimate(self, signatures: np.ndarray) -> np.ndarray:
        """Estimate pairwise similarity from signatures (rows of 64-bit words), correcting for low-bit collisions."""
        low_bit_mask = np.uint64(
            (1 << 64) // ((1 << self.bits) - 1) if self.bits > 1 else (1 << 64) - 1
        )
        mismatches = np.empty((len(signatures), len(signatures)), np.int32)
        for start in range(0, len(signatures), 16):
            diff_bits = signatures[start : start + 16, None] ^ signatures
            for step in range(self.bits.bit_length() - 1):
                diff_bits |= diff_bits >> np.uint64(1 << step)
            mismatches[start : start + 16] = np.bitwise_count(
                diff_bits & low_bit_mask
            ).sum(axis=2, dtype=np.int32)
        return 1 - mismatches / (self.minima * (1 - 0.5**self.bits))

    def compare_signatures(self, signatures: pa.Array) -> Callable[[slice], np.ndarray]:
        """Return an adjacency function for pairs whose estimate reaches the threshold, allowing for sampling error."""
        words = np.frombuffer(flatten_bytes(signatures)[0].tobytes(), "<u8").reshape(
            len(signatures), -1
        )
        p_no_collision = 1 - 0.5**self.bits
        p_mismatch = (1 - self.threshold) * p_no_collision
        cutoff = (
            self.threshold
            - _ESTIMATE_SLACK
            * math.sqrt(p_mismatch * (1 - p_mismatch) / self.minima)
            / p_no_collision
        )
        return lambda rows: self.estimate(words[rows]) >= cutoff

    def compare_texts(self, texts: pa.Array) -> Callable[[slice], np.ndarray]:
        """Return an adjacency function that checks exact Jaccard similarity against the threshold using integers."""
        shingles = ShingleSets.of(texts, self.shingle_words)
        ratio = Fraction(self.threshold).limit_denominator(10_000)

        def get_adjacency(rows: slice) -> np.ndarray:
            intersection = shingles.intersections(rows)
            union = (
                intersection.diagonal()[:, None]
                + intersection.diagonal()
                - intersection
            )
            return ratio.denominator * intersection >= ratio.numerator * union

        return get_adjacency

    def _minima(self, shingles: ShingleSets) -> np.ndarray:
        """Return each set's minimum hash per permutation, remixed so that all bits are uniformly distributed."""
        seeds = mix64(np.arange(1, self.minima + 1, dtype=np.uint64))
        values = shingles.hashes.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(shingles.bounds))
        minhashes = np.zeros((len(shingles.bounds) - 1, self.minima), np.uint64)
        starts = shingles.bounds[non_empty]
        for index, multiplier in enumerate(seeds.astype(np.uint32) | np.uint32(1)):
            minhashes[non_empty, index] = np.minimum.reduceat(
                values * multiplier, starts
            )
        return mix64(minhashes ^ seeds)


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster ``docs`` (``doc_id``, ``text``) into groups of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``. Texts that are null or have no words
    never match. Rows with a null id never match either, and are kept. Rows with the same id are one document with the
    edges of all its texts. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    sketch_schema = (
        "n_shingles bigint, digest binary, buckets array<bigint>, signature binary"
    )
    sketched = map_column_batches(
        texts, F.col("text"), sketch_schema, lambda: minhash.sketch
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        # Materialize the sketches so that the generated ids stay stable.
        with_ids = sketched.withColumns(
            {"id": F.monotonically_increasing_id(), "text_hash": F.xxhash64("text")}
        )
        sketches = scratch.store(with_ids.drop("text"), "sketches")
        eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        digest_groups = eligible.groupBy("digest").agg(
            F.expr("min((id, doc_id)) AS first"), F.expr("count(*) AS size")
        )
        matched = salted_lookup_join(
            eligible.select("digest", "id", "doc_id"),
            digest_groups.filter("size > 1"),
            ["digest"],
        )
        duplicates = matched.filter("id > first.id").selectExpr(
            "id", "doc_id AS a", "first.doc_id AS b"
        )
        duplicates, n_duplicates = scratch.store_and_measure(
            duplicates, "copies", F.count("*")
        )
        deduplicated = eligible.join(
            broadcast_if_small(duplicates.select("id"), n_duplicates), "id", "left_anti"
        )
        deduplicated = scratch.store(deduplicated, "originals")

        near_duplicates = _verify_candidates(
            _find_candidates(deduplicated, minhash, scratch), texts, minhash, scratch
        )
        edges = duplicates.drop("id").unionByName(near_duplicates)
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "doc_id"
        )
        groups = sketches.join(components, "doc_id", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, doc_id) AS component_id",
            "component IS NULL AS kept",
        )
        return materialize(groups, "near-duplicates")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicate_groups` group, preserving all columns.

    If several rows share a kept id, only the one whose text sorts last is kept.
    """
    id_counts = (
        near_duplicate_groups(docs, minhash)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "kept")
        .count()
    )
    metrics = F.struct(F.count("*").alias("all"), F.count_if("kept").alias("repeated"))
    affected, counts = materialize_and_measure(
        id_counts.filter("NOT kept OR count > 1"), "dropped", metrics
    )
    deduplicated = docs.join(
        broadcast_if_small(affected.select("doc_id"), counts["all"]),
        "doc_id",
        "left_anti",
    )
    if counts["repeated"]:
        row_col = scratch_name("row")
        duplicate_id_rows = docs.join(
            affected.filter("kept").select("doc_id"), "doc_id", "left_semi"
        )
        one_per_id = duplicate_id_rows.groupBy("doc_id").agg(
            F.max_by(F.struct("*"), sanitize_text("text")).alias(row_col)
        )
        deduplicated = deduplicated.unionByName(one_per_id.select(f"{row_col}.*"))
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


def _find_candidates(
    sketches: DataFrame, minhash: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return the sketches with an estimated match in an LSH bucket, with their connected component as ``group``."""
    entries = sketches.select(F.explode("buckets").alias("group"), "id")
    shared_buckets = (
        entries.groupBy("group").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = salted_lookup_join(entries, shared_buckets, ["group"]).join(
        sketches.selectExpr("id", "signature AS payload"), "id"
    )
    members = members.withColumn(
        "blocks", F.ceil(F.col("size") / minhash.block_members)
    )
    components = connected_components(
        spanning_links(members, minhash.compare_signatures, scratch), scratch
    )
    groups = components.union(
        components.select("component", "component").distinct()
    ).toDF("id", "group")
    return sketches.select("id", "doc_id", "text_hash", "n_shingles").join(groups, "id")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Return edges ``(a, b)`` between document ids that span the true near duplicates among the candidates."""
    candidates, n_candidates = scratch.store_and_measure(
        candidates, "suspects", F.count("*")
    )
    weight = F.greatest(F.col("n_shingles") / _SHINGLES_PER_MEMBER, F.lit(1))
    n_blocks = F.least(F.count("*"), F.ceil(F.sum(weight) / minhash.block_members))
    group_sizes = candidates.groupBy("group").agg(
        F.count("*").alias("size"), n_blocks.alias("blocks")
    )
    lookup = broadcast_if_small(
        salted_lookup_join(candidates, group_sizes, ["group"]), n_candidates
    )
    members = texts.withColumn("text_hash", F.xxhash64("text")).join(
        lookup, ["doc_id", "text_hash"]
    )
    members = members.selectExpr(
        "group", "id", "text AS payload", "size", "blocks"
    ).distinct()
    edges = spanning_links(members, minhash.compare_texts, scratch)
    for endpoint in ("a", "b"):
        id_map = candidates.select(F.col("id").alias(endpoint), "doc_id")
        edges = (
            edges.join(broadcast_if_small(id_map, n_candidates), endpoint)
            .drop(endpoint)
            .withColumnRenamed("doc_id", endpoint)
        )
    return edges
