"""Min/max index for data skipping: find a table's batches by time range without scanning the rest."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession

from clicktide.sources.files import SharedPath

_BITS_PER_LEVEL = 4
_MAX_PROBES = 32


class Extent(NamedTuple):
    """Inclusive min/max range of values, usually timestamps, covered by a set of rows."""

    low: int
    high: int

    def widened(self, margin: int) -> Extent:
        """Return this extent expanded by ``margin`` on both sides."""
        return Extent(self.low - margin, self.high + margin)

    def overlaps(self, other: Extent) -> bool:
        """Return whether this extent intersects ``other``."""
        return self.low <= other.high and other.low <= self.high


class ExtentIndex:
    """Index of batch extents, stored as empty marker files named ``<bits>/<bucket>/<batch>_<low>_<high>``.

    A bucket spans ``2 ** bits`` values. Each extent is indexed under the one or two buckets of similar width that it
    overlaps. A lookup lists only the buckets around the query range, so its cost scales with the number of nearby
    batches rather than the full history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = SharedPath(spark, path)

    def put(self, batch_id: int, extents: Iterable[Extent]) -> None:
        """Index the extents of a batch. Batches must be added in order."""
        for low, high in extents:
            bits = ((high - low).bit_length() // _BITS_PER_LEVEL + 1) * _BITS_PER_LEVEL
            for bucket in {low >> bits, high >> bits}:
                self._folder.touch(f"{bits}/{bucket}/{batch_id}_{low}_{high}")
            if not self.has_batch_before(batch_id + 1):
                self._folder.touch(f"first/{batch_id}")

    def has_batch_before(self, batch_id: int) -> bool:
        """Return whether any earlier batch has an indexed extent."""
        return any(int(name) < batch_id for name in self._folder.names("first"))

    def batches(self, extents: Iterable[Extent]) -> set[int]:
        """Return the IDs of the batches that overlap any of ``extents``."""
        levels = [int(name) for name in self._folder.names() if name.isdigit()]
        batch_ids = set()
        for extent in extents:
            for name in (
                name for bits in levels for name in self._entries_near(extent, bits)
            ):
                batch_id, *bounds = map(int, name.split("_"))
                if extent.overlaps(Extent(*bounds)):
                    batch_ids.add(batch_id)
        return batch_ids

    def _entries_near(self, extent: Extent, bits: int) -> list[str]:
        buckets = range(extent.low >> bits, (extent.high >> bits) + 1)
        if buckets.stop - buckets.start > _MAX_PROBES:
            buckets = [
                bucket
                for bucket in map(int, self._folder.names(str(bits)))
                if bucket in buckets
            ]
        return [
            name
            for bucket in buckets
            for name in self._folder.names(f"{bits}/{bucket}")
        ]
