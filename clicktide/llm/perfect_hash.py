"""Minimal perfect hashing of a fixed set of byte strings, using hash-and-displace (Belazzougui et al., 2009)."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHashMap:
    """A read-only map with exactly one slot per key. A lookup takes at most two hashes and one comparison."""

    def __init__(self, mapping: Mapping[bytes, int]) -> None:
        if not mapping:
            raise ValueError("A perfect hash needs at least one key")
        size = self._size = len(mapping)
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in mapping:
            buckets[xxh3_64_intdigest(key) % size].append(key)
        # Each bucket stores a seed that hashes its keys to free slots. Single-key buckets store ~slot instead.
        self._seeds = [0] * size
        free_slots = set(range(size))
        for bucket, keys in sorted(
            enumerate(buckets), key=lambda entry: -len(entry[1])
        ):
            if len(keys) == 1:
                self._seeds[bucket] = ~free_slots.pop()
            elif keys:
                self._seeds[bucket] = _find_seed_and_reserve_slots(
                    keys, free_slots, size
                )
        self._keys = sorted(mapping, key=self.slot)
        self._values = [mapping[key] for key in self._keys]

    def slot(self, key: bytes) -> int:
        """Return the slot index of ``key``. An unknown key maps to an arbitrary occupied slot."""
        seed = self._seeds[xxh3_64_intdigest(key) % self._size]
        return ~seed if seed < 0 else xxh3_64_intdigest(key, seed) % self._size

    def get(self, key: bytes) -> int | None:
        """Return the value for ``key``, or ``None`` if it is not in the map."""
        slot = self.slot(key)
        return self._values[slot] if self._keys[slot] == key else None


def _find_seed_and_reserve_slots(
    keys: list[bytes], free_slots: set[int], size: int
) -> int:
    """Return the first seed that hashes the keys to distinct free slots, and remove those from ``free_slots``."""
    trials = (
        (seed, {xxh3_64_intdigest(key, seed) % size for key in keys})
        for seed in count(1)
    )
    seed, slots = next(
        (seed, slots)
        for seed, slots in trials
        if len(slots) == len(keys) and slots <= free_slots
    )
    free_slots -= slots
    return seed
