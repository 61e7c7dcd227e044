"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, ESA 2009)."""

from array import array
from collections.abc import Collection
from itertools import count

from xxhash import xxh3_64_intdigest


class PerfectHash:
    """Maps n distinct keys to unique slots 0 to n - 1. Unknown keys also map to a slot, so callers must compare keys.

    The first hash selects a bucket. Each bucket stores the seed of a second hash that maps its keys to free slots or,
    if it has a single key, the bitwise complement of that key's slot.
    """

    def __init__(self, keys: Collection[bytes]) -> None:
        size = len(keys)
        if not size or len(set(keys)) < size:
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        buckets: list[list[bytes]] = [[] for _ in range(size)]
        for key in keys:
            buckets[xxh3_64_intdigest(key) % size].append(key)
        self._size = size
        self._displacements = array("i", [0]) * size
        free_slots = set(range(size))
        for bucket_index, bucket in sorted(
            enumerate(buckets), key=lambda entry: -len(entry[1])
        ):
            if len(bucket) > 1:
                self._displacements[bucket_index] = self._settle(bucket, free_slots)
            elif bucket:
                self._displacements[bucket_index] = ~free_slots.pop()

    def slot(self, key: bytes) -> int:
        displacement = self._displacements[xxh3_64_intdigest(key) % self._size]
        return (
            ~displacement
            if displacement < 0
            else xxh3_64_intdigest(key, displacement) % self._size
        )

    def _settle(self, bucket: list[bytes], free_slots: set[int]) -> int:
        """Return the first seed that maps each key to a distinct free slot, and remove those from `free_slots`."""
        for seed in count(1):
            slots = {xxh3_64_intdigest(key, seed) % self._size for key in bucket}
            if len(slots) == len(bucket) and slots <= free_slots:
                break
        free_slots.difference_update(slots)
        return seed
