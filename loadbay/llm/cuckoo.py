"""A cuckoo filter (Fan et al., CoNEXT 2014): approximate set membership with deletion."""

from collections.abc import Iterable

import numpy as np

SLOTS_PER_BUCKET = 4

_MAX_EVICTIONS = 500


class CuckooFilter:
    """Stores a 16-bit fingerprint (tag) of each 64-bit hash in one of two candidate buckets.

    There are no false negatives, and the false positive rate is about 1 in 10,000. The lowest 16
    bits of a hash determine its tag, and the next bits determine its primary bucket.
    """

    def __init__(self, table: bytes | bytearray):
        """Wrap a serialized table. Pass bytes for read-only use or a bytearray to allow updates."""
        self._buckets = np.frombuffer(table, "<u2").reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def holding(cls, hashes: list[int]) -> "CuckooFilter":
        """Build a filter from `hashes` with a load factor of at most 0.5 to allow later inserts."""
        num_buckets = 1 << (2 * len(hashes) // SLOTS_PER_BUCKET).bit_length()
        while not (cuckoo := cls(bytearray(2 * SLOTS_PER_BUCKET * num_buckets))).insert(
            hashes
        ):
            num_buckets *= 2
        return cuckoo

    def to_bytes(self) -> bytes:
        """Serialize the bucket table."""
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        tags, primary, alternate = self._places(hashes)
        slots = np.hstack([self._buckets[primary], self._buckets[alternate]])
        return (slots == tags[:, None]).any(axis=1)

    def insert(self, hashes: Iterable[int]) -> bool:
        """Insert hashes. Return False if the table overflowed and must be rebuilt."""
        return all(map(self._insert, hashes))

    def delete(self, hashes: Iterable[int]) -> None:
        """Delete hashes. Deleting one that was never inserted could remove another hash's tag."""
        for hash_value in hashes:
            tag, primary, alternate = self._places(hash_value)
            if not (self._replace(primary, tag, 0) or self._replace(alternate, tag, 0)):
                raise KeyError(hash_value)

    def _places(self, hashes):
        tags = (hashes & 0xFFFF) % 0xFFFF + 1
        primary = hashes >> 16 & len(self._buckets) - 1
        return tags, primary, self._other(primary, tags)

    def _other(self, bucket, tag):
        return (bucket ^ tag * 0x5BD1E995 >> 8) & len(self._buckets) - 1

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        tags = self._buckets[bucket].tolist()
        if old_tag in tags:
            self._buckets[bucket, tags.index(old_tag)] = new_tag
        return old_tag in tags

    def _insert(self, hash_value: int) -> bool:
        tag, primary, bucket = self._places(hash_value)
        if self._replace(primary, 0, tag):
            return True
        for eviction in range(_MAX_EVICTIONS):
            if self._replace(bucket, 0, tag):
                return True
            slot = hash((tag, eviction)) % SLOTS_PER_BUCKET
            tag, self._buckets[bucket, slot] = int(self._buckets[bucket, slot]), tag
            bucket = self._other(bucket, tag)
        return False
