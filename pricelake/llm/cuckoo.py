"""Cuckoo filters in numpy: small sets of 128-bit keys that can also forget.

A key is held as a fingerprint of 16 bits in one of two buckets. A key may be
added several times, and the filter tells at least how often. It may report more
copies than there are, as fingerprints can be alike, but never fewer.
"""

from __future__ import annotations

import numpy as np

from pricelake.llm.words import mixed

BUCKETS, SLOTS = 1 << 12, 4
#: A table is filled to this part; then another one is begun.
FULL = 0.85


def _partner(bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """The other bucket of a fingerprint; the partner's partner is the bucket itself."""
    return bucket ^ ((mixed(prints.astype(np.uint64)) & np.uint64(BUCKETS - 1)).astype(np.int64) | 1)


class CuckooFilter:
    """Fingerprints in tables of equal size, so that a copy is as good in any of them."""

    def __init__(self, data: bytes | None = None):
        self.tables = [t.copy() for t in np.frombuffer(data or b"", dtype=np.uint16).reshape(-1, BUCKETS, SLOTS)]

    def __bytes__(self) -> bytes:
        return b"".join(table.tobytes() for table in self.tables)

    @staticmethod
    def _places(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        halves = np.frombuffer(b"".join(keys), dtype="<u8").reshape(-1, 2)
        prints = np.maximum(halves[:, 1] & np.uint64(0xFFFF), 1).astype(np.uint16)
        bucket = (halves[:, 0] & np.uint64(BUCKETS - 1)).astype(np.int64)
        return prints, bucket, _partner(bucket, prints)

    def copies(self, keys: list[bytes]) -> np.ndarray:
        """How often each key is held, or more."""
        prints, one, two = self._places(keys)
        found = np.zeros(len(prints), dtype=np.int64)
        for table in self.tables:
            for bucket in (one, two):
                found += (table[bucket] == prints[:, None]).sum(axis=1)
        return found

    def add(self, keys: list[bytes]) -> None:
        """Holds one more copy of each key."""
        prints, bucket, _ = self._places(keys)
        while len(prints):
            room = int(FULL * BUCKETS * SLOTS) - np.count_nonzero(self.tables[-1]) if self.tables else 0
            if room <= 0:
                self.tables.append(np.zeros((BUCKETS, SLOTS), dtype=np.uint16))
                continue
            left = self._settle(self.tables[-1], prints[:room], bucket[:room])
            if len(left[0]):
                self.tables.append(np.zeros((BUCKETS, SLOTS), dtype=np.uint16))
            prints, bucket = np.append(left[0], prints[room:]), np.append(left[1], bucket[room:])

    @staticmethod
    def _settle(table: np.ndarray, prints: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Puts fingerprints in their buckets; those that find no place are returned.

        In each turn, a bucket takes one. If it is full, it gives up another,
        which moves on to its partner bucket.
        """
        for turn in range(500):
            if not len(prints):
                break
            here, chosen = np.unique(bucket, return_index=True)
            free = table[here] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % SLOTS)
            out = table[here, slot]
            table[here, slot] = prints[chosen]
            moved = out != 0
            rest = np.ones(len(prints), dtype=bool)
            rest[chosen] = False
            prints, bucket = (
                np.append(prints[rest], out[moved]),
                np.append(bucket[rest], _partner(here[moved], out[moved])),
            )
        return prints, bucket

    def remove(self, keys: list[bytes]) -> None:
        """Gives up one copy of each key; all must have been added before."""
        prints, one, two = self._places(keys)
        for table in self.tables:
            while len(prints):
                # Equal fingerprints of the same two buckets take turns.
                _, chosen = np.unique(np.minimum(one, two) << 16 | prints, return_index=True)
                gone = np.zeros(len(prints), dtype=bool)
                for bucket in (one, two):
                    left = chosen[~gone[chosen]]
                    match = table[bucket[left]] == prints[left, None]
                    hit = match.any(axis=1)
                    table[bucket[left[hit]], match[hit].argmax(axis=1)] = 0
                    gone[left[hit]] = True
                if not gone.any():
                    break
                prints, one, two = prints[~gone], one[~gone], two[~gone]
