"""Cuckoo filters: sets of hashes in about two bytes each, from which hashes can be taken out again.

A hash leaves a 16-bit fingerprint in one of two buckets.  A filter never
forgets a hash that it holds, and takes about one foreign hash in 8,000 for one of
its own.  It grows by tables of the first one's size, so that equal fingerprints
stand for each other in all of them.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np

SLOTS = 4
LEAST_BUCKETS = 1 << 10
MOVES = 200


def _places(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and both buckets of each 64-bit hash; ``buckets`` is a power of two."""
    mark = (hashes >> np.uint64(48)).astype(np.int64) % 0xFFFF + 1
    first = (hashes & np.uint64(buckets - 1)).astype(np.int64)
    return mark, first, _other(first, mark, buckets)


def _other(bucket, mark, buckets: int):
    """The second bucket of a fingerprint, from either of them."""
    return bucket ^ (mark * 0x5BD1E995 & (buckets - 1))


class CuckooFilter:
    """Tables of fingerprints; ``tables`` can be stored and given back."""

    def __init__(self, tables: Iterable[bytes] = ()):
        self.tables = [np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy() for t in tables]

    def stored(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        for table in self.tables:
            mark, first, second = _places(hashes, len(table))
            found |= ((table[first] == mark[:, None]) | (table[second] == mark[:, None])).any(axis=1)
        return found

    def insert(self, hashes: np.ndarray) -> None:
        """Add hashes that the filter does not hold yet."""
        left = hashes
        if self.tables:
            left = left[~self._fill(self.tables[-1], left)]
        while len(left):
            buckets = len(self.tables[0]) if self.tables else max(LEAST_BUCKETS, 1 << int(len(left) * 1.2 / SLOTS).bit_length())
            self.tables.append(np.zeros((buckets, SLOTS), np.uint16))
            left = left[~self._fill(self.tables[-1], left)]

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that were inserted before."""
        for value in hashes:
            for table in self.tables:
                mark, *buckets = (int(x[0]) for x in _places(value[None], len(table)))
                at = [(b, s) for b in buckets for s in range(SLOTS) if table[b, s] == mark]
                if at:
                    table[at[0]] = 0
                    break

    @staticmethod
    def _fill(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Which hashes found room. The first that doesn't ends the attempt, without a trace."""
        buckets, rows, placed = len(table), table.tolist(), np.zeros(len(hashes), bool)
        choose = random.Random(len(hashes)).randrange
        for i, (mark, first, second) in enumerate(zip(*(x.tolist() for x in _places(hashes, buckets)), strict=True)):
            home = first if 0 in rows[first] else second
            moved = []
            while 0 not in rows[home] and len(moved) < MOVES:
                slot = choose(SLOTS)
                moved.append((home, slot, rows[home][slot]))
                rows[home][slot], mark = mark, rows[home][slot]
                home = _other(home, mark, buckets)
            if 0 not in rows[home]:
                for bucket, slot, before in reversed(moved):
                    rows[bucket][slot] = before
                break
            rows[home][rows[home].index(0)] = mark
            placed[i] = True
        table[:] = rows
        return placed
