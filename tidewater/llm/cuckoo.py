"""A cuckoo filter: approximate set membership with insertion and deletion, about two bytes a key."""

from __future__ import annotations

import numpy as np

SLOTS, KICKS, FULL = 4, 200, 0.9


def _spread(x: np.ndarray | int, m: int):
    """Where a fingerprint's second bucket lies relative to its first, for ``m`` buckets."""
    return (x * 0x5BD1E995 >> 7) & (m - 1)


class CuckooFilter:
    """Layers of buckets of four 16-bit fingerprints. Keys are 64-bit hashes, each inserted once.

    A key lies in one of two buckets of one layer. When a layer is nearly full or a key finds no
    place there, a layer twice as large is added, so no insertion fails. Membership has no false
    negatives and, per layer, about one false positive in 8,000.
    """

    def __init__(self, buckets: int = 256):
        self.layers = [np.zeros((buckets, SLOTS), np.uint16)]

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        self, at = cls.__new__(cls), 0
        self.layers = []
        while at < len(data):
            m = int(np.frombuffer(data, "<u8", 1, at)[0])
            self.layers.append(np.frombuffer(data, "<u2", m * SLOTS, at + 8).reshape(m, SLOTS).copy())
            at += 8 + 2 * m * SLOTS
        return self

    def to_bytes(self) -> bytes:
        return b"".join(np.array([len(t)], "<u8").tobytes() + t.astype("<u2").tobytes() for t in self.layers)

    @staticmethod
    def _parts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint (never zero, which marks a free slot) and bucket hash of each key."""
        keys = np.asarray(keys, np.uint64)
        return (keys >> np.uint64(48)).astype(np.int64) % 65535 + 1, (keys & np.uint64(0xFFFFFFFFFF)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, at = self._parts(keys)
        found = np.zeros(len(prints), bool)
        for t in self.layers:
            one = at & (len(t) - 1)
            for bucket in (one, one ^ _spread(prints, len(t))):
                found |= (t[bucket] == prints[:, None]).any(axis=1)
        return found

    def insert(self, keys: np.ndarray) -> None:
        for p, a in zip(*(x.tolist() for x in self._parts(keys))):
            t = self.layers[-1]
            if np.count_nonzero(t[a & (len(t) - 1)]) == SLOTS and np.count_nonzero(t) > FULL * t.size or not self._place(t, p, a & (len(t) - 1)):
                self.layers.append(np.zeros((2 * len(t), SLOTS), np.uint16))
                self._place(self.layers[-1], p, a & (2 * len(t) - 1))

    @staticmethod
    def _place(t: np.ndarray, p: int, bucket: int) -> bool:
        """Put ``p`` into its bucket or the other one, moving others on; leaves ``t`` as it was if that fails."""
        moved = []
        for kick in range(KICKS):
            for b in (bucket, bucket ^ _spread(p, len(t))):
                free = np.flatnonzero(t[b] == 0)
                if len(free):
                    t[b, free[0]] = p
                    return True
            bucket, slot = b, kick % SLOTS
            moved.append((bucket, slot, int(t[bucket, slot])))
            t[bucket, slot], p = p, moved[-1][2]
        for bucket, slot, old in reversed(moved):
            t[bucket, slot] = old
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted before.

        Equal fingerprints in the same buckets of one layer stand for each other, but not across layers,
        where another key may own the match. A key that matches in several layers therefore stays, as a
        false positive, so that no other key is lost.
        """
        for p, a in zip(*(x.tolist() for x in self._parts(keys))):
            found = []
            for t in self.layers:
                one = a & (len(t) - 1)
                slots = [(t, b, s) for b in (one, one ^ _spread(p, len(t))) for s in np.flatnonzero(t[b] == p)]
                found += slots[:1]
            if len(found) == 1:
                t, b, s = found[0]
                t[b, s] = 0
