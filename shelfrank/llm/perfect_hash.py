"""Minimal perfect hashing of 64-bit keys, looked up many at a time.

Keys are dealt to a fixed number of shards and every shard is built on its own,
so a large key set is built by many tasks.  A shard has levels: keys that fall
alone into a slot of a level stay there, the others move on to the next level.
The number of taken slots before a key's own is its index, so the indexes of n
keys are exactly 0 to n-1.  The keys themselves are kept in that order, which
tells keys that were never in the set from those that were.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SHARDS = 256
# Slots for each key of a level: more slots take more memory and fewer levels.
ROOM = 2.5


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64 well-mixed bits of each key, another set of them for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def shard_of(keys: np.ndarray) -> np.ndarray:
    return _shards(_mixed(keys, 0))


def _shards(mixed: np.ndarray) -> np.ndarray:
    return (mixed % np.uint64(SHARDS)).astype(np.int64)


def _slots(mixed: np.ndarray, size) -> np.ndarray:
    """A slot below each size, from the bits that don't choose the shard."""
    return ((mixed >> np.uint64(32)) * np.asarray(size, dtype=np.uint64) >> np.uint64(32)).astype(np.int64)


def build_shard(keys: np.ndarray) -> tuple[list[int], bytes, np.ndarray]:
    """Slots of each level, one bit for each slot, and the distinct keys in the order of their indexes."""
    sizes, bits, ordered = [], [], []
    rest = np.asarray(keys, dtype=np.int64)
    while len(rest):
        size = 64 * int(np.ceil(ROOM * len(rest) / 64))
        slot = _slots(_mixed(rest, len(sizes)), size)
        alone = np.bincount(slot, minlength=size) == 1
        stays = alone[slot]
        sizes.append(size)
        bits.append(alone)
        ordered.append(rest[stays][np.argsort(slot[stays])])
        rest = rest[~stays]
    if not sizes:
        return [], b"", rest
    return sizes, np.packbits(np.concatenate(bits), bitorder="little").tobytes(), np.concatenate(ordered)


class PerfectHash:
    """The index of a key among those of the given shards; -1 for any other key."""

    def __init__(self, shards: Iterable[tuple[int, list[int], bytes, bytes]]) -> None:
        """``shards`` has (shard, sizes, bits, keys packed as 64-bit integers)."""
        shards = list(shards)
        levels = max((len(sizes) for _, sizes, _, _ in shards), default=0)
        bits = b"".join(s[2] for s in shards) + bytes(8)  # the last word is empty: missing levels point there
        self.words = np.frombuffer(bits, dtype="<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.keys = np.frombuffer(b"".join(s[3] for s in shards), dtype="<i8")
        self.starts = np.full((levels, SHARDS), 64 * (len(self.words) - 1))
        self.sizes = np.ones((levels, SHARDS), dtype=np.uint64)
        self.offsets: dict[int, tuple[int, int]] = {}
        at, first = 0, 0
        for shard, sizes, _, keys in shards:
            self.offsets[shard] = first, first + len(keys) // 8
            first += len(keys) // 8
            for level, size in enumerate(sizes):
                self.starts[level, shard], self.sizes[level, shard] = at, size
                at += size

    def index(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1)
        mixed, rest = _mixed(keys, 0), np.arange(len(keys))
        shard = _shards(mixed)
        for level in range(len(self.starts)):
            mixed = _mixed(keys, level) if level else mixed
            slot = self.starts[level][shard] + _slots(mixed, self.sizes[level][shard])
            word, bit = self.words[slot >> 6], (slot & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = word[hit] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            at = self.before[slot[hit] >> 6] + np.bitwise_count(below)
            found[rest[hit]] = np.where(self.keys[at] == keys[hit], at, -1)
            keys, shard, rest = keys[~hit], shard[~hit], rest[~hit]
            if not len(rest):
                break
        return found
