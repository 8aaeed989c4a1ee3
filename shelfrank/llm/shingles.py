"""Word shingles and MinHash signatures in NumPy, for use inside tasks."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
# Longer texts are hashed in stretches, cut between words, to bound memory.
STRETCH = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones((2, 1), dtype=np.uint64)


def _power_tables(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2^64, grown as needed."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, 2 * _powers.shape[1])
        steps = np.ones((2, size), dtype=np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _stretch_hashes(text: bytes) -> np.ndarray:
    codes = np.frombuffer(text, dtype=np.uint8)
    white = np.ones(len(codes) + 2, dtype=bool)
    white[1:-1] = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.flatnonzero(white[1:] != white[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes + np.uint64(1)) * up[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, A-Z in lower case; equal words have equal hashes everywhere."""
    data = text.encode("utf-8", "surrogatepass").lower()
    if len(data) <= STRETCH:
        return _stretch_hashes(data)
    parts, at = [], 0
    while at < len(data):
        end = at + STRETCH
        while end < len(data) and data[end] not in b" \t\n\x0b\x0c\r":
            end += 1
        parts.append(_stretch_hashes(data[at:end]))
        at = end
    return np.concatenate(parts)


def shingle_set(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words.

    A shorter text is one shingle as a whole; a text without words has none.
    """
    hashes = word_hashes(text)
    if len(hashes) == 0:
        return hashes
    width = min(size, len(hashes))
    run = np.full(len(hashes) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        run = run * _BASE + hashes[i : len(hashes) - width + 1 + i]
    return np.unique(mixed(run))


class BandHasher:
    """MinHash signatures cut into bands of equal row count."""

    def __init__(self, bands: int, rows: int, seed: int = 42) -> None:
        rng = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        n = bands * rows
        self.flip = rng.integers(0, 1 << 32, (n, 1), dtype=np.uint32)
        self.factor = rng.integers(0, 1 << 31, (n, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.weights = mixed(rng.integers(0, 1 << 63, (1, rows), dtype=np.uint64)) | np.uint64(1)
        self.salt = mixed(np.arange(1, bands + 1, dtype=np.uint64))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(self.bands * self.rows, 0xFFFFFFFF, dtype=np.uint32)
        for at in range(0, len(short), 512):
            part = (short[None, at : at + 512] ^ self.flip) * self.factor
            np.minimum(lowest, part.min(axis=1), out=lowest)
        return lowest

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        """One signed 64-bit key for each band; no keys for an empty set."""
        if len(shingles) == 0:
            return np.empty(0, dtype=np.int64)
        rows = self.signature(shingles).reshape(self.bands, self.rows).astype(np.uint64)
        return mixed((rows * self.weights).sum(axis=1, dtype=np.uint64) ^ self.salt).view(np.int64)


def choose_bands(threshold: float, recall: float, most_hashes: int = 224) -> tuple[int, int]:
    """(bands, rows) that find a pair at the threshold with at least this probability.

    Of the choices that fit the number of hashes the one with the most rows is
    taken, since it proposes the fewest pairs below the threshold.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(threshold**rows))))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"{most_hashes} hashes can't reach a recall of {recall} at {threshold}")
    return best
