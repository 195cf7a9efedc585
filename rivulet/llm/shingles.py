"""Word shingles of texts as sets of 64-bit hashes, and MinHash signatures."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Hashes every run of ``width`` words of a text.

    Words are what white space separates, in lower case. A text with fewer
    words has one shingle made of all of them; a text without words has none.
    Words and shingles are hashed with polynomials over numpy arrays, so a
    text of any length costs a few vector operations per byte.
    """

    def __init__(self, width: int = 5) -> None:
        self.width = width
        self.forward = _powers(BASE, 1 << 16)
        self.backward = _powers(pow(BASE, -1, 1 << 64), 1 << 16)
        self.steps = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)

    def _reserve(self, n: int) -> None:
        if n > len(self.forward):
            self.forward = _powers(BASE, 2 * n)
            self.backward = _powers(pow(BASE, -1, 1 << 64), 2 * n)

    def words(self, text: str | None) -> np.ndarray:
        """One hash per word, in order."""
        plain = " ".join((text or "").lower().split()).encode("utf-8", "surrogatepass")
        if not plain:
            return np.empty(0, np.uint64)
        data = np.frombuffer(plain, np.uint8)
        self._reserve(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.forward[: len(data)], out=sums[1:])
        gaps = np.flatnonzero(data == 32)
        starts = np.concatenate(([0], gaps + 1))
        ends = np.concatenate((gaps, [len(data)]))
        return mix((sums[ends] - sums[starts]) * self.backward[starts])

    def ordered(self, text: str | None) -> np.ndarray:
        """One hash per shingle, in order, with repeats."""
        words = self.words(text)
        width = min(self.width, len(words))
        if not width:
            return words
        n = len(words) - width + 1
        total = np.full(n, width, np.uint64)
        for k in range(width):
            total += words[k : k + n] * self.steps[k]
        return mix(total)

    def __call__(self, text: str | None) -> np.ndarray:
        """The distinct shingle hashes, ascending."""
        return np.unique(self.ordered(text))


class MinHasher:
    """``size`` MinHash values of a set of hashes, as 32-bit integers."""

    def __init__(self, size: int, seed: int = 1) -> None:
        numbers = np.random.default_rng(seed)
        self.a = numbers.integers(1, 1 << 63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.b = numbers.integers(0, 1 << 63, size, dtype=np.uint64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        least = np.full(len(self.a), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(hashes), 2048):
            part = hashes[start : start + 2048]
            np.minimum(least, (part[:, None] * self.a + self.b).min(axis=0), out=least)
        return (mix(least) >> np.uint64(32)).astype(np.uint32)
