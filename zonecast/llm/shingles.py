"""Hashes of byte ranges and word shingles, many texts at a time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_LOWER = bytes(i + 32 if 0x41 <= i <= 0x5A else i for i in range(256))


@lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and powers of the base and of its inverse."""
    letters = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    powers = np.full((2, size + 1), 1, np.uint64)
    powers[0, 1:] = np.uint64(_BASE)
    powers[1, 1:] = np.uint64(pow(_BASE, -1, 1 << 64))
    return letters, *np.cumprod(powers, axis=1, dtype=np.uint64)


class RangeHashes:
    """64-bit hashes of any byte ranges of a buffer, each in constant time."""

    def __init__(self, buffer: np.ndarray) -> None:
        size = max(1 << 21, 1 << len(buffer).bit_length())
        letters, powers, self.inverse = _tables(size)
        self.sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(letters[buffer] * powers[: len(buffer)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return scrambled((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: list[bytes | None], words: int) -> list[np.ndarray]:
    """Per text the hashes of all its runs of ``words`` words, in order and with repeats.

    Words lie between ASCII white space, and A-Z count as a-z. A text with
    fewer words is one shingle; one without words has none.
    """
    split = [(t or b"").translate(_LOWER).split() for t in texts]
    all_words = [w for s in split for w in s]
    if not all_words:
        return [np.zeros(0, np.uint64)] * len(texts)
    lengths = np.fromiter(map(len, all_words), np.int64, len(all_words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    hashes = RangeHashes(np.frombuffer(b" ".join(all_words), np.uint8))
    counts = np.array([len(s) for s in split])
    firsts = np.cumsum(counts) - counts
    runs = hashes(starts[: max(0, len(starts) - words + 1)], ends[words - 1 :])
    found = []
    for first, n in zip(firsts.tolist(), counts.tolist(), strict=True):
        if n >= words:
            found.append(runs[first : first + n - words + 1])
        else:
            found.append(hashes(starts[first : first + min(n, 1)], ends[first + n - 1 : first + n] if n else ends[:0]))
    return found
