"""Word and shingle hashes of whole texts, computed in numpy for a batch at a time.

A word is a run of bytes other than space and the controls 9 to 13; A-Z are
lower-cased.  Hashes have 64 bits and are the same on every machine, so sets
made in different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 - 2  # odd, and 3 modulo 8: swapped bytes keep 63 bits apart
_INVERSE = pow(_BASE, -1, 2**64)
_CHUNK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer text comes."""

    def __init__(self) -> None:
        self.size = 0

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > self.size:
            self.size = max(n, 2 * _CHUNK)
            up, down = np.full((2, self.size), 1, np.uint64)
            up[1:], down[1:] = np.uint64(_BASE), np.uint64(_INVERSE)
            self.up, self.down = np.cumprod(up), np.cumprod(down)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def _chunks(texts: Sequence[str | None]) -> Iterator[list[bytes]]:
    """UTF-8 texts in runs of about a megabyte; a null text counts as empty."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if chunk and size + len(data) > _CHUNK:
            yield chunk
            chunk, size = [], 0
        chunk.append(data)
        size += len(data) + 1
    if chunk:
        yield chunk


def word_hashes(texts: Sequence[str | None], between: np.ndarray = SPACES) -> Iterator[np.ndarray]:
    """For each text, the hashes of its words in order; ``between`` marks the bytes that part words."""
    for chunk in _chunks(texts):
        data = np.frombuffer((b" " + b" ".join(chunk) + b" ").translate(_LOWER), np.uint8)
        edges = np.flatnonzero(np.diff(between[data]))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        up, down = _POWERS.upto(len(data))
        sums = np.cumsum(_BYTE_VALUES[data] * up)
        hashes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
        limits = np.cumsum([len(b) + 1 for b in chunk])
        yield from np.split(hashes, np.searchsorted(starts, limits)[:-1])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run, an empty one has none."""
    if len(words) == 0:
        return words
    n = min(size, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total = mix(total + words[k : len(words) - n + 1 + k])
    return total


def shingle_sets(texts: Sequence[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles in ascending order."""
    for words in word_hashes(texts):
        yield np.unique(shingles(words, size))


def jaccard(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two ascending sets."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == 0:
        return 0, len(b)
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = int(np.count_nonzero(b[at] == a))
    return both, len(a) + len(b) - both
