"""Word shingles as sets of hashes, in numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WORDS = 5
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (xor-shift and multiply)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    """The first 2^bits powers of ``base`` modulo 2^64."""
    steps = np.full(1 << bits, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def range_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes.

    Polynomials of the bytes, from differences of running sums, so the cost
    is a few passes over the data, however long or many the ranges are.
    """
    n, bits = len(chars), max(16, len(chars).bit_length())
    values = (chars.astype(np.uint64) + np.uint64(1)) * _powers(_STEP, bits)[:n]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    # The sum over a range is a multiple of the power at its start; the inverse power takes that out.
    return mix((sums[ends] - sums[starts]) * _powers(_BACK, bits)[starts])


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word between white space."""
    chars = np.frombuffer(data, np.uint8)
    inside = ~SPACES[chars]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    return range_hashes(chars, starts, ends) if len(starts) else np.empty(0, np.uint64)


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words.

    A shorter text is one shingle of all its words; a text without words has none.
    """
    hashes = word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    count = len(hashes) - width + 1
    out = np.full(count, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(_STEP) + hashes[k : k + count]
    out = mix(out)
    out.sort()
    return out[np.append(True, out[1:] != out[:-1])]


class MinHash:
    """The least value of each of ``size`` universal hash functions (a x + b mod 2^64, a odd) over a set."""

    def __init__(self, size: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.a = draw.integers(0, 1 << 63, size, np.uint64) * np.uint64(2) + np.uint64(1)
        self.b = draw.integers(0, 1 << 63, size, np.uint64)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        """One 32-bit number for each function; all ones for an empty set."""
        if not len(shingles):
            return np.full(len(self.a), 0xFFFFFFFF, np.uint32)
        least = np.full(len(self.a), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), 2048):
            part = shingles[None, start : start + 2048] * self.a[:, None] + self.b[:, None]
            np.minimum(least, part.min(axis=1), out=least)
        return (mix(least) >> np.uint64(32)).astype(np.uint32)
