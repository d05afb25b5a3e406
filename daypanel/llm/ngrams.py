"""Hashed word n-grams of many texts at once, in numpy.

A word is a run of ASCII letters and digits and of all characters beyond
ASCII, with A to Z in lower case.  The CRC-32 of an n-gram follows from those
of its words, so no n-gram is ever written out as a string.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True
NEWLINE = 10
#: Words of more bytes are hashed one by one.
LONG = 64

#: CRC-32 of each single byte, as the step of one byte.
STEP = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)


@lru_cache(maxsize=4096)
def _shift(length: int) -> np.ndarray:
    """What ``length`` further bytes do to a CRC: the parts for each of its four bytes, to be combined by xor."""
    zeros = bytes(length)
    none = zlib.crc32(zeros)
    bits = [zlib.crc32(zeros, 1 << b) ^ none for b in range(32)]
    table = np.zeros((4, 256), np.uint32)
    for b in range(32):
        table[b // 8, (np.arange(256) >> (b % 8)) & 1 == 1] ^= np.uint32(bits[b])
    return table


SHORT_SHIFTS = np.stack([_shift(n) for n in range(LONG + 1)]).ravel()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings one after the other, from the CRC of each and the ``length`` of the second in bytes."""
    base = np.minimum(length, LONG).astype(np.int64) << 10
    out = second.copy()
    for part in range(4):
        out ^= SHORT_SHIFTS[base + (part << 8) + ((first >> np.uint32(8 * part)) & np.uint32(255))]
    beyond = np.flatnonzero(length > LONG)
    for n in np.unique(length[beyond]).tolist():
        at = beyond[length[beyond] == n]
        table = _shift(n)
        out[at] = second[at]
        for part in range(4):
            out[at] ^= table[part, (first[at] >> np.uint32(8 * part)) & np.uint32(255)]
    return out


def _word_crcs(chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every word: all words take a byte at a time, the longest first in line."""
    capped = np.minimum(lengths, LONG + 1).astype(np.uint16)
    order = np.argsort(LONG + 1 - capped, kind="stable")
    at, counts = starts[order], np.bincount(capped, minlength=LONG + 2)
    over = int(counts[LONG + 1])
    left = len(order) - np.cumsum(counts)  # words of more than n bytes
    crc = np.full(len(order), 0xFFFFFFFF, np.uint32)
    for n in range(LONG):
        m = int(left[n])
        if m <= over:
            break
        now = crc[:m]
        crc[:m] = STEP[(now ^ chars[at[:m] + n]) & np.uint32(255)] ^ (now >> np.uint32(8))
    crc ^= np.uint32(0xFFFFFFFF)
    for i in range(over):
        word = order[i]
        crc[i] = zlib.crc32(chars[starts[word] : starts[word] + lengths[word]])
    out = np.empty_like(crc)
    out[order] = crc
    return out


@dataclass
class Words:
    """All words of some texts: which text each is in (``owner``), which line, its CRC-32 and its length in bytes."""

    owner: np.ndarray
    line: np.ndarray
    crc: np.ndarray
    length: np.ndarray


def words_of(texts: pa.Array) -> Words:
    """The words of texts (no NULLs), in order.  Lines are numbered over all texts, and none spans two of them."""
    empty, end = pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string())
    ended = pc.binary_join_element_wise(texts.cast(pa.large_string()), empty, end)
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset : ended.offset + len(ended) + 1]
    chars = LOWER[np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]] if len(ended) else np.empty(0, np.uint8)
    inside = IN_WORD[chars]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    owner = np.searchsorted(offsets - offsets[0], starts, "right") - 1 if len(ended) else starts
    line = np.searchsorted(np.flatnonzero(chars == NEWLINE), starts)
    return Words(owner, line, _word_crcs(chars, starts, lengths), lengths)


def ngram_crcs(words: Words, across: bool | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(owner, CRC-32) of every run of one to three words of a text, joined by single spaces.

    ``across``: only the runs that reach over a line end.
    """
    spaced = joined_crc(words.crc, np.full(len(words.crc), zlib.crc32(b" "), np.uint32), np.ones(len(words.crc), np.int64))
    owner, line, crc, length = words.owner, words.line, words.crc, words.length
    two = owner[:-1] == owner[1:]
    three = owner[:-2] == owner[2:]
    if across:
        two &= line[:-1] != line[1:]
        three &= line[:-2] != line[2:]
    a, b = np.flatnonzero(two), np.flatnonzero(three)
    pairs = joined_crc(spaced[a], crc[a + 1], length[a + 1])
    heads = joined_crc(spaced[b], spaced[b + 1], length[b + 1] + 1)
    triples = joined_crc(heads, crc[b + 2], length[b + 2])
    one = [] if across else [(owner, crc)]
    parts = [*one, (owner[a], pairs), (owner[b], triples)]
    return np.concatenate([o for o, _ in parts]), np.concatenate([c for _, c in parts])
