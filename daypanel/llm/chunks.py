"""Texts as chunks between spaces, so that what is equal in a batch is tokenized once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Chunks:
    """``firsts``: each text up to its first space.  ``words``: the distinct later chunks of all texts;
    ``at``: which of them stand in the texts, one after the other; ``counts``: how many in each text."""

    firsts: list[str]
    words: list[str]
    at: np.ndarray
    counts: np.ndarray


def split_chunks(texts: pa.Array) -> Chunks:
    """Cut texts (no NULLs) at every space."""
    parts = pc.split_pattern(texts.cast(pa.large_string()), " ")
    counts = pc.list_value_length(parts).to_numpy().astype(np.int64)
    flat = parts.flatten()
    starts = np.cumsum(counts) - counts
    later = np.ones(len(flat), bool)
    later[starts] = False
    coded = flat.filter(pa.array(later)).dictionary_encode()
    return Chunks(flat.take(pa.array(starts)).to_pylist(), coded.dictionary.to_pylist(), coded.indices.to_numpy(), counts - 1)


def gather(chunks: Chunks, firsts: Sequence[Sequence[int]], words: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of every text, one after the other, and where each text starts (with the end as last entry).

    ``firsts`` and ``words`` hold the ids of the chunks of the same names.
    """
    lengths = np.fromiter((len(x) for part in (words, firsts) for x in part), np.int64, len(words) + len(firsts))
    flat = np.fromiter((i for part in (words, firsts) for x in part for i in x), np.int32, int(lengths.sum()))
    begins = np.cumsum(lengths) - lengths
    # The texts as positions in words + firsts.
    n = len(chunks.counts)
    starts = np.cumsum(chunks.counts + 1) - (chunks.counts + 1)
    order = np.empty(len(chunks.at) + n, np.int64)
    is_first = np.zeros(len(order), bool)
    is_first[starts] = True
    order[is_first] = len(words) + np.arange(n)
    order[~is_first] = chunks.at
    return lay_out(flat, begins[order], begins[order] + lengths[order], chunks.counts + 1)


def lay_out(flat: np.ndarray, begins: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of ``flat`` one after the other, and where each text starts (with the end as last entry).

    ``counts`` says how many stretches, one or more, each text has.
    """
    each = ends - begins
    after = np.cumsum(each)
    total = int(after[-1]) if len(after) else 0
    ids = flat[np.repeat(begins - (after - each), each) + np.arange(total)]
    return ids, np.concatenate([[0], after[np.cumsum(counts) - 1]]).astype(np.int64) if len(counts) else np.zeros(1, np.int64)
