"""Removal of byte strings that repeat across documents, by suffix arrays over shards of the corpus.

A byte goes if a string of ``width`` bytes that covers it also starts in an
earlier document.  All windows of that width are compared, but most never
leave their task:

1. A window's mark is the least hash of the short strings inside it, so equal
   windows have equal marks.  Windows in a row with the same mark travel as
   one stretch of text, and the mark names its shard.
2. A stretch found twice in a task is settled there; only that of the earliest
   document is sent on.
3. In a shard, stretches whose mark is in one document alone are dropped.  The
   others are put into a suffix array: suffixes are sorted by their first
   bytes, then tied ones again and again by the rank of the suffix that
   follows, until ``width`` bytes are told apart.  Equal windows are then
   neighbours, and the earliest document among them is known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm.shingles import mix, range_hashes
from daypanel.llm.tables import documents, groups, slices, stage

WIDTH = 50
#: Bytes of the short strings that give a window its mark.
MARK = 16
#: Bytes of text for each shard.
SHARD = 4 << 20
#: Bytes of text, or of stretches, whose marks are worked out at a time.
BLOCK = 1 << 18
#: Order of rows without a key: after all others.
LAST = (1 << 63) - 1
SPAN = np.dtype([("id", "<i8"), ("check", "<u4"), ("begin", "<i4"), ("end", "<i4")])


def _eights(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every position on, as a number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, 0, (1,)).astype(np.uint64)


def marks(data: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """The mark of the window at every position that has ``width`` bytes left."""
    eights = _eights(data)
    n = len(data) - MARK + 1
    least = mix(eights[:n] * np.uint64(0x9E3779B97F4A7C15) + eights[MARK - 8 : MARK - 8 + n])
    reach, have = width - MARK + 1, 1
    while have < reach:
        step = min(have, reach - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def suffix_ranks(data: np.ndarray, width: int) -> np.ndarray:
    """The rank of every suffix by its first ``width`` bytes; equal ones share it.

    Sorted by 8 bytes first.  A tied suffix is then placed by the rank of the
    one that starts where the known bytes end, which doubles them; suffixes
    that stand alone are left as they are.
    """
    first = _eights(data)
    order = np.argsort(first, kind="stable")
    new = np.append(True, first[order[1:]] != first[order[:-1]])
    rank = np.zeros(len(data) + width, np.int64)
    starts = np.flatnonzero(new)
    rank[order] = np.repeat(starts, np.diff(np.append(starts, len(order)))) + 1
    known = 8
    tied = np.repeat(np.diff(np.append(starts, len(order))) > 1, np.diff(np.append(starts, len(order))))
    left = order[tied]
    while known < width and len(left):
        step = min(known, width - known)
        own, after = rank[left], rank[left + step]
        order = np.lexsort((after, own))
        left, own, after = left[order], own[order], after[order]
        head = np.append(True, own[1:] != own[:-1])
        new = head | np.append(True, after[1:] != after[:-1])
        place = np.arange(len(left))
        # A group's new ranks count on from its old one.
        within = place - np.maximum.accumulate(np.where(head, place, 0))
        start = np.maximum.accumulate(np.where(new, place, 0))
        rank[left] = own + within[start]
        size = np.diff(np.append(np.flatnonzero(new), len(left)))
        left = left[np.repeat(size > 1, size)]
        known += step
    return rank[: len(data)]


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(int(lengths.sum()))


def _pack(*arrays: np.ndarray) -> bytes:
    sizes = np.array([len(arrays), *[a.nbytes for a in arrays]], np.int64)
    return zstandard.compress(b"".join([sizes.tobytes(), *[np.ascontiguousarray(a).tobytes() for a in arrays]]), 1)


def _unpack(blob: bytes, *kinds: str) -> list[np.ndarray]:
    data = zstandard.decompress(blob)
    n = int(np.frombuffer(data, np.int64, 1)[0])
    sizes = np.frombuffer(data, np.int64, n, 8)
    ends = 8 * (n + 1) + np.cumsum(sizes)
    return [np.frombuffer(data[e - s : e], k) for e, s, k in zip(ends.tolist(), sizes.tolist(), kinds, strict=True)]


def _cut(texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """The stretches of some texts: text, first byte in it, bytes, mark and a hash of the content."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    windows = np.maximum(sizes - width + 1, 0)
    at = _ranges(ends - sizes, windows)
    if not len(at):
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    text = np.repeat(np.arange(len(texts)), windows)
    mark = marks(data, width)[at]
    new = np.flatnonzero(np.append(True, (mark[1:] != mark[:-1]) | (text[1:] != text[:-1])))
    start, text, mark = at[new], text[new], mark[new]
    length = np.diff(np.append(new, len(at))) + width - 1
    return text, start - (ends - sizes)[text], length, mark, range_hashes(data, start, start + length) ^ mix(length.astype(np.uint64))


def stretches(texts: list[bytes], ids: np.ndarray, shards: int, width: int = WIDTH) -> tuple[np.ndarray, dict[int, bytes]]:
    """What can be settled among these texts (spans to remove), and the packed stretches for each shard."""
    sizes = np.array([len(t) for t in texts])
    checks = np.array([crc32(t) for t in texts], np.uint32)
    # Some texts at a time: the arrays below have an entry for every byte.
    block = np.cumsum(sizes) // BLOCK
    firsts = np.flatnonzero(np.append(True, block[1:] != block[:-1])).tolist()
    parts = [_cut(texts[a:b], width) for a, b in zip(firsts, [*firsts[1:], len(texts)], strict=True)]
    text = np.concatenate([p[0] + a for p, a in zip(parts, firsts, strict=True)])
    begin, length, mark, same = (np.concatenate([p[i] for p in parts]) for i in range(1, 5))
    if not len(text):
        return np.empty(0, SPAN), {}
    data, start = np.frombuffer(b"".join(texts), np.uint8), begin + (np.cumsum(sizes) - sizes)[text]
    # Equal stretches: the earliest document keeps all of its own, the others lose theirs here.
    _, group = np.unique(same, return_inverse=True)
    earliest = np.full(int(group.max()) + 1, LAST)
    np.minimum.at(earliest, group, ids[text])
    lost = ids[text] > earliest[group]
    gone = np.empty(int(lost.sum()), SPAN)
    gone["id"], gone["check"], gone["begin"], gone["end"] = ids[text[lost]], checks[text[lost]], begin[lost], (begin + length)[lost]
    # Neighbouring spans of a text become one.
    if len(gone):
        t, b, e = text[lost], gone["begin"], gone["end"]
        head = np.flatnonzero(np.append(True, (t[1:] != t[:-1]) | (b[1:] > e[:-1])))
        merged = gone[head].copy()
        merged["end"] = np.maximum.reduceat(e, head)
        gone = merged
    kept = np.flatnonzero(~lost)
    shard = (mark[kept] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    kept, shard = kept[order], shard[order]
    cuts = np.append(np.flatnonzero(np.append(True, shard[1:] != shard[:-1])), len(kept))
    out = {}
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        own = kept[a:b]
        used, which = np.unique(text[own], return_inverse=True)
        chars = data[_ranges(start[own], length[own])]
        out[int(shard[a])] = _pack(np.diff(ids[used], prepend=0), checks[used], np.diff(which, prepend=0).astype(np.int32), begin[own].astype(np.int32), length[own].astype(np.int32), chars)
    return gone, out


def settle(blobs: list[bytes], width: int = WIDTH) -> np.ndarray:
    """The spans to remove that the stretches of one shard show."""
    parts = [_unpack(b, "<i8", "<u4", "<i4", "<i4", "<i4", "u1") for b in blobs]
    # Keys and places are sent as steps, which pack well.
    ids = np.concatenate([np.cumsum(p[0])[np.cumsum(p[2])] for p in parts])
    checks = np.concatenate([p[1][np.cumsum(p[2])] for p in parts])
    begin, length = (np.concatenate([p[i] for p in parts]).astype(np.int64) for i in (3, 4))
    data = np.concatenate([p[5] for p in parts])
    start = np.cumsum(length) - length
    mark = np.concatenate([_first_marks(data, start[a : a + 5000], width) for a in range(0, len(start), 5000)])
    # Marks of one document alone have no window to compare.
    _, group = np.unique(mark, return_inverse=True)
    low, high = np.full(int(group.max()) + 1, LAST), np.full(int(group.max()) + 1, -LAST)
    np.minimum.at(low, group, ids)
    np.maximum.at(high, group, ids)
    shared = (low < high)[group]
    # Equal windows have equal marks, so some marks at a time will do.
    turns = 1 + int(length[shared].sum()) // (2 * BLOCK)
    out = [np.empty(0, SPAN)]
    for turn in range(turns):
        keep = np.flatnonzero(shared & (group % turns == turn))
        if len(keep):
            out.append(_compare(data[_ranges(start[keep], length[keep])], ids[keep], checks[keep], begin[keep], length[keep], width))
    return np.concatenate(out)


def _first_marks(data: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
    """The marks of the windows at some positions."""
    windows = data[(start[:, None] + np.arange(width)).ravel()]
    return marks(windows, width)[np.arange(len(start)) * width]


def _compare(data: np.ndarray, ids: np.ndarray, checks: np.ndarray, begin: np.ndarray, length: np.ndarray, width: int) -> np.ndarray:
    """The spans of stretches (one after the other in ``data``) that an earlier document has too."""
    start = np.cumsum(length) - length
    # Each different stretch is sorted once, for the earliest document that has it.
    _, first, which = np.unique(range_hashes(data, start, start + length) ^ mix(length.astype(np.uint64)), return_index=True, return_inverse=True)
    owner = np.full(len(first), LAST)
    np.minimum.at(owner, which, ids)
    data = data[_ranges(start[first], length[first])]
    count = length[first] - width + 1
    at = _ranges(np.cumsum(length[first]) - length[first], count)
    rank = suffix_ranks(data, width)[at]
    order = np.argsort(rank, kind="stable")
    heads = np.flatnonzero(np.append(True, rank[order[1:]] != rank[order[:-1]]))
    least = np.minimum.reduceat(np.repeat(owner, count)[order], heads)
    earliest = np.empty(len(at), np.int64)
    earliest[order] = np.repeat(least, np.diff(np.append(heads, len(order))))
    # Back to every stretch: the windows that an earlier document has.
    offset = np.cumsum(count) - count
    n = count[which]
    window = _ranges(offset[which], n)
    stretch = np.repeat(np.arange(len(which)), n)
    lost = np.flatnonzero(ids[stretch] > earliest[window])
    if not len(lost):
        return np.empty(0, SPAN)
    head = np.append(True, (lost[1:] != lost[:-1] + 1) | (stretch[lost[1:]] != stretch[lost[:-1]]))
    a, b = lost[head], lost[np.append(head[1:], True)]
    own, base = stretch[a], np.cumsum(n) - n
    out = np.empty(len(a), SPAN)
    out["id"], out["check"] = ids[own], checks[own]
    out["begin"], out["end"] = begin[own] + a - base[own], begin[own] + b - base[own] + width
    return out


def repeated_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """_id, _check and _spans (array of begin and end bytes) for every text that has something to remove.

    ``key`` is a whole number; _check, a checksum of the text, tells rows with equal keys apart.
    """
    docs = docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(LAST)).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            texts = [t.encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            gone, packed = stretches(texts, batch.column("id").to_numpy(), shards, width)
            if len(gone):
                # Settled already: any shard hands it on.
                packed[-1 - int(gone["check"][0]) % shards] = gone.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(list(packed), pa.int64()), pa.array(list(packed.values()), pa.binary())], ["shard", "data"])
            del texts, gone, packed
            pa.default_memory_pool().release_unused()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groups(batches, "shard"):
            blobs = rows.column("data").to_pylist()
            spans = settle(blobs, width) if shard >= 0 else np.frombuffer(b"".join(blobs), SPAN)
            if len(spans):
                columns = [pa.array(np.ascontiguousarray(spans[c]).astype(np.int64)) for c in SPAN.names]
                yield pa.RecordBatch.from_arrays(columns, ["_id", "_check", "begin", "end"])

    sent = docs.mapInArrow(cut, "shard bigint, data binary").repartition(shards, "shard").sortWithinPartitions("shard")
    found = stage(sent.mapInArrow(merge, "_id bigint, _check bigint, begin bigint, end bigint"), "repeated-spans")
    return found.groupBy("_id", "_check").agg(F.collect_list(F.struct("begin", "end")).alias("_spans"))


def kept_parts(data: bytes, spans: list[dict]) -> tuple[bytes, int, int]:
    """What is left of ``data`` without the spans, the bytes removed and the maximal runs they form."""
    kept, at, runs, removed, run_end = [], 0, 0, 0, -1
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if begin > run_end:
            runs += 1
        if begin > at:
            kept.append(data[at:begin])
        removed += max(0, end - max(at, begin))
        at = run_end = max(at, end)
    kept.append(data[at:])
    return b"".join(kept), removed, runs


def _with_spans(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    spans = repeated_spans(docs, key, text, width)
    keyed = docs.withColumns({"_id": F.coalesce(F.col(key).cast("bigint"), F.lit(LAST)), "_check": F.crc32(F.coalesce(F.col(text), F.lit("")))})
    return keyed.join(spans, ["_id", "_check"], "left")


def removal_report(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """Per row ``key``, n_bytes, n_removed, n_spans (maximal runs) and kept_sha256 of the bytes left.

    A NULL text counts as empty; rows that share a key never remove each
    other's text; rows without a key come after all others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for t, spans in zip(batch.column(text), batch.column("_spans"), strict=True):
                data = (t.as_py() or "").encode("utf-8", "surrogatepass")
                left, removed, runs = kept_parts(data, spans.as_py() or [])
                rows.append((len(data), removed, runs, hashlib.sha256(left).hexdigest()))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(key), *arrays], [key, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    found = _with_spans(docs.select(key, text), key, text, width).select(key, text, "_spans")
    return found.mapInArrow(run, f"`{key}` {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """``docs`` with the repeated strings taken out of ``text``; rows and columns stay.

    Where a cut would split a character, the rest of it goes too.
    """
    names = [f"_c{i}" for i in range(len(docs.columns))]
    own_key, body = names[docs.columns.index(key)], names[docs.columns.index(text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                t.as_py() if not spans.is_valid else kept_parts(t.as_py().encode("utf-8", "surrogatepass"), spans.as_py())[0].decode("utf-8", "ignore")
                for t, spans in zip(batch.column(body), batch.column("_spans"), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == body else batch.column(n) for n in names], names)

    found = _with_spans(docs.toDF(*names), own_key, body, width).select(*names, "_spans")
    return found.mapInArrow(run, docs.toDF(*names).schema).toDF(*docs.columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats across documents, for all documents."""
    return removal_report(documents(spark, folder, "doc_id", "text"))
