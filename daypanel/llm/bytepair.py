"""Byte-level BPE by prefix dynamic programming.

For every prefix of a byte string exactly one token can end its encoding.
Storing that last token per prefix gives the encoding by walking back, lets
text be appended without starting over, and after an edit only the prefixes
from the edited place on are worked out again.

A token may end a prefix if the prefix before it is already encoded and the
pair (its last token, this token) is what the merges make of the two
together.  Encodings equal those of the merge procedure itself.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm.chunks import gather, split_chunks
from daypanel.llm.tables import documents, slices

#: How texts are split before merging, as published with the rank files.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A space inside or at the end of a longer run of white space: there a text can't be cut before the space.
RUN = regex.compile(r"\s (?:\s|\Z)")
#: Entries of each memory, and the bytes up to which pieces are encoded side by side.
KEPT = 600_000
TOGETHER = 40
STEP = np.uint64(0x9E3779B97F4A7C15)


def _key(token: bytes) -> int:
    """A polynomial hash, so that keys of parts of a string follow from running sums."""
    key = 0
    for b in token:
        key = (key * int(STEP) + b + 1) & 0xFFFFFFFFFFFFFFFF
    return key * int(STEP) & 0xFFFFFFFFFFFFFFFF


class Vocabulary:
    """Token ranks of one file, with the pair test and encodings seen before (bounded memories)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        keys = np.array([_key(t) for t in self.tokens], np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # Where the keys with the same leading bits start, so that a search looks at a few.
        self.starts = np.searchsorted(self.keys >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64)).astype(np.int32)
        self.probes = int(np.diff(self.starts).max())

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())})

    def merged(self, data: bytes) -> list[int]:
        """The merge procedure on a short string: join the lowest-ranked neighbours, leftmost first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b) for a, b in zip(parts, parts[1:], strict=False)]
            best = min((r for r in joined if r is not None), default=None)
            if best is None:
                break
            i = joined.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (-1: can start a string)."""
        pair = (before, token)
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= KEPT:
                self.pairs.clear()
            if before < 0:
                known = self.merged(self.tokens[token]) == [token]
            else:
                known = self.merged(self.tokens[before] + self.tokens[token]) == [before, token]
            self.pairs[pair] = known
        return known

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one match of the split pattern."""
        return self.encode_pieces([piece])[0]

    def encode_pieces(self, pieces: list[str]) -> list[tuple[int, ...]]:
        """Ids of many matches of the split pattern; short ones that are new are worked out together."""
        new = {p: b for p in set(pieces) if p not in self.pieces for b in [p.encode()]}
        if len(self.pieces) + len(new) > KEPT:
            self.pieces.clear()
            new = {p: p.encode() for p in set(pieces)}
        found = {p: (self.ranks[b],) for p, b in new.items() if b in self.ranks}
        short = sorted((p for p, b in new.items() if p not in found and len(b) <= TOGETHER), key=lambda p: len(new[p]))
        for start in range(0, len(short), 20_000):
            block = short[start : start + 20_000]
            found.update(zip(block, encode_together(self, [new[p] for p in block]), strict=True))
        long = {p: tuple(Prefixes(self, b).ids()) for p, b in new.items() if p not in found}
        self.pieces.update(found)
        return [self.pieces[p] if p not in long else long[p] for p in pieces]

    def encode(self, text: str) -> list[int]:
        return [i for ids in self.encode_pieces(PATTERN.findall(text)) for i in ids]

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        split = [PATTERN.findall(t) for t in texts]
        ids = iter(self.encode_pieces([p for pieces in split for p in pieces]))
        return [[i for _ in pieces for i in next(ids)] for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Prefixes:
    """A byte string with the last token of every prefix."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, bytearray(), [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; earlier prefixes stay as they are."""
        v, last = self.vocabulary, self.last
        self.data += more
        data = bytes(self.data)
        for end in range(len(last), len(data) + 1):
            for start in range(max(0, end - v.longest), end):
                token = v.ranks.get(data[start:end])
                if token is not None and v.fits(last[start], token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"no token for byte {data[end - 1]}")

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in the place of data[start:stop]; prefixes up to ``start`` are kept."""
        rest = bytes(new) + bytes(self.data[stop:])
        del self.data[start:], self.last[start + 1 :]
        self.append(rest)

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


def encode_together(v: Vocabulary, pieces: list[bytes]) -> list[tuple[int, ...]]:
    """What ``Prefixes`` does, for many short pieces (in order of length) one prefix length at a time."""
    n, sizes = len(pieces), np.array([len(p) for p in pieces])
    width = int(sizes[-1])
    data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
    sums = np.zeros((width + 1, n), np.uint64)
    for i in range(width):
        sums[i + 1] = sums[i] * STEP + data[:, i] + np.uint64(1)
    last = np.full((width + 1, n), -1, np.int64)
    power = [np.uint64(1)]
    for _ in range(width):
        power.append(np.uint64(int(power[-1]) * int(STEP) & 0xFFFFFFFFFFFFFFFF))
    for end in range(1, width + 1):
        rows = np.arange(np.searchsorted(sizes, end), n)
        for length in range(min(end, v.longest), 0, -1):
            keys = (sums[end, rows] - sums[end - length, rows] * power[length]) * STEP
            at = v.starts[(keys >> np.uint64(44)).astype(np.int64)]
            token = np.full(len(rows), -1)
            for probe in range(v.probes):
                near = np.minimum(at + probe, len(v.keys) - 1)
                token = np.where(v.keys[near] == keys, v.order[near], token)
            some = np.flatnonzero(token >= 0)
            if not len(some):
                continue
            pairs = (last[end - length, rows[some]] << 32) + token[some]
            distinct, back = np.unique(pairs, return_inverse=True)
            fits = np.array([v.fits(p >> 32, p & 0xFFFFFFFF) for p in distinct.tolist()])[back]
            some = some[fits]
            last[end, rows[some]] = token[some]
            rows = np.delete(rows, some)
            if not len(rows):
                break
        if len(rows):
            raise ValueError(f"no token ends {pieces[rows[0]][:end]!r}")
    ends, back_to_front = sizes.copy(), []
    while ends.any():
        token = np.where(ends > 0, last[ends, np.arange(n)], -1)
        back_to_front.append(token)
        ends -= np.where(token >= 0, v.lengths[token], 0)
    table = np.array(back_to_front[::-1]).T
    counts = (table >= 0).sum(axis=1).tolist()
    return [tuple(row[len(row) - k :]) for row, k in zip(table.tolist(), counts, strict=True)]


def append_text(vocabulary: Vocabulary, text: str, ids: list[int], more: str) -> list[int]:
    """Ids of ``text + more`` from the ids of ``text``: only its last two matches of the pattern can change."""
    tail = [m.start() for m in PATTERN.finditer(text[-256:])][-2:]
    if len(tail) < 2 or (tail[0] == 0 and len(text) > 256):
        return vocabulary.encode(text + more)
    start = max(0, len(text) - 256) + tail[0]
    keep, kept = len(text[:start].encode()), 0
    for n, i in enumerate(ids):
        if kept == keep:
            return ids[:n] + vocabulary.encode(text[start:] + more)
        kept += len(vocabulary.tokens[i])
    return vocabulary.encode(text + more)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary.read(path)


def encode_column(texts: pa.Array, v: Vocabulary) -> pa.ListArray:
    """Ids of each text (NULL: none).  Equal chunks of a batch are encoded once."""
    texts = texts.fill_null("")
    runs = [i for i, t in enumerate(texts.to_pylist()) if RUN.search(t)]
    odd = {i: v.encode(texts[i].as_py()) for i in runs}
    if odd:
        mask = np.zeros(len(texts), bool)
        mask[runs] = True
        texts = pc.if_else(pa.array(mask), "", texts)
    chunks = split_chunks(texts)
    first = v.encode_all(chunks.firsts)
    rest = v.encode_all([" " + w for w in chunks.words])
    ids, offsets = gather(chunks, first, rest)
    if odd:
        parts = np.split(ids, offsets[1:-1])
        for i, own in odd.items():
            parts[i] = np.array(own, np.int32)
        offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        ids = np.concatenate(parts)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def encode(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the column ``ids`` (array<int>) in place of ``text``.

    ``path`` names a rank file that every executor can open.  A NULL or empty
    text gives an empty array; texts of any length are encoded whole.
    Repeated rows are kept.  A column already called ``ids`` is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(path)
        for batch in slices(batches, text):
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], encode_column(batch.column(text), v)], [*kept, ids])

    schema = docs.select(*kept).withColumn(ids, F.array().cast("array<int>")).schema
    return docs.select(*kept, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, path: str, ids: str = "ids", data: str = "data") -> DataFrame:
    """``encoded`` with the column ``data`` (binary): the bytes of the ids.  NULL ids give no bytes."""
    kept = [c for c in encoded.columns if c != data]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(path)
        for batch in batches:
            texts = pa.array([v.decode(row or []) for row in _rows(batch.column(ids))], pa.binary())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], texts], [*kept, data])

    return encoded.select(*kept).mapInArrow(run, encoded.select(*kept).withColumn(data, F.lit(None).cast("binary")).schema)


def _rows(column: pa.Array) -> Iterator[list[int]]:
    """Rows of a list column one at a time, so that only one is a Python list."""
    for i in range(len(column)):
        row = column[i]
        yield row.values.to_numpy().tolist() if row.is_valid else []


def digests(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the number of ids and SHA-256 digests of the ids and of the bytes they decode to.

    Encodes and decodes as ``encode`` and ``decode`` do, in one pass, so that
    the ids needn't leave the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(path)
        names = [str(i) for i in range(len(v.tokens))]
        for batch in slices(batches, text):
            counts, of_ids, of_bytes = [], [], []
            for row in _rows(encode_column(batch.column(text), v)):
                counts.append(len(row))
                of_ids.append(hashlib.sha256(",".join(map(names.__getitem__, row)).encode()).hexdigest())
                of_bytes.append(hashlib.sha256(v.decode(row)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents, by the multilingual 50k rank file in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return digests(documents(spark, folder, "doc_id", "text"), path)
