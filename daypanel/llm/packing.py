"""Packing tokenized documents into sequences of a fixed length.

A document is its ids and a separator.  Longer ones are cut into pieces of
the full length; pieces shorter than that share sequences.  Which sequence a
piece joins follows the sum-of-squares rule: of all open sequences, take the
one after which the squared counts of open sequences, per room left, add up
to the least.  That keeps many different rooms open, so that most pieces find
one that they fill exactly.

Pieces are packed in groups of bounded size, many groups at a time; only
lengths are shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daypanel.llm.chunks import lay_out
from daypanel.llm.tables import documents, slices, stage

#: Bytes of words and ids that are remembered before a fresh start.
MEMORY = 64 << 20
#: A letter or digit with a symbol after it.  The tokenizer parts them anyway, so a space may go between.
#: Apostrophes bind letters, and letters that end in a mark once normalized may join a symbol: neither is listed.
ENDED = r"([0-9A-Za-zÀ-ÖØ-öø-įı-ɏА-я])([!-&(-/:-@\[-`{-~])"
#: Stands between words that are encoded in one line.
MARK = "\x01"


class WordTokenizer:
    """Ids of whole texts.

    The tokenizer lower-cases, splits at white space and encodes each word by
    itself, so a word seen before needn't be encoded again.  Known words and
    their ids are columns: one look-up serves a whole batch.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        (self.mark,) = self._encode([MARK])[0]
        self._forget()

    def _forget(self) -> None:
        self.words = pa.array([""], pa.large_string())
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(2, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: pa.Array) -> None:
        new = words.to_pylist()
        # A word that holds the mark itself is encoded alone, and its place in the line stays empty.
        odd = {i: own for i, w in enumerate(new) if MARK in w for own in self._encode([w])}
        plain = ["" if i in odd else w for i, w in enumerate(new)] if odd else new
        lines = [f" {MARK} ".join([*plain[i : i + 100], ""]) for i in range(0, len(plain), 100)]
        ids = np.fromiter((i for own in self._encode(lines) for i in own), np.int32)
        marks = ids == self.mark
        ends = np.flatnonzero(marks) - np.arange(len(new))
        ids = ids[~marks]
        if odd:
            parts = np.split(ids, ends[:-1])
            for i, own in odd.items():
                parts[i] = np.array(own, np.int32)
            ids, ends = np.concatenate(parts), np.cumsum([len(p) for p in parts])
        self.words = pa.concat_arrays([self.words, words])
        self.ends = np.concatenate([self.ends, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of every text (no NULLs), one after the other, and where each text starts (with the end as last entry)."""
        texts = pc.replace_substring(texts.cast(pa.large_string()), "\n", " ")
        # Case decides whether a letter and a mark become one character, so texts with marks keep theirs.
        texts = pc.if_else(pc.match_substring_regex(texts, r"\p{M}"), texts, pc.ascii_lower(texts))
        parts = pc.split_pattern(pc.replace_substring_regex(texts, ENDED, r"\1 \2"), " ")
        coded = parts.flatten().dictionary_encode()
        if self.words.nbytes + self.ids.nbytes + self.ends.nbytes > MEMORY:
            self._forget()
        new = coded.dictionary.filter(pc.is_null(pc.index_in(coded.dictionary, value_set=self.words)))
        if len(new):
            self._learn(new)
        order = pc.index_in(coded.dictionary, value_set=self.words).to_numpy()[coded.indices.to_numpy()]
        return lay_out(self.ids, self.ends[order], self.ends[order + 1], pc.list_value_length(parts).to_numpy())


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def pieces(docs: DataFrame, path: str, length: int, separator: int = 0, key: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """One row for each piece: ``key``, piece (from 0), start, length, ids_crc32, and the ids if asked for.

    A NULL or empty text is a separator alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(path)
        for batch in slices(batches, text, 8 << 20):
            ids, at = words.encode(batch.column(text).fill_null(""))
            # A separator after each document.
            ids = np.insert(ids, at[1:], separator).astype("<u4")
            at = at + np.arange(len(at))
            sizes = np.diff(at)
            counts = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * length
            size = np.minimum(length, sizes[row] - start)
            begin = at[row] + start
            checks = [zlib.crc32(ids[b : b + n]) for b, n in zip(begin.tolist(), size.tolist(), strict=True)]
            columns = [batch.column(key).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), pa.array(checks, pa.int64())]
            if with_ids:
                # Pieces stand one after the other, so their ends are the list's offsets.
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, [key, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select(key, text).mapInArrow(run, schema)


def sum_of_squares(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every size (all below ``length``), taken largest first.

    Bins with equal room are alike, so the state is a count per room and a
    list of the bins that have it.
    """
    order = np.argsort(-sizes, kind="stable")
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(length + 1)]
    counts = np.zeros(length + 1, np.int64)
    used = 0
    for i in order.tolist():
        size = int(sizes[i])
        # Taking room r changes the sum of squares by 2 (N[r - size] - N[r] + 1), and by 1 - 2 N[r] if it fills the bin.
        change = 2 * (counts[: length + 1 - size] - counts[size:] + 1)
        change[0] = 1 - 2 * counts[size]
        change[counts[size:] == 0] = np.iinfo(np.int64).max
        room = int(np.argmin(change)) + size
        if counts[room] == 0:
            # None is open that has room for it.
            room, own, used = length, used, used + 1
        else:
            own = open_bins[room].pop()
            counts[room] -= 1
        bins[i], offsets[i] = own, length - room
        if room > size:
            open_bins[room - size].append(own)
            counts[room - size] += 1
    return bins, offsets


def pack(cut: DataFrame, length: int, key: str = "doc_id", group: int = 10_000) -> DataFrame:
    """``cut`` (rows of ``pieces``) with sequence_id and offset.

    Pieces of full length are sequences of their own.  The others are dealt
    at random into groups of about ``group`` and packed there.  Every row is
    placed; repeated rows are placed apart.
    """
    cut = stage(cut.withColumn("_row", F.monotonically_increasing_id()), "packing-pieces")
    short = cut.where(F.col("length") < length).select("_row", "length")
    groups = max(1, -(-short.count() // group))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row", ignore_index=True)
        bins, offsets = sum_of_squares(rows["length"].to_numpy(), length)
        # A sequence is named by the first of its rows.
        first = rows["_row"].groupby(bins).transform("min")
        return pd.DataFrame({"_row": rows["_row"], "sequence_id": first, "offset": offsets})

    dealt = short.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    placed = dealt.groupBy("_group").applyInPandas(place, "_row bigint, sequence_id bigint, offset bigint")
    full = cut.where(F.col("length") == length).withColumns({"sequence_id": F.col("_row"), "offset": F.lit(0).cast("bigint")})
    rest = cut.where(F.col("length") < length).join(placed, "_row")
    return full.unionByName(rest).drop("_row")


def sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row for each sequence: sequence_id, its documents in order and its ids, from packed pieces that carry theirs."""
    part = F.struct("offset", F.col(key).alias("document"), "ids")
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return parts.select("sequence_id", F.col("parts.document").alias(f"{key}s"), F.flatten("parts.ids").alias("ids"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in sequences of 2048 tokens."""
    return pack(pieces(documents(spark, folder, "doc_id", "text"), tokenizer_file(), 2048), 2048)
