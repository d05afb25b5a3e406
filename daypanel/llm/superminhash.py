"""Groups of near copies by SuperMinHash signatures, bands, exact comparison and union-find.

A plain MinHash draws a new hash of every element for each place of the
signature.  Here every element visits the places in an order of its own and
its ranks rise from visit to visit, which makes the places depend on each
other and the signature more accurate.  Once all places of a text hold ranks
below the next visit, no further visit can change it, so long texts stop early.

Texts that agree on a whole band of places meet in a bucket, where they are
compared on their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm.components import components
from daypanel.llm.jaccard import set_id
from daypanel.llm.shingles import mix, shingle_set
from daypanel.llm.tables import documents, groups, slices, stage

#: Places in a band, and the share of pairs right at the threshold that may meet in no band.
BAND = 7
MISSED = 1e-6
#: Elements whose orders of visit are held at once, and shingles that are compared in one task.
HELD = 1 << 15
BLOCK = 2_000_000
STEP = 0x9E3779B97F4A7C15


def bands_for(threshold: float) -> int:
    """Bands after which two texts at ``threshold`` have met, but for a share of ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - threshold**BAND))


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """A row of ``size`` (255 at most) ranks for every set of hashes; all ones for an empty set."""
    ranks = np.full(len(sets) * size, 0xFFFFFFFF, np.uint32)
    lengths = np.array([len(s) for s in sets], np.int64)
    elements = np.concatenate(sets) if len(sets) else np.empty(0, np.uint64)
    owners = np.repeat(np.arange(len(sets)), lengths)
    for start in range(0, len(elements), HELD):
        element, owner = elements[start : start + HELD], owners[start : start + HELD]
        row = np.arange(len(element))
        order = np.broadcast_to(np.arange(size, dtype=np.uint8), (len(element), size)).copy()
        for visit in range(size):
            drawn = mix(element + np.uint64(STEP * (visit + 1) % (1 << 64)))
            # The rest of the order is shuffled a step at a time: swap a later place into this visit.
            swap = visit + ((drawn >> np.uint64(32)) * np.uint64(size - visit) >> np.uint64(32)).astype(np.int64)
            place = order[row, swap]
            order[row, swap] = order[row, visit]
            rank = np.uint32(visit << 24) | (drawn & np.uint64(0xFFFFFF)).astype(np.uint32)
            np.minimum.at(ranks, owner * size + place, rank)
            first, last = int(owner[0]), int(owner[-1]) + 1
            open_ = ranks[first * size : last * size].reshape(-1, size).max(axis=1) >= np.uint32((visit + 1) << 24)
            going = open_[owner - first]
            if not going.all():
                element, owner, row = element[going], owner[going], row[going]
                if not len(element):
                    break
    return ranks.reshape(len(sets), size)


def signed(docs: DataFrame, bands: int, words: int) -> DataFrame:
    """``key``, set_id, n_shingles and a hash of every band for each row of ``docs`` (key, text)."""
    weights = np.array([pow(STEP, k + 1, 1 << 64) for k in range(BAND)], np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            sets = [shingle_set(t.as_py(), words) for t in pc.ascii_lower(batch.column("text"))]
            places = signatures(sets, bands * BAND).reshape(len(sets), bands, BAND).astype(np.uint64)
            hashed = mix(places @ weights + np.arange(bands, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"),
                    pa.array([set_id(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * bands, pa.int32()), pa.array(hashed.ravel())),
                ],
                ["key", "set_id", "n_shingles", "bands"],
            )

    return docs.mapInArrow(run, f"key {docs.schema['key'].dataType.simpleString()}, set_id binary, n_shingles bigint, bands array<bigint>")


def meetings(nodes: DataFrame) -> DataFrame:
    """(bucket, set_id) for all texts that are to be compared with each other.

    Near copies share most of their bands, so buckets with the same members
    count once.  The members of a bucket are dealt to blocks of about
    ``BLOCK`` shingles, and every two blocks meet; nearly all buckets are one block.
    """
    placed = nodes.select("set_id", "n_shingles", F.explode("bands").alias("bucket"))
    # The sums tell sets of members apart without gathering them.
    marks = [F.sum(F.xxhash64("set_id", F.lit(i)).cast("decimal(20,0)")).alias(f"mark{i}") for i in (0, 1)]
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("shingles"), *marks)
    different = sizes.where("members > 1").groupBy("members", "shingles", "mark0", "mark1").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("shingles") / BLOCK)
    own = placed.join(different.select("bucket", blocks.alias("blocks")), "bucket")
    own = own.withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks"))
    met = own.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return met.select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "set_id")


def joined(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it hangs together with, by links of ``percent`` or more in a hundred.

    One set after the other is compared with those that no chain of links ties to it yet.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    root = np.arange(len(sets))
    marked = np.zeros(int(codes.max()) + 1, bool)
    for i in range(len(sets) - 1):
        if (root[i + 1 :] == root[i]).all():
            continue
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        both = np.add.reduceat(marked[codes[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1], dtype=np.int64)
        marked[own] = False
        linked = 100 * both >= percent * (sizes[i] + sizes[i + 1 :] - both)
        tied = np.unique(np.append(root[i + 1 :][linked], root[i]))
        if len(tied) > 1:
            root[np.isin(root, tied)] = tied[0]
    return root


def compared(docs: DataFrame, nodes: DataFrame, met: DataFrame, percent: int, words: int) -> DataFrame:
    """(a, b): texts that links in some bucket tie together, as a star in each."""
    firsts = met.join(nodes.select("set_id", F.col("first").alias("key")), "set_id")
    texts = firsts.join(docs.dropDuplicates(["key"]), "key").select("bucket", "set_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groups(batches, "bucket"):
            found = {i: shingle_set(t.as_py(), words) for i, t in zip(rows.column("set_id").to_pylist(), pc.ascii_lower(rows.column("text")), strict=True)}
            if len(found) > 1:
                ids, root = list(found), joined(list(found.values()), percent)
                ties = np.flatnonzero(root != np.arange(len(ids))).tolist()
                yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in ties], pa.binary()), pa.array([ids[root[i]] for i in ties], pa.binary())], ["a", "b"])

    return texts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a binary, b binary")


def near_copies(docs: DataFrame, percent: int = 85, words: int = 5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for every row of ``docs``: ``key``, n_shingles, component_id and kept.

    Texts whose sets of ``words``-word shingles (A to Z in lower case) overlap
    by ``percent`` or more in a hundred are linked.  component_id is the
    smallest key that links lead to, itself included, and that row is ``kept``.

    A text of fewer words is one shingle.  NULL, empty and wordless texts have
    none and are linked with nothing.  Long texts are compared whole.  Equal
    texts are linked, so repeated rows share a component.  Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    drawn = stage(signed(rows, bands_for(percent / 100), words), "near-copies-signatures")
    nodes = drawn.where("n_shingles > 0").groupBy("set_id").agg(F.min("key").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    nodes = stage(nodes, "near-copies-nodes")
    met = stage(meetings(nodes), "near-copies-buckets")
    tied = components(compared(rows, nodes, met, percent, words))
    member = nodes.select("set_id", "first").join(tied.select(F.col("a").alias("set_id"), F.col("b").alias("root")), "set_id", "left")
    member = member.withColumn("root", F.coalesce("root", "set_id"))
    least = member.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = member.join(least, "root").select("set_id", "component_id")
    out = drawn.select("key", "set_id", "n_shingles").join(classes, "set_id", "left")
    found = F.coalesce("component_id", "key")
    return out.select(F.col("key").alias(key), "n_shingles", found.alias("component_id"), (F.col("key") == found).alias("kept"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near copies among all documents, each with the one document that stays."""
    return near_copies(documents(spark, folder, "doc_id", "text"))
