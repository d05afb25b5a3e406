"""Join of texts by the Jaccard similarity of their five-word shingles, by chosen paths.

Every run samples one shingle of each text, the least under the run's hash
function, so that two texts share it as often as their sets overlap.  Texts
with the same sample fall into a bucket.  Small buckets are compared pair by
pair.  Large ones are split again and again on fresh samples, as long as that
tells their texts apart; a bucket whose texts share most fresh samples holds
near copies, whose links all have to be counted, so it is compared in blocks.
Runs are repeated until a pair at the threshold is found with the
wanted probability, even if every bucket that it is in is split.

Equal sets are one node from the start, so copies cost nothing, and a link
found in several buckets counts once: in the first bucket that both texts share.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.llm.components import components
from daypanel.llm.shingles import MinHash, mix, shingle_set
from daypanel.llm.tables import documents, groups, slices, stage

#: Texts, and shingles of texts, that are compared pair by pair in one task.
BUCKET = 4000
SHINGLES = 4_000_000
#: Fresh samples for each split, and splits of a bucket at most.
BRANCHES = 3
LEVELS = 8
#: Mean similarity of a bucket's texts from which on splits send more rows than a comparison in blocks.
ALIKE = 0.4
#: Odd multipliers that make one number of the parts of a sample.
STEPS = np.array([2 * k + 1 for k in range(0, 16_000, 1000)], np.uint64) * np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=4)
def sampler(samples: int, level: int) -> MinHash:
    return MinHash(samples, seed=10 + level)


def runs_for(threshold: float, recall: float, width: int = 1) -> int:
    """Runs after which a pair at ``threshold`` has met with probability ``recall``, in buckets that are all split as often as can be."""
    met = threshold**width * (1 - (1 - threshold) ** BRANCHES) ** LEVELS
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sampled(docs: DataFrame, count: int, key: str, text: str, width: int = 1, level: int = 0) -> DataFrame:
    """``key``, set_id (equal for equal shingle sets), n_shingles and ``count`` samples of every text.

    A sample is drawn from ``width`` hash functions; every ``level`` has functions of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            sets = [shingle_set(t.as_py()) for t in batch.column(text)]
            least = np.array([sampler(count * width, level)(s) for s in sets]).astype(np.uint64).reshape(-1, count, width)
            rows = (mix(least @ STEPS[:width]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            drawn = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * count, pa.int32()), pa.array(rows.ravel()))
            ids = pa.array([set_id(s) if len(s) else None for s in sets], pa.binary())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(key), ids, sizes, drawn], [key, "set_id", "n_shingles", "samples"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, set_id binary, n_shingles bigint, samples array<int>")


def _split(large: DataFrame, docs: DataFrame, nodes: DataFrame, runs: int, level: int, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """The parts of ``large`` buckets under fresh samples, and the rows of buckets that are too much alike to be split."""
    # Stored first, so that Spark knows its size: while it is small, the texts are filtered where they are read.
    firsts = stage(nodes.join(large.select("set_id").distinct(), "set_id").select(F.col("first").alias(key)), f"firsts{level}")
    fresh = sampled(docs.select(key, text).join(firsts, key), runs * BRANCHES, key, text, level=level).dropDuplicates(["set_id"])
    drawn = stage(large.join(fresh.select("set_id", "samples"), "set_id"), f"split{level}")
    # Two texts share a sample as often as their sets overlap, so shared samples tell the mean similarity.
    sizes = drawn.select("bucket", "members", F.posexplode("samples").alias("at", "sample")).groupBy("bucket", "at", "sample")
    sizes = sizes.agg(F.count(F.lit(1)).alias("n"), F.first("members").alias("members"))
    n, members = F.col("n").cast("double"), F.col("members").cast("double")
    shared = F.sum(n * (n - 1)) / F.first(members * (members - 1)) / (runs * BRANCHES)
    alike = stage(sizes.groupBy("bucket").agg(shared.alias("similarity")).where(F.col("similarity") > ALIKE).select("bucket"), f"alike{level}")
    own = F.slice("samples", F.col("run") * BRANCHES + 1, BRANCHES)
    parts = drawn.join(alike, "bucket", "left_anti").select("*", F.posexplode(own).alias("branch", "sample"))
    parts = parts.select("set_id", "n_shingles", "run", F.xxhash64("bucket", "branch", "sample").alias("bucket"))
    return parts, large.join(alike, "bucket", "left_semi")


def _blocks(large: DataFrame, size: int) -> DataFrame:
    """(bucket, set_id): members dealt to blocks, every two of which meet in a bucket of their own, so no pair is lost."""
    blocks = F.least("members", F.ceil(F.greatest(2 * F.col("members") / size, 2 * F.col("shingles") / SHINGLES)))
    own = large.select("bucket", "set_id", blocks.alias("blocks"), F.pmod(F.xxhash64("set_id"), blocks).alias("own"))
    met = own.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return met.select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "set_id")


def buckets(docs: DataFrame, nodes: DataFrame, runs: int, key: str, text: str, size: int = BUCKET) -> DataFrame:
    """(bucket, set_id) for every bucket of two texts or more.

    Buckets of more than ``size`` texts or ``SHINGLES`` shingles are split,
    each time on ``BRANCHES`` fresh samples; a pair that shares none of them
    is lost to this run, which ``runs_for`` allows for.  Buckets whose texts are
    alike (near copies of each other) are compared in blocks instead.
    """
    now = nodes.select("set_id", "n_shingles", F.posexplode("samples").alias("run", "sample"))
    now = now.select("set_id", "n_shingles", "run", F.xxhash64("run", "sample").alias("bucket"))
    done = []
    for level in range(LEVELS + 1):
        sizes = now.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("shingles")).where("members > 1")
        held = stage(now.join(sizes, "bucket"), f"buckets{level}")
        small = (F.col("members") <= size) & (F.col("shingles") <= SHINGLES)
        done.append(held.where(small).select("bucket", "set_id"))
        large = held.where(~small)
        if large.isEmpty():
            break
        if level == LEVELS:
            done.append(_blocks(large, size))
            break
        now, alike = _split(large, docs, nodes, runs, level + 1, key, text)
        done.append(_blocks(alike, size))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.distinct()


def _strips(n: int) -> list[slice]:
    """Some rows of a table of all pairs at a time, so that only results are held for all of them."""
    return [slice(start, start + 256) for start in range(0, n, 256)]


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    if len(sets) == 2:
        both = np.concatenate(sets)
        both.sort()
        n = int((both[1:] == both[:-1]).sum())
        return np.array([[len(sets[0]), n], [n, len(sets[1])]])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles that two texts or more hold matter.
    shared = np.cumsum(counts > 1) - 1
    keep = counts[column] > 1
    owner, column = owner[keep], shared[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = 1024
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(sets), width), np.float32)
        block[owner[a:b], column[a:b] - start] = 1
        for strip in _strips(len(sets)):
            out[strip] += block[strip] @ block.T
    return out


def links_of(bucket: int, ids: list[bytes], joined: list[list[int]], sets: list[np.ndarray], threshold: float) -> list[tuple[bytes, bytes, int]]:
    """For each text with a link in this bucket: its id, the least id it hangs together with, and the links that count here.

    ``joined``: all buckets of each text.  A link counts in the least bucket that both are in.
    """
    sizes = np.array([len(s) for s in sets])
    inner = _overlaps(sets)
    linked = np.empty(inner.shape, bool)
    for strip in _strips(len(ids)):
        linked[strip] = inner[strip] >= threshold * (sizes[strip, None] + sizes[None, :] - inner[strip]) - 1e-3
    del inner
    np.fill_diagonal(linked, False)
    if not linked.any():
        return []
    earlier = sorted({b for own in joined for b in own if b < bucket})
    column = {b: i for i, b in enumerate(earlier)}
    held = np.zeros((len(ids), len(earlier)), np.float32)
    for i, own in enumerate(joined):
        held[i, [column[b] for b in own if b < bucket]] = 1
    counts = np.concatenate([(linked[strip] & (held[strip] @ held.T == 0)).sum(axis=1) for strip in _strips(len(ids))])
    rank = np.empty(len(ids), np.int64)
    order = sorted(range(len(ids)), key=ids.__getitem__)
    rank[order] = np.arange(len(ids))
    least = rank.copy()
    while True:
        near = [np.where(linked[strip], least[None, :], len(ids)).min(axis=1) for strip in _strips(len(ids))]
        lower = np.minimum(least, np.concatenate(near))
        if (lower == least).all():
            break
        least = lower
    return [(ids[i], ids[order[least[i]]], int(counts[i])) for i in np.flatnonzero(linked.any(axis=1))]


def verified(docs: DataFrame, nodes: DataFrame, placed: DataFrame, threshold: float, key: str, text: str) -> DataFrame:
    """(a, b, links): what ``links_of`` finds in every bucket, on the shingles themselves."""
    own = placed.groupBy("set_id").agg(F.collect_list("bucket").alias("joined"))
    needed = nodes.join(own, "set_id").select(F.col("first").alias(key), "set_id", "joined")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            sets = [shingle_set(t.as_py()) for t in batch.column(text)]
            right = pa.array([set_id(s) == i for s, i in zip(sets, batch.column("set_id").to_pylist(), strict=True)])
            out = pa.RecordBatch.from_arrays(
                [batch.column("set_id"), batch.column("joined"), pa.array([s.tobytes() for s in sets], pa.binary())], ["set_id", "joined", "shingles"]
            )
            yield out.filter(right)

    with_sets = docs.select(key, text).join(needed, key).mapInArrow(read, "set_id binary, joined array<bigint>, shingles binary")
    spread = with_sets.select("*", F.explode("joined").alias("bucket")).repartition("bucket").sortWithinPartitions("bucket")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in groups(batches, "bucket"):
            members = {i: (j, s) for i, j, s in zip(*[rows.column(c).to_pylist() for c in ("set_id", "joined", "shingles")], strict=True)}
            if len(members) > 1:
                sets = [np.frombuffer(s, np.uint64) for _, s in members.values()]
                found = links_of(bucket, list(members), [j for j, _ in members.values()], sets, threshold)
                if found:
                    a, b, n = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary()), pa.array(n, pa.int64())], ["a", "b", "links"])

    return spread.mapInArrow(compare, "a binary, b binary, links bigint")


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, recall: float = 0.9999, width: int = 1) -> DataFrame:
    """One row for every row of ``docs``: ``key``, class_id, n_links and n_copies.

    class_id is the least key of all texts that hang together by links of
    similarity ``threshold`` or more; n_links counts the different texts
    (shingle sets) linked with this one, n_copies the rows with an equal set,
    itself included.  A text of fewer than five words is one shingle.  Texts
    without a word (or NULL) form no links and are each a class of their own.
    Repeated rows are copies.  Long texts are compared whole.  Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    runs = runs_for(threshold, recall, width)
    drawn = stage(sampled(docs, runs, key, text, width), "jaccard-samples")
    nodes = drawn.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("n_copies"), F.first("n_shingles").alias("n_shingles"), F.first("samples").alias("samples"))
    nodes = stage(nodes, "jaccard-nodes")
    placed = stage(buckets(docs, nodes, runs, key, text), "jaccard-buckets")
    found = stage(verified(docs, nodes, placed, threshold, key, text), "jaccard-links")
    links = found.groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("n_links"))
    tied = components(found.select("a", "b"))
    groups_ = nodes.join(tied.select(F.col("a").alias("set_id"), F.col("b").alias("root")), "set_id", "left").join(links, "set_id", "left")
    groups_ = groups_.withColumn("root", F.coalesce("root", "set_id"))
    least = groups_.groupBy("root").agg(F.min("first").alias("class_id"))
    classes = groups_.join(least, "root").select("set_id", "class_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "n_copies")
    out = drawn.select(key, "set_id").join(classes, "set_id", "left")
    return out.select(key, F.coalesce("class_id", key).alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def one_of_each(docs: DataFrame, text: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of every class of near copies; columns unchanged.

    Rows are told apart by 128 bits of all their columns, so repeated rows become one.
    """
    names = [f"_c{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*names).withColumn("_row", F.concat_ws(" ", F.xxhash64(*names), F.xxhash64(F.lit(1), *names)))
    classes = similar_texts(rows, "_row", names[docs.columns.index(text)], threshold)
    keepers = classes.where(F.col("_row") == F.col("class_id")).select("_row")
    return rows.join(keepers, "_row", "left_semi").dropDuplicates(["_row"]).select(*names).toDF(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near copies among all documents."""
    return similar_texts(documents(spark, folder, "doc_id", "text"))
