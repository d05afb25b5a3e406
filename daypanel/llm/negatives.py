"""Mine hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors become whole numbers, so every inner product is exact.  Rows are packed
into tiles; each tile of anchors meets each tile of candidates once for the
positives and once for the negatives, and the products of two tiles come from
Strassen's recursion.  A task keeps the best rows of each anchor only, in
heaps that merge with those of other tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypanel.llm.tables import groups, stage

#: Rows in a tile of anchors or candidates, and the side below which matrices are multiplied directly.
ANCHORS = 1024
CANDIDATES = 4096
LEAST = 64
#: Marks an empty place of a heap.
NONE = -np.iinfo(np.int64).max


def _even(m: np.ndarray) -> np.ndarray:
    """``m`` with a row and a column of zeros where its sides are odd."""
    return np.pad(m, [(0, n % 2) for n in m.shape]) if m.shape[0] % 2 or m.shape[1] % 2 else m


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices by Strassen's seven products of halves; exact while results fit into 64 bits."""
    if min(*a.shape, b.shape[1]) < LEAST:
        return a @ b
    rows, columns = a.shape[0], b.shape[1]
    a, b = _even(a), _even(b)
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    m1 = product(a11 + a22, b11 + b22)
    m2 = product(a21 + a22, b11)
    m3 = product(a11, b12 - b22)
    m4 = product(a22, b21 - b11)
    m5 = product(a11 + a12, b22)
    m6 = product(a21 - a11, b11 + b12)
    m7 = product(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = m1 + m4 - m5 + m7
    out[:i, j:] = m3 + m5
    out[i:, :j] = m2 + m4
    out[i:, j:] = m1 - m2 + m3 + m6
    return out[:rows, :columns]


class Heaps:
    """The first ``size`` of all scores offered to each of ``count`` heaps: higher ones first, ties to the smaller id."""

    def __init__(self, count: int, size: int):
        self.scores = np.full((count, size), NONE)
        self.ids = np.full((count, size), NONE)

    def offer(self, scores: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, allowed: np.ndarray) -> None:
        """Take what is best from ``scores`` (heaps x ids, ids ascending) between ``low`` and ``high`` and where ``allowed``."""
        size = self.scores.shape[1]
        low = np.maximum(low, self.scores[:, -1])  # what lies below a full heap's last score can't enter
        fits = allowed & (scores >= low[:, None]) & (scores <= high[:, None])
        rows = np.flatnonzero(fits.any(axis=1))
        left = np.where(fits[rows], scores[rows], NONE)
        new_scores, new_ids = np.full((len(rows), size), NONE), np.full((len(rows), size), NONE)
        for place in range(size):
            at = left.argmax(axis=1)  # the first of equal scores, so the smallest id
            best = left[np.arange(len(rows)), at]
            found = best != NONE
            if not found.any():
                break
            new_scores[:, place] = best
            new_ids[found, place] = ids[at[found]]
            left[np.arange(len(rows)), at] = NONE
        self.merge(rows, new_scores, new_ids)

    def merge(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take heaps of the same size into those numbered ``rows``."""
        scores, ids = np.hstack([self.scores[rows], scores]), np.hstack([self.ids[rows], ids])
        order = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.ids[rows] = np.take_along_axis(ids, order, 1)


def whole_vectors(rows: DataFrame, anchors: Column, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """(id, label, vector, anchor) of the rows that take part, once for each key.

    Components become multiples of 1/``scale``, rounded down.
    """
    named = rows.select(
        F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
    )
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(math.inf)))
    usable = named.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    whole = F.transform("vector", lambda v: F.floor(v * scale))
    return usable.groupBy("id").agg(F.min(F.struct("label", whole.alias("vector"), "anchor")).alias("row")).select("id", "row.*")


def _matrix(lists: pa.Array, fill: int = 0) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; shorter ones are filled up."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    out = np.full((len(lists), max(1, int(lengths.max(initial=0)))), fill, np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def tiles(rows: DataFrame, count: int, name: str) -> DataFrame:
    """``rows`` dealt to ``count`` tiles, numbered in the column ``name``.

    A tile holds its ids in ascending order, and labels, vectors and, where
    ``rows`` has them, the scores of positives in the same order.
    """
    columns = [c for c in ("id", "label", "vector", "positives") if c in rows.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, tile in groups(batches, name):
            tile = tile.combine_chunks()
            out = {name: number}
            for c in columns:
                values = tile.column(c).combine_chunks()
                m = _matrix(values, NONE if c == "positives" else 0) if pa.types.is_list(values.type) else values.to_numpy()[:, None]
                out |= {c: m.tobytes(), f"{c}_width": m.shape[1]}
            yield pa.RecordBatch.from_pylist([out], pa.schema([(name, pa.int64()), *[x for c in columns for x in ((c, pa.binary()), (f"{c}_width", pa.int32()))]]))

    dealt = rows.select(F.pmod(F.xxhash64("id"), F.lit(count)).alias(name), *columns).repartition(name).sortWithinPartitions(name, "id")
    return dealt.mapInArrow(run, f"{name} bigint, " + ", ".join(f"{c} binary, {c}_width int" for c in columns))


def _tile(packed: dict) -> dict[str, np.ndarray]:
    return {c: np.frombuffer(packed[c], np.int64).reshape(-1, packed[f"{c}_width"]) for c in packed if f"{c}_width" in packed}


def _best(anchors: DataFrame, candidates: DataFrame, strips: int, places: int, size: int, bounds: Callable) -> DataFrame:
    """(anchor_id, place, id, score): the best candidates of every anchor in each of ``places`` heaps of ``size``.

    ``bounds`` gives the lowest and highest scores of each heap for a tile of
    anchors, and whether labels are to be equal.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a, c = (_tile(batch.column(side)[i].as_py()) for side in ("anchors", "candidates"))
                ids, labels = a["id"][:, 0], a["label"]
                low, high, same = bounds(a)
                heaps = [Heaps(len(ids), size) for _ in range(places)]
                width = max(a["vector"].shape[1], c["vector"].shape[1])
                left, right = (np.pad(m["vector"], [(0, 0), (0, width - m["vector"].shape[1])]) for m in (a, c))
                for start in range(0, len(right), ANCHORS):
                    part = slice(start, start + ANCHORS)
                    scores = product(left, np.ascontiguousarray(right[part].T))
                    others, equal = c["id"][part, 0], labels == c["label"][part].T
                    allowed = equal & (ids[:, None] != others) if same else ~equal
                    for place, heap in enumerate(heaps):
                        heap.offer(scores, others, low[:, place], high[:, place], allowed)
                for place, heap in enumerate(heaps):
                    row, column = np.nonzero(heap.scores != NONE)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[row]), pa.array(np.full(len(row), place, np.int32)), pa.array(heap.ids[row, column]), pa.array(heap.scores[row, column])],
                        ["anchor_id", "place", "id", "score"],
                    )

    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(strips - 1).cast("bigint")))
    one = anchors.select(copies.alias("strip"), F.struct(*anchors.columns[1:]).alias("anchors"))
    other = candidates.select("strip", F.struct(*candidates.columns[1:]).alias("candidates"))
    # Spark's estimate knows neither the size of a tile nor the number of copies; by it, all copies would pass through the driver.
    found = one.join(other.hint("merge"), "strip").select("anchors", "candidates").mapInArrow(run, "anchor_id bigint, place int, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
    scale: int = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding",
) -> DataFrame:
    """For each row where ``anchors`` holds, and each of its positives, up to ``negatives`` rows of other labels.

    A score is the inner product of two vectors in steps of 1/``scale``.
    Positives are the highest-scored other rows of the anchor's label;
    negatives the highest-scored of those that reach ``low`` to ``high`` per
    cent of the positive's score.  Equal scores go by the smaller key.

    Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.  Keys and labels are whole numbers.
    Rows with NULL in key, label or vector, or a component that is NULL or not
    finite, take no part; rows with the same key count once.  Shorter vectors
    are filled up with zeros.  An empty table, or one without anchors, gives
    an empty result.  Other columns of ``rows`` are ignored.
    """
    used = stage(whole_vectors(rows, anchors, key, label, vector, scale), "negatives-vectors")
    chosen = used.where("anchor").drop("anchor")
    parts, strips = (max(1, math.ceil(n / size)) for n, size in ((chosen.count(), ANCHORS), (used.count(), CANDIDATES)))
    candidates = stage(tiles(used.drop("anchor"), strips, "strip"), "negatives-candidates")

    def any_score(tile: dict) -> tuple:
        shape = tile["id"].shape
        return np.full(shape, NONE), np.full(shape, -NONE), True

    def windows(tile: dict) -> tuple:
        score = np.pad(tile["positives"], [(0, 0), (0, positives - tile["positives"].shape[1])], constant_values=NONE)
        known = np.where(score == NONE, 0, score)
        return np.where(score == NONE, 1, -(-low * known // 100)), np.where(score == NONE, 0, high * known // 100), False

    near = stage(_best(tiles(chosen, parts, "part"), candidates, strips, 1, positives, any_score), "negatives-positives")
    listed = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"])
    with_scores = chosen.join(near.groupBy(F.col("anchor_id").alias("id")).agg(listed.alias("positives")), "id")
    far = _best(tiles(with_scores, parts, "part"), candidates, strips, positives, negatives, windows)
    named = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    out = far.join(named, ["anchor_id", "place"])
    return out.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
