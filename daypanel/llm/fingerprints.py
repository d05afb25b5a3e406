"""MinHash fingerprints of whole texts.

A fingerprint holds, for each of many universal hash functions, the least
value over a text's five-word shingles.  Two texts agree in as many places as
their shingle sets overlap (Jaccard), so likeness can be read off the
fingerprints alone.  ``near_duplicates`` finds pairs by joining bands of the
fingerprints and verifies them on the shingles themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypanel.llm.jaccard import similar_texts
from daypanel.llm.shingles import MinHash, shingle_set
from daypanel.llm.tables import documents, slices, stage

SIZE = 128


@lru_cache(maxsize=4)
def hashes(size: int) -> MinHash:
    return MinHash(size)


def fingerprint(text: str | None, size: int = SIZE) -> np.ndarray:
    """``size`` 16-bit numbers.  Equal texts give equal ones; NULL counts as empty."""
    return hashes(size)(shingle_set(text)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of places in which two fingerprints agree: about the Jaccard similarity of the texts."""
    return float((a == b).mean())


def half_replaced(text: str, other: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``other``, or all of it."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def _compared(key, text: str, own: np.ndarray, other: str, others: np.ndarray) -> tuple:
    edited = half_replaced(text, other)
    changed = fingerprint(edited)
    digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return key, len(text), digest, own.tobytes(), changed.tobytes(), likeness(own, changed), likeness(own, others)


FIELDS = "n_chars bigint, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double"


def compare_neighbours(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited form, which takes its second half from the next text.

    The next text is the one with the next smaller key; the first follows the
    last.  Returns ``key``, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (hexadecimal), and near_edited and near_next, the
    likeness to the edited and to the next text.  NULL texts count as empty,
    rows with a NULL key come last, and rows that share a key follow each
    other in the order of their texts.  Other columns are ignored.

    Rows are put in order by ranges of the key, and each range is walked
    once.  Only a range's first and last text meet those of other ranges.
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, {FIELDS}, _part int, _last string, _first string"
    names = [key, *[f.split()[0] for f in FIELDS.split(", ")], "_part", "_last", "_first"]
    arrow = pa.schema(
        [docs.select(key).limit(0).toArrow().schema.field(0)]
        + [pa.field(n, t) for n, t in zip(names[1:], [pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.int32(), pa.string(), pa.string()], strict=True)]
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, before = None, None
        for batch in slices(batches, text):
            done = []
            for k, t in zip(batch.column(key).to_pylist(), batch.column(text).fill_null(""), strict=True):
                t = t.as_py()
                now = (k, t, fingerprint(t))
                if before is None:
                    first = t
                else:
                    done.append((*_compared(*before, *now[1:]), None, None, None))
                before = now
            yield _batch(done, arrow)
        if before is not None:
            yield _batch([(before[0], *[None] * 6, TaskContext.get().partitionId(), before[1], first)], arrow)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[batch.column(c).to_pylist() for c in (key, "_last", "_next")], strict=True)
            yield _batch([(*_compared(k, t, fingerprint(t), n, fingerprint(n)), None, None, None) for k, t, n in rows], arrow)

    down = F.col(key).desc_nulls_last()
    ordered = docs.select(key, text).repartitionByRange(down).sortWithinPartitions(down, F.col(text))
    walked = stage(ordered.mapInArrow(walk, schema), "fingerprints")
    edges = walked.where(F.col("_part").isNotNull())
    # Only the numbers of the ranges are put in order together; texts are joined to them.
    by_part = Window.orderBy("_part")
    after = F.coalesce(F.lead("_part").over(by_part), F.first("_part").over(by_part.rowsBetween(Window.unboundedPreceding, 0)))
    numbers = edges.select("_part").withColumn("_after", after)
    firsts = edges.select(F.col("_part").alias("_after"), F.col("_first").alias("_next"))
    closed = edges.select(key, "_part", "_last").join(numbers, "_part").join(firsts, "_after").select(key, "_last", "_next").mapInArrow(close, schema)
    done = walked.where(F.col("_part").isNull()).unionByName(closed).drop("_part", "_last", "_first")
    return done.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", threshold: float = 0.8, rows: int = 5) -> DataFrame:
    """Classes of texts whose Jaccard similarity is ``threshold`` or more, as ``jaccard.similar_texts`` returns them.

    Texts meet where a band of ``rows`` least values agrees.
    """
    return similar_texts(docs, key, text, threshold, width=rows)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited form and with the next document."""
    return compare_neighbours(documents(spark, folder, "doc_id", "text"))
