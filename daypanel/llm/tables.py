"""Helpers that the corpus operators share: staged tables and Arrow columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.session import run_folder
from daypanel.sources.tables import read_table

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select(*columns)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from stored rows: nothing upstream runs twice, and
    a lost executor costs no more than its own tasks.  The shuffle files
    behind a stored table are of no more use, so Spark is told to drop them.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches where ``column`` (text) passes ``size`` bytes, so that memory
    follows the bytes of a batch and not its number of rows.  A longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = batch.column(column).fill_null("").cast(pa.large_string())
        ends = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset : lengths.offset + len(lengths) + 1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
            stop = min(stop, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[object, pa.Table]]:
    """The rows of each value of ``column``, for batches that come sorted by it."""
    held: list[pa.RecordBatch] = []
    value = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
        for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(values)], strict=True):
            now = batch.column(column)[start].as_py()
            if held and now != value:
                yield value, pa.Table.from_batches(held)
                held = []
            value = now
            held.append(batch.slice(start, stop - start))
    if held:
        yield value, pa.Table.from_batches(held)
