"""Keyed merges into a partitioned Parquet table.

A batch is merged by reading only the target partitions it touches
(partition pruning), resolving each key over old and new rows, and
overwriting just those partitions (dynamic partition overwrite).  The merged
rows are checkpointed first, so the write never reads the files it replaces.
Resolvers are idempotent, so replaying a batch leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.session import checkpointed

PRIORITY = "_batch_priority"


def existing(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path``, or None if nothing is stored there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_batch(
    target: str,
    batch: DataFrame,
    part_col: str,
    resolve: Callable[[DataFrame], DataFrame],
    touched: list | None = None,
) -> None:
    """Merge ``batch`` into the table at ``target`` partitioned by ``part_col``.

    ``resolve`` receives old rows (``_batch_priority`` 0) and new rows (1) of
    the touched partitions and returns one row per key, with the same columns
    as ``batch``.  ``touched`` lists the partition values of the batch when
    the caller already knows them.
    """
    spark = batch.sparkSession
    # The partitions a batch touches: a handful of values (a month or two).
    if touched is None:
        touched = [r[0] for r in batch.select(part_col).distinct().collect()]
    if not touched:
        return
    new = batch.withColumn(PRIORITY, F.lit(1))
    old = existing(spark, target, batch.schema)
    if old is not None:
        old = old.where(F.col(part_col).isin(touched)).select(*batch.columns).withColumn(PRIORITY, F.lit(0))
        new = old.unionByName(new)
    merged = checkpointed(resolve(new).select(*batch.columns))
    (
        merged.hint("rebalance", part_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .parquet(target)
    )


def keep_largest(keys: list[str], values: list[str], carry: list[str] | None = None) -> Callable[[DataFrame], DataFrame]:
    """Resolver: per key, the largest of each value column (order-free, idempotent)."""
    carry = list(carry or [])

    def resolve(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.max(v).alias(v) for v in values], *[F.max(c).alias(c) for c in carry])

    return resolve


def latest_wins(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Resolver: per key, the row from the newest batch replaces older rows."""

    def resolve(rows: DataFrame) -> DataFrame:
        packed = F.struct(*[F.col(v) for v in values])
        picked = rows.groupBy(*keys).agg(F.max_by(packed, F.col(PRIORITY)).alias("_row"))
        return picked.select(*keys, *[F.col("_row")[v].alias(v) for v in values])

    return resolve


def read_merged(spark: SparkSession, target: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(target)
