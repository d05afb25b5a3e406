"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast (its size is one row by construction) and
    joined on a constant key.
    """
    return (
        df.withColumn("_scalar_key", F.lit(1))
        .join(F.broadcast(one_row.withColumn("_scalar_key", F.lit(1))), "_scalar_key", how)
        .drop("_scalar_key")
    )
