"""Writers for job outputs: Parquet tables, tab-separated files and line lists.

Outputs are folders of part files, as Spark writes them; paths are chosen by
the caller (normally under the shared checkpoint folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write a Parquet table, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_with_rejects(rows: DataFrame, path: str) -> DataFrame:
    """Write typed and rejected rows in one pass, partitioned by ``part``, and return the typed ones."""
    write_table(rows, path, partition_by=["part"])
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.where(F.col("part") == "typed").drop("landed", "reason", "part")


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rejected rows under ``path`` as they landed, each with the columns that didn't parse as ``reason``."""
    return spark.read.parquet(path).where(F.col("part") == "quarantine").select("landed.*", "reason")


def write_tsv(df: DataFrame, path: str, sort_by: list[str] | None = None) -> str:
    """Write UTF-8 tab-separated text with a header; empty strings stay empty, spaces are kept.

    With ``sort_by`` the part files hold the rows in that global order
    (a range-partitioned sort, so it does not gather rows into one task).
    """
    out = df.orderBy(*sort_by) if sort_by else df
    (
        out.write.mode("overwrite")
        .option("sep", "\t")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def write_lines(df: DataFrame, path: str) -> str:
    """Write a one-column DataFrame as plain text, one value per line."""
    df.write.mode("overwrite").text(path)
    return path
