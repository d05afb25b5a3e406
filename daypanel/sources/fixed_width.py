"""Fixed-width text tables stored as lines: column edges from each file's ruler.

Each file is a header line of column names, a ruler of dash runs (one run
per column) and data lines.  Edges are derived per file from the ruler, so
files with different widths parse alike; the work is Spark expressions over
the line table, with one small per-file edge table joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def column_edges(lines: DataFrame, header_no: int = 1, ruler_no: int = 2) -> DataFrame:
    """Per file and column name: 1-based start position and width, from the ruler's dash runs."""
    ruler = lines.where(F.col("line_no") == ruler_no).select("file_name", F.col("line").alias("ruler"))
    header = lines.where(F.col("line_no") == header_no).select("file_name", F.col("line").alias("header"))
    chars = ruler.select("file_name", F.posexplode(F.split("ruler", "")).alias("p", "c"))
    w = Window.partitionBy("file_name").orderBy("p")
    dash = F.col("c") == "-"
    prev_dash = F.coalesce(F.lag("c").over(w) == "-", F.lit(False))
    next_dash = F.coalesce(F.lead("c").over(w) == "-", F.lit(False))
    marked = chars.select(
        "file_name",
        (F.col("p") + 1).alias("pos"),
        (dash & ~prev_dash).alias("starts"),
        (dash & ~next_dash).alias("ends"),
        dash.alias("dash"),
    )
    by_pos = Window.partitionBy("file_name").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    run = F.sum(F.col("starts").cast("int")).over(by_pos)
    runs = marked.withColumn("run", run).where("dash").groupBy("file_name", "run").agg(
        F.min("pos").alias("start"), F.max("pos").alias("stop")
    )
    named = runs.join(header, "file_name").select(
        "file_name",
        F.trim(F.expr("substring(header, start, stop - start + 1)")).alias("name"),
        "start",
        (F.col("stop") - F.col("start") + 1).alias("width"),
    )
    return named


def field(name: str) -> F.Column:
    """The trimmed text of a data line under the named column's edges (after ``with_edges``)."""
    return F.trim(F.expr(f"substring(line, `{name}_start`, `{name}_width`)"))


def with_edges(lines: DataFrame, edges: DataFrame, names: list[str], first_data_line: int = 3) -> DataFrame:
    """Data lines with ``<name>_start`` and ``<name>_width`` columns for each wanted column, NULL where the file's ruler lacks it."""
    aggs = []
    for n in names:
        aggs.append(F.max(F.when(F.col("name") == n, F.col("start"))).alias(f"{n}_start"))
        aggs.append(F.max(F.when(F.col("name") == n, F.col("width"))).alias(f"{n}_width"))
    per_file = edges.groupBy("file_name").agg(*aggs)
    data = lines.where(F.col("line_no") >= first_data_line)
    return data.join(per_file, "file_name", "left")
