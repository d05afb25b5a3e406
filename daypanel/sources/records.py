"""JSON records landed from an open-data API, read as a table.

Every field is kept as text (``primitivesAsString``) so codes and estimates
are parsed deliberately later, like the delimited inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_json_records(spark: SparkSession, path: str, multi_line: bool = True, schema=None) -> DataFrame:
    """Read a file (or folder) of JSON records: one array of objects per file, or one object per line.

    Missing keys become NULL columns; with ``schema`` the columns are fixed.
    """
    reader = spark.read.option("multiLine", multi_line).option("primitivesAsString", True).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
