"""Column profiles of the stored input tables: type and non-NULL count of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.sources.tables import read_table

PROFILED_TABLES = (
    "county_counts",
    "vaccinations",
    "census_population",
    "county_income",
    "station_rain",
    "case_line_list",
    "official_totals",
    "survey_records",
)


def column_counts(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df``: its Spark type name, non-NULL count and the table's row count.

    All counts come from a single aggregate, so the table is scanned once.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)])
    stacked = counts.unpivot("_rows", [f"n{i}" for i in range(len(df.columns))], "_slot", "non_null")
    names = df.sparkSession.createDataFrame(
        [(f"n{i}", f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "_slot string, column_name string, data_type string",
    )
    return stacked.join(F.broadcast(names), "_slot").select(
        F.lit(table).alias("table_name"), "column_name", "data_type", "non_null", F.col("_rows").alias("rows")
    )


def column_profile(spark: SparkSession, folder: str, tables: tuple[str, ...] = PROFILED_TABLES) -> DataFrame:
    """For every column of every input table: its type and its number of non-NULL values."""
    return reduce(DataFrame.unionByName, [column_counts(read_table(spark, folder, t), t) for t in tables])


def _duck_type(name: str) -> str:
    return f"""CASE {name} WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
      WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'BOOLEAN' THEN 'boolean' ELSE lower({name}) END"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, u.column_name, {_duck_type('c.data_type')} AS data_type,
  CAST(u.non_null AS BIGINT) AS non_null, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {t}) ON COLUMNS(*) INTO NAME column_name VALUE non_null) u
JOIN information_schema.columns c ON c.table_name = '{t}' AND c.column_name = u.column_name"""
    for t in PROFILED_TABLES
)
