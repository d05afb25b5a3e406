"""Readers for the stored input tables.

Each input is one Parquet dataset named ``<table>.parquet`` inside a folder.
Columns stay as stored (mostly raw text); typing is done by the loaders in
``daypanel.operators.clean``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "state_codes",
    "area_codes",
    "metro_codes",
    "census_population",
    "county_income",
    "county_counts",
    "vaccinations",
    "station_rain",
    "temperature_lines",
    "case_line_list",
    "official_totals",
    "survey_records",
    "rain_stations",
    "case_file_lines",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(folder, name))
