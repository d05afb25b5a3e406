"""Latest cumulative counts per county, maintained from a stream of daily rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.operators import clean
from daypanel.plans.counties import latest_per_county
from daypanel.plans.sqltext import sql_int, sql_iso_date
from daypanel.session import run_folder
from daypanel.sources.sinks import write_table
from daypanel.sources.tables import read_table
from daypanel.streaming.sources import run_available, stream_files, stream_table


def county_latest_stream(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    workdir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Run (or resume) the stream over county rows and return the table keyed by county code."""
    work = workdir or run_folder(spark, "county-latest-stream")
    schema = read_table(spark, folder, "county_counts").schema
    rows = stream_files(spark, source, schema, max_files) if source else stream_table(spark, folder, "county_counts", max_files)
    typed = clean.typed_counts(rows).where(F.col("fips").isNotNull())
    latest_path = f"{work}/latest"

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, latest_path)

    run_available(latest_per_county(typed).writeStream.outputMode("complete").foreachBatch(publish), f"{work}/checkpoint")
    return spark.read.parquet(latest_path).select("fips", "last_date", "cases", "deaths", "rows")


COUNTY_LATEST_STREAM_SQL = f"""
WITH t AS (
  SELECT fips, {sql_iso_date('obs_date')} AS obs_date, {sql_int('cases')} AS cases, {sql_int('deaths')} AS deaths
  FROM county_counts WHERE fips IS NOT NULL
),
p AS (SELECT * FROM t WHERE obs_date IS NOT NULL AND cases IS NOT NULL AND deaths IS NOT NULL),
l AS (SELECT fips, max(obs_date) AS last_date, count(*) AS rows FROM p GROUP BY fips)
SELECT l.fips, l.last_date, max(p.cases) AS cases, max(p.deaths) AS deaths, CAST(l.rows AS BIGINT) AS rows
FROM l JOIN p ON p.fips = l.fips AND p.obs_date = l.last_date
GROUP BY l.fips, l.last_date, l.rows
"""
