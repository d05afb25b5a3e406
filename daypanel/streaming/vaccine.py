"""The vaccine mortality panel kept current as counter rows stream in.

Only rows on snapshot dates (period edges for deaths, lagged edges for
vaccinations) matter, so each micro-batch lands just those rows, partitioned
by date and batch.  The periods whose snapshot dates received rows are then
recomputed from the landed snapshots and their panel folders replaced.
After all rows have arrived, the panel equals the batch panel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.operators import merge, panel
from daypanel.plans import vaccine
from daypanel.plans.counties import county_population
from daypanel.session import checkpointed, run_folder
from daypanel.sources.tables import read_table
from daypanel.streaming.sources import run_available, stream_files, stream_table

SNAPSHOT_SCHEMA = "kind string, fips string, v1 bigint, v2 bigint, label string, d date, batch int"
# The stored panel: one folder per period (start_date=...), the other columns in the files.
STORED_PANEL_SCHEMA = (
    "fips string, label string, end_date date, start_deaths bigint, end_deaths bigint, deaths bigint, "
    "population bigint, full_vax_per_100 double, one_plus_vax_per_100 double, deaths_per_100k double, start_date date"
)
PANEL_COLUMNS = [
    "fips", "label", "start_date", "end_date", "start_deaths", "end_deaths", "deaths", "population",
    "full_vax_per_100", "one_plus_vax_per_100", "deaths_per_100k",
]


def _stream(spark: SparkSession, folder: str, name: str, source: str | None, max_files: int | None) -> DataFrame:
    schema = read_table(spark, folder, name).schema
    return stream_files(spark, source, schema, max_files) if source else stream_table(spark, folder, name, max_files)


def vaccination_panel_incremental(
    spark: SparkSession,
    folder: str,
    counts_source: str | None = None,
    vax_source: str | None = None,
    workdir: str | None = None,
    max_files: int | None = None,
    start: dt.date = vaccine.START,
    length: int = vaccine.LENGTH,
    count: int = vaccine.COUNT,
    lag: int = vaccine.LAG,
    lower_bounds: bool = True,
) -> DataFrame:
    """Run (or resume) both counter streams and return the current panel table."""
    work = workdir or run_folder(spark, "mortality-panel-stream")
    edges = panel.period_edges(spark, start, length, count, lag)
    # One row per period: as many rows as the count parameter.
    periods = edges.collect()
    death_dates = sorted({p.start_date for p in periods} | {p.end_date for p in periods})
    vax_dates = sorted({p.vax_start for p in periods} | {p.vax_end for p in periods})

    deaths = vaccine.panel_deaths(_stream(spark, folder, "county_counts", counts_source, max_files))
    vax = vaccine.panel_vaccinations(_stream(spark, folder, "vaccinations", vax_source, max_files))
    snapshots = deaths.where(F.col("d").isin(death_dates)).select(
        F.lit("deaths").alias("kind"), "fips", F.col("deaths").alias("v1"), F.lit(None).cast("bigint").alias("v2"),
        F.lit(None).cast("string").alias("label"), "d",
    ).unionByName(
        vax.where(F.col("d").isin(vax_dates)).select(
            F.lit("vax").alias("kind"), "fips", F.col("full").alias("v1"), F.col("one").alias("v2"), "label", "d"
        )
    )
    snap_path, panel_path = f"{work}/snapshots", f"{work}/panel"
    population = county_population(spark, folder)

    def publish(batch: DataFrame, batch_id: int) -> None:
        touched = {(r.kind, r.d) for r in batch.select("kind", "d").distinct().collect()}
        if not touched:
            return
        (
            batch.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("d", "batch")
            .parquet(snap_path)
        )
        affected = [
            p.start_date for p in periods
            if ("deaths", p.start_date) in touched or ("deaths", p.end_date) in touched
            or ("vax", p.vax_start) in touched or ("vax", p.vax_end) in touched
        ]
        if not affected:
            return
        snaps = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snap_path)
        published = panel.mortality_panel(
            snaps.where(F.col("kind") == "deaths").select("fips", "d", F.col("v1").alias("deaths")),
            snaps.where(F.col("kind") == "vax").select("fips", "d", F.col("v1").alias("full"), F.col("v2").alias("one"), "label"),
            population,
            edges.where(F.col("start_date").isin(affected)),
            lower_bounds,
        )
        rows = checkpointed(published)
        for s in affected:
            # Replace the whole period, including with no rows when none qualify now.
            rows.where(F.col("start_date") == F.lit(s)).drop("start_date").write.mode("overwrite").parquet(
                f"{panel_path}/start_date={s.isoformat()}"
            )

    run_available(snapshots.writeStream.foreachBatch(publish), f"{work}/checkpoint")
    current = merge.existing(spark, panel_path, STORED_PANEL_SCHEMA)
    if current is None:
        # No snapshot date has received rows yet.
        current = spark.createDataFrame([], STORED_PANEL_SCHEMA)
    return current.select(*PANEL_COLUMNS)
