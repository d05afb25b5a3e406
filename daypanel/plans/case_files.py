"""Case records delivered as comma-separated files, each with columns of its own.

The load binds fields by the header of their own file, stores typed records by
country and keeps lines that don't fit apart, with file name and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions.parse import country_from_file
from daypanel.plans.cases import country_summary
from daypanel.session import run_folder
from daypanel.sources.delimited import bind_records
from daypanel.sources.sinks import write_table
from daypanel.sources.tables import read_table

SCHEMA = {
    "case_id": ("id", "string"),
    "confirmed_date": ("events.confirmed.date", "date"),
    "outcome": ("events.outcome.value", "string"),
    "hospital_admission": ("events.hospitalAdmission.value", "string"),
    "icu_admission": ("events.icuAdmission.value", "string"),
    "location": ("location.name", "string"),
    "source": ("source", "string"),
}
CATEGORIES = ("outcome", "hospital_admission", "icu_admission")


def load_case_files(lines: DataFrame, path: str) -> DataFrame:
    """Store the records of ``lines`` at ``path`` and read them back, rejected lines among them.

    Records and rejects are written in one pass, by ``part`` and country.
    """
    records = bind_records(lines, SCHEMA).withColumns({c: F.lower(c) for c in CATEGORIES})
    part = F.when(F.col("reason").isNull(), F.lit("typed")).otherwise(F.lit("quarantine"))
    rows = records.withColumn("part", part).withColumn("country", country_from_file("file_name"))
    # Rebalancing gives a country with many records several writers and puts small ones together.
    write_table(rows.hint("rebalance", "part", "country"), path, partition_by=["part", "country"])
    return lines.sparkSession.read.schema(rows.schema).parquet(path)


def rejected_lines(stored: DataFrame) -> DataFrame:
    """file_name, line_no, the line as delivered and why it was rejected."""
    return stored.where(F.col("part") == "quarantine").select("file_name", "line_no", "line", "reason")


def summary(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Per country: files, accepted and rejected records, latest date and outcomes, also where files hold no records."""
    files = lines.select("file_name").distinct().groupBy(country_from_file("file_name").alias("country")).agg(F.count(F.lit(1)).alias("files"))
    cases = country_summary(stored.where(F.col("part") == "typed"))
    rejected = stored.where(F.col("part") == "quarantine").groupBy("country").agg(F.count(F.lit(1)).alias("rejected"))
    joined = files.join(cases, "country", "left").join(rejected, "country", "left")
    counts = ["cases", "rejected", "latest", "hospital_yes", "icu_yes", "outcome_admit", "outcome_icu", "outcome_death"]
    return joined.select("country", "files", *[F.col(c) if c == "latest" else F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def case_files_summary(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the delivered case files and sum up each country's cases, latest date and outcomes."""
    lines = read_table(spark, folder, "case_file_lines")
    return summary(lines, load_case_files(lines, out or run_folder(spark, "case-files")))
