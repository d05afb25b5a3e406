"""Long-format vaccination-coverage survey: typed records, one slice, latest seasons.

Each record is one estimate for a vaccine, dose, area, season and
population group.  Areas overlap (sub-state areas and whole states), so the
slices are listed, never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypanel.functions.numeric import ratio_rounded
from daypanel.operators import clean
from daypanel.session import checkpointed, run_folder
from daypanel.sources.sinks import write_tsv
from daypanel.sources.tables import read_table

# The slice of three-year-olds' full polio coverage by state for one season.
SLICE_EQUALS = {
    "vaccine": "Polio",
    "dose": "≥3 Doses",
    "geography_type": "States/Local Areas",
    "year_season": "2018",
    "dimension_type": "Age",
    "dimension": "35 Months",
}
SLICE_EXCLUDES = {"geography": "Porto Selva"}
SLICE_COLUMNS = ["geography", "coverage_estimate", "population_sample_size"]
AGE_GROUP = {"dimension_type": "Age", "dimension": "35 Months"}


def slice_records(records: DataFrame, equals: dict[str, str], excludes: dict[str, str], columns: list[str]) -> DataFrame:
    """Rows equal to every value of ``equals`` (exact) and not equal to ``excludes``; NULLs are kept by the exclusions."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == v)
    for c, v in excludes.items():
        cond = cond & ~F.col(c).eqNullSafe(v)
    return records.where(cond).select(*columns)


def survey_slice(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    equals: dict[str, str] = SLICE_EQUALS,
    excludes: dict[str, str] = SLICE_EXCLUDES,
    columns: list[str] = SLICE_COLUMNS,
) -> DataFrame:
    """A slice of the survey (by default polio), unchanged text columns, also written as a tab-separated file."""
    path = out or run_folder(spark, "survey-slice")
    result = checkpointed(slice_records(read_table(spark, folder, "survey_records"), equals, excludes, columns))
    write_tsv(result, path)
    return result


def load_survey_records(spark: SparkSession, folder: str) -> DataFrame:
    """Survey records with coverage and sample size parsed where possible."""
    return clean.survey_records(read_table(spark, folder, "survey_records"))


def coverage_changes(records: DataFrame) -> DataFrame:
    """Per vaccine, dose, area and season: coverage against that of the season before, and whether they really differ.

    ``records``: typed records.  Those of an area and season are pooled by
    sample size.  A change counts as a rise or fall if it is larger than 1.96
    standard errors of the difference of two sampled shares.
    """
    series = ["vaccine", "dose", "geography"]
    chosen = records.where(
        (F.col("geography_type") == "States/Local Areas") & (F.col("dimension_type") == "Age") & (F.col("dimension") == "35 Months")
        & F.col("geography").isNotNull() & F.col("coverage").between(0, 100) & (F.col("sample_size") > 0)
    ).distinct()
    size = F.sum("sample_size")
    pooled = chosen.groupBy(*series, "year_season").agg(size.alias("sample_size"), (F.sum(F.col("coverage") * F.col("sample_size")) / size).alias("coverage"))
    pooled = pooled.withColumn("_variance", F.col("coverage") * (100 - F.col("coverage")) / F.col("sample_size"))
    before = Window.partitionBy(*series).orderBy("year_season")
    pairs = pooled.select(
        *series, "year_season", F.lag("year_season").over(before).alias("previous_season"), "sample_size", "coverage",
        F.lag("coverage").over(before).alias("previous_coverage"), F.sqrt(F.col("_variance") + F.lag("_variance").over(before)).alias("std_error"),
    ).where(F.col("previous_season").isNotNull())
    change = F.col("coverage") - F.col("previous_coverage")
    verdict = F.when(F.abs(change) <= 1.96 * F.col("std_error"), "none").when(change > 0, "rise").otherwise("fall")
    return pairs.withColumn("verdict", verdict)


def survey_coverage_change(spark: SparkSession, folder: str) -> DataFrame:
    """Where coverage of three-year-olds rose or fell between seasons by more than sampling error explains."""
    return coverage_changes(load_survey_records(spark, folder))


def season_order(season: str) -> F.Column:
    """Sort key of a season: its first four characters as a year, a ranged season after the plain year."""
    return F.struct(
        F.substring(season, 1, 4).try_cast("int").alias("year"), (F.length(season) > 4).cast("int").alias("ranged")
    )


def survey_latest_season(spark: SparkSession, folder: str) -> DataFrame:
    """Per vaccine, dose and area: coverage in its latest season (mean when several rows share it)."""
    typed = load_survey_records(spark, folder)
    cond = F.col("geography").isNotNull() & F.col("coverage").isNotNull()
    for c, v in AGE_GROUP.items():
        cond = cond & (F.col(c) == v)
    per_season = typed.where(cond).groupBy("vaccine", "dose", "geography", "year_season").agg(
        # In ten-thousandths, so that the mean is rounded on its exact value.
        F.sum(F.rint(F.col("coverage") * 10000).cast("bigint")).alias("_sum"), F.count(F.lit(1)).alias("rows")
    )
    latest = per_season.groupBy("vaccine", "dose", "geography").agg(
        F.max_by(F.struct("year_season", "_sum", "rows"), season_order("year_season")).alias("_s")
    )
    return latest.select(
        "vaccine",
        "dose",
        "geography",
        F.col("_s.year_season").alias("year_season"),
        (ratio_rounded("_s._sum", F.col("_s.rows") * 1000, 1, 0) / 10.0).alias("coverage"),
        F.col("_s.rows").alias("rows"),
    )


SURVEY_SLICE_SQL = """
SELECT geography, coverage_estimate, population_sample_size FROM survey_records
WHERE vaccine = 'Polio' AND dose = '≥3 Doses' AND geography_type = 'States/Local Areas' AND year_season = '2018'
  AND dimension_type = 'Age' AND dimension = '35 Months' AND geography IS DISTINCT FROM 'Porto Selva'
"""

_TYPED_SURVEY_SQL = """
SELECT vaccine, dose, geography_type, geography, year_season, dimension_type, dimension,
  CASE WHEN regexp_full_match(trim(coverage_estimate), '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
    THEN TRY_CAST(trim(coverage_estimate) AS DOUBLE) END AS coverage,
  CASE WHEN regexp_full_match(population_sample_size, '-?[0-9]+') THEN TRY_CAST(population_sample_size AS BIGINT) END
    AS sample_size
FROM survey_records
"""

LOAD_SURVEY_RECORDS_SQL = _TYPED_SURVEY_SQL

SURVEY_LATEST_SEASON_SQL = f"""
WITH t AS ({_TYPED_SURVEY_SQL}),
s AS (
  SELECT vaccine, dose, geography, year_season, sum(CAST(round(coverage * 10000) AS BIGINT)) / (1000.0 * count(*)) AS m, count(*) AS rows,
    TRY_CAST(substr(year_season, 1, 4) AS INTEGER) AS y, CAST(length(year_season) > 4 AS INTEGER) AS r
  FROM t WHERE dimension_type = 'Age' AND dimension = '35 Months' AND geography IS NOT NULL AND coverage IS NOT NULL
  GROUP BY vaccine, dose, geography, year_season
),
k AS (
  SELECT *, row_number() OVER (PARTITION BY vaccine, dose, geography ORDER BY y DESC NULLS LAST, r DESC) AS rk FROM s
)
SELECT vaccine, dose, geography, year_season, round_even(m, 0) / 10.0 AS coverage, CAST(rows AS BIGINT) AS rows
FROM k WHERE rk = 1
"""
