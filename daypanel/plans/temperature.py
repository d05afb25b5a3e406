"""Daily temperature jobs: parse fixed-width station files, then count hot school-season days.

A day is in the school season unless it falls in July or August, and hot
when its maximum reaches the threshold (90 degrees F by default).  Stations
are chosen by a literal substring of their name ('HIGH SCHOOL').
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions.numeric import ratio_rounded, round_half_even
from daypanel.functions.parse import INTEGER_TEXT, parse_compact_date
from daypanel.plans.sqltext import sql_compact_date
from daypanel.session import run_folder
from daypanel.sources import fixed_width
from daypanel.sources.sinks import write_table
from daypanel.sources.tables import read_table

NAME_CONTAINS = "HIGH SCHOOL"
THRESHOLD = 90
SUMMER_MONTHS = (7, 8)
ERAS = (("early", 2000, 2010), ("late", 2012, 2022))
COLUMNS = ["STATION_NAME", "DATE", "TMAX", "TMIN"]


def _int_field(text: F.Column) -> F.Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


TYPED_COLUMNS = ["file_name", "line_no", "station_name", "obs_date", "tmax", "tmin"]


def tag_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed fields and a reason ('' when all parse)."""
    edges = fixed_width.column_edges(lines)
    data = fixed_width.with_edges(lines, edges, COLUMNS)
    fields = data.select(
        "file_name",
        "line_no",
        "line",
        fixed_width.field("STATION_NAME").alias("station_name"),
        parse_compact_date(fixed_width.field("DATE")).alias("obs_date"),
        _int_field(fixed_width.field("TMAX")).alias("tmax"),
        _int_field(fixed_width.field("TMIN")).alias("tmin"),
        F.col("DATE_start").isNull().alias("_no_ruler"),
    )
    reason = F.concat_ws(
        ",",
        F.when(F.col("obs_date").isNull(), F.lit("date")),
        F.when(F.col("tmax").isNull(), F.lit("tmax")),
        F.when(F.col("tmin").isNull(), F.lit("tmin")),
    )
    return fields.withColumn("reason", F.when(F.col("_no_ruler"), F.lit("ruler")).otherwise(reason)).drop("_no_ruler")


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed daily rows and the rejected data lines with a reason."""
    tagged = tag_lines(lines)
    good = tagged.where(F.col("reason") == "").select(*TYPED_COLUMNS)
    bad = tagged.where(F.col("reason") != "").select("file_name", "line_no", "line", "reason")
    return good, bad


def parse_temperature_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed temperature rows; lines with bad dates or temperatures go to a quarantine part.

    Both parts come from one scan and one write: rows are written once,
    partitioned by ``part`` ('typed' or 'quarantine'); typed rows carry no raw
    line and quarantined rows no parsed fields.
    """
    tagged = tag_lines(read_table(spark, folder, "temperature_lines"))
    ok = F.col("reason") == ""
    both = tagged.select(
        *[F.when(ok, F.col(c)).alias(c) if c not in ("file_name", "line_no") else F.col(c) for c in TYPED_COLUMNS],
        F.when(~ok, F.col("line")).alias("line"),
        F.when(~ok, F.col("reason")).alias("reason"),
        F.when(ok, F.lit("typed")).otherwise(F.lit("quarantine")).alias("part"),
    )
    path = out or run_folder(spark, "temperature")
    write_table(both, path, partition_by=["part"])
    stored = spark.read.schema(both.schema).parquet(path)
    return stored.where(F.col("part") == "typed").select(*TYPED_COLUMNS)


def quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines of a ``parse_temperature_lines`` output folder, with the reason."""
    return spark.read.parquet(path).where(F.col("part") == "quarantine").select("file_name", "line_no", "line", "reason")


def school_days(typed: DataFrame, name_contains: str = NAME_CONTAINS, threshold: int = THRESHOLD) -> DataFrame:
    """School-season days of matching stations, with month, year and the hot flag."""
    chosen = typed.where(F.col("station_name").contains(name_contains))
    dated = chosen.withColumns({"month": F.month("obs_date"), "year": F.year("obs_date")})
    season = dated.where(~F.col("month").isin(*SUMMER_MONTHS))
    return season.withColumn("hot_day", F.col("tmax") >= threshold)


def _school_days(spark: SparkSession, folder: str, name_contains: str = NAME_CONTAINS, threshold: int = THRESHOLD) -> DataFrame:
    good, _ = parse_lines(read_table(spark, folder, "temperature_lines"))
    return school_days(good, name_contains, threshold)


def hot_school_days(spark: SparkSession, folder: str, name_contains: str = NAME_CONTAINS, threshold: int = THRESHOLD) -> DataFrame:
    """School-season days of the matching stations, each flagged hot when its maximum reaches the threshold."""
    return _school_days(spark, folder, name_contains, threshold)


def hot_days_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """School-season days and hot days per calendar year."""
    return _school_days(spark, folder).groupBy("year").agg(
        F.count(F.lit(1)).alias("days"), F.count_if("hot_day").alias("hot_days")
    )


def hot_days_era_comparison(spark: SparkSession, folder: str, eras: Sequence[tuple[str, int, int]] = ERAS) -> DataFrame:
    """Hot days per year and percent hot for each era (name, first year, last year), by default an early and a late one."""
    days = _school_days(spark, folder)
    era = None
    for name, lo, hi in eras:
        cond = F.col("year").between(lo, hi)
        era = F.when(cond, F.lit(name)) if era is None else era.when(cond, F.lit(name))
    agg = days.withColumn("era", era).where(F.col("era").isNotNull()).groupBy("era").agg(
        F.count_distinct("year").alias("years"), F.count(F.lit(1)).alias("days"), F.count_if("hot_day").alias("hot_days")
    )
    grid = spark.createDataFrame([(name,) for name, _, _ in eras], "era string")
    out = grid.join(agg, "era", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "era",
        F.coalesce("years", zero).alias("years"),
        F.coalesce("days", zero).alias("days"),
        F.coalesce("hot_days", zero).alias("hot_days"),
        ratio_rounded("hot_days", "years", 1, 1).alias("hot_per_year"),
        ratio_rounded("hot_days", "days", 100, 1).alias("pct_hot"),
    )


def annual_hot_days_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: the share of hot school-season days, annualised to days per 365."""
    agg = _school_days(spark, folder).groupBy("station_name").agg(
        F.count(F.lit(1)).alias("days"), F.count_if("hot_day").alias("hot_days")
    )
    # The rate in ten-thousandths is a whole number, so the annual figure is rounded on its exact value.
    rate = ratio_rounded("hot_days", "days", 10_000, 0).cast("bigint")
    return agg.select(
        "station_name",
        "days",
        "hot_days",
        (rate / F.lit(10_000.0)).alias("daily_rate"),
        ratio_rounded(rate * 365, F.lit(10_000), 1, 1).alias("annual"),
    )


def hot_days_station_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: the least-squares trend of its yearly percent of hot school-season days.

    Days are first reduced to one row per (station, year); the slope, in
    percentage points per year, is then fitted over each station's years.
    """
    yearly = _school_days(spark, folder).groupBy("station_name", "year").agg(
        F.count(F.lit(1)).alias("days"), F.count_if("hot_day").alias("hot_days")
    )
    pct = F.col("hot_days") * F.lit(100.0) / F.col("days")
    return yearly.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        round_half_even(F.regr_slope(pct, F.col("year").cast("double")), 3).alias("slope_pct_per_year"),
    )


def temperature_monthly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month: days, highest maximum, lowest minimum and mean maximum."""
    good, _ = parse_lines(read_table(spark, folder, "temperature_lines"))
    agg = good.groupBy("station_name", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.max("tmax").alias("max_tmax"),
        F.min("tmin").alias("min_tmin"),
        F.sum("tmax").alias("_sum"),
    )
    return agg.select("station_name", "year", "month", "days", "max_tmax", "min_tmin", ratio_rounded("_sum", "days", 1, 1).alias("mean_tmax"))


PARSE_TEMPERATURE_LINES_SQL = f"""
WITH r AS (SELECT file_name, line AS ruler FROM temperature_lines WHERE line_no = 2),
h AS (SELECT file_name, line AS header FROM temperature_lines WHERE line_no = 1),
chars AS (SELECT file_name, ruler, unnest(range(1, length(ruler) + 1)) AS p FROM r),
starts AS (
  SELECT file_name, p FROM chars
  WHERE substr(ruler, p, 1) = '-' AND (p = 1 OR substr(ruler, p - 1, 1) <> '-')
),
ends AS (
  SELECT file_name, p FROM chars
  WHERE substr(ruler, p, 1) = '-' AND (p = length(ruler) OR substr(ruler, p + 1, 1) <> '-')
),
spans AS (
  SELECT s.file_name, s.p AS s, min(e.p) AS e FROM starts s JOIN ends e ON e.file_name = s.file_name AND e.p >= s.p
  GROUP BY s.file_name, s.p
),
named AS (SELECT spans.file_name, s, e - s + 1 AS w, trim(substr(header, s, e - s + 1)) AS name FROM spans JOIN h USING (file_name)),
cols AS (
  SELECT file_name,
    max(s) FILTER (WHERE name = 'STATION_NAME') AS ns, max(w) FILTER (WHERE name = 'STATION_NAME') AS nw,
    max(s) FILTER (WHERE name = 'DATE') AS ds, max(w) FILTER (WHERE name = 'DATE') AS dw,
    max(s) FILTER (WHERE name = 'TMAX') AS xs, max(w) FILTER (WHERE name = 'TMAX') AS xw,
    max(s) FILTER (WHERE name = 'TMIN') AS ms, max(w) FILTER (WHERE name = 'TMIN') AS mw
  FROM named GROUP BY file_name
),
f AS (
  SELECT l.file_name, l.line_no, trim(substr(l.line, ns, nw)) AS station_name, trim(substr(l.line, ds, dw)) AS dtext,
    trim(substr(l.line, xs, xw)) AS xt, trim(substr(l.line, ms, mw)) AS mt
  FROM temperature_lines l JOIN cols USING (file_name) WHERE l.line_no >= 3
),
t AS (
  SELECT file_name, line_no, station_name, {sql_compact_date('dtext')} AS obs_date,
    CASE WHEN regexp_full_match(xt, '-?[0-9]+') THEN TRY_CAST(xt AS BIGINT) END AS tmax,
    CASE WHEN regexp_full_match(mt, '-?[0-9]+') THEN TRY_CAST(mt AS BIGINT) END AS tmin
  FROM f
)
SELECT * FROM t WHERE obs_date IS NOT NULL AND tmax IS NOT NULL AND tmin IS NOT NULL
"""

HOT_SCHOOL_DAYS_SQL = f"""
SELECT *, CAST(month(obs_date) AS INTEGER) AS month, CAST(year(obs_date) AS INTEGER) AS year, tmax >= {THRESHOLD} AS hot_day
FROM ({PARSE_TEMPERATURE_LINES_SQL})
WHERE contains(station_name, '{NAME_CONTAINS}') AND month(obs_date) NOT IN (7, 8)
"""

HOT_DAYS_PER_YEAR_SQL = f"""
SELECT year, CAST(count(*) AS BIGINT) AS days, CAST(count(*) FILTER (WHERE hot_day) AS BIGINT) AS hot_days
FROM ({HOT_SCHOOL_DAYS_SQL}) GROUP BY year
"""

HOT_DAYS_ERA_COMPARISON_SQL = f"""
WITH d AS (
  SELECT *, CASE WHEN year BETWEEN 2000 AND 2010 THEN 'early' WHEN year BETWEEN 2012 AND 2022 THEN 'late' END AS era
  FROM ({HOT_SCHOOL_DAYS_SQL})
),
a AS (
  SELECT era, count(DISTINCT year) AS years, count(*) AS days, count(*) FILTER (WHERE hot_day) AS hot_days
  FROM d WHERE era IS NOT NULL GROUP BY era
),
g AS (SELECT 'early' AS era UNION ALL SELECT 'late')
SELECT g.era, CAST(coalesce(years, 0) AS BIGINT) AS years, CAST(coalesce(days, 0) AS BIGINT) AS days,
  CAST(coalesce(hot_days, 0) AS BIGINT) AS hot_days,
  round_even(hot_days * 10 / CAST(NULLIF(years, 0) AS DOUBLE), 0) / 10.0 AS hot_per_year,
  round_even(hot_days * 1000 / CAST(NULLIF(days, 0) AS DOUBLE), 0) / 10.0 AS pct_hot
FROM g LEFT JOIN a USING (era)
"""

ANNUAL_HOT_DAYS_ESTIMATE_SQL = f"""
WITH a AS (
  SELECT station_name, count(*) AS days, count(*) FILTER (WHERE hot_day) AS hot_days FROM ({HOT_SCHOOL_DAYS_SQL})
  GROUP BY station_name
),
r AS (SELECT *, round_even(hot_days * 10000 / CAST(days AS DOUBLE), 0) / 10000.0 AS daily_rate FROM a)
SELECT station_name, CAST(days AS BIGINT) AS days, CAST(hot_days AS BIGINT) AS hot_days, daily_rate,
  round_even(daily_rate * 365 * 10.0, 0) / 10.0 AS annual
FROM r
"""

HOT_DAYS_STATION_TREND_SQL = f"""
WITH y AS (
  SELECT station_name, year, count(*) AS days, count(*) FILTER (WHERE hot_day) AS hot_days
  FROM ({HOT_SCHOOL_DAYS_SQL}) GROUP BY station_name, year
)
SELECT station_name, CAST(count(*) AS BIGINT) AS years, min(year) AS first_year, max(year) AS last_year,
  round_even(regr_slope(hot_days * 100.0 / days, CAST(year AS DOUBLE)), 3) AS slope_pct_per_year
FROM y GROUP BY station_name
"""

TEMPERATURE_MONTHLY_EXTREMES_SQL = f"""
SELECT station_name, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS days, max(tmax) AS max_tmax, min(tmin) AS min_tmin,
  round_even(sum(tmax) * 10 / CAST(count(*) AS DOUBLE), 0) / 10.0 AS mean_tmax
FROM ({PARSE_TEMPERATURE_LINES_SQL}) GROUP BY 1, 2, 3
"""
