"""Case line list and official totals: coverage, freshness and daily curves.

The line list has one row per reported case, in one file per country; the
official table has cumulative totals per country and reporting date.  All
per-country work is a grouped aggregate with map-side partial aggregation,
so a country holding a large share of the cases costs no more than others
after the first stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypanel.functions.numeric import ratio_rounded
from daypanel.operators import clean, merge
from daypanel.plans.sqltext import sql_iso_date
from daypanel.session import run_folder
from daypanel.sources.sinks import write_table
from daypanel.sources.tables import read_table

AS_OF = dt.date(2023, 4, 4)
# Age labels of the freshness audit: strict upper cuts in days, then the rest.
AGE_CUTS = ((15, "<15d"), (30, "<30d"), (90, "<90d"), (180, "<180d"), (360, "<360d"))
OLDEST_LABEL = "1y+"


def _cases(spark: SparkSession, folder: str) -> DataFrame:
    return clean.line_list(read_table(spark, folder, "case_line_list"))


def _official(spark: SparkSession, folder: str) -> DataFrame:
    return clean.official_totals(read_table(spark, folder, "official_totals"))


def latest_official(official: DataFrame) -> DataFrame:
    """Rows on the table-wide latest reporting date (one per country code)."""
    latest = official.agg(F.max("date_reported").alias("_latest"))
    on_latest = official.join(F.broadcast(latest), F.col("date_reported") == F.col("_latest"), "inner")
    return on_latest.groupBy("country_code").agg(
        F.max("date_reported").alias("date_reported"),
        F.max("cumulative_cases").alias("cumulative_cases"),
        F.max("cumulative_deaths").alias("cumulative_deaths"),
    )


def age_label(age: str) -> F.Column:
    label = None
    for cut, name in AGE_CUTS:
        label = F.when(F.col(age) < cut, F.lit(name)) if label is None else label.when(F.col(age) < cut, F.lit(name))
    return label.otherwise(F.lit(OLDEST_LABEL))


def country_summary(cases: DataFrame) -> DataFrame:
    """Per country: rows, latest valid date and the five category counts."""
    return cases.groupBy("country").agg(
        F.count(F.lit(1)).alias("cases"),
        F.max("confirmed_date").alias("latest"),
        F.count_if(F.col("hospital_admission") == "yes").alias("hospital_yes"),
        F.count_if(F.col("icu_admission") == "yes").alias("icu_yes"),
        F.count_if(F.col("outcome") == "hospitaladmission").alias("outcome_admit"),
        F.count_if(F.col("outcome") == "icuadmission").alias("outcome_icu"),
        F.count_if(F.col("outcome") == "death").alias("outcome_death"),
    )


def coverage_from_summary(summary: DataFrame, official: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Join per-country summaries to the latest official totals and derive coverage and age."""
    latest = latest_official(official)
    joined = summary.join(latest, summary.country == latest.country_code, "left")
    who_cases = F.coalesce("cumulative_cases", F.lit(0)).cast("bigint")
    who_deaths = F.coalesce("cumulative_deaths", F.lit(0)).cast("bigint")
    out = joined.select(
        "country",
        "latest",
        F.col("cases").cast("bigint").alias("cases"),
        F.col("hospital_yes").cast("bigint").alias("hospital_yes"),
        F.col("icu_yes").cast("bigint").alias("icu_yes"),
        F.col("outcome_admit").cast("bigint").alias("outcome_admit"),
        F.col("outcome_icu").cast("bigint").alias("outcome_icu"),
        F.col("outcome_death").cast("bigint").alias("outcome_death"),
        F.col("date_reported").alias("who_date_reported"),
        who_cases.alias("who_cumulative_cases"),
        who_deaths.alias("who_cumulative_deaths"),
        ratio_rounded("cases", who_cases, 100, 0).alias("case_pct"),
        ratio_rounded("outcome_death", who_deaths, 100, 0).alias("death_pct"),
        ratio_rounded("outcome_death", "cases", 100, 1).alias("mortality"),
        F.datediff(F.lit(as_of), F.col("latest")).cast("int").alias("data_age"),
    )
    return out.withColumn("data_cat", age_label("data_age"))


def coverage_audit(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per country: line-list size, freshness and coverage of the official totals."""
    return coverage_from_summary(country_summary(_cases(spark, folder)), _official(spark, folder), as_of)


REPORT_TYPE = "struct<date_reported:date,cumulative_cases:bigint,cumulative_deaths:bigint>"


def coverage_history(cases: DataFrame, official: DataFrame) -> DataFrame:
    """Per country and month end: line-list cases and deaths to date against the official totals then.

    Months run without gaps from the country's first to its last valid
    confirmation month.  Cases and official reports are stacked and reduced
    together to one row per (country, month) by a single partial aggregate,
    so each input is scanned once and a country with many cases adds no
    more than one row per month after the map side.  Months with neither
    are filled in from the gap to the next present month, then running
    sums and the last report so far are taken along each country's months.
    """
    no_report = F.lit(None).cast(REPORT_TYPE)
    case_rows = cases.where(F.col("confirmed_date").isNotNull()).select(
        "country",
        F.last_day("confirmed_date").alias("month_end"),
        F.lit(1).alias("n"),
        F.when(F.col("outcome") == "death", 1).otherwise(0).alias("n_death"),
        F.col("confirmed_date").alias("latest"),
        no_report.alias("report"),
    )
    report_rows = official.where(F.col("date_reported").isNotNull()).select(
        F.col("country_code").alias("country"),
        F.last_day("date_reported").alias("month_end"),
        F.lit(None).cast("int").alias("n"),
        F.lit(None).cast("int").alias("n_death"),
        F.lit(None).cast("date").alias("latest"),
        F.struct("date_reported", "cumulative_cases", "cumulative_deaths").cast(REPORT_TYPE).alias("report"),
    )
    per_month = case_rows.unionByName(report_rows).groupBy("country", "month_end").agg(
        F.sum("n").alias("n"),
        F.sum("n_death").alias("n_death"),
        F.max("latest").alias("latest"),
        # The struct orders by its date first: the month's last report.
        F.max("report").alias("report"),
    )
    ordered = Window.partitionBy("country").orderBy("month_end")
    whole = Window.partitionBy("country")
    month_start = F.trunc("month_end", "month")
    gap_end = F.coalesce(F.add_months(F.trunc(F.lead("month_end").over(ordered), "month"), -1), month_start)
    with_case = F.when(F.col("n").isNotNull(), F.col("month_end"))
    spans = per_month.select(
        "*",
        F.min(with_case).over(whole).alias("first_end"),
        F.max(with_case).over(whole).alias("last_end"),
        F.sequence(month_start, gap_end, F.expr("INTERVAL 1 MONTH")).alias("_months"),
    )
    filled = spans.select(
        "country", "first_end", "last_end", "n", "n_death", "latest", "report", F.posexplode("_months").alias("_i", "_m")
    ).select(
        "country",
        F.last_day("_m").alias("month_end"),
        "first_end",
        "last_end",
        *[F.when(F.col("_i") == 0, F.col(c)).alias(c) for c in ("n", "n_death", "latest", "report")],
    )
    running = Window.partitionBy("country").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    series = filled.select(
        "country",
        "month_end",
        "first_end",
        "last_end",
        F.sum(F.coalesce("n", F.lit(0))).over(running).cast("bigint").alias("cases_to_date"),
        F.sum(F.coalesce("n_death", F.lit(0))).over(running).cast("bigint").alias("deaths_to_date"),
        F.max("latest").over(running).alias("latest"),
        F.last("report", ignorenulls=True).over(running).alias("report"),
    ).where(F.col("month_end").between(F.col("first_end"), F.col("last_end")))
    who_cases = F.coalesce(F.col("report.cumulative_cases"), F.lit(0)).cast("bigint")
    who_deaths = F.coalesce(F.col("report.cumulative_deaths"), F.lit(0)).cast("bigint")
    return series.select(
        "country",
        "month_end",
        "cases_to_date",
        "deaths_to_date",
        F.col("report.date_reported").alias("who_date_reported"),
        who_cases.alias("who_cumulative_cases"),
        who_deaths.alias("who_cumulative_deaths"),
        ratio_rounded("cases_to_date", who_cases, 100, 0).alias("case_pct"),
        ratio_rounded("deaths_to_date", who_deaths, 100, 0).alias("death_pct"),
        F.datediff("month_end", "latest").cast("int").alias("data_age"),
    )


def case_coverage_history(spark: SparkSession, folder: str) -> DataFrame:
    """The coverage audit at every month end: how completeness of the line list grew over time."""
    return coverage_history(_cases(spark, folder), _official(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each lower-cased category value per country and field."""
    cases = _cases(spark, folder)
    stacked = cases.select(
        "country",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in clean.CATEGORY_COLUMNS])
        ).alias("kv"),
    ).select("country", "kv.field", "kv.value")
    return stacked.where(F.col("value").isNotNull()).groupBy("country", "field", "value").agg(F.count(F.lit(1)).alias("n"))


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cases and deaths per country and valid confirmation date."""
    cases = _cases(spark, folder).where(F.col("confirmed_date").isNotNull())
    return cases.groupBy("country", "confirmed_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == "death").alias("deaths")
    )


def line_list_vs_official(spark: SparkSession, folder: str) -> DataFrame:
    """Per official (country, date): line-list cases confirmed on or before that date.

    Cases and official rows are stacked and reduced together to one row per
    (country, date) by a single partial aggregate; one window per country
    then carries the running case count to the official dates.
    """
    cases = _cases(spark, folder).where(F.col("confirmed_date").isNotNull()).select(
        F.col("country").alias("country_code"),
        F.col("confirmed_date").alias("date_reported"),
        F.lit(1).alias("n"),
        F.lit(None).cast("bigint").alias("cumulative_cases"),
    )
    official = _official(spark, folder).select(
        "country_code", "date_reported", F.lit(None).cast("int").alias("n"), "cumulative_cases"
    )
    # Official rows that share (country, date) are copies, so the maximum is their value.
    per_day = cases.unionByName(official).groupBy("country_code", "date_reported").agg(
        F.sum("n").alias("n"), F.max("cumulative_cases").alias("cumulative_cases")
    )
    w = Window.partitionBy("country_code").orderBy("date_reported").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.withColumn("line_cases", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint"))
    return running.where(F.col("cumulative_cases").isNotNull()).select(
        "country_code",
        "date_reported",
        "cumulative_cases",
        "line_cases",
        ratio_rounded("line_cases", "cumulative_cases", 100, 1).alias("pct"),
    )


def official_daily_new(spark: SparkSession, folder: str) -> DataFrame:
    """Daily new official cases and deaths; negative changes are flagged as revisions."""
    official = _official(spark, folder).select("country_code", "date_reported", "cumulative_cases", "cumulative_deaths").distinct()
    w = Window.partitionBy("country_code").orderBy("date_reported")
    new_cases = F.col("cumulative_cases") - F.lag("cumulative_cases").over(w)
    new_deaths = F.col("cumulative_deaths") - F.lag("cumulative_deaths").over(w)
    out = official.select("country_code", "date_reported", new_cases.alias("new_cases"), new_deaths.alias("new_deaths"))
    revised = F.coalesce((F.col("new_cases") < 0) | (F.col("new_deaths") < 0), F.lit(False))
    return out.withColumn("revised", revised)


def official_latest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Official totals of every country reporting on the table-wide latest date."""
    return latest_official(_official(spark, folder)).select(
        "country_code", "date_reported", "cumulative_cases", "cumulative_deaths"
    )


def load_case_line_list(
    spark: SparkSession, folder: str, out: str | None = None, rows_per_writer: int = 4_000_000
) -> DataFrame:
    """Typed cases written as a table partitioned by country, then read back.

    Each country is written by as many tasks as its size needs (one per
    ``rows_per_writer`` rows), so a country holding a large share of the
    cases is split over many writers and a small one makes one file.  The
    per-country sizes come from a partial aggregate on the country column.
    """
    typed = _cases(spark, folder)
    sizes = typed.groupBy("country").agg(F.count(F.lit(1)).alias("_rows"))
    writers = sizes.select("country", F.ceil(F.col("_rows") / F.lit(rows_per_writer)).cast("int").alias("_writers"))
    salted = typed.join(writers, "country").withColumn(
        "_writer", F.pmod(F.xxhash64("case_id"), F.col("_writers"))
    )
    path = out or run_folder(spark, "case-line-list")
    write_table(salted.repartition("country", "_writer").select(*typed.columns), path, partition_by=["country"])
    return spark.read.schema(typed.schema).parquet(path).select(*typed.columns)


def table_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The n cases with the smallest case_id, unchanged (a distributed top-n)."""
    return read_table(spark, folder, "case_line_list").orderBy("case_id").limit(n)


def distinct_dates_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per country: exact cases and an approximate count of distinct confirmation dates."""
    return _cases(spark, folder).groupBy("country").agg(
        F.count(F.lit(1)).alias("cases"),
        F.approx_count_distinct("confirmed_date", rsd).alias("distinct_dates"),
    )


OFFICIAL_COLUMNS = ["country_code", "date_reported", "cumulative_cases", "cumulative_deaths"]


def merge_official_totals(batch: DataFrame, target: str) -> None:
    """Type one delivery of raw official rows and merge it into the table keyed by (country_code, date_reported).

    A later delivery replaces the values of a key it carries; keys it does
    not carry are kept, so replaying a delivery changes nothing.  The table
    is partitioned by reporting month and a merge rewrites only the months
    the delivery touches.
    """
    typed = clean.official_totals(batch).where(F.col("date_reported").isNotNull())
    monthly = typed.select(*OFFICIAL_COLUMNS, F.date_format("date_reported", "yyyy-MM").alias("month"))
    resolver = merge.latest_wins(["country_code", "date_reported", "month"], ["cumulative_cases", "cumulative_deaths"])
    merge.merge_batch(target, monthly, "month", resolver)


def read_official_totals(spark: SparkSession, target: str) -> DataFrame:
    """The keyed official table written by ``merge_official_totals``."""
    schema = "country_code string, date_reported date, cumulative_cases bigint, cumulative_deaths bigint, month string"
    return merge.read_merged(spark, target, schema).select(*OFFICIAL_COLUMNS)


_CASES_SQL = f"""
SELECT case_id, upper(split_part(source_file, '.', 1)) AS country, {sql_iso_date('confirmed_date')} AS d,
  lower(outcome) AS outcome, lower(hospital_admission) AS hospital_admission, lower(icu_admission) AS icu_admission
FROM case_line_list
"""

_LATEST_OFFICIAL_SQL = """
SELECT country_code, max(CAST(date_reported AS DATE)) AS date_reported,
  max(cumulative_cases) AS cumulative_cases, max(cumulative_deaths) AS cumulative_deaths
FROM official_totals
WHERE CAST(date_reported AS DATE) = (SELECT max(CAST(date_reported AS DATE)) FROM official_totals)
GROUP BY country_code
"""

CASE_COVERAGE_AUDIT_SQL = f"""
WITH c AS ({_CASES_SQL}),
s AS (
  SELECT country, count(*) AS cases, max(d) AS latest,
    count(*) FILTER (WHERE hospital_admission = 'yes') AS hospital_yes,
    count(*) FILTER (WHERE icu_admission = 'yes') AS icu_yes,
    count(*) FILTER (WHERE outcome = 'hospitaladmission') AS outcome_admit,
    count(*) FILTER (WHERE outcome = 'icuadmission') AS outcome_icu,
    count(*) FILTER (WHERE outcome = 'death') AS outcome_death
  FROM c GROUP BY country
),
o AS ({_LATEST_OFFICIAL_SQL}),
j AS (
  SELECT s.*, o.date_reported AS who_date_reported,
    CAST(coalesce(o.cumulative_cases, 0) AS BIGINT) AS who_cumulative_cases,
    CAST(coalesce(o.cumulative_deaths, 0) AS BIGINT) AS who_cumulative_deaths,
    CAST(DATE '{AS_OF.isoformat()}' - s.latest AS INTEGER) AS data_age
  FROM s LEFT JOIN o ON o.country_code = s.country
)
SELECT country, latest, CAST(cases AS BIGINT) AS cases, CAST(hospital_yes AS BIGINT) AS hospital_yes,
  CAST(icu_yes AS BIGINT) AS icu_yes, CAST(outcome_admit AS BIGINT) AS outcome_admit,
  CAST(outcome_icu AS BIGINT) AS outcome_icu, CAST(outcome_death AS BIGINT) AS outcome_death,
  who_date_reported, who_cumulative_cases, who_cumulative_deaths,
  round_even(cases * 100 / CAST(NULLIF(who_cumulative_cases, 0) AS DOUBLE), 0) AS case_pct,
  round_even(outcome_death * 100 / CAST(NULLIF(who_cumulative_deaths, 0) AS DOUBLE), 0) AS death_pct,
  round_even(outcome_death * 1000 / CAST(NULLIF(cases, 0) AS DOUBLE), 0) / 10.0 AS mortality,
  data_age,
  CASE WHEN data_age < 15 THEN '<15d' WHEN data_age < 30 THEN '<30d' WHEN data_age < 90 THEN '<90d'
       WHEN data_age < 180 THEN '<180d' WHEN data_age < 360 THEN '<360d' ELSE '1y+' END AS data_cat
FROM j
"""

CASE_CATEGORY_COUNTS_SQL = f"""
WITH c AS ({_CASES_SQL})
SELECT country, field, value, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT country, 'outcome' AS field, outcome AS value FROM c
  UNION ALL SELECT country, 'hospital_admission', hospital_admission FROM c
  UNION ALL SELECT country, 'icu_admission', icu_admission FROM c
) WHERE value IS NOT NULL GROUP BY country, field, value
"""

LINE_LIST_DAILY_COUNTS_SQL = f"""
WITH c AS ({_CASES_SQL})
SELECT country, d AS confirmed_date, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE outcome = 'death') AS BIGINT) AS deaths
FROM c WHERE d IS NOT NULL GROUP BY country, d
"""

LINE_LIST_VS_OFFICIAL_DAILY_SQL = f"""
WITH c AS ({_CASES_SQL}),
per_day AS (SELECT country, d, count(*) AS n FROM c WHERE d IS NOT NULL GROUP BY country, d),
cum AS (SELECT country, d, sum(n) OVER (PARTITION BY country ORDER BY d) AS total FROM per_day),
o AS (SELECT DISTINCT country_code, CAST(date_reported AS DATE) AS date_reported, cumulative_cases FROM official_totals)
SELECT o.country_code, o.date_reported, o.cumulative_cases, CAST(coalesce(cum.total, 0) AS BIGINT) AS line_cases,
  round_even(coalesce(cum.total, 0) * 1000 / CAST(NULLIF(o.cumulative_cases, 0) AS DOUBLE), 0) / 10.0 AS pct
FROM o ASOF LEFT JOIN cum ON cum.country = o.country_code AND o.date_reported >= cum.d
"""

OFFICIAL_DAILY_NEW_SQL = """
WITH o AS (SELECT DISTINCT country_code, CAST(date_reported AS DATE) AS date_reported, cumulative_cases, cumulative_deaths
           FROM official_totals),
p AS (
  SELECT *, lag(cumulative_cases) OVER w AS prev_cases, lag(cumulative_deaths) OVER w AS prev_deaths
  FROM o WINDOW w AS (PARTITION BY country_code ORDER BY date_reported)
)
SELECT country_code, date_reported, cumulative_cases - prev_cases AS new_cases, cumulative_deaths - prev_deaths AS new_deaths,
  coalesce(cumulative_cases < prev_cases OR cumulative_deaths < prev_deaths, false) AS revised
FROM p
"""

OFFICIAL_LATEST_TOTALS_SQL = _LATEST_OFFICIAL_SQL

CASE_COVERAGE_HISTORY_SQL = f"""
WITH c AS ({_CASES_SQL}),
v AS (SELECT country, d, outcome FROM c WHERE d IS NOT NULL),
b AS (SELECT country, date_trunc('month', min(d)) AS m0, date_trunc('month', max(d)) AS m1 FROM v GROUP BY country),
g AS (
  SELECT country, CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end FROM (
    SELECT country, unnest(generate_series(CAST(m0 AS TIMESTAMP), CAST(m1 AS TIMESTAMP), INTERVAL 1 MONTH)) AS m FROM b
  )
),
cs AS (
  SELECT g.country, g.month_end, count(v.d) AS cases_to_date,
    count(v.d) FILTER (WHERE v.outcome = 'death') AS deaths_to_date, max(v.d) AS latest
  FROM g LEFT JOIN v ON v.country = g.country AND v.d <= g.month_end
  GROUP BY g.country, g.month_end
),
o AS (
  SELECT country_code, CAST(date_reported AS DATE) AS dr, max(cumulative_cases) AS cc, max(cumulative_deaths) AS cd
  FROM official_totals GROUP BY ALL
),
os AS (
  SELECT g.country, g.month_end, max(o.dr) AS who_date
  FROM g LEFT JOIN o ON o.country_code = g.country AND o.dr <= g.month_end
  GROUP BY g.country, g.month_end
)
SELECT cs.country, cs.month_end, CAST(cs.cases_to_date AS BIGINT) AS cases_to_date,
  CAST(cs.deaths_to_date AS BIGINT) AS deaths_to_date, os.who_date AS who_date_reported,
  CAST(coalesce(o.cc, 0) AS BIGINT) AS who_cumulative_cases, CAST(coalesce(o.cd, 0) AS BIGINT) AS who_cumulative_deaths,
  round_even(cs.cases_to_date * 100 / CAST(NULLIF(coalesce(o.cc, 0), 0) AS DOUBLE), 0) AS case_pct,
  round_even(cs.deaths_to_date * 100 / CAST(NULLIF(coalesce(o.cd, 0), 0) AS DOUBLE), 0) AS death_pct,
  CAST(cs.month_end - cs.latest AS INTEGER) AS data_age
FROM cs JOIN os USING (country, month_end)
LEFT JOIN o ON o.country_code = cs.country AND o.dr = os.who_date
"""

LOAD_CASE_LINE_LIST_SQL = f"""
SELECT case_id, country, d AS confirmed_date, outcome, hospital_admission, icu_admission FROM ({_CASES_SQL})
"""

TABLE_PREVIEW_SQL = "SELECT * FROM case_line_list ORDER BY case_id LIMIT 5"

