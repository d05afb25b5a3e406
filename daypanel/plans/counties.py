"""County count jobs: typed loads, latest per-capita rates, changes over time, audits.

The county table holds cumulative case and death counters per county and day
as text.  Per-capita rates use the census estimate of the county's code;
income is matched by state name and county name without its suffix.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypanel.functions.numeric import floor_zero, ratio_rounded
from daypanel.functions.parse import parse_int, parse_int_or_zero, parse_iso_date, strip_trailing_word
from daypanel.operators import clean, merge, ranking, series, stats
from daypanel.operators.joins import with_scalars
from daypanel.plans.sqltext import sql_int, sql_iso_date
from daypanel.session import checkpointed, run_folder
from daypanel.sources.sinks import write_tsv, write_with_rejects
from daypanel.sources.tables import read_table

# County-name suffixes removed before matching income rows to count rows.
COUNTY_SUFFIXES = [" County", " Parish", " Borough", " city"]
UNKNOWN_COUNTY = "Unknown"
PREVENTABLE_START = dt.date(2021, 4, 15)
PREVENTABLE_END = dt.date(2023, 3, 15)
PREVENTABLE_SHARE = 0.646


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "county_counts")


def county_population(spark: SparkSession, folder: str) -> DataFrame:
    """Census estimate per 5-character county code (state + county)."""
    census = read_table(spark, folder, "census_population")
    return census.groupBy(F.concat("state", "county").alias("fips")).agg(F.max("popestimate").alias("population"))


def load_county_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed distinct county rows written as a table; rejected rows go to a quarantine part."""
    return write_with_rejects(clean.county_counts(_counts(spark, folder)), out or run_folder(spark, "county-counts"))


def parse_county_income(spark: SparkSession, folder: str) -> DataFrame:
    """Income rows with the annual income as an integer."""
    return clean.county_income(read_table(spark, folder, "county_income"))


def latest_per_county(typed: DataFrame) -> DataFrame:
    """One aggregate per county code: last date, the largest counts on it, and all rows.

    The largest (date, value) pair gives the largest value on the last date,
    so one streaming aggregate suffices.
    """
    return typed.groupBy("fips").agg(
        F.max("obs_date").alias("last_date"),
        F.max(F.struct("obs_date", "cases"))["cases"].alias("cases"),
        F.max(F.struct("obs_date", "deaths"))["deaths"].alias("deaths"),
        F.count(F.lit(1)).alias("rows"),
    )


def metro_rates(latest: DataFrame, census: DataFrame, metros: DataFrame) -> DataFrame:
    """Latest totals of counties, added up by metro area; counties in none share a row with NULL as its code."""
    people = census.where(F.col("county") != "000").groupBy("state", "county").agg(F.max("popestimate").alias("population"))
    area = metros.groupBy(F.col("fips_state_code").alias("state"), F.col("fips_county_code").alias("county")).agg(F.max("cbsa_code").alias("cbsa_code"))
    placed = people.where(F.col("population") > 0).join(area, ["state", "county"], "left").withColumn("fips", F.concat("state", "county"))
    totals = placed.join(latest, "fips").groupBy("cbsa_code").agg(
        F.count(F.lit(1)).alias("counties"),
        *[F.sum(c).alias(c) for c in ("population", "cases", "deaths")],
        F.min("last_date").alias("oldest_date"),
    )
    rates = [ratio_rounded(c, "population", 100_000, 1).alias(f"{c}_per_100k") for c in ("cases", "deaths")]
    return totals.select("cbsa_code", "counties", "population", "cases", "deaths", *rates, "oldest_date")


def metro_area_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Cases and deaths per 100,000 people by metro area, each county as of its own latest report."""
    latest = latest_per_county(clean.typed_counts(_counts(spark, folder)).where(F.col("fips").isNotNull()))
    return metro_rates(latest, read_table(spark, folder, "census_population"), read_table(spark, folder, "metro_codes"))


def latest_rates(counts: DataFrame, population: DataFrame, income: DataFrame) -> DataFrame:
    """Cumulative cases and deaths per 100,000 on the table-wide latest date, with income."""
    known = counts.where(F.col("county") != UNKNOWN_COUNTY)
    # Texts of this layout sort like their dates, and a filter on the text reaches the Parquet reader.
    latest = known.where(parse_iso_date("obs_date").isNotNull()).agg(F.max("obs_date"))
    on_latest = known.where(F.col("obs_date") == latest.scalar()).select(
        parse_iso_date("obs_date").alias("obs_date"),
        "state",
        "county",
        "fips",
        parse_int_or_zero("cases").alias("cases"),
        parse_int_or_zero("deaths").alias("deaths"),
    )
    # Several codes of one name keep their own populations until the largest is taken.
    values = ["obs_date", "cases", "deaths"]
    per_code = on_latest.groupBy("state", "county", "fips").agg(*[F.max(c).alias(c) for c in values]).join(population, "fips", "left")
    per_county = per_code.groupBy("state", "county").agg(*[F.max(c).alias(c) for c in [*values, "population"]])
    inc = income.select(
        F.col("state_name").alias("state"),
        strip_trailing_word("county", COUNTY_SUFFIXES).alias("county"),
        "annual_income",
    ).groupBy("state", "county").agg(F.max("annual_income").alias("annual_income"))
    joined = per_county.join(inc, ["state", "county"], "left")
    return joined.select(
        "obs_date",
        "state",
        "county",
        "annual_income",
        ratio_rounded("cases", "population", 100_000, 1).alias("cases_per_100k"),
        ratio_rounded("deaths", "population", 100_000, 1).alias("deaths_per_100k"),
    )


def latest_county_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per county: cases and deaths per 100,000 on the table-wide latest report date, with annual income."""
    return latest_rates(_counts(spark, folder), county_population(spark, folder), parse_county_income(spark, folder))


def income_rate_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of income with the latest case rate and with the death rate."""
    rates = latest_county_rates(spark, folder)
    # Both measures stacked as (measure, rate, income) rows, so the rates are
    # computed once and one grouped aggregate gives both correlations.
    stacked = rates.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(f"{m}_per_100k").alias("rate"), F.col("annual_income").alias("income"))
                    for m in ("cases", "deaths")
                ]
            )
        ).alias("_m")
    ).select("_m.*")
    by_measure = stats.pearson(stacked, "rate", "income", ["measure"])
    # Every measure gets a row, with n = 0 when it has no complete pair.
    measures = spark.range(1).select(F.explode(F.array(F.lit("cases"), F.lit("deaths"))).alias("measure"))
    return measures.join(by_measure, "measure", "left").select(
        "measure", F.coalesce("n", F.lit(0)).alias("n"), "rho"
    )


def income_tiers(rates: DataFrame, tiers: int = 5) -> DataFrame:
    """Per income tier of the counties with an income: counties, income range and mean rates.

    A county's tier is 1 + tiers * (counties with a smaller income) div
    (counties with an income), so counties of equal income share a tier.
    Counties are added up per income before the distributed ranking of
    incomes; no window runs over the whole table.  Mean rates are taken on
    the exact tenths of the published 1-place rates.
    """
    measures = ("cases_per_100k", "deaths_per_100k")
    incomes = rates.where(F.col("annual_income").isNotNull()).groupBy("annual_income").agg(
        F.count(F.lit(1)).alias("counties"),
        *[F.sum(F.rint(F.col(c) * 10).cast("bigint")).alias(f"_s_{c}") for c in measures],
        *[F.count(c).alias(f"_n_{c}") for c in measures],
    )
    agg = ranking.tiers(incomes, "annual_income", "counties", tiers).groupBy("tier").agg(
        F.sum("counties").alias("counties"),
        F.min("annual_income").alias("min_income"),
        F.max("annual_income").alias("max_income"),
        *[F.sum(f"{part}_{c}").alias(f"{part}_{c}") for part in ("_s", "_n") for c in measures],
    )
    return agg.select(
        "tier",
        "counties",
        "min_income",
        "max_income",
        *[(ratio_rounded(f"_s_{c}", f"_n_{c}", 1, 0) / F.lit(10.0)).alias(f"mean_{c}") for c in measures],
    )


def income_quintile_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest county rates by income quintile: a table to read beside the income-rate correlation."""
    return income_tiers(latest_county_rates(spark, folder), 5)


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of income and both rates."""
    rates = latest_county_rates(spark, folder)
    return stats.numeric_profile(rates, ["annual_income", "cases_per_100k", "deaths_per_100k"])


def _share_fraction(share: float) -> tuple[int, int]:
    f = Fraction(str(share))
    return f.numerator, f.denominator


def preventable(counts: DataFrame, start: dt.date, end: dt.date, share: float) -> DataFrame:
    """Per county code: deaths between two snapshot dates (floored at 0) and the preventable share."""
    # The text is compared, not the parsed date: that filter reaches the Parquet reader.
    edges = counts.where(F.col("fips").isNotNull() & F.col("obs_date").isin(start.isoformat(), end.isoformat()))
    typed = edges.select("fips", parse_iso_date("obs_date").alias("d"), parse_int_or_zero("deaths").alias("deaths"))
    snaps = typed.groupBy("fips").agg(
        F.max(F.when(F.col("d") == F.lit(start), F.col("deaths"))).alias("start_deaths"),
        F.max(F.when(F.col("d") == F.lit(end), F.col("deaths"))).alias("end_deaths"),
    )
    both = snaps.where(F.col("start_deaths").isNotNull() & F.col("end_deaths").isNotNull())
    num, den = _share_fraction(share)
    deaths = floor_zero(F.col("end_deaths") - F.col("start_deaths"))
    out = both.select(
        "fips",
        F.lit(start).alias("start_date"),
        "start_deaths",
        F.lit(end).alias("end_date"),
        "end_deaths",
        deaths.alias("deaths"),
    )
    return out.withColumn("preventable_est", ratio_rounded("deaths", F.lit(den), num, 0).cast("bigint"))


def preventable_deaths(
    spark: SparkSession,
    folder: str,
    start: dt.date = PREVENTABLE_START,
    end: dt.date = PREVENTABLE_END,
    share: float = PREVENTABLE_SHARE,
    out: str | None = None,
) -> DataFrame:
    """Deaths between two dates per county and the estimated preventable share, also written as TSV."""
    path = out or run_folder(spark, "preventable-deaths")
    result = checkpointed(preventable(_counts(spark, folder), start, end, share))
    write_tsv(result, path, sort_by=["fips"])
    return result


def preventable_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Counties, total deaths and the sum of rounded preventable estimates."""
    rows = preventable(_counts(spark, folder), PREVENTABLE_START, PREVENTABLE_END, PREVENTABLE_SHARE)
    return rows.agg(
        F.count(F.lit(1)).alias("counties"),
        F.sum("deaths").alias("deaths"),
        F.sum("preventable_est").alias("preventable_est"),
    )


def keyed_counts(counts: DataFrame) -> DataFrame:
    """One row per (fips, obs_date) of parsing rows with a code: the largest cases and deaths."""
    # Repeated rows cannot change a maximum, so no separate de-duplication pass.
    typed = clean.typed_counts(counts).where(F.col("fips").isNotNull())
    return typed.groupBy("fips", "obs_date").agg(F.max("cases").alias("cases"), F.max("deaths").alias("deaths"))


KEYED_COLUMNS = ["fips", "obs_date", "cases", "deaths"]


def merge_county_counts(batch: DataFrame, target: str) -> None:
    """Type one delivered batch of raw county rows and merge it into the keyed table at ``target``.

    The keyed table holds one row per (fips, obs_date) with the largest cases
    and the largest deaths over every delivery, so the result does not depend
    on batch order and replaying a batch changes nothing.  It is partitioned
    by month: a merge reads and rewrites only the months the batch touches.
    Rows without a code or whose date or counts do not parse are left out.
    """
    typed = clean.typed_counts(batch).where(F.col("fips").isNotNull())
    monthly = typed.select(*KEYED_COLUMNS, F.date_format("obs_date", "yyyy-MM").alias("month"))
    resolver = merge.keep_largest(["fips", "obs_date", "month"], ["cases", "deaths"])
    merge.merge_batch(target, monthly, "month", resolver)


def read_keyed_counts(spark: SparkSession, target: str) -> DataFrame:
    """The keyed county table written by ``merge_county_counts``."""
    schema = "fips string, obs_date date, cases bigint, deaths bigint, month string"
    return merge.read_merged(spark, target, schema).select(*KEYED_COLUMNS)


def weekly_rates(keyed: DataFrame, population: DataFrame) -> DataFrame:
    """Seven-day changes and their rates per 100,000 for dates with a row 7 days earlier."""
    w = series.calendar_window("fips", "day").rangeBetween(-7, -7)
    days = keyed.withColumn("day", series.day_number("obs_date")).select(
        "*", F.max("cases").over(w).alias("cases_prev"), F.max("deaths").over(w).alias("deaths_prev")
    )
    weekly = days.where(F.col("cases_prev").isNotNull()).select(
        "fips",
        "obs_date",
        (F.col("cases") - F.col("cases_prev")).alias("cases_7d"),
        (F.col("deaths") - F.col("deaths_prev")).alias("deaths_7d"),
    )
    joined = weekly.join(population, "fips", "left")
    return joined.select(
        "fips",
        "obs_date",
        "cases_7d",
        "deaths_7d",
        ratio_rounded("cases_7d", "population", 100_000, 1).alias("cases_7d_per_100k"),
        ratio_rounded("deaths_7d", "population", 100_000, 1).alias("deaths_7d_per_100k"),
    )


def weekly_county_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per county and report date: seven-day new cases and deaths and their rates per 100,000."""
    return weekly_rates(keyed_counts(_counts(spark, folder)), county_population(spark, folder))


def wave_peaks(weekly: DataFrame, reach: int = 28) -> DataFrame:
    """Local peaks of each county's weekly death rate.

    A report date is a peak when its rate is above 0, no rate within
    ``reach`` calendar days either side is higher, and none in the ``reach``
    days before is equal (so a plateau counts once, at its first date).
    All windows run over the county partition in one operator.
    """
    w = series.calendar_window("fips", "day")
    rate = F.col("deaths_7d_per_100k")
    days = weekly.where(rate.isNotNull()).withColumn("day", series.day_number("obs_date"))
    marked = days.select(
        "fips",
        "obs_date",
        rate.alias("rate"),
        F.max(rate).over(w.rangeBetween(-reach, reach)).alias("_top"),
        F.max(rate).over(w.rangeBetween(-reach, -1)).alias("_before"),
    )
    peaks = marked.where(
        (F.col("rate") > 0) & (F.col("rate") >= F.col("_top")) & F.coalesce(F.col("_before") < F.col("rate"), F.lit(True))
    )
    order = Window.partitionBy("fips").orderBy("obs_date")
    return peaks.select(
        "fips",
        F.row_number().over(order).cast("int").alias("peak"),
        F.col("obs_date").alias("peak_date"),
        F.col("rate").alias("deaths_7d_per_100k"),
    )


def county_wave_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Dates and heights of the peaks of each county's weekly death rate, to time epidemic waves across counties."""
    return wave_peaks(weekly_county_rates(spark, folder))


def daily_new(keyed: DataFrame) -> DataFrame:
    """Change since the previous present date of each county, and the gap in days."""
    w = Window.partitionBy("fips").orderBy("obs_date")
    return keyed.select(
        "fips",
        "obs_date",
        (F.col("cases") - F.lag("cases").over(w)).alias("new_cases"),
        (F.col("deaths") - F.lag("deaths").over(w)).alias("new_deaths"),
        F.datediff("obs_date", F.lag("obs_date").over(w)).cast("int").alias("gap_days"),
    )


def county_daily_new_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per county and report date: change in cases and deaths since the previous report, and the gap in days."""
    return daily_new(keyed_counts(_counts(spark, folder)))


def freshness_audit(counts: DataFrame) -> DataFrame:
    """Per county code: span, missing days, repeated rows, falling death counts and staleness."""
    newest = counts.agg(F.max(parse_iso_date("obs_date")).alias("_newest"))
    distinct_rows = counts.where(F.col("fips").isNotNull()).groupBy(*counts.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = distinct_rows.groupBy("fips", parse_iso_date("obs_date").alias("d")).agg(
        (F.sum("_copies") - F.count(F.lit(1))).alias("_rep"),
        F.max(parse_int("deaths")).alias("_deaths"),
    )
    w = Window.partitionBy("fips").orderBy("d").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last("_deaths", ignorenulls=True).over(w)
    flagged = per_day.withColumn("_drop", F.col("d").isNotNull() & (F.col("_deaths") < prev))
    agg = flagged.groupBy("fips").agg(
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.count("d").alias("days"),
        F.sum("_rep").alias("_rep"),
        F.count_if("_drop").alias("death_drops"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return with_scalars(agg, newest).select(
        "fips",
        "first_date",
        "last_date",
        "days",
        F.coalesce(span - F.col("days"), F.lit(0)).cast("bigint").alias("missing_days"),
        F.col("_rep").cast("bigint").alias("repeated_rows"),
        "death_drops",
        F.datediff("_newest", "last_date").cast("int").alias("stale_days"),
    )


def county_freshness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per county code: first and last report, missing days, repeated rows, falling death counts and staleness."""
    return freshness_audit(_counts(spark, folder))


LOAD_COUNTY_COUNTS_SQL = f"""
SELECT {sql_iso_date('obs_date')} AS obs_date, county, state, fips, {sql_int('cases')} AS cases, {sql_int('deaths')} AS deaths
FROM (SELECT DISTINCT * FROM county_counts)
WHERE {sql_iso_date('obs_date')} IS NOT NULL AND {sql_int('cases')} IS NOT NULL AND {sql_int('deaths')} IS NOT NULL
"""

PARSE_COUNTY_INCOME_SQL = f"SELECT county, state_name, {sql_int('annual_income')} AS annual_income FROM county_income"

_POPULATION_SQL = "SELECT state || county AS fips, max(popestimate) AS population FROM census_population GROUP BY 1"

LATEST_COUNTY_RATES_SQL = f"""
WITH t AS (
  SELECT {sql_iso_date('obs_date')} AS obs_date, state, county, fips,
    coalesce({sql_int('cases')}, 0) AS cases, coalesce({sql_int('deaths')}, 0) AS deaths
  FROM county_counts WHERE county <> 'Unknown'
),
p AS ({_POPULATION_SQL}),
l AS (
  SELECT state, county, max(obs_date) AS obs_date, max(cases) AS cases, max(deaths) AS deaths, max(population) AS population
  FROM t LEFT JOIN p USING (fips) WHERE obs_date = (SELECT max(obs_date) FROM t) GROUP BY state, county
),
inc AS (
  SELECT state_name AS state, regexp_replace(county, '( County| Parish| Borough| city)$', '') AS county,
    max({sql_int('annual_income')}) AS annual_income
  FROM county_income GROUP BY 1, 2
)
SELECT l.obs_date, l.state, l.county, inc.annual_income,
  round_even(l.cases * 1000000 / CAST(NULLIF(l.population, 0) AS DOUBLE), 0) / 10.0 AS cases_per_100k,
  round_even(l.deaths * 1000000 / CAST(NULLIF(l.population, 0) AS DOUBLE), 0) / 10.0 AS deaths_per_100k
FROM l LEFT JOIN inc USING (state, county)
"""

INCOME_RATE_CORRELATION_SQL = f"""
WITH r AS ({LATEST_COUNTY_RATES_SQL}),
pairs AS (
  SELECT 'cases' AS measure, cases_per_100k AS x, CAST(annual_income AS DOUBLE) AS y FROM r
  UNION ALL SELECT 'deaths', deaths_per_100k, CAST(annual_income AS DOUBLE) FROM r
),
m AS (SELECT 'cases' AS measure UNION ALL SELECT 'deaths')
SELECT m.measure, CAST(count(p.x) AS BIGINT) AS n,
  CASE WHEN count(p.x) >= 2 AND stddev_samp(p.x) > 0 AND stddev_samp(p.y) > 0
    THEN round_even(covar_samp(p.x, p.y) / (stddev_samp(p.x) * stddev_samp(p.y)) * 1000, 0) / 1000 END AS rho
FROM m LEFT JOIN pairs p ON p.measure = m.measure AND p.x IS NOT NULL AND p.y IS NOT NULL
GROUP BY m.measure
"""

NUMERIC_PROFILE_SQL = f"""
WITH r AS ({LATEST_COUNTY_RATES_SQL}),
v AS (
  SELECT 'annual_income' AS "column", CAST(annual_income AS DOUBLE) AS x FROM r
  UNION ALL SELECT 'cases_per_100k', cases_per_100k FROM r
  UNION ALL SELECT 'deaths_per_100k', deaths_per_100k FROM r
)
SELECT "column", CAST(count(x) AS BIGINT) AS n, avg(x) AS mean,
  CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS sd, min(x) AS min,
  quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v GROUP BY "column"
"""

PREVENTABLE_DEATHS_SQL = f"""
WITH t AS (
  SELECT fips, {sql_iso_date('obs_date')} AS d, coalesce({sql_int('deaths')}, 0) AS deaths
  FROM county_counts WHERE fips IS NOT NULL
),
s AS (SELECT fips, max(deaths) AS start_deaths FROM t WHERE d = DATE '{PREVENTABLE_START}' GROUP BY fips),
e AS (SELECT fips, max(deaths) AS end_deaths FROM t WHERE d = DATE '{PREVENTABLE_END}' GROUP BY fips)
SELECT fips, DATE '{PREVENTABLE_START}' AS start_date, start_deaths, DATE '{PREVENTABLE_END}' AS end_date, end_deaths,
  greatest(end_deaths - start_deaths, 0) AS deaths,
  CAST(round_even(greatest(end_deaths - start_deaths, 0) * {_share_fraction(PREVENTABLE_SHARE)[0]}
    / CAST({_share_fraction(PREVENTABLE_SHARE)[1]} AS DOUBLE), 0) AS BIGINT) AS preventable_est
FROM s JOIN e USING (fips)
"""

PREVENTABLE_CONTROL_TOTALS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS counties, CAST(sum(deaths) AS BIGINT) AS deaths,
  CAST(sum(preventable_est) AS BIGINT) AS preventable_est
FROM ({PREVENTABLE_DEATHS_SQL})
"""

_KEYED_SQL = f"""
SELECT fips, obs_date, max(cases) AS cases, max(deaths) AS deaths
FROM ({LOAD_COUNTY_COUNTS_SQL}) WHERE fips IS NOT NULL GROUP BY fips, obs_date
"""

INCOME_QUINTILE_RATES_SQL = f"""
WITH r AS ({LATEST_COUNTY_RATES_SQL}),
i AS (SELECT * FROM r WHERE annual_income IS NOT NULL),
t AS (SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY annual_income) - 1)) // count(*) OVER () AS INTEGER) AS tier FROM i)
SELECT tier, CAST(count(*) AS BIGINT) AS counties, min(annual_income) AS min_income, max(annual_income) AS max_income,
  round_even(sum(CAST(round_even(cases_per_100k * 10, 0) AS BIGINT))
    / CAST(NULLIF(count(cases_per_100k), 0) AS DOUBLE), 0) / 10.0 AS mean_cases_per_100k,
  round_even(sum(CAST(round_even(deaths_per_100k * 10, 0) AS BIGINT))
    / CAST(NULLIF(count(deaths_per_100k), 0) AS DOUBLE), 0) / 10.0 AS mean_deaths_per_100k
FROM t GROUP BY tier
"""

WEEKLY_COUNTY_RATES_SQL = f"""
WITH k AS ({_KEYED_SQL}), p AS ({_POPULATION_SQL})
SELECT a.fips, a.obs_date, a.cases - b.cases AS cases_7d, a.deaths - b.deaths AS deaths_7d,
  round_even((a.cases - b.cases) * 1000000 / CAST(NULLIF(p.population, 0) AS DOUBLE), 0) / 10.0 AS cases_7d_per_100k,
  round_even((a.deaths - b.deaths) * 1000000 / CAST(NULLIF(p.population, 0) AS DOUBLE), 0) / 10.0 AS deaths_7d_per_100k
FROM k a JOIN k b ON b.fips = a.fips AND b.obs_date = a.obs_date - 7
LEFT JOIN p ON p.fips = a.fips
"""

COUNTY_WAVE_PEAKS_SQL = f"""
WITH w AS (SELECT * FROM ({WEEKLY_COUNTY_RATES_SQL}) WHERE deaths_7d_per_100k IS NOT NULL),
m AS (
  SELECT fips, obs_date, deaths_7d_per_100k AS rate,
    max(deaths_7d_per_100k) OVER (PARTITION BY fips ORDER BY obs_date
      RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 28 DAYS FOLLOWING) AS top,
    max(deaths_7d_per_100k) OVER (PARTITION BY fips ORDER BY obs_date
      RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING) AS before
  FROM w
)
SELECT fips, CAST(row_number() OVER (PARTITION BY fips ORDER BY obs_date) AS INTEGER) AS peak, obs_date AS peak_date,
  rate AS deaths_7d_per_100k
FROM m WHERE rate > 0 AND rate >= top AND (before IS NULL OR before < rate)
"""

COUNTY_DAILY_NEW_COUNTS_SQL = f"""
WITH k AS ({_KEYED_SQL})
SELECT fips, obs_date, cases - lag(cases) OVER w AS new_cases, deaths - lag(deaths) OVER w AS new_deaths,
  CAST(obs_date - lag(obs_date) OVER w AS INTEGER) AS gap_days
FROM k WINDOW w AS (PARTITION BY fips ORDER BY obs_date)
"""

COUNTY_FRESHNESS_AUDIT_SQL = f"""
WITH raw AS (SELECT * FROM county_counts WHERE fips IS NOT NULL),
per_day AS (
  SELECT fips, {sql_iso_date('obs_date')} AS d, max({sql_int('deaths')}) AS deaths FROM raw GROUP BY 1, 2
),
present AS (
  SELECT fips, d, deaths, lag(deaths) OVER (PARTITION BY fips ORDER BY d) AS prev
  FROM per_day WHERE deaths IS NOT NULL AND d IS NOT NULL
),
drops AS (SELECT fips, count(*) FILTER (WHERE deaths < prev) AS death_drops FROM present GROUP BY fips),
reps AS (
  SELECT fips, count(*) AS n_rows FROM raw GROUP BY fips
),
distinct_rows AS (SELECT fips, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM raw) GROUP BY fips),
spans AS (SELECT fips, min(d) AS first_date, max(d) AS last_date, count(d) AS days FROM per_day GROUP BY fips),
newest AS (SELECT max({sql_iso_date('obs_date')}) AS newest FROM county_counts)
SELECT s.fips, s.first_date, s.last_date, CAST(s.days AS BIGINT) AS days,
  CAST(coalesce(s.last_date - s.first_date + 1 - s.days, 0) AS BIGINT) AS missing_days,
  CAST(r.n_rows - x.n_distinct AS BIGINT) AS repeated_rows,
  CAST(coalesce(dr.death_drops, 0) AS BIGINT) AS death_drops,
  CAST(newest.newest - s.last_date AS INTEGER) AS stale_days
FROM spans s JOIN reps r USING (fips) JOIN distinct_rows x USING (fips)
LEFT JOIN drops dr USING (fips) CROSS JOIN newest
"""
