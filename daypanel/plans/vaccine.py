"""Vaccination jobs: typed load, county keys, the mortality panel and its association reports.

The panel asks, per county and period: how many people died in the period,
against how many were vaccinated a fixed number of days before each edge?
Association reports (rank correlations, histograms, scatter points) read the
panel from the table the panel job writes: the one at ``panel_path``, or a new
one with the default periods.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypanel.functions.numeric import ratio_rounded, round_half_even
from daypanel.functions.parse import parse_int_or_zero, parse_iso_date, parse_us_date, text_before, us_date_texts
from daypanel.operators import clean, panel, ranking, stats
from daypanel.plans import counties
from daypanel.plans.counties import county_population
from daypanel.plans.sqltext import sql_int, sql_iso_date, sql_us_date
from daypanel.session import checkpointed, run_folder
from daypanel.sources.sinks import write_table, write_with_rejects
from daypanel.sources.tables import read_table

# The default panel: one 180-day period from 2021-07-01, exposures read 30 days earlier.
START, LENGTH, COUNT, LAG = dt.date(2021, 7, 1), 180, 1, 30
# The monthly panel: seven back-to-back 30-day periods from 2021-03-01, 21-day lag.
MONTHLY = dict(start=dt.date(2021, 3, 1), length=30, count=7, lag=21)
COUNTY_MARKER = " COUNTY"
# Lags in days between vaccination and deaths that the lag scan compares.
LAGS = (0, 7, 14, 21, 30, 45, 60, 90)
EXPOSURES = ("full_vax_per_100", "one_plus_vax_per_100")
RATE_COLUMNS = ("full_vax_per_100", "one_plus_vax_per_100", "deaths_per_100k")
TAIL_LOW, TAIL_HIGH = 20.0, 70.0
FIXED_RANGE = (0.0, 200.0)


def county_key(state: Column | str, county: Column | str) -> Column:
    """'ST-COUNTY NAME': state code, a hyphen, the upper-cased county name cut before ' COUNTY'."""
    s = F.col(state) if isinstance(state, str) else state
    c = F.col(county) if isinstance(county, str) else county
    return F.concat(s, F.lit("-"), text_before(F.upper(c), COUNTY_MARKER))


def _nonneg(c: Column) -> Column:
    return F.when(c >= 0, c)


def panel_deaths(counts: DataFrame) -> DataFrame:
    """(fips, d, deaths) from raw county rows with a code; unparseable deaths count as 0."""
    return counts.where(F.col("fips").isNotNull()).select(
        "fips", parse_iso_date("obs_date").alias("d"), _nonneg(parse_int_or_zero("deaths")).alias("deaths")
    )


def panel_vaccinations(vax: DataFrame) -> DataFrame:
    """(fips, d, full, one, label) from raw vaccination rows with a code."""
    return vax.where(F.col("fips").isNotNull()).select(
        "fips",
        parse_us_date("report_date").alias("d"),
        _nonneg(parse_int_or_zero("series_complete_yes")).alias("full"),
        _nonneg(parse_int_or_zero("administered_dose1_recip")).alias("one"),
        county_key("recip_state", "recip_county").alias("label"),
    )


def build_panel(
    spark: SparkSession,
    folder: str,
    start: dt.date = START,
    length: int = LENGTH,
    count: int = COUNT,
    lag: int | list[int] = LAG,
    lower_bounds: bool = True,
) -> DataFrame:
    """The panel of the given periods, or one for each ``lag_days`` if several lags are given."""
    edges = panel.period_edges(spark, start, length, count, lag)
    # The texts of the edge dates are filtered on too, as only that reaches the Parquet reader.
    days = sorted({start + dt.timedelta(days=length * i) for i in range(count + 1)})
    counts = read_table(spark, folder, "county_counts").where(F.col("obs_date").isin([d.isoformat() for d in days]))
    lags = lag if isinstance(lag, list) else [lag]
    lagged = us_date_texts(sorted({d - dt.timedelta(days=n) for d in days for n in lags}))
    vaccinations = read_table(spark, folder, "vaccinations").where(F.col("report_date").isin(lagged))
    return panel.mortality_panel(
        panel_deaths(counts),
        panel_vaccinations(vaccinations),
        county_population(spark, folder),
        edges,
        lower_bounds,
    )


def vaccine_mortality_panel(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    start: dt.date = START,
    length: int = LENGTH,
    count: int = COUNT,
    lag: int = LAG,
) -> DataFrame:
    """Deaths per period (by default one of 180 days) against lagged vaccination, written as a Parquet table and read back."""
    result = build_panel(spark, folder, start, length, count, lag)
    path = out or run_folder(spark, "mortality-panel")
    write_table(result, path)
    return spark.read.schema(result.schema).parquet(path)


def vaccine_mortality_panel_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Seven 30-day periods with a 21-day lag; only the upper exposure bounds apply."""
    return build_panel(spark, folder, lower_bounds=False, **MONTHLY)


def rate_trend(weekly: DataFrame, start: dt.date, length: int, count: int) -> DataFrame:
    """Per county and period: points, mean and least-squares slope per day of the weekly death rate.

    A report date belongs to period i when start + i*length <= date <
    start + (i+1)*length; the period is found by arithmetic on the date, so
    no join is needed and the county series stays partitioned by county.
    The mean is taken on the exact tenths of the published rate.
    """
    offset = F.datediff("obs_date", F.lit(start))
    index = F.floor(offset / F.lit(length)).cast("int")
    y = F.col("deaths_7d_per_100k")
    tagged = weekly.where((offset >= 0) & (offset < count * length)).select(
        "fips",
        F.date_add(F.lit(start), index * length).alias("start_date"),
        F.date_add(F.lit(start), (index + 1) * length).alias("end_date"),
        F.datediff("obs_date", F.date_add(F.lit(start), index * length)).alias("x"),
        y.alias("y"),
        F.rint(y * 10).cast("bigint").alias("y10"),
    )
    agg = tagged.groupBy("fips", "start_date", "end_date").agg(
        F.count("y").alias("points"),
        F.sum("y10").alias("sum_y10"),
        F.regr_slope("y", "x").alias("slope"),
    )
    return agg.select(
        "fips",
        "start_date",
        "end_date",
        "points",
        (ratio_rounded("sum_y10", "points", 1000, 0) / F.lit(10000.0)).alias("mean_deaths_7d_per_100k"),
        round_half_even("slope", 4).alias("slope_per_day"),
    )


def county_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trend of each county's weekly death rate within each period of the monthly panel.

    Pairs with the monthly mortality panel: the panel gives deaths in a
    period, this gives whether the weekly rate rose or fell inside it.
    """
    weekly = counties.weekly_county_rates(spark, folder)
    return rate_trend(weekly, MONTHLY["start"], MONTHLY["length"], MONTHLY["count"])


def _stored_panel(spark: SparkSession, folder: str, path: str | None) -> DataFrame:
    return spark.read.parquet(path) if path else vaccine_mortality_panel(spark, folder)


def spearman_by_exposure(rows: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Spearman rho of the death rate with each exposure, stacked with an ``exposure`` label."""
    groups = list(groups or [])
    # Both exposures are ranked together, so the panel is read once.
    pairs = F.array(*[F.struct(F.lit(e).alias("exposure"), F.col(e).alias("x")) for e in EXPOSURES])
    stacked = rows.select(*groups, "deaths_per_100k", F.inline(pairs))
    found = stats.spearman(stacked, "x", "deaths_per_100k", [*groups, "exposure"])
    if groups:
        return found
    # An empty panel still gets a row for each exposure.
    names = rows.sparkSession.createDataFrame([(e,) for e in EXPOSURES], "exposure string")
    return names.join(found, "exposure", "left").select("exposure", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "n")], "rho")


def panel_spearman(spark: SparkSession, folder: str, panel_path: str | None = None) -> DataFrame:
    """Spearman rho of the death rate with each exposure over the pooled panel."""
    return spearman_by_exposure(_stored_panel(spark, folder, panel_path))


def panel_spearman_by_state(spark: SparkSession, folder: str, panel_path: str | None = None) -> DataFrame:
    """Spearman rho per state (the label before its first '-')."""
    rows = _stored_panel(spark, folder, panel_path).withColumn("state", F.substring_index("label", "-", 1))
    return spearman_by_exposure(rows, ["state"]).select("state", "exposure", "rows", "n", "rho")


def mortality_lag_scan(spark: SparkSession, folder: str, lags: tuple[int, ...] = LAGS) -> DataFrame:
    """Spearman rho of the death rate with each exposure, for every assumed lag between the two.

    All lags come from one read of each table.
    """
    days = sorted(set(lags))
    found = spearman_by_exposure(build_panel(spark, folder, lag=days), ["lag_days"])
    # A lag without panel rows still gets its rows.
    grid = spark.createDataFrame([(n, e) for n in days for e in EXPOSURES], "lag_days int, exposure string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "n")]
    return grid.join(found, ["lag_days", "exposure"], "left").select("lag_days", "exposure", *counts, "rho")


def county_incomes(census: DataFrame, income: DataFrame) -> DataFrame:
    """(fips, income) in thousands, matched by the full names of county and state."""
    typed = clean.county_income(income).groupBy(F.col("county").alias("ctyname"), F.col("state_name").alias("stname")).agg(F.max("annual_income").alias("annual_income"))
    named = census.select(F.concat("state", "county").alias("fips"), "ctyname", "stname").distinct().join(typed, ["ctyname", "stname"])
    return named.groupBy("fips").agg((F.max("annual_income") / F.lit(1000).cast("decimal(10,0)")).alias("income")).where(F.col("income").isNotNull())


def income_adjusted(rows: DataFrame, incomes: DataFrame) -> DataFrame:
    """Fits of the death rate on full vaccination alone, and on vaccination and income, over the same counties."""
    seen = rows.join(incomes, "fips").select("deaths_per_100k", "full_vax_per_100", "income")
    models = {"vaccination": ["full_vax_per_100"], "adjusted": ["full_vax_per_100", "income"]}
    return stats.least_squares(seen, "deaths_per_100k", models)


def mortality_income_adjusted(spark: SparkSession, folder: str, panel_path: str | None = None) -> DataFrame:
    """Whether higher vaccination still goes with fewer deaths once county income is taken into account."""
    incomes = county_incomes(read_table(spark, folder, "census_population"), read_table(spark, folder, "county_income"))
    return income_adjusted(_stored_panel(spark, folder, panel_path), incomes)


def within_effect(rows: DataFrame, exposure: str) -> tuple:
    """(n, counties, slope, standard error) of the death rate on ``exposure`` with constants for each county and period.

    County means are taken out first, by a window.  What is left of the few
    period constants is fitted from one table of sums, so the constants of the
    counties are never estimated.  Errors may be related within a county.
    """
    starts = [r[0] for r in rows.select("start_date").distinct().orderBy("start_date").collect()]  # one for each period
    county = Window.partitionBy("fips")
    values = {"x": F.col(exposure).cast("double"), "y": F.col("deaths_per_100k").cast("double")}
    values |= {f"p{i}": (F.col("start_date") == F.lit(s)).cast("double") for i, s in enumerate(starts[1:])}
    names = list(values)
    left = rows.where(F.col(exposure).isNotNull() & F.col("deaths_per_100k").isNotNull()).select("fips", *[(v - F.avg(v).over(county)).alias(c) for c, v in values.items()])
    products = [F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a in names for b in names]
    found = left.agg(F.count(F.lit(1)), F.count_distinct("fips"), *products).first()
    n, counties, sums = found[0], found[1], np.array(found[2:]).reshape(len(names), len(names))
    periods = np.linalg.pinv(sums[2:, 2:], rcond=1e-12) @ sums[2:, :2]
    inner = sums[:2, :2] - sums[:2, 2:] @ periods
    if inner[0, 0] <= 1e-9 * max(sums[0, 0], 1e-300):
        return n, counties, None, None
    slope = float(inner[0, 1] / inner[0, 0])

    def rest(name: str, column: int) -> Column:
        return reduce(lambda a, b: a - b, [F.col(f"p{i}") * float(g) for i, g in enumerate(periods[:, column])], F.col(name))

    scores = left.select("fips", rest("x", 0).alias("x"), rest("y", 1).alias("y")).groupBy("fips").agg(F.sum(F.col("x") * (F.col("y") - slope * F.col("x"))).alias("s"))
    spread = scores.agg(F.sum(F.col("s") * F.col("s"))).first()[0]
    return n, counties, slope, float(spread**0.5 / inner[0, 0]) if counties >= 3 else None


def mortality_within_county(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a county has fewer deaths after its own vaccination rises, whatever else sets counties and periods apart."""
    rows = checkpointed(vaccine_mortality_panel_monthly(spark, folder))
    found = [(e, *within_effect(rows, e)) for e in EXPOSURES]
    return spark.createDataFrame(found, "exposure string, n bigint, counties bigint, coefficient double, std_error double")


def exposure_tier_rates(rows: DataFrame, exposure: str = "full_vax_per_100", count: int = 10) -> DataFrame:
    """Per period and exposure tier (deciles by default): counties, exposure range and pooled death rate.

    Counties are tiered within their period by the exposure; the death rate
    of a tier pools its counties (total deaths per 100,000 of total
    population), so large counties weigh in by their size.  Counties are
    added up per exposure first, so one that many share is a single row.
    """
    per_value = rows.where(F.col(exposure).isNotNull()).groupBy("start_date", exposure).agg(
        F.count(F.lit(1)).alias("counties"), F.sum("deaths").alias("deaths"), F.sum("population").alias("population")
    )
    agg = ranking.tiers(per_value, exposure, "counties", count, ["start_date"]).groupBy("start_date", "tier").agg(
        F.sum("counties").alias("counties"),
        F.min(exposure).alias("min_exposure"),
        F.max(exposure).alias("max_exposure"),
        F.sum("deaths").alias("deaths"),
        F.sum("population").alias("population"),
    )
    return agg.select(
        "start_date",
        "tier",
        "counties",
        "min_exposure",
        "max_exposure",
        "deaths",
        "population",
        ratio_rounded("deaths", "population", 100_000, 1).alias("deaths_per_100k"),
    )


def panel_exposure_tier_rates(spark: SparkSession, folder: str, panel_path: str | None = None) -> DataFrame:
    """Pooled death rate by full-vaccination decile of counties, per panel period: a table beside the rank correlations."""
    return exposure_tier_rates(_stored_panel(spark, folder, panel_path))


def state_rollup(rows: DataFrame) -> DataFrame:
    """Per period and state (the code's first two characters): pooled coverage and death rate.

    Coverage is the population-weighted mean of the counties' published
    per-100 values (taken on their exact tenths); the death rate pools total
    deaths over total population, so states compare without county noise.
    """
    weights = {c: F.rint(F.col(c) * 10).cast("bigint") * F.col("population") for c in EXPOSURES}
    agg = rows.groupBy("start_date", F.substring("fips", 1, 2).alias("state_fips")).agg(
        F.max(F.substring_index("label", "-", 1)).alias("state"),
        F.count(F.lit(1)).alias("counties"),
        F.sum("population").alias("population"),
        F.sum("deaths").alias("deaths"),
        *[F.sum(w).alias(f"_w_{c}") for c, w in weights.items()],
    )
    return agg.select(
        "start_date",
        "state_fips",
        "state",
        "counties",
        "population",
        "deaths",
        *[(ratio_rounded(f"_w_{c}", "population", 1, 0) / F.lit(10.0)).alias(c) for c in EXPOSURES],
        ratio_rounded("deaths", "population", 100_000, 1).alias("deaths_per_100k"),
    )


def vaccine_panel_state_rollup(spark: SparkSession, folder: str, panel_path: str | None = None) -> DataFrame:
    """The mortality panel rolled up to states, per period."""
    return state_rollup(_stored_panel(spark, folder, panel_path))


def panel_histograms(spark: SparkSession, folder: str, panel_path: str | None = None) -> DataFrame:
    """10-bin histograms of each rate from its minimum to its maximum."""
    return stats.histograms(_stored_panel(spark, folder, panel_path), list(RATE_COLUMNS), 10)


def panel_histogram_fixed_range(spark: SparkSession, folder: str, panel_path: str | None = None) -> DataFrame:
    """10-bin histogram of the death rate over 0 to 200."""
    lo, hi = FIXED_RANGE
    return stats.histogram(_stored_panel(spark, folder, panel_path), "deaths_per_100k", 10, lo, hi)


def panel_scatter_points(spark: SparkSession, folder: str, panel_path: str | None = None) -> DataFrame:
    """Distinct (exposure, death rate) points with their multiplicity."""
    rows = _stored_panel(spark, folder, panel_path)
    parts = [stats.scatter_points(rows, e, "deaths_per_100k").select(F.lit(e).alias("exposure"), "x", "y", "n") for e in EXPOSURES]
    return reduce(DataFrame.unionByName, parts)


def panel_two_tail_spearman(spark: SparkSession, folder: str, panel_path: str | None = None) -> DataFrame:
    """Spearman rho of death rate with full vaccination over the two tails only."""
    rows = _stored_panel(spark, folder, panel_path)
    tails = rows.where((F.col("full_vax_per_100") <= TAIL_LOW) | (F.col("full_vax_per_100") >= TAIL_HIGH))
    return stats.spearman(tails, "full_vax_per_100", "deaths_per_100k").select("rows", "n", "rho")


def load_vaccinations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed distinct vaccination rows written as a table; rejects go to a quarantine part."""
    return write_with_rejects(clean.vaccinations(read_table(spark, folder, "vaccinations")), out or run_folder(spark, "vaccinations"))


def county_key_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (state code, county name) of the vaccination rows with its join key."""
    pairs = read_table(spark, folder, "vaccinations").select("recip_state", "recip_county").distinct()
    return pairs.withColumn("key", county_key("recip_state", "recip_county"))


def vaccination_population_check(spark: SparkSession, folder: str) -> DataFrame:
    """County-days whose counters exceed the population or whose completed count fell."""
    # Repeated rows cannot change a maximum, so no separate de-duplication pass.
    good = clean.typed_vaccinations(read_table(spark, folder, "vaccinations"))
    per_day = good.where(F.col("fips").isNotNull()).groupBy("fips", "report_date").agg(
        F.max("series_complete_yes").alias("full"), F.max("administered_dose1_recip").alias("one")
    )
    w = Window.partitionBy("fips").orderBy("report_date")
    flagged = per_day.join(county_population(spark, folder), "fips", "left").select(
        "fips",
        "report_date",
        F.coalesce(F.greatest("full", "one") > F.col("population"), F.lit(False)).alias("over_population"),
        F.coalesce(F.col("full") < F.lag("full").over(w), F.lit(False)).alias("fell"),
    )
    return flagged.where(F.col("over_population") | F.col("fell"))


def _panel_sql(start: dt.date, length: int, count: int, lag: int, lower_bounds: bool) -> str:
    periods = " UNION ALL ".join(
        f"SELECT DATE '{start + dt.timedelta(days=i * length)}' AS start_date, "
        f"DATE '{start + dt.timedelta(days=(i + 1) * length)}' AS end_date"
        for i in range(count)
    )
    lower = (
        "AND full_vax_per_100 >= 0 AND one_plus_vax_per_100 >= 0 AND deaths_per_100k >= 0" if lower_bounds else ""
    )
    return f"""
WITH periods AS ({periods}),
deaths AS (
  SELECT fips, {sql_iso_date('obs_date')} AS d,
    CASE WHEN coalesce({sql_int('deaths')}, 0) >= 0 THEN coalesce({sql_int('deaths')}, 0) END AS deaths
  FROM county_counts WHERE fips IS NOT NULL
),
vax AS (
  SELECT fips, {sql_us_date('report_date')} AS d,
    CASE WHEN coalesce({sql_int('series_complete_yes')}, 0) >= 0 THEN coalesce({sql_int('series_complete_yes')}, 0) END AS full,
    CASE WHEN coalesce({sql_int('administered_dose1_recip')}, 0) >= 0
      THEN coalesce({sql_int('administered_dose1_recip')}, 0) END AS one,
    recip_state || '-' || split_part(upper(recip_county), ' COUNTY', 1) AS label
  FROM vaccinations WHERE fips IS NOT NULL
),
pop AS (SELECT state || county AS fips, max(popestimate) AS population FROM census_population GROUP BY 1),
ds AS (SELECT p.start_date, d.fips, max(d.deaths) AS v FROM periods p JOIN deaths d ON d.d = p.start_date GROUP BY 1, 2),
de AS (SELECT p.start_date, d.fips, max(d.deaths) AS v FROM periods p JOIN deaths d ON d.d = p.end_date GROUP BY 1, 2),
vs AS (SELECT p.start_date, v.fips, max(v.full) AS full, max(v.one) AS one, max(v.label) AS label
       FROM periods p JOIN vax v ON v.d = p.start_date - {lag} GROUP BY 1, 2),
ve AS (SELECT p.start_date, v.fips, max(v.full) AS full, max(v.one) AS one, max(v.label) AS label
       FROM periods p JOIN vax v ON v.d = p.end_date - {lag} GROUP BY 1, 2),
j AS (
  SELECT ds.fips, CASE WHEN vs.label IS NULL THEN ve.label WHEN ve.label IS NULL THEN vs.label
                       ELSE greatest(vs.label, ve.label) END AS label,
    p.start_date, p.end_date, ds.v AS start_deaths, de.v AS end_deaths, de.v - ds.v AS deaths, pop.population,
    round_even((vs.full + ve.full) * 500 / CAST(pop.population AS DOUBLE), 0) / 10.0 AS full_vax_per_100,
    round_even((vs.one + ve.one) * 500 / CAST(pop.population AS DOUBLE), 0) / 10.0 AS one_plus_vax_per_100,
    round_even((de.v - ds.v) * 1000000 / CAST(pop.population AS DOUBLE), 0) / 10.0 AS deaths_per_100k
  FROM periods p
  JOIN ds ON ds.start_date = p.start_date
  JOIN de ON de.start_date = p.start_date AND de.fips = ds.fips
  JOIN vs ON vs.start_date = p.start_date AND vs.fips = ds.fips
  JOIN ve ON ve.start_date = p.start_date AND ve.fips = ds.fips
  JOIN pop ON pop.fips = ds.fips
  WHERE pop.population > 0 AND ds.v IS NOT NULL AND de.v IS NOT NULL
    AND vs.full IS NOT NULL AND ve.full IS NOT NULL AND vs.one IS NOT NULL AND ve.one IS NOT NULL
)
SELECT * FROM j
WHERE deaths >= 0 AND full_vax_per_100 <= 100 AND one_plus_vax_per_100 <= 100 {lower}
"""


VACCINE_MORTALITY_PANEL_SQL = _panel_sql(START, LENGTH, COUNT, LAG, True)
VACCINE_MORTALITY_PANEL_MONTHLY_SQL = _panel_sql(lower_bounds=False, **MONTHLY)

COUNTY_RATE_TREND_SQL = f"""
WITH w AS ({counties.WEEKLY_COUNTY_RATES_SQL}),
t AS (
  SELECT fips, DATE '{MONTHLY["start"]}' + CAST(floor((obs_date - DATE '{MONTHLY["start"]}') / {MONTHLY["length"]}) AS INTEGER)
      * {MONTHLY["length"]} AS start_date,
    deaths_7d_per_100k AS y, obs_date
  FROM w
  WHERE obs_date >= DATE '{MONTHLY["start"]}'
    AND obs_date < DATE '{MONTHLY["start"]}' + {MONTHLY["count"] * MONTHLY["length"]}
)
SELECT fips, start_date, start_date + {MONTHLY["length"]} AS end_date, CAST(count(y) AS BIGINT) AS points,
  round_even(sum(CAST(round_even(y * 10, 0) AS BIGINT)) * 1000 / CAST(NULLIF(count(y), 0) AS DOUBLE), 0) / 10000.0
    AS mean_deaths_7d_per_100k,
  round_even(regr_slope(y, CAST(obs_date - start_date AS DOUBLE)), 4) AS slope_per_day
FROM t GROUP BY fips, start_date
"""


def _spearman_sql(rows_sql: str, x: str, y: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    part = f"PARTITION BY {group}" if group else ""
    gb = f"GROUP BY {group}" if group else ""
    join_on = f"USING ({group})" if group else "ON TRUE"
    return f"""
SELECT {g}r.rows, coalesce(c.n, 0) AS n, c.rho FROM (
  SELECT {g}count(*) AS rows FROM ({rows_sql}) {gb}
) r LEFT JOIN (
  SELECT {g}count(*) AS n,
    CASE WHEN count(*) >= 2 AND stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
      THEN round_even(covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) * 1000, 0) / 1000 END AS rho
  FROM (
    SELECT {g}rank() OVER ({part} ORDER BY {x}) + (count(*) OVER ({'PARTITION BY ' + group + ', ' + x if group else 'PARTITION BY ' + x}) - 1) / 2.0 AS rx,
      rank() OVER ({part} ORDER BY {y}) + (count(*) OVER ({'PARTITION BY ' + group + ', ' + y if group else 'PARTITION BY ' + y}) - 1) / 2.0 AS ry
    FROM ({rows_sql}) WHERE {x} IS NOT NULL AND {y} IS NOT NULL
  ) {gb}
) c {join_on}
"""


def _by_exposure_sql(rows_sql: str, group: str | None) -> str:
    g = f"{group}, " if group else ""
    parts = [
        f"SELECT {g}'{e}' AS exposure, CAST(rows AS BIGINT) AS rows, CAST(n AS BIGINT) AS n, rho "
        f"FROM ({_spearman_sql(rows_sql, e, 'deaths_per_100k', group)})"
        for e in EXPOSURES
    ]
    return " UNION ALL ".join(parts)


PANEL_SPEARMAN_SQL = _by_exposure_sql(VACCINE_MORTALITY_PANEL_SQL, None)
PANEL_SPEARMAN_BY_STATE_SQL = _by_exposure_sql(
    f"SELECT *, split_part(label, '-', 1) AS state FROM ({VACCINE_MORTALITY_PANEL_SQL})", "state"
)
PANEL_TWO_TAIL_SPEARMAN_SQL = f"""
SELECT CAST(rows AS BIGINT) AS rows, CAST(n AS BIGINT) AS n, rho FROM ({_spearman_sql(
    f"SELECT * FROM ({VACCINE_MORTALITY_PANEL_SQL}) WHERE full_vax_per_100 <= {TAIL_LOW} OR full_vax_per_100 >= {TAIL_HIGH}",
    'full_vax_per_100', 'deaths_per_100k', None)})
"""


def _histogram_sql(values_sql: str, bounds_sql: str, bins: int, widen: bool) -> str:
    """Equal-width bins; bounds_sql yields one row (lo, hi) from v; NumPy-style edge correction."""
    lo = "CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END" if widen else "lo"
    hi = "CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END" if widen else "hi"
    return f"""
WITH v AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values_sql}) WHERE x IS NOT NULL),
b AS ({bounds_sql}),
bb AS (SELECT {lo} AS lo, {hi} AS hi FROM b),
w AS (SELECT lo, hi, (hi - lo) / {float(bins)} AS w FROM bb),
i0 AS (SELECT x, lo, w, least(CAST(floor((x - lo) / w) AS INTEGER), {bins - 1}) AS b0 FROM v, w WHERE x BETWEEN lo AND hi),
idx AS (
  SELECT CASE WHEN x < lo + b0 * w THEN b0 - 1
              WHEN b0 < {bins - 1} AND x >= lo + (b0 + 1) * w THEN b0 + 1 ELSE b0 END AS bin
  FROM i0
),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(0, {bins}))
SELECT grid.bin, w.lo + grid.bin * w.w AS lower,
  CASE WHEN grid.bin = {bins - 1} THEN w.hi ELSE w.lo + (grid.bin + 1) * w.w END AS upper,
  CAST(count(idx.bin) AS BIGINT) AS n
FROM grid CROSS JOIN w LEFT JOIN idx ON idx.bin = grid.bin
GROUP BY grid.bin, w.lo, w.hi, w.w
"""


PANEL_EXPOSURE_TIER_RATES_SQL = f"""
WITH p AS ({VACCINE_MORTALITY_PANEL_SQL}),
t AS (
  SELECT *, CAST(1 + (10 * (rank() OVER (PARTITION BY start_date ORDER BY full_vax_per_100) - 1))
      // count(*) OVER (PARTITION BY start_date) AS INTEGER) AS tier
  FROM p WHERE full_vax_per_100 IS NOT NULL
)
SELECT start_date, tier, CAST(count(*) AS BIGINT) AS counties, min(full_vax_per_100) AS min_exposure,
  max(full_vax_per_100) AS max_exposure, CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(population) AS BIGINT) AS population,
  round_even(sum(deaths) * 1000000 / CAST(NULLIF(sum(population), 0) AS DOUBLE), 0) / 10.0 AS deaths_per_100k
FROM t GROUP BY start_date, tier
"""

VACCINE_PANEL_STATE_ROLLUP_SQL = f"""
WITH p AS ({VACCINE_MORTALITY_PANEL_SQL})
SELECT start_date, substr(fips, 1, 2) AS state_fips, max(split_part(label, '-', 1)) AS state,
  CAST(count(*) AS BIGINT) AS counties, CAST(sum(population) AS BIGINT) AS population, CAST(sum(deaths) AS BIGINT) AS deaths,
  round_even(sum(CAST(round_even(full_vax_per_100 * 10, 0) AS BIGINT) * population)
    / CAST(NULLIF(sum(population), 0) AS DOUBLE), 0) / 10.0 AS full_vax_per_100,
  round_even(sum(CAST(round_even(one_plus_vax_per_100 * 10, 0) AS BIGINT) * population)
    / CAST(NULLIF(sum(population), 0) AS DOUBLE), 0) / 10.0 AS one_plus_vax_per_100,
  round_even(sum(deaths) * 1000000 / CAST(NULLIF(sum(population), 0) AS DOUBLE), 0) / 10.0 AS deaths_per_100k
FROM p GROUP BY start_date, substr(fips, 1, 2)
"""

PANEL_HISTOGRAMS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", * FROM ("
    + _histogram_sql(f"SELECT {c} AS x FROM ({VACCINE_MORTALITY_PANEL_SQL})", "SELECT min(x) AS lo, max(x) AS hi FROM v", 10, True)
    + ")"
    for c in RATE_COLUMNS
)

PANEL_HISTOGRAM_FIXED_RANGE_SQL = _histogram_sql(
    f"SELECT deaths_per_100k AS x FROM ({VACCINE_MORTALITY_PANEL_SQL})", "SELECT 0.0 AS lo, 200.0 AS hi", 10, False
)

PANEL_SCATTER_POINTS_SQL = " UNION ALL ".join(
    f"SELECT '{e}' AS exposure, {e} AS x, deaths_per_100k AS y, CAST(count(*) AS BIGINT) AS n "
    f"FROM ({VACCINE_MORTALITY_PANEL_SQL}) WHERE {e} IS NOT NULL AND deaths_per_100k IS NOT NULL GROUP BY 2, 3"
    for e in EXPOSURES
)

LOAD_VACCINATIONS_SQL = f"""
SELECT {sql_us_date('report_date')} AS report_date, fips, recip_county, recip_state,
  {sql_int('series_complete_yes')} AS series_complete_yes, {sql_int('administered_dose1_recip')} AS administered_dose1_recip
FROM (SELECT DISTINCT * FROM vaccinations)
WHERE {sql_us_date('report_date')} IS NOT NULL AND {sql_int('series_complete_yes')} IS NOT NULL
  AND {sql_int('administered_dose1_recip')} IS NOT NULL
"""

COUNTY_KEY_NORMALIZE_SQL = """
SELECT DISTINCT recip_state, recip_county, recip_state || '-' || split_part(upper(recip_county), ' COUNTY', 1) AS key
FROM vaccinations
"""

VACCINATION_POPULATION_CHECK_SQL = f"""
WITH t AS ({LOAD_VACCINATIONS_SQL}),
d AS (
  SELECT fips, report_date, max(series_complete_yes) AS full, max(administered_dose1_recip) AS one
  FROM t WHERE fips IS NOT NULL GROUP BY 1, 2
),
pop AS (SELECT state || county AS fips, max(popestimate) AS population FROM census_population GROUP BY 1),
f AS (
  SELECT d.fips, d.report_date,
    coalesce(greatest(d.full, d.one) > pop.population, false) AS over_population,
    coalesce(d.full < lag(d.full) OVER (PARTITION BY d.fips ORDER BY d.report_date), false) AS fell
  FROM d LEFT JOIN pop USING (fips)
)
SELECT * FROM f WHERE over_population OR fell
"""
