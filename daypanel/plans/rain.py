"""Station rain jobs: typed load, coverage audit, monthly totals and the streak study.

The streak study asks: after N wet (or dry) days in a row, how much rain
falls tomorrow and how often does the spell continue?  It reads raw station
rows, cleans them, drops unusable stations, keeps days with nine days of
history and a next day, and aggregates by streak length.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypanel.functions.numeric import ratio_rounded
from daypanel.functions.parse import parse_iso_date
from daypanel.operators import rain, ranking
from daypanel.operators.clean import typed_station_rain
from daypanel.plans.sqltext import sql_int_plain, sql_iso_date
from daypanel.session import run_folder
from daypanel.sources.delimited import read_manifest
from daypanel.sources.sinks import write_lines, write_table
from daypanel.sources.tables import read_table


# Days before this date train the next-day model; later days are held out.
MODEL_SPLIT = dt.date(2016, 1, 1)
# The eras whose rain persistence is compared, both ends included.
EARLY = (dt.date(1995, 1, 1), dt.date(2005, 1, 1))
LATE = (dt.date(2012, 1, 1), dt.date(2022, 1, 1))


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_rain")


def streak_outcomes(
    spark: SparkSession, folder: str, wet_cap: int = rain.WET_CAP, dry_cap: int = rain.DRY_CAP, **params
) -> DataFrame:
    """Days, mean next-day rain and continuation percent per (kind, streak length).

    ``params`` (dates, thresholds) go to ``qualifying_days``.
    """
    return rain.streak_outcomes(rain.qualifying_days(_raw(spark, folder), wet_cap=wet_cap, dry_cap=dry_cap, **params), wet_cap, dry_cap)


def streak_outcomes_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """The streak table split by the meteorological season of the streak day.

    Shows whether wet and dry spells persist differently in winter, spring,
    summer and autumn; every season has the full 17-row grid.
    """
    return rain.streak_outcomes_by_season(rain.qualifying_days(_raw(spark, folder)))


def station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Stations, days, mean rain and wet/dry shares over the qualifying days."""
    return rain.station_summary(rain.qualifying_days(_raw(spark, folder)))


def station_manifest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stations with qualifying days, written as a one-name-per-line list for a later run."""
    stations = rain.qualifying_days(_raw(spark, folder)).select("station").distinct()
    listed = stations.select("station", F.concat("station", F.lit(".csv")).alias("file_name"))
    path = out or run_folder(spark, "station-manifest")
    write_lines(listed.select("file_name"), path)
    names = spark.read.text(path).select(F.col("value").alias("file_name"))
    return names.select(F.regexp_replace("file_name", r"\.csv$", "").alias("station"), "file_name")


def streaks_two_eras(raw: DataFrame, list_path: str, early: tuple[dt.date, dt.date] = EARLY, late: tuple[dt.date, dt.date] = LATE) -> DataFrame:
    """The streak table of two eras over the stations that the early era has qualifying days for.

    The early run saves its station list at ``list_path``, one entry to a
    line, and the late run takes that file as its input.
    """
    before = rain.qualifying_days(raw, start=early[0], end=early[1])
    write_lines(before.select("station").distinct(), list_path)
    after = rain.qualifying_days(listed_rows(raw, list_path), start=late[0], end=late[1])
    # Both eras go through one table, so an era without days still has its rows.
    tagged = [rain.tag_streaks(days, (F.lit(era).alias("era"),)) for era, days in (("early", before), ("late", after))]
    sums = rain.streak_sums(tagged[0].unionByName(tagged[1]), ["era", "kind", "streak"])
    return rain.outcome_table(sums, groups={"era": ("early", "late")})


def listed_rows(raw: DataFrame, list_path: str) -> DataFrame:
    """The rows of the stations in a saved list."""
    listed = read_manifest(raw.sparkSession, list_path).select(F.col("name").alias("station")).distinct()
    return raw.join(listed, "station", "left_semi").select(*raw.columns)


def streak_outcomes_two_eras(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rain persistence in two eras over the same stations."""
    return streaks_two_eras(_raw(spark, folder), out or run_folder(spark, "early-stations"))


def station_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: raw rows, clean rows, qualifying days and why a station was dropped."""
    gated = rain.with_station_gates(rain.station_days(_raw(spark, folder)))
    # Clean days and the rest form separate series of a station (the extra
    # key), so one window pass over the station partition gives the clean
    # days their features and every row stays in the one per-station count.
    clean = F.col("kept") & F.col("h").isNotNull() & F.col("obs_date").isNotNull()
    feats = rain.day_features(gated.withColumn("_clean", clean), entity=["station", "_clean"])
    out = feats.groupBy("station").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.count("h").alias("clean_rows"),
        F.max("first_unnamed").alias("first_unnamed"),
        F.max("kept").alias("kept"),
        F.count_if(F.col("_clean") & F.col("qualifies")).alias("qualifying"),
    )
    status = (
        F.when(F.col("first_unnamed"), F.lit("no_name"))
        .when(~F.col("kept"), F.lit("mean_out_of_range"))
        .otherwise(F.lit("kept"))
    )
    return out.select(
        "station",
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        "clean_rows",
        F.coalesce("qualifying", F.lit(0)).cast("bigint").alias("qualifying"),
        status.alias("status"),
    )


def stride_sample(raw: DataFrame, k: int = 1) -> DataFrame:
    """The streak study on every k-th station (positions 0, k, 2k, ... of the sorted station ids)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    if k == 1:
        return rain.streak_outcomes(rain.qualifying_days(raw))
    pos = ranking.row_positions(raw, "station")
    chosen = pos.where(F.col("position") % k == 0).select("station")
    return rain.streak_outcomes(rain.qualifying_days(raw.join(chosen, "station", "left_semi")))


def next_day_model(spark: SparkSession, folder: str, split: dt.date = MODEL_SPLIT) -> DataFrame:
    """Scores of the streak-state model of a wet next day, on training days and on held-out later days."""
    _, scores = rain.next_day_model(rain.qualifying_days(_raw(spark, folder)), split)
    return scores


def manifest_stride_sample(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """The streak table over every k-th station of the sorted station list, starting with the first."""
    return stride_sample(_raw(spark, folder), k)


def spell_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """How many complete wet and dry spells of each length the clean days hold."""
    clean = rain.clean_days(_raw(spark, folder), start=None, end=None)
    return rain.spell_lengths(clean)


def markov_transition(spark: SparkSession, folder: str) -> DataFrame:
    """Per station, the share of wet days followed by a wet day and of dry days followed by a wet day."""
    clean = rain.clean_days(_raw(spark, folder), start=None, end=None)
    return rain.markov_transitions(clean)


def load_station_rain(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed station-days written as a table partitioned by station, then read back."""
    typed = typed_station_rain(_raw(spark, folder))
    path = out or run_folder(spark, "station-rain")
    write_table(typed.repartition("station"), path, partition_by=["station"])
    back = spark.read.schema(typed.schema).parquet(path)
    return back.select(*typed.columns)


def usable_days(typed: DataFrame) -> DataFrame:
    """Typed station-days with a reading that counts: present, not negative, not flagged 'P'."""
    return typed.where(~F.col("flag").eqNullSafe("P") & F.col("inches").isNotNull() & (F.col("inches") >= 0))


def annual_maxima(usable: DataFrame) -> DataFrame:
    """Per station and year: the wettest day, and its empirical return period among the station's years.

    The return period of a year's maximum is (years + 1) / rank, rank 1
    being the station's largest annual maximum (Weibull plotting position;
    equal maxima share the rank).  Years are ranked within each station,
    whose series holds one row per year after the aggregate.
    """
    h = F.round(F.col("inches") * 100).cast("bigint")
    yearly = usable.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.max(h).alias("max_h"),
        # The earliest date among those with the largest reading.
        F.min_by("obs_date", F.struct(-h, F.col("obs_date"))).alias("max_date"),
    )
    by_size = Window.partitionBy("station").orderBy(F.desc("max_h"))
    whole = Window.partitionBy("station")
    ranked = yearly.select(
        "*", F.rank().over(by_size).alias("rank"), F.count(F.lit(1)).over(whole).alias("years")
    )
    return ranked.select(
        "station",
        "year",
        "days",
        (F.col("max_h") / F.lit(100.0)).alias("max_inches"),
        "max_date",
        F.col("rank").cast("int").alias("rank"),
        "years",
        ratio_rounded(F.col("years") + 1, "rank", 1, 2).alias("return_period_years"),
    )


def wet_day_climatology(usable: DataFrame) -> DataFrame:
    """Per station and calendar month over all years: days, percent wet and dry by the streak thresholds, mean rain.

    Wet is 0.50 inch or more and dry 0.05 inch or less, as in the streak
    study, so these shares are the base rates its streak outcomes are read
    against.
    """
    h = F.round(F.col("inches") * 100).cast("bigint")
    agg = usable.groupBy("station", F.month("obs_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(h >= rain.WET_HUNDREDTHS).alias("_wet"),
        F.count_if(h <= rain.DRY_HUNDREDTHS).alias("_dry"),
        F.sum(h).alias("_h"),
    )
    return agg.select(
        "station",
        "month",
        "days",
        ratio_rounded("_wet", "days", 100, 1).alias("pct_wet"),
        ratio_rounded("_dry", "days", 100, 1).alias("pct_dry"),
        (ratio_rounded("_h", "days", 1, 0) / F.lit(100.0)).alias("mean_inches"),
    )


def rain_wet_day_climatology(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly base rates of wet and dry days per station, from all usable readings."""
    return wet_day_climatology(usable_days(typed_station_rain(_raw(spark, folder))))


def rain_annual_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Wettest day of every station-year with its empirical return period, from all usable readings."""
    return annual_maxima(usable_days(typed_station_rain(_raw(spark, folder))))


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and month: days, wet days and total inches of usable readings."""
    usable = usable_days(typed_station_rain(_raw(spark, folder)))
    h = F.round(F.col("inches") * 100).cast("bigint")
    agg = usable.groupBy(
        "station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("inches") >= 0.01).alias("wet_days"),
        F.sum(h).alias("_h"),
    )
    return agg.select("station", "year", "month", "days", "wet_days", (F.col("_h") / F.lit(100.0)).alias("total_inches"))


def coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per station: date span, missing and repeated days, 'P' flags, empty and negative readings."""
    raw = _raw(spark, folder)
    h = rain.reading_hundredths(F.col("dly_sum"))
    per_text_date = raw.groupBy("station", "obs_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("dly_sum_qf").eqNullSafe("P")).alias("p"),
        F.count_if(F.col("dly_sum") == "").alias("empty"),
        F.count_if(h < 0).alias("neg"),
    )
    d = parse_iso_date(F.col("obs_date"))
    agg = per_text_date.groupBy("station").agg(
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count(d).alias("days"),
        F.sum(F.col("rows") - 1).alias("_rep"),
        F.sum("p").alias("flagged_p"),
        F.sum("empty").alias("empty"),
        F.sum("neg").alias("negative"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return agg.select(
        "station",
        "first_date",
        "last_date",
        "days",
        F.coalesce(span - F.col("days"), F.lit(0)).cast("bigint").alias("missing_days"),
        F.col("_rep").cast("bigint").alias("repeated_rows"),
        F.col("flagged_p").cast("bigint").alias("flagged_p"),
        F.col("empty").cast("bigint").alias("empty"),
        F.col("negative").cast("bigint").alias("negative"),
    )


def quartiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per station: exact n and mean, approximate quartiles of usable daily rain."""
    typed = typed_station_rain(_raw(spark, folder))
    usable = typed.where(F.col("inches").isNotNull() & (F.col("inches") >= 0))
    q = F.percentile_approx("inches", [0.25, 0.5, 0.75], accuracy)
    h = F.round(F.col("inches") * 100).cast("bigint")
    agg = usable.groupBy("station").agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("_h"), q.alias("_q"))
    return agg.select(
        "station",
        "n",
        (F.col("_h") / F.col("n") / F.lit(100.0)).alias("mean"),
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
    )


# Reference SQL: the streak study restated with self-joins on calendar
# offsets (history, next day, look-back for streaks) instead of windows.
_CLEAN_RAIN_SQL = f"""
WITH raw AS (
  SELECT station, name, dly_sum, dly_sum_qf, {sql_iso_date('obs_date')} AS d, {sql_int_plain('dly_sum')} AS v
  FROM station_rain
),
unnamed_first AS (
  SELECT r.station FROM raw r
  JOIN (SELECT station, min(d) AS d0 FROM raw WHERE d IS NOT NULL GROUP BY station) f
    ON f.station = r.station AND r.d = f.d0
  WHERE r.name IS NULL GROUP BY r.station
),
clean AS (
  SELECT station, d, max(v) AS h FROM raw
  WHERE d IS NOT NULL AND {{range}} AND v >= 0 AND dly_sum_qf IS DISTINCT FROM 'P'
    AND station NOT IN (SELECT station FROM unnamed_first)
  GROUP BY station, d
),
gate AS (
  SELECT station FROM clean GROUP BY station
  HAVING round_even(sum(h) * 100 / count(*), 0) / 10000.0 BETWEEN 0 AND 99
),
days AS (SELECT c.station, c.d, c.h FROM clean c JOIN gate USING (station))
"""

_QUALIFYING_SQL = _CLEAN_RAIN_SQL.replace("{range}", "d BETWEEN DATE '2000-01-01' AND DATE '2022-01-01'") + """,
history AS (
  SELECT a.station, a.d FROM days a
  JOIN days b ON b.station = a.station AND b.d BETWEEN a.d - 9 AND a.d - 1
  GROUP BY a.station, a.d HAVING count(*) = 9
),
qual AS (
  SELECT a.station, a.d, a.h, n.h AS next_h FROM days a
  JOIN history USING (station, d)
  JOIN days n ON n.station = a.station AND n.d = a.d + 1
),
feat AS (
  SELECT q.station, q.d, q.h, q.next_h,
    CASE WHEN q.h >= 50 THEN 'wet' WHEN q.h <= 5 THEN 'dry' END AS kind,
    CASE WHEN q.h >= 50 THEN coalesce(min(q.d - b.d) FILTER (WHERE b.h < 50), 10)
         WHEN q.h <= 5 THEN coalesce(min(q.d - b.d) FILTER (WHERE b.h > 5 AND b.d >= q.d - 6), 7) END AS streak
  FROM qual q JOIN days b ON b.station = q.station AND b.d BETWEEN q.d - 9 AND q.d
  GROUP BY q.station, q.d, q.h, q.next_h
)
"""

RAIN_STREAK_OUTCOMES_SQL = _QUALIFYING_SQL + """
, agg AS (
  SELECT kind, streak, count(*) AS days, sum(next_h) AS sum_next,
    count(*) FILTER (WHERE (kind = 'wet' AND next_h >= 50) OR (kind = 'dry' AND next_h <= 5)) AS cont
  FROM feat WHERE kind IS NOT NULL GROUP BY kind, streak
),
grid AS (
  SELECT 'wet' AS kind, CAST(range AS INTEGER) AS streak FROM range(1, 11)
  UNION ALL SELECT 'dry', CAST(range AS INTEGER) FROM range(1, 8)
)
SELECT g.kind, g.streak, CAST(coalesce(a.days, 0) AS BIGINT) AS days,
  round_even(a.sum_next / a.days, 0) / 100.0 AS mean_next,
  round_even(a.cont * 1000 / CAST(a.days AS DOUBLE), 0) / 10.0 AS pct_continues
FROM grid g LEFT JOIN agg a USING (kind, streak)
"""

RAIN_STREAK_OUTCOMES_BY_SEASON_SQL = _QUALIFYING_SQL + """
, agg AS (
  SELECT CASE WHEN month(d) IN (12, 1, 2) THEN 'winter' WHEN month(d) IN (3, 4, 5) THEN 'spring'
              WHEN month(d) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
    kind, streak, count(*) AS days, sum(next_h) AS sum_next,
    count(*) FILTER (WHERE (kind = 'wet' AND next_h >= 50) OR (kind = 'dry' AND next_h <= 5)) AS cont
  FROM feat WHERE kind IS NOT NULL GROUP BY ALL
),
grid AS (
  SELECT unnest(['winter', 'spring', 'summer', 'autumn']) AS season, kind, streak FROM (
    SELECT 'wet' AS kind, CAST(range AS INTEGER) AS streak FROM range(1, 11)
    UNION ALL SELECT 'dry', CAST(range AS INTEGER) FROM range(1, 8)
  )
)
SELECT g.season, g.kind, g.streak, CAST(coalesce(a.days, 0) AS BIGINT) AS days,
  round_even(a.sum_next / a.days, 0) / 100.0 AS mean_next,
  round_even(a.cont * 1000 / CAST(a.days AS DOUBLE), 0) / 10.0 AS pct_continues
FROM grid g LEFT JOIN agg a USING (season, kind, streak)
"""

RAIN_STATION_SUMMARY_SQL = _QUALIFYING_SQL + """
SELECT CAST(count(DISTINCT station) AS BIGINT) AS entities, CAST(count(*) AS BIGINT) AS days,
  round_even(sum(h) / CAST(NULLIF(count(*), 0) AS DOUBLE), 0) / 100.0 AS mean,
  round_even(count(*) FILTER (WHERE h >= 50) * 1000 / CAST(NULLIF(count(*), 0) AS DOUBLE), 0) / 10.0 AS pct_high,
  round_even(count(*) FILTER (WHERE h <= 5) * 1000 / CAST(NULLIF(count(*), 0) AS DOUBLE), 0) / 10.0 AS pct_low
FROM feat
"""

RAIN_STATION_MANIFEST_SQL = _QUALIFYING_SQL + """
SELECT DISTINCT station, station || '.csv' AS file_name FROM feat
"""

_ALL_DAYS_SQL = _CLEAN_RAIN_SQL.replace("{range}", "TRUE")

RAIN_SPELL_LENGTHS_SQL = _ALL_DAYS_SQL + """,
marked AS (
  SELECT station, d, CASE WHEN h >= 50 THEN 'wet' WHEN h <= 5 THEN 'dry' END AS kind FROM days
),
islands AS (
  SELECT station, kind, d - CAST(row_number() OVER (PARTITION BY station, kind ORDER BY d) AS INTEGER) AS grp
  FROM marked WHERE kind IS NOT NULL
)
SELECT kind, CAST(len AS INTEGER) AS length, CAST(count(*) AS BIGINT) AS spells
FROM (SELECT station, kind, grp, count(*) AS len FROM islands GROUP BY station, kind, grp)
GROUP BY kind, len
"""

RAIN_MARKOV_TRANSITION_SQL = _ALL_DAYS_SQL + """,
pairs AS (
  SELECT a.station, a.h >= 50 AS wet, n.h >= 50 AS next_wet
  FROM days a JOIN days n ON n.station = a.station AND n.d = a.d + 1
),
stations AS (SELECT DISTINCT station FROM days)
SELECT s.station, CAST(count(p.station) AS BIGINT) AS pairs,
  round_even(count(*) FILTER (WHERE p.wet AND p.next_wet) * 10000
    / CAST(NULLIF(count(*) FILTER (WHERE p.wet), 0) AS DOUBLE), 0) / 10000.0 AS p_wet_wet,
  round_even(count(*) FILTER (WHERE NOT p.wet AND p.next_wet) * 10000
    / CAST(NULLIF(count(*) FILTER (WHERE NOT p.wet), 0) AS DOUBLE), 0) / 10000.0 AS p_dry_wet
FROM stations s LEFT JOIN pairs p USING (station)
GROUP BY s.station
"""

LOAD_STATION_RAIN_SQL = f"""
SELECT station, d AS obs_date, max(name) AS name, max(inches) AS inches, max(dly_sum_qf) AS flag
FROM (
  SELECT station, name, dly_sum_qf, {sql_iso_date('obs_date')} AS d, {sql_int_plain('dly_sum')} / 100.0 AS inches
  FROM station_rain
)
WHERE d IS NOT NULL
GROUP BY station, d
"""

RAIN_MONTHLY_TOTALS_SQL = f"""
WITH typed AS ({LOAD_STATION_RAIN_SQL})
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS days, CAST(count(*) FILTER (WHERE inches >= 0.01) AS BIGINT) AS wet_days,
  sum(CAST(round(inches * 100) AS BIGINT)) / 100.0 AS total_inches
FROM typed
WHERE flag IS DISTINCT FROM 'P' AND inches IS NOT NULL AND inches >= 0
GROUP BY station, year(obs_date), month(obs_date)
"""

RAIN_WET_DAY_CLIMATOLOGY_SQL = f"""
WITH typed AS ({LOAD_STATION_RAIN_SQL}),
u AS (
  SELECT station, obs_date, CAST(round(inches * 100) AS BIGINT) AS h FROM typed
  WHERE flag IS DISTINCT FROM 'P' AND inches IS NOT NULL AND inches >= 0
)
SELECT station, CAST(month(obs_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS days,
  round_even(count(*) FILTER (WHERE h >= 50) * 1000 / CAST(count(*) AS DOUBLE), 0) / 10.0 AS pct_wet,
  round_even(count(*) FILTER (WHERE h <= 5) * 1000 / CAST(count(*) AS DOUBLE), 0) / 10.0 AS pct_dry,
  round_even(sum(h) / CAST(count(*) AS DOUBLE), 0) / 100.0 AS mean_inches
FROM u GROUP BY station, month(obs_date)
"""

RAIN_ANNUAL_MAXIMA_SQL = f"""
WITH typed AS ({LOAD_STATION_RAIN_SQL}),
u AS (
  SELECT station, obs_date, CAST(round(inches * 100) AS BIGINT) AS h FROM typed
  WHERE flag IS DISTINCT FROM 'P' AND inches IS NOT NULL AND inches >= 0
),
y AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS days, max(h) AS max_h FROM u GROUP BY ALL),
m AS (
  SELECT y.station, y.year, y.days, y.max_h, min(u.obs_date) AS max_date
  FROM y JOIN u ON u.station = y.station AND year(u.obs_date) = y.year AND u.h = y.max_h
  GROUP BY ALL
),
r AS (
  SELECT *, rank() OVER (PARTITION BY station ORDER BY max_h DESC) AS rk, count(*) OVER (PARTITION BY station) AS years
  FROM m
)
SELECT station, year, CAST(days AS BIGINT) AS days, max_h / 100.0 AS max_inches, max_date, CAST(rk AS INTEGER) AS rank,
  CAST(years AS BIGINT) AS years, round_even((years + 1) * 100 / CAST(rk AS DOUBLE), 0) / 100.0 AS return_period_years
FROM r
"""

STATION_COVERAGE_AUDIT_SQL = f"""
WITH raw AS (
  SELECT station, obs_date, {sql_iso_date('obs_date')} AS d, dly_sum, dly_sum_qf, {sql_int_plain('dly_sum')} AS v
  FROM station_rain
)
SELECT station, min(d) AS first_date, max(d) AS last_date, CAST(count(DISTINCT d) AS BIGINT) AS days,
  CAST(coalesce(max(d) - min(d) + 1 - count(DISTINCT d), 0) AS BIGINT) AS missing_days,
  CAST(count(*) - count(DISTINCT obs_date) AS BIGINT) AS repeated_rows,
  CAST(count(*) FILTER (WHERE dly_sum_qf = 'P') AS BIGINT) AS flagged_p,
  CAST(count(*) FILTER (WHERE dly_sum = '') AS BIGINT) AS empty,
  CAST(count(*) FILTER (WHERE v < 0) AS BIGINT) AS negative
FROM raw GROUP BY station
"""

RAIN_STATION_ROW_AUDIT_SQL = _QUALIFYING_SQL + """,
raw_counts AS (SELECT station, count(*) AS raw_rows FROM raw GROUP BY station),
in_range AS (
  SELECT station, count(DISTINCT d) AS clean_rows, round_even(sum(h) * 100 / count(*), 0) / 10000.0 AS mean4
  FROM (
    SELECT station, d, max(v) AS h FROM raw
    WHERE d BETWEEN DATE '2000-01-01' AND DATE '2022-01-01' AND v >= 0 AND dly_sum_qf IS DISTINCT FROM 'P'
    GROUP BY station, d
  ) GROUP BY station
),
qualifying AS (SELECT station, count(*) AS n FROM feat GROUP BY station)
SELECT r.station, CAST(r.raw_rows AS BIGINT) AS raw_rows, CAST(coalesce(c.clean_rows, 0) AS BIGINT) AS clean_rows,
  CAST(coalesce(q.n, 0) AS BIGINT) AS qualifying,
  CASE WHEN u.station IS NOT NULL THEN 'no_name'
       WHEN c.mean4 IS NULL OR NOT (c.mean4 BETWEEN 0 AND 99) THEN 'mean_out_of_range'
       ELSE 'kept' END AS status
FROM raw_counts r
LEFT JOIN in_range c USING (station)
LEFT JOIN qualifying q USING (station)
LEFT JOIN unnamed_first u USING (station)
"""
