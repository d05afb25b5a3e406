"""How epidemics move: reproduction numbers by country, and county totals repaired so that they never fall."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypanel.operators import clean
from daypanel.plans import cases
from daypanel.sources.tables import read_table

#: Share of the cases that follow from a case 1, 2, ... days after it.
ONWARD = (0.05, 0.15, 0.20, 0.20, 0.15, 0.10, 0.07, 0.04, 0.03, 0.01)
WEEK = 7
REPAIRED = "fips string, obs_date date, reported boolean, cases double, deaths double"


def reproduction_numbers(daily: DataFrame, weights: tuple[float, ...] = ONWARD) -> DataFrame:
    """Per country and calendar day: cases of the last seven days, and how many each earlier case led to.

    ``daily``: (country, confirmed_date, n).  The cases of a day press on the
    days after it by ``weights``; ``r`` is the cases of seven days over the
    pressure on them, NULL without any.  Each day with cases is spread over the
    days that it counts for, so a gap in a country's dates needs no rows.
    """
    day = F.unix_date("confirmed_date")
    span = daily.groupBy("country").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    # What n cases add to the sums over seven days that end k days later.
    reach = len(weights) + WEEK
    onward = [sum(weights[j - 1] for j in range(max(1, k - WEEK + 1), min(k, len(weights)) + 1)) for k in range(reach)]
    effects = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(int(k < WEEK)).alias("own"), F.lit(float(w)).alias("press")) for k, w in enumerate(onward)])
    spread = daily.select("country", day.alias("day"), "n", F.inline(effects))
    spread = spread.select("country", (F.col("day") + F.col("k")).alias("day"), (F.col("n") * F.col("own")).alias("own"), (F.col("n") * F.col("press")).alias("press"))
    every = span.select("country", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).cast("bigint").alias("own"), F.lit(0.0).alias("press"))
    sums = spread.unionByName(every).groupBy("country", "day").agg(F.sum("own").alias("own"), F.sum("press").alias("press"))
    # Days after the last one have effects but no row of their own.
    inside = sums.join(span, "country").where(F.col("day") <= F.col("last"))
    r = F.when(F.col("press") > 0, F.col("own") / F.col("press"))
    return inside.select("country", F.date_from_unix_date("day").alias("obs_date"), F.col("own").alias("cases_7d"), r.alias("r"))


def country_reproduction_number(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and day, how many new cases each earlier case led to."""
    return reproduction_numbers(cases.daily_counts(spark, folder).select("country", "confirmed_date", "n"))


def never_falling(totals: np.ndarray) -> np.ndarray:
    """The series closest to ``totals`` by squared differences among those that never fall.

    Neighbouring values that fall are pooled into their mean, until none does.
    """
    sums, sizes = [], []
    for total in totals.tolist():
        sums.append(total)
        sizes.append(1)
        while len(sums) > 1 and sums[-2] * sizes[-1] > sums[-1] * sizes[-2]:
            last, size = sums.pop(), sizes.pop()
            sums[-1] += last
            sizes[-1] += size
    return np.repeat([s / n for s, n in zip(sums, sizes, strict=True)], sizes)


def repaired_counts(keyed: DataFrame) -> DataFrame:
    """Daily totals per county code that never fall, with missing days on a straight line.

    ``keyed``: one row (fips, obs_date, cases, deaths) for each code and date,
    so a county is a series of one row a day at most.
    """

    def repair(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("obs_date", ignore_index=True)
        at = pd.to_datetime(series["obs_date"]).to_numpy().astype("datetime64[D]")
        days = np.arange(at[0], at[-1] + 1)
        place, known = (days - at[0]).astype(int), (at - at[0]).astype(int)
        out = {c: np.interp(place, known, never_falling(series[c].to_numpy())) for c in ("cases", "deaths")}
        return pd.DataFrame({"fips": series["fips"].iloc[0], "obs_date": days.astype(object), "reported": np.isin(place, known), **out})

    return keyed.groupBy("fips").applyInPandas(repair, REPAIRED)


def county_counts_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative county counts made fit for charts of daily changes."""
    typed = clean.typed_counts(read_table(spark, folder, "county_counts")).where(F.col("fips").isNotNull())
    return repaired_counts(typed.groupBy("fips", "obs_date").agg(F.max("cases").alias("cases"), F.max("deaths").alias("deaths")))
