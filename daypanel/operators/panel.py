"""Lagged exposure and outcome panels from cumulative counters.

Periods are data, not a loop: a small table of period edges (one row per
period, built from the parameters) is joined to each fact table on the
snapshot dates, and one grouped aggregate per fact table pivots the
snapshots into columns.  The plan has the same shape for 1 or 100 periods,
and each fact table is scanned once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.functions.numeric import ratio_rounded


def period_edges(spark: SparkSession, start: dt.date, length: int, count: int, lag: int | list[int]) -> DataFrame:
    """One row per period: start_date, end_date and the lagged exposure dates.

    With a list of lags, one row per period and ``lag_days``.
    """
    i = F.col("id").cast("int")
    several = isinstance(lag, list)
    days = F.explode(F.array(*map(F.lit, lag))) if several else F.lit(lag)
    return spark.range(count).select(
        F.date_add(F.lit(start), i * length).alias("start_date"),
        F.date_add(F.lit(start), (i + 1) * length).alias("end_date"),
        days.alias("lag_days"),
    ).select(
        "start_date",
        "end_date",
        F.date_sub("start_date", F.col("lag_days")).alias("vax_start"),
        F.date_sub("end_date", F.col("lag_days")).alias("vax_end"),
        *(["lag_days"] if several else []),
    )


def snapshot_pairs(
    facts: DataFrame,
    edges: DataFrame,
    key: str,
    date_col: str,
    first_edge: str,
    second_edge: str,
    values: dict[str, str],
    carry: dict[str, Column] | None = None,
    by: tuple[str, ...] = ("start_date",),
) -> DataFrame:
    """Per key and period (``by`` names what tells rows of ``edges`` apart): the largest value of each column on each of the two edge dates.

    ``values`` maps a value column to an output prefix; outputs are
    ``<prefix>_start`` and ``<prefix>_end``.  ``carry`` adds further
    aggregates over the matched rows.  The edges table has one row per
    period, so it is broadcast.
    """
    roles = F.array(
        F.struct(F.lit("start").alias("role"), F.col(first_edge).alias("edge")),
        F.struct(F.lit("end").alias("role"), F.col(second_edge).alias("edge")),
    )
    long_edges = edges.select(*by, F.explode(roles).alias("_e")).select(*by, "_e.role", "_e.edge")
    matched = facts.join(F.broadcast(long_edges), F.col(date_col) == F.col("edge"), "inner")
    aggs = []
    for v, prefix in values.items():
        aggs.append(F.max(F.when(F.col("role") == "start", F.col(v))).alias(f"{prefix}_start"))
        aggs.append(F.max(F.when(F.col("role") == "end", F.col(v))).alias(f"{prefix}_end"))
    for name, agg in (carry or {}).items():
        aggs.append(agg.alias(name))
    return matched.groupBy(key, *by).agg(*aggs)


def mortality_panel(
    deaths: DataFrame,
    vax: DataFrame,
    population: DataFrame,
    edges: DataFrame,
    lower_bounds: bool = True,
) -> DataFrame:
    """Deaths in each period against vaccination read at the lagged edges, per capita.

    deaths: (fips, d, deaths); vax: (fips, d, full, one, label);
    population: (fips, population).  A county-period needs all four
    snapshots and a population above 0; negative death changes are dropped.
    Exposures are the midpoint of the two lagged readings per 100 people, and
    deaths are per 100,000, all rounded half to even to 1 place before the
    bounds are applied (exposures at most 100, and with ``lower_bounds`` also
    at least 0, deaths at least 0).  Edges with several lags give a panel for
    each, told apart by ``lag_days``; each table is still read once.
    """
    lags = ["lag_days"] if "lag_days" in edges.columns else []
    periods = edges.dropDuplicates(["start_date"]) if lags else edges
    d = snapshot_pairs(deaths, periods, "fips", "d", "start_date", "end_date", {"deaths": "deaths"})
    v = snapshot_pairs(
        vax, edges, "fips", "d", "vax_start", "vax_end", {"full": "full", "one": "one"}, {"label": F.max("label")}, ("start_date", *lags)
    )
    ends = periods.select("start_date", "end_date")
    joined = (
        d.join(v, ["fips", "start_date"], "inner")
        .join(population.where(F.col("population") > 0), "fips", "inner")
        .join(F.broadcast(ends), "start_date", "inner")
    )
    complete = joined.where(
        F.col("deaths_start").isNotNull()
        & F.col("deaths_end").isNotNull()
        & F.col("full_start").isNotNull()
        & F.col("full_end").isNotNull()
        & F.col("one_start").isNotNull()
        & F.col("one_end").isNotNull()
    )
    out = complete.select(
        *lags,
        "fips",
        "label",
        "start_date",
        "end_date",
        F.col("deaths_start").alias("start_deaths"),
        F.col("deaths_end").alias("end_deaths"),
        (F.col("deaths_end") - F.col("deaths_start")).alias("deaths"),
        "population",
        ratio_rounded(F.col("full_start") + F.col("full_end"), "population", 50, 1).alias("full_vax_per_100"),
        ratio_rounded(F.col("one_start") + F.col("one_end"), "population", 50, 1).alias("one_plus_vax_per_100"),
    ).where(F.col("deaths") >= 0)
    out = out.withColumn("deaths_per_100k", ratio_rounded("deaths", "population", 100_000, 1))
    keep = (F.col("full_vax_per_100") <= 100) & (F.col("one_plus_vax_per_100") <= 100)
    if lower_bounds:
        keep = keep & (F.col("full_vax_per_100") >= 0) & (F.col("one_plus_vax_per_100") >= 0) & (F.col("deaths_per_100k") >= 0)
    return out.where(keep)
