"""Downward revisions of cumulative official totals.

A cumulative total should never fall.  Where it does, earlier counts were
withdrawn; the log says by how much and how long the series took to come back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypanel.operators import clean
from daypanel.sources.tables import read_table

MEASURES = {"cases": "cumulative_cases", "deaths": "cumulative_deaths"}
FALLS = "country_code string, measure string, date_reported date, level_before bigint, level_after bigint, regained_date date"


def falls(totals: np.ndarray) -> tuple[list[int], list[int]]:
    """Places where ``totals`` fall, and for each the next place that is back at the former level (-1: none).

    One pass: falls that are not made up for yet lie on a stack, the highest
    level at the bottom, so a new total settles those on top only.
    """
    at, regained, open_ = [], [], []
    for i in range(1, len(totals)):
        while open_ and totals[i] >= totals[at[open_[-1]] - 1]:
            regained[open_.pop()] = i
        if totals[i] < totals[i - 1]:
            open_.append(len(at))
            at.append(i)
            regained.append(-1)
    return at, regained


def revision_log(official: DataFrame) -> DataFrame:
    """One row for each fall of a total below that of the country's previous date.

    ``official``: typed totals.  Rows without a date or a total are left out;
    rows that share country and date count once, with the largest total.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(c).alias("total")) for m, c in MEASURES.items()])
    long = official.select("country_code", "date_reported", F.inline(pairs)).where(F.col("date_reported").isNotNull() & F.col("total").isNotNull())
    # A series has at most one row a day, whatever number of rows a country has.
    per_day = long.groupBy("country_code", "measure", "date_reported").agg(F.max("total").alias("total"))

    def log(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date_reported", ignore_index=True)
        totals, dates = series["total"].to_numpy(), series["date_reported"]
        at, regained = falls(totals)
        out = series.loc[at, ["country_code", "measure", "date_reported"]]
        back = pd.Series([dates[i] if i >= 0 else None for i in regained], out.index, dtype=object)
        return out.assign(level_before=totals[np.array(at, int) - 1], level_after=totals[np.array(at, int)], regained_date=back)

    found = per_day.groupBy("country_code", "measure").applyInPandas(log, FALLS)
    return found.select(
        "country_code", "measure", "date_reported", "level_before", "level_after", (F.col("level_before") - F.col("level_after")).alias("size"),
        "regained_date", F.datediff("regained_date", "date_reported").alias("days_to_regain"),
    )


def official_revision_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every downward revision of the official totals, and when each country was back at the earlier level."""
    return revision_log(clean.official_totals(read_table(spark, folder, "official_totals")))


OFFICIAL_REVISION_LOG_SQL = """
WITH t AS (
  SELECT country_code, measure, CAST(date_reported AS DATE) AS date_reported, max(total) AS total
  FROM (
    SELECT country_code, 'cases' AS measure, date_reported, cumulative_cases AS total FROM official_totals
    UNION ALL SELECT country_code, 'deaths', date_reported, cumulative_deaths FROM official_totals
  )
  WHERE total IS NOT NULL AND TRY_CAST(date_reported AS DATE) IS NOT NULL
  GROUP BY ALL
),
p AS (SELECT *, lag(total) OVER (PARTITION BY country_code, measure ORDER BY date_reported) AS level_before FROM t),
f AS (SELECT * FROM p WHERE total < level_before),
r AS (
  SELECT f.country_code, f.measure, f.date_reported, min(t.date_reported) AS regained_date
  FROM f JOIN t ON t.country_code = f.country_code AND t.measure = f.measure AND t.date_reported > f.date_reported AND t.total >= f.level_before
  GROUP BY ALL
)
SELECT f.country_code, f.measure, f.date_reported, f.level_before, f.total AS level_after, f.level_before - f.total AS size,
  r.regained_date, CAST(r.regained_date - f.date_reported AS INTEGER) AS days_to_regain
FROM f LEFT JOIN r USING (country_code, measure, date_reported)
"""
