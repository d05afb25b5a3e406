"""The log of falling totals, by hand and against reference SQL."""

from __future__ import annotations

import datetime as dt

import numpy as np

from compare import assert_same_rows
from conftest import duck_for
from daypanel.operators import clean
from daypanel.plans import revisions


def test_each_fall_knows_when_its_level_is_back():
    #                 0   1  2  3  4   5  6   7
    totals = np.array([10, 7, 8, 5, 8, 10, 9, 12])
    at, regained = revisions.falls(totals)
    assert dict(zip(at, regained, strict=True)) == {1: 5, 3: 4, 6: 7}
    assert revisions.falls(np.array([5, 4, 3, 3])) == ([1, 2], [-1, -1])
    assert revisions.falls(np.array([], int)) == ([], [])


def test_log_by_hand(spark):
    # Made-up totals: out of order, a gap in the dates, a repeated row, and a country called NA.
    rows = [("NA", "x", "2021-01-09", 12, 1), ("NA", "x", "2021-01-01", 10, 1), ("NA", "x", "2021-01-02", 7, 1), ("NA", "x", "2021-01-02", 7, 1), ("NA", "x", "soon", 0, 0)]
    rows += [("B", "x", "2021-01-01", 3, 2), ("B", "x", "2021-01-02", 3, 0)]
    raw = spark.createDataFrame(rows, "country_code string, country string, date_reported string, cumulative_cases bigint, cumulative_deaths bigint")
    got = sorted(map(tuple, revisions.revision_log(clean.official_totals(raw)).collect()))
    day = dt.date(2021, 1, 2)
    assert got == [("B", "deaths", day, 2, 0, 2, None, None), ("NA", "cases", day, 10, 7, 3, dt.date(2021, 1, 9), 7)]


def test_log_of_whole_tables(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        assert assert_same_rows(revisions.official_revision_log(spark, folder), duck_for(folder), revisions.OFFICIAL_REVISION_LOG_SQL)
