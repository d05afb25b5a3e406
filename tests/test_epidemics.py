"""Reproduction numbers, repaired counts and changes of coverage, by hand and against plain Python."""

from __future__ import annotations

import datetime as dt
from itertools import pairwise

import numpy as np
import pytest

from daypanel.plans import epidemics, survey, vaccine

DAY = dt.date(2021, 1, 1)


def test_reproduction_numbers_by_definition(spark):
    draw = np.random.default_rng(6)
    counts = {c: {int(d): int(draw.integers(1, 50)) for d in draw.choice(60, size, replace=False)} for c, size in (("NA", 25), ("B", 2))} | {"steady": dict.fromkeys(range(30), 7)}
    rows = [(c, DAY + dt.timedelta(d), n) for c, own in counts.items() for d, n in own.items()]
    found = epidemics.reproduction_numbers(spark.createDataFrame(rows, "country string, confirmed_date date, n bigint")).collect()
    got = {(r["country"], (r["obs_date"] - DAY).days): (r["cases_7d"], r["r"]) for r in found}
    assert len(found) == len(got) == sum(max(own) - min(own) + 1 for own in counts.values())
    for (country, day), (cases, r) in got.items():
        own = counts[country]
        press = sum(w * own.get(d - k, 0) for d in range(day - 6, day + 1) for k, w in enumerate(epidemics.ONWARD, 1))
        assert cases == sum(own.get(d, 0) for d in range(day - 6, day + 1))
        assert r == (pytest.approx(cases / press) if press else None)
    assert got["steady", 20][1] == pytest.approx(1)


def test_repaired_totals_are_the_closest_that_never_fall():
    assert epidemics.never_falling(np.array([1, 5, 3, 4, 9])).tolist() == [1, 4, 4, 4, 9]
    assert epidemics.never_falling(np.array([3, 2, 1])).tolist() == [2, 2, 2]
    draw = np.random.default_rng(7)
    for _ in range(50):
        totals = draw.integers(0, 30, 12)
        fit = epidemics.never_falling(totals)
        assert all(a <= b for a, b in pairwise(fit)) and fit.sum() == pytest.approx(totals.sum())
        # No other series that never falls comes closer.
        for _ in range(40):
            other = np.sort(fit + draw.normal(0, 1, 12))
            assert ((fit - totals) ** 2).sum() <= ((other - totals) ** 2).sum() + 1e-9


def test_missing_days_lie_on_a_line(spark):
    rows = [("01", DAY, 10, 4), ("01", DAY + dt.timedelta(4), 20, 2), ("1", DAY, 1, 0)]
    got = sorted(map(tuple, epidemics.repaired_counts(spark.createDataFrame(rows, "fips string, obs_date date, cases bigint, deaths bigint")).collect()))
    assert got == [("01", DAY + dt.timedelta(i), i in (0, 4), 10 + 2.5 * i, 3.0) for i in range(5)] + [("1", DAY, True, 1.0, 0.0)]


def test_repair_of_whole_tables_keeps_sums(spark, mid_dir):
    found = epidemics.county_counts_repair(spark, mid_dir).toPandas().sort_values(["fips", "obs_date"])
    assert len(found) and (found.groupby("fips")["cases"].diff().dropna() >= -1e-9).all()
    assert (found.groupby("fips")["obs_date"].count() == found.groupby("fips")["obs_date"].agg(lambda d: (max(d) - min(d)).days + 1)).all()


def test_changes_of_coverage_by_hand(spark):
    columns = "vaccine string, dose string, geography_type string, geography string, year_season string, dimension_type string, dimension string, coverage double, sample_size bigint"
    rows = [("Polio", None, "States/Local Areas", "Río", s, "Age", "35 Months", c, n) for s, c, n in (("2016", 80.0, 100), ("2016", 90.0, 300), ("2016-17", 60.0, 400), ("2017", 61.0, 400))]
    rows += [rows[0], ("Polio", "1", *rows[0][2:]), (*rows[0][:6], "19 Months", 1.0, 9), (*rows[0][:7], None, 9), (*rows[0][:7], 101.0, 9)]
    got = {r["year_season"]: r for r in survey.coverage_changes(spark.createDataFrame(rows, columns)).collect()}
    assert got.keys() == {"2016-17", "2017"}
    first = got["2016-17"]
    assert (first["previous_season"], first["previous_coverage"], first["sample_size"], first["verdict"]) == ("2016", 87.5, 400, "fall")
    assert first["std_error"] == pytest.approx((60 * 40 / 400 + 87.5 * 12.5 / 400) ** 0.5)
    assert got["2017"]["verdict"] == "none"


def test_within_county_slope_is_that_of_all_constants(spark):
    draw = np.random.default_rng(9)
    # Some counties miss periods, and one has a single one.
    cells = [(c, p) for c in range(8) for p in range(5) if draw.random() < 0.8 and (c or not p)]
    x, noise = draw.normal(50, 9, len(cells)), draw.normal(0, 3, len(cells))
    y = np.array([10 * c - 4 * p for c, p in cells]) - 0.7 * x + noise
    rows = [(f"{c:05}", DAY + dt.timedelta(30 * p), float(a), float(b)) for (c, p), a, b in zip(cells, x, y, strict=True)]
    got = vaccine.within_effect(spark.createDataFrame(rows, "fips string, start_date date, v double, deaths_per_100k double"), "v")
    constants = np.array([[float(c == i) for i in range(8)] + [float(p == i) for i in range(5)] for c, p in cells])
    left = x - constants @ np.linalg.lstsq(constants, x, rcond=None)[0]
    full = np.column_stack([constants, x])
    error = y - full @ np.linalg.lstsq(full, y, rcond=None)[0]
    scores = [sum(v * e for (c, _), v, e in zip(cells, left, error, strict=True) if c == i) for i in range(8)]
    assert got[:2] == (len(cells), len({c for c, _ in cells}))
    assert got[2] == pytest.approx(left @ y / (left @ left)) and got[3] == pytest.approx(np.linalg.norm(scores) / (left @ left))
    same = spark.createDataFrame([(f, d, 1.0, b) for f, d, _, b in rows], "fips string, start_date date, v double, deaths_per_100k double")
    assert vaccine.within_effect(same, "v")[2:] == (None, None)
