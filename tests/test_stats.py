"""Histograms and profiles against NumPy and pandas on hand-made values."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd

from daypanel.operators import stats


def test_histogram_matches_numpy_including_edges(spark):
    values = [0.0, 0.1, 0.3, 0.7, 1.0, 1.0, 2.2, 3.0, 2.9999, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = stats.histogram(df, "v", 10).orderBy("bin").collect()
    counts, edges = np.histogram([v for v in values if v is not None], bins=10)
    assert [r.n for r in got] == list(counts)
    assert np.allclose([r.lower for r in got], edges[:-1]) and np.isclose(got[-1].upper, edges[-1])


def test_histogram_constant_column_widens(spark):
    df = spark.createDataFrame([(4.0,), (4.0,)], "v double")
    got = stats.histogram(df, "v", 10).orderBy("bin").collect()
    counts, edges = np.histogram([4.0, 4.0], bins=10)
    assert [r.n for r in got] == list(counts)
    assert np.isclose(got[0].lower, edges[0]) and np.isclose(got[-1].upper, edges[-1])


def test_fixed_range_ignores_outside_values(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 20.0, 199.9, 200.0, 250.0]], "v double")
    got = stats.histogram(df, "v", 10, 0.0, 200.0).orderBy("bin").collect()
    assert [r.n for r in got] == [1, 1, 0, 0, 0, 0, 0, 0, 0, 2]
    assert got[1].lower == 20.0 and got[9].upper == 200.0


def test_numeric_profile_matches_pandas(spark):
    vals = [1.0, 2.0, 3.0, 4.0, None, 10.5]
    df = spark.createDataFrame([(v, None) for v in vals], "a double, b double")
    rows = {r.column: r for r in stats.numeric_profile(df, ["a", "b"]).collect()}
    d = pd.Series([v for v in vals if v is not None]).describe()
    a = rows["a"]
    assert a.n == 5 and np.isclose(a.mean, d["mean"]) and np.isclose(a.sd, d["std"])
    assert np.allclose([a.q25, a.q50, a.q75], [d["25%"], d["50%"], d["75%"]])
    b = rows["b"]
    assert b.n == 0 and b.mean is None and b.sd is None and b.q50 is None


def test_pearson_complete_pairs_only(spark):
    rows = [(1.0, 2.0), (2.0, 4.1), (3.0, 6.2), (None, 100.0), (4.0, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    r = stats.pearson(df, "x", "y").collect()[0]
    want = pd.DataFrame(rows, columns=["x", "y"]).dropna().corr().loc["x", "y"]
    assert r.n == 3 and abs(r.rho - round(want, 3)) < 1e-12


def test_income_tiers_match_brute_force_with_ties_and_nulls(spark):
    import random

    from daypanel.plans import counties

    rng = random.Random(11)
    # Made-up county rates: repeated incomes, missing incomes and missing rates.
    rows = []
    for i in range(230):
        income = rng.choice([None, 30000, 30000, 41000, rng.randint(20000, 90000)])
        cases = None if i % 17 == 0 else round(rng.uniform(0, 900), 1)
        rows.append((f"S{i % 4}", f"C{i}", income, cases, round(rng.uniform(0, 30), 1)))
    rates = spark.createDataFrame(rows, "state string, county string, annual_income long, cases_per_100k double, deaths_per_100k double")
    got = {r.tier: tuple(r)[1:] for r in counties.income_tiers(rates, 5).collect()}
    known = [r for r in rows if r[2] is not None]
    total = len(known)
    expected = {}
    for r in known:
        tier = 1 + 5 * sum(1 for o in known if o[2] < r[2]) // total
        expected.setdefault(tier, []).append(r)
    assert set(got) == set(expected)

    def mean_tenths(values):
        vals = [round(v * 10) for v in values if v is not None]
        return round(Fraction(sum(vals), len(vals))) / 10.0 if vals else None

    for tier, members in expected.items():
        incomes = [m[2] for m in members]
        want = (len(members), min(incomes), max(incomes), mean_tenths([m[3] for m in members]), mean_tenths([m[4] for m in members]))
        assert got[tier] == want


def test_state_rollup_pools_counties_by_population(spark):
    import datetime as dt

    from daypanel.plans import vaccine

    # Made-up panel rows: two states, several counties each, one period.
    start = dt.date(2021, 7, 1)
    rows = [
        ("01001", "AA-ONE", start, 1000, 10, 40.1, 50.2),
        ("01003", "AA-TWO", start, 3000, 45, 60.3, 70.0),
        ("01005", "AA-THREE", start, 500, 0, 20.0, 30.5),
        ("02001", "BB-ONE", start, 2000, 7, 55.5, 66.6),
    ]
    panel = spark.createDataFrame(
        rows, "fips string, label string, start_date date, population long, deaths long, full_vax_per_100 double, one_plus_vax_per_100 double"
    )
    got = {r.state_fips: r for r in vaccine.state_rollup(panel).collect()}
    for code in ("01", "02"):
        part = [r for r in rows if r[0].startswith(code)]
        pop = sum(r[3] for r in part)
        deaths = sum(r[4] for r in part)
        full = round(Fraction(sum(round(r[5] * 10) * r[3] for r in part), pop)) / 10.0
        one = round(Fraction(sum(round(r[6] * 10) * r[3] for r in part), pop)) / 10.0
        rate = round(Fraction(deaths * 1_000_000, pop)) / 10.0
        row = got[code]
        assert (row.state, row.counties, row.population, row.deaths) == (part[0][1][:2], len(part), pop, deaths)
        assert (row.full_vax_per_100, row.one_plus_vax_per_100, row.deaths_per_100k) == (full, one, rate)


def test_rate_trend_matches_least_squares_per_period(spark):
    import datetime as dt

    from daypanel.plans import vaccine

    # Made-up weekly rates: two counties, dates on both sides of period edges, a missing rate.
    start = dt.date(2021, 3, 1)
    rows = []
    rnd = np.random.default_rng(4)
    for fips in ("01001", "02003"):
        for offset in range(-5, 70, 3):
            d = start + dt.timedelta(days=offset)
            rate = None if offset == 13 else float(np.round(rnd.uniform(0, 50), 1))
            rows.append((fips, d, rate))
    weekly = spark.createDataFrame(rows, "fips string, obs_date date, deaths_7d_per_100k double")
    got = {(r.fips, r.start_date): r for r in vaccine.rate_trend(weekly, start, 30, 2).collect()}
    want = {}
    for fips, d, rate in rows:
        offset = (d - start).days
        if not 0 <= offset < 60:
            continue
        period_start = start + dt.timedelta(days=30 * (offset // 30))
        want.setdefault((fips, period_start), []).append(((d - period_start).days, rate))
    assert set(got) == set(want)
    for key, points in want.items():
        xs = np.array([x for x, y in points if y is not None], dtype=float)
        ys = np.array([y for x, y in points if y is not None], dtype=float)
        slope = np.polyfit(xs, ys, 1)[0]
        row = got[key]
        assert row.points == len(ys)
        assert row.end_date == key[1] + dt.timedelta(days=30)
        assert abs(row.slope_per_day - slope) <= 0.5e-4 + 1e-9
        assert row.mean_deaths_7d_per_100k == round(Fraction(int(round(sum(ys) * 10)), len(ys)) * 1000) / 10000.0


def test_wave_peaks_take_plateaus_once_and_skip_missing_rates(spark):
    import datetime as dt

    from daypanel.plans import counties

    # Made-up weekly rates for one county: a plateau, a later lower peak, a gap and a missing rate.
    d0 = dt.date(2021, 1, 1)
    series_rows = [(0, 1.0), (7, 5.0), (14, 5.0), (21, 2.0), (60, 3.0), (67, None), (74, 0.0), (120, 0.0)]
    rows = [("01001", d0 + dt.timedelta(days=o), r) for o, r in series_rows]
    weekly = spark.createDataFrame(rows, "fips string, obs_date date, deaths_7d_per_100k double")
    got = [tuple(r) for r in counties.wave_peaks(weekly).orderBy("peak").collect()]
    assert got == [("01001", 1, d0 + dt.timedelta(days=7), 5.0), ("01001", 2, d0 + dt.timedelta(days=60), 3.0)]
