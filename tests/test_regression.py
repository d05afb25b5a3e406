"""Least squares against numpy, the income-adjusted fits and the lag scan."""

from __future__ import annotations

import numpy as np
import pytest

from daypanel.operators import stats
from daypanel.plans import vaccine


def fitted(y: np.ndarray, *columns: np.ndarray) -> list[tuple[float, float]]:
    x = np.column_stack([np.ones(len(y)), *columns])
    found = np.linalg.lstsq(x, y, rcond=None)[0]
    left = y - x @ found
    return list(zip(found, np.sqrt(left @ left / (len(y) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x))), strict=True))


@pytest.mark.parametrize("shift", [0, 10**8])
def test_fit_is_numpys_whatever_is_added_to_a_column(spark, shift):
    draw = np.random.default_rng(4)
    a, b, noise = (np.round(draw.normal(0, 20, 60), 1) for _ in range(3))
    y = np.round(3 + 2 * a - b + noise, 1)
    rows = [(float(p), float(q) + shift, float(r)) for p, q, r in zip(a, b, y, strict=True)] + [(1.0, None, 1.0), (None, 2.0, 3.0)]
    found = stats.least_squares(spark.createDataFrame(rows, "a double, b double, y double"), "y", {"one": ["a"], "two": ["a", "b"]})
    got = {(r["model"], r["term"]): (r["coefficient"], r["std_error"]) for r in found.collect() if r["n"] == 60}
    one, two = fitted(y, a), fitted(y, a, b)
    assert got["one", "intercept"] == pytest.approx(one[0]) and got["one", "a"] == pytest.approx(one[1])
    assert got["two", "a"] == pytest.approx(two[1]) and got["two", "b"] == pytest.approx(two[2])
    assert got["two", "intercept"][0] == pytest.approx(two[0][0] - shift * two[2][0])


def test_no_fit_for_dependent_columns_or_few_rows(spark):
    rows = [(float(i), 2.0 * i + 1, float(i * i)) for i in range(9)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    found = stats.least_squares(df, "y", {"one": ["a"], "two": ["a", "b"]}).collect()
    assert [(r["model"], r["coefficient"] is None, r["std_error"] is None) for r in found] == [("one", False, False)] * 2 + [("two", True, True)] * 3
    for n in (0, 2):
        assert [(r["n"], r["coefficient"]) for r in stats.least_squares(df.limit(n), "y", {"one": ["a"]}).collect()] == [(n, None)] * 2


def test_income_adjusted_fits_over_whole_tables(spark, mid_dir):
    got = {(r["model"], r["term"]): tuple(r)[2:] for r in vaccine.mortality_income_adjusted(spark, mid_dir).collect()}
    panel = vaccine.vaccine_mortality_panel(spark, mid_dir).toPandas()
    census, income = (spark.read.parquet(f"{mid_dir}/{t}.parquet").toPandas() for t in ("census_population", "county_income"))
    census["fips"] = census["state"] + census["county"]
    income = income[income["annual_income"] != ""].drop_duplicates(["county", "state_name"])
    seen = panel.merge(census.drop(columns="county"), on="fips").merge(income, left_on=["ctyname", "stname"], right_on=["county", "state_name"])
    thousands = seen["annual_income"].str.replace(",", "").astype(float).to_numpy() / 1000
    y, x, n = seen["deaths_per_100k"].to_numpy(float), seen["full_vax_per_100"].to_numpy(float), len(seen)
    assert len(got) == 5 and all(v[0] == n for v in got.values())
    for model, columns, terms in (("vaccination", [x], 2), ("adjusted", [x, thousands], 3)):
        names = ["intercept", "full_vax_per_100", "income"][:terms]
        if n > terms:
            assert [got[model, t][1:] for t in names] == [pytest.approx(v) for v in fitted(y, *columns)]
        else:
            assert all(got[model, t][1:] == (None, None) for t in names)


def test_every_lag_is_a_panel_of_its_own(spark, mid_dir):
    scan = {(r["lag_days"], r["exposure"]): tuple(r)[2:] for r in vaccine.mortality_lag_scan(spark, mid_dir).collect()}
    assert len(scan) == 16
    for lag in (30, 0):
        alone = vaccine.spearman_by_exposure(vaccine.build_panel(spark, mid_dir, lag=lag)).collect()
        assert {r["exposure"]: tuple(r)[1:] for r in alone} == {e: scan[lag, e] for e in vaccine.EXPOSURES}
    # So long a lag that nobody was vaccinated yet.
    empty = vaccine.mortality_lag_scan(spark, mid_dir, (4000, 30)).collect()
    assert [tuple(r)[2:] for r in empty if r["lag_days"] == 4000] == [(0, 0, None)] * 2
    assert {r["exposure"]: tuple(r)[2:] for r in empty if r["lag_days"] == 30} == {e: scan[30, e] for e in vaccine.EXPOSURES}
