"""Jobs with other than their default parameters, and the filters that reach the Parquet reader."""

from __future__ import annotations

import datetime as dt
import re

from daypanel.plans import counties, rain, survey, temperature, vaccine
from daypanel.sources.tables import read_table


def pushed(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " ".join(re.findall(r"PushedFilters: (.*?), ReadSchema", plan))


def test_snapshot_dates_reach_the_scan(spark, small_dir):
    counts = read_table(spark, small_dir, "county_counts")
    snapshots = counties.preventable(counts, dt.date(2021, 4, 15), dt.date(2023, 3, 15), 0.646)
    assert "In(obs_date, [2021-04-15,2023-03-15])" in pushed(snapshots)
    panel = pushed(vaccine.build_panel(spark, small_dir))
    assert "In(obs_date, [2021-07-01,2021-12-28])" in panel
    assert "In(report_date, [" in panel and "06/01/2021" in panel and "6/1/2021" in panel
    monthly = pushed(vaccine.vaccine_mortality_panel_monthly(spark, small_dir))
    assert "In(obs_date, [" in monthly and "In(report_date, [" in monthly


def test_association_reads_a_stored_panel(spark, tmp_path):
    path = str(tmp_path / "panel")
    rows = [(float(i), float(9 - i), float(i * i)) for i in range(10)]
    spark.createDataFrame(rows, "full_vax_per_100 double, one_plus_vax_per_100 double, deaths_per_100k double").write.parquet(path)
    found = {r.exposure: (r.rows, r.n, r.rho) for r in vaccine.panel_spearman(spark, "no such folder", path).collect()}
    assert found == {"full_vax_per_100": (10, 10, 1.0), "one_plus_vax_per_100": (10, 10, -1.0)}


def test_panel_periods(spark, small_dir):
    rows = vaccine.vaccine_mortality_panel(spark, small_dir, start=dt.date(2021, 8, 1), length=60, count=2, lag=14)
    found = {(r.start_date, r.end_date) for r in rows.select("start_date", "end_date").distinct().collect()}
    days = [dt.date(2021, 8, 1), dt.date(2021, 9, 30), dt.date(2021, 11, 29)]
    assert found and found <= set(zip(days, days[1:]))


def test_streak_caps_and_dates(spark, small_dir):
    rows = rain.streak_outcomes(spark, small_dir, wet_cap=3, dry_cap=2, start=dt.date(2005, 1, 1)).collect()
    assert sorted((r.kind, r.streak) for r in rows) == [("dry", 1), ("dry", 2), ("wet", 1), ("wet", 2), ("wet", 3)]


def test_hot_days_threshold_and_eras(spark, small_dir):
    days = temperature.hot_school_days(spark, small_dir, name_contains="", threshold=75)
    assert days.where("hot_day != (tmax >= 75)").isEmpty() and not days.where("hot_day and tmax < 90").isEmpty()
    eras = temperature.hot_days_era_comparison(spark, small_dir, [("one year", 2005, 2005)]).collect()
    assert [(r.era, r.years <= 1) for r in eras] == [("one year", True)]


def test_survey_filters(spark, small_dir):
    rows = survey.survey_slice(spark, small_dir, equals={"vaccine": "Polio"}, excludes={}, columns=["vaccine", "dose"])
    assert rows.columns == ["vaccine", "dose"] and {r.vaccine for r in rows.distinct().collect()} == {"Polio"}
