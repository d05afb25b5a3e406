"""Small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from daypanel.operators import rain
from daypanel.plans import counties, survey, temperature
from daypanel.plans import rain as rain_jobs


def test_latest_season_rounds_the_exact_mean(spark, tmp_path):
    # The mean of 88.0 and 88.1 is 88.05, which rounds half to even to 88.0.
    columns = ["vaccine", "dose", "geography_type", "geography", "year_season", "dimension_type", "dimension", "coverage_estimate", "population_sample_size"]
    rows = [("Measles", "1", "States", "Brisk", "2017", "Age", "35 Months", c, "10") for c in ("88.0", "88.1")]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.parquet(str(tmp_path / "survey_records.parquet"))
    got = survey.survey_latest_season(spark, str(tmp_path)).collect()
    assert [(r["coverage"], r["rows"]) for r in got] == [(88.0, 2)]


def test_undated_readings_do_not_move_the_station_mean(spark):
    rows = [("A", "n", "2001-01-01", "10", None), ("A", "n", "bad date", "900000", None)]
    raw = spark.createDataFrame(rows, "station string, name string, obs_date string, dly_sum string, dly_sum_qf string")
    days = rain.station_days(raw, None, None).collect()
    assert {r["obs_date"]: r["h"] for r in days} == {dt.date(2001, 1, 1): 10, None: None}


def test_lines_of_a_file_without_ruler_are_quarantined(spark):
    header = "STATION_NAME DATE TAVG TMAX TMIN"
    rows = [
        ("a", 1, "STATION_NAME DATE     TMAX TMIN"), ("a", 2, "------------ -------- ---- ----"),
        ("a", 3, "Some Town    20010203   71   50"), ("b", 1, header), ("b", 2, "no dashes here"), ("b", 3, "Other Town 20010203 71 50"),
    ]
    good, bad = temperature.parse_lines(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    assert [(r["obs_date"], r["tmax"], r["tmin"]) for r in good.collect()] == [(dt.date(2001, 2, 3), 71, 50)]
    assert [(r["file_name"], r["line_no"], r["reason"]) for r in bad.collect()] == [("b", 3, "ruler")]


def test_rejected_rows_are_kept_as_they_landed(spark, tmp_path):
    # Made-up rows: a repeat, a bad count, and a row with neither date nor deaths.
    from daypanel.operators import clean
    from daypanel.sources import sinks

    rows = [("2021-01-05", "A", "S", "01001", "1,000", "1")] * 2 + [("2021-01-06", "A", "S", "01001", "x", "1"), ("soon", "B", "S", None, "5", None)]
    raw = spark.createDataFrame(rows, "obs_date string, county string, state string, fips string, cases string, deaths string")
    path = str(tmp_path / "counts")
    typed = sinks.write_with_rejects(clean.county_counts(raw), path)
    assert [(str(r["obs_date"]), r["fips"], r["cases"], r["deaths"]) for r in typed.collect()] == [("2021-01-05", "01001", 1000, 1)]
    assert sorted(map(tuple, sinks.read_rejects(spark, path).collect())) == [(*rows[2], "cases"), (*rows[3], "obs_date,deaths")]

    shots = [("01/05/2021", "01001", "A", "AL", "7", "9"), ("2021", "01001", "A", "AL", "7", "")]
    raw = spark.createDataFrame(
        shots, "report_date string, fips string, recip_county string, recip_state string, series_complete_yes string, administered_dose1_recip string"
    )
    path = str(tmp_path / "shots")
    assert [r["series_complete_yes"] for r in sinks.write_with_rejects(clean.vaccinations(raw), path).collect()] == [7]
    assert [r["reason"] for r in sinks.read_rejects(spark, path).collect()] == ["report_date,administered_dose1_recip"]


def test_metro_rates_by_hand(spark):
    # Made-up counties: two in one metro area (given twice), one in none, one without people, one without reports.
    latest = [("01001", dt.date(2022, 1, 5), 30, 3), ("01002", dt.date(2021, 1, 5), 10, 0), ("01003", dt.date(2022, 1, 1), 1, 1), ("01004", dt.date(2022, 1, 1), 9, 9)]
    people = [("01", "000", 9999), ("01", "001", 1000), ("01", "002", 3000), ("01", "003", 800), ("01", "004", 0), ("01", "005", 70), ("01", "006", None)]
    metros = [("007", "01", "001"), ("007", "01", "001"), ("007", "01", "002"), ("9", "01", "004")]
    got = counties.metro_rates(
        spark.createDataFrame(latest, "fips string, last_date date, cases bigint, deaths bigint"),
        spark.createDataFrame(people, "state string, county string, popestimate bigint"),
        spark.createDataFrame(metros, "cbsa_code string, fips_state_code string, fips_county_code string"),
    )
    expected = {("007", 2, 4000, 40, 3, 1000.0, 75.0, dt.date(2021, 1, 5)), (None, 1, 800, 1, 1, 125.0, 125.0, dt.date(2022, 1, 1))}
    assert set(map(tuple, got.collect())) == expected


def test_a_name_with_two_codes_takes_the_larger_population(spark):
    counts = [("2022-01-01", "Twin", "S", "01001", "10", "1"), ("2022-01-01", "Twin", "S", "01003", "8", "0")]
    got = counties.latest_rates(
        spark.createDataFrame(counts, "obs_date string, county string, state string, fips string, cases string, deaths string"),
        spark.createDataFrame([("01001", 2000), ("01003", 1000)], "fips string, population bigint"),
        spark.createDataFrame([], "county string, state_name string, annual_income bigint"),
    )
    assert [(r["cases_per_100k"], r["deaths_per_100k"]) for r in got.collect()] == [(500.0, 50.0)]


def test_late_era_runs_on_the_saved_list_of_the_early_era(spark, mid_dir, tmp_path):
    raw = spark.read.parquet(f"{mid_dir}/station_rain.parquet")
    path = str(tmp_path / "stations")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rain_jobs.streaks_two_eras(raw, path).collect()}
    early = rain.qualifying_days(raw, start=rain_jobs.EARLY[0], end=rain_jobs.EARLY[1])
    names = sorted({r["station"] for r in early.collect()})
    assert sorted(r["value"] for r in spark.read.text(path).collect()) == names
    late = rain.qualifying_days(raw.where(raw["station"].isin(names)), start=rain_jobs.LATE[0], end=rain_jobs.LATE[1])
    expected = {(era, r["kind"], r["streak"]): tuple(r)[2:] for era, days in (("early", early), ("late", late)) for r in rain.streak_outcomes(days).collect()}
    assert got == expected and len(got) == 34
    same = rain_jobs.streaks_two_eras(raw, str(tmp_path / "again"), rain_jobs.EARLY, rain_jobs.EARLY).collect()
    halves = [sorted(tuple(r)[1:] for r in same if r["era"] == era) for era in ("early", "late")]
    assert halves[0] == halves[1]
