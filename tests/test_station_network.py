"""Neighbouring stations, filled gaps and regional streaks, by hand and against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from daypanel.operators import nearby, rain
from daypanel.plans import station_network
from daypanel.plans.rain import streak_outcomes

PLACES = "station string, latitude string, longitude string"
RAW = "station string, name string, obs_date string, dly_sum string, dly_sum_qf string"


def arc_km(p, q):
    """By the law of cosines, unlike the code under test."""
    a, b, c, d = map(math.radians, (*p, *q))
    return 6371 * math.acos(max(-1, min(1, math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(b - d))))


def test_neighbours_are_those_of_all_pairs(spark):
    # Around a town, on both sides of longitude 180, at a pole, and at one spot.
    at = {f"a{i}": (26 + i / 10, -120 + i / 7) for i in range(12)}
    at |= {"e": (10.0, 179.9), "w": (10.0, -179.9), "on": (10.0, 180.0), "also": (10.0, -180.0), "p1": (89.9, 10.0), "p2": (89.9, -170.0), "far": (-40.0, 5.0)}
    rows = [(k, str(a), str(b)) for k, (a, b) in at.items()] + [("bad", "north", "1"), ("over", "91", "1"), ("none", None, "1"), ("wide", "1", "180.5")]
    found = nearby.neighbours(nearby.located(spark.createDataFrame(rows + rows[:3], PLACES), "station"), "station", 50)
    got = {(r["station"], r["other"]): r["km"] for r in found.collect()}
    expected = {(a, b): arc_km(p, q) for a, p in at.items() for b, q in at.items() if a != b and arc_km(p, q) <= 50}
    assert got == pytest.approx(expected, abs=1e-3)
    assert ("e", "w") in got and ("p1", "p2") in got


def test_a_gap_is_the_weighted_mean_of_its_neighbours(spark):
    # Made-up readings; a degree of latitude is 111.19 km, so b is 11.1 km and c 22.2 km away.
    places = spark.createDataFrame([("a", "0", "0"), ("b", "0.1", "0"), ("c", "-0.2", "0"), ("x", None, "0")], PLACES)
    days = {"a": {1: 0, 4: 0}, "b": {1: 0, 2: 100, 4: 7}, "c": {1: 0, 2: 20, 3: 30, 4: 0}, "x": {1: 5, 3: 5}}
    rows = [(s, "n", f"2001-01-0{d}", str(h), None) for s, v in days.items() for d, h in v.items()] + [("b", "n", "2001-01-02", "40", None), ("b", "n", "2001-01-03", "900", "P")]
    raw = spark.createDataFrame(rows, RAW)
    found = station_network.estimates(station_network.usable_days(raw), places).collect()
    first = dt.date(2001, 1, 1).toordinal() - dt.date(1970, 1, 1).toordinal()
    got = {(r["station"], r["day"] - first + 1): (r["neighbours"], r["h"]) for r in found}
    assert got.keys() == {("a", 2), ("a", 3), ("b", 3), ("x", 2)}
    assert got["a", 2] == (2, pytest.approx(84.0))  # weights 4 to 1: (4 * 100 + 20) / 5
    assert got["a", 3] == (1, 30.0) and got["b", 3] == (1, 30.0)
    assert got["x", 2] == (0, None)


def plain_gaps(spark, folder: str) -> dict:
    series = defaultdict(dict)
    for r in spark.read.parquet(f"{folder}/station_rain.parquet").collect():
        try:
            day = dt.datetime.strptime(r["obs_date"] or "", "%Y-%m-%d").date()
        except ValueError:
            continue
        if r["dly_sum_qf"] != "P" and re.fullmatch("[0-9]+", r["dly_sum"] or ""):
            series[r["station"]][day] = max(series[r["station"]].get(day, 0), int(r["dly_sum"]))
    series = {k: v for k, v in series.items() if sum(v.values()) <= 9900 * len(v)}
    at = {r["station"]: (float(r["latitude"]), float(r["longitude"])) for r in spark.read.parquet(f"{folder}/rain_stations.parquet").collect() if r["latitude"] and r["longitude"]}
    out = {}
    for k, own in series.items():
        near = {o: max(1.0, arc_km(at[k], at[o])) for o in series if o != k and k in at and o in at and arc_km(at[k], at[o]) <= 50}
        for n in range((max(own) - min(own)).days):
            day = min(own) + dt.timedelta(n)
            if day not in own:
                given = [(series[o][day] / 100, km**-2) for o, km in near.items() if day in series[o]]
                out[k, day] = (len(given), sum(h * w for h, w in given) / sum(w for _, w in given) if given else None)
    return out


def test_gap_fill_over_whole_tables(spark, mid_dir, tmp_path):
    path = str(tmp_path / "completed")
    got = {(r["station"], r["obs_date"]): (r["neighbours"], r["inches"]) for r in station_network.gap_fill(spark, mid_dir, path).collect()}
    expected = plain_gaps(spark, mid_dir)
    assert got.keys() == expected.keys() and got
    for k, (n, inches) in expected.items():
        assert got[k] == (n, inches if inches is None else pytest.approx(inches, abs=1e-7))
    # The stored series has every day from a station's first to its last.
    spans = spark.read.parquet(path).groupBy("station").agg(F.count("obs_date"), F.datediff(F.max("obs_date"), F.min("obs_date")) + 1).collect()
    assert spans and all(days == span for _, days, span in spans)


def test_filled_gaps_win_days_back_for_the_streak_study(spark, mid_dir):
    plain = {(r["kind"], r["streak"]): r["days"] for r in streak_outcomes(spark, mid_dir).collect()}
    filled = {(r["kind"], r["streak"]): r["days"] for r in station_network.streak_outcomes_completed(spark, mid_dir).collect()}
    assert filled.keys() == plain.keys() and sum(filled.values()) > sum(plain.values())


def test_without_gaps_completed_streaks_are_the_plain_ones(spark, tmp_path):
    start = dt.date(2001, 1, 1)
    rows = [(s, "n", str(start + dt.timedelta(i)), str((i * 37 + len(s)) % 90), None) for s in ("a", "bb") for i in range(60)]
    spark.createDataFrame(rows, RAW).write.parquet(str(tmp_path / "station_rain.parquet"))
    spark.createDataFrame([("a", "0", "0")], PLACES).write.parquet(str(tmp_path / "rain_stations.parquet"))
    results = [sorted(map(tuple, job(spark, str(tmp_path)).collect())) for job in (streak_outcomes, station_network.streak_outcomes_completed)]
    assert results[0] == results[1] and sum(r[2] for r in results[0]) > 0


def test_regions_add_up_to_all_stations(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        rows = station_network.streak_outcomes_by_region(spark, folder).collect()
        total = defaultdict(int)
        for r in rows:
            total[r["kind"], r["streak"]] += r["days"]
        assert total == {(r["kind"], r["streak"]): r["days"] for r in streak_outcomes(spark, folder).collect()}
        assert len(rows) == 17 * len({(r["region"], r["climate_zone"]) for r in rows})


def test_stations_without_a_region_form_their_own_group(spark):
    start = dt.date(2001, 1, 1)
    rows = [(s, "n", str(start + dt.timedelta(i)), "60", None) for s in ("known", "zoneless", "lost") for i in range(12)]
    places = spark.createDataFrame([("known", "North", "Lowland"), ("zoneless", "North", None), ("unused", "South", "Upland")], "station string, region string, climate_zone string")
    found = station_network.streaks_by_region(rain.qualifying_days(spark.createDataFrame(rows, RAW)), places).collect()
    got = {(r["region"], r["climate_zone"], r["kind"], r["streak"]): (r["days"], r["mean_next"], r["pct_continues"]) for r in found}
    assert len(found) == len(got) == 3 * 17
    for place in (("North", "Lowland"), ("North", None), (None, None)):
        # Of twelve wet days, the tenth and eleventh have nine days before them and one after; both are day ten or more of the spell.
        assert got[*place, "wet", 10] == (2, 0.6, 100.0)
        assert got[*place, "dry", 1] == (0, None, None)


def test_spread_of_rain_by_direction(spark):
    # Made-up stations: b lies 33 km north-east of a, c 89 km west of a, d at the same spot as a.
    places = spark.createDataFrame([("a", "0", "0"), ("b", "0.21", "0.21"), ("c", "0", "-0.8"), ("d", "0", "0")], PLACES)
    days = {"a": {1: 50, 2: 0, 3: 80}, "b": {2: 60, 4: 10, 5: 0, 6: 0}, "c": {2: 0}, "d": {2: 99}}
    table = spark.createDataFrame([(s, d, h) for s, own in days.items() for d, h in own.items()], "station string, day int, h bigint")
    found = station_network.spread_by_direction(table, places).collect()
    got = {(r["max_km"], r["direction"]): tuple(r)[2:] for r in found}
    assert len(found) == len(got) == 16
    # From a: wet on days 1 and 3, b is wet on day 2 and dry on day 4, and usually wet on one day of four.
    assert got[50, "NE"] == (2, 50.0, 25.0)
    # From b and d, wet on day 2: a is wet on day 3, as on two days of three.  c is dry after a's first day.
    assert got[50, "SW"] == (1, 100.0, pytest.approx(200 / 3)) and got[100, "W"] == (1, 0.0, 0.0)
    assert sum(n for n, _, _ in got.values()) == 4 and got[50, "N"] == (0, None, None)
