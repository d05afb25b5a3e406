"""The streak study on hand-made station rows, checked against a brute-force model."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import numpy as np

from daypanel.operators import rain

D0 = dt.date(2005, 3, 1)


def rows_for(station, readings, name="TEST STATION", start=D0):
    """Raw rows (text as landed) for consecutive days; None in readings leaves a day out."""
    out = []
    for i, h in enumerate(readings):
        if h is None:
            continue
        day = (start + dt.timedelta(days=i)).isoformat()
        out.append((station, name, day, str(h), None))
    return out


SCHEMA = "station string, name string, obs_date string, dly_sum string, dly_sum_qf string"


def brute_force(rows):
    """Qualifying days with their kind, streak and next-day reading, from plain Python."""
    days = {}
    for st, _, d, v, qf in rows:
        if qf == "P" or not v.lstrip("-").isdigit() or int(v) < 0:
            continue
        days.setdefault(st, {})
        date = dt.date.fromisoformat(d)
        days[st][date] = max(int(v), days[st].get(date, -1))
    out = []
    for st, series in days.items():
        for d, h in series.items():
            if not all(d - dt.timedelta(days=k) in series for k in range(1, 10)) or d + dt.timedelta(days=1) not in series:
                continue
            nxt = series[d + dt.timedelta(days=1)]
            for kind, pred, cap in (("wet", lambda x: x >= 50, 10), ("dry", lambda x: x <= 5, 7)):
                if pred(h):
                    n = 0
                    while n < cap and (d - dt.timedelta(days=n)) in series and pred(series[d - dt.timedelta(days=n)]):
                        n += 1
                    out.append((kind, n, nxt, pred(nxt)))
    return out


def table(spark, rows):
    return rain.streak_outcomes(rain.qualifying_days(spark.createDataFrame(rows, SCHEMA)))


def test_thresholds_caps_and_gaps_match_brute_force(spark):
    rnd = random.Random(5)
    readings = [rnd.choice([0, 5, 6, 49, 50, 120]) for _ in range(400)]
    for i in rnd.sample(range(400), 25):
        readings[i] = None  # missing days break streaks and history
    readings[100:112] = [80] * 12  # 12 wet days in a row reach the cap of 10
    readings[200:209] = [0] * 9  # 9 dry days in a row reach the cap of 7
    rows = rows_for("S1", readings)
    got = {(r.kind, r.streak): (r.days, r.mean_next, r.pct_continues) for r in table(spark, rows).collect()}
    model = brute_force(rows)
    assert len(got) == 17
    for (kind, streak), (days, mean_next, pct) in got.items():
        hits = [m for m in model if m[0] == kind and m[1] == streak]
        assert days == len(hits)
        if hits:
            # exact half-to-even rounding of the true mean and percentage
            assert mean_next == float(round(Fraction(sum(h[2] for h in hits), len(hits) * 100), 2))
            assert pct == float(round(Fraction(100 * sum(h[3] for h in hits), len(hits)), 1))
        else:
            assert mean_next is None and pct is None
    assert got[("wet", 10)][0] >= 1 and got[("dry", 7)][0] >= 1


def test_ten_and_eleven_day_series(spark):
    ten = rows_for("S10", [60] * 10)
    eleven = rows_for("S11", [60] * 11)
    assert rain.qualifying_days(spark.createDataFrame(ten, SCHEMA)).count() == 0
    assert rain.qualifying_days(spark.createDataFrame(eleven, SCHEMA)).count() == 1


def test_flags_negative_and_blank_readings_are_dropped(spark):
    rows = rows_for("S2", [10] * 30)
    rows[15] = ("S2", "TEST STATION", rows[15][2], "10", "P")
    rows[20] = ("S2", "TEST STATION", rows[20][2], "-3", None)
    rows[25] = ("S2", "TEST STATION", rows[25][2], "", " ")
    clean = rain.clean_days(spark.createDataFrame(rows, SCHEMA), start=None, end=None)
    assert clean.count() == 27


def test_station_with_unnamed_first_row_is_dropped(spark):
    rows = rows_for("S3", [60] * 20)
    rows[0] = ("S3", None, rows[0][2], rows[0][3], None)
    rows += rows_for("S4", [60] * 20)
    rows[len(rows) - 1] = ("S4", None, rows[-1][2], rows[-1][3], None)  # a later unnamed row keeps the station
    clean = rain.clean_days(spark.createDataFrame(rows, SCHEMA), start=None, end=None)
    assert sorted({r.station for r in clean.collect()}) == ["S4"]


def test_spell_lengths_count_complete_runs(spark):
    rows = rows_for("S5", [60, 60, 0, 0, 0, 20, 60, None, 60, 60, 60])
    got = {(r.kind, r.length): r.spells for r in rain.spell_lengths(rain.clean_days(spark.createDataFrame(rows, SCHEMA), None, None)).collect()}
    assert got == {("wet", 2): 1, ("dry", 3): 1, ("wet", 1): 1, ("wet", 3): 1}


def test_next_day_model_learns_persistence_and_matches_counts(spark):
    """A persistent made-up weather series: the model must beat the base rate on held-out days."""
    rnd = random.Random(8)
    readings, wet = [], False
    for _ in range(3000):
        wet = rnd.random() < (0.7 if wet else 0.15)
        readings.append(rnd.choice([60, 90, 150]) if wet else rnd.choice([0, 0, 3, 20]))
    rows = rows_for("S9", readings, start=dt.date(2005, 1, 1))
    q = rain.qualifying_days(spark.createDataFrame(rows, SCHEMA))
    split = dt.date(2010, 1, 1)
    table, scores = rain.next_day_model(q, split)
    by_sample = {r.sample: r for r in scores.collect()}
    assert by_sample["test"].skill > 0.05 and by_sample["test"].days > 0
    pdf = q.select("wet_streak", "dry_streak", "next_h", "obs_date").toPandas()
    train = pdf[pdf.obs_date < split]
    p0 = (train.next_h >= 50).mean()
    g = train.assign(y=(train.next_h >= 50).astype(int)).groupby(["wet_streak", "dry_streak"])["y"].agg(["count", "sum"])
    got = {(r.wet_streak, r.dry_streak): r.p_wet for r in table.collect()}
    for (ws, ds), row in g.iterrows():
        assert abs(got[(ws, ds)] - round((row["sum"] + 2 * p0) / (row["count"] + 2), 4)) < 1e-9
    # Day-by-day scores from plain pandas against the scores computed from cell counts.
    learned = {key: (row["sum"] + 2 * p0) / (row["count"] + 2) for key, row in g.iterrows()}
    pdf = pdf.assign(
        y=(pdf.next_h >= 50).astype(int),
        sample=["train" if d < split else "test" for d in pdf.obs_date],
        p=[learned.get((ws, ds), p0) for ws, ds in zip(pdf.wet_streak, pdf.dry_streak)],
    )
    for name, part in pdf.groupby("sample"):
        got_row = by_sample[name]
        pc = part.p.clip(1e-12, 1 - 1e-12)
        brier = ((part.p - part.y) ** 2).mean()
        base = ((p0 - part.y) ** 2).mean()
        want = {
            "days": len(part),
            "rate": part.y.mean(),
            "brier": brier,
            "base_brier": base,
            "skill": 1 - brier / base,
            "log_loss": -(part.y * np.log(pc) + (1 - part.y) * np.log(1 - pc)).mean(),
            "accuracy": ((part.p >= 0.5).astype(int) == part.y).mean(),
        }
        for field, value in want.items():
            assert abs(getattr(got_row, field) - value) <= 0.5e-4 + 1e-9, field


def test_seasons_split_the_streak_table(spark):
    # Made-up readings spanning a year boundary: winter and spring days both qualify.
    readings = [random.Random(7).choice([0, 3, 60, 80, 20]) for _ in range(140)]
    rows = rows_for("S1", readings, start=dt.date(2004, 11, 20))
    raw = spark.createDataFrame(rows, SCHEMA)
    qual = rain.qualifying_days(raw)
    by_season = {
        (r.season, r.kind, r.streak): r.days for r in rain.streak_outcomes_by_season(qual).collect()
    }
    assert len(by_season) == 4 * (rain.WET_CAP + rain.DRY_CAP)
    overall = {(r.kind, r.streak): r.days for r in rain.streak_outcomes(qual).collect()}
    for (kind, streak), days in overall.items():
        assert sum(by_season[(s, kind, streak)] for s in rain.SEASONS) == days
    seasons = dict(
        spark.createDataFrame([(dt.date(2005, m, 1),) for m in range(1, 13)], "d date")
        .select("d", rain.season_of("d").alias("s"))
        .collect()
    )
    assert [seasons[dt.date(2005, m, 1)] for m in (12, 1, 2, 3, 6, 9, 11)] == [
        "winter", "winter", "winter", "spring", "summer", "autumn", "autumn"
    ]


def test_station_days_are_not_grouped_as_they_are_read(spark):
    # A file of many alike rows would otherwise sit in one task's memory.
    plan = rain.station_days(spark.createDataFrame(rows_for("A", [1, 2]), SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "HashAggregate" in plan.split("Exchange")[0] and "Aggregate" not in plan.split("Exchange")[1]
