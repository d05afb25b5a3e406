"""Exact distributed ranks and rank correlation against pandas, with many ties."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from daypanel.operators import ranking, stats


@pytest.fixture
def small_ranges(spark):
    """Keep Spark from merging small key ranges, so range offsets are exercised on small inputs."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_average_ranks_match_pandas(spark, small_ranges):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b"]), float(rnd.randint(0, 12))) for _ in range(300)] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.v): r.rank for r in ranking.average_ranks(df, "v", ["g"], "rank").collect()}
    pdf = pd.DataFrame([r for r in rows if r[1] is not None], columns=["g", "v"])
    pdf["rank"] = pdf.groupby("g")["v"].rank(method="average")
    want = {(g, v): r for g, v, r in pdf.drop_duplicates(["g", "v"]).itertuples(index=False)}
    assert got == want


def test_row_positions_are_dense_and_ordered(spark, small_ranges):
    ids = [f"S{i:04d}" for i in range(57)]
    df = spark.createDataFrame([(s,) for s in ids * 3], "station string")
    got = sorted((r.station, r.position) for r in ranking.row_positions(df, "station").collect())
    assert got == [(s, i) for i, s in enumerate(sorted(ids))]


def test_spearman_matches_pandas_with_ties_and_nulls(spark, small_ranges):
    rnd = random.Random(11)
    rows = []
    for _ in range(400):
        x = float(rnd.randint(0, 20))
        y = None if rnd.random() < 0.05 else float(rnd.randint(0, 9) + x // 4)
        rows.append(("s1" if rnd.random() < 0.7 else "s2", x, y))
    rows.append(("s3", 1.0, 2.0))  # a one-row group
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r.g: (r.rows, r.n, r.rho) for r in stats.spearman(df, "x", "y", ["g"]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x", "y"])
    for g, part in pdf.groupby("g"):
        complete = part.dropna()
        ranks = complete[["x", "y"]].rank(method="average")
        rho = ranks["x"].corr(ranks["y"]) if len(complete) >= 2 else None
        want_rho = None if rho is None or pd.isna(rho) else round(rho, 3)
        rows_, n, got_rho = got[g]
        assert rows_ == len(part) and n == len(complete)
        assert (got_rho is None and want_rho is None) or abs(got_rho - want_rho) < 1e-9


def test_spearman_with_most_rows_tied_at_zero(spark, small_ranges):
    rnd = random.Random(23)
    rows = [(0.0 if rnd.random() < 0.9 else rnd.random(), float(rnd.randint(0, 300))) for _ in range(3000)]
    got = stats.spearman(spark.createDataFrame(rows, "x double, y double"), "x", "y", places=None).first()
    want = pd.DataFrame(rows, columns=["x", "y"]).rank().corr().loc["x", "y"]
    assert (got.rows, got.n) == (3000, 3000) and got.rho == pytest.approx(want, abs=1e-9)


def test_spearman_of_no_rows(spark):
    assert tuple(stats.spearman(spark.createDataFrame([], "x double, y double"), "x", "y").first()) == (0, 0, None)


def test_constant_side_gives_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    row = stats.spearman(df, "x", "y").collect()[0]
    assert (row.rows, row.n, row.rho) == (3, 3, None)


def test_tiers_match_brute_force_per_group(spark, small_ranges):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c"]), float(rnd.randint(0, 40))) for _ in range(400)] + [("a", None), ("b", None)]
    counts = spark.createDataFrame(rows, "g string, v double").dropna().groupBy("g", "v").count()
    got = {(r.g, r.v): r.tier for r in ranking.tiers(counts, "v", "count", 10, ["g"]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        values = [v for h, v in rows if h == g and v is not None]
        for v in set(values):
            want[(g, v)] = 1 + 10 * sum(1 for o in values if o < v) // len(values)
    assert got == want
    assert set(got.values()) <= set(range(1, 11))
