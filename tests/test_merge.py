"""Keyed merges into partitioned tables: replays change nothing, order does not matter."""

from __future__ import annotations

import datetime as dt

from daypanel.operators import merge

SCHEMA = "fips string, obs_date date, cases long, deaths long, month string"


def batch(spark, rows):
    return spark.createDataFrame(
        [(f, d, c, x, d.strftime("%Y-%m")) for f, d, c, x in rows], SCHEMA
    )


def table(spark, path):
    return sorted(tuple(r) for r in spark.read.schema(SCHEMA).parquet(path).select("fips", "obs_date", "cases", "deaths", "month").collect())


JAN = [("01001", dt.date(2021, 1, 5), 10, 1), ("01001", dt.date(2021, 1, 5), 12, 1), ("02001", dt.date(2021, 1, 9), 3, 0)]
FEB = [("01001", dt.date(2021, 2, 1), 20, 2), ("01001", dt.date(2021, 1, 5), 11, 4)]


def test_largest_wins_whatever_the_order_and_replays(spark, tmp_path):
    resolver = merge.keep_largest(["fips", "obs_date", "month"], ["cases", "deaths"])
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    for rows in (JAN, FEB):
        merge.merge_batch(a, batch(spark, rows), "month", resolver)
    first = table(spark, a)
    merge.merge_batch(a, batch(spark, JAN), "month", resolver)  # replay
    assert table(spark, a) == first
    for rows in (FEB, JAN):
        merge.merge_batch(b, batch(spark, rows), "month", resolver)
    assert table(spark, b) == first
    assert ("01001", dt.date(2021, 1, 5), 12, 4, "2021-01") in first and len(first) == 3


def test_latest_batch_replaces_values(spark, tmp_path):
    resolver = merge.latest_wins(["fips", "obs_date", "month"], ["cases", "deaths"])
    path = str(tmp_path / "t")
    merge.merge_batch(path, batch(spark, [("01001", dt.date(2021, 1, 5), 10, 1)]), "month", resolver)
    merge.merge_batch(path, batch(spark, [("01001", dt.date(2021, 1, 5), 7, 0)]), "month", resolver)
    assert table(spark, path) == [("01001", dt.date(2021, 1, 5), 7, 0, "2021-01")]


COUNTY_RAW = "obs_date string, county string, state string, fips string, cases string, deaths string"
OFFICIAL_RAW = "date_reported string, country_code string, country string, cumulative_cases long, cumulative_deaths long"


def test_county_deliveries_keep_largest_counts(spark, tmp_path):
    from daypanel.plans import counties

    # Made-up county rows: a repeat with a larger count, an unparseable count and a row without a code.
    first = [("2021-01-05", "A", "S", "01001", "10", "1"), ("2021-01-05", "A", "S", "01001", "1,2", "1")]
    second = [("2021-01-05", "A", "S", "01001", "12", "0"), ("2021-02-01", "A", "S", "01001", "20", "2"),
              ("2021-02-01", "B", "S", None, "5", "0")]
    target = str(tmp_path / "keyed")
    for rows in (first, second, first):
        counties.merge_county_counts(spark.createDataFrame(rows, COUNTY_RAW), target)
    got = sorted(tuple(r) for r in counties.read_keyed_counts(spark, target).collect())
    assert got == [("01001", dt.date(2021, 1, 5), 12, 1), ("01001", dt.date(2021, 2, 1), 20, 2)]


def test_official_deliveries_later_values_replace_earlier(spark, tmp_path):
    from daypanel.plans import cases

    # Made-up official totals: the second delivery revises one day and adds another.
    first = [("2021-01-05", "AA", "Land AA", 10, 1), ("2021-01-06", "AA", "Land AA", 12, 1)]
    second = [("2021-01-06", "AA", "Land AA", 11, 2), ("2021-02-01", "AA", "Land AA", 20, 2)]
    target = str(tmp_path / "official")
    for rows in (first, second, second):
        cases.merge_official_totals(spark.createDataFrame(rows, OFFICIAL_RAW), target)
    got = sorted(tuple(r) for r in cases.read_official_totals(spark, target).collect())
    assert got == [
        ("AA", dt.date(2021, 1, 5), 10, 1),
        ("AA", dt.date(2021, 1, 6), 11, 2),
        ("AA", dt.date(2021, 2, 1), 20, 2),
    ]
