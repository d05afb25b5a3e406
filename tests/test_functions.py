"""Parsing and rounding column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from daypanel.functions.numeric import ratio_rounded, round_half_even, safe_divide
from daypanel.functions.parse import (
    country_from_file,
    parse_compact_date,
    parse_decimal,
    parse_int,
    parse_int_or_zero,
    parse_iso_date,
    parse_us_date,
    strip_trailing_word,
    text_before,
)


def one_column(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_parse_int_accepts_digits_and_commas_only(spark):
    vals = ["12", "12,046", "-3", "", "n/a", "NaN", "12.0", " 7", None, "99999999999999999999"]
    got = [r[0] for r in one_column(spark, vals).select(parse_int("s")).collect()]
    assert got == [12, 12046, -3, None, None, None, None, None, None, None]
    zeros = [r[0] for r in one_column(spark, vals).select(parse_int_or_zero("s")).collect()]
    assert zeros == [12, 12046, -3, 0, 0, 0, 0, 0, 0, 0]


def test_parse_decimal_rejects_markers(spark):
    vals = ["93.5", "NR †", None, "NaN", "100", ".5"]
    got = [r[0] for r in one_column(spark, vals).select(parse_decimal("s")).collect()]
    assert got == [93.5, None, None, None, 100.0, 0.5]


def test_dates_are_strict(spark):
    iso = ["2021-04-15", "2021-02-30", "unknown", None, "2021-4-15", "2021-04-15 "]
    got = [r[0] for r in one_column(spark, iso).select(parse_iso_date("s")).collect()]
    assert got == [dt.date(2021, 4, 15), None, None, None, None, None]
    us = ["06/18/2022", "6/8/2022", "13/01/2022"]
    got = [r[0] for r in one_column(spark, us).select(parse_us_date("s")).collect()]
    assert got == [dt.date(2022, 6, 18), dt.date(2022, 6, 8), None]
    compact = ["20100101", "2O1O0101", "20100230"]
    got = [r[0] for r in one_column(spark, compact).select(parse_compact_date("s")).collect()]
    assert got == [dt.date(2010, 1, 1), None, None]


def test_text_helpers(spark):
    df = one_column(spark, ["Brenwick County", "Río Alto Parish", "Almont city", "Kessa", "County Line County"])
    got = df.select(text_before("s", " County"), strip_trailing_word("s", [" County", " Parish", " Borough", " city"])).collect()
    assert [tuple(r) for r in got] == [
        ("Brenwick", "Brenwick"),
        ("Río Alto Parish", "Río Alto"),
        ("Almont city", "Almont"),
        ("Kessa", "Kessa"),
        ("County Line", "County Line"),
    ]
    files = one_column(spark, ["na.csv.gz", "GZ.csv.gz", "plain"]).select(country_from_file("s")).collect()
    assert [r[0] for r in files] == ["NA", "GZ", "PLAIN"]


def test_ratio_rounding_is_half_to_even_on_exact_values(spark):
    rows = [(1, 8), (3, 8), (5, 16), (1, 3), (2, 0), (None, 4), (107, 40)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = [r[0] for r in df.select(ratio_rounded("a", "b", 100, 0)).collect()]
    # 12.5 -> 12, 37.5 -> 38, 31.25 -> 31, 33.3 -> 33, zero denominator and NULL -> NULL, 267.5 -> 268
    assert got == [12.0, 38.0, 31.0, 33.0, None, None, 268.0]
    one_place = [r[0] for r in df.select(ratio_rounded("a", "b", 1, 1)).collect()]
    assert one_place[:4] == [0.1, 0.4, 0.3, 0.3]


def test_round_half_even_and_safe_divide(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (0.125,), (-2.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 0)).collect()]
    assert got == [2.0, 4.0, 0.0, -2.0]
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got[2] == 0.12
    z = spark.createDataFrame([(1, 0), (1, 2)], "a long, b long").select(safe_divide("a", "b")).collect()
    assert [r[0] for r in z] == [None, 0.5]
