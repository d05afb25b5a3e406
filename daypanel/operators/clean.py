"""Typed views of the raw input tables.

Each function takes the stored table (text columns as landed) and returns a
typed DataFrame; those for loads with a quarantine keep the rejected rows
too, as they landed and with a ``reason``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.functions.parse import (
    country_from_file,
    parse_decimal,
    parse_int,
    parse_iso_date,
    parse_us_date,
)

CATEGORY_COLUMNS = ("outcome", "hospital_admission", "icu_admission")


def _reason(checks: list[tuple[Column, str]]) -> Column:
    """Comma-joined names of the failed checks, NULL when all pass."""
    parts = [F.when(~ok, F.lit(name)) for ok, name in checks]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def typed_counts(raw: DataFrame) -> DataFrame:
    """Raw county rows (repeats kept) whose date and both counts parse, typed."""
    return raw.select(
        parse_iso_date("obs_date").alias("obs_date"),
        "county",
        "state",
        "fips",
        parse_int("cases").alias("cases"),
        parse_int("deaths").alias("deaths"),
    ).where(F.col("obs_date").isNotNull() & F.col("cases").isNotNull() & F.col("deaths").isNotNull())


def _with_rejects(raw: DataFrame, typed: dict[str, Column], required: list[str]) -> DataFrame:
    """Distinct rows of ``raw`` as typed columns, with ``part`` 'typed' or 'quarantine'.

    A row whose ``required`` columns don't all parse is a reject: it has no
    typed values but its landed fields (``landed``) and the ``reason``.
    """
    reason = _reason([(typed[c].isNotNull(), c) for c in required])
    return raw.distinct().select(
        *[F.when(reason.isNull(), value).alias(name) for name, value in typed.items()],
        F.when(reason.isNotNull(), F.struct(*raw.columns)).alias("landed"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.lit("typed")).otherwise(F.lit("quarantine")).alias("part"),
    )


def county_counts(raw: DataFrame) -> DataFrame:
    """Distinct raw county rows typed (obs_date, county, state, fips, cases, deaths), rejects among them."""
    typed = {
        "obs_date": parse_iso_date("obs_date"), "county": F.col("county"), "state": F.col("state"), "fips": F.col("fips"),
        "cases": parse_int("cases"), "deaths": parse_int("deaths"),
    }
    return _with_rejects(raw, typed, ["obs_date", "cases", "deaths"])


def typed_vaccinations(raw: DataFrame) -> DataFrame:
    """Raw vaccination rows (repeats kept) whose date and both counters parse, typed."""
    return raw.select(
        parse_us_date("report_date").alias("report_date"),
        "fips",
        "recip_county",
        "recip_state",
        parse_int("series_complete_yes").alias("series_complete_yes"),
        parse_int("administered_dose1_recip").alias("administered_dose1_recip"),
    ).where(
        F.col("report_date").isNotNull()
        & F.col("series_complete_yes").isNotNull()
        & F.col("administered_dose1_recip").isNotNull()
    )


def vaccinations(raw: DataFrame) -> DataFrame:
    """Distinct raw vaccination rows typed, rejects among them."""
    typed = {
        "report_date": parse_us_date("report_date"), "fips": F.col("fips"), "recip_county": F.col("recip_county"), "recip_state": F.col("recip_state"),
        "series_complete_yes": parse_int("series_complete_yes"), "administered_dose1_recip": parse_int("administered_dose1_recip"),
    }
    return _with_rejects(raw, typed, ["report_date", "series_complete_yes", "administered_dose1_recip"])


def station_rain(raw: DataFrame) -> DataFrame:
    """One row per (station, obs_date) with a parsing date: name, inches (integer readings / 100), flag."""
    d = parse_iso_date("obs_date")
    h = F.when(F.col("dly_sum").rlike(r"^-?[0-9]+$"), F.col("dly_sum").try_cast("bigint"))
    return (
        raw.select("station", d.alias("obs_date"), "name", (h / F.lit(100.0)).alias("inches"), F.col("dly_sum_qf").alias("flag"))
        .where(F.col("obs_date").isNotNull())
        .groupBy("station", "obs_date")
        .agg(F.max("name").alias("name"), F.max("inches").alias("inches"), F.max("flag").alias("flag"))
    )


typed_station_rain = station_rain


def line_list(raw: DataFrame) -> DataFrame:
    """Typed cases: country from the file name, parsed date, lower-cased categories (spaces kept)."""
    return raw.select(
        "case_id",
        country_from_file("source_file").alias("country"),
        parse_iso_date("confirmed_date").alias("confirmed_date"),
        *[F.lower(c).alias(c) for c in CATEGORY_COLUMNS],
    )


def survey_records(raw: DataFrame) -> DataFrame:
    """Survey rows with coverage and sample size parsed as numbers where possible."""
    return raw.select(
        "vaccine",
        "dose",
        "geography_type",
        "geography",
        "year_season",
        "dimension_type",
        "dimension",
        parse_decimal("coverage_estimate").alias("coverage"),
        parse_int("population_sample_size", commas=False).alias("sample_size"),
    )


def county_income(raw: DataFrame) -> DataFrame:
    """Income rows with annual_income as an integer (commas removed, empty gives NULL)."""
    return raw.select("county", "state_name", parse_int("annual_income").alias("annual_income"))


def official_totals(raw: DataFrame) -> DataFrame:
    """Official cumulative totals with a typed date."""
    return raw.select(
        "country_code",
        "country",
        parse_iso_date("date_reported").alias("date_reported"),
        F.col("cumulative_cases").cast("bigint").alias("cumulative_cases"),
        F.col("cumulative_deaths").cast("bigint").alias("cumulative_deaths"),
    )
