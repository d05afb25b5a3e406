"""County code crosswalk: codes, names, state abbreviations, labels and metro areas.

State abbreviations are learned from the vaccination rows, which carry both
a county code (whose first two characters are the state code) and a
two-letter state code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypanel.functions.parse import text_before
from daypanel.sources.tables import read_table

# Code values that mark non-county rows of the area table.
STATE_LEVEL = "000"
ZERO_CODE = "00000"
SUMMARY_STATE = "00"
EXCLUDED_STATE = "72"
COUNTY_WORD = " County"
LABEL_SEPARATOR = " | "


def state_abbreviations(vax: DataFrame) -> DataFrame:
    """(state_fips, abbr): the two-letter code most often seen with each state code prefix."""
    pairs = (
        vax.where(F.col("fips").isNotNull())
        .groupBy(F.substring("fips", 1, 2).alias("state_fips"), "recip_state")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return pairs.groupBy("state_fips").agg(
        F.max_by("recip_state", F.struct("n", "recip_state")).alias("abbr")
    )


def state_names(states: DataFrame) -> DataFrame:
    return states.where(F.col("state_fips") != SUMMARY_STATE).groupBy("state_fips").agg(F.max("name").alias("state_name"))


def counties_only(areas: DataFrame) -> DataFrame:
    """County rows: not state level, no subdivision, place or city code, not the excluded territory."""
    return areas.where(
        (F.col("county_fips") != STATE_LEVEL)
        & (F.col("subdivision_code") == ZERO_CODE)
        & (F.col("place_code") == ZERO_CODE)
        & (F.col("consolidated_city_code") == ZERO_CODE)
        & (F.col("state_fips") != EXCLUDED_STATE)
    )


def crosswalk(areas: DataFrame, states: DataFrame, metros: DataFrame, vax: DataFrame) -> DataFrame:
    counties = counties_only(areas)
    metro = metros.groupBy(
        F.col("fips_state_code").alias("state_fips"), F.col("fips_county_code").alias("county_fips")
    ).agg(F.max("cbsa_code").alias("cbsa_code"))
    joined = (
        counties.join(state_names(states), "state_fips", "left")
        .join(state_abbreviations(vax), "state_fips", "left")
        .join(metro, ["state_fips", "county_fips"], "left")
    )
    name = text_before("area_name", COUNTY_WORD)
    abbr = F.coalesce("abbr", "state_name")
    return joined.select(
        "state_fips",
        "county_fips",
        name.alias("county_name"),
        "state_name",
        F.concat("state_fips", "county_fips").alias("county_fips5"),
        abbr.alias("state_abbr"),
        F.concat(abbr, F.lit(LABEL_SEPARATOR), F.upper(name)).alias("label"),
        "cbsa_code",
    )


def county_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """One row per county of the area table with its names, abbreviation, label and metro code."""
    return crosswalk(
        read_table(spark, folder, "area_codes"),
        read_table(spark, folder, "state_codes"),
        read_table(spark, folder, "metro_codes"),
        read_table(spark, folder, "vaccinations"),
    )


def state_name_to_abbreviation(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-cased state name to two-letter code, for states seen in the vaccination rows."""
    names = state_names(read_table(spark, folder, "state_codes"))
    abbr = state_abbreviations(read_table(spark, folder, "vaccinations"))
    return names.join(abbr, "state_fips", "inner").select("state_fips", F.upper("state_name").alias("name_upper"), "abbr")


def crosswalk_unmatched_counties(spark: SparkSession, folder: str) -> DataFrame:
    """Codes in the count or vaccination tables missing from the crosswalk, and crosswalk-only codes."""
    walk = county_crosswalk(spark, folder).select(F.col("county_fips5").alias("fips")).distinct()
    counts = read_table(spark, folder, "county_counts").select("fips").where(F.col("fips").isNotNull()).distinct()
    vax = read_table(spark, folder, "vaccinations").select("fips").where(F.col("fips").isNotNull()).distinct()
    missing_counts = counts.join(walk, "fips", "left_anti").select(F.lit("counts").alias("source"), "fips")
    missing_vax = vax.join(walk, "fips", "left_anti").select(F.lit("vaccinations").alias("source"), "fips")
    only = walk.join(counts, "fips", "left_anti").join(vax, "fips", "left_anti")
    return missing_counts.unionByName(missing_vax).unionByName(only.select(F.lit("crosswalk_only").alias("source"), "fips"))


_ABBR_SQL = """
SELECT state_fips, recip_state AS abbr FROM (
  SELECT substr(fips, 1, 2) AS state_fips, recip_state,
    row_number() OVER (PARTITION BY substr(fips, 1, 2) ORDER BY count(*) DESC, recip_state DESC) AS rk
  FROM vaccinations WHERE fips IS NOT NULL GROUP BY 1, 2
) WHERE rk = 1
"""

_NAMES_SQL = "SELECT state_fips, max(name) AS state_name FROM state_codes WHERE state_fips <> '00' GROUP BY 1"

COUNTY_CROSSWALK_SQL = f"""
WITH c AS (
  SELECT * FROM area_codes
  WHERE county_fips <> '000' AND subdivision_code = '00000' AND place_code = '00000'
    AND consolidated_city_code = '00000' AND state_fips <> '72'
),
m AS (SELECT fips_state_code AS state_fips, fips_county_code AS county_fips, max(cbsa_code) AS cbsa_code
      FROM metro_codes GROUP BY 1, 2),
j AS (
  SELECT c.state_fips, c.county_fips, split_part(c.area_name, ' County', 1) AS county_name, n.state_name,
    c.state_fips || c.county_fips AS county_fips5, coalesce(a.abbr, n.state_name) AS state_abbr, m.cbsa_code
  FROM c LEFT JOIN ({_NAMES_SQL}) n USING (state_fips)
  LEFT JOIN ({_ABBR_SQL}) a USING (state_fips)
  LEFT JOIN m USING (state_fips, county_fips)
)
SELECT state_fips, county_fips, county_name, state_name, county_fips5, state_abbr,
  state_abbr || ' | ' || upper(county_name) AS label, cbsa_code
FROM j
"""

STATE_NAME_TO_ABBREVIATION_SQL = f"""
SELECT n.state_fips, upper(n.state_name) AS name_upper, a.abbr
FROM ({_NAMES_SQL}) n JOIN ({_ABBR_SQL}) a USING (state_fips)
"""

CROSSWALK_UNMATCHED_COUNTIES_SQL = f"""
WITH w AS (SELECT DISTINCT county_fips5 AS fips FROM ({COUNTY_CROSSWALK_SQL})),
c AS (SELECT DISTINCT fips FROM county_counts WHERE fips IS NOT NULL),
v AS (SELECT DISTINCT fips FROM vaccinations WHERE fips IS NOT NULL)
SELECT 'counts' AS source, fips FROM c WHERE fips NOT IN (SELECT fips FROM w)
UNION ALL SELECT 'vaccinations', fips FROM v WHERE fips NOT IN (SELECT fips FROM w)
UNION ALL SELECT 'crosswalk_only', fips FROM w WHERE fips NOT IN (SELECT fips FROM c) AND fips NOT IN (SELECT fips FROM v)
"""
