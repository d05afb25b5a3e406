"""Rain jobs that look at stations together: filling gaps from neighbours, and streaks by region.

A missing day costs the streak study eleven days, as streaks need an unbroken
history.  ``gap_fill`` estimates missing days from stations nearby and writes
the completed series; ``streak_outcomes_completed`` counts the days that this
wins back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daypanel.operators import nearby, rain
from daypanel.session import run_folder
from daypanel.sources.sinks import write_table
from daypanel.sources.tables import read_table

NEAR_KM = 50.0
#: Distances below this count as this, so that a station next door doesn't outweigh all others without bound.
LEAST_KM = 1.0
HIGHEST_MEAN = 9900
#: Upper ends of the distances, and the directions, by which the spread of rain is told apart.
SPREAD_KM = (50, 100)
DIRECTIONS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def usable_days(raw: DataFrame) -> DataFrame:
    """(station, day, h) with the largest usable reading of each day, without stations of an impossible mean."""
    days = rain.station_days(raw, None, None).where(F.col("h").isNotNull()).select("station", "day", "h")
    whole = Window.partitionBy("station")
    mean = F.sum("h").over(whole) / F.count("h").over(whole)
    return days.withColumn("_mean", mean).where(F.col("_mean") <= HIGHEST_MEAN).drop("_mean")


def missing_days(days: DataFrame) -> DataFrame:
    """(station, day) for every day without a reading between two readings of a station."""
    following = F.lead("day").over(Window.partitionBy("station").orderBy("day"))
    before_gap = days.select("station", "day", following.alias("next")).where(F.col("next") > F.col("day") + 1)
    return before_gap.select("station", F.explode(F.sequence(F.col("day") + 1, F.col("next") - 1)).alias("day"))


def estimates(days: DataFrame, stations: DataFrame, within_km: float = NEAR_KM) -> DataFrame:
    """(station, day, neighbours, h) for every missing day of ``days``.

    ``h`` is the mean of the neighbours' readings on that day, each weighted
    by the inverse square of its distance; NULL without neighbours.  Only gaps
    are spread over neighbours, never the readings, which outnumber them.
    """
    gaps = missing_days(days)
    pairs = nearby.neighbours(nearby.located(stations, "station"), "station", within_km)
    weight = 1 / F.pow(F.greatest("km", F.lit(LEAST_KM)), F.lit(2.0))
    asked = gaps.join(pairs.select("station", "other", weight.alias("weight")), "station")
    readings = days.select(F.col("station").alias("other"), "day", "h")
    given = asked.join(readings, ["other", "day"]).select("station", "day", "weight", "h")
    none = gaps.select("station", "day", F.lit(None).cast("double").alias("weight"), F.lit(None).cast("bigint").alias("h"))
    mean = F.sum(F.col("weight") * F.col("h")) / F.sum("weight")
    # Rounding must not carry a mean beyond what it is a mean of.
    inside = F.when(F.count("h") > 0, F.greatest(F.min("h"), F.least(F.max("h"), mean)))
    return given.unionByName(none).groupBy("station", "day").agg(F.count("h").alias("neighbours"), inside.alias("h"))


def completed_series(days: DataFrame, stations: DataFrame, within_km: float = NEAR_KM) -> DataFrame:
    """Every day from a station's first to its last reading: obs_date, inches, estimated, neighbours, station."""
    read = days.select("station", "day", F.lit(None).cast("bigint").alias("neighbours"), F.col("h").cast("double").alias("h"), F.lit(False).alias("estimated"))
    filled = estimates(days, stations, within_km).withColumn("estimated", F.lit(True))
    return read.unionByName(filled).select(F.date_from_unix_date("day").alias("obs_date"), (F.col("h") / 100).alias("inches"), "estimated", "neighbours", "station")


def write_completed(spark: SparkSession, folder: str, out: str | None = None, within_km: float = NEAR_KM) -> DataFrame:
    """Write the completed daily series, partitioned by station, and read it back."""
    series = completed_series(usable_days(read_table(spark, folder, "station_rain")), read_table(spark, folder, "rain_stations"), within_km)
    path = out or run_folder(spark, "completed-rain")
    write_table(series.repartition("station"), path, partition_by=["station"])
    return spark.read.schema(series.schema).parquet(path)


def gap_fill(spark: SparkSession, folder: str, out: str | None = None, within_km: float = NEAR_KM) -> DataFrame:
    """The rain of every missing station-day, estimated from the stations around it."""
    stored = write_completed(spark, folder, out, within_km)
    return stored.where("estimated").select("station", "obs_date", "neighbours", "inches")


def streak_outcomes_completed(spark: SparkSession, folder: str) -> DataFrame:
    """The streak study over completed series: estimates may stand in a day's history, never for the day itself or the next.

    Stations, dates and thresholds are those of the streak study.
    """
    raw = read_table(spark, folder, "station_rain")
    measured = rain.clean_days(raw).select("station", "day", "h")
    filled = estimates(measured, read_table(spark, folder, "rain_stations")).where(F.col("h").isNotNull())
    both = measured.withColumn("measured", F.lit(True)).unionByName(filled.select("station", "day", "h", F.lit(False).alias("measured")))
    following = F.lead("measured").over(Window.partitionBy("station").orderBy("day"))
    days = rain.day_features(both.withColumn("next_measured", following))
    counted = days.where(F.col("qualifies") & F.col("measured") & F.col("next_measured"))
    return rain.streak_outcomes(counted.withColumn("next_h", F.col("next_h").cast("bigint")))


def spread_by_direction(days: DataFrame, stations: DataFrame) -> DataFrame:
    """How often rain at a station is followed by rain at others on the next day, by distance and direction.

    ``pct_usual`` says how often those others are wet anyway.  Days are counted
    for each pair of stations first, so directions are added up from few rows.
    """
    places = nearby.located(stations, "station")
    pairs = nearby.neighbours(places, "station", SPREAD_KM[-1]).where(F.col("km") > 1e-6)
    other = places.select(F.col("station").alias("other"), F.radians("lat").alias("lat2"), F.radians("lon").alias("lon2"))
    lat, across = F.radians("lat"), F.col("lon2") - F.radians("lon")
    bearing = F.degrees(F.atan2(F.sin(across) * F.cos("lat2"), F.cos(lat) * F.sin("lat2") - F.sin(lat) * F.cos("lat2") * F.cos(across)))
    sector = F.pmod(F.floor((bearing + 22.5) / 45), F.lit(8)).cast("int")
    band = F.when(F.col("km") <= SPREAD_KM[0], SPREAD_KM[0]).otherwise(SPREAD_KM[1])
    placed = pairs.join(places, "station").join(other, "other").select("station", "other", band.alias("max_km"), F.get(F.array(*map(F.lit, DIRECTIONS)), sector).alias("direction"))

    wet = (F.col("h") >= rain.WET_HUNDREDTHS).cast("int")
    usual = days.groupBy(F.col("station").alias("other")).agg((F.avg(wet) * 100).alias("usual"))
    next_days = days.select(F.col("station").alias("other"), (F.col("day") - 1).alias("day"), wet.alias("wet"))
    asked = days.where(wet == 1).select("station", "day").join(placed, "station")
    by_pair = asked.join(next_days, ["other", "day"]).groupBy("other", "max_km", "direction").agg(F.count(F.lit(1)).alias("cases"), F.sum("wet").alias("wet"))
    sums = by_pair.join(usual, "other").select("max_km", "direction", "cases", "wet", (F.col("cases") * F.col("usual")).alias("usual"))
    grid = days.sparkSession.createDataFrame([(k, d, 0) for k in SPREAD_KM for d in DIRECTIONS], "max_km int, direction string, cases bigint")
    total = sums.unionByName(grid, allowMissingColumns=True).groupBy("max_km", "direction").agg(*[F.sum(c).alias(c) for c in ("cases", "wet", "usual")])
    share = lambda c, by=1: F.when(F.col("cases") > 0, by * F.col(c) / F.col("cases"))
    return total.select("max_km", "direction", "cases", share("wet", 100).alias("pct_wet"), share("usual").alias("pct_usual"))


def rain_spread_by_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Whether rain at one station predicts rain at others the next day, by distance and compass direction."""
    return spread_by_direction(usable_days(read_table(spark, folder, "station_rain")), read_table(spark, folder, "rain_stations"))


def streaks_by_region(qualifying: DataFrame, stations: DataFrame) -> DataFrame:
    """The streak table for each (region, climate_zone) with qualifying days.

    Days are added up by station before stations are looked up, so the join
    has a few rows for each station.  Stations without a row, and NULL zones,
    form groups of their own.
    """
    sums = rain.streak_sums(rain.tag_streaks(qualifying), ["station", "kind", "streak"])
    # Every station also brings the whole grid without days, for streaks that its region never has.
    buckets = [(kind, n) for kind, cap in (("wet", rain.WET_CAP), ("dry", rain.DRY_CAP)) for n in range(1, cap + 1)]
    grid = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(n).alias("streak")) for kind, n in buckets])
    empty = qualifying.select("station").distinct().select("station", F.inline(grid))
    known = stations.groupBy("station").agg(F.max(F.struct("region", "climate_zone")).alias("place")).select("station", "place.*")
    placed = sums.unionByName(empty, allowMissingColumns=True).join(known, "station", "left")
    totals = placed.groupBy("region", "climate_zone", "kind", "streak").agg(*[F.sum(c).alias(c) for c in ("days", "sum_next", "cont")])
    return rain.outcomes(totals, ["region", "climate_zone"])


def streak_outcomes_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Streak outcomes by region and climate zone, to see where a spell best predicts the next day."""
    return streaks_by_region(rain.qualifying_days(read_table(spark, folder, "station_rain")), read_table(spark, folder, "rain_stations"))
