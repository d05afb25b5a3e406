"""Pairs of places that lie close together, without comparing all places.

Places are put into cubes as wide as the distance, by their position in space.
Two places within that distance are in the same cube or in cubes that touch, so
a join on cubes finds every pair.  Unlike a grid of degrees this needs no care
at the poles or where longitude 180 meets -180.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.functions.parse import parse_decimal

EARTH_KM = 6371.0


def located(places: DataFrame, key: str, latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """(key, lat, lon) in degrees of the places whose coordinates are numbers within range; repeated rows count once."""
    lat, lon = parse_decimal(latitude), parse_decimal(longitude)
    return places.where(lat.between(-90, 90) & lon.between(-180, 180)).groupBy(key).agg(F.min(F.struct(lat.alias("lat"), lon.alias("lon"))).alias("at")).select(key, "at.*")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the surface of a sphere, by the haversine formula."""
    up, across = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    part = up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across * across
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def neighbours(places: DataFrame, key: str, within_km: float) -> DataFrame:
    """(key, other, km) for every two different places at most ``within_km`` apart, in both orders.

    ``places``: one row (key, lat, lon) each.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    sides = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = places.select(key, "lat", "lon", *[F.floor(v * EARTH_KM / within_km).alias(c) for c, v in sides.items()])
    others = cubes.select(F.col(key).alias("other"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *sides)
    for c in sides:
        others = others.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
    met = cubes.join(others, list(sides)).where(F.col(key) != F.col("other"))
    return met.select(key, "other", km.alias("km")).where(F.col("km") <= within_km)
