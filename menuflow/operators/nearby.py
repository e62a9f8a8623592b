"""Joining points on the globe with the points within a distance of them.

The globe is cut into bands of latitude as high as the distance, and each band
into cells at least as wide.  A point's neighbours lie in its own cell or one of
those around it, so only those are compared.  Cells run around the whole band:
points on both sides of the 180th meridian are neighbours, and near the poles a
band is a single cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: Points of a crowded cell are compared in parts of about so many.
PART = 1000


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two points given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _columns(band: Column, height: float) -> Column:
    """Cells in a band: as many as stay wide enough where the band and its neighbours are narrowest."""
    edge = F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90)) + height
    narrowest = F.cos(F.radians(F.least(edge, F.lit(90.0))))
    return F.greatest(F.floor(360 * narrowest / height), F.lit(1))


def _cell(band: Column, shift: int, lon: Column, height: float) -> Column:
    columns = _columns(band, height)
    return F.struct(band.alias("band"), F.pmod(F.floor((lon + 180) / 360 * columns) + shift, columns).alias("nth"))


def within(points: DataFrame, key: str, km: float) -> DataFrame:
    """Pairs of different points at most ``km`` apart, each in both directions.

    ``points`` has ``lat`` and ``lon`` in degrees (not null) and a unique
    ``key``.  Columns of the second point come with the prefix ``near_``, and
    ``km`` is the distance.  Points of a crowded cell are dealt into parts, so no
    task compares a whole city.
    """
    height = math.degrees(km / EARTH_KM) * 1.001
    band = F.floor((F.col("lat") + 90) / height)
    placed = points.withColumn("cell", _cell(band, 0, F.col("lon"), height))
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    held = placed.join(parts, "cell").select(
        "cell", F.pmod(F.xxhash64(key), "parts").cast("int").alias("part"), *(F.col(c).alias(f"near_{c}") for c in points.columns)
    )
    around = F.array_distinct(F.array(*(_cell(band + up, side, F.col("lon"), height) for up in (-1, 0, 1) for side in (-1, 0, 1))))
    visits = (
        points.select("*", F.explode(around).alias("cell")).join(parts, "cell")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    )
    apart = distance_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
    pairs = visits.join(held, ["cell", "part"]).where(F.col(key) != F.col(f"near_{key}")).withColumn("km", apart)
    return pairs.where(F.col("km") <= km).drop("cell", "part")
