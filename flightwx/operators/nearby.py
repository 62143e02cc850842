"""Giving stray coordinates to the nearest site."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightwx.schemas import SITE_KEY

#: Radius of the Earth in km, and degrees of a grid cell.
EARTH, CELL = 6371.0, 0.1


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance between two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(F.col(a) - F.col(b)) / 2), F.lit(2))
    a = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _cell(degrees: Column) -> Column:
    return F.floor(degrees / CELL).cast("int")


def nearest_sites(points: DataFrame, sites: DataFrame, within_km: float = 10.0) -> DataFrame:
    """Each different ``lat``, ``lon`` of ``points`` with the coordinate (``site_lat``, ``site_lon``) of the nearest
    site, if one is within ``within_km``. Ties go to the smallest latitude, then longitude.

    A site is entered in every grid cell it can reach, so a point meets only the sites of its own cell."""
    reach = math.degrees(within_km / EARTH) * 1.001
    # How far a circle reaches east and west grows towards the poles; one that holds a pole reaches all around.
    beyond = F.abs("site_lat") + reach >= 90
    wide = F.when(beyond, 180.0).otherwise(F.degrees(F.asin(F.least(F.lit(1.0), F.sin(F.radians(F.lit(reach))) / F.cos(F.radians("site_lat"))))))
    around = round(360 / CELL)
    cells = (sites.select(F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon")).distinct()
             .withColumn("row", F.explode(F.sequence(_cell(F.col("site_lat") - reach), _cell(F.col("site_lat") + reach))))
             .withColumn("column", F.explode(F.array_distinct(F.transform(F.sequence(_cell(F.col("site_lon") - wide), _cell(F.col("site_lon") + wide)), lambda c: F.pmod(c, F.lit(around)))))))
    own = points.select(*SITE_KEY).distinct().withColumn("row", _cell(F.col("lat"))).withColumn("column", F.pmod(_cell(F.col("lon")), F.lit(around)))
    near = own.join(cells, ["row", "column"]).withColumn("km", distance_km("lat", "lon", "site_lat", "site_lon")).where(F.col("km") <= within_km)
    return near.groupBy(*SITE_KEY).agg(F.min(F.struct("km", "site_lat", "site_lon")).alias("site")).select(*SITE_KEY, "site.site_lat", "site.site_lon")
