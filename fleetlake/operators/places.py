"""Facilities near each other, found through a grid of cells in space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_MILES = 3958.8


def usable_location(latitude: Column, longitude: Column) -> Column:
    """Within the ranges of both coordinates, and not the (0, 0) placeholder. NaN is above every range."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180) & ~((latitude == 0) & (longitude == 0)),
                      F.lit(False))


def great_circle_miles(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Miles on a sphere between two points in degrees; the same in both directions."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_MILES * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cell(latitude: Column, longitude: Column, side: float) -> list[Column]:
    """The cube of the given side, in miles, that holds a point of the globe.

    Cubes know no date line and no poles. The straight line between two points is shorter than the
    way on the globe, so points within ``side`` miles lie in the same cube or in touching ones.
    """
    lat, lon = F.radians(latitude), F.radians(longitude)
    axes = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(axis * (EARTH_MILES / side)) for axis in axes]


def nearby_facilities(facilities: DataFrame, radius_miles: float = 50.0) -> DataFrame:
    """Per facility, the others at most ``radius_miles`` away, nearest first."""
    placed = (facilities.where(usable_location(F.col("latitude"), F.col("longitude")))
              .select("facility_id", "latitude", F.when(F.col("longitude") != 180, F.col("longitude")).otherwise(-180.0).alias("longitude"),
                      "dock_doors"))
    side = radius_miles * 1.000001  # room for rounding
    cell = dict(zip("xyz", _cell(F.col("latitude"), F.col("longitude"), side), strict=True))
    here = placed.drop("dock_doors").withColumns(cell)
    there = placed.select(F.col("facility_id").alias("nearby_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                          "dock_doors", *[c.alias(axis) for axis, c in cell.items()])
    for axis in cell:  # also in the cells around
        there = there.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    miles = great_circle_miles(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    near = (here.join(there, list(cell)).where("facility_id != nearby_id").withColumn("miles", miles)
            .where(F.col("miles") <= radius_miles))
    order = Window.partitionBy("facility_id").orderBy("miles", "nearby_id")
    return near.select("facility_id", "nearby_id", "miles", F.row_number().over(order).alias("nearness"), "dock_doors")
