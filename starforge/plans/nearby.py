"""Businesses within a distance of each other.

Places become points in space, sorted into cubes whose sides are as long as
the search distance. Whatever lies within that distance of a place is in its
own cube or one of the 26 around it, at the poles and across the 180th
meridian too, so the search is a join on cubes.

Businesses at the same coordinates are folded into one place first: a mall or
a default coordinate that very many businesses share is one row at the join.
Pairs of places are aggregated in the task that finds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
POSITION = ("latitude", "longitude")


def is_finite(c: str) -> Column:
    """True where a number is neither null nor NaN nor infinite."""
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) < float("inf"))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km between two positions in degrees (haversine formula)."""
    half_lat = F.sin(F.radians(lat2 - lat1) / 2)
    half_lon = F.sin(F.radians(lon2 - lon1) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_lon * half_lon
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def _cube(side_km: float) -> list[Column]:
    """Cube numbers x, y, z of a position; a hair wider, so rounding loses no neighbour."""
    lat, lon = (F.radians(c) for c in POSITION)
    point = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return [F.floor(v * (EARTH_RADIUS_KM / (side_km * 1.0001))).alias(k) for k, v in point.items()]


def nearby_competition(businesses: DataFrame, within_km: float = 10.0) -> DataFrame:
    """Per business: other businesses within ``within_km``, the closest and their mean rating.

    ``businesses`` holds each ``business_id`` once, with ``latitude``,
    ``longitude`` and ``stars``. Columns: business_id, n_neighbours,
    nearest_km, avg_neighbour_stars; the last two are null if there is
    nothing to take. A business whose position is null, NaN or infinite has
    no neighbours and is nobody's neighbour.
    """
    rating = F.nanvl("stars", F.lit(None))  # NaN counts as no rating
    places = (
        businesses.where(is_finite("latitude") & is_finite("longitude"))
        .groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(rating).alias("star_sum"), F.count(rating).alias("star_n"))
        .select("*", *_cube(within_km))
    )
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    searches = places.select(*[F.col(c).alias(f"from_{c}") for c in POSITION], "x", "y", "z")
    for axis in ("x", "y", "z"):
        searches = searches.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")

    ends = [F.col(f"{prefix}{c}") for prefix in ("from_", "") for c in POSITION]
    same_place = (ends[0] == ends[2]) & (ends[1] == ends[3])
    found = (
        searches.join(places, ["x", "y", "z"])
        .withColumn("km", F.when(same_place, F.lit(0.0)).otherwise(great_circle_km(*ends)))
        .where(F.col("km") <= within_km)
        .groupBy("from_latitude", "from_longitude")
        .agg(
            F.sum("n").alias("n"),
            F.sum("star_sum").alias("star_sum"),
            F.sum("star_n").alias("star_n"),
            # Its own place is a neighbour only if another business is there too.
            F.min(F.when(~same_place | (F.col("n") > 1), F.col("km"))).alias("nearest_km"),
        )
        .withColumnsRenamed({f"from_{c}": c for c in POSITION})
    )
    # The sums include the business itself, which is taken out here.
    other_stars = F.col("star_n") - rating.isNotNull().cast("int")
    other_sum = F.col("star_sum") - F.coalesce(rating, F.lit(0.0))
    return businesses.select("business_id", "stars", *POSITION).join(found, list(POSITION), "left").select(
        "business_id",
        F.coalesce(F.col("n") - 1, F.lit(0)).alias("n_neighbours"),
        "nearest_km",
        F.when(other_stars > 0, other_sum / other_stars).alias("avg_neighbour_stars"),
    )
