"""Listings that are probably one place entered twice.

Two listings are compared only if they are near each other and share a rare
piece of their names. Nearness is a join on cubes of space, ten times as wide
as the distance, so a listing is looked for in one or two of them mostly.

Names that differ by few edits share most of their letter pairs. With the pairs
of each name in order of rarity, two such names have their first common pair
among the first few of both. So only those few are joined on, and a street or a
default position that very many listings share does not compare them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.plans.nearby import EARTH_RADIUS_KM, POSITION, great_circle_km, is_finite

CUBES = ("x", "y", "z")

# Names are alike if the edits between them are at most one in so many characters of the longer one.
CHARACTERS_PER_EDIT = 5


def comparable_name(c: str) -> Column:
    """Lower case, no spaces at the ends and single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(F.col(c)), " +", " "))


def _rare_pairs(listings: DataFrame) -> DataFrame:
    """Add ``pairs``: the rarest letter pairs of the name, as many as a match needs.

    An edit changes at most two letter pairs, and a name of n characters is
    within n / 4 edits of any longer one that it is like.
    """
    padded = F.concat(F.lit("^"), F.col("name"))
    pairs = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.substring(padded, i, F.lit(2))))
    each = listings.select("*", F.explode(pairs).alias("pair"))
    counts = each.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    # Hashed by pair: the multiplied rows are many more than Spark estimates, and would be sent whole to every task.
    counted = each.join(counts.hint("shuffle_hash"), "pair")
    ranked = counted.groupBy(*listings.columns).agg(F.array_sort(F.collect_list(F.struct("n", "pair"))).alias("ranked"))
    needed = F.floor(F.length("name") / (CHARACTERS_PER_EDIT - 1)).cast("int") * 2 + 1
    return ranked.withColumn("pairs", F.slice("ranked.pair", F.lit(1), needed)).drop("ranked")


def duplicate_places(businesses: DataFrame, within_m: float = 100.0) -> DataFrame:
    """Pairs of listings at most ``within_m`` metres apart with names alike.

    ``businesses`` holds each ``business_id`` once, with ``name``, ``latitude``
    and ``longitude``. Columns: business_a, business_b (the first before the
    second in binary order), name_edits, distance_m. A listing without a name or
    with a position that is null, NaN or infinite is in no pair.
    """
    lat, lon = (F.radians(c) for c in POSITION)
    point = dict(zip(CUBES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))))
    # A hair wider than the distance, so that rounding loses no neighbour.
    reach = within_m / 1000 / EARTH_RADIUS_KM * 1.0001
    side = 10 * reach
    listings = _rare_pairs(
        businesses.where(is_finite("latitude") & is_finite("longitude"))
        .select("business_id", comparable_name("name").alias("name"), *POSITION)
        .where("name <> ''")
    )
    there = listings.select(
        *[F.col(c).alias(f"other_{c}") for c in listings.columns],
        *[F.floor(v / side).alias(c) for c, v in point.items()],
        F.explode("pairs").alias("pair"),
    )
    here = listings
    for c, v in point.items():
        here = here.withColumn(c, F.explode(F.array_distinct(F.array(F.floor((v - reach) / side), F.floor((v + reach) / side)))))
    here = here.withColumn("pair", F.explode("pairs"))

    longer = F.greatest(F.length("name"), F.length("other_name"))
    shorter = F.least(F.length("name"), F.length("other_name"))
    edits_allowed = F.floor(longer / CHARACTERS_PER_EDIT)
    metres = great_circle_km(*[F.col(p + c) for p in ("", "other_") for c in POSITION]) * 1000
    return (
        # Merged because neither side is small once its rows are multiplied.
        here.join(there.hint("merge"), [*CUBES, "pair"])
        .where("business_id < other_business_id")
        # Several pairs in common: the match counts at the first one.
        .where(F.get(F.array_intersect("pairs", "other_pairs"), F.lit(0)) == F.col("pair"))
        .where(longer - shorter <= edits_allowed)
        .withColumn("distance_m", metres)
        .where(F.col("distance_m") <= within_m)
        .withColumn("name_edits", F.levenshtein("name", "other_name"))
        .where(F.col("name_edits") <= edits_allowed)
        .select(F.col("business_id").alias("business_a"), F.col("other_business_id").alias("business_b"), "name_edits", "distance_m")
    )
