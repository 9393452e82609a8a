"""Businesses that reviewers have not rated yet and would probably rate highest.

Ratings are explained by a few hidden traits of reviewers and businesses,
learned by alternating least squares. Spark scores reviewers against businesses
in blocks and keeps the best of each reviewer. So that enough are left once the
businesses they know are taken out, reviewers are grouped by how many they
rated, and each group keeps as many more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.dimensions import keyed_members
from starforge.session import checkpoint_root

TRAITS = 8
PENALTY = 0.3  # holds back traits that only few ratings speak for
LOWEST, HIGHEST = 1.0, 5.0


def recommend(ratings: DataFrame, suggestions: int = 10) -> DataFrame:
    """The ``suggestions`` best unrated businesses of every reviewer in ``ratings``, or all if fewer.

    ``ratings`` has ``user_id``, ``business_id`` and ``stars``, none null; a
    business that a reviewer rated several times counts with the mean. Columns:
    user_id, place (from 1), business_id, expected_stars. There may be up to
    2^31 reviewers and businesses.
    """
    checkpoint_root(ratings.sparkSession)
    means = ratings.groupBy("user_id", "business_id").agg(F.avg("stars").alias("stars"))
    users = keyed_members(means, ["user_id"], "user").withColumn("user", F.col("user").cast("int"))
    businesses = keyed_members(means, ["business_id"], "item").withColumn("item", F.col("item").cast("int"))
    pairs = means.join(users, "user_id").join(businesses, "business_id").select("user", "item", "stars").checkpoint()
    if pairs.isEmpty():
        return ratings.limit(0).selectExpr("user_id", "1 AS place", "business_id", "1D AS expected_stars")
    model = ALS(userCol="user", itemCol="item", ratingCol="stars", rank=TRAITS, regParam=PENALTY, nonnegative=True, seed=1).fit(pairs)

    # As many as a reviewer needs, rounded up to a power of two, so that there are few groups.
    needed = F.pow(F.lit(2.0), F.ceil(F.log2(F.count(F.lit(1)) + suggestions))).cast("int")
    groups = pairs.groupBy("user").agg(needed.alias("kept")).checkpoint()
    scored = [
        model.recommendForUserSubset(groups.where(F.col("kept") == kept), kept)
        for (kept,) in groups.select("kept").distinct().collect()
    ]
    unrated = (
        reduce(DataFrame.unionByName, scored)
        .select("user", F.explode("recommendations").alias("r"))
        .select("user", "r.item", F.col("r.rating").cast("double").alias("score"))
        .join(pairs.select("user", "item"), ["user", "item"], "left_anti")
    )
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return (
        unrated.withColumn("place", place)
        .where(F.col("place") <= suggestions)
        .join(users, "user")
        .join(businesses, "item")
        .select("user_id", "place", "business_id", F.least(F.greatest("score", F.lit(LOWEST)), F.lit(HIGHEST)).alias("expected_stars"))
    )
