"""Suggestions are unrated, complete, ranked, and liked by later reviewers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans.recommendations import recommend


def test_suggestions_beat_popular_businesses_on_later_reviews(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.1")
    ratings = jobs.food_ratings(spark, table_dir)
    earlier, later = (ratings.where(f"date {side} '2024-01-01'") for side in ("<", ">="))
    known = earlier.select("user_id", "business_id").distinct()
    got = jobs.food_recommendations(spark, table_dir).cache()

    n_items = known.select("business_id").distinct().count()
    per_user = got.groupBy("user_id").agg(F.count("*").alias("n"), F.max("place").alias("last"), F.count_distinct("business_id").alias("different"))
    wrong = known.groupBy("user_id").agg(F.least(F.lit(10), n_items - F.count("*")).alias("due")).join(per_user, "user_id", "full")
    assert wrong.where("due > 0 AND NOT (n <=> due AND last <=> due AND different <=> due)").count() == 0
    assert got.join(known, ["user_id", "business_id"], "left_semi").count() == 0
    assert got.alias("a").join(got.alias("b"), "user_id").where("a.place < b.place AND a.expected_stars < b.expected_stars").count() == 0
    assert got.where("expected_stars NOT BETWEEN 1 AND 5 OR isnan(expected_stars)").count() == 0

    liked = later.groupBy("business_id").agg(F.avg("stars").alias("later"))
    popular = earlier.groupBy("business_id").count().orderBy(F.desc("count"), "business_id").limit(10)
    mean = later.agg(F.avg("stars")).first()[0]
    suggested = got.join(liked, "business_id").agg(F.avg("later")).first()[0]
    assert suggested > mean + 0.5 and suggested > popular.join(liked, "business_id").agg(F.avg("later")).first()[0] + 0.5


def test_few_businesses_and_none(spark):
    rows = [("u1", "a", 5), ("u1", "a", 3), ("u1", "b", 1), ("u2", "a", 4), ("u3", "a", 5), ("u3", "b", 2), ("u3", "c", 4)]
    ratings = spark.createDataFrame(rows, "user_id string, business_id string, stars int")
    got = {(r.user_id, r.place, r.business_id) for r in recommend(ratings).collect()}
    assert {(u, b) for u, _, b in got} == {("u1", "c"), ("u2", "b"), ("u2", "c")} and {p for u, p, _ in got if u == "u2"} == {1, 2}
    assert recommend(ratings.limit(0)).collect() == []
