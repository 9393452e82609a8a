"""Sketch-based estimates over the review facts.

Distinct counts use HyperLogLog sketches and length quantiles use KLL
sketches. Both are mergeable: they are built with partial aggregation
inside each task and merged across tasks, so no group's raw values are ever
gathered in one place, and sketches built per business can be merged into
categories without joining raw review rows to the many-to-many bridge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.plans.cleaning import business_categories

# HyperLogLog precision: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# KLL accuracy parameter: rank error well under 1% at this size.
KLL_K = 1000


def _distinct_users():
    return F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K))


def distinct_reviewers_per_business(facts: DataFrame) -> DataFrame:
    """Per business: fact rows with a user, and the estimated distinct users."""
    return (
        facts.where(F.col("user_id").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), _distinct_users().alias("est_users"))
    )


def distinct_users_per_month(facts: DataFrame) -> DataFrame:
    """Per calendar month: fact rows with a user and date, and estimated distinct users."""
    return (
        facts.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rows"), _distinct_users().alias("est_users"))
    )


def review_length_quantiles(business: DataFrame, facts: DataFrame) -> DataFrame:
    """Per food category: review count and estimated median and 90th percentile
    length of review text, in Unicode code points."""
    per_business = (
        facts.where(~F.col("isTip") & F.col("text").isNotNull())
        .groupBy("business_id")
        .agg(F.kll_sketch_agg_bigint(F.length("text").cast("long"), KLL_K).alias("sketch"))
    )
    merged = (
        business_categories(business)
        .join(per_business, "business_id")
        .groupBy("category")
        .agg(F.kll_merge_agg_bigint("sketch", KLL_K).alias("sketch"))
    )
    quantiles = F.kll_sketch_get_quantile_bigint("sketch", F.array(F.lit(0.5), F.lit(0.9)))
    return merged.select(
        "category",
        F.kll_sketch_get_n_bigint("sketch").alias("n_reviews"),
        quantiles.getItem(0).cast("int").alias("p50_len"),
        quantiles.getItem(1).cast("int").alias("p90_len"),
    )
