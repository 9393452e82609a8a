"""Business ratings corrected for how harsh or generous their reviewers are.

Each rating is explained as mean + reviewer part + business part. The parts
minimise the squared errors plus ``penalty`` times their own squares, which
has exactly one solution. Eliminating the reviewer parts leaves one linear
equation per business, solved by the conjugate gradient method: each step
sends the business values to the reviewers and back, as two joins and two
aggregations over the (reviewer, business) pairs.

Only single rows reach the driver. Every step's values are checkpointed, so a
lost executor repeats one step at most and plans do not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import checkpoint_root

PENALTY = 5.0


def adjusted_ratings(
    ratings: DataFrame, penalty: float = PENALTY, tolerance: float = 1e-5, max_steps: int = 500
) -> DataFrame:
    """Rate each business by the mean plus its own part.

    ``ratings`` has ``user_id``, ``business_id`` and ``stars``, none null.
    Columns: business_id, n_reviews, avg_stars, adjusted_stars, the last
    within ``tolerance`` stars of the exact solution. Raises RuntimeError if
    ``max_steps`` do not suffice.
    """
    checkpoint_root(ratings.sparkSession)
    pairs = (
        ratings.groupBy("user_id", "business_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("stars").cast("double")).alias("star_sum"))
        .checkpoint()
    )
    mean = pairs.agg(F.sum("star_sum") / F.sum("n")).first()[0]
    if mean is None:
        mean = 0.0

    def through_reviewers(per_pair: DataFrame) -> DataFrame:
        """Sum ``value`` per reviewer, shrink it, and sum it up per business as ``back``."""
        users = per_pair.groupBy("user_id").agg((F.sum("value") / (F.sum("n") + penalty)).alias("part"))
        return pairs.join(users, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("part")).alias("back"))

    excess = F.col("star_sum") - F.col("n") * mean
    businesses = pairs.groupBy("business_id").agg(
        F.sum("n").alias("n_reviews"), F.sum("star_sum").alias("star_sum"), F.sum(excess).alias("excess")
    )
    weight = F.col("n_reviews") + penalty
    state = (
        businesses.join(through_reviewers(pairs.withColumn("value", excess)), "business_id")
        .withColumn("residual", F.col("excess") - F.col("back"))
        .select("business_id", "n_reviews", "star_sum", F.lit(0.0).alias("part"), "residual",
                (F.col("residual") / weight).alias("direction"))
        .checkpoint()
    )
    size = F.sum(F.col("residual") * F.col("residual") / weight)
    worst = F.max(F.abs("residual"))
    norm, largest = state.agg(size, worst).first()
    steps = 0
    # Each equation's own weight exceeds its other weights by at least the penalty,
    # so no part is further off than the largest residual divided by the penalty.
    while largest is not None and largest > tolerance * penalty:
        if steps == max_steps:
            raise RuntimeError(f"ratings did not settle within {max_steps} steps")
        steps += 1
        sent = pairs.join(state.select("business_id", "direction"), "business_id")
        moved = (
            state.join(through_reviewers(sent.withColumn("value", F.col("n") * F.col("direction"))), "business_id")
            .withColumn("image", weight * F.col("direction") - F.col("back"))
            .drop("back")
            .checkpoint()
        )
        length = norm / moved.agg(F.sum(F.col("direction") * F.col("image"))).first()[0]
        stepped = moved.withColumns({
            "part": F.col("part") + length * F.col("direction"),
            "residual": F.col("residual") - length * F.col("image"),
        }).drop("image")
        new_norm, largest = stepped.agg(size, worst).first()
        state = stepped.withColumn("direction", F.col("residual") / weight + (new_norm / norm) * F.col("direction"))
        norm = new_norm
    return state.select(
        "business_id",
        "n_reviews",
        (F.col("star_sum") / F.col("n_reviews")).alias("avg_stars"),
        (F.col("part") + mean).alias("adjusted_stars"),
    )
