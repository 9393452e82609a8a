"""The star-rating model is scored on held-out reviews against constant predictors."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starforge import jobs


def test_held_out_accuracy_matches_best_constant(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.1")
    scored = jobs.review_star_prediction(spark, table_dir).cache()
    n = scored.count()
    assert n > 0
    assert scored.where(~F.col("predicted_stars").between(1, 5)).count() == 0
    accuracy = scored.where(F.col("stars") == F.col("predicted_stars")).count() / n
    top = scored.groupBy("stars").count().orderBy(F.desc("count")).first()
    majority = top["count"] / n
    mae = scored.agg(F.avg(F.abs(F.col("stars") - F.col("predicted_stars")))).first()[0]
    mae_const = scored.agg(F.avg(F.abs(F.col("stars") - F.lit(top["stars"])))).first()[0]
    # The test tables' review text and businesses carry no rating signal, so
    # the best achievable held-out score is that of the best constant.
    assert accuracy >= majority - 0.01
    assert mae <= mae_const + 0.05
