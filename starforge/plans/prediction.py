"""Predict a review's star rating from its text and its business.

The model is Spark ML end to end: text is tokenised and hashed into term
frequencies weighted by inverse document frequency; each review also
carries its business's listed stars and the smoothed mean rating of that
business's other training reviews; a multinomial logistic regression then scores
the five ratings. Its regularisation is chosen on a validation split of
the training reviews, so text that carries no signal about the rating
leaves a model no worse than always predicting the most common rating.

Reviews are split by a hash of ``review_id``: about 80% train the model and
the rest are held out and scored. Copies of a review share their id, so a
review never lands on both sides.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLDOUT_BUCKETS = 10  # reviews whose id hashes to bucket 0 or 1 are held out
HASHED_FEATURES = 1 << 12
# Regularisation strengths tried; a validation split of the training reviews picks one.
REGULARISATION = (0.01, 0.1, 1.0)
FITTED_ROWS = 200_000  # training reviews used to fit, about; a random sample where there are more
PRIOR_WEIGHT = 5.0  # pseudo-reviews pulling a business mean toward the global mean


def _split(review: DataFrame) -> tuple[DataFrame, DataFrame]:
    labelled = review.where(F.col("stars").isNotNull() & F.col("text").isNotNull()).select(
        "review_id", "business_id", "text", "stars",
        F.pmod(F.xxhash64("review_id"), F.lit(HOLDOUT_BUCKETS)).alias("bucket"),
    )
    return labelled.where(F.col("bucket") >= 2), labelled.where(F.col("bucket") < 2)


def _with_business_features(df: DataFrame, business: DataFrame, business_means: DataFrame | None, global_mean) -> DataFrame:
    """Add the listed stars and the business mean, which ``df`` holds already if no means are given."""
    listed = business.select("business_id", F.col("stars").alias("listed_stars")).dropDuplicates(["business_id"])
    if business_means is not None:
        df = df.join(business_means, "business_id", "left")
    return (
        df.join(listed, "business_id", "left")
        .select(
            "*",
            F.coalesce(F.col("listed_stars"), global_mean).alias("listed_feature"),
            F.coalesce(F.col("business_mean"), global_mean).alias("mean_feature"),
        )
    )


def review_star_predictions(review: DataFrame, business: DataFrame, fitted_rows: int = FITTED_ROWS) -> DataFrame:
    """Held-out reviews with their true and predicted star rating.

    Columns: review_id, business_id, stars, predicted_stars (int 1..5),
    p_predicted (the model's probability of that rating).
    """
    train, held_out = _split(review)
    totals = train.agg(F.avg("stars").alias("mean"), F.count(F.lit(1)).alias("n")).first()
    prior = F.lit(float(totals.mean or 3.0))
    sums = train.groupBy("business_id").agg(F.sum("stars").alias("star_sum"), F.count(F.lit(1)).alias("star_n"))

    def mean_of(total: Column, n: Column) -> Column:
        return ((total + prior * PRIOR_WEIGHT) / (n + PRIOR_WEIGHT)).alias("business_mean")

    held_f = _with_business_features(
        held_out, business, sums.select("business_id", mean_of(F.col("star_sum"), F.col("star_n"))), prior
    )
    # A review that is fitted must not see its own rating in its business's mean.
    fitted = train.sample(min(1.0, fitted_rows / max(totals.n, 1)), seed=7)
    others = fitted.join(sums, "business_id", "left").select(
        fitted["*"], mean_of(F.coalesce(F.col("star_sum") - F.col("stars"), F.lit(0)), F.coalesce(F.col("star_n") - 1, F.lit(0)))
    )
    fitted_f = _with_business_features(others, business, None, prior).withColumn("label", (F.col("stars") - 1).cast("double"))

    features = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=HASHED_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2),
        VectorAssembler(inputCols=["tfidf", "listed_feature", "mean_feature"], outputCol="features"),
    ]).fit(fitted_f)
    classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, family="multinomial")
    search = TrainValidationSplit(
        estimator=classifier,
        estimatorParamMaps=ParamGridBuilder().addGrid(classifier.regParam, list(REGULARISATION)).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy"),
        trainRatio=0.8,
        seed=7,
    )
    prepared = features.transform(fitted_f).select("features", "label").persist()
    model = search.fit(prepared).bestModel
    prepared.unpersist()
    scored = model.transform(features.transform(held_f))
    return scored.select(
        "review_id",
        "business_id",
        "stars",
        (F.col("prediction") + 1).cast("int").alias("predicted_stars"),
        F.array_max(vector_to_array("probability")).alias("p_predicted"),
    )
