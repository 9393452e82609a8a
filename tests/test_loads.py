"""Warehouse loads, their checks and the review stream, on the smallest tables."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.functions.parsing import strict_day, strict_int
from starforge.functions.records import parse_flag_record
from starforge.plans.analytics import _open_minutes
from starforge.plans.loads import table_fingerprint
from starforge.plans.prediction import review_star_predictions
from starforge.session import checkpoint_root, lasting_dir
from starforge.sources.tables import read_input


@pytest.fixture(scope="module")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_load_counts_match_the_tables_and_replace_them(spark, small_dir):
    for _ in range(2):
        counts = {r[0]: r[1] for r in jobs.warehouse_load(spark, small_dir).collect()}
    path = lasting_dir(spark, "warehouse", small_dir)
    assert len(counts) == 10
    assert counts == {name: spark.read.parquet(f"{path}/{name}").count() for name in counts}
    assert counts["review"] == jobs.fact_review(spark, small_dir).count() and counts["users"] == jobs.dim_user(spark, small_dir).count()
    assert all(r.n_rows == counts[r.relation.split(".")[0]] for r in jobs.warehouse_referential_check(spark, small_dir).collect())


def test_reload_changes_nothing(spark, small_dir):
    assert not any(r.changed for r in jobs.warehouse_reload_check(spark, small_dir).collect())


def test_reload_check_leaves_the_stored_warehouse_alone(spark, small_dir):
    jobs.warehouse_load(spark, small_dir)
    users = f"{lasting_dir(spark, 'warehouse', small_dir)}/users"
    files = spark.read.parquet(users).inputFiles()
    jobs.warehouse_reload_check(spark, small_dir)
    assert spark.read.parquet(users).inputFiles() == files
    assert not glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/runs/warehouse-reload-*")


def test_fingerprint_sees_a_value_that_moves_between_columns(spark):
    first, second = (table_fingerprint(spark.createDataFrame([row], "a int, b int")).first() for row in ((None, 5), (5, None)))
    assert first != second


def test_review_stream_resumes_from_a_uri(spark, small_dir):
    expected = jobs.fact_review(spark, small_dir).count()
    for _ in range(2):  # the second run finds nothing new
        assert jobs.stream_fact_review(spark, f"file://{small_dir}").count() == expected


def test_parsers_reject_what_follows_a_value(spark):
    row = spark.range(1).select(
        strict_int(F.lit("5\n")).alias("n"), strict_day(F.lit("2019-01-01\n")).alias("d"),
        parse_flag_record(F.lit("{'a': false} x"), ["a"])["a"].alias("x"), parse_flag_record(F.lit(" {'a': false} "), ["a"])["a"].alias("a"),
        _open_minutes(F.lit("99:99-10:00"))[0].alias("bad"), _open_minutes(F.lit("10:0-24:0"))[0].alias("good"),
    ).first()
    assert tuple(row) == (None, None, None, False, None, 840)


def test_star_model_learns_from_texts_that_tell_the_rating(spark, data_root):
    table_dir = os.path.join(data_root, "sf0.1")
    reviews = spark.read.parquet(f"{table_dir}/rated_review.parquet").dropDuplicates(["review_id"])
    scored = review_star_predictions(reviews.withColumn("business_id", F.col("review_id")), read_input(spark, table_dir, "business")).cache()
    right, constant = scored.where("stars = predicted_stars").count(), scored.groupBy("stars").count().agg(F.max("count")).first()[0]
    assert right > 1.2 * constant
