"""Streams give the batch result, including after a stop and restart midway."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.plans import quality_sql
from starforge.plans.cleaning import FACT_REVIEW_SCHEMA, surviving_businesses
from starforge.sources.tables import read_input, table_path
from starforge.streaming import incremental as inc
from starforge.streaming.incremental_sql import DAILY_REVIEW_COUNTS_SQL
from tests.oracle import assert_matches_sql, duckdb_connection, spark_rows



def _write_chunks(table_file: str, folder: str, chunks: range, n_chunks: int) -> None:
    """Write rows of a table, in table order, as numbered chunk files."""
    table = pq.read_table(table_file)
    step = -(-table.num_rows // n_chunks)
    for i in chunks:
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="starforge-stream-")


def test_daily_counts_survive_restart(spark, sf_dir, work_dir):
    source = os.path.join(work_dir, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(work_dir, "out"), os.path.join(work_dir, "ckpt")
    _write_chunks(table_path(sf_dir, "review"), source, range(0, 3), 6)
    inc.start_daily_review_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    _write_chunks(table_path(sf_dir, "review"), source, range(3, 6), 6)
    inc.start_daily_review_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    result = inc.latest_counts(spark, out, ["date"], inc.DAILY_REVIEW_SCHEMA)
    assert_matches_sql(result, duckdb_connection(sf_dir), DAILY_REVIEW_COUNTS_SQL)


def test_old_changes_are_folded_together(spark, sf_dir, work_dir, monkeypatch):
    monkeypatch.setattr(inc, "COMPACT_EVERY", 2)
    source = os.path.join(work_dir, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(work_dir, "out"), os.path.join(work_dir, "ckpt")
    for chunks in (range(0, 5), range(5, 11)):
        _write_chunks(table_path(sf_dir, "review"), source, chunks, 11)
        inc.start_daily_review_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    assert len([name for name in os.listdir(out) if name.startswith("slot=")]) == 6
    result = inc.latest_counts(spark, out, ["date"], inc.DAILY_REVIEW_SCHEMA)
    assert_matches_sql(result, duckdb_connection(sf_dir), DAILY_REVIEW_COUNTS_SQL)


def test_checkin_counts_survive_restart(spark, sf_dir, work_dir):
    source = os.path.join(work_dir, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(work_dir, "out"), os.path.join(work_dir, "ckpt")
    _write_chunks(table_path(sf_dir, "checkin"), source, range(0, 2), 4)
    inc.start_checkin_month_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    _write_chunks(table_path(sf_dir, "checkin"), source, range(2, 4), 4)
    inc.start_checkin_month_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    result = inc.latest_counts(spark, out, ["business_id", "year", "month"], inc.CHECKIN_COUNT_SCHEMA)
    assert_matches_sql(result, duckdb_connection(sf_dir), quality_sql.CHECKIN_MONTH_COUNTS_SQL)


def test_fact_review_stream_survives_restart(spark, sf_dir, work_dir):
    reviews, tips = os.path.join(work_dir, "review"), os.path.join(work_dir, "tip")
    os.makedirs(reviews)
    os.makedirs(tips)
    out, ckpt = os.path.join(work_dir, "out"), os.path.join(work_dir, "ckpt")
    members = surviving_businesses(read_input(spark, sf_dir, "business")).select("business_id").cache()
    _write_chunks(table_path(sf_dir, "review"), reviews, range(0, 2), 4)
    _write_chunks(table_path(sf_dir, "tip"), tips, range(0, 1), 2)
    inc.start_fact_review_stream(spark, reviews, tips, members, out, ckpt, max_files_per_trigger=1)
    _write_chunks(table_path(sf_dir, "review"), reviews, range(2, 4), 4)
    _write_chunks(table_path(sf_dir, "tip"), tips, range(1, 2), 2)
    inc.start_fact_review_stream(spark, reviews, tips, members, out, ckpt, max_files_per_trigger=1)

    streamed = inc.appended_rows(spark, out, FACT_REVIEW_SCHEMA)
    batch = jobs.fact_review(spark, sf_dir)
    tip_ids = streamed.where("isTip").select("review_id")
    assert tip_ids.count() == tip_ids.distinct().count()
    assert tip_ids.where(~F.col("review_id").rlike("^tip-[0-9]+$")).count() == 0
    without_ids = [c for c in FACT_REVIEW_SCHEMA.fieldNames() if c != "review_id"]
    assert spark_rows(streamed.select(*without_ids)) == spark_rows(batch.select(*without_ids))
    reviews_only = "NOT isTip"
    assert spark_rows(streamed.where(reviews_only)) == spark_rows(batch.where(reviews_only))


def test_registered_stream_jobs_match_batch(spark, sf_dir):
    con = duckdb_connection(sf_dir)
    assert_matches_sql(jobs.stream_daily_review_counts(spark, sf_dir), con, DAILY_REVIEW_COUNTS_SQL)
    assert_matches_sql(jobs.stream_checkin_month_counts(spark, sf_dir), con, quality_sql.CHECKIN_MONTH_COUNTS_SQL)
