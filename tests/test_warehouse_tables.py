"""Each warehouse table equals its reference SQL, on regular and dirty data."""

from __future__ import annotations

import os

import pytest

from starforge import jobs
from starforge.plans import warehouse_sql as sql
from tests.oracle import assert_matches_sql, duckdb_connection

CASES = {
    "dim_location": (jobs.dim_location, sql.DIM_LOCATION_SQL),
    "dim_business": (jobs.dim_business, sql.DIM_BUSINESS_SQL),
    "dim_business_null_safe": (jobs.dim_business_null_safe, sql.DIM_BUSINESS_NULL_SAFE_SQL),
    "dim_category": (jobs.dim_category, sql.DIM_CATEGORY_SQL),
    "bridge_business_category": (jobs.bridge_business_category, sql.BRIDGE_BUSINESS_CATEGORY_SQL),
    "dim_user": (jobs.dim_user, sql.DIM_USER_SQL),
    "dim_user_preview": (jobs.dim_user_preview, sql.DIM_USER_PREVIEW_SQL),
    "fact_review": (jobs.fact_review, sql.FACT_REVIEW_SQL),
    "fact_review_text_clean": (jobs.fact_review_text_clean, sql.FACT_REVIEW_TEXT_CLEAN_SQL),
    "review_tip_union": (jobs.review_tip_union, sql.REVIEW_TIP_UNION_SQL),
    "dim_business_year": (jobs.dim_business_year, sql.DIM_BUSINESS_YEAR_SQL),
    "fact_checkin_month": (jobs.fact_checkin_month, sql.FACT_CHECKIN_MONTH_SQL),
    "dim_attributes": (jobs.dim_attributes, sql.DIM_ATTRIBUTES_SQL),
    "dim_schedule": (jobs.dim_schedule, sql.DIM_SCHEDULE_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_table_matches_reference_sql(spark, data_root, table_set, name):
    table_dir = os.path.join(data_root, table_set)
    job, query = CASES[name]
    assert_matches_sql(job(spark, table_dir), duckdb_connection(table_dir), query)
