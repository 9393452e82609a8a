"""Data-quality views, quarantines and conforming equal their reference SQL."""

from __future__ import annotations

import os

import pytest

from starforge import jobs
from starforge.plans import quality_sql as sql
from starforge.plans import warehouse_sql
from tests.oracle import assert_matches_sql, duckdb_connection

CASES = {
    "tip_parse_quarantine": (jobs.tip_parse_quarantine, sql.TIP_PARSE_QUARANTINE_SQL),
    "checkin_parse_quarantine": (jobs.checkin_parse_quarantine, sql.CHECKIN_PARSE_QUARANTINE_SQL),
    "checkin_date_parse": (jobs.checkin_date_parse, sql.CHECKIN_DATE_PARSE_SQL),
    "checkin_month_counts": (jobs.checkin_month_counts, sql.CHECKIN_MONTH_COUNTS_SQL),
    "category_token_explode": (jobs.category_token_explode, sql.CATEGORY_TOKEN_EXPLODE_SQL),
    "business_location_orphans": (jobs.business_location_orphans, sql.BUSINESS_LOCATION_ORPHANS_SQL),
    "review_restriction_audit": (jobs.review_restriction_audit, sql.REVIEW_RESTRICTION_AUDIT_SQL),
    "duplicate_row_report": (jobs.duplicate_row_report, sql.DUPLICATE_ROW_REPORT_SQL),
    "warehouse_type_conform": (jobs.warehouse_type_conform, sql.WAREHOUSE_TYPE_CONFORM_SQL),
    "business_last_checkin": (jobs.business_last_checkin, sql.BUSINESS_LAST_CHECKIN_SQL),
    "embedded_json_parse": (jobs.embedded_json_parse, warehouse_sql.EMBEDDED_JSON_PARSE_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_view_matches_reference_sql(spark, data_root, table_set, name):
    table_dir = os.path.join(data_root, table_set)
    job, query = CASES[name]
    assert_matches_sql(job(spark, table_dir), duckdb_connection(table_dir), query)
