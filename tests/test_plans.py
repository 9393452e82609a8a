"""Plan checks: jobs run as JVM expressions, with filters and pruning at the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from starforge import jobs
from starforge.plans.cleaning import surviving_businesses
from starforge.plans.warehouse import fact_review
from starforge.sources.sinks import JdbcTarget
from starforge.sources.tables import RawInputs

BATCH_JOBS = [
    "dim_location", "dim_business", "dim_category", "bridge_business_category", "dim_attributes",
    "dim_schedule", "fact_checkin_month", "review_tip_union", "category_review_stats",
    "city_food_summary", "business_review_summary", "category_cooccurrence", "attribute_flag_share",
    "business_monthly_review_cumulative", "approx_review_length_quantiles",
    "approx_distinct_reviewers_per_business", "duplicate_row_report", "embedded_json_parse",
]


def _formatted_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf_dir, name):
    plan = _formatted_plan(getattr(jobs, name)(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} runs Python: {node}"


def test_business_filters_reach_the_scan(spark, sf_dir):
    plan = _formatted_plan(jobs.city_food_summary(spark, sf_dir))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("IsNotNull(categories)" in line and "IsNotNull(postal_code)" in line for line in pushed)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert not any("attributes" in line or "hours" in line for line in schemas)


def test_the_business_dimension_reads_no_nested_records(spark, sf_dir):
    """Its keys are laid out in a checkpoint, which must hold only what the table needs."""
    keyed = jobs._keyed_listings(spark, sf_dir)
    assert not {"attributes", "hours"} & set(keyed.columns)


def test_tips_without_ids_are_not_laid_out(spark, sf_dir):
    raw = RawInputs.read(spark, sf_dir)
    businesses = surviving_businesses(raw.business)
    without_ids = fact_review(raw.review, raw.tip, businesses, tip_ids=False)
    assert "ExistingRDD" not in _formatted_plan(without_ids)
    assert without_ids.where("isTip AND review_id IS NOT NULL").count() == 0
    assert without_ids.count() == fact_review(raw.review, raw.tip, businesses).count()


def test_jdbc_target_options_come_from_arguments():
    # Connection settings made up for the test; nothing connects.
    target = JdbcTarget(
        url="jdbc:oracle:thin:@db.example:1521/wh",
        properties={"user": "loader", "password": "example-only"},
        schema="STAR",
        column_types={"text": "VARCHAR(4000)"},
        num_partitions=8,
    )
    opts = target.write_options("review")
    assert opts["dbtable"] == "STAR.review"
    assert opts["url"].endswith("/wh") and opts["user"] == "loader"
    assert opts["createTableColumnTypes"] == "text VARCHAR(4000)"
    assert opts["numPartitions"] == "8"
