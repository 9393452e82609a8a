"""Exact reference answers (DuckDB dialect) that the sketch estimates approximate."""

from __future__ import annotations

from starforge.plans.analytics_sql import BUSINESS_CATEGORY_CTE, FACTS_CTE
from starforge.plans.warehouse_sql import FOOD_CTE, SURVIVING_CTE, _with

_BASE = (FOOD_CTE, SURVIVING_CTE, FACTS_CTE)

EXACT_DISTINCT_REVIEWERS_PER_BUSINESS_SQL = _with(*_BASE) + """
SELECT business_id, count(*) AS n_rows, count(DISTINCT user_id) AS users
FROM ffacts WHERE user_id IS NOT NULL GROUP BY business_id"""

EXACT_DISTINCT_USERS_PER_MONTH_SQL = _with(*_BASE) + """
SELECT CAST(year("date") AS INTEGER) AS year, CAST(month("date") AS INTEGER) AS month,
    count(*) AS n_rows, count(DISTINCT user_id) AS users
FROM ffacts WHERE user_id IS NOT NULL AND "date" IS NOT NULL GROUP BY 1, 2"""

REVIEW_LENGTHS_BY_CATEGORY_SQL = _with(*_BASE, BUSINESS_CATEGORY_CTE) + """
SELECT bc.category, length(f.text) AS len
FROM bc JOIN ffacts f ON f.business_id = bc.business_id
WHERE NOT f.isTip AND f.text IS NOT NULL"""
