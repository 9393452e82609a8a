"""Reference SQL (DuckDB dialect) for the final state of the streams."""

from __future__ import annotations

from starforge.plans.quality_sql import CHECKIN_MONTH_COUNTS_SQL
from starforge.plans.warehouse_sql import CHECKIN_CTE

# Review rows per non-null day, and those with a star rating.
DAILY_REVIEW_COUNTS_SQL = """
SELECT "date", count(*) AS n_reviews, count(stars) AS n_stars_rows
FROM review WHERE "date" IS NOT NULL GROUP BY "date"
"""

# Check-in entries per business, year and month, unparseable ones under nulls.
CHECKIN_MONTH_COUNTS_STREAM_SQL = CHECKIN_MONTH_COUNTS_SQL

# Runs of a business's valid check-ins with gaps under two hours.
BUSY_PERIODS_SQL = f"""
WITH {CHECKIN_CTE},
valid AS (SELECT business_id, ts FROM dated WHERE ts IS NOT NULL),
marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 2 HOUR THEN 0 ELSE 1 END AS opens
    FROM valid WINDOW w AS (PARTITION BY business_id ORDER BY ts)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY business_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS period FROM marked)
SELECT business_id, min(ts) AS started, max(ts) AS ended, count(*) AS n_checkins
FROM numbered GROUP BY business_id, period"""
