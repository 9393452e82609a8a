"""Reference SQL (DuckDB dialect) for the data-quality views and loads."""

from __future__ import annotations

from starforge.plans.analytics_sql import FACTS_CTE, VALID_CHECKINS_CTE
from starforge.plans.warehouse_sql import CHECKIN_CTE, FOOD_CTE, LOCATION_CTE, SURVIVING_CTE, _with

_PRESENT = "({c} IS NOT NULL AND {c} <> '' AND {c} <> 'NULL')"

TIP_PARSE_QUARANTINE_SQL = f"""
WITH flagged AS (
    SELECT *, list_filter([
        CASE WHEN {_PRESENT.format(c='compliment_count')}
              AND NOT (regexp_full_match(compliment_count, '-?[0-9]+')
                       AND TRY_CAST(compliment_count AS INTEGER) IS NOT NULL)
             THEN 'compliment_count' END,
        CASE WHEN {_PRESENT.format(c='"date"')}
              AND NOT (regexp_full_match("date", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       AND try_strptime("date", '%Y-%m-%d') IS NOT NULL)
             THEN 'date' END
    ], lambda x: x IS NOT NULL) AS bad_fields
    FROM tip
)
SELECT business_id, compliment_count, "date", text, user_id, bad_fields FROM flagged
WHERE len(bad_fields) > 0"""

_POSITIONED = """
positioned AS (
    SELECT business_id, unnest(l) AS entry, CAST(generate_subscripts(l, 1) AS INTEGER) AS position
    FROM (SELECT business_id, string_split("date", ', ') AS l FROM checkin)
)"""

CHECKIN_PARSE_QUARANTINE_SQL = _with(_POSITIONED) + """
SELECT business_id, position, entry FROM positioned
WHERE NOT (regexp_full_match(entry, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
           AND try_strptime(entry, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""

CHECKIN_DATE_PARSE_SQL = _with(CHECKIN_CTE) + """
SELECT business_id, entry, "date", year, month FROM dated"""

CHECKIN_MONTH_COUNTS_SQL = _with(CHECKIN_CTE) + """
SELECT business_id, year, month, count(*) AS n_checkins FROM dated GROUP BY ALL"""

CATEGORY_TOKEN_EXPLODE_SQL = """
SELECT business_id, unnest(string_split(categories, ', ')) AS category FROM business"""

BUSINESS_LOCATION_ORPHANS_SQL = _with(FOOD_CTE) + """
SELECT business_id, list_filter([
    CASE WHEN latitude IS NULL THEN 'latitude' END, CASE WHEN longitude IS NULL THEN 'longitude' END,
    CASE WHEN state IS NULL THEN 'state' END, CASE WHEN city IS NULL THEN 'city' END,
    CASE WHEN postal_code IS NULL THEN 'postal_code' END, CASE WHEN address IS NULL THEN 'address' END
], lambda x: x IS NOT NULL) AS null_fields
FROM food
WHERE latitude IS NULL OR longitude IS NULL OR state IS NULL OR city IS NULL
   OR postal_code IS NULL OR address IS NULL"""

REVIEW_RESTRICTION_AUDIT_SQL = _with(FOOD_CTE, SURVIVING_CTE, FACTS_CTE) + """
SELECT 'union' AS stage, count(*) AS n_rows FROM facts
UNION ALL
SELECT 'restricted', count(*) FROM ffacts"""

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM \"{t}\")) AS n_distinct, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM \"{t}\")) AS n_repeats FROM \"{t}\""
    for t in ("business", "reviewer", "review", "tip", "checkin")
)

WAREHOUSE_TYPE_CONFORM_SQL = _with(FOOD_CTE, LOCATION_CTE) + """
SELECT CAST(latitude AS DECIMAL(19, 4)) AS latitude, CAST(longitude AS DECIMAL(19, 4)) AS longitude,
    state, city, postal_code, address, location_id
FROM location"""

BUSINESS_LAST_CHECKIN_SQL = _with(VALID_CHECKINS_CTE) + """
SELECT business_id, min(ts) AS first_checkin, max(ts) AS last_checkin, count(*) AS n_checkins
FROM valid GROUP BY business_id"""
