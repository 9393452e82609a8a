"""Reference SQL (DuckDB dialect) stating what the warehouse tables hold.

Each constant is a complete query over the raw tables registered as views
named ``business``, ``reviewer``, ``review``, ``tip`` and ``checkin``. The
tests run them with DuckDB and compare the rows with the Spark jobs. Keys
are numbered 1..n in the same order as the Spark jobs number them.
"""

from __future__ import annotations

from starforge.sources.schemas import EMBEDDED_RECORDS, PLAIN_ATTRIBUTES, WEEKDAYS

# Shared common table expressions.
FOOD_CTE = """
food AS (
    SELECT DISTINCT * FROM business
    WHERE list_has_any(string_split(categories, ', '), ['Food', 'Fast Food'])
)"""

SURVIVING_CTE = """
surviving AS (
    SELECT * FROM food
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND state IS NOT NULL
      AND city IS NOT NULL AND postal_code IS NOT NULL AND address IS NOT NULL
)"""

LOCATION_CTE = """
location AS (
    SELECT *, row_number() OVER (ORDER BY latitude NULLS FIRST, longitude NULLS FIRST,
        state NULLS FIRST, city NULLS FIRST, postal_code NULLS FIRST, address NULLS FIRST) AS location_id
    FROM (SELECT DISTINCT latitude, longitude, state, city, postal_code, address FROM food)
)"""

KEYED_FOOD_CTE = """
keyed_food AS (
    SELECT *, row_number() OVER (ORDER BY business_id) AS business_key FROM food
)"""

CATEGORY_CTE = """
tokens AS (
    SELECT business_id, unnest(string_split(categories, ', ')) AS name FROM food
),
categories AS (
    SELECT name, row_number() OVER (ORDER BY name) AS category_id
    FROM (SELECT DISTINCT name FROM tokens)
)"""

TIPS_CTE = """
numbered_tips AS (
    SELECT *, row_number() OVER (ORDER BY business_id NULLS FIRST, compliment_count NULLS FIRST,
        "date" NULLS FIRST, md5(text) NULLS FIRST, user_id NULLS FIRST) AS tip_n
    FROM tip
),
tips AS (
    SELECT 'tip-' || tip_n AS review_id, NULLIF(user_id, 'NULL') AS user_id,
        NULLIF(business_id, 'NULL') AS business_id,
        CAST(NULL AS INTEGER) AS cool, CAST(NULL AS INTEGER) AS funny,
        CAST(NULL AS INTEGER) AS useful, CAST(NULL AS INTEGER) AS stars,
        NULLIF(text, 'NULL') AS text,
        CASE WHEN regexp_full_match(NULLIF("date", 'NULL'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE) END AS "date",
        true AS isTip
    FROM numbered_tips
),
reviews AS (
    SELECT review_id, user_id, business_id, cool, funny, useful, stars, text, "date", false AS isTip
    FROM review
),
stacked AS (
    SELECT * FROM reviews UNION ALL SELECT * FROM tips
)"""

# Tips of other businesses are dropped before the rest are numbered.
FOOD_TIPS_CTE = TIPS_CTE.replace("FROM tip\n", "FROM tip WHERE business_id IN (SELECT business_id FROM surviving)\n")

CHECKIN_CTE = """
entries AS (
    SELECT business_id, unnest(string_split("date", ', ')) AS entry FROM checkin
),
parsed AS (
    SELECT business_id, entry,
        CASE WHEN regexp_full_match(entry, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
             THEN try_strptime(entry, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM entries
),
dated AS (
    SELECT business_id, entry, ts, CAST(ts AS DATE) AS "date",
        CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month
    FROM parsed
),
years AS (
    SELECT business_id, year, row_number() OVER (ORDER BY business_id, year NULLS FIRST) AS year_id
    FROM (SELECT DISTINCT business_id, year FROM dated)
)"""

_MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August",
           "September", "October", "November", "December")


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


DIM_LOCATION_SQL = _with(FOOD_CTE, LOCATION_CTE) + "SELECT * FROM location"

DIM_BUSINESS_SQL = _with(FOOD_CTE, LOCATION_CTE, KEYED_FOOD_CTE) + """
SELECT k.business_id, k.business_key AS schedule_id, l.location_id, k.stars, k.review_count
FROM keyed_food k JOIN location l
  ON k.latitude = l.latitude AND k.longitude = l.longitude AND k.state = l.state
 AND k.city = l.city AND k.postal_code = l.postal_code AND k.address = l.address"""

DIM_BUSINESS_NULL_SAFE_SQL = _with(FOOD_CTE, LOCATION_CTE, KEYED_FOOD_CTE) + """
SELECT k.business_id, k.business_key AS schedule_id, l.location_id, k.stars, k.review_count
FROM keyed_food k JOIN location l
  ON k.latitude IS NOT DISTINCT FROM l.latitude AND k.longitude IS NOT DISTINCT FROM l.longitude
 AND k.state IS NOT DISTINCT FROM l.state AND k.city IS NOT DISTINCT FROM l.city
 AND k.postal_code IS NOT DISTINCT FROM l.postal_code AND k.address IS NOT DISTINCT FROM l.address"""

DIM_CATEGORY_SQL = _with(FOOD_CTE, CATEGORY_CTE) + "SELECT name, category_id FROM categories"

BRIDGE_BUSINESS_CATEGORY_SQL = _with(FOOD_CTE, CATEGORY_CTE) + """
SELECT t.business_id, c.category_id FROM tokens t JOIN categories c ON t.name = c.name"""

DIM_USER_SQL = """
SELECT user_id, average_stars, cool, fans, funny, useful, review_count FROM reviewer"""

DIM_USER_PREVIEW_SQL = DIM_USER_SQL + "\nORDER BY user_id LIMIT 20"

FACT_REVIEW_SQL = _with(FOOD_CTE, SURVIVING_CTE, FOOD_TIPS_CTE) + """
SELECT * FROM stacked WHERE business_id IN (SELECT business_id FROM surviving)"""

FACT_REVIEW_TEXT_CLEAN_SQL = _with(FOOD_CTE, SURVIVING_CTE, FOOD_TIPS_CTE) + """
SELECT review_id, user_id, business_id, cool, funny, useful, stars,
    replace(text, chr(10), '') AS text, "date", isTip
FROM stacked WHERE business_id IN (SELECT business_id FROM surviving)"""

REVIEW_TIP_UNION_SQL = _with(TIPS_CTE) + "SELECT * FROM stacked"

DIM_BUSINESS_YEAR_SQL = _with(CHECKIN_CTE) + "SELECT business_id, year, year_id FROM years"

FACT_CHECKIN_MONTH_SQL = _with(CHECKIN_CTE) + """
SELECT d.business_id, d.year, y.year_id, """ + ", ".join(
    f"count_if(d.month = {i}) AS {m}" for i, m in enumerate(_MONTHS, start=1)
) + """
FROM dated d JOIN years y ON d.business_id = y.business_id AND d.year = y.year
WHERE d.year IS NOT NULL
GROUP BY d.business_id, d.year, y.year_id"""


def _flag_sql(record: str, flag: str, python_literals: bool) -> str:
    """DuckDB expression for one boolean flag of an embedded record text."""
    text = f"attributes.{record}"
    if python_literals:
        text = (
            f"regexp_replace(regexp_replace(regexp_replace(regexp_replace({text}, "
            r"'\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g'), '\bNone\b', 'null', 'g'), "
            r"'(^|[^A-Za-z0-9_])u([''\x22])', '\1\2', 'g')"
        )
        readable = "true"
    else:
        readable = (
            f"NOT regexp_matches({text}, " + r"'\bTrue\b|\bFalse\b|\bNone\b|(^|[^A-Za-z0-9_])u[''\x22]')"
        )
    as_json = f"replace({text}, '''', '\"')"
    return (
        f"CASE WHEN {readable} AND json_valid({as_json}) "
        f"AND json_type({as_json}, '$.{flag}') = 'BOOLEAN' "
        f"THEN CAST(json_extract_string({as_json}, '$.{flag}') AS BOOLEAN) END AS {flag}"
    )


def _flags_sql(python_literals: bool) -> str:
    return ",\n    ".join(
        _flag_sql(record, flag, python_literals)
        for record, flags in EMBEDDED_RECORDS.items()
        for flag in flags
    )


DIM_ATTRIBUTES_SQL = _with(FOOD_CTE, KEYED_FOOD_CTE) + (
    "SELECT business_id,\n    "
    + ",\n    ".join(f"attributes.{a} AS {a}" for a in PLAIN_ATTRIBUTES)
    + ",\n    "
    + _flags_sql(python_literals=True)
    + ",\n    business_key AS Attribute_id\nFROM keyed_food"
)

EMBEDDED_JSON_PARSE_SQL = (
    "WITH businesses AS (SELECT DISTINCT business_id, attributes FROM business)\n"
    "SELECT business_id,\n    " + _flags_sql(python_literals=False) + "\nFROM businesses"
)

DIM_SCHEDULE_SQL = _with(FOOD_CTE, KEYED_FOOD_CTE) + (
    "SELECT attributes.Open24Hours AS Open24Hours, "
    + ", ".join(f"hours.{d} AS {d}" for d in WEEKDAYS)
    + ", business_key AS schedule_id FROM keyed_food"
)
