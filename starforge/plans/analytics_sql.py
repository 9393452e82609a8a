"""Reference SQL (DuckDB dialect) stating what each report returns.

Queries run over the raw tables registered as views; the tests compare
them with the Spark reports.
"""

from __future__ import annotations

from starforge.plans.warehouse_sql import CHECKIN_CTE, FOOD_CTE, SURVIVING_CTE, _flags_sql, _with
from starforge.sources.schemas import EMBEDDED_RECORDS, PLAIN_ATTRIBUTES, WEEKDAYS

# Fact rows of surviving food businesses, without ids.
FACTS_CTE = """
facts AS (
    SELECT user_id, business_id, stars, text, "date", false AS isTip FROM review
    UNION ALL
    SELECT NULLIF(user_id, 'NULL'), NULLIF(business_id, 'NULL'), CAST(NULL AS INTEGER),
        NULLIF(text, 'NULL'),
        CASE WHEN regexp_full_match(NULLIF("date", 'NULL'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime("date", '%Y-%m-%d') AS DATE) END,
        true
    FROM tip
),
ffacts AS (
    SELECT * FROM facts WHERE business_id IN (SELECT business_id FROM surviving)
)"""

BUSINESS_CATEGORY_CTE = """
bc AS (
    SELECT DISTINCT business_id, category
    FROM (SELECT business_id, unnest(string_split(categories, ', ')) AS category FROM surviving)
),
category_names AS (
    SELECT DISTINCT category
    FROM (SELECT unnest(string_split(categories, ', ')) AS category FROM food)
)"""

VALID_CHECKINS_CTE = CHECKIN_CTE + """,
valid AS (SELECT * FROM dated WHERE ts IS NOT NULL)"""

_BASE = (FOOD_CTE, SURVIVING_CTE, FACTS_CTE)

CATEGORY_REVIEW_STATS_SQL = _with(*_BASE, BUSINESS_CATEGORY_CTE) + """
SELECT n.category,
    count(DISTINCT bc.business_id) AS n_businesses,
    count(f.business_id) FILTER (WHERE NOT f.isTip) AS n_reviews,
    count(f.business_id) FILTER (WHERE f.isTip) AS n_tips,
    avg(f.stars) FILTER (WHERE NOT f.isTip) AS avg_stars
FROM category_names n
LEFT JOIN bc ON bc.category = n.category
LEFT JOIN ffacts f ON f.business_id = bc.business_id
GROUP BY n.category"""

CITY_FOOD_SUMMARY_SQL = _with(*_BASE) + """,
per_business AS (
    SELECT business_id, count(*) FILTER (WHERE NOT isTip) AS r, count(*) FILTER (WHERE isTip) AS t
    FROM ffacts GROUP BY business_id
)
SELECT s.state, s.city, count(*) AS n_businesses, avg(s.stars) AS avg_business_stars,
    CAST(coalesce(sum(p.r), 0) AS BIGINT) AS n_reviews, CAST(coalesce(sum(p.t), 0) AS BIGINT) AS n_tips
FROM surviving s LEFT JOIN per_business p ON p.business_id = s.business_id
GROUP BY s.state, s.city"""

MONTHLY_REVIEW_VOLUME_SQL = _with(*_BASE) + """
SELECT CAST(year("date") AS INTEGER) AS year, CAST(month("date") AS INTEGER) AS month,
    count(*) FILTER (WHERE NOT isTip) AS n_reviews, count(*) FILTER (WHERE isTip) AS n_tips,
    avg(stars) FILTER (WHERE NOT isTip) AS avg_stars
FROM ffacts WHERE "date" IS NOT NULL GROUP BY 1, 2"""

_MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August",
           "September", "October", "November", "December")

BUSINESS_YEAR_CHECKIN_TOTALS_SQL = _with(VALID_CHECKINS_CTE) + """,
cells AS (
    SELECT business_id, year, month, count(*) AS n FROM valid GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY business_id, year ORDER BY n DESC, month) AS r,
        sum(n) OVER (PARTITION BY business_id, year) AS total
    FROM cells
)
SELECT business_id, year, CAST(total AS BIGINT) AS total, month AS peak_month FROM ranked WHERE r = 1"""

TOP_BUSINESSES_BY_CHECKINS_SQL = _with(VALID_CHECKINS_CTE) + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, business_id) AS INTEGER) AS rank,
    business_id, count(*) AS n_checkins
FROM valid GROUP BY business_id
ORDER BY rank LIMIT 10"""

TOP_CATEGORIES_BY_REVIEWS_SQL = _with(*_BASE, BUSINESS_CATEGORY_CTE) + """,
counts AS (
    SELECT n.category, count(f.business_id) FILTER (WHERE NOT f.isTip) AS n_reviews
    FROM category_names n
    LEFT JOIN bc ON bc.category = n.category
    LEFT JOIN ffacts f ON f.business_id = bc.business_id
    GROUP BY n.category
)
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, category) AS INTEGER) AS rank, category, n_reviews
FROM counts ORDER BY rank LIMIT 20"""

USER_FOOD_ACTIVITY_SQL = _with(*_BASE) + """
SELECT f.user_id, count(*) FILTER (WHERE NOT isTip) AS n_reviews, count(*) FILTER (WHERE isTip) AS n_tips,
    avg(stars) FILTER (WHERE NOT isTip) AS avg_stars_given,
    f.user_id IN (SELECT user_id FROM reviewer) AS known
FROM ffacts f WHERE f.user_id IS NOT NULL GROUP BY f.user_id"""

BUSINESS_RATING_DRIFT_SQL = _with(*_BASE) + """
SELECT s.business_id, s.stars AS listed_stars, count(*) AS n_reviews, avg(f.stars) AS mean_review_stars,
    avg(f.stars) - s.stars AS drift
FROM surviving s JOIN ffacts f ON f.business_id = s.business_id
WHERE NOT f.isTip AND f.stars IS NOT NULL
GROUP BY s.business_id, s.stars"""

_FLAGS = [f for flags in EMBEDDED_RECORDS.values() for f in flags]

ATTRIBUTE_FLAG_SHARE_SQL = _with(FOOD_CTE) + ",\nparsed AS (SELECT " + _flags_sql(True) + " FROM food)\n" + (
    "\nUNION ALL\n".join(
        f"SELECT '{f}' AS flag, count(*) FILTER (WHERE {f}) AS n_true, "
        f"count(*) FILTER (WHERE NOT {f}) AS n_false, count(*) FILTER (WHERE {f} IS NULL) AS n_null FROM parsed"
        for f in _FLAGS
    )
)

SCHEDULE_OPEN_DAYS_SQL = _with(FOOD_CTE) + (
    "SELECT business_id, CAST("
    + " + ".join(f"(CASE WHEN hours.{d} IS NOT NULL THEN 1 ELSE 0 END)" for d in WEEKDAYS)
    + " AS INTEGER) AS open_days, coalesce(attributes.Open24Hours = 'True', false) AS open_24h FROM food"
)

CATEGORY_COOCCURRENCE_SQL = _with(FOOD_CTE) + """,
tokens AS (
    SELECT DISTINCT business_id, unnest(string_split(categories, ', ')) AS category FROM food
),
dedup AS (SELECT DISTINCT business_id, category FROM tokens)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_businesses
FROM dedup a JOIN dedup b ON a.business_id = b.business_id AND a.category < b.category
GROUP BY 1, 2"""

CHECKIN_MONTH_SHARE_SQL = _with(VALID_CHECKINS_CTE) + """,
months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
per_month AS (SELECT month, count(*) AS n FROM valid GROUP BY month)
SELECT m.month, CAST(coalesce(p.n, 0) AS BIGINT) AS n_checkins,
    coalesce(p.n, 0) / (SELECT count(*) FROM valid) AS share
FROM months m LEFT JOIN per_month p ON p.month = m.month"""

STAR_DISTRIBUTION_BY_STATE_SQL = _with(*_BASE) + """
SELECT s.state, f.stars, count(*) AS n_reviews
FROM ffacts f JOIN surviving s ON s.business_id = f.business_id
WHERE NOT f.isTip AND f.stars IS NOT NULL GROUP BY 1, 2"""

BUSINESS_MONTHLY_REVIEW_CUMULATIVE_SQL = _with(*_BASE) + """,
per_month AS (
    SELECT business_id, CAST(year("date") AS INTEGER) AS year, CAST(month("date") AS INTEGER) AS month,
        count(*) AS n_reviews
    FROM ffacts WHERE NOT isTip AND "date" IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CAST(sum(n_reviews) OVER (PARTITION BY business_id ORDER BY year, month) AS BIGINT)
    AS cumulative_reviews
FROM per_month"""

LOCATION_SHARED_BUSINESSES_SQL = _with(FOOD_CTE, SURVIVING_CTE) + """
SELECT latitude, longitude, state, city, postal_code, address, count(DISTINCT business_id) AS n_businesses
FROM surviving GROUP BY ALL HAVING count(DISTINCT business_id) >= 2"""

TOP_REVIEWED_BUSINESSES_SQL = _with(*_BASE) + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, business_id) AS INTEGER) AS rank,
    business_id, count(*) AS n_rows
FROM ffacts GROUP BY business_id ORDER BY rank LIMIT 10"""

BUSINESS_YEAR_ACTIVITY_SQL = _with(*_BASE, VALID_CHECKINS_CTE) + """,
visits AS (SELECT business_id, year, count(*) AS n_checkins FROM valid GROUP BY 1, 2),
writing AS (
    SELECT business_id, CAST(year("date") AS INTEGER) AS year,
        count(*) FILTER (WHERE NOT isTip) AS n_reviews, count(*) FILTER (WHERE isTip) AS n_tips
    FROM ffacts WHERE "date" IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(v.business_id, w.business_id) AS business_id, coalesce(v.year, w.year) AS year,
    coalesce(v.n_checkins, 0) AS n_checkins, coalesce(w.n_reviews, 0) AS n_reviews,
    coalesce(w.n_tips, 0) AS n_tips
FROM visits v FULL OUTER JOIN writing w ON v.business_id = w.business_id AND v.year = w.year"""

FOOD_REVIEWERS_SQL = _with(*_BASE) + """
SELECT user_id, average_stars, cool, fans, funny, useful, review_count FROM reviewer
WHERE user_id IN (SELECT user_id FROM ffacts)"""

ATTRIBUTE_LONG_FORM_SQL = _with(FOOD_CTE) + "\nUNION ALL\n".join(
    f"SELECT business_id, '{a}' AS attribute, attributes.{a} AS value FROM food WHERE attributes.{a} IS NOT NULL"
    for a in PLAIN_ATTRIBUTES
)

DISTINCT_SCHEDULES_SQL = _with(FOOD_CTE) + (
    "SELECT attributes.Open24Hours AS Open24Hours, "
    + ", ".join(f"hours.{d} AS {d}" for d in WEEKDAYS)
    + ", count(*) AS n_businesses FROM food GROUP BY ALL"
)

BUSINESS_REVIEW_SUMMARY_SQL = _with(*_BASE) + """
SELECT s.business_id, count(f.business_id) FILTER (WHERE NOT f.isTip) AS n_reviews,
    count(f.business_id) FILTER (WHERE f.isTip) AS n_tips,
    avg(f.stars) FILTER (WHERE NOT f.isTip) AS avg_stars,
    min(f."date") AS first_date, max(f."date") AS last_date
FROM surviving s LEFT JOIN ffacts f ON f.business_id = s.business_id
GROUP BY s.business_id"""

CATEGORY_MONTHLY_CHECKINS_SQL = _with(FOOD_CTE, SURVIVING_CTE, BUSINESS_CATEGORY_CTE, VALID_CHECKINS_CTE) + """
SELECT bc.category, v.month, count(*) AS n_checkins
FROM bc JOIN valid v ON v.business_id = bc.business_id GROUP BY 1, 2"""

CATEGORY_YEAR_REVIEW_TREND_SQL = _with(*_BASE, BUSINESS_CATEGORY_CTE) + """
SELECT bc.category, CAST(year(f."date") AS INTEGER) AS year, count(*) AS n_reviews, avg(f.stars) AS avg_stars
FROM bc JOIN ffacts f ON f.business_id = bc.business_id
WHERE NOT f.isTip AND f."date" IS NOT NULL GROUP BY 1, 2"""

PRICE_RANGE_RATING_SQL = _with(*_BASE) + """
SELECT s.attributes.RestaurantsPriceRange2 AS price_range, count(DISTINCT s.business_id) AS n_businesses,
    count(f.business_id) AS n_reviews, avg(f.stars) AS avg_stars
FROM surviving s LEFT JOIN (SELECT * FROM ffacts WHERE NOT isTip) f ON f.business_id = s.business_id
GROUP BY 1"""


def _day_minutes_sql(day: str) -> tuple[str, str]:
    text = f"hours.{day}"
    valid = f"regexp_full_match({text}, '[0-9]{{1,2}}:[0-9]{{1,2}}-[0-9]{{1,2}}:[0-9]{{1,2}}')"
    opens = (f"(CAST(split_part(split_part({text}, '-', 1), ':', 1) AS INTEGER) * 60 + "
             f"CAST(split_part(split_part({text}, '-', 1), ':', 2) AS INTEGER))")
    closes = (f"(CAST(split_part(split_part({text}, '-', 2), ':', 1) AS INTEGER) * 60 + "
              f"CAST(split_part(split_part({text}, '-', 2), ':', 2) AS INTEGER))")
    minutes = (f"CASE WHEN {valid} THEN CASE WHEN {closes} > {opens} THEN {closes} - {opens} "
               f"WHEN {closes} = {opens} THEN 1440 ELSE {closes} + 1440 - {opens} END END")
    late = f"CASE WHEN {valid} THEN {closes} < {opens} END"
    return minutes, late


def _weekly_open_hours_sql() -> str:
    days = [_day_minutes_sql(d) for d in WEEKDAYS]
    readable = " + ".join(f"(CASE WHEN ({m}) IS NOT NULL THEN 1 ELSE 0 END)" for m, _ in days)
    minutes = " + ".join(f"coalesce({m}, 0)" for m, _ in days)
    late = " + ".join(f"(CASE WHEN {p} THEN 1 ELSE 0 END)" for _, p in days)
    return _with(FOOD_CTE) + (
        f"SELECT business_id, CAST({readable} AS INTEGER) AS readable_days, "
        f"CAST({minutes} AS BIGINT) AS weekly_open_minutes, "
        f"CAST({late} AS INTEGER) AS past_midnight_days FROM food"
    )


WEEKLY_OPEN_HOURS_SQL = _weekly_open_hours_sql()

REVIEWER_COHORT_RETENTION_SQL = _with(*_BASE) + """
, active AS (
    SELECT DISTINCT user_id, year("date") AS y FROM ffacts WHERE user_id IS NOT NULL AND "date" IS NOT NULL
),
firsts AS (SELECT user_id, min(y) AS cohort FROM active GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort)
SELECT CAST(cohort AS INTEGER) AS cohort_year, CAST(y AS INTEGER) AS activity_year,
    any_value(n) AS n_cohort, count(*) AS n_active, count(*) / any_value(n) AS share
FROM active JOIN firsts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, y"""

REVIEW_WORD_RATINGS_SQL = _with(*_BASE) + r"""
, used AS (
    SELECT stars, unnest(list_distinct(list_transform(regexp_extract_all(text, '\p{L}+'), lambda w: lower(w)))) AS word
    FROM ffacts WHERE NOT isTip AND stars IS NOT NULL AND text IS NOT NULL
)
SELECT word, count(*) AS n_reviews, avg(stars) AS avg_stars FROM used GROUP BY word"""

NEARBY_FOOD_COMPETITION_SQL = _with(FOOD_CTE, SURVIVING_CTE) + """
, pairs AS (
    SELECT a.business_id, b.stars, 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
    FROM surviving a JOIN surviving b ON a.business_id <> b.business_id
    WHERE isfinite(a.latitude) AND isfinite(a.longitude) AND isfinite(b.latitude) AND isfinite(b.longitude)
)
SELECT s.business_id, count(km) AS n_neighbours, min(km) AS nearest_km, avg(p.stars) AS avg_neighbour_stars
FROM surviving s LEFT JOIN (SELECT * FROM pairs WHERE km <= 10) p USING (business_id)
GROUP BY s.business_id"""
