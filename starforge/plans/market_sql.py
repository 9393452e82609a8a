"""Reference SQL (DuckDB dialect) stating what each market report returns."""

from __future__ import annotations

from starforge.plans.analytics_sql import FACTS_CTE
from starforge.plans.warehouse_sql import FOOD_CTE, SURVIVING_CTE, _with
from starforge.sources.schemas import WEEKDAYS

# Every minute at which a business is open, day by day.
MOST_OPEN_AT_ONCE_SQL = _with(FOOD_CTE, SURVIVING_CTE) + """
, days AS (
""" + "\nUNION ALL\n".join(
    f"SELECT business_id, state, city, {i} AS day, hours.{day} AS text FROM surviving" for i, day in enumerate(WEEKDAYS)
) + f"""
),
ranges AS (
    SELECT *, [CAST(x AS INTEGER) FOR x IN string_split(replace(text, '-', ':'), ':')] AS t
    FROM days WHERE regexp_full_match(text, '([01]?[0-9]|2[0-3]):[0-5]?[0-9]-([01]?[0-9]|2[0-3]):[0-5]?[0-9]')
),
minutes AS (
    SELECT business_id, state, city, day * 1440
        + unnest(range(t[1] * 60 + t[2], t[3] * 60 + t[4] + CASE WHEN t[3] * 60 + t[4] <= t[1] * 60 + t[2] THEN 1440 ELSE 0 END)) AS m
    FROM ranges
),
counts AS (
    SELECT state, city, m % 10080 // 1440 AS day, m % 1440 AS minute, count(DISTINCT business_id) AS n
    FROM minutes GROUP BY state, city, m % 10080 // 1440, m % 1440
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY state, city, day ORDER BY n DESC, minute) AS r FROM counts)
SELECT state, city, {list(WEEKDAYS)}[CAST(day AS INTEGER) + 1] AS weekday, n AS n_open, CAST(minute AS INTEGER) AS first_minute
FROM ranked WHERE r = 1"""

# The fraction compared is exact: its whole part, then the rest over its denominator.
RATING_TURNING_POINTS_SQL = _with(FOOD_CTE, SURVIVING_CTE, FACTS_CTE) + """
, months AS (
    SELECT business_id, year("date") AS y, month("date") AS m, count(*) AS n, sum(stars) AS s
    FROM ffacts WHERE NOT isTip AND stars IS NOT NULL AND "date" IS NOT NULL GROUP BY 1, 2, 3
),
splits AS (
    SELECT a.business_id, a.y, a.m,
        sum(CASE WHEN (b.y, b.m) <= (a.y, a.m) THEN b.n ELSE 0 END) AS n1, sum(CASE WHEN (b.y, b.m) <= (a.y, a.m) THEN b.s ELSE 0 END) AS s1,
        sum(CASE WHEN (b.y, b.m) > (a.y, a.m) THEN b.n ELSE 0 END) AS n2, sum(CASE WHEN (b.y, b.m) > (a.y, a.m) THEN b.s ELSE 0 END) AS s2
    FROM months a JOIN months b USING (business_id) GROUP BY 1, 2, 3
),
gains AS (SELECT *, (n1 * s2 - n2 * s1) * (n1 * s2 - n2 * s1) AS over, n1 * n2 AS under FROM splits WHERE n2 > 0),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY over // under DESC, (over % under) / under DESC, y, m) AS r FROM gains
)
SELECT business_id, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST(n1 AS BIGINT) AS n_before, CAST(n2 AS BIGINT) AS n_after,
    s1 / n1 AS avg_before, s2 / n2 AS avg_after
FROM ranked WHERE r = 1"""

# Every subset of each business's categories, counted.
CATEGORY_BUNDLES_SQL = _with(FOOD_CTE) + """
, baskets AS (SELECT business_id, list_sort(list_distinct(string_split(categories, ', '))) AS items FROM food),
picks AS (SELECT items, unnest(range(CAST(1 << len(items) AS BIGINT))) AS pick FROM baskets),
sets AS (
    SELECT [items[i] FOR i IN range(1, len(items) + 1) IF (pick >> (i - 1)) & 1 = 1] AS chosen
    FROM picks WHERE bit_count(pick) >= 3
)
SELECT array_to_string(chosen, ', ') AS bundle, CAST(len(chosen) AS INTEGER) AS n_categories, count(*) AS n_businesses
FROM sets GROUP BY chosen HAVING count(*) >= 2 AND count(*) * 1000 >= (SELECT count(*) FROM food)"""

REVIEW_VOLUME_CUBE_SQL = _with(FOOD_CTE, SURVIVING_CTE, FACTS_CTE) + """
, placed AS (SELECT f.*, s.state, s.city, CAST(year(f."date") AS INTEGER) AS year FROM ffacts f JOIN surviving s USING (business_id))
SELECT state, city, year, grouping(state) = 1 AS all_states, grouping(city) = 1 AS all_cities, grouping(year) = 1 AS all_years,
    count(*) FILTER (NOT isTip) AS n_reviews, count(*) FILTER (isTip) AS n_tips, count(DISTINCT user_id) AS n_authors, avg(stars) AS avg_stars
FROM placed
GROUP BY GROUPING SETS ((), (state), (state, city), (year), (state, year), (state, city, year))
HAVING count(*) > 0"""
