"""Market reports equal their reference SQL, and hold at ties, midnight and hot groups."""

from __future__ import annotations

import os
from datetime import date
from fractions import Fraction

import pytest

from starforge import jobs
from starforge.plans import market, market_sql
from tests.oracle import assert_matches_sql, duckdb_connection, spark_rows

CASES = {
    "most_open_at_once": (jobs.most_open_at_once, market_sql.MOST_OPEN_AT_ONCE_SQL),
    "rating_turning_points": (jobs.rating_turning_points, market_sql.RATING_TURNING_POINTS_SQL),
    "category_bundles": (jobs.category_bundles, market_sql.CATEGORY_BUNDLES_SQL),
    "review_volume_cube": (jobs.review_volume_cube, market_sql.REVIEW_VOLUME_CUBE_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_root, table_set, name):
    table_dir = os.path.join(data_root, table_set)
    job, query = CASES[name]
    assert_matches_sql(job(spark, table_dir), duckdb_connection(table_dir), query)


def _with_hours(spark, rows):
    fields = "Monday string, Tuesday string, Sunday string"
    rest = "null AS Wednesday, null AS Thursday, null AS Friday, null AS Saturday"
    df = spark.createDataFrame(rows, f"business_id string, city string, {fields}")
    return df.selectExpr("business_id", "'S' AS state", "city", f"(SELECT struct(Monday, Tuesday, Sunday, {rest})) AS hours")


def test_open_hours_past_midnight_count_once(spark):
    rows = [
        ("a", "x", "17:0-2:0", "1:0-3:0", None),  # its own late hours and next day's overlap
        ("b", "x", None, "2:0-4:0", "22:0-1:0"),  # Sunday runs on into Monday
        ("c", "y", "0:0-0:0", "24:0-25:0", "9-17"),  # all day; unreadable
        ("d", "y", "8:60-9:00", " 8:0-9:0", "08:05-8:5"),  # from 8:05 on Sunday to 8:05 on Monday
    ]
    got = {r[1:3]: r[3:] for r in map(tuple, market.most_open_at_once(_with_hours(spark, rows)).collect())}
    assert got == {
        ("x", "Monday"): (1, 0), ("x", "Tuesday"): (2, 120), ("x", "Sunday"): (1, 1320),
        ("y", "Monday"): (2, 0), ("y", "Sunday"): (1, 485),
    }


def test_turning_points_equal_a_search_of_all_months(spark):
    """Made-up ratings with many equal splits, and their mirror image."""
    rows = []
    for b in range(60):
        for i in range(2 + b % 9):
            rows.append((f"b{b}", 1 + (b * 7 + i * i * (b % 4)) % 5, date(2020 + i // 5, 1 + (i * 5 + b) % 12, 3), False))
    rows += [("b1", None, date(2020, 1, 1), False), ("b1", 5, None, False), ("tips", None, date(2020, 1, 1), True), ("one", 3, date(2020, 1, 1), False)]
    df = spark.createDataFrame(rows, "business_id string, stars int, date date, isTip boolean")

    def squares(values):
        mean = Fraction(sum(values), len(values))
        return sum((v - mean) ** 2 for v in values)

    expected = {}
    for b in {r[0] for r in rows}:
        rated = [(r[2].year, r[2].month, r[1]) for r in rows if r[0] == b and r[1] and r[2]]
        months = sorted({r[:2] for r in rated})
        costs = [(squares([s for y, m, s in rated if (y, m) <= at]) + squares([s for y, m, s in rated if (y, m) > at]), at) for at in months[:-1]]
        if costs:
            expected[b] = min(costs)[1]
    for table in (df, df.selectExpr("business_id", "6 - stars AS stars", "date", "isTip")):
        assert {r.business_id: (r.year, r.month) for r in market.rating_turning_points(table).collect()} == expected


def test_bundles_and_cube_of_empty_tables(spark):
    food = spark.createDataFrame([], "business_id string, categories string, state string, city string")
    facts = spark.createDataFrame([], "business_id string, user_id string, stars int, date date, isTip boolean")
    assert spark_rows(market.category_bundles(food)) == [] and spark_rows(market.review_volume_cube(facts, food)) == []
