"""Hand-made cases: a tiny warehouse and the edge values of each parser.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from starforge.functions.parsing import strict_day, strict_int, strict_timestamp, strip_line_feeds
from starforge.functions.records import parse_flag_record
from starforge.functions.tokens import has_any_token, split_list
from starforge.operators.keys import with_ordered_key
from starforge.plans import quality
from starforge.plans.cleaning import food_businesses
from starforge.plans.warehouse import build_warehouse
from starforge.sources.schemas import (
    BUSINESS_SCHEMA,
    CHECKIN_SCHEMA,
    REVIEW_SCHEMA,
    REVIEWER_SCHEMA,
    TIP_RAW_SCHEMA,
)
from starforge.sources.sinks import conform_types
from starforge.sources.tables import RawInputs


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_food_token_match(spark):
    cases = {
        "Food, Bars": True, "Fast Food": True, "Bars, Food, ": True,
        "food": False, "Bars,Food": False, "Specialty Food": False, "Fast  Food": False,
        "Food ": False, "": False,
    }
    df = _one_column(spark, list(cases) + [None])
    got = {r.v: r.m for r in df.select("v", has_any_token("v", ("Food", "Fast Food")).alias("m")).collect()}
    for text, expected in cases.items():
        assert bool(got[text]) is expected, text
    assert not got[None]


def test_split_keeps_empty_and_repeated_tokens(spark):
    df = _one_column(spark, ["Food, ", "", "Food, Food", None])
    got = {r.v: r.t for r in df.select("v", split_list("v").alias("t")).collect()}
    assert got["Food, "] == ["Food", ""]
    assert got[""] == [""]
    assert got["Food, Food"] == ["Food", "Food"]
    assert got[None] is None


def test_strict_day(spark):
    cases = {"2020-01-02": "2020-01-02", "bad": None, "": None, "2019-02-30": None,
             "2019-03-04 10:11:12": None, "31/12/2019": None, "2021-13-01": None, "2019-3-4": None}
    df = _one_column(spark, list(cases))
    got = {r.v: (r.d.isoformat() if r.d else None) for r in df.select("v", strict_day("v").alias("d")).collect()}
    assert got == cases


def test_strict_int(spark):
    cases = {"0": 0, "-3": -3, "007": 7, "x": None, "1.5": None, " 2": None, "+2": None,
             "99999999999": None, "": None}
    df = _one_column(spark, list(cases))
    got = {r.v: r.i for r in df.select("v", strict_int("v").alias("i")).collect()}
    assert got == cases


def test_strict_timestamp(spark):
    valid = ["2020-01-02 03:04:05", "2019-02-28 23:59:59"]
    invalid = ["bad", "", "2019-02-30 10:00:00", "2019-06-01", "2020-1-5 9:00:00",
               "2020-01-02 24:00:00", "2020-01-02 00:00:60", "2020-01-02 03:04:05\n"]
    df = _one_column(spark, valid + invalid)
    got = {r.v: r.ts for r in df.select("v", strict_timestamp("v").alias("ts")).collect()}
    assert [got[v].isoformat(sep=" ") for v in valid] == valid
    assert all(got[v] is None for v in invalid)


def test_strip_line_feeds(spark):
    df = _one_column(spark, ["a\r\nb", "x!\n\ny", None, "é \"q\""])
    got = [r.t for r in df.select(strip_line_feeds("v").alias("t")).collect()]
    assert got == ["a\rb", "x!y", None, "é \"q\""]


def test_flag_records_with_and_without_literal_rewrite(spark):
    texts = ["{'garage': false, 'street': true}", "{'garage': False, 'street': True}",
             "{u'garage': True}", '{"garage": false}', "None", "{}", None, "{'garage': None}"]
    df = _one_column(spark, texts)
    fields = ("garage", "street")
    rows = df.select(
        "v",
        parse_flag_record("v", fields).alias("strict"),
        parse_flag_record("v", fields, python_literals=True).alias("loose"),
    ).collect()
    got = {r.v: (tuple(r.strict) if r.strict else (None, None), tuple(r.loose) if r.loose else (None, None))
           for r in rows}
    assert got["{'garage': false, 'street': true}"] == ((False, True), (False, True))
    assert got["{'garage': False, 'street': True}"] == ((None, None), (False, True))
    assert got["{u'garage': True}"] == ((None, None), (True, None))
    assert got['{"garage": false}'] == ((False, None), (False, None))
    for t in ("None", "{}", None, "{'garage': None}"):
        assert got[t] == ((None, None), (None, None)), t


def test_conform_rounds_half_up_and_fails_on_nan(spark):
    df = spark.createDataFrame([(36.1699412, -115.13985, True), (None, 1.0, False)], "a double, b double, f boolean")
    rows = conform_types(df).collect()
    assert str(rows[0].a) == "36.1699" and str(rows[0].b) == "-115.1399" and rows[0].f == 1
    assert rows[1].a is None and rows[1].f == 0
    bad = spark.createDataFrame([(math.nan,)], "a double")
    with pytest.raises(Exception, match="NaN or infinity"):
        conform_types(bad).collect()
    inf = spark.createDataFrame([(math.inf,)], "a double")
    with pytest.raises(Exception, match="NaN or infinity"):
        conform_types(inf).collect()


def test_ordered_key_is_dense_ordered_and_layout_free(spark):
    rows = [(f"k{i % 50:03d}", i % 7 if i % 11 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "a string, b int").distinct()
    expected = sorted({(a, b) for a, b in rows}, key=lambda r: (r[0], (r[1] is not None, r[1] or 0)))
    for parts in (1, 3, 8):
        keyed = with_ordered_key(df.repartition(parts), ["a", "b"], "k").collect()
        got = sorted((((r.a, r.b), r.k) for r in keyed), key=lambda item: item[1])
        assert sorted(k for _, k in got) == list(range(1, len(expected) + 1))
        by_key = {k: ab for ab, k in got}
        assert [by_key[k] for k in range(1, len(expected) + 1)] == expected


def test_ordered_key_spreads_a_hot_value(spark):
    hot = [("same",)] * 3000
    cold = [(f"v{i:05d}",) for i in range(6000)]
    df = spark.createDataFrame(hot + cold, "a string")
    keyed = with_ordered_key(df, ["a"], "k", num_partitions=8)
    assert keyed.agg(F.count_distinct("k"), F.min("k"), F.max("k")).first() == (9000, 1, 9000)
    per_part = keyed.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert per_part < 3000


def _golden_inputs(spark) -> RawInputs:
    def business(bid, categories, loc):
        lat, lon, state, city, postal, address = loc
        return Row(business_id=bid, address=address, city=city, state=state, postal_code=postal,
                   latitude=lat, longitude=lon, stars=4.0, review_count=10, attributes=None,
                   categories=categories, hours=None)

    loc_a = (36.1, -115.1, "NV", "Las Vegas", "89101", "1 Main St")
    loc_b = (40.0, -75.0, "PA", "Philly", "19103", "2 Elm St")
    loc_c = (33.4, -112.0, "AZ", "Phoenix", None, "3 Oak St")
    businesses = [
        business("b1", "Food, Bars", loc_a), business("b2", "Fast Food", loc_a),
        business("b3", "Seafood", loc_b), business("b4", None, loc_b),
        business("b5", "Food, Food", loc_c), business("b5", "Food, Food", loc_c),
    ]
    reviews = [
        ("r1", "u1", "b1", 5, 0, 0, 0, "great\nfood", None),
        ("r2", "u2", "b3", 3, 0, 0, 0, "ok", None),
        ("r3", "u1", "b5", 4, 0, 0, 0, "fine", None),
        ("r4", "u3", None, 1, 0, 0, 0, "bad", None),
    ]
    tips = [("b2", "2", "2020-01-02", "nice", "u1"), ("b9", "NULL", "bad", "meh", "NULL")]
    checkins = [("b1", "2020-01-02 03:04:05, 2020-01-09 10:00:00, 2021-03-01 00:00:00"),
                ("b3", "2020-12-31 23:59:59, bad")]
    users = [("u1", 3, 0, 0, 0, 1, 4.5), ("u2", 1, 0, 0, 0, 0, 3.0)]
    return RawInputs(
        business=spark.createDataFrame(businesses, BUSINESS_SCHEMA),
        reviewer=spark.createDataFrame(users, REVIEWER_SCHEMA),
        review=spark.createDataFrame(reviews, REVIEW_SCHEMA),
        tip=spark.createDataFrame(tips, TIP_RAW_SCHEMA),
        checkin=spark.createDataFrame(checkins, CHECKIN_SCHEMA),
    )


def test_golden_warehouse(spark):
    raw = _golden_inputs(spark)
    assert sorted(r.business_id for r in food_businesses(raw.business).collect()) == ["b1", "b2", "b5"]
    w = build_warehouse(raw)
    locations = {(r.city, r.location_id) for r in w.location.collect()}
    assert {c for c, _ in locations} == {"Las Vegas", "Phoenix"}
    business = {r.business_id: r for r in w.business.collect()}
    assert set(business) == {"b1", "b2"}
    assert business["b1"].location_id == business["b2"].location_id
    assert {(r.name, r.category_id) for r in w.categories.collect()} == {("Bars", 1), ("Fast Food", 2), ("Food", 3)}
    bridge = sorted((r.business_id, r.category_id) for r in w.businessCategories.collect())
    assert bridge == [("b1", 1), ("b1", 3), ("b2", 2), ("b5", 3), ("b5", 3)]
    facts = w.review.collect()
    assert sorted(r.business_id for r in facts) == ["b1", "b2"]
    tip = next(r for r in facts if r.isTip)
    assert tip.review_id.startswith("tip-") and (tip.cool, tip.funny, tip.useful, tip.stars) == (None,) * 4
    assert tip.date.isoformat() == "2020-01-02"
    audit = {r.stage: r.n_rows for r in quality.review_restriction_audit(raw.review, raw.tip, raw.business).collect()}
    assert audit == {"union": 6, "restricted": 2}
    years = sorted((r.business_id, r.year if r.year is not None else -1, r.year_id) for r in w.year.collect())
    assert years == [("b1", 2020, 1), ("b1", 2021, 2), ("b3", -1, 3), ("b3", 2020, 4)]
    months = {r.year_id: r for r in w.month.collect()}
    assert set(months) == {1, 2, 4}
    assert months[1].January == 2 and months[2].March == 1 and months[4].December == 1
    assert sum(months[1][m] for m in ("February", "March", "December")) == 0
    assert {r.schedule_id for r in w.schedule.collect()} >= {business["b1"].schedule_id, business["b2"].schedule_id}
