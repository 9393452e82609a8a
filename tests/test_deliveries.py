"""Warehouse loads from exported files and from successive deliveries."""

from __future__ import annotations

import json
import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from starforge.plans.deliveries import add_delivery
from starforge.plans.loads import column_null_report, load_tables, referential_check, warehouse_load
from starforge.plans.warehouse import Warehouse, build_warehouse
from starforge.sources.files import read_json_records, read_source_files
from starforge.sources.schemas import CHECKIN_SCHEMA
from starforge.sources.sinks import ParquetTarget
from starforge.sources.tables import RawInputs

GENERATED = {"location_id", "schedule_id", "category_id", "year_id", "Attribute_id"}


def stored(spark, target) -> Warehouse:
    return Warehouse(**{name: target.read(spark, name) for name in Warehouse.__dataclass_fields__})


def contents(df, generated: bool) -> list[str]:
    """The rows as sorted texts, with or without generated keys and tip ids."""
    if not generated:
        df = df.drop(*GENERATED)
        if "isTip" in df.columns:
            df = df.withColumn("review_id", F.when(~F.col("isTip"), F.col("review_id")))
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_a_delivery_adds_what_is_new_and_keeps_what_is_stored(spark, data_root, table_set):
    full = RawInputs.read(spark, os.path.join(data_root, table_set))
    early = replace(
        full,
        business=full.business.where(~F.col("state").eqNullSafe("PA")),
        checkin=full.checkin.where("crc32(business_id) % 3 > 0"),
        reviewer=full.reviewer.where("crc32(user_id) % 3 > 0"),
        review=full.review.where("crc32(review_id) % 3 > 0"),
        tip=full.tip.where("crc32(text) % 3 > 0"),
    )
    target = ParquetTarget(tempfile.mkdtemp(prefix="starforge-deliveries-"))
    load_tables(spark, build_warehouse(early), target, conform=False)
    before = {name: contents(df, True) for name, df in stored(spark, target).tables().items()}

    report = {r.table_name: r for r in add_delivery(spark, full, target).collect()}
    after = stored(spark, target)
    for name, expected in build_warehouse(full).tables().items():
        table = after.tables()[name]
        assert table.schema.simpleString() == expected.schema.simpleString()
        assert contents(table, False) == contents(expected, False), name
        kept = set(contents(table, True))
        assert kept.issuperset(before[name]), name
        assert (report[name].n_before, report[name].n_rows) == (len(before[name]), table.count())
    for name, key in (("location", "location_id"), ("schedule", "schedule_id"), ("categories", "category_id"), ("year", "year_id")):
        assert after.tables()[name].groupBy(key).count().where("count > 1").isEmpty()
    assert after.review.where("isTip").groupBy("review_id").count().where("count > 1").isEmpty()
    assert sorted(referential_check(after).collect()) == sorted(referential_check(build_warehouse(full)).collect())

    assert all(r.n_added == 0 for r in add_delivery(spark, full, target).collect())


def test_only_whole_json_objects_give_rows(spark):
    folder = tempfile.mkdtemp(prefix="starforge-json-")
    # Lines made up for the test; the first three are the readable ones.
    lines = ['{"business_id": "a", "date": "x"}', ' {"business_id": "b", "other": [1]} ', '{"date": "y"}',
             '{"business_id": "c"} tail', '{"business_id": "c"}}', '[{"business_id": "c"}]', '{"business_id": "c"', "null", "7", ""]
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines))
    got = {tuple(r) for r in read_json_records(spark, folder, CHECKIN_SCHEMA).collect()}
    assert got == {("a", "x"), ("b", None), (None, "y")}


def test_all_tables_from_small_files_with_absent_attributes(spark, data_root):
    folder = tempfile.mkdtemp(prefix="starforge-files-")
    # Businesses, check-ins and tips made up for the test.
    place = {"address": "1 Main St", "city": "Erie", "state": "PA", "postal_code": "1", "latitude": 42.1, "longitude": -80.0}
    businesses = [
        {"business_id": "b1", **place, "stars": 4.5, "review_count": 2, "categories": "Food, Bars",
         "attributes": {"WiFi": "free", "BusinessParking": "{'garage': True}"}, "hours": {"Monday": "8:0-17:0"}},
        {"business_id": "b2", **place, "categories": "Fast Food"},
    ]
    files = {
        "business.json": "\n".join([*map(json.dumps, businesses), "broken"]),
        "checkin.json": '{"business_id": "b1", "date": "2020-01-02 03:04:05, 2021-01-02 03:04:05"}\n{"business_id": "b1"',
        "tip.csv": 'business_id,compliment_count,date,text,user_id\nb1,0,2020-01-02,"two\nlines",u1\nb2,0,,"",NULL\n',
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    tables = RawInputs.read(spark, os.path.join(data_root, "sf0.001"))
    inputs = read_source_files(
        spark, *[os.path.join(folder, name) for name in files], tables.reviewer.limit(3), tables.review.limit(0)
    )
    target = ParquetTarget(f"{folder}/tables")
    for _ in range(2):  # the second load replaces the first
        warehouse_load(spark, inputs, target)
    got = {(r.table_name, r.column_name): (r.n_rows, r.n_nulls) for r in column_null_report(spark, target).collect()}
    assert got["attributes", "WiFi"] == (2, 1) and got["attributes", "AgesAllowed"] == (2, 2) and got["attributes", "garage"] == (2, 1)
    assert got["schedule", "Open24Hours"] == (2, 2) and got["schedule", "Monday"] == (2, 1)
    assert got["review", "text"] == (2, 1) and got["review", "user_id"] == (2, 1) and got["review", "date"] == (2, 1)
    assert got["year", "year_id"] == (2, 0) and got["month", "January"] == (2, 0) and got["businessCategories", "category_id"] == (3, 0)
    assert got["location", "city"] == (1, 0) and got["users", "user_id"] == (3, 0) and len({t for t, _ in got}) == 10
