"""Duplicate listings against a comparison of every two, on made-up names and places."""

from __future__ import annotations

import random
from math import asin, cos, radians, sin, sqrt

import pytest

from starforge.plans.places import duplicate_places


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def _metres(a, b) -> float:
    la, lo, lb, lp = map(radians, (*a, *b))
    return 2 * 6371000 * asin(sqrt(min(1, sin((lb - la) / 2) ** 2 + cos(la) * cos(lb) * sin((lp - lo) / 2) ** 2)))


def test_pairs_equal_a_comparison_of_all(spark):
    random.seed(3)
    stems = ["aaaaaaaaaa", "abababababab", "Joe's Café", "joe  s cafe ", "Taco", "Tacos", "x", "X", "xy", "The Golden Dragon Palace", "日本料理さくら亭", "", "  ", None]
    rows = []
    for i in range(500):
        name = random.choice(stems)
        if name and i % 2:
            letters = list(name)
            for _ in range(random.randint(0, 1 + len(letters) // 5)):
                letters[random.randrange(len(letters))] = random.choice(["", "a", "b", "zz", "é"])
            name = "".join(letters)
        base = random.choice([(40.0, -80.0), (40.0, 180.0), (40.0, -179.9999), (89.9999, random.uniform(-180, 180))])
        rows.append((f"b{i}", name, base[0] + random.randint(0, 3) * 0.0004 * (base[0] < 80), base[1]))
    rows += [("n1", "Taco", None, -80.0), ("n2", "Taco", float("nan"), -80.0), ("n3", "Taco", 40.0, float("inf"))]
    got = duplicate_places(spark.createDataFrame(rows, "business_id string, name string, latitude double, longitude double")).collect()

    known = sorted((b, " ".join(p for p in n.lower().split(" ") if p), (lat, lon)) for b, n, lat, lon in rows if n and n.strip() and b[0] == "b")
    expected = {}
    for i, (a, name, at) in enumerate(known):
        for b, other, there in known[i + 1 :]:
            if _metres(at, there) <= 100 and 5 * (n := _edits(name, other)) <= max(len(name), len(other)):
                expected[a, b] = n
    assert len(got) == len(expected) > 1000
    assert {(r.business_a, r.business_b): r.name_edits for r in got} == expected
    places = {b: at for b, _, at in known}
    assert all(r.distance_m == pytest.approx(_metres(places[r.business_a], places[r.business_b]), abs=1e-3) for r in got)


def test_no_task_holds_all_listings(spark, tmp_path):
    path = str(tmp_path / "listings")
    spark.range(1000).selectExpr("string(id) business_id", "concat('Taco ', id) name", "40 + id / 1e4 latitude", "-80D longitude").write.parquet(path)
    pairs = duplicate_places(spark.read.parquet(path))
    assert pairs.count() > 0
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
