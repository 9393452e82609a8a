"""Neighbour search at places where longitudes wrap, shrink or are missing."""

from __future__ import annotations

import pytest

from starforge.plans.nearby import nearby_competition


def test_neighbours_across_the_meridian_at_the_pole_and_at_one_place(spark):
    rows = [
        ("west", 0.0, -179.99, 2.0), ("east", 0.0, 179.99, 4.0),
        ("pole1", 89.99, 0.0, None), ("pole2", 89.99, 180.0, 3.0),
        ("mall1", 40.0, -80.0, 1.0), ("mall2", 40.0, -80.0, 5.0), ("mall3", 40.0, -80.0, None), ("mall4", 40.0, -80.0, float("nan")),
        ("nan", float("nan"), -80.0, 1.0), ("inf", 40.0, float("inf"), 1.0), ("null", None, -80.0, 1.0), ("far", 10.0, 10.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "business_id string, latitude double, longitude double, stars double")
    got = {r[0]: tuple(r)[1:] for r in nearby_competition(df).collect()}
    assert got["west"] == (1, pytest.approx(2.2239, abs=1e-3), 4.0) and got["east"][2] == 2.0
    assert got["pole1"] == (1, pytest.approx(2.2239, abs=1e-3), 3.0) and got["pole2"][2] is None
    assert got["mall1"] == (3, 0.0, 5.0) and got["mall3"] == got["mall4"] == (3, 0.0, 3.0)
    assert all(got[b] == (0, None, None) for b in ("nan", "inf", "null", "far"))
