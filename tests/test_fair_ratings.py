"""Ratings corrected for reviewers equal the directly solved equations."""

from __future__ import annotations

import numpy as np
import pytest

from starforge import jobs
from starforge.plans.cleaning import food_review_rows
from starforge.plans.fair_ratings import PENALTY, adjusted_ratings
from starforge.sources.tables import RawInputs


def solved_directly(rows: list[tuple[str, str, int]]) -> dict[str, float]:
    """The same parts from one dense system over all reviewers and businesses."""
    names = {key: i for i, key in enumerate(sorted({("u", u) for u, _, _ in rows} | {("b", b) for _, b, _ in rows}))}
    mean = np.mean([s for _, _, s in rows])
    system, right = PENALTY * np.eye(len(names)), np.zeros(len(names))
    for user, business, stars in rows:
        ends = [names["u", user], names["b", business]]
        system[np.ix_(ends, ends)] += 1
        right[ends] += stars - mean
    parts = np.linalg.solve(system, right)
    return {name: mean + parts[i] for (kind, name), i in names.items() if kind == "b"}


def test_tables_match_the_direct_solution(spark, sf_dir):
    raw = RawInputs.read(spark, sf_dir)
    facts = food_review_rows(raw.review, raw.tip, raw.business)
    rows = facts.where("NOT isTip AND stars IS NOT NULL AND user_id IS NOT NULL").select("user_id", "business_id", "stars")
    expected = solved_directly([tuple(r) for r in rows.collect()])
    got = {r.business_id: r.adjusted_stars for r in jobs.reviewer_adjusted_ratings(spark, sf_dir).collect()}
    assert got == pytest.approx(expected, abs=2e-5)


def test_a_harsh_reviewer_counts_for_less_and_hot_keys_settle(spark):
    # Made-up ratings: "harsh" gives 1 everywhere, others 5; one pair repeats very often.
    rows = [("harsh", f"b{i}", 1) for i in range(30)] + [(f"u{i}", f"b{i % 7}", 5) for i in range(40)]
    rows += [("harsh", "b0", 1)] * 3000 + [("u1", "b0", 4)] * 2000
    df = spark.createDataFrame(rows, "user_id string, business_id string, stars int")
    got = {r.business_id: r for r in adjusted_ratings(df).collect()}
    assert {b: r.adjusted_stars for b, r in got.items()} == pytest.approx(solved_directly(rows), abs=2e-5)
    assert got["b29"].avg_stars == 1 and got["b29"].adjusted_stars > 1.5


def test_no_ratings_give_no_rows(spark):
    empty = spark.createDataFrame([], "user_id string, business_id string, stars int")
    assert adjusted_ratings(empty).count() == 0
