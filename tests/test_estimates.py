"""Sketch estimates stay within their error bounds of the exact answers."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from starforge import jobs
from starforge.plans import estimates_sql as sql
from tests.oracle import duckdb_connection


def _within(est: int, exact: int) -> bool:
    return abs(est - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("table_set", ["sf0.1", "odd"])
def test_distinct_reviewers_per_business(spark, data_root, table_set):
    table_dir = os.path.join(data_root, table_set)
    got = jobs.approx_distinct_reviewers_per_business(spark, table_dir).toPandas()
    exact = duckdb_connection(table_dir).sql(sql.EXACT_DISTINCT_REVIEWERS_PER_BUSINESS_SQL).df()
    both = got.merge(exact, on="business_id", how="outer", suffixes=("", "_exact"))
    assert len(both) == len(got) == len(exact)
    assert (both["n_rows"] == both["n_rows_exact"]).all()
    assert all(_within(e, x) for e, x in zip(both["est_users"], both["users"]))


@pytest.mark.parametrize("table_set", ["sf0.1", "odd"])
def test_distinct_users_per_month(spark, data_root, table_set):
    table_dir = os.path.join(data_root, table_set)
    got = jobs.approx_distinct_users_per_month(spark, table_dir).toPandas()
    exact = duckdb_connection(table_dir).sql(sql.EXACT_DISTINCT_USERS_PER_MONTH_SQL).df()
    both = got.merge(exact, on=["year", "month"], how="outer", suffixes=("", "_exact"))
    assert len(both) == len(got) == len(exact)
    assert (both["n_rows"] == both["n_rows_exact"]).all()
    assert all(_within(e, x) for e, x in zip(both["est_users"], both["users"]))


@pytest.mark.parametrize("table_set", ["sf0.1", "odd"])
def test_review_length_quantiles(spark, data_root, table_set):
    table_dir = os.path.join(data_root, table_set)
    got = jobs.approx_review_length_quantiles(spark, table_dir).toPandas().set_index("category")
    lengths = duckdb_connection(table_dir).sql(sql.REVIEW_LENGTHS_BY_CATEGORY_SQL).df()
    groups = dict(tuple(lengths.groupby("category")["len"]))
    assert set(got.index) == set(groups)
    for category, values in groups.items():
        s = pd.Series(values)
        row = got.loc[category]
        assert row["n_reviews"] == len(s)
        for q, col in ((0.5, "p50_len"), (0.9, "p90_len")):
            v = row[col]
            assert v in set(s)
            assert (s < v).mean() <= q + 0.01 and (s <= v).mean() >= q - 0.01, (category, q, v)
