"""Busy periods of a stream equal those of the whole table, after restarts and foldings."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starforge import jobs
from starforge.sources.tables import table_path
from starforge.streaming import busy_periods as busy
from starforge.streaming.incremental_sql import BUSY_PERIODS_SQL
from tests.oracle import assert_matches_sql, duckdb_connection, spark_rows


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_stream_matches_reference_sql(spark, data_root, table_set):
    table_dir = os.path.join(data_root, table_set)
    for _ in range(2):  # the second run finds everything done
        assert_matches_sql(jobs.stream_busy_periods(spark, table_dir), duckdb_connection(table_dir), BUSY_PERIODS_SQL)


def test_restarts_and_foldings_change_nothing(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(busy, "COMPACT_EVERY", 2)
    work = tempfile.mkdtemp(prefix="starforge-busy-")
    source, out, ckpt = (os.path.join(work, name) for name in ("source", "out", "ckpt"))
    os.makedirs(source)
    table = pq.read_table(table_path(sf_dir, "checkin"))
    # Every list is cut in two, so that most periods arrive in parts, the later one first.
    lists = [(b, d.split(", ")) for b, d in zip(*(table.column(c).to_pylist() for c in ("business_id", "date"))) if d]
    halves = [(b, ", ".join(part)) for half in (1, 0) for b, d in lists for part in [d[half::2]] if part]
    step = -(-len(halves) // 9)
    for i in range(9):
        columns = zip(*halves[i * step : (i + 1) * step])
        pq.write_table(pa.table(dict(zip(("business_id", "date"), map(list, columns)))), os.path.join(source, f"part-{i}.parquet"))
        if i in (3, 8):
            busy.start_busy_period_stream(spark, source, out, ckpt, max_files_per_trigger=1)
    assert len([name for name in os.listdir(out) if name.startswith("slot=")]) == 6
    assert_matches_sql(busy.busy_periods(spark, out), duckdb_connection(sf_dir), BUSY_PERIODS_SQL)


def test_gap_and_order(spark):
    times = ["2024-01-01 23:00:00", "2024-01-02 00:59:59", "2024-01-02 02:59:59", "2024-01-02 00:59:59"]
    rows = spark.createDataFrame([("a", t) for t in times], "business_id string, t string")
    parts = rows.selectExpr("business_id", "to_timestamp_ntz(t) AS started", "to_timestamp_ntz(t) AS ended", "1L AS n_checkins")
    assert [(r[1], r[2], r[3]) for r in spark_rows(busy.join_periods(parts))] == [
        ("2024-01-01T23:00:00", "2024-01-02T00:59:59", 3), ("2024-01-02T02:59:59", "2024-01-02T02:59:59", 1),
    ]
