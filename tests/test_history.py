"""Histories of businesses: repeated, late and half-finished deliveries, missing values."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest

from starforge.plans.history import CHANGES, business_versions, create_history, record_delivery
from starforge.sources.sinks import ParquetTarget

SCHEMA = "business_id string, stars double, review_count bigint, latitude double, longitude double, state string, city string, postal_code string, address string"
DAYS = [date(2024, m, 1) for m in range(1, 6)]


def _delivery(spark, **stars):
    return spark.createDataFrame([(b, s, 1, float("nan"), 2.0, "S", None, "1", "a") for b, s in stars.items()], SCHEMA)


def test_versions_open_close_and_return(spark):
    target = ParquetTarget(tempfile.mkdtemp(prefix="starforge-history-"))
    create_history(spark, target)
    assert record_delivery(spark, _delivery(spark, a=1.0, b=None, c=3.0), DAYS[0], target) == 3
    assert record_delivery(spark, _delivery(spark, a=2.0, b=None), DAYS[1], target) == 3
    ids = {(r.business_id, r.valid_from): r.version_id for r in business_versions(spark, target).collect()}
    assert record_delivery(spark, _delivery(spark, a=1.0, b=None, c=3.0), DAYS[2], target) == 3
    assert record_delivery(spark, _delivery(spark, a=1.0, b=None, c=3.0), DAYS[2], target) == 0
    rows = business_versions(spark, target).collect()
    assert sorted((r.business_id, r.stars or 0, r.valid_from, r.valid_to) for r in rows) == [
        ("a", 1.0, DAYS[0], DAYS[1]), ("a", 1.0, DAYS[2], None), ("a", 2.0, DAYS[1], DAYS[2]),
        ("b", 0, DAYS[0], None), ("c", 3.0, DAYS[0], DAYS[1]), ("c", 3.0, DAYS[2], None),
    ]
    now = {(r.business_id, r.valid_from): r.version_id for r in rows}
    assert len(set(now.values())) == len(rows) and ids.items() <= now.items()
    with pytest.raises(ValueError):
        record_delivery(spark, _delivery(spark, a=1.0), DAYS[1], target)


def test_half_written_delivery_is_completed(spark):
    """A delivery of which only the ended or only the started versions were stored."""
    for kept in ("starts", "NOT starts"):
        target = ParquetTarget(tempfile.mkdtemp(prefix="starforge-history-"))
        create_history(spark, target)
        record_delivery(spark, _delivery(spark, a=1.0, b=1.0), DAYS[0], target)
        record_delivery(spark, _delivery(spark, a=2.0, b=1.0), DAYS[1], target)
        whole = target.read(spark, CHANGES)
        half = ParquetTarget(tempfile.mkdtemp(prefix="starforge-history-"))
        half.overwrite(whole.where(f"changed = '{DAYS[0]}' OR {kept}"), CHANGES)
        assert record_delivery(spark, _delivery(spark, a=2.0, b=1.0), DAYS[1], half) == 1
        rows = business_versions(spark, half).collect()
        assert sorted((r.business_id, r.stars, r.valid_to) for r in rows if r.valid_to is None) == [("a", 2.0, None), ("b", 1.0, None)]
        assert len(rows) == 3
