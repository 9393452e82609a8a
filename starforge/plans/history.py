"""Every version of each business over successive deliveries of the raw table.

The history is a table of changes that only grows. A delivery adds one row for
each version that it starts and one for each that it ends; unchanged businesses
add nothing, so loading a delivery writes as much as has changed. Periods are
put together when the history is read.

A delivery is compared with the versions that are open, so loading it again
adds nothing, and a load that stopped midway is completed by running it again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.keys import with_ordered_key
from starforge.sources.schemas import BUSINESS_SCHEMA, LOCATION_COLUMNS
from starforge.sources.sinks import TableTarget

CHANGES = "business_changes"

# The values that make up a version. A change in any of them starts a new one.
VERSION_VALUES = ("stars", "review_count", *LOCATION_COLUMNS)


def create_history(spark: SparkSession, target: TableTarget) -> None:
    """Start an empty history in ``target``, in place of one that is there."""
    values = [f"{c} {BUSINESS_SCHEMA[c].dataType.simpleString()}" for c in VERSION_VALUES]
    schema = ", ".join(["version_id bigint", "business_id string", *values, "changed date", "starts boolean"])
    target.overwrite(spark.createDataFrame([], schema), CHANGES)


def _open_versions(changes: DataFrame) -> DataFrame:
    return changes.where("starts").join(changes.where("NOT starts").select("version_id"), "version_id", "left_anti")


def _beyond(rows: DataFrame, others: DataFrame) -> DataFrame:
    """The ``rows`` whose business is not in ``others`` with the same values, nulls and NaN being equal."""
    there = others.select(*[F.col(c).alias(f"other_{c}") for c in ("business_id", *VERSION_VALUES)])
    same = F.col("business_id") == F.col("other_business_id")
    for c in VERSION_VALUES:
        same &= F.col(c).eqNullSafe(F.col(f"other_{c}"))
    return rows.join(there, same, "left_anti")


def record_delivery(spark: SparkSession, businesses: DataFrame, delivered: date, target: TableTarget) -> int:
    """Bring the history up to the delivery of day ``delivered``; return the changes added.

    ``businesses`` holds each ``business_id`` once. New versions are numbered
    after the largest ``version_id`` in use. Raises ValueError if the history
    has changes of a later day, since deliveries must come in order.
    """
    changes = target.read(spark, CHANGES)
    latest, last_id = changes.agg(F.max("changed"), F.max("version_id")).first()
    if latest and latest > delivered:
        raise ValueError(f"the history already has changes of {latest}, after {delivered}")
    current = businesses.select("business_id", *VERSION_VALUES)
    held = _open_versions(changes)
    started = with_ordered_key(_beyond(current, held), ["business_id"], "version_id")
    rows = started.withColumns({"version_id": F.col("version_id") + F.lit(last_id or 0), "starts": F.lit(True)})
    ended = _beyond(held, current).withColumn("starts", F.lit(False))
    both = rows.unionByName(ended.drop("changed")).withColumn("changed", F.lit(delivered))
    return target.append(both.select(*changes.columns), CHANGES)


def business_versions(spark: SparkSession, target: TableTarget) -> DataFrame:
    """One row per version and unbroken run of deliveries that hold it.

    ``valid_from`` is the day of the first of them and ``valid_to`` that of the
    next delivery after them, null while the version is current. Versions that
    a second load of the same day replaced never held and are left out.
    """
    changes = target.read(spark, CHANGES)
    ends = changes.where("NOT starts").groupBy("version_id").agg(F.min("changed").alias("valid_to"))
    return (
        changes.where("starts")
        .join(ends, "version_id", "left")
        .where("valid_to IS NULL OR valid_to > changed")
        .select("version_id", "business_id", *VERSION_VALUES, F.col("changed").alias("valid_from"), "valid_to")
    )
