"""Data-quality views of the raw inputs: parse results, quarantines,
orphans, duplicates and row-count audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.parsing import NULL_TOKEN, strict_day, strict_int
from starforge.functions.records import parse_flag_record
from starforge.plans.cleaning import (
    category_tokens,
    checkin_entries,
    dated_checkins,
    food_businesses,
    has_complete_location,
    review_tip_rows,
    surviving_businesses,
)
from starforge.operators.dimensions import restrict_to
from starforge.sources.schemas import EMBEDDED_RECORDS, LOCATION_COLUMNS, TIP_RAW_SCHEMA


def _named_when_true(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose check is true, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def tip_parse_failures(tip: DataFrame) -> DataFrame:
    """Tip rows whose count or date text is present but cannot be typed.

    Present means non-null, non-empty and not the null token. The five raw
    fields are kept unchanged; ``bad_fields`` names the failing fields in
    the order compliment_count, date.
    """
    def present(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != F.lit("")) & (F.col(c) != F.lit(NULL_TOKEN))

    checks = [
        ("compliment_count", present("compliment_count") & strict_int("compliment_count").isNull()),
        ("date", present("date") & strict_day("date").isNull()),
    ]
    flagged = tip.select(*TIP_RAW_SCHEMA.fieldNames(), _named_when_true(checks).alias("bad_fields"))
    return flagged.where(F.size("bad_fields") > 0)


def checkin_parse_failures(checkin: DataFrame) -> DataFrame:
    """Check-in entries that are not valid times, with their 1-based place in the list."""
    return checkin_entries(checkin).where(F.col("ts").isNull()).select("business_id", "position", "entry")


def checkin_date_parse(checkin: DataFrame) -> DataFrame:
    """One row per check-in entry with its parsed day, year and month."""
    return dated_checkins(checkin).select("business_id", "entry", "date", "year", "month")


def checkin_month_counts(checkin: DataFrame) -> DataFrame:
    """Entries per business, year and month; unparseable ones grouped under nulls."""
    return dated_checkins(checkin).groupBy("business_id", "year", "month").agg(
        F.count(F.lit(1)).alias("n_checkins")
    )


def category_token_explode(business: DataFrame) -> DataFrame:
    """One row per category token of every business row, repeats kept."""
    return category_tokens(business, "category")


def embedded_json_parse(business: DataFrame) -> DataFrame:
    """Strict JSON reading of the three record-valued attributes of every business.

    Scripting-style literals make a whole record unreadable, so all of its
    flags are null.
    """
    flags = []
    for record, names in EMBEDDED_RECORDS.items():
        parsed = parse_flag_record(F.col("attributes").getField(record), names, python_literals=False)
        flags.extend(parsed.getField(n).alias(n) for n in names)
    return business.dropDuplicates(["business_id"]).select("business_id", *flags)


def business_location_orphans(business: DataFrame) -> DataFrame:
    """Food businesses lost by the business dimension, naming their null location fields."""
    null_fields = _named_when_true([(c, F.col(c).isNull()) for c in LOCATION_COLUMNS])
    return (
        food_businesses(business)
        .where(~has_complete_location())
        .select("business_id", null_fields.alias("null_fields"))
    )


def review_restriction_audit(review: DataFrame, tip: DataFrame, business: DataFrame) -> DataFrame:
    """Stacked review and tip rows before and after restriction to surviving businesses."""
    stacked = review_tip_rows(review, tip)
    before = stacked.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("union").alias("stage"), "n_rows")
    after = (
        restrict_to(stacked.select("business_id"), surviving_businesses(business), ["business_id"])
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit("restricted").alias("stage"), "n_rows")
    )
    return before.unionByName(after)


def duplicate_row_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (all columns, nested fields, nulls equal) and repeats.

    One aggregation per table groups identical rows; map-side partial
    aggregation folds copies before the shuffle, so a record repeated
    across a large share of the table costs one row per task. Long texts are
    shuffled and compared as SHA-256 digests.
    """
    reports = []
    for name, df in tables.items():
        keys = [F.sha2(F.col(c).cast("binary"), 256).alias(c) if c == "text" else F.col(c) for c in df.columns]
        grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
        reports.append(
            grouped.agg(
                F.coalesce(F.sum("copies"), F.lit(0)).alias("n_rows"),
                F.count(F.lit(1)).alias("n_distinct"),
            ).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                "n_distinct",
                (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
