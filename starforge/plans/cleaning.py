"""Typing and cleaning of the raw inputs, shared by every warehouse table.

Nothing here assigns keys, so analytic queries can reuse these plans
without materialising anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.functions.parsing import null_token_to_null, strict_day, strict_int, strict_timestamp
from starforge.functions.tokens import has_any_token, split_list
from starforge.operators.dimensions import restrict_to
from starforge.operators.shaping import stack_by_name
from starforge.sources.schemas import LOCATION_COLUMNS

# Category tokens that make a business a food business (exact, case-sensitive).
FOOD_CATEGORIES = ("Food", "Fast Food")

# Columns of the review fact table, in order.
FACT_REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("cool", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("isTip", T.BooleanType()),
])

TIP_ID_PREFIX = "tip-"


def food_businesses(business: DataFrame) -> DataFrame:
    """One row per distinct food business record.

    A food business lists ``Food`` or ``Fast Food`` as an exact token of its
    categories. Repeated records of one business are identical copies, so
    deduplicating on ``business_id`` keeps each business once; map-side
    partial aggregation removes copies before the shuffle.
    """
    return business.where(has_any_token("categories", FOOD_CATEGORIES)).dropDuplicates(["business_id"])


def has_complete_location() -> Column:
    """True when all six location fields are non-null."""
    cond = F.lit(True)
    for c in LOCATION_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def surviving_businesses(business: DataFrame) -> DataFrame:
    """Food businesses whose six location fields are all non-null.

    These are exactly the members of the business dimension; review facts
    are kept only for them. Copies of a business are identical, so the
    location filter runs before deduplication, where it reaches the scan.
    """
    return food_businesses(business.where(has_complete_location()))


def typed_reviews(review: DataFrame) -> DataFrame:
    """Reviews in fact-table shape, flagged ``isTip`` false."""
    return review.select(
        *[c for c in FACT_REVIEW_SCHEMA.fieldNames() if c != "isTip"], F.lit(False).alias("isTip")
    )


def typed_tips(tip: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Raw tip text fields typed for the fact table, plus ``extra`` columns.

    ``NULL`` means null in every field; the date is kept only when it is
    exactly a valid ``yyyy-MM-dd``; the compliment count is dropped; the
    text is never altered. Review-only measures are added as typed nulls
    when the tips are stacked with reviews.
    """
    return tip.select(
        *extra,
        null_token_to_null("user_id").alias("user_id"),
        null_token_to_null("business_id").alias("business_id"),
        null_token_to_null("text").alias("text"),
        strict_day(null_token_to_null("date")).alias("date"),
        F.lit(True).alias("isTip"),
    )


def typed_tip_fields(tip: DataFrame) -> DataFrame:
    """The five tip fields in their declared types: the typed tip table.

    Fields equal to ``NULL`` or empty are null; the count must be an
    optional minus sign and digits within int range, the date exactly a
    valid ``yyyy-MM-dd``; otherwise they are null and the row is kept.
    """
    def blank_to_null(c: str) -> Column:
        v = null_token_to_null(c)
        return F.when(v != F.lit(""), v)

    return tip.select(
        blank_to_null("business_id").alias("business_id"),
        strict_int(blank_to_null("compliment_count")).alias("compliment_count"),
        strict_day(blank_to_null("date")).alias("date"),
        blank_to_null("text").alias("text"),
        blank_to_null("user_id").alias("user_id"),
    )


def stack_review_rows(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Stack typed reviews and typed tips into the fact-table schema."""
    return stack_by_name(FACT_REVIEW_SCHEMA, reviews, tips)


def review_tip_rows(review: DataFrame, tip: DataFrame) -> DataFrame:
    """All reviews and tips stacked, tips without ids: for analytics only."""
    return stack_review_rows(typed_reviews(review), typed_tips(tip))


def food_review_rows(review: DataFrame, tip: DataFrame, business: DataFrame) -> DataFrame:
    """Fact rows of surviving food businesses, tips without ids.

    The rows of the review fact table minus the tip ids; analytic queries
    that never read ``review_id`` start here and skip id assignment.
    """
    return restrict_to(review_tip_rows(review, tip), surviving_businesses(business), ["business_id"])


def category_tokens(df: DataFrame, out: str = "category") -> DataFrame:
    """One row per category token occurrence: ``business_id`` and ``out``.

    Null lists give no row, an empty list one empty token, and tokens are
    neither trimmed nor case folded.
    """
    return df.select("business_id", F.explode(split_list("categories")).alias(out))


def business_categories(business: DataFrame) -> DataFrame:
    """Distinct (business_id, category) pairs of surviving food businesses."""
    return category_tokens(surviving_businesses(business)).distinct()


def checkin_entries(checkin: DataFrame) -> DataFrame:
    """One row per check-in list entry with its parsed time.

    Columns: ``business_id``, ``position`` (1-based place in the list),
    ``entry`` (raw text) and ``ts`` (timestamp without zone, null when the
    entry is not exactly a valid ``yyyy-MM-dd HH:mm:ss``). Null lists give
    no rows; empty entries count.
    """
    exploded = checkin.select(
        "business_id", F.posexplode(split_list("date")).alias("pos", "entry")
    )
    return exploded.select(
        "business_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "entry",
        strict_timestamp("entry").alias("ts"),
    )


def dated_checkins(checkin: DataFrame) -> DataFrame:
    """Check-in entries with ``date``, ``year`` and ``month`` (all null when unparseable)."""
    entries = checkin_entries(checkin)
    day = F.to_date("ts")
    return entries.select(
        "business_id", "position", "entry", "ts",
        day.alias("date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
    )
