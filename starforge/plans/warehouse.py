"""The ten tables of the review star schema, built from the raw inputs.

Tables and their grain:

* ``location``: one row per distinct location of food businesses.
* ``business``: one row per food business with a complete location.
* ``categories``: one row per distinct category token of food businesses.
* ``businessCategories``: one row per category token occurrence.
* ``users``: every reviewer.
* ``review``: every review and tip of a business of ``business``.
* ``year``: one row per business and check-in year (null year included).
* ``month``: per business and non-null year, check-ins per month.
* ``attributes``: one row per food business, amenities and parsed flags.
* ``schedule``: one row per food business, raw weekly opening hours.

Surrogate keys are numbered 1..n in the order of each table's natural key
(see ``starforge.operators.keys``), so they are the same in every run over
the same input and every reference between tables of a run resolves.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.parsing import strip_line_feeds
from starforge.functions.records import parse_flag_record
from starforge.operators.dimensions import keyed_members, lookup_key, restrict_to
from starforge.operators.keys import with_ordered_key
from starforge.operators.shaping import MONTH_NAMES, month_count_columns, nested_fields
from starforge.plans.cleaning import (
    FACT_REVIEW_SCHEMA,
    TIP_ID_PREFIX,
    category_tokens,
    dated_checkins,
    food_businesses,
    has_complete_location,
    stack_review_rows,
    typed_reviews,
    typed_tips,
)
from starforge.sources.schemas import (
    ATTRIBUTE_FIELDS,
    EMBEDDED_RECORDS,
    LOCATION_COLUMNS,
    OPEN_24_HOURS,
    PLAIN_ATTRIBUTES,
    TIP_RAW_SCHEMA,
    WEEKDAYS,
)
from starforge.sources.tables import RawInputs

BUSINESS_KEY = "business_key"

USER_COLUMNS = ("user_id", "average_stars", "cool", "fans", "funny", "useful", "review_count")


def keyed_food_businesses(business: DataFrame) -> DataFrame:
    """Distinct food businesses with ``business_key`` 1..n in ``business_id`` order.

    The schedule and attribute dimensions both take their key from this
    numbering, one row per food business. The result is materialised once.
    """
    return with_ordered_key(food_businesses(business), ["business_id"], BUSINESS_KEY)


def dim_location(food: DataFrame) -> DataFrame:
    """Distinct six-field locations of food businesses, nulls kept, keyed."""
    return keyed_members(food, LOCATION_COLUMNS, "location_id")


def dim_schedule(keyed_food: DataFrame) -> DataFrame:
    """Raw 24-hour flag and weekly hours text per food business, keyed.

    Equal schedules of different businesses stay separate rows.
    """
    return keyed_food.select(
        F.col("attributes").getField(OPEN_24_HOURS).alias(OPEN_24_HOURS),
        *[F.col("hours").getField(d).alias(d) for d in WEEKDAYS],
        F.col(BUSINESS_KEY).alias("schedule_id"),
    )


def dim_business(keyed_food: DataFrame, location: DataFrame, null_safe: bool = False) -> DataFrame:
    """Food businesses linked to their location and schedule rows.

    By default a null location field drops the business (plain equality
    never matches null); ``null_safe`` matches nulls to nulls instead, so
    every food business is kept.
    """
    members = keyed_food if null_safe else keyed_food.where(has_complete_location())
    linked = lookup_key(members, location, LOCATION_COLUMNS, "location_id", null_safe=null_safe)
    return linked.select(
        "business_id",
        F.col(BUSINESS_KEY).alias("schedule_id"),
        "location_id",
        "stars",
        "review_count",
    )


def dim_category(food: DataFrame) -> DataFrame:
    """Distinct category tokens of food businesses, keyed in name order."""
    return keyed_members(category_tokens(food, "name"), ["name"], "category_id")


def bridge_business_category(food: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per category token occurrence of each food business."""
    tokens = category_tokens(food, "name")
    return tokens.join(categories.select("name", "category_id"), "name").select("business_id", "category_id")


def dim_user(reviewer: DataFrame) -> DataFrame:
    """Every reviewer with rating and vote counters, unchanged."""
    return reviewer.select(*USER_COLUMNS)


def keyed_tips(tip: DataFrame) -> DataFrame:
    """Typed tips with ``review_id`` ``tip-<n>``, n numbering tips 1..n.

    Tips have no natural key, so they are numbered in the order of all
    their raw fields, the text by its digest; identical tips are
    interchangeable, so a tip table gets the same ids in every run.
    """
    raw = TIP_RAW_SCHEMA.fieldNames()
    digested = tip.select(*raw, F.md5("text").alias("text_digest"))
    numbered = with_ordered_key(digested, ["text_digest" if c == "text" else c for c in raw], "tip_n")
    tip_id = F.concat(F.lit(TIP_ID_PREFIX), F.col("tip_n").cast("string")).alias("review_id")
    return typed_tips(numbered, extra=[tip_id])


def fact_review(
    review: DataFrame, tip: DataFrame, businesses: DataFrame, strip_text: bool = False, tip_ids: bool = True
) -> DataFrame:
    """Every review and tip of a business in ``businesses``, as one table.

    Reviews keep their values with ``isTip`` false; tips get ids, typed
    fields and null review measures with ``isTip`` true. Repeated rows are
    kept; null or unknown ``business_id`` drops the row. ``strip_text``
    deletes line feeds from the text. Without ``tip_ids`` tips get null ids
    and need not be sorted.
    """
    # Restricted first, so that only the tips that stay are sorted and numbered.
    reviews, tips = (restrict_to(rows, businesses, ["business_id"]) for rows in (typed_reviews(review), tip))
    facts = stack_review_rows(reviews, keyed_tips(tips) if tip_ids else typed_tips(tips))
    if strip_text:
        facts = facts.withColumn("text", strip_line_feeds("text"))
    return facts.select(*FACT_REVIEW_SCHEMA.fieldNames())


def review_tip_union(review: DataFrame, tip: DataFrame) -> DataFrame:
    """All reviews and keyed tips stacked, before any restriction."""
    return stack_review_rows(typed_reviews(review), keyed_tips(tip))


def monthly_checkins(checkin: DataFrame) -> DataFrame:
    """Twelve monthly counts per business and check-in year (null for unparseable entries)."""
    return dated_checkins(checkin).groupBy("business_id", "year").agg(*month_count_columns("month"))


def checkin_years(checkin: DataFrame) -> DataFrame:
    """The monthly counts per business and check-in year, keyed.

    One aggregation yields both the year dimension and the monthly fact;
    ``year_id`` numbers rows 1..n by business_id, then year with null first.
    """
    return with_ordered_key(monthly_checkins(checkin), ["business_id", "year"], "year_id")


def dim_business_year(years: DataFrame) -> DataFrame:
    """One row per business and check-in year, null year included, with ``year_id``."""
    return years.select("business_id", "year", "year_id")


def fact_checkin_month(years: DataFrame) -> DataFrame:
    """Monthly check-in counts per business and non-null year."""
    return years.where(F.col("year").isNotNull()).select("business_id", "year", "year_id", *MONTH_NAMES)


def dim_attributes(keyed_food: DataFrame) -> DataFrame:
    """Plain amenity texts and the twenty parsed flags of each food business.

    Record texts are read after rewriting scripting-style literals
    (``True``, ``False``, ``None``, ``u'k'``) into JSON.
    """
    flags = []
    for record, names in EMBEDDED_RECORDS.items():
        parsed = parse_flag_record(F.col("attributes").getField(record), names, python_literals=True)
        flags.extend(parsed.getField(n).alias(n) for n in names)
    return keyed_food.select(
        "business_id",
        *nested_fields("attributes", PLAIN_ATTRIBUTES, ATTRIBUTE_FIELDS),
        *flags,
        F.col(BUSINESS_KEY).alias("Attribute_id"),
    )


@dataclass(frozen=True)
class Warehouse:
    """The ten tables of one build, named as they are stored."""

    location: DataFrame
    business: DataFrame
    categories: DataFrame
    businessCategories: DataFrame
    users: DataFrame
    review: DataFrame
    year: DataFrame
    month: DataFrame
    attributes: DataFrame
    schedule: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def build_warehouse(inputs: RawInputs, strip_text: bool = False, tip_ids: bool = True) -> Warehouse:
    """Build all ten tables of one run; keys agree across them.

    Keyed intermediates are materialised once in the checkpoint folder, so
    every table derived from them sees the same keys, and later writes do
    not recompute them from the raw inputs.
    """
    food = food_businesses(inputs.business)
    keyed_food = with_ordered_key(food, ["business_id"], BUSINESS_KEY)
    location = dim_location(keyed_food)
    business = dim_business(keyed_food, location)
    categories = dim_category(keyed_food)
    years = checkin_years(inputs.checkin)
    return Warehouse(
        location=location,
        business=business,
        categories=categories,
        businessCategories=bridge_business_category(keyed_food, categories),
        users=dim_user(inputs.reviewer),
        review=fact_review(inputs.review, inputs.tip, business, strip_text, tip_ids),
        year=dim_business_year(years),
        month=fact_checkin_month(years),
        attributes=dim_attributes(keyed_food),
        schedule=dim_schedule(keyed_food),
    )
