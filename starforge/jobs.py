"""Runnable jobs: each takes a session and the folder holding the raw input
tables (``business``, ``reviewer``, ``review``, ``tip``, ``checkin`` as
``<name>.parquet``) and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives
in ``starforge.plans`` and ``starforge.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.dimensions import restrict_to
from starforge.plans import analytics as an
from starforge.plans import estimates as est
from starforge.plans import loads as ld
from starforge.plans import market as mk
from starforge.plans import prediction as pred
from starforge.plans import quality as qa
from starforge.plans import warehouse as wh
from starforge.plans.cleaning import FACT_REVIEW_SCHEMA, food_businesses, food_review_rows, surviving_businesses
from starforge.plans.fair_ratings import adjusted_ratings
from starforge.plans.nearby import nearby_competition
from starforge.plans.recommendations import recommend
from starforge.session import brief_work_dir, lasting_dir
from starforge.sources.schemas import INPUT_SCHEMAS, LOCATION_COLUMNS
from starforge.sources.sinks import ParquetTarget, conform_types
from starforge.sources.tables import RawInputs, read_input, table_path
from starforge.streaming import busy_periods as busy
from starforge.streaming import incremental as inc


def _inputs(spark: SparkSession, source_dir: str) -> RawInputs:
    return RawInputs.read(spark, source_dir)


def _written(spark: SparkSession, source_dir: str, df: DataFrame, label: str, name: str) -> DataFrame:
    """Replace table ``name`` of the job's lasting folder with ``df`` and read it back."""
    target = ParquetTarget(lasting_dir(spark, label, source_dir))
    target.overwrite(df, name)
    return target.read(spark, name)


# Warehouse tables -----------------------------------------------------------

def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension: distinct six-field locations of food businesses."""
    return wh.dim_location(food_businesses(read_input(spark, source_dir, "business")))


def _keyed_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed food businesses with only the columns that the business dimension needs."""
    columns = ["business_id", "categories", *LOCATION_COLUMNS, "stars", "review_count"]
    return wh.keyed_food_businesses(read_input(spark, source_dir, "business").select(*columns))


def dim_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business dimension: food businesses with a complete location, keyed to
    their location and schedule rows."""
    keyed_food = _keyed_listings(spark, source_dir)
    return wh.dim_business(keyed_food, wh.dim_location(keyed_food))


def dim_business_null_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business dimension that matches null location fields as equal, so no
    food business is lost."""
    keyed_food = _keyed_listings(spark, source_dir)
    return wh.dim_business(keyed_food, wh.dim_location(keyed_food), null_safe=True)


def dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category dimension: distinct category tokens of food businesses."""
    return wh.dim_category(food_businesses(read_input(spark, source_dir, "business")))


def bridge_business_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge from food businesses to category keys, one row per token occurrence."""
    food = food_businesses(read_input(spark, source_dir, "business"))
    return wh.bridge_business_category(food, wh.dim_category(food))


def dim_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """User dimension: every reviewer with rating and vote counters."""
    return wh.dim_user(read_input(spark, source_dir, "reviewer"))


def dim_user_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first twenty users by id: a repeatable preview of the user dimension."""
    users = wh.dim_user(read_input(spark, source_dir, "reviewer"))
    return users.orderBy(F.col("user_id").asc()).limit(20)


def fact_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review fact table: reviews and tips of businesses of the business
    dimension, written to a fresh Parquet table and read back."""
    raw = _inputs(spark, source_dir)
    facts = wh.fact_review(raw.review, raw.tip, surviving_businesses(raw.business))
    return _written(spark, source_dir, facts, "fact-review", "review")


def fact_review_text_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review fact table with line feeds deleted from the text."""
    raw = _inputs(spark, source_dir)
    return wh.fact_review(raw.review, raw.tip, surviving_businesses(raw.business), strip_text=True)


def review_tip_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """All reviews and typed tips stacked by name, before any restriction."""
    raw = _inputs(spark, source_dir)
    return wh.review_tip_union(raw.review, raw.tip)


def dim_business_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year dimension of check-ins, numbered by business then year."""
    return wh.dim_business_year(wh.checkin_years(read_input(spark, source_dir, "checkin")))


def fact_checkin_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly check-in fact keyed to the year dimension."""
    return wh.fact_checkin_month(wh.checkin_years(read_input(spark, source_dir, "checkin")))


def dim_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute dimension: plain amenity texts and twenty parsed flags."""
    return wh.dim_attributes(wh.keyed_food_businesses(read_input(spark, source_dir, "business")))


def dim_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schedule dimension: raw weekly hours and 24-hour flag per food business."""
    return wh.dim_schedule(wh.keyed_food_businesses(read_input(spark, source_dir, "business")))


# Reports ---------------------------------------------------------------------

def _facts(raw: RawInputs) -> DataFrame:
    return food_review_rows(raw.review, raw.tip, raw.business)


def category_review_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per food category: businesses, reviews, tips and mean review rating."""
    raw = _inputs(spark, source_dir)
    return an.category_review_stats(raw.business, _facts(raw))


def city_food_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state and city: food businesses, their mean listed rating and review volume."""
    raw = _inputs(spark, source_dir)
    return an.city_food_summary(raw.business, _facts(raw))


def monthly_review_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar month: review and tip volume and mean review rating."""
    return an.monthly_review_volume(_facts(_inputs(spark, source_dir)))


def business_year_checkin_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business and year: total check-ins and the busiest month."""
    return an.business_year_checkin_totals(read_input(spark, source_dir, "checkin"))


def top_businesses_by_checkins(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten businesses with the most valid check-ins."""
    return an.top_businesses_by_checkins(read_input(spark, source_dir, "checkin"))


def top_categories_by_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty food categories whose businesses received the most reviews."""
    raw = _inputs(spark, source_dir)
    return an.top_categories_by_reviews(raw.business, _facts(raw))


def user_food_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per author of food-business reviews and tips: activity and whether they are a known user."""
    raw = _inputs(spark, source_dir)
    return an.user_food_activity(_facts(raw), raw.reviewer)


def business_rating_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listed rating against the mean review rating of each food business."""
    raw = _inputs(spark, source_dir)
    return an.business_rating_drift(raw.business, _facts(raw))


def attribute_flag_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per parsed parking, ambience and meal flag: food businesses true, false or unknown."""
    return an.attribute_flag_share(read_input(spark, source_dir, "business"))


def schedule_open_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per food business: days with listed hours and the around-the-clock claim."""
    return an.schedule_open_days(read_input(spark, source_dir, "business"))


def category_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often two categories appear on the same food business."""
    return an.category_cooccurrence(read_input(spark, source_dir, "business"))


def checkin_month_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of all valid check-ins falling in each month of the year."""
    return an.checkin_month_share(read_input(spark, source_dir, "checkin"))


def star_distribution_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review ratings per state for food businesses."""
    raw = _inputs(spark, source_dir)
    return an.star_distribution_by_state(raw.business, _facts(raw))


def business_monthly_review_cumulative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per food business and month: reviews in the month and running total."""
    return an.business_monthly_review_cumulative(_facts(_inputs(spark, source_dir)))


def location_shared_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations hosting more than one business of the business dimension."""
    return an.location_shared_businesses(read_input(spark, source_dir, "business"))


def top_reviewed_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten food businesses with the most review and tip rows."""
    return an.top_reviewed_businesses(_facts(_inputs(spark, source_dir)))


def business_year_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business and year: valid check-ins beside reviews and tips."""
    raw = _inputs(spark, source_dir)
    return an.business_year_activity(raw.checkin, _facts(raw))


def food_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user dimension restricted to authors of food-business reviews or tips."""
    raw = _inputs(spark, source_dir)
    return an.food_reviewers(wh.dim_user(raw.reviewer), _facts(raw))


def attribute_long_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plain attributes of food businesses, one row per business, attribute and value."""
    return an.attribute_long_form(read_input(spark, source_dir, "business"))


def distinct_schedules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct weekly schedules of food businesses and how many share each."""
    return an.distinct_schedules(read_input(spark, source_dir, "business"))


def business_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business of the dimension: review and tip counts, mean rating, date range."""
    raw = _inputs(spark, source_dir)
    return an.business_review_summary(raw.business, _facts(raw))


def category_monthly_checkins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid check-ins by month of year for the businesses of each food category."""
    raw = _inputs(spark, source_dir)
    return an.category_monthly_checkins(raw.business, raw.checkin)


def category_year_review_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly review counts and mean rating per food category."""
    raw = _inputs(spark, source_dir)
    return an.category_year_review_trend(raw.business, _facts(raw))


def price_range_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review rating and volume per listed price range."""
    raw = _inputs(spark, source_dir)
    return an.price_range_rating(raw.business, _facts(raw))


def business_last_checkin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business: first and last valid check-in time and their number."""
    return an.checkins_per_business(read_input(spark, source_dir, "checkin"))


# Data quality ----------------------------------------------------------------

def tip_parse_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tip rows whose count or date cannot be typed, written apart and read back."""
    failures = qa.tip_parse_failures(read_input(spark, source_dir, "tip"))
    return _written(spark, source_dir, failures, "quarantine", "tip_quarantine")


def checkin_parse_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check-in entries that are not valid times, written apart and read back."""
    failures = qa.checkin_parse_failures(read_input(spark, source_dir, "checkin"))
    return _written(spark, source_dir, failures, "quarantine", "checkin_quarantine")


def checkin_date_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per check-in entry with its parsed day, year and month."""
    return qa.checkin_date_parse(read_input(spark, source_dir, "checkin"))


def checkin_month_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check-ins per business, year and month; unparseable entries grouped apart."""
    return qa.checkin_month_counts(read_input(spark, source_dir, "checkin"))


def category_token_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per category token of every business."""
    return qa.category_token_explode(read_input(spark, source_dir, "business"))


def embedded_json_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict JSON reading of the parking, ambience and meal records of all businesses."""
    return qa.embedded_json_parse(read_input(spark, source_dir, "business"))


def business_location_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Food businesses the business dimension loses to a null location field."""
    return qa.business_location_orphans(read_input(spark, source_dir, "business"))


def review_restriction_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review and tip rows before and after restriction to surviving food businesses."""
    raw = _inputs(spark, source_dir)
    return qa.review_restriction_audit(raw.review, raw.tip, raw.business)


def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows and repeats of each raw input, over all stored columns."""
    tables = {name: read_input(spark, source_dir, name, declared=False) for name in INPUT_SCHEMAS}
    return qa.duplicate_row_report(tables)


# Loads -------------------------------------------------------------------------

def warehouse_type_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The location dimension with the values the target database stores."""
    return conform_types(dim_location(spark, source_dir))


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema and overwrite its ten tables in the
    lasting folder of this source; rows written per table."""
    target = ParquetTarget(lasting_dir(spark, "warehouse", source_dir))
    return ld.warehouse_load(spark, _inputs(spark, source_dir), target)


def warehouse_reload_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse twice into one target and report per table whether
    the second load changed it. The target is a folder of this run alone, so
    the stored warehouse stays as it is and may be loaded at the same time."""
    with brief_work_dir(spark, "warehouse-reload") as path:
        return ld.reload_check(spark, _inputs(spark, source_dir), ParquetTarget(path))


def warehouse_referential_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference between warehouse tables: rows and unresolved rows."""
    return ld.referential_check(wh.build_warehouse(_inputs(spark, source_dir), tip_ids=False))


# Streams -----------------------------------------------------------------------

def stream_fact_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Maintain the review fact table from the review and tip tables read as
    streams; returns every row appended once both streams are consumed."""
    work = lasting_dir(spark, "stream-fact-review", source_dir)
    business = read_input(spark, source_dir, "business")
    members = ParquetTarget(work)
    members.overwrite(surviving_businesses(business).select("business_id"), "businesses")
    inc.start_fact_review_stream(
        spark,
        table_path(source_dir, "review"),
        table_path(source_dir, "tip"),
        members.read(spark, "businesses"),
        output=f"{work}/fact_review",
        checkpoint=f"{work}/checkpoint",
    )
    return inc.appended_rows(spark, f"{work}/fact_review", FACT_REVIEW_SCHEMA)


def stream_checkin_month_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep check-in counts per business, year and month from the check-in
    table read as a stream; returns the counts once it is consumed."""
    work = lasting_dir(spark, "stream-checkin-months", source_dir)
    inc.start_checkin_month_stream(
        spark, table_path(source_dir, "checkin"), output=f"{work}/counts", checkpoint=f"{work}/checkpoint"
    )
    return inc.latest_counts(spark, f"{work}/counts", ["business_id", "year", "month"], inc.CHECKIN_COUNT_SCHEMA)


def stream_daily_review_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep review counts per day from the review table read as a stream,
    late rows included; returns the counts once it is consumed."""
    work = lasting_dir(spark, "stream-daily-reviews", source_dir)
    inc.start_daily_review_stream(
        spark, table_path(source_dir, "review"), output=f"{work}/counts", checkpoint=f"{work}/checkpoint"
    )
    return inc.latest_counts(spark, f"{work}/counts", ["date"], inc.DAILY_REVIEW_SCHEMA)


def stream_busy_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group each business's check-ins into runs with gaps under two hours, from
    the check-in table read as a stream; returns the runs once it is consumed."""
    work = lasting_dir(spark, "stream-busy-periods", source_dir)
    busy.start_busy_period_stream(
        spark, table_path(source_dir, "checkin"), output=f"{work}/periods", checkpoint=f"{work}/checkpoint"
    )
    return busy.busy_periods(spark, f"{work}/periods")


# Estimates -------------------------------------------------------------------

def approx_distinct_reviewers_per_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per food business: estimated number of distinct review and tip authors."""
    return est.distinct_reviewers_per_business(_facts(_inputs(spark, source_dir)))


def approx_distinct_users_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: estimated number of distinct active authors of food-business reviews and tips."""
    return est.distinct_users_per_month(_facts(_inputs(spark, source_dir)))


def approx_review_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per food category: estimated median and 90th percentile review length."""
    raw = _inputs(spark, source_dir)
    return est.review_length_quantiles(raw.business, _facts(raw))


# Prediction ------------------------------------------------------------------

def review_star_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train a star-rating model on about 80% of reviews and score the rest."""
    return pred.review_star_predictions(read_input(spark, source_dir, "review"), read_input(spark, source_dir, "business"))


def weekly_open_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per food business: weekly open minutes parsed from its hours text."""
    return an.weekly_open_hours(read_input(spark, source_dir, "business"))


def reviewer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year in which authors started and year since: how many still write."""
    return an.reviewer_cohort_retention(_facts(_inputs(spark, source_dir)))


def review_word_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per word in food-business reviews: reviews using it and their mean rating."""
    return an.review_word_ratings(_facts(_inputs(spark, source_dir)))


def nearby_food_competition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per food business: other food businesses within ten kilometres."""
    return nearby_competition(surviving_businesses(read_input(spark, source_dir, "business")))


def reviewer_adjusted_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per food business: its rating corrected for how harsh its reviewers are."""
    reviews = _facts(_inputs(spark, source_dir)).where("NOT isTip AND stars IS NOT NULL AND user_id IS NOT NULL")
    return adjusted_ratings(reviews)


def most_open_at_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per city and weekday: the most food businesses open together, and when first."""
    return mk.most_open_at_once(surviving_businesses(read_input(spark, source_dir, "business")))


def rating_turning_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per food business: the month after which its ratings changed most."""
    return mk.rating_turning_points(_facts(_inputs(spark, source_dir)))


def category_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of three or more categories that food businesses often carry together."""
    return mk.category_bundles(food_businesses(read_input(spark, source_dir, "business")))


def review_volume_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review volume by state, city and year, with all subtotals in one table."""
    raw = _inputs(spark, source_dir)
    return mk.review_volume_cube(_facts(raw), surviving_businesses(raw.business))


def food_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated ratings of food businesses by known reviewers, repeated reviews once."""
    reviews = spark.read.schema(INPUT_SCHEMAS["review"]).parquet(table_path(source_dir, "rated_review"))
    dated = reviews.where("user_id IS NOT NULL AND stars IS NOT NULL AND date IS NOT NULL")
    businesses = surviving_businesses(read_input(spark, source_dir, "business"))
    rows = dated.select("review_id", "user_id", "business_id", "stars", "date").dropDuplicates(["review_id"])
    return restrict_to(rows, businesses, ["business_id"])


def food_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten food businesses for each reviewer to try, learned from the ratings before 2024."""
    return recommend(food_ratings(spark, source_dir).where("date < DATE'2024-01-01'"))
