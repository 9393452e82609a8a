"""Reports over the review warehouse.

Every report starts from the fact rows of surviving food businesses
(reviews and tips of the business dimension, tips without ids) or from the
parsed check-in entries, and never materialises surrogate keys.

Scale rules followed throughout:

* Fact rows are aggregated per business (or per business and period)
  before any join with categories, cities or states. A business holding a
  large share of all reviews is then a single row when it meets the
  many-to-many category bridge, so no join key is hot.
* Aggregations use partial (map-side) aggregation; no group is collected
  into one task.
* Windows are partitioned by business over per-month aggregates, so a
  window partition holds at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.records import parse_flag_record
from starforge.functions.tokens import split_list
from starforge.operators.shaping import MONTH_NAMES, month_count_columns, nested_fields, ranked_top
from starforge.plans.cleaning import (
    business_categories,
    category_tokens,
    dated_checkins,
    food_businesses,
    surviving_businesses,
)
from starforge.sources.schemas import (
    ATTRIBUTE_FIELDS,
    EMBEDDED_RECORDS,
    LOCATION_COLUMNS,
    OPEN_24_HOURS,
    PLAIN_ATTRIBUTES,
    WEEKDAYS,
)


def _is_review() -> Column:
    return ~F.col("isTip")


def _review_measures() -> list[Column]:
    """Additive measures of fact rows: counts and star sums, mergeable across groups."""
    return [
        F.count_if(_is_review()).alias("n_reviews"),
        F.count_if(F.col("isTip")).alias("n_tips"),
        F.sum(F.when(_is_review(), F.col("stars"))).alias("star_sum"),
        F.count(F.when(_is_review(), F.col("stars"))).alias("star_n"),
    ]


def _merge_measures() -> list[Column]:
    return [
        F.sum("n_reviews").alias("n_reviews"),
        F.sum("n_tips").alias("n_tips"),
        F.sum("star_sum").alias("star_sum"),
        F.sum("star_n").alias("star_n"),
    ]


def _mean(total: str = "star_sum", n: str = "star_n") -> Column:
    return F.when(F.col(n) > 0, F.col(total).cast("double") / F.col(n))


def _zero(*cols: str) -> dict[str, int]:
    return {c: 0 for c in cols}


def activity_per_business(facts: DataFrame) -> DataFrame:
    """Per business: review and tip counts, star sum and count, first and last date."""
    return facts.groupBy("business_id").agg(
        *_review_measures(),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def category_review_stats(business: DataFrame, facts: DataFrame) -> DataFrame:
    """Per food category: businesses, reviews, tips and mean review rating."""
    per_business = activity_per_business(facts)
    per_category = (
        business_categories(business)
        .join(per_business, "business_id", "left")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n_businesses"), *_merge_measures())
    )
    names = category_tokens(food_businesses(business)).select("category").distinct()
    return (
        names.join(per_category, "category", "left")
        .fillna(_zero("n_businesses", "n_reviews", "n_tips"))
        .select("category", "n_businesses", "n_reviews", "n_tips", _mean().alias("avg_stars"))
    )


def city_food_summary(business: DataFrame, facts: DataFrame) -> DataFrame:
    """Per state and city as written: food businesses, mean listed stars, review volume."""
    per_business = activity_per_business(facts)
    return (
        surviving_businesses(business)
        .select("business_id", "state", "city", "stars")
        .join(per_business, "business_id", "left")
        .groupBy("state", "city")
        .agg(
            F.count(F.lit(1)).alias("n_businesses"),
            F.avg("stars").alias("avg_business_stars"),
            F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("n_reviews"),
            F.coalesce(F.sum("n_tips"), F.lit(0)).alias("n_tips"),
        )
    )


def monthly_review_volume(facts: DataFrame) -> DataFrame:
    """Per calendar month: reviews, tips and mean review rating."""
    dated = facts.where(F.col("date").isNotNull())
    return (
        dated.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(*_review_measures())
        .select("year", "month", "n_reviews", "n_tips", _mean().alias("avg_stars"))
    )


def valid_checkins(checkin: DataFrame) -> DataFrame:
    """Parseable check-in entries with their date parts."""
    return dated_checkins(checkin).where(F.col("ts").isNotNull())


def monthly_checkins_per_year(checkin: DataFrame) -> DataFrame:
    """Per business and non-null year: the twelve monthly check-in counts."""
    return valid_checkins(checkin).groupBy("business_id", "year").agg(*month_count_columns("month"))


def business_year_checkin_totals(checkin: DataFrame) -> DataFrame:
    """Per business and year: total check-ins and the busiest month (earliest on ties)."""
    months = [F.col(m) for m in MONTH_NAMES]
    return monthly_checkins_per_year(checkin).select(
        "business_id",
        "year",
        sum(months[1:], months[0]).alias("total"),
        F.array_position(F.array(*months), F.greatest(*months)).cast("int").alias("peak_month"),
    )


def checkins_per_business(checkin: DataFrame) -> DataFrame:
    """Per business with valid check-ins: count, first and last time."""
    return valid_checkins(checkin).groupBy("business_id").agg(
        F.min("ts").alias("first_checkin"),
        F.max("ts").alias("last_checkin"),
        F.count(F.lit(1)).alias("n_checkins"),
    )


def top_businesses_by_checkins(checkin: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the most valid check-ins."""
    counts = checkins_per_business(checkin).select("business_id", "n_checkins")
    return ranked_top(counts, k, [F.col("n_checkins").desc(), F.col("business_id").asc()])


def reviews_per_category(business: DataFrame, facts: DataFrame) -> DataFrame:
    """Per food category (every token of food businesses): review rows of its businesses."""
    per_business = facts.where(_is_review()).groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    counted = (
        business_categories(business)
        .join(per_business, "business_id")
        .groupBy("category")
        .agg(F.sum("n").alias("n_reviews"))
    )
    names = category_tokens(food_businesses(business)).select("category").distinct()
    return names.join(counted, "category", "left").fillna(_zero("n_reviews"))


def top_categories_by_reviews(business: DataFrame, facts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` food categories whose businesses received the most reviews."""
    return ranked_top(
        reviews_per_category(business, facts), k, [F.col("n_reviews").desc(), F.col("category").asc()]
    )


def user_food_activity(facts: DataFrame, reviewer: DataFrame) -> DataFrame:
    """Per author of food-business reviews and tips: counts, mean stars, known user."""
    per_user = (
        facts.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*_review_measures())
    )
    known = reviewer.select("user_id").distinct().withColumn("known", F.lit(True))
    return per_user.join(known, "user_id", "left").select(
        "user_id", "n_reviews", "n_tips",
        _mean().alias("avg_stars_given"),
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
    )


def business_rating_drift(business: DataFrame, facts: DataFrame) -> DataFrame:
    """Listed stars against the mean rating of each business's reviews."""
    rated = (
        facts.where(_is_review() & F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_review_stars"))
    )
    return (
        surviving_businesses(business)
        .select("business_id", F.col("stars").alias("listed_stars"))
        .join(rated, "business_id")
        .select(
            "business_id", "listed_stars", "n_reviews", "mean_review_stars",
            (F.col("mean_review_stars") - F.col("listed_stars")).alias("drift"),
        )
    )


def _flag_columns() -> list[Column]:
    cols = []
    for record, names in EMBEDDED_RECORDS.items():
        parsed = parse_flag_record(F.col("attributes").getField(record), names, python_literals=True)
        cols.extend(parsed.getField(n).alias(n) for n in names)
    return cols


def attribute_flag_share(business: DataFrame) -> DataFrame:
    """Per parsed flag: food businesses with it true, false or unknown.

    One aggregation computes all sixty counts; ``stack`` then turns the
    single row into one row per flag.
    """
    flags = [n for names in EMBEDDED_RECORDS.values() for n in names]
    parsed = food_businesses(business).select(*_flag_columns())
    counts = parsed.agg(*[
        agg
        for f in flags
        for agg in (
            F.count_if(F.col(f)).alias(f"{f}__t"),
            F.count_if(~F.col(f)).alias(f"{f}__f"),
            F.count_if(F.col(f).isNull()).alias(f"{f}__n"),
        )
    ])
    stack_args = ", ".join(f"'{f}', `{f}__t`, `{f}__f`, `{f}__n`" for f in flags)
    return counts.selectExpr(f"stack({len(flags)}, {stack_args}) AS (flag, n_true, n_false, n_null)")


def schedule_open_days(business: DataFrame) -> DataFrame:
    """Per food business: weekdays with listed hours and the around-the-clock claim."""
    days = [F.when(F.col("hours").getField(d).isNotNull(), 1).otherwise(0) for d in WEEKDAYS]
    return food_businesses(business).select(
        "business_id",
        sum(days[1:], days[0]).cast("int").alias("open_days"),
        F.coalesce(F.col("attributes").getField(OPEN_24_HOURS) == F.lit("True"), F.lit(False)).alias("open_24h"),
    )


def category_cooccurrence(business: DataFrame) -> DataFrame:
    """How many food businesses carry each unordered pair of distinct tokens.

    Businesses with the same token set are counted together first, so each
    distinct set forms its pairs once; a set of k tokens forms k(k-1)/2
    pairs, bounded by the length of one business's category list.
    """
    sets = food_businesses(business).select(
        F.array_sort(F.array_distinct(split_list("categories"))).alias("tokens")
    ).where(F.size("tokens") >= 2)
    per_set = sets.groupBy("tokens").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_set.select(
        "n",
        F.explode(
            F.flatten(
                F.transform(
                    "tokens",
                    lambda a, i: F.transform(
                        F.slice("tokens", i + 2, F.size("tokens")),
                        lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
                    ),
                )
            )
        ).alias("pair"),
    )
    return pairs.groupBy(
        F.col("pair.category_a").alias("category_a"), F.col("pair.category_b").alias("category_b")
    ).agg(F.sum("n").alias("n_businesses"))


def checkin_month_share(checkin: DataFrame) -> DataFrame:
    """Twelve rows: valid check-ins per month of the year and their share."""
    spark = checkin.sparkSession
    per_month = valid_checkins(checkin).groupBy("month").agg(F.count(F.lit(1)).alias("n_checkins"))
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    filled = months.join(per_month, "month", "left").fillna(_zero("n_checkins"))
    total = F.sum("n_checkins").over(Window.partitionBy(F.lit(1)))
    return filled.select(
        "month", "n_checkins", F.try_divide(F.col("n_checkins").cast("double"), total).alias("share")
    )


def star_distribution_by_state(business: DataFrame, facts: DataFrame) -> DataFrame:
    """Per state and star rating: reviews of food businesses."""
    per_business = (
        facts.where(_is_review() & F.col("stars").isNotNull())
        .groupBy("business_id", "stars")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        surviving_businesses(business)
        .select("business_id", "state")
        .join(per_business, "business_id")
        .groupBy("state", "stars")
        .agg(F.sum("n").alias("n_reviews"))
    )


def business_monthly_review_cumulative(facts: DataFrame) -> DataFrame:
    """Per business and month: reviews in the month and the running total."""
    per_month = (
        facts.where(_is_review() & F.col("date").isNotNull())
        .groupBy("business_id", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_reviews"))
    )
    running = Window.partitionBy("business_id").orderBy("year", "month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_month.withColumn("cumulative_reviews", F.sum("n_reviews").over(running))


def location_shared_businesses(business: DataFrame) -> DataFrame:
    """Locations of the business dimension hosting at least two businesses."""
    return (
        surviving_businesses(business)
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.count_distinct("business_id").alias("n_businesses"))
        .where(F.col("n_businesses") >= 2)
    )


def top_reviewed_businesses(facts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the most review and tip rows."""
    counts = facts.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return ranked_top(counts, k, [F.col("n_rows").desc(), F.col("business_id").asc()])


def business_year_activity(checkin: DataFrame, facts: DataFrame) -> DataFrame:
    """Per business and year: valid check-ins beside reviews and tips."""
    visits = valid_checkins(checkin).groupBy("business_id", "year").agg(
        F.count(F.lit(1)).alias("n_checkins")
    )
    writing = (
        facts.where(F.col("date").isNotNull())
        .groupBy("business_id", F.year("date").alias("year"))
        .agg(F.count_if(_is_review()).alias("n_reviews"), F.count_if(F.col("isTip")).alias("n_tips"))
    )
    return (
        visits.join(writing, ["business_id", "year"], "full_outer")
        .fillna(_zero("n_checkins", "n_reviews", "n_tips"))
        .select("business_id", "year", "n_checkins", "n_reviews", "n_tips")
    )


def food_reviewers(users: DataFrame, facts: DataFrame) -> DataFrame:
    """Users who wrote at least one review or tip of a food business."""
    return users.join(facts.select("user_id").distinct(), "user_id", "left_semi")


def attribute_long_form(business: DataFrame) -> DataFrame:
    """One row per food business and non-null plain attribute, value as written."""
    wide = food_businesses(business).select(
        "business_id", *nested_fields("attributes", PLAIN_ATTRIBUTES, ATTRIBUTE_FIELDS)
    )
    return wide.unpivot("business_id", list(PLAIN_ATTRIBUTES), "attribute", "value").where(
        F.col("value").isNotNull()
    )


def distinct_schedules(business: DataFrame) -> DataFrame:
    """Distinct weekly schedules of food businesses with how many share each."""
    schedules = food_businesses(business).select(
        F.col("attributes").getField(OPEN_24_HOURS).alias(OPEN_24_HOURS),
        *[F.col("hours").getField(d).alias(d) for d in WEEKDAYS],
    )
    return schedules.groupBy(OPEN_24_HOURS, *WEEKDAYS).agg(F.count(F.lit(1)).alias("n_businesses"))


def business_review_summary(business: DataFrame, facts: DataFrame) -> DataFrame:
    """Per business of the dimension: review and tip counts, mean rating, date range."""
    return (
        surviving_businesses(business)
        .select("business_id")
        .join(activity_per_business(facts), "business_id", "left")
        .fillna(_zero("n_reviews", "n_tips"))
        .select("business_id", "n_reviews", "n_tips", _mean().alias("avg_stars"), "first_date", "last_date")
    )


def category_monthly_checkins(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Per food category and month of year: valid check-ins of its businesses."""
    per_business = valid_checkins(checkin).groupBy("business_id", "month").agg(F.count(F.lit(1)).alias("n"))
    return (
        business_categories(business)
        .join(per_business, "business_id")
        .groupBy("category", "month")
        .agg(F.sum("n").alias("n_checkins"))
    )


def category_year_review_trend(business: DataFrame, facts: DataFrame) -> DataFrame:
    """Per food category and year: review count and mean rating."""
    per_business = (
        facts.where(_is_review() & F.col("date").isNotNull())
        .groupBy("business_id", F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("stars").alias("star_sum"),
            F.count("stars").alias("star_n"),
        )
    )
    return (
        business_categories(business)
        .join(per_business, "business_id")
        .groupBy("category", "year")
        .agg(F.sum("n").alias("n_reviews"), F.sum("star_sum").alias("star_sum"), F.sum("star_n").alias("star_n"))
        .select("category", "year", "n_reviews", _mean().alias("avg_stars"))
    )


def price_range_rating(business: DataFrame, facts: DataFrame) -> DataFrame:
    """Per listed price range of the business dimension: businesses, reviews, mean rating."""
    per_business = facts.where(_is_review()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("stars").alias("star_sum"),
        F.count("stars").alias("star_n"),
    )
    return (
        surviving_businesses(business)
        .select("business_id", F.col("attributes").getField("RestaurantsPriceRange2").alias("price_range"))
        .join(per_business, "business_id", "left")
        .groupBy("price_range")
        .agg(
            F.count(F.lit(1)).alias("n_businesses"),
            F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("n_reviews"),
            F.sum("star_sum").alias("star_sum"),
            F.sum("star_n").alias("star_n"),
        )
        .select("price_range", "n_businesses", "n_reviews", _mean().alias("avg_stars"))
    )


# Opening hours as written, "H:M-H:M" with one- or two-digit fields, up to 24:00.
HOURS_RANGE = r"^([01]?[0-9]|2[0-4]):([0-5]?[0-9])-([01]?[0-9]|2[0-4]):([0-5]?[0-9])\z"
MINUTES_PER_DAY = 24 * 60


def _open_minutes(text: Column) -> tuple[Column, Column]:
    """Minutes open and whether the range runs past midnight, for one day's hours text.

    A closing time before the opening time runs past midnight; equal times
    (such as ``0:0-0:0``) mean open all day. Text in any other form gives
    null for both.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, HOURS_RANGE, i).cast("int")

    opens = part(1) * 60 + part(2)
    closes = part(3) * 60 + part(4)
    valid = F.when(text.rlike(HOURS_RANGE), (opens <= MINUTES_PER_DAY) & (closes <= MINUTES_PER_DAY))
    minutes = (
        F.when(closes > opens, closes - opens)
        .when(closes == opens, F.lit(MINUTES_PER_DAY))
        .otherwise(closes + MINUTES_PER_DAY - opens)
    )
    return F.when(valid, minutes), F.when(valid, closes < opens)


def weekly_open_hours(business: DataFrame) -> DataFrame:
    """Per food business: days with readable hours, weekly open minutes and
    days whose hours run past midnight."""
    days = [_open_minutes(F.col("hours").getField(d)) for d in WEEKDAYS]
    readable = [F.when(m.isNotNull(), 1).otherwise(0) for m, _ in days]
    minutes = [F.coalesce(m, F.lit(0)) for m, _ in days]
    late = [F.when(p, 1).otherwise(0) for _, p in days]
    return food_businesses(business).select(
        "business_id",
        sum(readable[1:], readable[0]).cast("int").alias("readable_days"),
        sum(minutes[1:], minutes[0]).cast("long").alias("weekly_open_minutes"),
        sum(late[1:], late[0]).cast("int").alias("past_midnight_days"),
    )


def reviewer_cohort_retention(facts: DataFrame) -> DataFrame:
    """How many of the authors who started in one year write in each later year.

    Columns: cohort_year, activity_year, n_cohort, n_active, share. Rows are
    folded to one per author and year first, so an author with very many
    reviews is a few rows when the first year is looked up.
    """
    active = (
        facts.where(F.col("user_id").isNotNull() & F.col("date").isNotNull())
        .select("user_id", F.year("date").alias("activity_year"))
        .distinct()
    )
    first_year = F.min("activity_year").over(Window.partitionBy("user_id"))
    cohorts = (
        active.withColumn("cohort_year", first_year)
        .groupBy("cohort_year", "activity_year")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )
    # Every author is active in the first year, so its count is the cohort's size.
    n_cohort = F.max(F.when(F.col("cohort_year") == F.col("activity_year"), F.col("n_active")))
    return cohorts.withColumn("n_cohort", n_cohort.over(Window.partitionBy("cohort_year"))).select(
        "cohort_year", "activity_year", "n_cohort", "n_active", (F.col("n_active") / F.col("n_cohort")).alias("share")
    )


def review_word_ratings(facts: DataFrame) -> DataFrame:
    """Per word of the reviews: how many reviews use it and their mean rating.

    Words are unbroken runs of letters in lower case. Counts are folded in
    each task before the shuffle, so a frequent word costs one row per task.
    """
    reviews = facts.where(_is_review() & F.col("stars").isNotNull() & F.col("text").isNotNull())
    # Split before the case changes: lower case can turn one letter into a letter and a mark.
    words = F.split(F.lower(F.regexp_replace("text", r"\P{L}+", " ")), " ")
    used = reviews.select("stars", F.explode(F.array_distinct(words)).alias("word")).where(F.col("word") != "")
    return used.groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars"))
