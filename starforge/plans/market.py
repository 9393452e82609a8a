"""Reports on opening hours, rating changes, category sets and review volume."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.tokens import LIST_SEPARATOR, split_list
from starforge.sources.schemas import WEEKDAYS

DAY = 24 * 60

# Opening and closing time of one day: hours 0-23 and minutes 0-59, in one or two digits.
OPEN_RANGE = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9])-([01]?[0-9]|2[0-3]):([0-5]?[0-9])\z"


def _open_from_to(day: str) -> tuple[Column, Column]:
    """First open minute of a day's hours and the minute they end, counted on past midnight."""
    text = F.col("hours").getField(day)
    h1, m1, h2, m2 = (F.regexp_extract(text, OPEN_RANGE, i).try_cast("int") for i in range(1, 5))
    opens, closes = h1 * 60 + m1, h2 * 60 + m2
    return opens, F.when(closes > opens, closes).otherwise(closes + DAY)


def most_open_at_once(businesses: DataFrame) -> DataFrame:
    """Per state, city and weekday: the most businesses open in one minute, and the first such minute.

    ``businesses`` holds each business once. Its hours become steps up and
    down at minutes of the week, with hours past midnight going on in the next
    day and counted once where they meet that day's own. Steps are summed per
    minute before they are run through in order, so a city of any size is at
    most 1440 rows a day.
    """
    hours = [_open_from_to(day) for day in WEEKDAYS]
    steps = []
    for i, (opens, ends) in enumerate(hours):
        from_yesterday = F.greatest(F.coalesce(hours[i - 1][1], F.lit(0)) - DAY, F.lit(0))
        own_start = F.when(opens.isNotNull(), F.greatest(opens, from_yesterday))
        own_end = F.least(ends, F.lit(DAY))
        for start, end in ((F.lit(0), from_yesterday), (own_start, own_end)):
            steps += [
                F.when(start < end, F.struct(F.lit(i).alias("day"), start.alias("minute"), F.lit(1).alias("step"))),
                F.when(start < end, F.struct(F.lit(i).alias("day"), end.alias("minute"), F.lit(-1).alias("step"))),
            ]
    place = ["state", "city", "day"]
    per_minute = (
        businesses.select("state", "city", F.explode(F.array_compact(F.array(*steps))).alias("s"))
        .groupBy("state", "city", "s.day", "s.minute")
        .agg(F.sum("s.step").alias("step"))
    )
    running = F.sum("step").over(Window.partitionBy(*place).orderBy("minute"))
    most = F.max(F.struct("n_open", (-F.col("minute")).alias("before"))).alias("m")
    return (
        per_minute.withColumn("n_open", running)
        .groupBy(*place)
        .agg(most)
        .select(
            "state", "city", F.element_at(F.array(*map(F.lit, WEEKDAYS)), F.col("day") + 1).alias("weekday"),
            "m.n_open", (-F.col("m.before")).alias("first_minute"),
        )
    )


def rating_turning_points(facts: DataFrame) -> DataFrame:
    """Per business: the month after which its mean rating differs most.

    Of all ways to split a business's ratings after a month, the chosen one
    leaves the smallest squared differences from the means of both sides; of
    equal ones the earliest. That split has the largest
    (n1 * s2 - n2 * s1)^2 / (n1 * n2), with n and s the count and sum of each
    side. Whole and remaining part of that fraction are compared apart, which is
    exact for up to some ten thousand ratings and nearly so beyond.
    """
    months = (
        facts.where("NOT isTip AND stars IS NOT NULL AND date IS NOT NULL")
        .groupBy("business_id", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))
    )
    every = Window.partitionBy("business_id")
    so_far = every.orderBy("year", "month")
    splits = months.select(
        "business_id", "year", "month",
        F.sum("n").over(so_far).alias("n1"), F.sum("s").over(so_far).alias("s1"),
        F.sum("n").over(every).alias("n"), F.sum("s").over(every).alias("s"),
    ).where("n > n1").selectExpr("*", "n - n1 AS n2", "s - s1 AS s2")
    n1, s1, n2, s2 = (F.col(c).cast("decimal(19,0)") for c in ("n1", "s1", "n2", "s2"))
    gap = n1 * s2 - n2 * s1
    gains = splits.withColumns({"over": gap * gap, "under": n1 * n2}).selectExpr(
        "business_id",
        "struct(over div under AS whole, CAST(over % under AS DOUBLE) / CAST(under AS DOUBLE) AS part, "
        "-(12 * year + month) AS early, year, month, n1, n2, s1, s2) AS split",
    )
    return gains.groupBy("business_id").agg(F.max("split").alias("t")).select(
        "business_id", "t.year", "t.month", F.col("t.n1").alias("n_before"), F.col("t.n2").alias("n_after"),
        (F.col("t.s1") / F.col("t.n1")).alias("avg_before"), (F.col("t.s2") / F.col("t.n2")).alias("avg_after"),
    )


def category_bundles(food: DataFrame, least_share: float = 0.001, least_count: int = 2, size: int = 3) -> DataFrame:
    """Sets of ``size`` or more categories that many businesses carry together.

    ``food`` holds each business once. A set counts if at least ``least_count``
    businesses and ``least_share`` of all carry every category of it. Columns:
    bundle (the categories in binary order), n_categories, n_businesses.
    """
    baskets = food.select(F.array_distinct(split_list("categories")).alias("items")).where("items IS NOT NULL")
    n = baskets.count()
    needed = max(least_count, -(-n * round(least_share * 1_000_000) // 1_000_000))
    # Half a business less, so that rounding does not raise the number needed.
    frequent = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(n, 1))).fit(baskets).freqItemsets
    return frequent.where((F.size("items") >= size) & (F.col("freq") >= needed)).select(
        F.array_join(F.array_sort("items"), LIST_SEPARATOR).alias("bundle"),
        F.size("items").alias("n_categories"),
        F.col("freq").alias("n_businesses"),
    )


def review_volume_cube(facts: DataFrame, businesses: DataFrame) -> DataFrame:
    """Reviews, tips, authors and mean rating by place and year, with all subtotals.

    The places are everywhere, each state and each city; at each level there is
    a row per year and one for all years. The columns ``all_states``,
    ``all_cities`` and ``all_years`` tell subtotals from rows whose own year is
    null. Rows are folded to one per business, year and author before the
    subtotals multiply them.
    """
    folded = facts.groupBy("business_id", F.year("date").alias("year"), "user_id").agg(
        F.count_if(~F.col("isTip")).alias("reviews"), F.count_if("isTip").alias("tips"),
        F.sum("stars").alias("star_sum"), F.count("stars").alias("star_n"),
    )
    rows = folded.join(businesses.select("business_id", "state", "city"), "business_id")
    places = [[], ["state"], ["state", "city"]]
    return rows.groupingSets([p + y for p in places for y in ([], ["year"])], "state", "city", "year").agg(
        *[(F.grouping(c) == 1).alias(f"all_{name}") for c, name in (("state", "states"), ("city", "cities"), ("year", "years"))],
        F.sum("reviews").alias("n_reviews"), F.sum("tips").alias("n_tips"), F.count_distinct("user_id").alias("n_authors"),
        (F.sum("star_sum") / F.nullif(F.sum("star_n"), F.lit(0))).alias("avg_stars"),
    ).select("state", "city", "year", "all_states", "all_cities", "all_years", "n_reviews", "n_tips", "n_authors", "avg_stars")
