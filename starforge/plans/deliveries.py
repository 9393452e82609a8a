"""Bringing a newer delivery of the raw inputs into a stored warehouse.

``add_delivery`` only adds: stored rows and their generated keys stay, and each
table gets the rows that the delivery has beyond those stored, with keys that
continue after the largest stored one. A record that changed under a stored id
keeps its stored values.

``refresh_warehouse`` also replaces what changed and removes what vanished. The
tables then hold what a full load of the delivery gives, with the generated
keys that they had.

Each table is compared with what it holds itself, and tables that own keys are
written before those that refer to them. So a run that stopped midway is
completed by running it again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.dimensions import lookup_key, restrict_to
from starforge.operators.keys import with_group_rank, with_ordered_key
from starforge.plans import warehouse as wh
from starforge.plans.cleaning import (
    FACT_REVIEW_SCHEMA,
    TIP_ID_PREFIX,
    category_tokens,
    food_businesses,
    stack_review_rows,
    typed_reviews,
    typed_tips,
)
from starforge.session import checkpoint_root
from starforge.sources.schemas import LOCATION_COLUMNS
from starforge.sources.sinks import TableTarget
from starforge.sources.tables import RawInputs

# Tables whose generated keys others refer to; the business key is kept in ``attributes``.
KEY_OWNERS = ("location", "categories", "attributes", "year")

TIP_FIELDS = ("user_id", "business_id", "text", "date")


def _without(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    return rows.join(stored.select(key), key, "left_anti").select(*rows.columns)


def _numbered_after(rows: DataFrame, order_by: list[str], key: str, last: int | None) -> DataFrame:
    """Key ``rows`` in order, continuing after key ``last``."""
    return with_ordered_key(rows, order_by, key).withColumn(key, F.col(key) + F.lit(last or 0))


def _extended(stored: DataFrame, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The distinct ``rows`` not stored yet, keyed, and all members with their keys."""
    members = stored.select(*rows.columns, key)
    last = stored.agg(F.max(key)).first()[0]
    new = _numbered_after(rows.subtract(stored.select(*rows.columns)), rows.columns, key, last)
    return new, members.unionByName(new)


def _tip_digest() -> Column:
    """One text for all fields of a typed tip."""
    return F.sha2(F.to_json(F.struct(*TIP_FIELDS)), 256).alias("digest")


def _last_tip(stored: DataFrame) -> int | None:
    return stored.where("isTip").agg(F.max(F.substring("review_id", len(TIP_ID_PREFIX) + 1, 20).cast("bigint"))).first()[0]


def _new_review_rows(inputs: RawInputs, stored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review and tip rows of ``businesses`` beyond those stored, repeats counted."""
    reviews, tips = (restrict_to(rows, businesses, ["business_id"]) for rows in (typed_reviews(inputs.review), inputs.tip))

    # Rows with one review id are copies, so only ids are compared, not texts.
    ids = reviews.select("review_id").exceptAll(stored.where("NOT isTip").select("review_id")).checkpoint()
    new_reviews = restrict_to(reviews, ids, ["review_id"]).dropDuplicates(["review_id"]).join(ids, "review_id")

    # Tips with one digest are copies, so only digests are compared.
    digested = typed_tips(tips).select(*TIP_FIELDS, _tip_digest())
    digests = digested.select("digest").exceptAll(stored.where("isTip").select(_tip_digest())).checkpoint()
    new_tips = restrict_to(digested, digests, ["digest"]).dropDuplicates(["digest"]).join(digests, "digest")
    numbered = _numbered_after(new_tips, ["digest"], "tip_n", _last_tip(stored))
    tip_id = F.concat(F.lit(TIP_ID_PREFIX), F.col("tip_n").cast("string")).alias("review_id")
    with_ids = numbered.select(tip_id, *TIP_FIELDS, F.lit(True).alias("isTip"))
    return stack_review_rows(new_reviews, with_ids).select(*FACT_REVIEW_SCHEMA.fieldNames())


def new_rows(inputs: RawInputs, stored: wh.Warehouse) -> wh.Warehouse:
    """The rows of each table that ``inputs`` has beyond those ``stored``."""
    food = food_businesses(inputs.business)
    owned = stored.attributes.select("business_id", F.col("Attribute_id").alias(wh.BUSINESS_KEY))
    _, business_keys = _extended(owned, food.select("business_id"), wh.BUSINESS_KEY)
    keyed_food = food.join(business_keys, "business_id")

    location, locations = _extended(stored.location, food.select(*LOCATION_COLUMNS).distinct(), "location_id")
    categories, all_categories = _extended(
        stored.categories, category_tokens(food, "name").select("name").distinct(), "category_id"
    )
    business = _without(wh.dim_business(keyed_food, locations), stored.business, "business_id")

    months = wh.monthly_checkins(inputs.checkin)
    year, years = _extended(stored.year, months.select("business_id", "year"), "year_id")
    month = wh.fact_checkin_month(months.join(years, ["business_id", "year"]))
    return wh.Warehouse(
        location=location.select(*stored.location.columns),
        business=business,
        categories=categories.select(*stored.categories.columns),
        businessCategories=wh.bridge_business_category(
            _without(food, stored.businessCategories, "business_id"), all_categories
        ),
        users=_without(wh.dim_user(inputs.reviewer), stored.users, "user_id"),
        review=_new_review_rows(
            inputs, stored.review, stored.business.select("business_id").union(business.select("business_id"))
        ),
        year=year.select(*stored.year.columns),
        month=_without(month, stored.month, "year_id"),
        attributes=_without(wh.dim_attributes(keyed_food), stored.attributes, "business_id"),
        schedule=_without(wh.dim_schedule(keyed_food), stored.schedule, "schedule_id"),
    )


def _tips_with_stored_ids(tip: DataFrame, stored: DataFrame) -> DataFrame:
    """Typed tips with the ids that equal stored tips have, copy by copy; others get new ids."""
    kept = with_group_rank(stored.where("isTip").select("review_id", _tip_digest()), ["digest"], ["review_id"], "copy")
    given = with_group_rank(typed_tips(tip).select("*", _tip_digest()), ["digest"], [], "copy").join(kept, ["digest", "copy"], "left")
    new = _numbered_after(given.where("review_id IS NULL"), ["digest", "copy"], "tip_n", _last_tip(stored))
    with_ids = new.withColumn("review_id", F.concat(F.lit(TIP_ID_PREFIX), F.col("tip_n").cast("string")))
    columns = ["review_id", *TIP_FIELDS, "isTip"]
    return given.where("review_id IS NOT NULL").select(*columns).unionByName(with_ids.select(*columns))


def current_rows(inputs: RawInputs, stored: wh.Warehouse) -> wh.Warehouse:
    """The ten tables of a full load of ``inputs``, with the ``stored`` keys of members that both hold."""
    food = food_businesses(inputs.business)
    owned = stored.attributes.select("business_id", F.col("Attribute_id").alias(wh.BUSINESS_KEY))
    _, business_keys = _extended(owned, food.select("business_id"), wh.BUSINESS_KEY)
    keyed_food = food.join(business_keys, "business_id")

    def keyed(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
        _, members = _extended(known, rows, key)
        return lookup_key(rows, members, rows.columns, key, null_safe=True).select(*known.columns)

    location = keyed(food.select(*LOCATION_COLUMNS).distinct(), stored.location, "location_id")
    categories = keyed(category_tokens(food, "name").select("name").distinct(), stored.categories, "category_id")
    business = wh.dim_business(keyed_food, location)
    months = wh.monthly_checkins(inputs.checkin)
    year = keyed(months.select("business_id", "year"), stored.year, "year_id")
    reviews, tips = (restrict_to(rows, business, ["business_id"]) for rows in (typed_reviews(inputs.review), inputs.tip))
    return wh.Warehouse(
        location=location,
        business=business,
        categories=categories,
        businessCategories=wh.bridge_business_category(food, categories),
        users=wh.dim_user(inputs.reviewer),
        review=stack_review_rows(reviews, _tips_with_stored_ids(tips, stored.review)).select(*FACT_REVIEW_SCHEMA.fieldNames()),
        year=year,
        month=wh.fact_checkin_month(months.join(year, ["business_id", "year"])),
        attributes=wh.dim_attributes(keyed_food),
        schedule=wh.dim_schedule(keyed_food),
    )


def _differences(old: DataFrame, new: DataFrame) -> tuple[int, int, int]:
    """Rows of ``old`` that ``new`` lacks, rows that it has beyond ``old``, and all its rows; copies count."""
    def counted(rows: DataFrame, step: int) -> DataFrame:
        keys = [F.sha2(F.col(c).cast("binary"), 256).alias(c) if c == "text" else F.col(c) for c in new.columns]
        return rows.select(*keys, F.lit(step).alias("__step"))

    surplus = counted(old, -1).unionByName(counted(new, 1)).groupBy(*new.columns).agg(
        F.sum("__step").alias("step"), F.count_if(F.col("__step") > 0).alias("n")
    )
    sums = surplus.agg(F.sum(F.greatest(-F.col("step"), F.lit(0))), F.sum(F.greatest("step", F.lit(0))), F.sum("n")).first()
    return tuple(int(n or 0) for n in sums)


def refresh_warehouse(spark: SparkSession, inputs: RawInputs, target: TableTarget, concurrency: int = 4) -> DataFrame:
    """Make the ten tables in ``target`` what a full load of ``inputs`` gives, keeping stored keys.

    ``target`` holds a full load whose values were not conformed. Columns:
    table_name, n_removed, n_added, n_rows; whole rows are compared, so a changed
    row counts as removed and added. Tables without a difference are not
    written, so refreshing again changes nothing. All new tables are complete
    in the checkpoint folder before the first one is replaced.
    """
    checkpoint_root(spark)
    stored = wh.Warehouse(**{name: target.read(spark, name) for name in wh.Warehouse.__dataclass_fields__}).tables()

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        rows = current_rows(inputs, wh.Warehouse(**stored)).tables()
        fresh = dict(zip(rows, pool.map(lambda name: rows[name].select(*stored[name].columns).checkpoint(), rows)))
        counts = dict(zip(rows, pool.map(lambda name: _differences(stored[name], fresh[name]), rows)))
        changed = [name for name, (removed, added, _) in counts.items() if removed or added]
        list(pool.map(lambda name: target.overwrite(fresh[name], name), changed))
    schema = "table_name string, n_removed bigint, n_added bigint, n_rows bigint"
    return spark.createDataFrame([(name, *counts[name]) for name in counts], schema)


def add_delivery(spark: SparkSession, inputs: RawInputs, target: TableTarget, concurrency: int = 4) -> DataFrame:
    """Add to the ten tables in ``target`` what ``inputs`` has beyond them.

    ``target`` holds a full load whose values were not conformed. Columns:
    table_name, n_before, n_added, n_rows. Adding a delivery again adds
    nothing.
    """
    stored = wh.Warehouse(**{name: target.read(spark, name) for name in wh.Warehouse.__dataclass_fields__})
    before = {name: table.count() for name, table in stored.tables().items()}
    added = new_rows(inputs, stored).tables()
    counts = {}
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        for names in (KEY_OWNERS, [name for name in added if name not in KEY_OWNERS]):
            counts.update(zip(names, pool.map(lambda name: target.append(added[name], name), names)))
    rows = [(name, before[name], counts[name], before[name] + counts[name]) for name in added]
    return spark.createDataFrame(rows, "table_name string, n_before bigint, n_added bigint, n_rows bigint")
