"""Incremental maintenance of warehouse tables from inputs arriving as files.

Each job reads a folder of Parquet files as a stream (files are taken in
arrival order) and keeps a table current:

* ``start_fact_review_stream`` appends converted review and tip rows of
  surviving food businesses to the review fact table.
* ``start_checkin_month_stream`` keeps check-in counts per business, year
  and month.
* ``start_daily_review_stream`` keeps review counts per day.

Exactly once, across stops and restarts: the stream's checkpoint folder
records which files each micro-batch read (and, for counts, the running
state). Every micro-batch writes its rows into a folder of its own number,
replacing that folder, so a batch replayed after a failure overwrites its
earlier partial output instead of adding to it.

Counting jobs run without a watermark: rows arriving late, even by years,
still update their day or month. Their state holds one row per key (a day,
or a business and month), so it grows with the calendar and the number of
businesses, not with the number of rows. Each micro-batch writes only the
keys it changed; ``latest_counts`` reads the newest value per key. Changes are
folded into one table every ``COMPACT_EVERY`` micro-batches, so what is stored
and read grows with the keys, not with the age of the stream.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starforge.operators.dimensions import restrict_to
from starforge.plans.cleaning import (
    FACT_REVIEW_SCHEMA,
    TIP_ID_PREFIX,
    dated_checkins,
    stack_review_rows,
    typed_reviews,
    typed_tips,
)
from starforge.sources.schemas import CHECKIN_SCHEMA, REVIEW_SCHEMA, TIP_RAW_SCHEMA

BATCH_COLUMN = "batch_id"

# Micro-batches between two foldings of a count table's changes.
COMPACT_EVERY = 16


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of folder ``path`` (or one file), oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isFile():
        folder, name = posixpath.split(path)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def _batch_writer(output: str, transform):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch, batch_id)
        rows.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    return write


def _count_writer(output: str, keys: list[str], schema: T.StructType):
    """Keep a count table in ``slot=<n>`` folders whose number is fixed.

    Changes go round twice ``COMPACT_EVERY`` folders. Every ``COMPACT_EVERY``
    batches the current counts replace the older of two further folders. A
    change is overwritten only long after it was folded in, so a batch that is
    replayed, folding included, still finds everything it needs.
    """
    every, root = COMPACT_EVERY, output.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % every == 0:
            slot = 2 * every + batch_id // every % 2
            kept = _stored_changes(batch.sparkSession, root, schema).where(F.col("slot") != slot)
            _newest(kept, keys, schema).write.mode("overwrite").parquet(f"{root}/slot={slot}")
        changes = batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        changes.write.mode("overwrite").parquet(f"{root}/slot={batch_id % (2 * every)}")

    return write


def _stored_changes(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    extra = [T.StructField(BATCH_COLUMN, T.LongType()), T.StructField("slot", T.IntegerType())]
    return spark.read.schema(T.StructType([*schema.fields, *extra])).parquet(output)


def _newest(changes: DataFrame, keys: list[str], schema: T.StructType) -> DataFrame:
    """The counts of the newest batch per key, with that batch's number."""
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("v")
    newest = changes.groupBy(*keys).agg(latest, F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return newest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values], BATCH_COLUMN)


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
    return query


def start_fact_review_stream(
    spark: SparkSession,
    review_path: str,
    tip_path: str,
    businesses: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Append review and tip rows of ``businesses`` to the fact table at ``output``.

    ``businesses`` (a static table with ``business_id``) is fixed for the
    run; materialise it before starting. Tip ids are ``tip-<b><nnn>``: the
    micro-batch number followed by the row's 19-digit position in the
    batch, unique across batches. Rows are never dropped for lateness.
    """
    reviews = typed_reviews(read_file_stream(spark, review_path, REVIEW_SCHEMA, max_files_per_trigger))
    tips = typed_tips(
        read_file_stream(spark, tip_path, TIP_RAW_SCHEMA, max_files_per_trigger),
        extra=[F.lit(None).cast("string").alias("review_id")],
    )
    stacked = stack_review_rows(reviews, tips)
    keys = businesses.select("business_id")

    def convert(batch: DataFrame, batch_id: int) -> DataFrame:
        tip_id = F.concat(
            F.lit(f"{TIP_ID_PREFIX}{batch_id}"),
            F.lpad(F.monotonically_increasing_id().cast("string"), 19, "0"),
        )
        with_ids = batch.withColumn(
            "review_id", F.when(F.col("isTip"), tip_id).otherwise(F.col("review_id"))
        )
        return restrict_to(with_ids, keys, ["business_id"]).select(*FACT_REVIEW_SCHEMA.fieldNames())

    query = (
        stacked.writeStream.foreachBatch(_batch_writer(output, convert))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=available_now)
        .start()
    )
    return _run(query, wait)


def start_checkin_month_stream(
    spark: SparkSession,
    checkin_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Keep check-in counts per business, year and month at ``output``.

    Unparseable entries are counted under null year and month.
    """
    entries = dated_checkins(read_file_stream(spark, checkin_path, CHECKIN_SCHEMA, max_files_per_trigger))
    counts = entries.groupBy("business_id", "year", "month").agg(F.count(F.lit(1)).alias("n_checkins"))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_count_writer(output, ["business_id", "year", "month"], CHECKIN_COUNT_SCHEMA))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=available_now)
        .start()
    )
    return _run(query, wait)


def start_daily_review_stream(
    spark: SparkSession,
    review_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Keep review counts per day at ``output``, late rows included."""
    reviews = read_file_stream(spark, review_path, REVIEW_SCHEMA, max_files_per_trigger)
    counts = (
        reviews.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.count("stars").alias("n_stars_rows"))
    )
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_count_writer(output, ["date"], DAILY_REVIEW_SCHEMA))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=available_now)
        .start()
    )
    return _run(query, wait)


def appended_rows(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """All rows appended by a stream at ``output``, without the batch column."""
    batches = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())]))
    return batches.parquet(output).drop(BATCH_COLUMN)


def latest_counts(spark: SparkSession, output: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current value per key of a count table kept by an update-mode stream.

    Every batch wrote the full new count of each key it changed, so the
    value of the newest batch per key is current.
    """
    return _newest(_stored_changes(spark, output, schema), keys, schema).drop(BATCH_COLUMN)


CHECKIN_COUNT_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("n_checkins", T.LongType()),
])

DAILY_REVIEW_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("n_reviews", T.LongType()),
    T.StructField("n_stars_rows", T.LongType()),
])
