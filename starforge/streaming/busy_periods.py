"""Busy periods of businesses, kept current from check-in records arriving as files.

A busy period is a run of one business's check-ins with less than a given gap
between one and the next. Periods found in parts of the data can be joined to
the periods of all of it, whatever order the parts come in. So each micro-batch
stores the periods of its own records, and reading joins what is stored. Records
that arrive late, even by years, extend or connect periods like any others.

Every micro-batch replaces a folder of its own, so a batch replayed after a
failure is counted once. From time to time the stored periods are joined and
kept with the number of the last batch they hold, so what is stored and read
grows with the periods, not with the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starforge.plans.cleaning import checkin_entries
from starforge.sources.schemas import CHECKIN_SCHEMA
from starforge.streaming.incremental import BATCH_COLUMN, COMPACT_EVERY, read_file_stream

GAP_HOURS = 2

STORED_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("started", T.TimestampNTZType()),
    T.StructField("ended", T.TimestampNTZType()),
    T.StructField("n_checkins", T.LongType()),
    T.StructField(BATCH_COLUMN, T.LongType()),
    T.StructField("slot", T.IntegerType()),
])


def _join_within(parts: DataFrame, group_by: list[str], gap_hours: int) -> DataFrame:
    in_order = Window.partitionBy(*group_by).orderBy("started", "ended")
    before = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("started") < before + F.make_dt_interval(hours=F.lit(gap_hours)), 0).otherwise(1)
    period = F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        parts.withColumn("opens", opens)
        .withColumn("period", period)
        .groupBy(*group_by, "period")
        .agg(F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("n_checkins").alias("n_checkins"))
    )


def join_periods(parts: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Join periods of a business that lie less than ``gap_hours`` apart.

    ``parts`` has business_id, started, ended and n_checkins, in any order; a
    single check-in is a part that ends when it starts. Parts are joined within
    each day first, so a business with very many check-ins is worked on by many
    tasks and is a few rows a day when its days are joined.
    """
    within_days = _join_within(parts.withColumn("day", F.to_date("started")), ["business_id", "day"], gap_hours)
    columns = ["business_id", "started", "ended", "n_checkins"]
    return _join_within(within_days.select(*columns), ["business_id"], gap_hours).select(*columns)


def _stored_periods(spark: SparkSession, output: str, before_batch: int | None = None) -> DataFrame:
    """The stored parts that hold every check-in once, of batches before ``before_batch`` if given."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(output)
    if before_batch is not None:
        # A joined table holds the batches up to its number, so the one that is now replaced falls out too.
        stored = stored.where(F.col(BATCH_COLUMN) < before_batch).where(F.col("slot") != _joined_slot(before_batch))
    joined = F.col("slot") < 0
    last = stored.where(joined).agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return stored.where(~joined)
    return stored.where(F.when(joined, F.col(BATCH_COLUMN) == last).otherwise(F.col(BATCH_COLUMN) > last))


def _joined_slot(batch_id: int) -> int:
    """Joined tables take turns in two folders below zero."""
    return -1 - batch_id // COMPACT_EVERY % 2


def start_busy_period_stream(
    spark: SparkSession,
    checkin_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    wait: bool = True,
) -> StreamingQuery:
    """Keep the busy periods of every business at ``output``; see ``busy_periods``.

    Entries that are not valid times are left out. ``checkpoint`` records the
    files read, so a stopped stream goes on where it was.
    """
    root = output.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_id and batch_id % COMPACT_EVERY == 0:
            joined = join_periods(_stored_periods(session, root, before_batch=batch_id))
            numbered = joined.withColumn(BATCH_COLUMN, F.lit(batch_id - 1).cast("bigint"))
            numbered.write.mode("overwrite").parquet(f"{root}/slot={_joined_slot(batch_id)}")
        found = join_periods(batch).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        # Folders are used again long after their periods were joined.
        found.write.mode("overwrite").parquet(f"{root}/slot={batch_id % (2 * COMPACT_EVERY)}")

    visits = checkin_entries(read_file_stream(spark, checkin_path, CHECKIN_SCHEMA, max_files_per_trigger)).where("ts IS NOT NULL")
    query = (
        visits.select("business_id", F.col("ts").alias("started"), F.col("ts").alias("ended"), F.lit(1).cast("bigint").alias("n_checkins"))
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=available_now)
        .start()
    )
    if wait:
        query.awaitTermination()
    return query


def busy_periods(spark: SparkSession, output: str) -> DataFrame:
    """Current periods of a stream's output: business_id, started, ended, n_checkins."""
    return join_periods(_stored_periods(spark, output))
