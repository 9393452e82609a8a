"""File and database readers for the raw inputs in their exported formats.

The warehouse's sources arrive as JSON lines (businesses, check-ins), CSV
with a header (tips) and relational tables (reviewers, reviews).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.plans.cleaning import typed_tip_fields
from starforge.sources.schemas import BUSINESS_SCHEMA, CHECKIN_SCHEMA, TIP_RAW_SCHEMA
from starforge.sources.tables import RawInputs

CORRUPT_RECORD = "_corrupt_record"

# Options of the tip CSV export: comma separated, header row, NULL for
# missing values, double quotes around fields holding commas, quotes or
# line breaks (a doubled quote stands for a quote), and dates as yyyy-MM-dd.
TIP_CSV_OPTIONS = {
    "sep": ",",
    "header": "true",
    "nullValue": "NULL",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
}


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON lines, inferring the schema unless one is given.

    Malformed lines are kept: their fields are null and their text is in
    ``_corrupt_record``, a column that is always present (null when every
    line parses).
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_RECORD)
    if schema is not None:
        schema = T.StructType([*schema.fields, T.StructField(CORRUPT_RECORD, T.StringType())])
        reader = reader.schema(schema)
    df = reader.json(path)
    if CORRUPT_RECORD not in df.columns:
        df = df.withColumn(CORRUPT_RECORD, F.lit(None).cast("string"))
    return df


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the JSON objects of a folder of JSON lines into ``schema``, in one pass.

    Fields that a line, or every line, leaves out are nulls of their declared
    type, nested ones too; so are values of another type. Lines that are not
    exactly one JSON object give no row.
    """
    # Read as a one-element list, a line with anything after its object is malformed.
    listed = F.from_json(
        F.concat(F.lit("["), F.col("value"), F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"}
    )
    records = spark.read.text(path).select(F.when(F.size(listed) == 1, listed[0]).alias("record"))
    return records.where(F.col("record").isNotNull()).select("record.*")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read CSV by position into ``schema``; the header row is skipped.

    Values that do not fit their declared type become null and the row is
    kept. ``options`` override the defaults (header on, permissive).
    """
    opts = {"header": "true", "mode": "PERMISSIVE", **(options or {})}
    return spark.read.schema(schema).options(**opts).csv(path)


def read_tip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the tip CSV export into its declared typed schema.

    Fields are read as text first and typed with the strict parsers, so
    ``NULL`` or empty fields are null, a count must be an optional minus and
    digits within int range, and a date must be exactly ``yyyy-MM-dd``;
    anything else is null and the row is kept. Line breaks inside quoted
    fields are preserved. With ``multiLine`` each file is read by one task,
    so a large export should be split into many files.
    """
    raw = read_csv(spark, path, TIP_RAW_SCHEMA, TIP_CSV_OPTIONS)
    return typed_tip_fields(raw)


def read_source_files(
    spark: SparkSession, business_path: str, checkin_path: str, tip_path: str, reviewer: DataFrame, review: DataFrame
) -> RawInputs:
    """The inputs of a warehouse build from their exported formats.

    Businesses and check-ins are JSON lines, tips CSV with a header;
    ``reviewer`` and ``review`` are tables, such as those of
    ``read_jdbc_table``. Tip fields stay text, as the build takes them;
    empty ones are null.
    """
    tips = read_csv(spark, tip_path, TIP_RAW_SCHEMA, TIP_CSV_OPTIONS)
    return RawInputs(
        business=read_json_records(spark, business_path, BUSINESS_SCHEMA),
        reviewer=reviewer,
        review=review,
        tip=tips.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in tips.columns]),
        checkin=read_json_records(spark, checkin_path, CHECKIN_SCHEMA),
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    columns: list[str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int = 1,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a database table or ``(subquery) alias`` in parallel partitions.

    With ``partition_column`` (numeric, date or timestamp) and bounds, Spark
    issues ``num_partitions`` range queries; the bounds only shape the
    ranges, and the first and last ranges are open, so no row is lost or
    read twice. ``columns`` are pushed down into the query.
    """
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, fetchsize=str(fetch_size), **properties)
    if partition_column is not None:
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=str(lower_bound),
            upperBound=str(upper_bound),
            numPartitions=str(num_partitions),
        )
    df = reader.load()
    return df.select(*columns) if columns else df
