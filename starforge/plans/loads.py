"""Loading the star schema into a target, and checks of a loaded warehouse."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.plans.warehouse import Warehouse, build_warehouse
from starforge.sources.sinks import TableTarget, conform_types
from starforge.sources.tables import RawInputs

LOAD_REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])

# References between warehouse tables: (child table, column, parent table, column).
REFERENCES = (
    ("business", "location_id", "location", "location_id"),
    ("business", "schedule_id", "schedule", "schedule_id"),
    ("businessCategories", "category_id", "categories", "category_id"),
    ("businessCategories", "business_id", "business", "business_id"),
    ("review", "business_id", "business", "business_id"),
    ("review", "user_id", "users", "user_id"),
    ("month", "year_id", "year", "year_id"),
    ("year", "business_id", "business", "business_id"),
)


def load_tables(
    spark: SparkSession,
    warehouse: Warehouse,
    target: TableTarget,
    conform: bool = True,
    concurrency: int = 4,
) -> DataFrame:
    """Overwrite every table of ``warehouse`` in ``target``; one row per table.

    Up to ``concurrency`` tables are written at once as concurrent Spark
    jobs, so small tables do not leave the cluster idle. All tables derive
    from keyed intermediates that are laid out once, so keys agree across
    all ten. Rows are counted while they are written.
    """
    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        return name, target.overwrite(conform_types(df) if conform else df, name)

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        counts = list(pool.map(write, warehouse.tables().items()))
    return spark.createDataFrame(counts, LOAD_REPORT_SCHEMA)


def warehouse_load(spark: SparkSession, inputs: RawInputs, target: TableTarget) -> DataFrame:
    """Build the ten tables from the raw inputs and replace them in ``target``."""
    return load_tables(spark, build_warehouse(inputs), target)


def column_null_report(spark: SparkSession, target: TableTarget) -> DataFrame:
    """Per column of each stored table: the table's rows and those where it is null.

    Columns: table_name, column_name, n_rows, n_nulls. Each table is read once.
    """
    reports = []
    for name in Warehouse.__dataclass_fields__:
        table = target.read(spark, name)
        counts = table.agg(F.count(F.lit(1)).alias("n_rows"), F.struct(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns]).alias("nulls"))
        per_column = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col("nulls").getField(c).alias("n_nulls")) for c in table.columns
        ])
        reports.append(
            counts.select("n_rows", F.explode(per_column).alias("c"))
            .select(F.lit(name).alias("table_name"), "c.column_name", "n_rows", "c.n_nulls")
        )
    return reduce(DataFrame.unionByName, reports)


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Row count and an order-independent content hash of a table.

    The hash sums two independent 64-bit row hashes as exact decimals, so
    it does not depend on row order or partitioning and detects any change
    of content short of a hash collision. Row hashes skip nulls, so each
    column is hashed together with whether it is null.
    """
    cols = [part for c in df.columns for part in (F.col(c), F.col(c).isNull())]
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(F.xxhash64(*cols).cast("decimal(20,0)")), F.lit(0)).alias("h1"),
        F.coalesce(F.sum(F.hash(*cols).cast("decimal(20,0)")), F.lit(0)).alias("h2"),
    )


def reload_check(spark: SparkSession, inputs: RawInputs, target: TableTarget) -> DataFrame:
    """Load twice into ``target`` and report, per table, whether the second load changed it.

    Columns: table_name, n_rows_first, n_rows_second, changed. The stored
    tables are fingerprinted after each load; no copy of the first load is
    kept.
    """
    first = {}
    load_tables(spark, build_warehouse(inputs), target)
    for name in Warehouse.__dataclass_fields__:
        first[name] = table_fingerprint(target.read(spark, name)).first()
    load_tables(spark, build_warehouse(inputs), target)
    rows = []
    for name in Warehouse.__dataclass_fields__:
        second = table_fingerprint(target.read(spark, name)).first()
        before = first[name]
        changed = (before.n_rows, before.h1, before.h2) != (second.n_rows, second.h1, second.h2)
        rows.append((name, before.n_rows, second.n_rows, changed))
    schema = "table_name string, n_rows_first bigint, n_rows_second bigint, changed boolean"
    return spark.createDataFrame(rows, schema)


def referential_check(warehouse: Warehouse) -> DataFrame:
    """Per reference between tables: child rows and rows whose value finds no parent.

    Null references count as orphans. References are counted per value first,
    so a value that many rows hold is one row at the join.
    """
    tables = warehouse.tables()
    checks = []
    for child, col, parent, pcol in REFERENCES:
        refs = tables[child].groupBy(F.col(col).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        targets = tables[parent].select(F.col(pcol).alias("ref")).distinct().withColumn("found", F.lit(True))
        checks.append(
            refs.join(targets, "ref", "left").agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
                F.coalesce(F.sum(F.when(F.col("found").isNull(), F.col("n"))), F.lit(0)).alias("n_orphans"),
            ).select(F.lit(f"{child}.{col}->{parent}.{pcol}").alias("relation"), "n_rows", "n_orphans")
        )
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
