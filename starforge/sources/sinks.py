"""Table targets for warehouse loads and the type conforming they need.

A target replaces a named table with a DataFrame's rows. Two targets are
provided: Parquet folders under a root path, and tables of a relational
database reached over JDBC. Both overwrite: a load that stops midway leaves
some tables replaced and others not, and is repaired by running it again.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stored type of floating-point numbers: 19 digits, 4 after the point.
STORED_DECIMAL = T.DecimalType(19, 4)


def conform_types(df: DataFrame) -> DataFrame:
    """Give a table the values the target database stores.

    Booleans become int 1/0, doubles and floats become decimal(19,4)
    rounded half up; other columns and nulls are unchanged. A NaN or
    infinite value fails the job instead of being stored as null.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            cols.append(c.cast("int").alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
            message = F.lit(f"column {f.name} holds NaN or infinity, which the target cannot store")
            cols.append(
                F.when(bad, F.raise_error(message).cast(STORED_DECIMAL))
                .otherwise(c.cast(STORED_DECIMAL))
                .alias(f.name)
            )
        else:
            cols.append(c)
    return df.select(*cols)


class TableTarget:
    """Somewhere tables can be replaced and read back."""

    def overwrite(self, df: DataFrame, name: str) -> int:
        """Replace table ``name`` with the rows of ``df``; return the rows written."""
        raise NotImplementedError

    def append(self, df: DataFrame, name: str) -> int:
        """Add the rows of ``df`` to table ``name``; return the rows written."""
        raise NotImplementedError

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        raise NotImplementedError


def _observed_write(df: DataFrame, write) -> int:
    """Run ``write`` on ``df`` while counting the rows it writes (no second pass)."""
    counted = Observation()
    write(df.observe(counted, F.count(F.lit(1)).alias("n_rows")))
    return int(counted.get["n_rows"])


@dataclass(frozen=True)
class ParquetTarget(TableTarget):
    """Tables as Parquet folders ``<root>/<name>`` on shared storage."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def overwrite(self, df: DataFrame, name: str) -> int:
        return _observed_write(df, lambda d: d.write.mode("overwrite").parquet(self.path(name)))

    def append(self, df: DataFrame, name: str) -> int:
        return _observed_write(df, lambda d: d.write.mode("append").parquet(self.path(name)))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name))


@dataclass(frozen=True)
class JdbcTarget(TableTarget):
    """Tables of a relational database, written in parallel batches.

    ``url`` and ``properties`` (user, password, driver, ...) come from the
    caller; nothing is hard-coded. ``column_types`` maps columns to
    database types used when the table is created (for example
    ``{"text": "TEXT"}``), and ``num_partitions`` caps the number
    of concurrent connections.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None
    column_types: Mapping[str, str] = field(default_factory=dict)
    num_partitions: int | None = None
    batch_size: int = 10000

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}" if self.schema else name

    def write_options(self, name: str) -> dict[str, str]:
        opts = {"url": self.url, "dbtable": self.table(name), "batchsize": str(self.batch_size), **self.properties}
        if self.column_types:
            opts["createTableColumnTypes"] = ", ".join(f"{c} {t}" for c, t in self.column_types.items())
        if self.num_partitions:
            opts["numPartitions"] = str(self.num_partitions)
        return opts

    def overwrite(self, df: DataFrame, name: str) -> int:
        opts = self.write_options(name)
        return _observed_write(df, lambda d: d.write.format("jdbc").options(**opts).mode("overwrite").save())

    def append(self, df: DataFrame, name: str) -> int:
        opts = self.write_options(name)
        return _observed_write(df, lambda d: d.write.format("jdbc").options(**opts).mode("append").save())

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.format("jdbc").options(url=self.url, dbtable=self.table(name), **self.properties).load()
