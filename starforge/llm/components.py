"""Saved intermediate tables, and connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starforge.session import new_work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps then read files that survive a lost executor, and the rows
    stay the same however often they are read.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_saved(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` as from ``saved``, for a with block only: its folder is removed at the end."""
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of numbers, one link a row, in any direction and
    with repeats. Returns ``node`` and ``component`` for every node that is
    not the smallest of its component. Rounds alternate between hanging each
    node's larger and its smaller neighbours on its smallest neighbour, until
    nothing changes. A node with very many links is no group of its own in any
    task: minima are aggregated before the shuffle and joined back.
    """
    a, b = links.columns
    edges = saved(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct(), "links"
    )
    last = None
    while True:
        both = edges.union(edges.select("component", "node"))
        # Saved first, so that Spark can split the join at a node with very many links.
        least = saved(both.groupBy("node").agg(F.min("component").alias("least")), "links")
        larger = (
            both.join(least, "node")
            .where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.least("node", "least").alias("component"))
            .distinct()
        )
        least = saved(larger.groupBy("node").agg(F.min("component").alias("least")), "links")
        smaller = larger.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("component")), F.struct(F.col("component").alias("node"), F.col("least").alias("component")))).alias("link")
        )
        found = smaller.select("link.*").where("node != component").distinct()
        seen = Observation()
        edges = saved(found.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)")).alias("sum")), "links")
        if seen.get == last:
            return edges
        last = seen.get
