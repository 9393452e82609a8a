"""A Merkle manifest of a table: one root for all rows, and a proof for each.

Every row becomes a leaf, the digest of its fields. The leaves of a group, in id
order, form a tree in which runs of ``RUN`` nodes become one parent, and the
groups' roots form a tree above them in the same way.

A level of a tree is kept as one string of fixed-width digests for each aligned
block of ``BLOCK`` nodes. Substrings of it are hashed to parents, and what lies
left and right of a node in its run are its siblings. A block shrinks to one node,
and these nodes are the leaves of the next round. So a tree of any size is
worked on in bounded blocks by all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import column
from starforge.llm.components import saved
from starforge.operators.keys import with_ordered_key

RUN = 16
BLOCK = RUN * RUN
WIDTH = 64  # characters of a digest


def row_digest(*values: Column) -> Column:
    """Digest of some values: each as its length in bytes, a colon and itself, or ``-`` if null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def _nodes_of(level: Column, first: Column, count: Column) -> Column:
    """``count`` digests of a level, from number ``first`` on; fewer if the level ends."""
    return F.substring(level, first * WIDTH + 1, count * WIDTH)


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (RUN * WIDTH)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(_nodes_of(level, i * RUN, F.lit(RUN)), 256)), "")


def _levels(nodes: DataFrame, most: int) -> list[DataFrame]:
    """Blocks of all trees, from the leaves to one block a tree.

    ``nodes`` has tree, place (from 0), size (nodes of the tree), digest and row.
    A block has its nodes' ``rows``, its two lower levels ``low`` and ``high`` and
    the node ``top`` that it comes down to. ``most`` is the largest size.
    """
    levels = []
    while True:
        in_order = F.array_sort(F.collect_list(F.struct("place", "digest", "row")))
        blocks = (
            nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
            .agg(F.max("size").alias("size"), in_order.alias("nodes"))
            .select("tree", "block", "size", F.col("nodes.row").alias("rows"), F.array_join("nodes.digest", "").alias("low"))
            .withColumn("high", F.when(F.col("size") > 1, _parents(F.col("low"))))
            .withColumn("top", F.when(F.col("size") <= 1, F.col("low")).when(F.col("size") <= RUN, F.col("high")).otherwise(_parents(F.col("high"))))
        )
        levels.append(saved(blocks, "manifest-level"))
        if most <= BLOCK:
            return levels
        most = -(-most // BLOCK)
        nodes = levels[-1].select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"), F.lit(0).alias("row")
        )


def _opened(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The rows of the lowest level, each with its ``path`` to the top of ``above``.

    ``above`` has tree, block, path and other columns, which are handed down.
    """
    more = [c for c in above.columns if c not in ("tree", "block", "path")]
    for blocks in reversed(levels):
        low, high, i = F.col("low"), F.col("high"), F.col("i")
        start, parent = i - i % RUN, F.floor(i / RUN).cast("int")
        steps = F.array(
            F.struct(_nodes_of(low, start, i % RUN).alias("before"), _nodes_of(low, i + 1, start + RUN - 1 - i).alias("after")),
            F.struct(_nodes_of(high, F.lit(0), parent).alias("before"), _nodes_of(high, parent + 1, RUN - 1 - parent).alias("after")),
        )
        taken = F.when(F.col("size") <= 1, 0).when(F.col("size") <= RUN, 1).otherwise(2)
        above = (
            blocks.join(above, ["tree", "block"])
            .select("tree", "block", "size", "low", "high", "path", *more, F.posexplode("rows").alias("i", "row"))
            .select("tree", (F.col("block") * BLOCK + i).alias("block"), F.concat(F.slice(steps, F.lit(1), taken), "path").alias("path"), *more, "row")
        )
        more = [c for c in more if c != "row"]
    return above


def prove_rows(leaves: DataFrame, leaf_col: str = "leaf", group_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Root and proof of every row of a table of leaves.

    Returns ``row`` (the row of ``leaves`` as a struct, whatever its columns are
    called), ``subroot`` (root of its group), ``root`` and ``path``: the siblings
    ``before`` and ``after`` it on each level, from the leaf up. Within a group
    rows are ordered by id, missing ids first, then by leaf, so equal rows are
    interchangeable; groups are ordered by name, a missing one first. An empty
    table has no rows and no root.
    """
    rows = leaves.select(
        column(group_col).alias("group"), column(id_col).alias("id"), column(leaf_col).alias("digest"), F.struct(*map(column, leaves.columns)).alias("row")
    )
    numbered = with_ordered_key(rows, ["group", "id", "digest"], "n")
    groups = saved(numbered.groupBy("group").agg(F.min("n").alias("tree"), F.count(F.lit(1)).alias("size")), "manifest-groups")
    most, n_groups = groups.agg(F.max("size"), F.count(F.lit(1))).first()
    placed = numbered.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
    levels = _levels(placed.select("tree", (F.col("n") - F.col("tree")).alias("place"), "size", "digest", "row"), most or 0)

    subroots = with_ordered_key(levels[-1].select("tree", F.col("top").alias("digest")), ["tree"], "n")
    upper = _levels(
        subroots.select(
            F.lit(0).alias("tree"), (F.col("n") - 1).alias("place"), F.lit(n_groups).alias("size"), "digest",
            F.struct(F.col("tree"), F.col("digest").alias("subroot")).alias("row"),
        ),
        n_groups,
    )
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    top = upper[-1].select("tree", "block", no_steps.alias("path"), F.col("top").alias("root"))
    above = _opened(upper, top).select(F.col("row.tree").alias("tree"), F.lit(0).cast("long").alias("block"), "path", "row.subroot", "root")
    return _opened(levels, above).select("row", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
