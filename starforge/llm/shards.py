"""Shards of nearly equal size in id order, found by a histogram sort.

To cut a table into ranges of equal bytes, candidate keys are probed: one pass
counts exactly how many bytes and rows lie between each two of them. Where a cut
is not close enough, new candidates are drawn from between its neighbours and
counted in the next pass. Only the few counts reach the driver. Once all cuts are
found, every row crosses the network once, to the task of its range.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.batches import column
from starforge.llm.components import saved

PICKS = 4  # twice so many new candidates between two probes


def _constant(values: list, kind: str) -> Column:
    """An array of constants of SQL type ``kind``."""
    return F.from_json(F.lit(json.dumps(values, default=str)), f"array<{kind}>")


def _probes_up_to(probes: Column, count: int, key: Column) -> Column:
    """How many of ``count`` sorted probes are not above a key, by binary search."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(count.bit_length()))]).cast("array<int>")
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(F.get(probes, low + step - 1) <= key, low + step).otherwise(low))


def find_cuts(keys: DataFrame, parts: int, allowed: list[float]) -> tuple[list[dict], list[int]]:
    """Keys that cut a table into ``parts`` ranges of equal size, and the rows below each.

    ``keys`` has ``key`` (a struct of ``id`` and ``row``, each pair once) and
    ``size``. ``allowed`` says for each cut how far the size below it may be off;
    a cut that no key meets so closely takes the nearest key.
    """
    kind = keys.schema["key"].dataType.simpleString()
    probes, picks, turn = [], 4 * parts, 0
    while True:
        salted = F.xxhash64("key", F.lit(turn := turn + 1))
        between = _probes_up_to(_constant(probes, kind), len(probes), F.col("key"))
        counts = (
            keys.groupBy(between.alias("between"), F.pmod(salted, F.lit(picks)).alias("pick"))
            .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.min_by("key", salted).alias("a"), F.max_by("key", salted).alias("b"))
            .collect()
        )
        sizes, rows, found = [0] * (len(probes) + 1), [0] * (len(probes) + 1), [[] for _ in range(len(probes) + 1)]
        for c in counts:
            sizes[c.between] += c.size
            rows[c.between] += c.n
            found[c.between] += [c.a.asDict(), c.b.asDict()]
        size_below, rows_below = list(accumulate(sizes)), list(accumulate(rows))
        if not counts:
            return [], []
        cuts, wanted = [], []
        for i, off in enumerate(allowed, 1):
            target = size_below[-1] * i / parts
            after = bisect_left(size_below, target)
            near = [p for p in (after - 1, after) if 0 <= p < len(probes)]
            # Both neighbours stay, so that a cut once found is found again.
            wanted += [probes[p] for p in near]
            best = min(near, key=lambda p: abs(size_below[p] - target), default=None)
            if best is not None and (abs(size_below[best] - target) <= off or rows[after] == 1):
                cuts.append(best)
            else:
                wanted += found[after]
        if len(cuts) == len(allowed):
            return [probes[c] for c in cuts], [rows_below[c] for c in cuts]
        # Missing ids come first, as in Spark's order.
        order = {(k["id"] is not None, k["id"], k["row"]): k for k in wanted}
        probes, picks = [order[k] for k in sorted(order)], PICKS


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.001, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal size, in id order.

    A document's size is its text's UTF-8 bytes and one more. The size of the
    documents before a shard is off by at most ``tolerance`` of a shard, or by the
    half of one document that is larger than that. Returns ``document`` (the whole
    row as a struct, whatever its columns are called), ``size``, ``shard`` and ``slot`` (its place
    in the shard, from 0). Missing ids come first; rows with one id keep the order
    they are read in and may be split between shards. A null text has size 1.
    """
    size = (F.coalesce(F.octet_length(column(text_col)), F.lit(0)) + 1).cast("long")
    key = F.struct(column(id_col).alias("id"), F.monotonically_increasing_id().alias("row"))
    # Stored with its keys, so that every pass and a repeated task see the same ones.
    rows = saved(docs.select(key.alias("key"), size.alias("size"), F.struct(*map(column, docs.columns)).alias("document")), "to-shard")
    each = -(-int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")) // shards)
    parts, total = shards * each, rows.agg(F.sum("size")).first()[0] or 0
    # Only the cuts between shards need to be close; those within a shard share out its work.
    allowed = [total * (tolerance / shards if i % each == 0 else 0.1 / parts) for i in range(1, parts)]
    cuts, before = find_cuts(rows.select("key", "size"), parts, allowed)

    kind = rows.schema["key"].dataType.simpleString()
    part = _probes_up_to(_constant(cuts, kind), len(cuts), F.col("key"))
    before = [0, *before]
    in_shard = [n - before[i - i % each] for i, n in enumerate(before)]
    place = F.row_number().over(Window.partitionBy("part").orderBy("key"))
    return (
        rows.withColumn("part", part)
        .repartitionById(parts, F.col("part"))
        .select(
            "document", "size", F.floor(F.col("part") / each).cast("int").alias("shard"),
            (place - 1 + F.get(_constant(in_shard, "bigint"), F.col("part"))).alias("slot"),
        )
    )
