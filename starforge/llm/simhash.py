"""Near-copies by SimHash fingerprints within a few bits of each other.

Fingerprints are compared by the generalised pigeonhole principle. The 64
bits are cut into groups of correlated bits, and each group gets a threshold;
if the thresholds plus one add up to the allowed distance plus one, two
fingerprints within that distance are within the threshold in at least one
group. Cutting and thresholds are chosen by dynamic programming over the
candidate counts that a sample of fingerprints suggests, and every candidate
pair is verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starforge.llm.batches import per_text
from starforge.llm.components import connected_components, saved

SEED = 42
GROUP_ROWS = 2048
_ROW_COST = 100  # shuffling a row against comparing a pair


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text's shingles of so many words, as a signed integer.

    Words are runs without ASCII white space, with A-Z in lower case; a text
    with fewer words is one shingle, and one without words gives 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    data, digest = b" ".join(found), xxhash.xxh64_intdigest
    if len(found) <= words:
        hashes = np.array([digest(data, SEED)], np.uint64)
    else:
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.cumsum(lengths + 1) - 1
        cuts = zip((ends - lengths)[: 1 - words or None].tolist(), ends[words - 1 :].tolist())
        hashes = np.fromiter([digest(data[a:b], SEED) for a, b in cuts], np.uint64, len(found) - words + 1)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bits > len(hashes)).view("<i8")[0])


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``fingerprint`` of every row."""

    def start():
        return lambda texts: [pa.array([fingerprint(t, words) for t in texts], pa.int64())]

    return per_text(docs, id_col, text_col, [StructField("fingerprint", LongType())], start)


def _group_bits(sample: np.ndarray, groups: int) -> list[list[int]]:
    """The 64 bits in groups of about equal size, correlated bits together."""
    bits = (sample[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(float)
    bits -= bits.mean(axis=0)
    scale = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    related = np.abs(bits.T @ bits) / np.outer(scale, scale)
    free, out = set(range(64)), []
    for i in range(groups):
        group = [min(free)]
        free.discard(group[0])
        while len(group) < 64 * (i + 1) // groups - 64 * i // groups:
            best = max(sorted(free), key=lambda b: related[b, group].sum())
            group.append(best)
            free.discard(best)
        out.append(sorted(group))
    return out


def choose_thresholds(sample: np.ndarray, count: int, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds for ``count`` fingerprints.

    Groups that need no probe (threshold -1) are left out.
    """
    best_cost, best = float("inf"), []
    for groups in range(1, distance + 2):
        # For each sum of threshold + 1 so far: the least cost and its choices.
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for bits in _group_bits(sample, groups):
            part = sample & np.uint64(sum(1 << b for b in bits))
            apart = np.bitwise_count(part[:, None] ^ part[None, :])[np.triu_indices(len(part), 1)]
            nearer: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for threshold in range(-1, min(distance, len(bits)) + 1):
                cost = 0.0
                if threshold >= 0:
                    chance = sum(comb(len(bits), k) for k in range(threshold + 1)) / 2 ** len(bits)
                    seen = (apart <= threshold).mean() if len(apart) else 0.0
                    cost = comb(len(bits), threshold) * count * _ROW_COST + max(chance, seen) * count**2 / 2
                for used, (before, chosen) in plans.items():
                    total = used + threshold + 1
                    if total <= distance + 1 and before + cost < nearer.get(total, (float("inf"),))[0]:
                        nearer[total] = before + cost, chosen + [(bits, threshold)] * (threshold >= 0)
            plans = nearer
        if plans[distance + 1][0] < best_cost:
            best_cost, best = plans[distance + 1]
    return best


def _forest(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``distance`` bits that connect what is connected in each group.

    Rows are sorted by group. All pairs of a group are compared, but a pair
    whose ends are already connected is not returned.
    """
    root = np.arange(len(group))
    rows, step, found = np.arange(len(group)), 0, []
    while len(rows):
        step += 1
        rows = rows[rows + step < len(group)]
        rows = rows[group[rows] == group[rows + step]]
        near = rows[np.bitwise_count((prints[rows] ^ prints[rows + step]).view(np.uint64)) <= distance]
        near = near[root[near] != root[near + step]]
        if len(near):
            for i in near.tolist():
                a, b = i, i + step
                while root[a] != a:
                    a = root[a]
                while root[b] != b:
                    b = root[b]
                if a != b:
                    root[max(a, b)] = min(a, b)
                    found.append((i, i + step))
            while (root != root[root]).any():
                root = root[root]
    left, right = np.array(found or np.empty((0, 2)), np.int64).T
    return prints[left], prints[right]


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits.

    ``prints`` has one column of different fingerprints. Fingerprints that
    agree in a group's kept bits meet in one task; where more than
    ``GROUP_ROWS`` meet, they are split into blocks, and every pair of blocks
    is compared in a task of its own.
    """
    name, count = prints.columns[0], prints.count()
    if count < 2:
        return prints.select(F.col(name).alias("a"), F.col(name).alias("b"))
    sample = prints.sample(min(1.0, 2000 / count), seed=1).limit(1000).collect()
    probes = choose_thresholds(np.array([r[0] for r in sample], np.int64).view(np.uint64), count, distance)
    masks = [sum(1 << b for b in bits) - sum(1 << b for b in left_out) for bits, k in probes for left_out in combinations(bits, k)]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for i, mask in enumerate(masks):
                key = (values.view(np.uint64) & np.uint64(mask)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(i)
                key = (key ^ key >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
                yield pa.RecordBatch.from_arrays([pa.array((key ^ key >> np.uint64(32)).view(np.int64)), batch.column(0)], ["key", "print"])

    keyed = prints.mapInArrow(keys, "key long, print long")
    large = saved(keyed.groupBy("key").count().where(F.col("count") > GROUP_ROWS), "large-groups")
    blocks = F.ceil(F.coalesce("count", F.lit(1)) / GROUP_ROWS).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.least(i, "own") * F.col("blocks") + F.greatest(i, "own"))
    placed = (
        keyed.join(large, "key", "left")
        .select("key", "print", blocks.alias("blocks"))
        .withColumn("own", own)
        .select("key", "print", F.explode(others).alias("pair"))
        .select(F.xxhash64("key", "pair").alias("meet"), "print")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.empty(0, np.int64), np.empty(0, np.int64)]
        for batch in chain(batches, [None]):
            if batch is not None:
                held = [np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns)]
            ready = len(held[0]) if batch is None else int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if ready:
                left, right = _forest(held[0][:ready], held[1][:ready], distance)
                held = [h[ready:] for h in held]
                yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return placed.repartition("meet").sortWithinPartitions("meet").mapInArrow(compare, "a long, b long")


def group_near_copies(
    docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every row's fingerprint and the group of near-copies it belongs to.

    Two rows are linked if their fingerprints differ in at most ``distance``
    bits, and a group holds all that links reach. Returns the id column,
    ``fingerprint`` (long) and ``component_id``, the smallest id of the group,
    itself included; null only if all its ids are null. Rows without words
    share fingerprint 0 and are linked like any others. Repeated rows and ids
    are kept.
    """
    marked = saved(fingerprints(docs, words, id_col, text_col), "fingerprints")
    smallest = saved(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first")), "fingerprints")
    nodes = connected_components(near_links(smallest.select("fingerprint"), distance))
    placed = smallest.join(nodes, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    firsts = saved(placed.groupBy("component").agg(F.min("first").alias("component_id")), "fingerprints")
    groups = placed.join(firsts, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")
