"""Manifest roots and proofs against a tree built in plain loops."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starforge.llm.manifest import folded, path_digest, prove_rows, row_digest


def digest(*values):
    return sha256("".join(values).encode()).hexdigest()


def plain_leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The root, and for each leaf its siblings on every level."""
    paths, nodes, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            start = place - place % 16
            paths[leaf] += nodes[start:place] + nodes[place + 1 : start + 16]
            at[leaf] = place // 16
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_manifest(rows):
    """(id, leaf) -> subroot, root and digest of the proof; ``rows`` holds group, id and leaf."""
    groups = {}
    for group, row_id, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((row_id, leaf))
    trees = {g: plain_tree([leaf for _, leaf in members]) for g, members in groups.items()}
    root, above = plain_tree([subroot for subroot, _ in trees.values()])
    return [
        (row_id, leaf, trees[g][0], root, digest(*path, *up))
        for (g, members), up in zip(groups.items(), above)
        for (row_id, leaf), path in zip(members, trees[g][1])
    ]


def compare(rows, table):
    proven = prove_rows(table).cache()
    got = [tuple(r) for r in proven.select("row.doc_id", "row.leaf", "subroot", "root", path_digest(F.col("path"))).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, plain_manifest(rows)))
    assert proven.where(folded(F.col("row.leaf"), F.col("path")) != F.col("root")).count() == 0
    assert proven.where(folded(F.sha2("row.leaf", 256), F.col("path")) == F.col("root")).count() == 0
    proven.unpersist()


@pytest.mark.parametrize("sizes", [[1], [2], [16], [17], [256], [257], [4097, 1, 16, 300], [1] * 20 + [33]])
def test_trees_of_all_shapes(spark, sizes):
    rows = [(None if g == 0 else f"é{g}", i, digest(str(g), str(i))) for g, size in enumerate(sizes) for i in range(size)]
    compare(rows, spark.createDataFrame(rows, "source string, doc_id long, leaf string").repartition(5))


def test_odd_rows(spark):
    """Missing ids and groups, repeated rows, clashing column names, and no rows."""
    rows = [(None if i % 5 == 0 else "a", None if i % 3 == 0 else i % 40, digest(str(i % 11))) for i in range(500)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "source string, doc_id long, leaf string, root int, `path.before` string")
    compare(rows, table)
    assert prove_rows(table.limit(0)).count() == 0


def test_row_digest(spark):
    rows = [(None, None, None), (1, "", None), (-20, "é:1", 3), (2, "a\nb", None)]
    table = spark.createDataFrame(rows, "a long, b string, c int")
    assert [r[0] for r in table.select(row_digest(*map(F.col, "abc"))).collect()] == [plain_leaf(*r) for r in rows]
