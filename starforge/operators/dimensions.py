"""Dimension-building operators: distinct members, key lookups, restrictions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.keys import with_ordered_key


def keyed_members(df: DataFrame, cols: Sequence[str], key_col: str) -> DataFrame:
    """Distinct tuples of ``cols`` (nulls equal), keyed 1..n in their order.

    Map-side partial aggregation collapses repeated tuples before the
    shuffle, so a tuple repeated across many rows costs one row per task.
    """
    return with_ordered_key(df.select(*cols).distinct(), list(cols), key_col)


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    key_col: str,
    null_safe: bool = False,
) -> DataFrame:
    """Attach ``key_col`` of ``dim`` to ``df`` by equality on ``keys``.

    With plain equality a null in any key field finds no match and the row
    is dropped; with ``null_safe`` nulls match nulls. ``dim`` must hold each
    key tuple once, so rows are never multiplied. Spark picks a broadcast or
    sort-merge join from the measured size of ``dim``.
    """
    if not null_safe:
        return df.join(dim.select(*keys, key_col), list(keys), "inner")
    right = dim.select(*[F.col(k).alias(f"__dim_{k}") for k in keys], key_col)
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(right[f"__dim_{k}"]) for k in keys])
    return df.join(right, cond, "inner").drop(*[f"__dim_{k}" for k in keys])


def restrict_to(fact: DataFrame, dim: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the ``fact`` rows whose ``keys`` occur in ``dim`` (a semi-join).

    Rows are never multiplied, whatever ``dim`` repeats, and null keys never
    match. Spark broadcasts ``dim`` only when its measured size is small and
    splits skewed key partitions otherwise.
    """
    return fact.join(dim.select(*keys), list(keys), "left_semi")
