"""Repeatable surrogate keys numbered in a declared order.

``with_ordered_key`` numbers the rows of a DataFrame 1..n in the order of
some columns, nulls first, without sending the rows to one task:

1. Range-partition the rows on the ordering columns (plus an input-position
   tie-breaker, so even one value repeated across a third of the rows is
   split over many partitions) and sort inside each partition.
2. Freeze that layout with a reliable ``checkpoint`` in the session's
   shared checkpoint folder. Range bounds come from sampling, so two
   independent evaluations could lay rows out differently; the counting
   branch and the numbering branch instead read one frozen layout (within
   the first job both read the same shuffle output, and afterwards the
   checkpoint files), and a lost executor cannot change it. The checkpoint
   is lazy: it is written after the first job that uses the keys, so no
   extra pass runs when the keys are declared.
3. Count rows per partition. That small table (one row per partition) gets
   running offsets and is broadcast; its size is bounded by the partition
   count, not by the data.
4. Each row's key is its partition's offset plus its position inside the
   partition, taken from ``monotonically_increasing_id`` over the fixed
   layout. No shuffle is needed for this last step.

The keys depend only on the ordering values, so the same input gives the
same keys in every run, and tables built in one run agree with each other.
Rows that tie on every ordering column are interchangeable only when the
ordering covers all columns (or a unique key); the caller chooses the order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import checkpoint_root

_POSITION = "__starforge_position"
_PART = "__starforge_part"
_OFFSET = "__starforge_offset"
_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_ordered_key(
    df: DataFrame,
    order_by: Sequence[str],
    key_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col``: a bigint numbering rows 1..n by ``order_by``, nulls first.

    The layout is computed once and checkpointed in the session's shared
    checkpoint folder, however many tables are later derived from it.
    """
    checkpoint_root(df.sparkSession)
    ordering = [F.col(c).asc_nulls_first() for c in order_by]
    laid_out = (
        df.withColumn(_POSITION, F.monotonically_increasing_id())
        .repartitionByRange(_partition_count(df, num_partitions), *ordering, F.col(_POSITION))
        .sortWithinPartitions(*ordering, F.col(_POSITION))
        .drop(_POSITION)
        .checkpoint(eager=False)
    )
    position = F.monotonically_increasing_id()
    located = laid_out.select(
        "*",
        F.shiftright(position, _INDEX_BITS).cast("int").alias(_PART),
        position.bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)).alias(key_col),
    )
    per_part = located.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"))
    offsets = per_part.select(
        _PART,
        (F.sum("n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias(_OFFSET),
    ).fillna(0, subset=[_OFFSET])
    numbered = located.join(F.broadcast(offsets), _PART).withColumn(
        key_col, F.col(key_col) + F.col(_OFFSET) + F.lit(1)
    )
    return numbered.select(*df.columns, key_col)


def with_group_rank(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], rank_col: str) -> DataFrame:
    """Add ``rank_col``: a bigint numbering the rows 1..n within each group, nulls being one group.

    All rows are numbered in order of group and ``order_by``, and each group's
    first number is taken off. So a group that holds much of the table is
    numbered by many tasks.
    """
    numbered = with_ordered_key(df, [*group_by, *order_by], rank_col)
    firsts = numbered.groupBy(*[F.col(c).alias(f"__of_{c}") for c in group_by]).agg(F.min(rank_col).alias(_OFFSET))
    same = [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in group_by]
    ranked = numbered.join(firsts, reduce(lambda a, b: a & b, same))
    return ranked.withColumn(rank_col, F.col(rank_col) - F.col(_OFFSET) + 1).select(*df.columns, rank_col)
