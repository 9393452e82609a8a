"""Row-shaping operators: stacking differently shaped tables, padding,
flattening nested records, month pivots and ranked top-k lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def pad_typed_nulls(df: DataFrame, columns: Mapping[str, T.DataType]) -> DataFrame:
    """Add each absent column of ``columns`` as a null of its declared type."""
    missing = {n: F.lit(None).cast(t) for n, t in columns.items() if n not in df.columns}
    return df.withColumns(missing) if missing else df


def stack_by_name(schema: T.StructType, *frames: DataFrame) -> DataFrame:
    """Stack frames by column name into ``schema``, keeping duplicates.

    Every frame is cast to the declared types first and padded with typed
    nulls, so no implicit widening (and no ANSI cast failure) can occur.
    """
    aligned = []
    for frame in frames:
        padded = pad_typed_nulls(frame, {f.name: f.dataType for f in schema.fields})
        aligned.append(padded.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]))
    out = aligned[0]
    for frame in aligned[1:]:
        out = out.unionByName(frame)
    return out


def nested_fields(parent: str, fields: Sequence[str], present: Sequence[str] | None = None) -> list[Column]:
    """Columns lifting ``fields`` out of struct column ``parent``.

    A null parent gives nulls. Fields absent from the struct (when
    ``present`` lists the struct's fields) become typed string nulls
    instead of an analysis error.
    """
    out = []
    for f in fields:
        if present is not None and f not in present:
            out.append(F.lit(None).cast("string").alias(f))
        else:
            out.append(F.col(parent).getField(f).alias(f))
    return out



def month_count_columns(month: str | Column) -> list[Column]:
    """Twelve bigint columns, January .. December, counting rows per month.

    Used inside one ``groupBy().agg()`` this pivots monthly counts in a
    single aggregation; months without rows hold 0.
    """
    m = F.col(month) if isinstance(month, str) else month
    return [F.count_if(m == i).alias(name) for i, name in enumerate(MONTH_NAMES, start=1)]


def ranked_top(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank_col`` 1..k.

    ``order`` must be a total order (end it with a unique column) so the
    result is repeatable. Spark plans this as a per-partition top-k followed
    by one merge of at most ``k`` rows per partition, never a full sort.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)
