"""Running a function over the texts of a table in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1_000_000


def column(name: str):
    """The column called exactly ``name``, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def slices(batch: pa.RecordBatch, text_index: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``limit`` bytes of text.

    A text longer than the limit forms a part of its own; none is cut.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(text_index)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def per_text(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    fields: list[StructField],
    start: Callable[[], Callable[[list[str | None]], list[pa.Array]]],
) -> DataFrame:
    """One row per input row: its id and the columns ``fields`` made from its text.

    ``start`` runs once in each task and returns the function that turns a
    list of texts into one Arrow array per field. Only the id and the text
    are read, so other columns of ``docs`` may have any names.
    """
    id_field = StructField(id_col, docs.schema[id_col].dataType)
    names = [id_col, *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns_of = start()
        for batch in batches:
            for part in slices(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), *columns_of(part.column(1).to_pylist())], names)

    return docs.select(column(id_col), column(text_col)).mapInArrow(run, StructType([id_field, *fields]))
