"""Vectors as short codes: each part of a vector becomes the number of a similar one.

A codebook for each part starts from the parts of the first vectors and is
improved by a few rounds of assigning every part to its nearest entry and
moving the entries to the middle of what they got.

The nearest entry is looked up by grid cell. For the cell that a part falls in,
the smallest and largest distance of each entry to any point of the cell tell
which entries can't be the nearest one anywhere in it. The rest are remembered
for the cell, and only they are compared with the part exactly. The distances to
a cell are bounded by those to the ball around it, which one matrix product gives
for all entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from starforge.llm.batches import column
from starforge.llm.components import saved

ROWS = 4096  # vectors that are compared at a time
REMEMBERED = 100_000  # cells of each part; all are forgotten when there are more
CELL_WIDTH = 0.5  # side of a cell, in standard deviations of the entries
LARGEST = 1 << 26  # components up to this keep all squared distances exact


class NearestEntries:
    """Nearest entries of one codebook, looked up by cell."""

    def __init__(self, book: np.ndarray) -> None:
        self.book = book
        self.exact = book.astype(np.float64)
        self.squares = (self.exact**2).sum(1)
        self.side = max(1, int(CELL_WIDTH * self.exact.std(0).mean())) if book.size else 1
        self.slots: dict[bytes, int] = {}
        self.kept = np.zeros((REMEMBERED + ROWS, -(-len(book) // 8)), np.uint8)

    def _candidates(self, cells: np.ndarray) -> np.ndarray:
        """Bits of the entries that are nearest to some point of each cell, perhaps with others."""
        centres = cells * float(self.side) + (self.side - 1) / 2
        radius = (self.side - 1) / 2 * np.sqrt(cells.shape[1])
        own = (centres**2).sum(1)[:, None]
        squared = own - 2 * (centres @ self.exact.T) + self.squares
        rounding = 1e-12 * (own + self.squares) + 1e-6
        nearest = np.sqrt(np.maximum(squared - rounding, 0)) - radius
        farthest = np.sqrt(np.maximum(squared, 0) + rounding) + radius
        return np.packbits(nearest <= farthest.min(1)[:, None], axis=1)

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry, the first on a tie, and the squared distance to it."""
        if not parts.shape[1]:
            return np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        cells = np.floor_divide(parts, self.side)
        width = cells.shape[1] * 4
        packed = cells.astype(np.int32).tobytes()
        keys = [packed[i : i + width] for i in range(0, len(packed), width)]
        if len(self.slots) > REMEMBERED:
            self.slots.clear()
        slots = np.fromiter((self.slots.get(k, -1) for k in keys), np.int64, len(keys))
        if (new := np.flatnonzero(slots < 0)).size:
            first = {keys[i]: i for i in new[::-1]}
            numbers = range(len(self.slots), len(self.slots) + len(first))
            self.kept[numbers.start : numbers.stop] = self._candidates(cells[list(first.values())])
            self.slots.update(zip(first, numbers))
            slots[new] = [self.slots[keys[i]] for i in new]
        possible = np.unpackbits(self.kept[slots], axis=1, count=len(self.book))
        owner, entry = np.nonzero(possible)
        apart = parts[owner] - self.book[entry]
        distance = np.einsum("ij,ij->i", apart, apart)
        starts = np.searchsorted(owner, np.arange(len(parts)))
        least = np.minimum.reduceat(distance, starts)
        first = np.where(distance == least[owner], entry, len(self.book))
        return np.minimum.reduceat(first, starts), least


def _whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``row`` (all columns but the vector) and ``vector`` as 64-bit integers, of vectors without gaps."""
    others = [c for c in vectors.columns if c != vector_col]
    rows = vectors.select(F.struct(*map(column, others)).alias("row"), column(vector_col).cast("array<double>").alias("vector"))
    schema = StructType([rows.schema["row"], StructField("vector", BinaryType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(1).is_valid())
            lists = batch.column(1)
            lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            values = lists.flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
            ends = np.cumsum(lengths)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
            good = bad[ends] == bad[ends - lengths]
            whole = np.floor(np.where(np.isfinite(values), values, 0.0) * scale)
            if np.abs(whole[np.repeat(good, lengths)]).max(initial=0) > LARGEST:
                raise ValueError(f"components beyond {LARGEST / scale:g} can't be coded exactly")
            data = whole.astype(np.int64).tobytes()
            cells = [data[8 * (e - n) : 8 * e] for e, n, g in zip(ends.tolist(), lengths.tolist(), good) if g]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), pa.array(cells, pa.binary())], ["row", "vector"])

    return rows.mapInArrow(convert, schema)


def _parts(data: pa.Array, width: int, parts: int) -> np.ndarray:
    """Vectors as an array of (part, row, component), shorter ones filled up with zeros."""
    rows = b"".join(v.ljust(8 * width, b"\0") for v in data.to_pylist())
    return np.frombuffer(rows, np.int64).reshape(len(data), parts, width // parts).transpose(1, 0, 2)


def encode_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, list[np.ndarray]]:
    """Code every vector, and return the codes and the codebook of each part.

    Components are taken as whole numbers, ``scale`` times and rounded down. The
    codebooks start from the ``entries`` vectors with the smallest ids, missing
    ids last. The codes have ``row`` (all other columns of the input as a struct), ``code``
    (the entry of each part, as two hex digits for up to 256 entries) and
    ``error``, the squared distance to what the code stands for. Vectors that are
    null or hold a null, NaN or infinite component are left out; one that is
    shorter than others counts as ending in zeros. Components of more than
    2^26 / ``scale`` raise an error.
    """
    data = saved(_whole_numbers(vectors, id_col, vector_col, scale), "vectors")
    longest = data.agg(F.max(F.octet_length("vector"))).first()[0] or 0
    width = -(-longest // 8 // parts) * parts
    first = data.orderBy(F.col("row").getField(id_col).asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = list(_parts(pa.array([bytes(r.vector) for r in first], pa.binary()), width, parts).copy())
    digits = max(2, len(f"{max(len(first) - 1, 0):x}"))

    def assigned(batches: Iterator[pa.RecordBatch], books: list[np.ndarray], at: int) -> Iterator[tuple]:
        """Slices of the batches with the parts, entries and squared distances of their vectors."""
        finders = [NearestEntries(book) for book in books]
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                piece = batch.slice(start, ROWS)
                values = _parts(piece.column(at), width, parts)
                yield piece, values, [finder.find(v) for finder, v in zip(finders, values)]

    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books: list[np.ndarray] = books) -> Iterator[pa.RecordBatch]:
            """How many parts each entry got in this task, and the sums of their components."""
            total = np.zeros((parts, len(first), 1 + width // parts), np.int64)
            for _, values, found in assigned(batches, books, 0):
                for part, (value, (entry, _)) in enumerate(zip(values, found)):
                    total[part, :, 0] += np.bincount(entry, minlength=len(first))
                    for i in range(width // parts):
                        total[part, :, 1 + i] += np.bincount(entry, value[:, i], len(first)).astype(np.int64)
            part, entry = np.nonzero(total[:, :, 0])
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(list(total[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "sums"])

        partial = data.select("vector").mapInArrow(sums, "part long, entry long, sums array<long>")
        each = [F.sum(F.get("sums", F.lit(i))) for i in range(1 + width // parts)]
        books = [book.copy() for book in books]
        for row in partial.groupBy("part", "entry").agg(F.array(*each).alias("sums")).collect():
            books[row.part][row.entry] = [s // row.sums[0] for s in row.sums[1:]]

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, found in assigned(batches, books, 1):
            text = ["".join(f"{e:0{digits}x}" for e in code) for code in zip(*(entry.tolist() for entry, _ in found))]
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(text), pa.array(error)], ["row", "code", "error"])

    schema = StructType([data.schema["row"], StructField("code", StringType()), StructField("error", LongType())])
    return data.mapInArrow(codes, schema), books


def codebook_digest(books: list[np.ndarray]) -> str:
    """Digest of all entries' components as decimal numbers, part by part."""
    return sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()
