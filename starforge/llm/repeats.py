"""Removing long passages that stand more than once in a collection of texts.

Every window of ``length`` bytes picks the smallest hash of the short strings
inside it as its anchor, so equal windows pick the same anchor at the same
place. Neighbouring windows with one anchor form a piece of text. Pieces that
occur twice are repeats as a whole and are settled by counting. Different
pieces round one anchor may still share windows; they go through a column-wise
construction of sorted suffixes: all pieces are aligned at their anchors, each
round adds one symbol to every piece from right to left, and updates the order
of the suffixes (and so the Burrows-Wheeler column) and the common prefixes of
neighbours. A window is repeated if it shares ``length`` bytes with a
neighbour. Pieces round a very frequent anchor are first split into groups by
the text next to it, so that no task gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from starforge.llm.batches import column, slices
from starforge.llm.components import briefly_saved, saved
from starforge.llm.rolling import BASES, RunningHash

PART = 1 << 20  # windows of a text hashed at once
COLLECTION = 20_000  # pieces sorted together, in some 15 MB
LARGEST_GROUP = COLLECTION  # groups with more pieces are split by the text round their anchor
KEY = ["__key_a", "__key_b"]
_PLACE = (1 << 24) - 1


def _anchor_size(length: int) -> int:
    return max(1, length // 5)


def _pieces(data: np.ndarray, length: int) -> list[np.ndarray]:
    """Anchor hash, content hash, start, size and anchor offset of every piece."""
    anchor_size, out = _anchor_size(length), []
    for begin in range(0, len(data) - length + 1, PART):
        part = data[begin : begin + PART + length - 1]
        count = len(part) - length + 1
        first, second = RunningHash(part, BASES[0]), RunningHash(part, BASES[1])
        hashes = first.all(anchor_size)
        least = hashes & np.uint64(~_PLACE % (1 << 64)) | np.uint64(_PLACE) - np.arange(len(hashes), dtype=np.uint64)
        span, width = 1, length - anchor_size + 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:count], least[width - span :][:count])
        anchor = _PLACE - (least & np.uint64(_PLACE)).astype(np.int64)
        start = np.concatenate(([0], np.flatnonzero(np.diff(anchor)) + 1))
        end = np.append(start[1:], count) + length - 1
        at = anchor[start]
        content = second.of(start, end) ^ (at - start).astype(np.uint64)
        out.append([hashes[at].view(np.int64), content.view(np.int64), start + begin, end - start, at - start])
    return [np.concatenate(x) for x in zip(*out)] if out else [np.empty(0, np.int64)] * 5


def shared_windows(pieces: list[bytes], at: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that another piece holds at the same distance from its anchor.

    ``at`` is the anchor's offset in each piece, and ``place`` tells pieces
    apart: one that is listed twice does not match itself. Returns the piece and the
    first and last window start of every run.
    """
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    left, rows = int(at.max()), len(pieces)
    columns = np.full((left + int((sizes - at).max()), rows), -1, np.int16)
    owner = np.repeat(np.arange(rows), sizes)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns[inside + left - at[owner], owner] = np.frombuffer(b"".join(pieces), np.uint8)
    order, common = np.arange(rows), np.zeros(rows + 1, np.int64)
    shared = np.zeros((len(columns) + 1, rows), bool)
    for i in range(len(columns) - 1, -1, -1):
        symbols = columns[i][order]
        turn = np.argsort(symbols, kind="stable")
        same = np.flatnonzero((symbols[turn[1:]] == symbols[turn[:-1]]) & (symbols[turn[1:]] >= 0))
        between = np.column_stack((turn[same] + 1, turn[same + 1] + 1)).ravel()
        least = np.minimum.reduceat(common, between)[::2] if len(same) else np.empty(0, np.int64)
        order, common = order[turn], np.zeros(rows + 1, np.int64)
        common[same + 1] = least + 1
        long = np.flatnonzero(common >= length)
        long = long[place[order[long]] != place[order[long - 1]]]
        shared[i, order[long]] = shared[i, order[long - 1]] = True
    before = np.vstack((np.zeros((1, rows), bool), shared[:-1]))
    row, first = np.nonzero((shared & ~before).T)
    _, last = np.nonzero((~shared & before).T)
    offset = left - at[row]
    return row, first - offset, last - 1 - offset


def _split_groups(pieces: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Groups of at most ``LARGEST_GROUP`` pieces in which any two that share a window meet.

    A window holds its anchor and some more bytes, so two pieces that share one
    agree in half of these before the anchor or in half of them after it. Pieces
    of a larger group join a new group for each of the two texts, then for half
    of the bytes that are left, and so on. Pieces still in a large group when no
    byte is left all hold the same window; its place in each is the second result.
    """
    size = _anchor_size(length)
    left, done = length - size, []
    groups = pieces.withColumns({"before": F.lit(0), "after": F.lit(0)})
    while True:
        done.append(groups.where(F.col("kinds") <= LARGEST_GROUP))
        large = groups.where(F.col("kinds") > LARGEST_GROUP)
        if not left or large.isEmpty():
            break
        step, left = left - left // 2, left // 2
        before, after = F.col("before"), F.col("after")
        sides = F.array(F.struct((before + step).alias("before"), "after"), F.struct("before", (after + step).alias("after")))
        around = F.substring("piece", (F.col("at") - before + 1).cast("int"), before + size + after)
        parts = large.select(*KEY, "group", "start", "at", "n", "piece", F.inline(sides)).where(
            (before <= F.col("at")) & (after <= F.octet_length("piece") - F.col("at") - size)
        )
        # The old group counts too, so that a piece that comes to one text by two ways is not counted twice.
        parts = saved(parts.withColumn("group", F.xxhash64("group", "before", around)), "passages")
        counts = saved(parts.groupBy("group").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "passages")
        groups = parts.join(counts, "group")
    first = F.col("start") + F.col("at") - F.col("before")
    same = large.where("n = 1").select(*KEY, first.alias("start"), (first + length).alias("end"))
    return reduce(DataFrame.unionByName, done), same


def _repeated_spans(keyed: DataFrame, text_col: str, length: int) -> DataFrame:
    """The key columns and ``spans``, byte ranges of repeated windows, of every text with any."""
    place = f"{KEY[0]}: long, {KEY[1]}: int, start: long"
    schema = f"{KEY[0]} long, {KEY[1]} int, start long, anchor long, content long, size long, at long, n long, more array<struct<{place}>>"
    fields = [*KEY, "start", "anchor", "content", "size", "at", "n", "more"]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each different piece of a slice, so a very frequent one is few rows."""
        for batch in batches:
            for part in slices(batch, 2):
                found = [_pieces(np.frombuffer(t.as_buffer() if t.is_valid else b"", np.uint8), length) for t in part.column(2)]
                anchor, content, start, size, at = map(np.concatenate, zip(*found))
                owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                order = np.lexsort((content, anchor))
                new = np.append(True, (np.diff(anchor[order]) != 0) | (np.diff(content[order]) != 0))[: len(order)]
                first, others = order[new], order[~new]
                n = np.diff(np.append(np.flatnonzero(new), len(order)))

                def places(rows: np.ndarray) -> list[pa.Array]:
                    texts = pa.array(owner[rows])
                    return [part.column(0).take(texts), part.column(1).take(texts), pa.array(start[rows])]

                ends = pa.array(np.append(0, np.cumsum(n - 1)), pa.int32())
                more = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(places(others), fields[:3]))
                values = [pa.array(x) for x in (anchor[first], content[first], size[first], at[first], n)]
                yield pa.RecordBatch.from_arrays([*places(first), *values, more], fields)

    text = column(text_col).cast("binary").alias("text")
    with briefly_saved(keyed.select(*KEY, text).mapInArrow(mark, schema), "passages") as every:
        # Counts are saved before they are joined, so that Spark can split the joins at very frequent anchors.
        often = saved(every.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "passages")
        marks = saved(every.join(often, "anchor", "left_semi"), "passages")
    kinds = marks.groupBy("anchor", "content").agg(
        F.sum("n").alias("n"), F.min(KEY[0]).alias(KEY[0]), *(F.min_by(c, KEY[0]).alias(c) for c in (KEY[1], "start", "size", "at"))
    )
    kinds = saved(kinds, "passages")
    several = saved(kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "passages")

    whole = marks.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    places = F.concat(F.array(F.struct(*KEY, "start")), "more")
    spans = whole.select("size", F.inline(places)).select(*KEY, "start", (F.col("start") + F.col("size")).alias("end"))

    piece = F.substring("text", (F.col("start") + 1).cast("int"), F.col("size").cast("int")).alias("piece")
    # Of repeated rows one is enough to read a piece from.
    once = keyed.select(*KEY, text).dropDuplicates(KEY)
    texts = kinds.join(several, "anchor").join(once, KEY).select(*KEY, F.col("anchor").alias("group"), "start", "at", "n", "kinds", piece)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            if batch is not None:
                held = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if held is None or batch is not None and held.num_rows < COLLECTION:
                continue
            groups = held.column(0).to_numpy()
            ready = held.num_rows if batch is None else int(np.argmax(groups == groups[-1]))
            if ready:
                part, held = held.slice(0, ready).combine_chunks(), held.slice(ready)
                place = part.column(1).to_numpy() + part.column(3).to_numpy() * np.int64(0x9E3779B1)
                row, first, last = shared_windows(part.column(5).to_pylist(), part.column(4).to_numpy(), place, length)
                single = part.column(6).to_numpy()[row] == 1
                row, first, last = row[single], first[single], last[single]
                start = part.column(3).to_numpy()[row]
                keys = [part.column(i).take(pa.array(row)).combine_chunks() for i in (1, 2)]
                values = [*keys, pa.array(start + first), pa.array(start + last + length)]
                yield pa.RecordBatch.from_arrays([c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in values], [*KEY, "start", "end"])

    order = ["group", *KEY, "start", "at", "piece", "n"]
    with briefly_saved(texts, "passages") as pieces:
        alike, same = _split_groups(pieces, length)
        near = alike.select(order).repartition("group").sortWithinPartitions("group")
        found = near.mapInArrow(compare, f"{KEY[0]} long, {KEY[1]} int, start long, end long").unionByName(same)
        spans = spans.unionByName(found).groupBy(KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        # Saved, so that Spark can drop the shuffled texts before they are shuffled once more to be cut.
        return saved(spans, "passages")


def _cut(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of maximal runs removed."""
    kept, runs, reached = [], 0, -1
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > reached:
            kept.append(text[max(reached, 0) : start])
            runs += 1
        reached = max(reached, end)
    kept.append(text[max(reached, 0) :])
    return b"".join(kept), runs


def _cut_all(docs: DataFrame, id_col: str, text_col: str, length: int, fields: list[StructField], columns) -> DataFrame:
    """All columns of ``docs`` but the text, and ``fields``, made from a list of (text, kept, runs)."""
    text, others = column(text_col), [column(c) for c in docs.columns if c != text_col]
    # Rows that share both hashes have the same id and text, and so the same spans.
    keys = [F.xxhash64(column(id_col), text).alias(KEY[0]), F.hash(text, column(id_col)).alias(KEY[1])]
    keyed = docs.select(*others, text, *keys)
    joined = keyed.join(_repeated_spans(keyed, text_col, length), KEY, "left").select(*others, text.cast("binary"), "spans")
    schema = StructType([*(f for f in docs.schema if f.name != text_col), *fields])
    place = len(others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, place):
                texts, spans = part.column(place).to_pylist(), part.column(place + 1).to_pylist()
                cut = [(t, *_cut(t or b"", s)) for t, s in zip(texts, spans)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], *columns(cut)], schema.names)

    return joined.mapInArrow(run, schema)


def cut_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every text without its repeated passages.

    A byte goes if a string of ``length`` bytes that covers it also starts
    anywhere else, in any text or the same one; strings are judged on the
    texts as given, and none crosses from one text to the next. Returns the id
    column, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the other bytes joined), one row per input row. A null text
    counts as empty. All copies of a repeated row lose what they share.
    """
    fields = [*(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")), StructField("kept", BinaryType())]

    def columns(cut: list[tuple[bytes | None, bytes, int]]) -> list[pa.Array]:
        sizes = [len(t or b"") for t, _, _ in cut]
        removed = [size - len(kept) for size, (_, kept, _) in zip(sizes, cut)]
        return [*(pa.array(x, pa.int64()) for x in (sizes, removed, [n for _, _, n in cut])), pa.array([k for _, k, _ in cut], pa.binary())]

    chosen = docs.select(column(id_col), column(text_col))
    return _cut_all(chosen, id_col, text_col, length, fields, columns)


def without_repeats(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every text cut as in ``cut_repeats``, all columns kept.

    Characters cut in half go as a whole. Null texts stay null. Columns may have
    any names.
    """

    def columns(cut: list[tuple[bytes | None, bytes, int]]) -> list[pa.Array]:
        return [pa.array([None if t is None else kept.decode("utf-8", "ignore") for t, kept, _ in cut], pa.string())]

    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    row_id, text = (plain.columns[docs.columns.index(c)] for c in (id_col, text_col))
    cut = _cut_all(plain, row_id, text, length, [StructField(text, StringType())], columns)
    return cut.select(*plain.columns).toDF(*docs.columns)
