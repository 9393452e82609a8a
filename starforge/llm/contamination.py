"""Finding short test items inside long documents.

Items and documents become sets of word shingles. Documents are cut into
windows, one series for each size class of the items, so that a short item
fills a fair part of some window however long the document is. An item and a
window are compared when they share one of their smallest hashes (MinHash).
Items of a few shingles would fill too little of any window; they are compared
with the documents that share one of their shingles. Each candidate is then verified by the exact share of the item's shingles
that the document holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import column, slices
from starforge.llm.components import saved
from starforge.llm.rolling import RunningHash, scramble

HASHES = 32
EXACT = 0  # size class of the items that are looked up by their shingles' own hashes
FILTER_SLOTS = 1 << 22  # bounds what every task receives about the items
_TURNS = scramble(np.arange(1, HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)

# Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
_LETTERS = np.full(256, 32, np.uint8)
for _i in range(256):
    if _i >= 128 or chr(_i).isalnum():
        _LETTERS[_i] = _i


class Shingles:
    """A text's word shingles: their hashes, and their words when asked for."""

    def __init__(self, text: str, words: int) -> None:
        data = _LETTERS[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
        space = data == 32
        self.data = data = data[~(space & np.append(False, space[:-1]))]
        cuts = np.flatnonzero(data == 32)
        count = max(0, len(cuts) - words)
        self.starts, self.ends = cuts[:count] + 1, cuts[words : words + count]
        self.hashes = RunningHash(data).of(self.starts, self.ends) if count else np.empty(0, np.uint64)

    def words(self, rows: np.ndarray) -> list[str]:
        """The shingles at some places, each once."""
        data = self.data.tobytes()
        return list({data[a:b].decode() for a, b in zip(self.starts[rows].tolist(), self.ends[rows].tolist())})


def _size_class(shingles: int) -> int:
    """The power of two that an item's shingles do not exceed, or ``EXACT`` for up to four."""
    return (shingles - 1).bit_length() if shingles > 4 else EXACT


def _minima(hashes: np.ndarray, size_class: int) -> np.ndarray:
    """The smallest value of each hash function in every window of a document.

    Windows hold three blocks of half the class size, so any run of that size
    lies inside one of them.
    """
    starts = np.arange(0, len(hashes), 1 << size_class - 1)
    out = []
    for turn in _TURNS:
        least = np.minimum.reduceat(hashes * turn, starts)
        for _ in range(min(2, len(starts) - 1)):
            least = np.minimum(least[:-1], least[1:]) if len(least) > 1 else least
        out.append(least)
    return np.array(out)


def _signatures(minima: np.ndarray, size_class: int) -> np.ndarray:
    """Minima of different hash functions and classes as values of one kind."""
    return scramble(minima + _TURNS[:, None] * np.uint64(size_class)).ravel()


def _slots(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(42)).astype(np.int64)


def _describe_items(items: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """The items with shingles: id, item key, shingles, size class, signatures and filter slots."""
    names = ["item", "key", "shingles", "size_class", "signatures", "slots"]
    item_type = items.schema[id_col].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = Shingles(text or "", words)
                if len(found.hashes):
                    different = np.unique(found.hashes)
                    size_class = _size_class(len(different))
                    least = np.array([(different * t).min() for t in _TURNS])[:, None]
                    signs = different if size_class == EXACT else _signatures(least, size_class)
                    rows.append((item, key, found.words(np.arange(len(found.hashes))), size_class, signs.view(np.int64).tolist(), _slots(different).tolist()))
            kinds = [batch.column(0).type, pa.int64(), pa.list_(pa.string()), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = list(zip(*rows)) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    chosen = items.select(column(id_col), F.xxhash64(column(id_col), column(text_col)), column(text_col)).distinct()
    schema = f"item {item_type}, key long, shingles array<string>, size_class int, signatures array<long>, slots array<long>"
    return chosen.mapInArrow(describe, schema)


def find_items(
    docs: DataFrame,
    items: DataFrame,
    words: int = 5,
    containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Items of which a document holds at least ``containment`` of the shingles.

    Returns ``document``, ``item`` (the ids) and ``containment``, one row per
    document row and different item. Case and punctuation do not matter. Texts
    that are null or have fewer than ``words`` words have no shingles: such
    items are never found. An item whose words stand in one place of the
    document is missed with a probability of about one in ten thousand at
    containment 0.8, and far less in a verbatim copy; one of up to four shingles
    is never missed.
    """
    known = saved(_describe_items(items, words, item_col, item_text_col), "items")
    classes = [row.size_class for row in known.select("size_class").distinct().collect()]

    def slots(values: F.Column) -> np.ndarray:
        # At most FILTER_SLOTS different numbers, whatever the number of items.
        found = np.zeros(FILTER_SLOTS, bool)
        found[[r[0] for r in known.select(F.explode(values)).distinct().toLocalIterator()]] = True
        return np.packbits(found)

    shingle_bits = slots(F.col("slots"))
    signature_bits = slots(F.transform("signatures", lambda s: F.shiftrightunsigned(s, 42)))
    names = ["document", "key", "signatures", "shingles"]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_items, in_signatures = np.unpackbits(shingle_bits).astype(bool), np.unpackbits(signature_bits).astype(bool)
        for batch in batches:
            for part in slices(batch, 2):
                rows, signed, shared = [], [], []
                for i, text in enumerate(part.column(2).to_pylist()):
                    found = Shingles(text or "", words)
                    known_here = np.flatnonzero(in_items[_slots(found.hashes)])
                    if not len(known_here):
                        continue
                    signs = np.concatenate([found.hashes[known_here] if c == EXACT else _signatures(_minima(found.hashes, c), c) for c in classes])
                    signs = np.unique(signs[in_signatures[_slots(signs)]])
                    if len(signs):
                        rows.append(i)
                        signed.append(signs.view(np.int64))
                        shared.append(found.words(known_here))
                keep = pa.array(rows, pa.int64())
                values = [pa.array(signed, pa.list_(pa.int64())), pa.array(shared, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([part.column(0).take(keep), part.column(1).take(keep), *values], names)

    doc_type = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(column(id_col), F.xxhash64(column(id_col), column(text_col)), column(text_col))
    near = saved(chosen.mapInArrow(match, f"document {doc_type}, key long, signatures array<long>, shingles array<string>"), "matches")
    pairs = (
        near.select("key", F.explode("signatures").alias("sign"))
        .join(known.select(F.col("key").alias("item_key"), F.explode("signatures").alias("sign")), "sign")
        .select("key", "item_key")
        .distinct()
    )
    targets = known.select(F.col("key").alias("item_key"), "item", F.col("shingles").alias("wanted"))
    share = F.size(F.array_intersect("wanted", "shingles")) / F.size("wanted")
    found = pairs.join(near, "key").join(targets, "item_key").select("document", "item", share.alias("containment"))
    return found.where(F.col("containment") >= containment)


def without_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the rows that hold an item, by the rules of ``find_items``."""
    key = F.xxhash64(column(id_col), column(options.get("text_col", "text")))
    keyed = docs.select(key.alias(id_col), column(options.get("text_col", "text")))
    found = find_items(keyed, items, id_col=id_col, **options).select(F.col("document").alias("__found")).distinct()
    return docs.join(found, key == F.col("__found"), "left_anti")
