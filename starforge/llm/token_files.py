"""Token files: documents as separately compressed id arrays in id order.

A token folder holds two Parquet tables. ``dictionary`` has one row, the
zstandard dictionary that all documents share and its hash. ``shards`` holds
runs of documents in id order: one binary value with their frames one after
another, and beside it the offset index (ids, token counts and frame ends) by
which a single short document is read without the rest of its shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from starforge.llm.batches import column, slices
from starforge.llm.merging import Merger, merger_from_json
from starforge.llm.pretokens import locate

SHARD_BYTES = 4_000_000
HASHED = 64  # bytes of the longest words that are told apart by array hashes


def different_words(data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each different word, and which of them every word is.

    ``starts`` says where words begin. Words of up to ``HASHED`` bytes get array
    hashes over eight bytes at a time. One word of each slot of a table stands for
    all with its hash, and slots that different words share are dealt out again.
    Longer words, and any that turn out to differ from theirs, stand for themselves.
    """
    lengths = np.diff(starts, append=len(data))
    eights = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    rest = short = np.flatnonzero(lengths <= HASHED)
    steps = [(at, short[lengths[short] > at]) for at in range(0, HASHED, 8)]

    hashes = lengths.astype(np.uint64)
    for at, words in steps:
        mixed = (hashes[words] ^ eights[starts[words] + at] & masks[np.minimum(lengths[words] - at, 8)]) * factor
        hashes[words] = mixed ^ mixed >> np.uint64(29)
    stands, table = np.arange(len(starts)), np.empty(1 << 18, np.int64)
    for turn in range(1, 9):
        slot = (hashes[rest] * np.uint64(2 * turn + 1) * factor >> np.uint64(46)).astype(np.int64)
        table[slot] = rest
        taken = table[slot]
        same = hashes[taken] == hashes[rest]
        stands[rest[same]] = taken[same]
        rest = rest[~same]

    for at, words in steps:
        apart = eights[starts[words] + at] ^ eights[starts[stands[words]] + at]
        wrong = words[(apart & masks[np.minimum(lengths[words] - at, 8)] != 0) | (lengths[words] != lengths[stands[words]])]
        stands[wrong] = wrong
    used = np.zeros(len(starts), bool)
    used[stands] = True
    return np.flatnonzero(used), (np.cumsum(used) - 1)[stands]


def _encode_words(data: bytes, starts: np.ndarray, merger: Merger) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words in a row, and how many come before each word and in all."""
    if not len(starts):
        return np.empty(0, np.uint32), np.zeros(1, np.int64)
    first, which = different_words(data, starts)
    ends = np.append(starts[1:], len(data))
    known = merger.encode_all([data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
    sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
    counts = sizes[which]
    before = np.concatenate(([0], np.cumsum(counts)))
    shift = (np.cumsum(sizes) - sizes)[which] - before[:-1]
    return np.frombuffer(b"".join(known), np.uint32)[np.arange(before[-1]) + np.repeat(shift, counts)], before


def encode_texts(texts: list[str], tokenizer: bytes) -> list[bytes]:
    """Ids of each text by a byte-level ``tokenizer.json``, as unsigned 32-bit integers.

    Special tokens written in a text become their own ids.
    """
    merger, specials = merger_from_json(tokenizer)
    parts, owners = texts, range(len(texts))
    if specials and any(s in t for s in specials for t in texts):
        cut = regex.compile("(" + "|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) + ")")
        found = [(i, part) for i, t in enumerate(texts) for part in cut.split(t)]
        owners, parts = zip(*found)
    data, starts, last = locate(["" if p in specials else p for p in parts])
    ids, before = _encode_words(data, starts, merger)
    out, begin = [[] for _ in texts], 0
    for owner, part, end in zip(owners, parts, before[last].tolist()):
        out[owner].append(np.uint32(specials[part]).tobytes() if part in specials else ids[begin:end].tobytes())
        begin = end
    return [b"".join(o) for o in out]


def train_dictionary(docs: DataFrame, tokenizer: bytes, text_col: str = "text", sample_rows: int = 1000) -> bytes:
    """A shared dictionary trained on the id arrays of at most ``sample_rows`` short texts.

    Empty if the sample is too small to train on; documents are then
    compressed without one.
    """

    def encode(batches):
        for batch in batches:
            for part in slices(batch, 0):
                yield pa.RecordBatch.from_arrays([pa.array(encode_texts(part.column(0).to_pylist(), tokenizer), pa.binary())], ["ids"])

    text = column(text_col)
    short = docs.where(F.octet_length(text).between(100, 8000)).select(text).sample(0.1, seed=1)
    rows = short.mapInArrow(encode, StructType([StructField("ids", BinaryType())])).take(sample_rows)
    try:
        return zstandard.train_dictionary(32_768, [bytes(row.ids) for row in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(
    docs: DataFrame, tokenizer: bytes, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, add ``end_id`` and write the token folder ``path``.

    Documents are range-partitioned by id (nulls first; rows with one id are
    spread if they are many), so shards follow the id order without any task
    holding more than its range. A null or empty text gives just the end id.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer, text_col)
    digest = sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, dictionary binary").write.parquet(f"{path}/dictionary")
    end = np.uint32(end_id).tobytes()
    id_type = docs.schema[id_col].dataType
    schema = StructType([
        StructField("dictionary_hash", StringType()), StructField("part", IntegerType()), StructField("tokens_before", LongType()),
        StructField("ids", ArrayType(id_type)), StructField("token_counts", ArrayType(LongType())),
        StructField("frame_ends", ArrayType(LongType())), StructField("frames", BinaryType()),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in slices(batch, 1, SHARD_BYTES):
                ids = [i + end for i in encode_texts([t or "" for t in piece.column(1).to_pylist()], tokenizer)]
                frames, counts = [compressor.compress(i) for i in ids], [len(i) // 4 for i in ids]
                row = [digest, part, before, piece.column(0).to_pylist(), counts, np.cumsum([len(f) for f in frames]), b"".join(frames)]
                kinds = [pa.string(), pa.int32(), pa.int64(), pa.list_(piece.column(0).type), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], schema.names)
                before += sum(counts)

    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = (
        docs.select(column(id_col).alias("id"), column(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
        .repartitionByRange(partitions, F.col("id").asc_nulls_first(), "row")
        .sortWithinPartitions(F.col("id").asc_nulls_first(), "row")
    )
    ordered.select("id", "text").mapInArrow(pack, schema).write.option("compression", "none").parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Every document of a token folder: its id, ``start`` (tokens of all
    documents before it), ``n_tokens``, ``ids_crc32`` and ``ids``."""
    shards = spark.read.parquet(f"{path}/shards")
    row = spark.read.parquet(f"{path}/dictionary").first()
    dictionary, digest = bytes(row.dictionary), row.hash
    totals = shards.select("part", F.aggregate("token_counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.groupBy("part").agg(F.sum("n").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    # One row for each partition written, so the broadcast is bounded by their number.
    placed = shards.join(F.broadcast(offsets), "part").withColumn("start", F.col("tokens_before") + F.col("offset"))
    schema = StructType([
        StructField(id_col, shards.schema["ids"].dataType.elementType), StructField("start", LongType()),
        StructField("n_tokens", LongType()), StructField("ids_crc32", LongType()), StructField("ids", BinaryType()),
    ])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        decompressor = zstandard.ZstdDecompressor(dict_data=shared)
        for batch in batches:
            for i in range(batch.num_rows):
                hashed, first, doc_ids, counts, ends, frames = (c[i] for c in batch.columns)
                if hashed.as_py() != digest:
                    raise ValueError(f"a shard of {path} was written with another dictionary")
                data, cuts, counts = frames.as_buffer(), [0, *ends.as_py()], np.array(counts.as_py(), np.int64)
                ids = [decompressor.decompress(data[a:b]) for a, b in zip(cuts, cuts[1:])]
                columns = [
                    doc_ids.values, pa.array(first.as_py() + np.cumsum(counts) - counts), pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([crc32(x) for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return placed.select("dictionary_hash", "start", "ids", "token_counts", "frame_ends", "frames").mapInArrow(unpack, schema)
