"""Byte-level BPE encoding and decoding of whole documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from starforge.llm.batches import per_text
from starforge.llm.merging import merger_from_ranks, read_ranks
from starforge.llm.pretokens import split


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text by the rank file content ``ranks``.

    Returns the id column, ``ids`` (little-endian unsigned 32-bit integers)
    and ``piece_ends`` (the same format: how many ids come before the end of
    each pre-token), one row per input row. Pre-tokens are found by a
    vectorised scan and merged once while they are remembered. A null or
    empty text gives empty values; repeated rows and ids are kept.
    """

    def start():
        merger = merger_from_ranks(ranks)

        def columns(texts: list[str | None]) -> list[pa.Array]:
            pieces, ends = split([t or "" for t in texts])
            encoded = merger.encode_all(pieces)
            counts = np.fromiter(map(len, encoded), np.uint32, len(encoded)) // 4
            ids, piece_ends, first = [], [], 0
            for last in ends:
                ids.append(b"".join(encoded[first:last]))
                piece_ends.append(np.cumsum(counts[first:last], dtype="<u4").tobytes())
                first = last
            return [pa.array(ids, pa.binary()), pa.array(piece_ends, pa.binary())]

        return columns

    fields = [StructField("ids", BinaryType()), StructField("piece_ends", BinaryType())]
    return per_text(docs, id_col, text_col, fields, start)


def decode_documents(
    encoded: DataFrame, ranks: bytes, id_col: str = "doc_id", first: int = 0, last: int | None = None
) -> DataFrame:
    """All columns of ``encode_documents`` and ``decoded``, the bytes of the ids.

    ``first`` and ``last`` choose a range of pre-tokens, found by their
    offsets, so that part of a document is decoded without the rest. Bytes
    that end within a character are returned as they are. Null ids give null.
    """
    names = [id_col, "ids", "piece_ends", "decoded"]

    def run(batches):
        tokens = {i: token for token, i in read_ranks(ranks).items()}
        for batch in batches:
            decoded = []
            for ids, ends in zip(batch.column(1), batch.column(2)):
                if not ids.is_valid:
                    decoded.append(None)
                    continue
                part = np.frombuffer(ids.as_buffer(), "<u4")
                if first or last is not None:
                    cuts = [0, *np.frombuffer(ends.as_buffer(), "<u4").tolist()]
                    end = len(cuts) - 1
                    part = part[cuts[min(first, end)] : cuts[end if last is None else min(last, end)]]
                decoded.append(b"".join(map(tokens.__getitem__, part.tolist())))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names)

    chosen = encoded.select(*names[:3])
    return chosen.mapInArrow(run, StructType([*chosen.schema.fields, StructField("decoded", BinaryType())]))
