"""Shards hold every row once, in id order, in gapless places and nearly equal sizes."""

from __future__ import annotations

from itertools import groupby
from zlib import crc32

import pytest

from starforge.llm.jobs import shard_report
from starforge.llm.shards import shard_documents


def check(docs, shards, tolerance=0.001):
    rows = shard_documents(docs, shards, tolerance).collect()
    assert sorted(repr(r.document) for r in rows) == sorted(map(repr, docs.collect()))
    rows.sort(key=lambda r: (r.shard, r.slot))
    ids = [r.document.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    total, before, largest = sum(r.size for r in rows), 0, max((r.size for r in rows), default=0)
    for shard, members in groupby(rows, key=lambda r: r.shard):
        members = list(members)
        assert [r.slot for r in members] == list(range(len(members)))
        assert abs(before - total * shard / shards) <= max(tolerance * total / shards, largest)
        before += sum(r.size for r in members)
    return rows


@pytest.mark.parametrize("partitions", ["3", "8", "40"])
def test_odd_texts(spark, partitions):
    """Missing, equal and repeated ids, texts of very different lengths, and columns named like the result."""
    rows = [(i % 90 if i % 7 else None, "é" * (i * i % 400), i % 3, "x") for i in range(500)] + [(5, "same", 0, "x")] * 300 + [(6, None, 1, None), (7, "", 1, "x"), (8, "a" * 30_000, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, `key.id` string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = check(docs, 4)
        assert all(r.size == len((r.document.text or "").encode()) + 1 for r in found)
        for few in (0, 1, 2, 5):
            check(docs.limit(few), 4)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_text_ids(spark):
    docs = spark.createDataFrame([(f'{i * 7919 % 1000}"é', "word " * (i % 9)) for i in range(1000)], "doc_id string, text string")
    check(docs, 16, tolerance=0.01)


def test_document_table(spark, sf_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = shard_report(spark, sf_dir).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t.encode()) + 1, crc32(t.encode())) for i, t in texts.items()}
    assert {r.shard for r in rows} == set(range(16)) and {r.law for r in rows} == {"bytes"} and {r.grown_shard for r in rows} == {None}


def test_one_exchange_and_no_python(spark, sf_dir):
    docs = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    plan = docs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
