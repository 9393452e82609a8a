"""Vector codes against plain whole-number arithmetic over every entry."""

from __future__ import annotations

import random
from math import floor, isfinite

import numpy as np
from pyspark.sql import functions as F

from starforge.llm.jobs import vector_code_report
from starforge.llm.vector_codes import NearestEntries, codebook_digest, encode_vectors


def plain_codes(rows, parts=4, entries=256, rounds=4):
    kept = [(i, [floor(x * 1024) for x in v]) for i, v in rows if v is not None and all(x is not None and isfinite(x) for x in v)]
    width = -(-max((len(v) for _, v in kept), default=0) // parts)
    cut = {i: [(v + [0] * width * parts)[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in sorted(kept)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for v in cut.values():
                groups.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for e, members in groups.items():
                book[e] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_odd_vectors(spark):
    random.seed(5)
    rows = [(i, [random.choice([-1.0, -0.5, 0.0, 0.001, 0.25, random.gauss(0, 1)]) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(40)]
    rows += [(400, None), (401, [None] * 8), (402, [float("nan")] + [0.0] * 7), (403, [float("inf")] * 8), (404, []), (405, [1.0]), (406, [0.5] * 7)]
    table = spark.createDataFrame([(i, v, i % 3) for i, v in rows], "vec_id long, embedding array<float>, `a.code` int").repartition(3)
    rounded = [(r.vec_id, r.embedding) for r in table.collect()]
    expected, books = plain_codes(rounded, entries=20)
    coded, got_books = encode_vectors(table, entries=20)
    assert {r.row.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert [b.tolist() for b in got_books] == books and len(codebook_digest(got_books)) == 64
    assert coded.where("row.`a.code` <> row.vec_id % 3").count() == 0
    for few in (table.limit(0), table.where("embedding IS NULL"), table.where("vec_id = 404")):
        coded, _ = encode_vectors(few)
        assert coded.count() == few.where("embedding IS NOT NULL").count()


def test_cells_never_lose_the_nearest_entry():
    rng = np.random.default_rng(1)
    for scale in (3, 100, 1 << 26):
        book, parts = (rng.integers(-scale, scale, (n, 5)) for n in (37, 500))
        finder = NearestEntries(book)
        for _ in range(2):
            entry, distance = finder.find(parts)
            every = ((parts[:, None] - book) ** 2).sum(2)
            assert (entry == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_embedding_table(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    expected, books = plain_codes([(r.vec_id, r.embedding) for r in table.collect()])
    labels = {r.vec_id: r.label for r in table.collect()}
    rows = vector_code_report(spark, sf_dir).collect()
    assert {r.vec_id: (r.code, r.error) for r in rows} == expected and len(rows) == len(expected)
    assert {r.codebooks_sha256 for r in rows} == {codebook_digest([np.array(b) for b in books])}
    assert all(r.label_error == sum(e for i, (_, e) in expected.items() if labels[i] == labels[r.vec_id]) for r in rows[:20])


def test_missing_labels_are_one_group(spark, data_root):
    rows = vector_code_report(spark, f"{data_root}/odd")
    labels = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").select("vec_id", "label")
    sums = rows.join(labels, "vec_id").groupBy("label").agg(F.sum("error").alias("e"), F.min("label_error").alias("a"), F.max("label_error").alias("b"))
    assert sums.where("e <> a OR e <> b").count() == 0 and sums.where("label IS NULL").count() == 1
