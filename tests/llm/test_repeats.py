"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starforge.llm import repeats
from starforge.llm.repeats import cut_repeats, without_repeats


def plain_cut(texts: list[str | None], length: int) -> list[tuple[int, int, bytes]]:
    """Removed bytes, runs and kept bytes of each text, from counts of all windows."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts: shared passages with different surroundings, copies, periodic and odd texts."""
    draw = random.Random(3)

    def noise(size: int) -> str:
        return "".join(draw.choice("abcdé \n") for _ in range(size))

    shared = [noise(n) for n in (39, 40, 41, 60, 150, 400)]
    rows = [noise(draw.randint(0, 80)) + draw.choice(shared) + noise(draw.randint(0, 80)) + draw.choice(shared) for _ in range(60)]
    rows += [rows[0], rows[1], rows[1], rows[2][5:], rows[3][:-7], "x" * 39, "x" * 40, "x" * 90, "ab" * 70, "", None, None, "short"]
    return rows + [draw.choice(shared[3:])[a : a + 55] for a in range(0, 40, 3)]


@pytest.mark.parametrize("largest", [20_000, 5, 1])
def test_matches_a_plain_search(spark, monkeypatch, texts, largest):
    monkeypatch.setattr(repeats, "LARGEST_GROUP", largest)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = sorted(cut_repeats(docs, length=40).collect())
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == plain_cut(texts, 40)


def test_repeated_rows_and_missing_ids(spark):
    text = "a passage that is long enough to count as one"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text + "!"), (None, None), (2, "é" * 30 + "z")], "doc_id long, text string")
    rows = Counter((r.doc_id, r.text) for r in without_repeats(docs, length=40).collect())
    assert rows == Counter([(1, ""), (1, ""), (None, "!"), (None, None), (2, "z")])
    assert cut_repeats(docs.where("false")).count() == 0


def test_document_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = sorted(cut_repeats(docs).collect())
    expected = plain_cut([r.text for r in sorted(docs.collect())], 200)
    assert [(r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == expected


def test_texts_without_passages(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "short")], "doc_id long, text string")
    rows = sorted(cut_repeats(docs, length=40).collect())
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == [(0, 0, 0, b""), (0, 0, 0, b""), (5, 0, 0, b"short")]


def test_very_frequent_anchor_and_row(spark, monkeypatch):
    """Made-up rows: one phrase between ever different words, and one text very many times."""
    monkeypatch.setattr(repeats, "LARGEST_GROUP", 50)
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgh ") for _ in range(30)) for _ in range(12)]
    phrase = "the same few words"
    texts = [draw.choice(words) + phrase + draw.choice(words) + str(i) for i in range(600)] + [words[0] + phrase + words[1]]
    copies = 20_000
    rows = [(i, t) for i, t in enumerate(texts)] + [(-1, texts[-1])] * copies
    found = cut_repeats(spark.createDataFrame(rows, "doc_id long, text string"), length=40).collect()
    expected = plain_cut([*texts, texts[-1]], 40)
    assert sorted((r.n_removed, r.n_spans, bytes(r.kept)) for r in found if r.doc_id >= 0) == sorted(expected[:-1])
    assert Counter((r.n_removed, r.n_spans, bytes(r.kept)) for r in found if r.doc_id < 0) == {expected[-1]: copies}
