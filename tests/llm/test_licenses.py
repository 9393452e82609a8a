"""License scans against plain loops over words, lines and runs of words."""

from __future__ import annotations

import re
from collections import Counter
from textwrap import fill

from starforge.llm.licenses import NOTICES, NUMBER_GAP, PHRASES, notice_words, run_length, scan_licenses

RUN = run_length(NOTICES)


def plain_scan(text: str | None) -> tuple:
    def words(part):
        return re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in part or ""))

    found = words(text)
    places = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()
    ]
    base = {label for _, label in places}
    def joined(part):
        return re.sub(NUMBER_GAP, "", " ".join(part)).split()

    row = joined(found)
    blocks = [set(joined(words(line))) for line in (text or "").split("\n")] + [set(row[i : i + 2 * RUN]) for i in range(0, len(row), RUN)]
    known = [(label, notice_words(notice)) for label, notice in NOTICES]
    more = set()
    for block in blocks:
        here = [(label, notice) for label, notice in known if 10 * len(notice & block) >= 9 * len(notice)]
        more |= {label for label, notice in here if not any(notice < other for _, other in here)}
    starts = [i for i, _ in places]
    return len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | more))


def compare(docs):
    result = scan_licenses(docs).collect()
    assert Counter((r[0], *r[1:7]) for r in result) == Counter((r.doc_id, *plain_scan(r.text)) for r in docs.collect())
    assert all((r.score > 0) == (r.labels != "") and r.score <= 1 for r in result)


def test_odd_texts(spark):
    notices = dict(NOTICES)
    texts = [
        None, "", "...", "under the MIT License", "Cc-By-Nc cc by nc cc by ncx", "CC BY NC, cc/by/nc! cc by nc", "é under\nthe  mit\tlicense Été 2",
        "Apache License, Version 2.0 and under the MIT license", "Apache License, Version 20", notices["mit"], notices["mit"][30:], notices["bsd"].replace("binary", "other").upper(),
        "GNU General Public License, version 3.", "GNU General Public License, version 2.", "gnu general public\nlicense version 3", "3 version license public general gnu",
    ]
    rows = [(i if i % 5 else None, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0), (3, texts[3], 0)]
    compare(spark.createDataFrame(rows, "doc_id long, text string, n_words int"))


def test_wrapped_notices(spark):
    """Notices wrapped at 80 columns or less, at any place of a text and behind comment marks, count like unwrapped ones."""
    rows = []
    for label, notice in NOTICES:
        for before in range(0, 2 * RUN + 8, 3):
            text = "filler " * before + notice + " filler" * 50
            rows += [(label, text), (label, fill(text, 80)), (label, fill(text, 30, initial_indent="# ", subsequent_indent="# ").replace("\n", "\n#\n"))]
    # The usual header of a program's source file.
    rows.append(("gpl-3", "it under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or"))
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    compare(docs)
    assert all(r.doc_id in r.labels.split(",") and set(r.labels.split(",")) <= {r.doc_id, "cc-by-nc"} and r.score >= 0.9 for r in scan_licenses(docs).collect())


def test_similar_licenses_keep_their_own_labels(spark):
    """Usual notices of licenses whose names share most words, in one line and wrapped."""
    terms = "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation, either {} of the License, or (at your option) any later version."
    rows = [
        ("gpl-2", "GNU General Public License, version 2. See section 3"), ("gpl-2", terms.format("GNU General Public License", "version 2")),
        ("gpl-3", terms.format("GNU General Public License", "version 3")), ("lgpl-3", "GNU Lesser General Public License, version 3"),
        ("lgpl-3", terms.format("GNU Lesser General Public License", "version 3")), ("lgpl-2.1", terms.format("GNU Lesser General Public License", "version 2.1")),
        ("gpl-3", "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"), ("agpl-3", "GNU Affero General Public License version 3"), ("agpl-3", terms.format("GNU Affero General Public License", "version 3")),
        ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
        ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    ]
    rows += [(label, "x " * 40 + fill(text, 40)) for label, text in rows]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    compare(docs)
    wrong = [(r.doc_id, r.labels) for r in scan_licenses(docs).collect() if r.doc_id != r.labels]
    assert wrong == []


def test_own_notices(spark):
    docs = spark.createDataFrame([(1, "All rights reserved by Example 7 Ltd.")], "doc_id int, text string")
    assert scan_licenses(docs, [("own", "all rights reserved by example 7")]).first().labels == "own"


def test_document_table(spark, sf_dir):
    compare(spark.read.parquet(f"{sf_dir}/documents.parquet"))
