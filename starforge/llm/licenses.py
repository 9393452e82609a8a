"""License notices in texts, found by an exact set-similarity join.

Blocks of the documents are joined to known notices. Blocks are the lines, and
overlapping runs of words that go on over line breaks, since notices are mostly
wrapped. A block matches if it holds at least the threshold's share of a
notice's different words. Words are ordered by how many documents hold them,
rarest first. A matching block must then share one of a notice's first few
words (its prefix), be long enough, and have enough words left behind the
shared one; only blocks that pass are compared in full. All of it is built-in
column functions.

Many notices differ in one word or in the number of a version. A number is taken
as one word with the word before it, and a notice whose words are all part of a
longer one doesn't count in a block that matches the longer one.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.batches import column

# Phrases whose words in a row name a license.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Labels and wording of common license notices.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at www apache org"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("lgpl-2.1", "gnu lesser general public license version 2 1"),
    ("lgpl-3", "gnu lesser general public license version 3"),
    ("agpl-3", "gnu affero general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "creative commons attribution 4 0 international license"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license"),
    ("cc-by-nc-sa", "creative commons attribution noncommercial sharealike 4 0 international license"),
    ("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives 4 0 international license"),
    ("cc-by-nc-nd", "cc by nc nd"),
)

# The space before a number that belongs to the word before it, and inside one like 2.1.
NUMBER_GAP = "(?<=[a-z]) (?=[0-9])|(?<=[0-9]) (?=[1-9](?: |$))"


def run_length(notices: Sequence[tuple[str, str]]) -> int:
    """Any so many words in a row lie inside one block: the longest notice and a third more, for words put between."""
    return 4 * max((len(text.split()) for _, text in notices), default=0) // 3 + 1


def words_in_a_row(text: Column) -> Column:
    """The words of a text in lower case with one space between them.

    Words are runs of ASCII letters, digits and characters beyond ASCII.
    """
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _numbers_joined(row: Column) -> Column:
    """A row of words with each number put to the word before it."""
    return F.regexp_replace(row, NUMBER_GAP, "")


def _blocks(text: Column, row: Column, run: int) -> Column:
    """The lines of a text, and runs of twice ``run`` words, one from every ``run``-th word on."""
    parts = F.regexp_extract_all(row, F.lit(f"(?:[^ ]++ ?){{1,{run}}}"), F.lit(0))
    runs = F.zip_with(parts, F.slice(parts, F.lit(2), F.size(parts)), lambda part, after: F.concat_ws("", part, after))
    return F.concat(F.split(text, "\n"), runs)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase_places(row: Column, phrase: str) -> tuple[Column, Column, Column]:
    """How often a phrase stands in a row of words, and its first and last place."""
    wanted, padded = f" {phrase} ", F.concat(F.lit(" "), row, F.lit(" "))
    found = F.contains(padded, F.lit(wanted))
    mirrored = F.reverse(padded)
    tail = F.substring(mirrored, F.lit(1), F.instr(mirrored, wanted[::-1]) + len(wanted) - 1)
    return (
        F.when(found, F.regexp_count(padded, F.lit(f"(?={wanted})"))).otherwise(0),
        F.when(found, _spaces(F.substring(padded, F.lit(1), F.instr(padded, wanted))) - 1),
        F.when(found, _spaces(padded) - _spaces(tail)),
    )


def notice_words(text: str) -> set[str]:
    """The different words of a notice, numbers joined to the word before them."""
    return set(re.sub(NUMBER_GAP, "", " ".join(re.findall("[a-z0-9]+|[^\\x00-\\x7f]+", text.lower()))).split())


def _match_notices(rows: DataFrame, known_notices: Sequence[tuple[str, str]], threshold: float) -> DataFrame:
    """``key``, ``labels`` and ``containment`` of the texts with a matching block."""
    spark = rows.sparkSession
    rows = rows.withColumn("row", _numbers_joined(F.col("row")))
    notices = [(label, sorted(notice_words(text))) for label, text in known_notices]
    vocabulary = F.array(*map(F.lit, sorted({w for _, words in notices for w in words})))
    present = rows.select(F.explode(F.array_intersect(vocabulary, F.split("row", " "))).alias("word"))
    seen = {r.word: r["count"] for r in present.groupBy("word").count().collect()}  # one row for each notice word
    rank = sorted({w for _, words in notices for w in words}, key=lambda w: (seen.get(w, 0), w))
    ordered = [(label, sorted(words, key=rank.index), ceil(threshold * len(words) - 1e-9)) for label, words in notices]
    prefixes = [(i, j, words[j]) for i, (_, words, need) in enumerate(ordered) for j in range(len(words) - need + 1)]

    index = F.explode(F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(j).alias("place"), F.lit(w).alias("word")) for i, j, w in prefixes]))

    def listed(label: str, words: list[str], need: int) -> list[Column]:
        return [F.lit(label).alias("label"), F.array(*map(F.lit, words)).alias("words"), F.lit(need).alias("need")]

    no_longer = F.array().cast("array<struct<label:string,words:array<string>,need:int>>")
    longer = [[F.struct(*listed(*other)) for other in ordered if set(other[1]) > set(words)] for _, words, _ in ordered]
    known = F.array(*[F.struct(*listed(*notice), (F.array(*more) if more else no_longer).alias("longer")) for notice, more in zip(ordered, longer)])
    first_words = F.array(*[F.lit(w) for w in sorted({w for _, _, w in prefixes})])
    blocks = (
        rows.where(F.arrays_overlap(F.split("row", " "), first_words))
        .select("key", F.explode(_blocks(F.col("text"), F.col("row"), run_length(known_notices))).alias("block"))
        .select("key", F.array_intersect(F.array(*map(F.lit, rank)), F.split(_numbers_joined(words_in_a_row(F.col("block"))), " ")).alias("words"))
    )
    probes = blocks.select("key", "words", F.explode(F.array_intersect("words", first_words)).alias("word"))
    notice = F.element_at(known, F.col("notice") + 1)
    left = F.least(F.size(notice["words"]) - F.col("place"), F.size("words") - F.array_position("words", F.col("word")) + 1)
    before = F.size(F.array_intersect(F.slice(notice["words"], F.lit(1), F.col("place")), F.col("words")))
    pairs = probes.join(spark.range(1).select(index.alias("at")).select("at.*"), "word").where(
        (F.size("words") >= notice["need"]) & (before + left >= notice["need"])
    )
    share = F.size(F.array_intersect(notice["words"], F.col("words"))) / F.size(notice["words"])
    outdone = F.exists(notice["longer"], lambda other: F.size(F.array_intersect(other["words"], F.col("words"))) >= other["need"])
    matched = pairs.where(~outdone).select("key", notice["label"].alias("label"), share.alias("share"), notice["need"].alias("need"), F.size(notice["words"]).alias("size"))
    matched = matched.where(F.col("share") * F.col("size") >= F.col("need") - 1e-6)
    return matched.groupBy("key").agg(F.collect_set("label").alias("labels"), F.max("share").alias("containment"))


def scan_licenses(
    docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, threshold: float = 0.9, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """License phrases and ``notices`` (labels and wordings) of every whole text.

    Returns the id column, ``n_words``, ``n_base`` (places of a phrase of
    ``PHRASES``), ``first_word`` and ``last_word`` (the smallest and largest
    place, words counted from 0, else null), ``base_labels`` (labels of the
    phrases), ``labels`` (those and the labels of notices of which one line
    or run of words holds ``threshold`` of the words) and ``score`` (1 with a phrase, else the
    largest share of a matching notice, or 0). Labels are sorted and joined by
    commas. A null or empty text has no words; repeated rows are kept.
    """
    key = F.xxhash64(column(id_col), column(text_col)).alias("key")
    rows = docs.select(column(id_col).alias("id"), column(text_col).alias("text"), key).withColumn("row", words_in_a_row(F.col("text")))
    places = [_phrase_places(F.col("row"), phrase) for phrase in PHRASES]
    labels = F.array_sort(F.array_compact(F.array(*[F.when(n > 0, F.lit(label)) for (n, _, _), label in zip(places, PHRASES.values())])))
    phrases = rows.select(
        "id", "key",
        F.when(F.col("row") == "", 0).otherwise(_spaces(F.col("row")) + 1).cast("long").alias("n_words"),
        reduce(lambda a, b: a + b, [n for n, _, _ in places]).cast("long").alias("n_base"),
        F.least(*[first for _, first, _ in places]).cast("long").alias("first_word"),
        F.greatest(*[last for _, _, last in places]).cast("long").alias("last_word"),
        labels.alias("base"),
    )
    every = F.array_sort(F.array_union("base", F.coalesce("labels", F.array().cast("array<string>"))))
    return phrases.join(_match_notices(rows, notices, threshold), "key", "left").select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
