"""Items inside documents against exact shingle containment."""

from __future__ import annotations

import random
import re

from starforge.llm.contamination import find_items, without_items


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def plain_search(docs, items) -> set[tuple]:
    sets = [(i, shingles(t)) for i, t in docs]
    return {
        (doc, item)
        for item, text in items
        if (wanted := shingles(text))
        for doc, found in sets
        if len(wanted & found) >= 0.8 * len(wanted)
    }


def test_planted_items_in_long_texts(spark):
    """Made-up words; items stand whole, with a changed word, in other case, or in part."""
    draw = random.Random(5)
    vocabulary = [f"{a}{b}{c}" for a in "bdfk" for b in "aeiouü" for c in "lmnrst"]

    def text(size):
        return " ".join(draw.choices(vocabulary, k=size))

    items = [(i, text(draw.randint(5, 90))) for i in range(60)] + [(60, "too short"), (61, None), (None, text(20)), (5, text(30))]
    docs = [(1000, None), (1001, ""), (1002, "few words")]
    for i in range(150):
        words = draw.choice([x for _, x in items if x]).split()
        if i % 3 == 1:
            words[draw.randrange(len(words))] = "changed"
        if i % 3 == 2:
            words = words[len(words) // 8 :]
        docs.append((i, f"{text(draw.choice([0, 3, 300, 20_000 if i < 3 else 50]))}\n{', '.join(words).title()}! {text(draw.randint(0, 400))}"))
    docs += [docs[5], (None, docs[6][1])]
    found = find_items(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item int").repartition(4),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    expected = plain_search(docs, items)
    assert {(r.document, r.item) for r in found} == expected and len(expected) > 80
    assert all(r.containment >= 0.8 for r in found)


def test_every_copy_of_the_shortest_items_is_found(spark):
    """Made-up words; items of one to five shingles open, close or stand inside many texts."""
    draw = random.Random(7)
    items = [(i, " ".join(f"item{i}word{j}" for j in range(5 + i % 5))) for i in range(500)]
    docs = []
    for i in range(1500):
        before, after = ([f"w{draw.randrange(10**6)}" for _ in range(size)] for size in ((0, 60), (60, 0), (30, 30))[i % 3])
        docs.append((i, " ".join([*before, items[i % 500][1], *after])))
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.document, r.item) for r in found} == plain_search(docs, items) and len(found) == len(docs)


def test_document_table(spark, sf_dir):
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = plain_search([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert {(r.document, r.item) for r in find_items(docs, items).collect()} == expected
    kept = without_items(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - len({d for d, _ in expected})


def test_without_rows(spark, sf_dir):
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    assert find_items(docs.where("false"), items).count() == 0
    assert find_items(docs, items.where("false")).count() == 0
    assert without_items(docs, items.where("false")).count() == docs.count()
