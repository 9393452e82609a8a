"""Fingerprints and near-copy groups against brute force."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from starforge.llm import simhash
from starforge.llm.components import connected_components
from starforge.llm.simhash import choose_thresholds, fingerprint, group_near_copies, near_links


def plain_fingerprint(text: str, words: int = 4) -> int:
    found = [w.decode() for w in text.encode().lower().split()]
    shingles = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def groups_by_brute_force(prints: list[int], distance: int) -> list[int]:
    """The smallest index that links reach from each index."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= distance and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_fingerprint_matches_the_definition():
    for text in ("", " \n", "One", "a b c", "a b c d", "the Quick brown fox jumps over the lazy Ünïcode dog " * 3):
        assert fingerprint(text, 4) % (1 << 64) == plain_fingerprint(text)


def test_every_plan_covers_the_distance():
    sample = np.random.default_rng(1).integers(0, 1 << 63, 300, dtype=np.uint64)
    for count in (100, 10**6, 10**8, 10**10):
        assert sum(threshold + 1 for _, threshold in choose_thresholds(sample, count, 4)) == 5


def clustered_prints() -> list[int]:
    """Random fingerprints and chains of steps of 1 to 5 bits from some of them."""
    draw = random.Random(7)
    prints = {draw.getrandbits(64) for _ in range(60)}
    for start in list(prints)[:15]:
        for _ in range(12):
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                start ^= 1 << bit
            prints.add(start)
    return sorted(prints)


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    prints = clustered_prints()
    rows = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    expected = groups_by_brute_force(prints, 4)
    for limit in (4096, 5):  # all in one task, and split into blocks
        monkeypatch.setattr(simhash, "GROUP_ROWS", limit)
        links = near_links(spark.createDataFrame(rows, "fingerprint long"), 4).collect()
        place = {p[0]: i for i, p in enumerate(rows)}
        label = list(range(len(rows)))
        for _ in range(len(rows)):
            for link in links:
                a, b = place[link.a], place[link.b]
                assert (prints[a] ^ prints[b]).bit_count() <= 4
                label[a] = label[b] = min(label[a], label[b])
        assert label == expected


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 160)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_documents(spark):
    base = " ".join(f"word{i * i % 97} item{i}" for i in range(200))
    rows = [(5, base), (3, base + " end"), (9, "something else entirely with other words"), (7, None), (2, ""), (None, " "), (5, base), (8, "x")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, component_id int")
    found = sorted(((r.doc_id, r.component_id) for r in group_near_copies(docs).collect()), key=str)
    assert found == sorted([(5, 3), (3, 3), (9, 9), (7, 2), (2, 2), (None, 2), (5, 3), (8, 8)], key=str)
    assert group_near_copies(docs.where("false")).count() == 0
    assert group_near_copies(docs.where("doc_id = 9")).first().component_id == 9


def test_groups_of_the_document_table(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rows = sorted(group_near_copies(docs).collect())
    expected = groups_by_brute_force([r.fingerprint % (1 << 64) for r in rows], 4)
    assert [r.component_id for r in rows] == [rows[i].doc_id for i in expected]
