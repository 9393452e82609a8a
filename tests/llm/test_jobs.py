"""The corpus jobs, with all their columns, against plain versions on a table with nulls."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from starforge.llm import jobs
from starforge.llm.jobs import tokenizer_file
from starforge.llm.licenses import PHRASES
from starforge.llm.merging import read_ranks
from tests.llm.test_repeats import plain_cut
from tests.llm.test_simhash import groups_by_brute_force, plain_fingerprint
from tests.llm.test_texts import PATTERN


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def texts_of(spark, folder):
    return {r.doc_id: r.text or "" for r in jobs.documents(spark, folder).select("doc_id", "text").collect()}


def rows_of(result, *columns):
    """The rows by id. No id may come twice."""
    rows = result.select("doc_id", *columns).collect()
    found = {r.doc_id: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


def plain_quality(text):
    words = [w.decode() for w in text.encode().split()]
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    repeated = len({j for i, w in enumerate(windows) if counts[w] > 1 for j in (i, i + 1, i + 2)})
    lines = [line for line in text.split("\n") if line.encode().split()]
    again, symbols, chars = len(lines) - len(set(lines)), sum(c in "#*$%&|<>" for c in text), sum(map(len, words))
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    good = 10 * symbols <= len(words) and 2 * again <= len(lines) and 2 * len(words) <= chars <= 15 * len(words)
    lettered = sum(any("a" <= c.lower() <= "z" or c > "\x7f" for c in w) for w in words)
    cut = sum(line.rstrip(" \t\r\v\f").endswith(("...", "\u2026")) for line in lines)
    bullets = sum(line.lstrip(" \t\r\v\f").startswith(("- ", "* ", "\u2022")) for line in lines)
    good &= 10 * lettered >= 7 * len(words) and (cut < 3 or 10 * cut <= 3 * len(lines)) and (bullets < 3 or 10 * bullets <= 9 * len(lines))
    return len(words), chars, symbols, again, repeated, failed, good and not failed


def test_quality(spark, odd_dir):
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    expected = {i: plain_quality(t) for i, t in texts_of(spark, odd_dir).items()}
    assert rows_of(jobs.quality_report(spark, odd_dir), *columns) == expected
    assert {row[-2:] for row in expected.values()} >= {(True, False), (False, True)}


def test_languages(spark, odd_dir):
    texts = texts_of(spark, odd_dir)
    labels = {r.doc_id: r.lang for r in jobs.documents(spark, odd_dir).collect()}
    rows = rows_of(jobs.language_report(spark, odd_dir), "held_out", "lang_pred", "score")
    assert {i: row[0] for i, row in rows.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts}
    assert all((row[1] == "und") == (not any(map(str.isalpha, texts[i]))) and 0 <= row[2] <= 1 for i, row in rows.items())
    right = [row[1] == labels[i] for i, row in rows.items() if row[0] and labels[i] and row[1] != "und"]
    assert sum(right) > 0.95 * len(right) > 50


def test_token_counts(spark, odd_dir):
    library = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode())
    expected = {}
    for i, text in texts_of(spark, odd_dir).items():
        n = len(library.encode(text, add_special_tokens=False).ids)
        expected[i] = len(text.encode()), n, n > 2048
    assert rows_of(jobs.token_count_report(spark, odd_dir), "n_bytes", "n_tokens", "over_limit") == expected
    assert {row[2] for row in expected.values()} == {True, False}


def test_codec(spark, odd_dir):
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = {}
    for i, text in texts_of(spark, odd_dir).items():
        ids = library.encode_ordinary(text)
        expected[i] = len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(text.encode()).hexdigest()
    assert rows_of(jobs.codec_report(spark, odd_dir), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_token_files(spark, odd_dir):
    library = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json").decode())
    ids = {i: [*library.encode(t, add_special_tokens=False).ids, 2] for i, t in sorted(texts_of(spark, odd_dir).items())}
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = {i: (start, len(v), zlib.crc32(np.array(v, "<u4").tobytes())) for (i, v), start in zip(ids.items(), starts)}
    assert rows_of(jobs.token_file_report(spark, odd_dir), "start", "n_tokens", "ids_crc32") == expected


def test_near_copies(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    prints = {i: plain_fingerprint(t) for i, t in sorted(texts_of(spark, folder).items())}
    ids, groups = list(prints), groups_by_brute_force(list(prints.values()), 4)
    expected = {i: (f"{prints[i]:016x}", ids[group]) for i, group in zip(ids, groups)}
    assert rows_of(jobs.near_copy_report(spark, folder), "fingerprint", "component_id") == expected


def test_repeated_passages(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = texts_of(spark, folder)
    expected = {
        i: (len(text.encode()), removed, runs, sha256(kept).hexdigest())
        for (i, text), (removed, runs, kept) in zip(texts.items(), plain_cut(list(texts.values()), 200))
    }
    assert rows_of(jobs.repeat_report(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_license_phrases(spark, odd_dir):
    expected = {}
    for i, text in texts_of(spark, odd_dir).items():
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        places = [
            (at, label) for phrase, label in PHRASES.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.encode().split()
        ]
        starts = [at for at, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        expected[i] = len(words), len(places), min(starts, default=None), max(starts, default=None), labels
    result = jobs.license_report(spark, odd_dir)
    assert rows_of(result, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    assert all(set(base.split(",")) - {""} <= set(every.split(",")) for base, every in rows_of(result, "base_labels", "labels").values())
