"""Per-document text operators against plain versions, on odd texts made up for the tests."""

from __future__ import annotations

import os
import tracemalloc
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from starforge.llm.codec import decode_documents, encode_documents
from starforge.llm.jobs import tokenizer_file
from starforge.llm.language import BUCKETS, LanguageModel, _trigrams, identify_languages, train_language_model
from starforge.llm.merging import read_ranks
from starforge.llm.quality import RULES, Rule, Text, judge, keep_good, order_rules
from starforge.llm.token_counts import count_tokens
from starforge.llm.token_files import different_words, read_token_files, write_token_files
from starforge.session import new_work_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD_TEXTS = [
    None, "", " ", "\n\n  \n", "a", "it's we'll they've I'M 'tis '' 's x's", "  two  spaces\t\ttabs \n x", "Été ΣΑΣ İstanbul ñ",
    "é combining,  no-break space \x1c sep \x85 next", "1234567 3.14 ½ ٣", "!!! ??? ... '''s", "emoji 😀👩‍👩‍👧 中文字符 हिन्दी",
    "a\ua7cbb \ua7dc", "a" * 500, "=" * 300 + " end", "word " * 60, "x\ny\nx\nx\n", "<|endoftext|> inside<|endoftext|>text <|startoftext|>", "<| not special |>",
    "one two three one two three", "a b c a b c d a b", "the same line here\nthe same line here\n\nother",
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Every odd text twice, with a repeated and a null id and columns named like results."""
    rows = [(i % 19 if i % 7 else None, t, "x", 1) for i, t in enumerate(ODD_TEXTS * 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int").repartition(3)


def by_text(docs, result, column):
    """Pairs of id and value as a multiset, which rows in any order give alike."""
    return Counter((row["doc_id"], row[column]) for row in result.select("doc_id", column).collect())


def expected(docs, value):
    return Counter((row.doc_id, value(row.text)) for row in docs.collect())


def test_word_measures_match_plain_counts(odd_docs):
    def repeated(text):
        words = (text or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        return len({j for i, w in enumerate(windows) if counts[w] > 1 for j in (i, i + 1, i + 2)})

    def repeated_lines(text):
        lines = (text or "").split("\n")
        return sum(bool(line.encode().split()) and line in lines[:i] for i, line in enumerate(lines))

    result = judge(odd_docs)
    assert by_text(odd_docs, result, "n_repeat_words") == expected(odd_docs, repeated)
    assert by_text(odd_docs, result, "n_dup_lines") == expected(odd_docs, repeated_lines)
    assert by_text(odd_docs, result, "n_words") == expected(odd_docs, lambda t: len((t or "").encode().split()))
    assert by_text(odd_docs, result, "n_symbols") == expected(odd_docs, lambda t: sum(c in "#*$%&|<>" for c in t or ""))
    assert by_text(odd_docs, result, "word_chars") == expected(odd_docs, lambda t: sum(len(w.decode()) for w in (t or "").encode().split()))


def test_cascade_keeps_what_no_rule_rejects_in_any_order(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(1, good, "a"), (2, "short", "b"), (3, "again and again " * 30, "c"), (4, good.replace(" ", "*** "), "d"), (5, None, "e"), (1, good, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    assert sorted(map(tuple, keep_good(docs).collect())) == [rows[0], rows[5]]
    assert keep_good(docs.where("false")).count() == 0


def test_rules_run_by_rejections_per_cost(spark):
    docs = spark.createDataFrame([(f"text {i}",) for i in range(300)], "text string")
    slow = Rule("slow", lambda t: sum(range(20_000)) > 0)
    fast, never = Rule("fast", lambda t: len(t.data) > 0), Rule("never", lambda t: False)
    assert [r.name for r in order_rules(docs, [never, slow, fast], fraction=1.0)] == ["fast", "slow", "never"]
    assert Text("a b").words == [b"a", b"b"]


def test_rules_are_ordered_by_what_earlier_rules_leave(spark):
    """Texts made up for the test: most begin with a, some of them and a few others end in b."""
    texts = ["a..."] * 60 + ["a..b"] * 50 + ["...b"] * 5 + ["...c"] * 20
    docs = spark.createDataFrame([(t,) for t in texts], "text string")

    def rule(name, rejects):
        return Rule(name, lambda t: sum(range(20_000)) > 0 and rejects(t.data))

    rules = [rule("b", lambda d: d.endswith(b"b")), rule("c", lambda d: d.endswith(b"c")), rule("a", lambda d: d.startswith(b"a"))]
    # Alone, b rejects more than c, but a leaves it few texts to reject.
    assert [r.name for r in order_rules(docs, rules, fraction=1.0)] == ["a", "c", "b"]


def test_later_rules_look_at_lines_and_letters(spark):
    """Texts made up for the test, long enough for the rules on words."""
    words = " ".join(f"word{i}" for i in range(20))
    lists, cut = ["\n".join(f"{mark} {i} {words}" for i in range(5)) for mark in ("-", "and")], "\n".join(f"{i} {words}..." for i in range(5))
    numbers = " ".join(str(i) for i in range(100, 200))
    texts = [lists[0], lists[1], cut, numbers, f"- {words} {numbers[:40]} {words} {words[:-1]}..."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = {i: not any(r.rejects(Text(t)) for r in RULES) for i, t in enumerate(texts)}
    assert {r.doc_id: r.kept for r in judge(docs).collect()} == expected
    assert [r.name for r in RULES[2:] for t in texts if r.rejects(Text(t))] == ["few letters", "cut lines", "bullets"]


def test_token_counts_match_the_library(odd_docs):
    content = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(content.decode())
    result = count_tokens(odd_docs, content)
    assert by_text(odd_docs, result, "n_tokens") == expected(odd_docs, lambda t: len(library.encode(t or "", add_special_tokens=False).ids))
    assert by_text(odd_docs, result, "n_bytes") == expected(odd_docs, lambda t: len((t or "").encode()))


def test_codec_matches_the_library_and_round_trips(odd_docs):
    content = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(content), special_tokens={})
    encoded = encode_documents(odd_docs, content)

    def ids(text):
        return np.array(library.encode_ordinary(text or ""), "<u4").tobytes()

    assert Counter((r.doc_id, bytes(r.ids)) for r in encoded.collect()) == expected(odd_docs, ids)
    decoded = decode_documents(encoded, content)
    assert Counter((r.doc_id, bytes(r.decoded)) for r in decoded.collect()) == expected(odd_docs, lambda t: (t or "").encode())


def test_part_of_a_document_is_decoded_by_its_offsets(spark):
    content = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = encode_documents(spark.createDataFrame([(1, "unbelievable things don't happen")], "doc_id long, text string"), content)
    parts = [bytes(decode_documents(encoded, content, first=a, last=b).first().decoded) for a, b in ((1, 3), (4, None), (9, 12))]
    assert parts == [b" things don", b" happen", b""]


def test_token_files_keep_order_offsets_and_ids(spark, odd_docs):
    content, path = tokenizer_file("byte_bpe_50k.json"), new_work_dir(spark, "token-test")
    library = Tokenizer.from_str(content.decode())
    write_token_files(odd_docs, content, path, end_id=2)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    assert all(r.ids_crc32 == zlib.crc32(bytes(r.ids)) for r in rows)

    def ids(text):
        return np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()

    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == expected(odd_docs, ids)


def test_different_words_are_told_apart():
    """Words of all lengths, of which many repeat and many differ in one byte only."""
    rng = np.random.default_rng(2)
    words = [bytes(rng.integers(0, 3, n % 70 + 1).astype(np.uint8)) for n in range(3000)] + [i.to_bytes(4, "big") for i in range(200_000)]
    words = [words[i] for i in rng.integers(0, len(words), 400_000)]
    starts = np.cumsum([0, *map(len, words[:-1])])
    first, which = different_words(b"".join(words), starts)
    assert [words[i] for i in first[which].tolist()] == words
    assert len(first) < 1.01 * len(set(words)) + sum(len(w) > 64 for w in words)


def test_token_files_with_a_trained_dictionary(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    content, path = tokenizer_file("byte_bpe_50k.json"), new_work_dir(spark, "token-test")
    write_token_files(docs, content, path, end_id=2)
    assert len(spark.read.parquet(f"{path}/dictionary").first().dictionary) > 1000
    rows = read_token_files(spark, path).collect()
    assert len(rows) == docs.count()


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    train, test = docs.where("doc_id % 5 != 0"), docs.where("doc_id % 5 = 0")
    model = train_language_model(train)
    joined = identify_languages(test, model).join(test.select("doc_id", "lang"), "doc_id")
    right, rows = joined.selectExpr("avg(int(lang_pred = lang))", "count(*)").first()
    assert rows == test.count() and right > 0.97
    mixed = " ".join(r.text for r in test.where("lang in ('de', 'fr') and length(text) between 1500 and 2500").dropDuplicates(["lang"]).collect())
    found = identify_languages(spark.createDataFrame([(1, mixed)], "doc_id long, text string"), model).first()
    assert sorted(found.languages) == ["de", "fr"] and 0.3 < found.score < 0.7


def test_languages_of_odd_texts(spark, odd_docs):
    labelled = spark.createDataFrame([("aaa bbb", "x"), ("ccc ddd", "y"), (None, "y"), ("eee", None)], "text string, lang string")
    model = train_language_model(labelled)
    rows = identify_languages(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    letters = expected(odd_docs, lambda t: any(map(str.isalpha, t or "")))
    assert Counter((r.doc_id, r.lang_pred != "und") for r in rows) == letters
    assert train_language_model(labelled.where("false")) is None
    assert identify_languages(odd_docs, None).where("lang_pred != 'und'").count() == 0


def test_a_very_long_text_is_scored_in_bounded_memory():
    """The text, 20 MB of made-up words, turns from one language to another midway."""
    data = [f" {t} ".encode() for t in ("abc abd " * 100, "xyz xyw " * 100)]
    counts = np.column_stack([sum(np.bincount(code, minlength=BUCKETS + 1) for code, _ in _trigrams([d])) for d in data])
    weights = np.log((counts + 0.5) / (counts + 0.5).sum(axis=0)).astype(np.float32)
    weights[BUCKETS] = 0
    text = "abc abd " * 1_250_000 + "xyz xyw " * 1_250_000
    tracemalloc.start()
    shares = LanguageModel(("a", "x"), weights).proportions([text, "abc abd"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(shares, [[0.5, 0.5], [1, 0]], atol=0.01)
    assert peak < 300_000_000


def test_digest_of_an_empty_document(spark):
    content = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    row = decode_documents(encode_documents(docs, content), content).selectExpr("sha2(decoded, 256) s").first()
    assert row.s == sha256(b"").hexdigest()
