"""Token counts of documents under a word-level byte-pair vocabulary."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from starforge.llm.batches import per_text
from starforge.llm.merging import REMEMBERED, Merger, merger_from_json

# Runs without Unicode white space; the vocabulary's pattern never crosses it.
_CHUNK = regex.compile(r"[^\p{White_Space}]+")
# Capitals that the vocabulary's lower case knows, but older Unicode tables don't, and the sigma, whose
# lower case would depend on its place in the word.
_LOWER = (("Σ", "σ"), ("\ua7cb", "\u0264"), ("\ua7dc", "\u019b"))
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _lower_case(text: str) -> str:
    for capital, small in _LOWER:
        text = text.replace(capital, small)
    return text.lower()


class WordCounter:
    """Counts tokens of white-space separated chunks, remembering the results."""

    def __init__(self, tokenizer: bytes) -> None:
        self.merger, specials = merger_from_json(tokenizer)
        self.special_texts = tuple(specials)
        self.specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None
        self.known: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> list[int]:
        counts, parts = [0] * len(texts), texts
        if self.specials and any(s in t for s in self.special_texts for t in texts):
            found = [self.specials.subn("\n", t) for t in texts]
            parts, counts = [t for t, _ in found], [n for _, n in found]
        chunks = [_CHUNK.findall(t) for t in parts]
        missing = set().union(*chunks).difference(self.known)
        if len(self.known) + len(missing) > REMEMBERED:
            self.known.clear()
            missing = set().union(*chunks)
        self._learn(self.merger, list(missing))
        look = self.known.__getitem__
        return [n + sum(map(look, c)) for n, c in zip(counts, chunks)]

    def _learn(self, merger: Merger, chunks: list[str]) -> None:
        words = [_WORD.findall(_lower_case(unicodedata.normalize("NFC", c))) for c in chunks]
        different = list(set().union(*words))
        size = dict(zip(different, merger.count([w.encode() for w in different])))
        self.known.update((c, sum([size[w] for w in ws])) for c, ws in zip(chunks, words))


_counters: dict[bytes, WordCounter] = {}


def count_tokens(docs: DataFrame, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text by the content of a ``tokenizer.json``.

    The vocabulary must normalise to NFC and lower case, drop white space and
    split words by the pattern of this module. Special tokens written in a
    text count as one token each; none are added. Words are merged in batches
    of ragged arrays, each word's lowest-rank pair in every round, and the
    symbols left are counted.

    Returns the id column, ``n_bytes`` and ``n_tokens`` for every input row;
    both are 0 for a null or empty text.
    """

    def start():
        if tokenizer not in _counters:
            _counters.clear()
            _counters[tokenizer] = WordCounter(tokenizer)
        counter = _counters[tokenizer]

        def columns(texts: list[str | None]) -> list[pa.Array]:
            whole = [t or "" for t in texts]
            return [pa.array([len(t.encode()) for t in whole], pa.int64()), pa.array(counter(whole), pa.int64())]

        return columns

    return per_text(docs, id_col, text_col, [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())], start)
