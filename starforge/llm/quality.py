"""Quality rules applied as a short-circuit cascade.

Each rule rejects a text or lets it pass. What a rule costs and how much it
rejects is measured on a small sample; the rules then run in the order of
rejections per second, and a text leaves the cascade at its first rejection.
Rules share measures, such as the list of words, so what a rule costs and
rejects is reckoned for the texts and measures that earlier rules leave.
The order changes only the time taken: a text is kept if no rule rejects it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StructField, StructType

from starforge.llm.batches import column, per_text, slices

SYMBOLS = b"#*$%&|<>"
LETTERED = re.compile(rb"[A-Za-z\x80-\xFF][^\x20\x09-\x0D]*")
MEASURES = ("words", "word_chars", "symbols", "repeated_lines", "repeated_words")


class Text:
    """A text with its measures, each computed when a rule first asks for it.

    Words are runs without ASCII white space.
    """

    def __init__(self, text: str | None) -> None:
        self.data = (text or "").encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode())

    @cached_property
    def symbols(self) -> int:
        return len(self.data) - len(self.data.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.data.split(b"\n") if line and not line.isspace()]

    @cached_property
    def repeated_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def lettered_words(self) -> int:
        """Words with a letter; every character beyond ASCII counts as one."""
        return len(LETTERED.findall(self.data))

    @cached_property
    def cut_lines(self) -> int:
        """Lines that end in an ellipsis."""
        return sum(line.rstrip().endswith((b"...", "\u2026".encode())) for line in self.lines)

    @cached_property
    def bullets(self) -> int:
        """Lines that begin with a bullet or a dash."""
        return sum(line.lstrip().startswith((b"- ", b"* ", "\u2022".encode())) for line in self.lines)

    @cached_property
    def repeated_words(self) -> int:
        """Words inside a window of three words that the text holds twice or more."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        counts, total, reached = Counter(windows), 0, 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                total += i + 3 - max(i, reached)
                reached = i + 3
        return total


@dataclass(frozen=True)
class Rule:
    """A named test that says whether a text is rejected."""

    name: str
    rejects: Callable[[Text], bool]


BASE_RULES = (
    Rule("few words", lambda t: len(t.words) < 50),
    Rule("repeated words", lambda t: 100 * t.repeated_words > 50 * len(t.words)),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 10 * t.symbols > len(t.words)),
    Rule("repeated lines", lambda t: 2 * t.repeated_lines > len(t.lines)),
    Rule("word length", lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words)),
    Rule("few letters", lambda t: 10 * t.lettered_words < 7 * len(t.words)),
    Rule("cut lines", lambda t: t.cut_lines > 2 and 10 * t.cut_lines > 3 * len(t.lines)),
    Rule("bullets", lambda t: t.bullets > 2 and 10 * t.bullets > 9 * len(t.lines)),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    text_col: str = "text",
    fraction: float = 0.1,
    sample_rows: int = 500,
    known: Sequence[str] = (),
) -> list[Rule]:
    """The rules by rejections per second of work, measured on a sample.

    The first rule is the best for all texts, the next one the best for the
    texts that the first lets pass, and so on. Measures named in ``known`` are
    there anyway and cost nothing. Tasks measure the sampled texts; at most
    ``sample_rows`` rows of numbers come back, from as few partitions as hold
    them. Without rows the given order stays.
    """

    def seconds(rule: Rule, text: Text) -> float:
        began = perf_counter()
        rule.rejects(text)
        return perf_counter() - began

    def measure(batches):
        for batch in batches:
            rows = []
            for value in batch.column(0).to_pylist():
                fresh = Text(value)
                for name in known:
                    getattr(fresh, name)
                costs = [seconds(rule, copy(fresh)) for rule in rules]
                for first in rules:
                    after = copy(fresh)
                    first.rejects(after)
                    costs += [seconds(rule, copy(after)) for rule in rules]
                rows.append([float(rule.rejects(fresh)) for rule in rules] + costs)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["measures"])

    schema = StructType([StructField("measures", ArrayType(DoubleType()))])
    sample = docs.select(column(text_col)).sample(fraction, seed=1).mapInArrow(measure, schema).take(sample_rows)
    if not sample or not rules:
        return list(rules)
    # Per text: whether each rule rejects it, then each rule's cost alone and after each other rule.
    values = np.array([row.measures for row in sample]).reshape(len(sample), -1, len(rules))
    rejected, costs = values[:, 0] > 0, values[:, 1:]
    passed, order = np.ones(len(sample), bool), []
    while len(order) < len(rules):
        cost = costs[:, [0, *(i + 1 for i in order)]].min(axis=1)

        def gain(i: int) -> tuple[float, float]:
            return tuple(rejected[texts, i].sum() / max(cost[texts, i].sum(), 1e-9) for texts in (passed, slice(None)))

        order.append(max((i for i in range(len(rules)) if i not in order), key=gain))
        passed &= ~rejected[:, order[-1]]
    return [rules[i] for i in order]


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with all their columns.

    A null text counts as empty. Repeated rows are judged alike. Columns may have
    any names.
    """
    ordered = order_rules(docs, rules, text_col)
    index = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            for part in slices(batch, index):
                texts = map(Text, part.column(index).to_pylist())
                yield part.filter(pa.array([not any(r.rejects(t) for r in ordered) for t in texts], pa.bool_()))

    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)


def judge(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word measures of every text, and whether the cascade keeps it.

    Returns the id column, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (a rule
    of ``BASE_RULES`` rejects it) and ``kept``, one row per input row. A null
    or empty text has no words and is rejected by the base rules. The measures are
    taken of every text, so the cascade orders only the work that goes beyond them.
    """
    base = {rule.name for rule in BASE_RULES}
    more = order_rules(docs, [rule for rule in rules if rule.name not in base], text_col, known=MEASURES)

    def start():
        def columns(texts: list[str | None]) -> list[pa.Array]:
            rows = []
            for text in map(Text, texts):
                failed = any(rule.rejects(text) for rule in BASE_RULES)
                rows.append((
                    len(text.words), text.word_chars, text.symbols, text.repeated_lines, text.repeated_words,
                    failed, not failed and not any(rule.rejects(text) for rule in more),
                ))
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
            return [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]

        return columns

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = [StructField(n, LongType()) for n in names] + [StructField(n, BooleanType()) for n in ("base_failed", "kept")]
    return per_text(docs, id_col, text_col, fields, start)
