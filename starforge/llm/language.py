"""Language identification that allows for texts in several languages.

A text is cut into short blocks. Byte trigram counts of labelled texts give
each block a likelihood under every language, and expectation-maximisation
estimates in what proportions the languages share the blocks. How many
languages a text has is chosen by the likelihood less a penalty per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from starforge.llm.batches import column, per_text, slices

BUCKETS = 1 << 14
BLOCK = 64
PART = 1 << 13
UNKNOWN = "und"


def _prepared(texts: list[str]) -> list[bytes]:
    """The texts in lower case between spaces."""
    return [f" {t.lower()} ".encode() for t in texts]


def _trigrams(data: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bucket of the trigram at each byte, and where each block begins.

    The last two bytes of a text begin no trigram and get the bucket after the
    last. Each text is cut into blocks of its own. They come ``PART`` at a time,
    so that a very long text needs little more memory than its bytes.
    """
    sizes = np.array([len(d) for d in data], np.int64)
    ends = np.cumsum(sizes)
    blocks = _block_counts(sizes)
    within = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    begins = np.repeat(ends - sizes, blocks) + within * BLOCK
    joined = np.frombuffer(b"".join([*data, b"  "]), np.uint8)
    for i in range(0, len(begins), PART):
        start, stop = begins[i], begins[i + PART] if i + PART < len(begins) else ends[-1]
        code = joined[start : stop + 2].astype(np.uint32)
        code = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(0x9E3779B1) >> np.uint32(18)
        for last in (ends - 1, ends - 2):
            code[last[(last >= start) & (last < stop)] - start] = BUCKETS
        yield code, begins[i : i + PART] - start


def _block_counts(sizes: np.ndarray) -> np.ndarray:
    return -(-sizes // BLOCK)


@dataclass(frozen=True)
class LanguageModel:
    """Language names and the log-probability of each trigram bucket in each."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def proportions(self, texts: list[str], penalty: float = 2.0) -> np.ndarray:
        """Each text's share of every language (rows sum to 1)."""
        data = _prepared(texts)
        blocks = _block_counts(np.array([len(d) for d in data]))
        owner = np.repeat(np.arange(len(texts)), blocks)
        first = np.concatenate(([0], np.cumsum(blocks)[:-1]))
        parts = [np.add.reduceat(self.weights[code], at, axis=0, dtype=np.float64) for code, at in _trigrams(data)]
        scores = np.concatenate(parts)
        top = scores.max(axis=1, keepdims=True)
        likelihood = np.exp(np.maximum(scores - top, -300))

        def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            share = allowed / allowed.sum(axis=1, keepdims=True)
            for _ in range(25):
                joint = likelihood * share[owner]
                total = joint.sum(axis=1, keepdims=True)
                before, share = share, np.add.reduceat(joint / total, first, axis=0) / blocks[:, None]
                if np.abs(share - before).max() < 1e-3:
                    break
            return share, np.add.reduceat(np.log((likelihood * share[owner]).sum(axis=1)), first)

        every = np.ones((len(texts), len(self.languages)))
        order = np.argsort(-fit(every)[0], axis=1, kind="stable")
        rank = np.argsort(order, axis=1, kind="stable")
        best, chosen = np.full(len(texts), -np.inf), every
        for count in range(1, len(self.languages) + 1):
            share, fitted = fit((rank < count).astype(float))
            fitted -= penalty * count * np.log(blocks + 1)
            better = fitted > best
            if not better.any():
                break
            chosen, best = np.where(better[:, None], share, chosen), np.maximum(fitted, best)
        return chosen


def train_language_model(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", texts_per_language: int = 5000
) -> LanguageModel | None:
    """Count trigrams in about ``texts_per_language`` whole texts of each label.

    Languages with fewer texts use all of theirs. Rows with a null text or
    label are left out; without any row there is no model. Tasks return sums,
    so what reaches the driver is bounded by the number of languages.
    """
    labelled = docs.select(column(lang_col).alias("lang"), column(text_col).alias("text")).dropna()
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    chosen = labelled.sampleBy("lang", {name: min(1.0, texts_per_language / n) for name, n in sizes.items()}, seed=1)

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, 1):
                names, texts = part.column(0).to_pylist(), part.column(1).to_pylist()
                for name in set(names):
                    for code, _ in _trigrams(_prepared([t for n, t in zip(names, texts) if n == name])):
                        sums[name] = sums.get(name, 0) + np.bincount(code, minlength=BUCKETS + 1)[:BUCKETS]
        for name, values in sums.items():
            used = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(values[used], pa.int64())],
                ["lang", "bucket", "n"],
            )

    schema = StructType([StructField("lang", StringType()), StructField("bucket", LongType()), StructField("n", LongType())])
    summed = chosen.mapInArrow(count, schema).groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    counts = {name: np.zeros(BUCKETS) for name in sorted(sizes)}
    for row in summed.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("n")).collect():
        for bucket, n in row.n:
            counts[row.lang][bucket] = n
    table = np.column_stack(list(counts.values())) + 0.5
    weights = np.vstack([np.log(table / table.sum(axis=0)), np.zeros(table.shape[1])])
    return LanguageModel(tuple(counts), weights.astype(np.float32))


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The languages of every whole text.

    Returns the id column, ``lang_pred`` (the language with the largest
    share), ``score`` (that share), ``languages`` and ``shares`` (all chosen
    languages, largest first), one row per input row. A null text, a text
    without a letter, and every text if there is no model get ``und``, score 0
    and empty lists.
    """

    def start():
        def columns(texts: list[str | None]) -> list[pa.Array]:
            rows = [(UNKNOWN, 0.0, [], [])] * len(texts)
            known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model else []
            if known:
                for i, share in zip(known, model.proportions([texts[i] for i in known])):
                    order = [j for j in np.argsort(-share, kind="stable") if share[j] > 0]
                    names, values = [model.languages[j] for j in order], [float(share[j]) for j in order]
                    rows[i] = names[0], min(values[0], 1.0), names, values
            kinds = [pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64())]
            return [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]

        return columns

    fields = [
        StructField("lang_pred", StringType()), StructField("score", DoubleType()),
        StructField("languages", ArrayType(StringType())), StructField("shares", ArrayType(DoubleType())),
    ]
    return per_text(docs, id_col, text_col, fields, start)
