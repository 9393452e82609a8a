"""From raw documents to training tokens, in five stages.

Each stage takes the table that the one before wrote and returns the
documents it keeps, with the columns of the first table; the last returns
token ids.

A null or empty text has too few words for the quality rules, so it goes in the
first stage. Of repeated rows one stays. Missing ids and columns of any name do
no harm, and an empty table gives an empty result.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.batches import column
from starforge.llm.codec import decode_documents, encode_documents
from starforge.llm.components import briefly_saved, saved
from starforge.llm.contamination import without_items
from starforge.llm.jobs import documents, tokenizer_file
from starforge.llm.quality import keep_good
from starforge.llm.repeats import without_repeats
from starforge.llm.simhash import group_near_copies
from starforge.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints are close.

    Rows are numbered first, so repeated and missing ids do no harm; the row
    with the lowest number stays.
    """
    numbered = saved(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    groups = group_near_copies(numbered, words=4, distance=4, id_col="__row")
    return numbered.join(groups.where("__row = component_id").select("__row"), "__row", "left_semi").select(*map(column, docs.columns))


def repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that stand elsewhere too.

    Every copy is cut, the first one as well, so such a passage leaves the corpus.
    """
    cut = without_repeats(docs, length=200)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*map(column, docs.columns))


def benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_items(docs, spark.read.parquet(table_path(source_dir, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(docs, ranks), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return decoded.select("doc_id", n_tokens, "ids", "piece_ends", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("repeated passages", repeated_passages),
    ("benchmark items", benchmark_items),
    ("tokens", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The result of all stages on the ``documents`` table, each written and read again.

    What a stage wrote is deleted once the next one is written.
    """
    docs, before = documents(spark, source_dir), ExitStack()
    *stages, (last_name, last) = STAGES
    for name, stage in stages:
        written = ExitStack()
        docs = written.enter_context(briefly_saved(stage(spark, docs, source_dir), name.replace(" ", "-")))
        before.close()
        before = written
    with before:
        return saved(last(spark, docs, source_dir), last_name)
