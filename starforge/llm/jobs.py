"""Runnable corpus jobs: each takes a session and the folder holding the
``documents`` and ``benchmark`` tables and returns a DataFrame with one row
per document, unless it says otherwise.

Tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names, read once by the caller's process and sent to tasks.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.codec import decode_documents, encode_documents
from starforge.llm.components import saved
from starforge.llm.contamination import find_items
from starforge.llm.language import identify_languages, train_language_model
from starforge.llm.licenses import scan_licenses
from starforge.llm.quality import judge
from starforge.llm.repeats import cut_repeats
from starforge.llm.shards import shard_documents
from starforge.llm.simhash import group_near_copies
from starforge.llm.token_counts import count_tokens
from starforge.llm.token_files import read_token_files, write_token_files
from starforge.llm.vector_codes import codebook_digest, encode_vectors
from starforge.session import new_work_dir
from starforge.sources.tables import table_path

CONTEXT_TOKENS = 2048


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table."""
    return spark.read.parquet(table_path(source_dir, "documents"))


def tokenizer_file(name: str) -> bytes:
    """The content of a file in the tokenizer folder."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word measures and the quality verdict of every document."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judge(documents(spark, source_dir)).select("doc_id", *measures, "base_failed", "kept")


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document.

    One document in five, chosen by the checksum of its id, is held out: its
    label is never read, so accuracy on these rows is that on new texts.
    """
    docs = documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")


def token_count_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = count_tokens(documents(spark, source_dir), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def codec_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(documents(spark, source_dir), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document to token files, each followed by id 2, and read back
    its place, length and checksum."""
    path = new_work_dir(spark, "token-files")
    write_token_files(documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"), path, end_id=2)
    return read_token_files(spark, path).drop("ids")


def near_copy_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near-copies."""
    groups = group_near_copies(documents(spark, source_dir), words=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every document loses when passages of 200 bytes that stand elsewhere are cut."""
    cut = cut_repeats(documents(spark, source_dir), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents: one row per document and item."""
    items = spark.read.parquet(table_path(source_dir, "benchmark"))
    found = find_items(documents(spark, source_dir), items)
    return found.select(F.col("document").alias("doc_id"), F.col("item").alias("item_id"), "containment")


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(documents(spark, source_dir))


def vector_code_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every embedding, how far it is off, and that summed over its label."""
    coded, books = encode_vectors(spark.read.parquet(table_path(source_dir, "embeddings")))
    rows = saved(coded.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    # One row for each label: a label that very many rows share is summed before the join.
    sums = rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = rows.join(sums, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def shard_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and place of every document, in sixteen shards of nearly equal bytes."""
    text = F.col("document.text")
    return shard_documents(documents(spark, source_dir), shards=16).select(
        "document.doc_id", "size", F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
