"""The whole pipeline on a small table, with odd rows."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql import functions as F

import corpus_pipeline
from starforge.session import checkpoint_root


def test_stages_keep_clean_documents_once(spark, tmp_path, sf_dir):
    source = spark.read.parquet(f"{sf_dir}/documents.parquet")
    # Words of the table's own language; the item and the other rows are made up for the test.
    clean = source.where("lang = 'en' and n_chars between 1500 and 1900 and not text rlike '[#*$%&|<>]'").limit(5).collect()
    item = "one benchmark question that nobody should train on because it is a test"
    rows = [tuple(r) for r in clean] + [tuple(clean[0]), (None, None, None, None, None), (-1, "short", "en", "s", 5), (-2, "", None, None, 0)]
    rows += [(-3, clean[1].text[::-1] + " " + item, "en", "s", 9)]
    docs = spark.createDataFrame(rows, source.schema).withColumns({"spans": F.lit(1), "a.b": F.lit("x")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in result) == sorted((r.doc_id, r.text) for r in clean)
    assert all(r.n_tokens == len(r.ids) // 4 for r in result)
    left = {path.name.rsplit("-", 1)[0] for path in Path(unquote(urlparse(checkpoint_root(spark)).path), "runs").iterdir()}
    assert "tokens" in left and not left & {"quality-rules", "near-copies", "repeated-passages", "benchmark-items"}

    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
