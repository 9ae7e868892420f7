"""The pipeline's stages on odd rows: NULLs, repeated rows, empty and long texts, no rows."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from tallyho.sources.tables import read_table


def test_stages_keep_columns_and_only_drop_documents(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents").limit(120)
    columns = docs.schema
    # Rows made up for the test.
    odd = [(None, None, None, None, None), (-1, "", "en", "s", 0), (-2, None, "en", None, None), (-3, " \n ", None, "s", 3), (-4, "word " * 30_000, "en", "s", 150_000)]
    docs = docs.union(docs.limit(20)).union(spark.createDataFrame(odd + odd[:2], columns))
    docs = spark.createDataFrame(docs.collect(), columns)
    known = {r["doc_id"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, docs, odd_dir).collect(), columns)
        assert kept.count() <= docs.count() and {r["doc_id"] for r in kept.collect()} <= known, name
        assert stage(spark, docs.limit(0), odd_dir).count() == 0, name
        docs = kept
    assert docs.count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == {r["doc_id"] for r in docs.collect()}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 4096").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), odd_dir).count() == 0
