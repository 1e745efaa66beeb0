"""The corpus pipeline on documents with columns of its caller's own."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import new_root, write_table

CLASHING = ["last", "pieces", "_removed", "score", "row", "version", "turn", "dropped"]


def test_columns_of_the_caller_do_not_clash(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    expected = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        expected = corpus_pipeline.stored(stage(spark, expected, ""), "expected")
    found = docs.select("*", *(F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in CLASHING))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = corpus_pipeline.stored(stage(spark, found, ""), "found")
    assert found.columns == [*docs.columns, *CLASHING]
    assert sorted(map(str, found.select(docs.columns).collect())) == sorted(map(str, expected.collect()))
    assert found.where(" or ".join(f"{c} <> concat('{c}', doc_id)" for c in CLASHING)).count() == 0


def test_no_documents(spark):
    root = new_root()
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    write_table(docs.where("false"), root, "documents")
    assert corpus_pipeline.run(spark, root).collect() == []
