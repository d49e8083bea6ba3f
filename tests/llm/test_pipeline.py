"""The whole chain from documents to sequences."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages(spark):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(data_dir(folder) + "/documents.parquet")
        columns = docs.columns
        before = docs.count()
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.cut_lineage(stage(spark, docs, folder), "test-stage")
            assert docs.columns == columns and docs.count() > 0
            if name != "source mix":
                assert docs.count() <= before
            before = docs.count()
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert packed.where("piece = 0").count() == docs.count()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, ""), "test-stage")
    assert docs.count() == 0
