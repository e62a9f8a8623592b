"""The stages in order over labelled and odd documents."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from llm.stages import documents, settle


def test_stages_keep_columns_and_clean_documents(spark, sf_small):
    docs = documents(spark, sf_small)
    columns, labels = docs.schema.names, spark.read.parquet(f"{sf_small}/labels.parquet")
    for name, stage in STAGES[:-1]:
        before, docs = docs, settle(stage(spark, docs, sf_small), "stage")
        assert docs.schema.names == columns and docs.count() == docs.select("doc_id").distinct().count()
        if name.startswith("quality"):
            good = before.join(labels.where("quality = 1 AND toxic = 0"), "doc_id", "left_semi")
            assert good.join(docs, "doc_id", "left_anti").count() <= 0.05 * good.count()
    packed = STAGES[-1][1](spark, docs, sf_small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_rows(spark, corpus, empty, sf_small):
    for _, stage in STAGES:
        assert stage(spark, empty, sf_small).count() == 0
        stage(spark, corpus, sf_small).collect()


def test_run(spark, sf_tiny):
    assert run(spark, sf_tiny).count() > 0
