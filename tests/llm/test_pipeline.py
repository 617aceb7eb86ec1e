"""The pipeline's stages: what they keep, and the columns they return."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basalt.sources.tables import load


def test_stages_keep_columns_and_drop_documents(spark, tables):
    docs = load(spark, tables, "documents").withColumn("grade", F.lit("x")).withColumn("n_lines", F.lit(1)).withColumn("found_id", F.lit(2))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        ids = [r[0] for r in kept.select("doc_id").collect()]
        assert 0 < len(ids) <= before, name
        if name in ("near_duplicates", "decontamination"):
            assert len(ids) < before, name


def test_run_returns_each_kept_document_once(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = corpus_pipeline.run(spark, root)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
    assert 0 < found.count() == found.select("doc_id").distinct().count()
    assert found.where("n_tokens != size(ids)").count() == 0


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, stage):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert stage(spark, load(spark, root, "documents").limit(0), root).count() == 0
