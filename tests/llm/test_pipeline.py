from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from trackwise.llm.common import fold_of
from trackwise.llm.quality_model import FOLDS, TEST_FOLD


def test_stages_pass_on_documents(spark, sf001, odd_docs, no_docs):
    names = odd_docs.columns
    for docs in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.written(stage(spark, docs, sf001), "stage")
            if name != "packing":
                assert docs.columns == names
        assert {"doc_id", "sequence_id", "offset"} <= set(docs.columns)


def test_quality_model_knows_bad_texts_that_the_rules_removed(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    held_out = docs.where(fold_of(F.col("doc_id"), FOLDS) == TEST_FOLD)
    kept = corpus_pipeline.apply_quality_model(spark, held_out, sf001)
    share = {r.quality: r.kept / r.all for r in held_out.join(labels, "doc_id")
             .join(kept.select("doc_id", F.lit(1).alias("stays")), "doc_id", "left")
             .groupBy("quality").agg(F.count("stays").alias("kept"), F.count("*").alias("all"))
             .collect()}
    assert share[0] < 0.2 and share[1] > 0.95
