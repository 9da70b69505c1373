"""Held-out accuracy of the classifiers, and the whole pipeline on odd rows."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import functions as F

from feedwork.llm import jobs, quality, toxicity

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
import corpus_pipeline


@pytest.mark.parametrize(("job", "label", "least"), [
    (jobs.toxicity_scores, "toxic", (0.98, 0.85)), (jobs.quality_scores, "quality", (0.9, 0.98))])
def test_held_out_documents_are_told_apart(spark, data_dir, job, label, least):
    """At least these shares of label 0 and of label 1, with about 3000 texts to learn from."""
    base = os.path.join(data_dir, "sf0.1")
    rows = job(spark, base)
    assert rows.count() == spark.read.parquet(os.path.join(base, "documents.parquet")).count()
    held = rows.where("held_out").join(spark.read.parquet(os.path.join(base, "labels.parquet")), "doc_id")
    for value in (0, 1):
        right = held.where(F.col(label) == value).agg(F.avg((F.col("predicted") == value).cast("int"))).first()[0]
        assert right >= least[value]


def test_scores_without_labels(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    scores = [r[0] for r in odd_docs.select(toxicity.toxicity(odd_docs, labels)).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s < 0.5 for s in scores)
    assert no_docs.select(toxicity.toxicity(no_docs, labels)).collect() == []


def test_odd_documents_beside_labels(odd_docs, spark):
    """Null, empty and very long texts are scored, and columns may be named like those the training uses."""
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(1, 14)], "doc_id bigint, quality int, toxic int")
    docs = odd_docs.withColumns({"labelled_id": F.lit(1), "label": F.lit(2), "turn": F.lit(3)})
    for score in (toxicity.toxicity(docs, labels), quality.quality(docs, labels)):
        scores = [r[0] for r in docs.select(score).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)


def test_pipeline_stages_on_odd_and_empty_tables(odd_docs, no_docs, spark, tmp_path):
    spark.createDataFrame([(1, 1, 0), (2, 1, 1)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    extra = odd_docs.withColumns({"kept": F.lit("x"), "score": F.lit(1), "size": F.lit(2), "doc": F.lit(3)})
    for docs in (extra, no_docs):
        columns = docs.columns
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, str(tmp_path))
            if name != "packing":
                assert docs.columns == columns
        assert docs.isEmpty() == (columns == no_docs.columns)
