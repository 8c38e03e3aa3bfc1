"""Quality and toxicity scores: accuracy on held-out labels, and odd rows."""

from __future__ import annotations

import os

import pytest

from ledgerflow.llm.quality import document_quality, quality_scores
from ledgerflow.llm.toxicity import document_toxicity, toxicity_scores


@pytest.mark.parametrize("job, label, least", [(document_quality, "quality", 0.9), (document_toxicity, "toxic", 0.8)])
def test_held_out_accuracy(spark, job, label, least):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    scores = job(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores.join(labels, "doc_id").where("held_out").select("predicted", "score", label).collect()
    assert len(rows) > 1000 and all(0 <= r["score"] <= 1 for r in rows)
    hits = [[r["predicted"] for r in rows if r[label] == k] for k in (0, 1)]
    recall = [1 - sum(hits[0]) / len(hits[0]), sum(hits[1]) / len(hits[1])]
    assert sum(recall) / 2 > least
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


@pytest.mark.parametrize("job, label", [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_odd_rows(spark, job, label):
    texts = [None, "", " \n", "word", "a plain sentence of some words.", "AAA !!! ### " * 4000, "x" * 50_000]
    docs = spark.createDataFrame([(i % 6, t, 0.5) for i, t in enumerate(texts * 5)], "doc_id long, text string, score double")
    labels = lambda values: spark.createDataFrame(values, f"doc_id long, {label} int")
    for given in ([(0, 1), (3, 0), (4, 1), (5, 0), (2, None), (1, 9)], [(3, 1)], []):
        rows = job(docs, labels(given)).collect()
        assert len(rows) == len(texts) * 5 and all(0 <= r["score"] <= 1 for r in rows)
    assert job(docs.limit(0), labels([(0, 1)])).count() == 0
