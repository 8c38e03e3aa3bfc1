"""The corpus pipeline as a whole: every stage's decisions hold in the packed result."""

from __future__ import annotations

import corpus_pipeline
from ledgerflow.llm.decontamination import benchmark_leaks
from ledgerflow.llm.neardup import duplicate_classes


def test_stages(spark, tables_dir):
    docs = source = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, tables_dir), name)
        assert docs.columns == source.columns
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    sizes = [source.count(), *map(len, kept.values())]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] / 2
    classes = [r["class_id"] for r in duplicate_classes(docs).collect()]
    assert len(classes) == len(set(classes))
    assert not kept["decontamination"] & {r["doc_id"] for r in benchmark_leaks(spark, tables_dir).collect()}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tables_dir)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == kept["decontamination"]
