"""Prepare a text corpus for training: good, harmless, distinct, untainted documents, packed.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, tables_dir)`` and returns a
DataFrame; ``docs`` is what the step before it kept.  All but the last return the columns of
``documents``.  Labels and benchmark passages come from the tables in ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import drop_contaminated
from ledgerflow.llm.neardup import drop_near_duplicates
from ledgerflow.llm.packing import pieces_of
from ledgerflow.llm.quality import held_out, quality_scores
from ledgerflow.llm.storage import saved
from ledgerflow.llm.toxicity import THRESHOLD, toxicity_scores
from ledgerflow.sources.tables import read_feed


def _without(docs: DataFrame, scores: DataFrame, rejected: Column) -> DataFrame:
    """The rows of ``docs`` whose score isn't a rejected one; rows without an id stay."""
    return docs.join(scores.where(rejected).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the documents that the quality rules score under one half."""
    labels = read_feed(spark, tables_dir, "labels").where(~held_out())
    return _without(docs, quality_scores(docs, labels), F.col("score") < 0.5)


def keep_harmless(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the documents that score as toxic."""
    labels = read_feed(spark, tables_dir, "labels").where(~held_out())
    return _without(docs, toxicity_scores(docs, labels), F.col("score") >= THRESHOLD)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_untainted(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove the documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_feed(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pieces_of(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_untainted),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each to the written result of the one before."""
    docs = read_feed(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
