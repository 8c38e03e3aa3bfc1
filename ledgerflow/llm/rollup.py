"""Token totals by source, language and tokenizer version, kept up to date by signed changes."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import map_texts
from ledgerflow.llm.tokens import encode_whole, rank_path
from ledgerflow.session import new_run_root
from ledgerflow.sources.storage import TableStore
from ledgerflow.sources.tables import read_feed

KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, ranks: str) -> DataFrame:
    """Count the tokens of every whole text under the vocabulary in the file ``ranks``.

    Returns ``doc_id``, ``source``, ``lang``, ``tokenizer`` (the file's name without its
    ending) and ``n_tokens``, one row per input row; a null text has no tokens.
    """
    version = os.path.splitext(os.path.basename(ranks))[0]

    def work(batch, texts):
        counts = pa.array([len(encode_whole(ranks, t.as_py())) if t.is_valid else 0 for t in texts], pa.int64())
        keep = [batch.column(i) for i in range(3)]
        yield pa.RecordBatch.from_arrays([*keep, counts], ["doc_id", "source", "lang", "n_tokens"])

    counted = map_texts(docs.select("doc_id", "source", "lang", "text"), work,
                        "doc_id bigint, source string, lang string, n_tokens bigint")
    return counted.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens")


def inserts(counts: DataFrame) -> DataFrame:
    """Counted documents as additions to the totals."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("docs"), F.col("n_tokens").alias("tokens"))


def deletes(counts: DataFrame) -> DataFrame:
    """Counted documents as removals from the totals."""
    return counts.select(*KEYS, F.lit(-1).cast("long").alias("docs"), (-F.col("n_tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Replace the counts of some documents; source, language and tokenizer may change too."""
    return deletes(before).unionByName(inserts(after))


class TokenRollup:
    """Additive totals in the folder ``root``: one small folder of summed changes per batch.

    A batch id is committed once, with or without changes.  Committing it again, after a failure
    or by a retried job, changes nothing, because a batch counts only when its write is complete.
    Changes may come in any order; a key whose documents are all gone leaves the totals.
    """

    SCHEMA = "source string, lang string, tokenizer string, docs bigint, tokens bigint"

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def batches(self) -> list[int]:
        """The committed batches."""
        return self.store.versions("token_changes")

    def commit(self, batch: int, changes: DataFrame) -> bool:
        """Add the signed rows ``changes`` as batch ``batch``; false if it was there before."""
        if int(batch) in self.batches():
            return False
        summed = changes.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        self.store.write_version("token_changes", summed, batch)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version; nulls are keys."""
        folders = [self.store.version_path("token_changes", batch) for batch in self.batches()]
        reader = self.store.spark.read.schema(self.SCHEMA)
        changes = reader.parquet(*folders) if folders else self.store.spark.createDataFrame([], self.SCHEMA)
        return (changes.groupBy(*KEYS).agg(F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
                .where((F.col("n_docs") != 0) | (F.col("n_tokens") != 0)))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals after committing every document to a new rollup."""
    rollup = TokenRollup(spark, new_run_root(spark, "token-rollup"))
    rollup.commit(0, inserts(count_tokens(read_feed(spark, tables_dir, "documents"), rank_path())))
    return rollup.totals()
