"""Importance resampling: draw the documents that look most like a target corpus.

Texts are compared by their words and word pairs.  Each such feature falls into one of a fixed
number of buckets; a bucket's gain is the logarithm of how much likelier it is in the target than
in the corpus.  Documents are drawn without replacement with probabilities that grow with their
mean gain, by adding Gumbel noise that depends on the key and a seed alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.ranking import ranked
from ledgerflow.llm.storage import saved
from ledgerflow.llm.text import coded_words, map_texts, text_slices
from ledgerflow.sources.tables import read_feed

BUCKETS = 10_000
LEAST_WORDS = 20
# Everything in ASCII except digits and letters, once capitals are lowered.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def feature_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of every text, and the document and bucket of every word and word pair.

    Words are coded by a dictionary, so a pair is two neighbouring codes, and only distinct words
    and pairs are spelled out and hashed.
    """
    doc, code, names = coded_words(texts, BETWEEN_WORDS)

    def hashed(spelled: pa.Array) -> np.ndarray:
        return np.fromiter(map(crc32, spelled.cast(pa.binary()).to_pylist()), np.int64, len(spelled)) % buckets

    inside = doc[1:] == doc[:-1]
    pairs = pa.array((code[:-1] * len(names) + code[1:])[inside]).dictionary_encode()
    distinct = pairs.dictionary.to_numpy()
    spelled = pc.binary_join_element_wise(names.take(pa.array(distinct // max(len(names), 1))),
                                          names.take(pa.array(distinct % max(len(names), 1))), " ")
    return (np.bincount(doc, minlength=len(texts)), np.concatenate([doc, doc[1:][inside]]),
            np.concatenate([hashed(names)[code], hashed(spelled)[pairs.indices.to_numpy()]]))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """How many features of all whole texts fall in each ``bucket``: ``n``, where not 0."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                total += np.bincount(feature_buckets(texts, buckets)[2], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counted = docs.select("text").mapInArrow(work, "bucket bigint, n bigint")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """The gain of every bucket in thousandths, rounded down.  Counts are smoothed by one each.
    Only one number per bucket reaches the driver."""
    def counts(df: DataFrame) -> list[int]:
        held = {r["bucket"]: r["n"] for r in bucket_counts(df, buckets).collect()}
        return [held.get(b, 0) for b in range(buckets)]

    ours, theirs = counts(corpus), counts(target)
    all_ours, all_theirs = sum(ours) + buckets, sum(theirs) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * all_ours / ((s + 1) * all_theirs)))
                     for s, t in zip(ours, theirs)], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words``, ``n_features`` and ``weight`` of every row: the mean gain of its
    features, rounded down, or 0 without any."""
    def work(batch, column):
        done = 0
        for texts in text_slices(column):
            n_words, doc, bucket = feature_buckets(texts, len(gains))
            order = np.argsort(doc, kind="stable")
            n = np.bincount(doc, minlength=len(texts))
            summed = np.zeros(len(texts), np.int64)
            if len(doc):
                summed[n > 0] = np.add.reduceat(gains[bucket[order]], (np.cumsum(n) - n)[n > 0])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(done, len(texts)), pa.array(n_words, pa.int64()), pa.array(n, pa.int64()),
                 pa.array(summed // np.maximum(n, 1))], [key, "n_words", "n_features", "weight"])
            done += len(texts)

    kind = docs.schema[key].dataType.simpleString()
    return map_texts(docs.select(key, "text"), work,
                     f"`{key}` {kind}, n_words bigint, n_features bigint, weight bigint")


def gumbel(key: str, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, from a hash of the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, key: str = "doc_id", seed: int = 7,
             least_words: int = LEAST_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, those likest to ``target``.

    ``docs`` has ``key`` and ``text``, ``target`` has ``text``; other columns aren't read.  Returns
    one row per row of ``docs``: ``key``, ``n_words``, ``n_features``, ``weight``, ``score`` (weight
    plus noise) and ``rank``, which counts the drawn documents from 1 by falling score and rising
    key and is null for the rest.

    Null and empty texts have no features and weight 0.  Rows that share a key share its noise and
    are drawn one by one; rows without a key rank last among equal scores.
    """
    weighed = weigh(docs, bucket_gains(docs, target, buckets), key)
    scored = saved(weighed.withColumn("score", F.col("weight") + gumbel(key, seed)), "importance-weights")
    drawable = scored.where(F.col("n_words") >= least_words)
    draw = percent * drawable.count() // 100
    place = ranked(drawable, F.desc("score"), F.asc_nulls_last(key))
    return (place.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
            .unionByName(scored.where(F.col("n_words") < least_words), allowMissingColumns=True))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents by their likeness to the benchmark texts."""
    drawn = resample(read_feed(spark, tables_dir, "documents"), read_feed(spark, tables_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
