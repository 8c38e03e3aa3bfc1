"""Importance resampling against a plain recomputation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

from ledgerflow.llm.importance import benchmark_like_documents, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def expected(docs, target, least_words=20, percent=25, seed=7, buckets=10_000):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    ours, theirs = Counter(), Counter()
    for _, text in docs:
        ours.update(map(bucket, features(text)[0]))
    for text in target:
        theirs.update(map(bucket, features(text)[0]))
    s_all, t_all = sum(ours.values()) + buckets, sum(theirs.values()) + buckets
    rows = []
    for key, text in docs:
        held, n_words = features(text)
        gains = [math.floor(1000 * math.log((theirs[b] + 1) * s_all / ((ours[b] + 1) * t_all)))
                 for b in map(bucket, held)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((key, len(held), weight, score, n_words))
    ranking = sorted((r for r in rows if r[4] >= least_words),
                     key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = len(ranking) * percent // 100
    ranks = {id(r): n + 1 for n, r in enumerate(ranking[:drawn])}
    return [(*r[:4], ranks.get(id(r))) for r in rows]


def test_documents(spark, tables_dir):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{tables_dir}/benchmark.parquet").collect()]
    got = [tuple(r) for r in benchmark_like_documents(spark, tables_dir).collect()]
    assert sorted(got, key=str) == sorted(expected(docs, target), key=str)


def test_odd_rows(spark):
    # Nulls, texts without words, letters beyond ASCII, a word of 40,000 letters, repeated rows and keys.
    docs = [(1, "Über den Wolken\x00muss die Freiheit"), (2, None), (3, ""), (4, "?! --"), (5, "a" * 40_000 + " b"),
            (None, "one two three"), (None, "one two three"), (6, "one two three"), (6, "one two four"),
            (7, "ÀB àb 1x2 " * 500)]
    columns = [(k, t, "x", 1) for k, t in docs]
    df = spark.createDataFrame(columns, "doc_id long, text string, score string, _range int")
    target = spark.createDataFrame([("One two",), (None,)], "text string")
    got = resample(df, target, percent=60, least_words=2, buckets=50).drop("n_words")
    want = expected(docs, ["One two", None], 2, 60, buckets=50)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert resample(docs, docs.select("text")).count() == 0
    one = spark.createDataFrame([(1, "word " * 30)], "doc_id long, text string")
    assert [r["rank"] for r in resample(one, docs.select("text")).collect()] == [None]
    assert [r["rank"] for r in resample(one, docs.select("text"), percent=100).collect()] == [1]
