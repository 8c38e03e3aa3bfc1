"""Equal shards with the mixture of the whole."""

from __future__ import annotations

import zlib
from collections import Counter

from ledgerflow.llm.sharding import interleave, mixed_shards, write_shards


def check(rows, shards, total, slack=1.0):
    assert len(rows) == total
    sizes = Counter(r["shard"] for r in rows)
    assert set(sizes) <= set(range(shards))
    counts = [sizes[s] for s in range(shards)]
    assert max(counts) - min(counts) <= 1
    for shard in range(shards):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sizes[shard]))
    strata = Counter(r["source"] for r in rows)
    for source, n in strata.items():
        held = Counter(r["shard"] for r in rows if r["source"] == source)
        for shard in range(shards):
            assert abs(held[shard] - n / shards) <= slack + 1


def test_documents(spark, tables_dir):
    rows = mixed_shards(spark, tables_dir).collect()
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    check(rows, 8, len(docs))
    for r in rows:
        data = docs[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))


def test_one_hot_source_nulls_and_repeats(spark):
    rows = [(i % 700, "big" if i % 3 else None, "same") for i in range(2000)] + [(None, "tiny", None)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot string")
    got = interleave(docs, shards=7)
    assert got.columns == ["doc_id", "source", "shard", "slot"]
    check(got.collect(), 7, 2005)
    again = interleave(docs.repartition(5), shards=7)
    assert sorted(map(str, got.collect())) == sorted(map(str, again.collect()))


def test_fewer_rows_than_shards_and_none(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id long, source string")
    check(interleave(docs).collect(), 8, 3)
    assert interleave(docs.limit(0)).count() == 0


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(50)], "doc_id long, source string")
    write_shards(interleave(docs, 4), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 50 and back.select("shard").distinct().count() == 4
