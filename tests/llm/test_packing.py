"""Packed sequences hold every token id once, in order, at the wanted mixture."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import packing
from ledgerflow.llm.packing import END_ID, pack, packed_sequences, pieces_of
from ledgerflow.llm.tokens import encoding, rank_path


def ids_of(text):
    return [*encoding(rank_path()).encode_ordinary(text or ""), END_ID]


def check_sequences(pieces, window):
    by_sequence = defaultdict(list)
    for p in pieces:
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    total = 0
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= window
        total += end
    return len(by_sequence), total


def test_documents_round_trip(spark, tables_dir):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    pieces = packed_sequences(spark, tables_dir).collect()
    by_doc = defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
    assert set(by_doc) == set(docs)
    for doc_id, parts in by_doc.items():
        ids, end = np.array(ids_of(docs[doc_id]), "<u4"), 0
        for p in sorted(parts, key=lambda p: p["start"]):
            assert p["start"] == end and p["doc_tokens"] == len(ids)
            end += p["length"]
            assert zlib.crc32(ids[p["start"]:end].tobytes()) == p["ids_crc32"]
        assert end == len(ids)
    sequences, total = check_sequences(pieces, 2048)
    assert sequences * 2048 - total < 2048 * (1 + total // 4_000_000 + 1)


def made_up_docs(spark):
    """Made-up words, half of them from one source."""
    rows = [(i, ["a", "a", "b", None][i % 4], "alpha beta gamma " * (5 + i % 60)) for i in range(800)]
    return spark.createDataFrame([*rows, (5, "b", None), (5, "b", "")], "doc_id long, source string, text string")


def test_windows_keep_the_mixture(spark):
    docs = made_up_docs(spark)
    pieces = pack(docs, rank_path(), window=256, slice_tokens=20_000, least=32).collect()
    sequences, total = check_sequences(pieces, 256)
    assert sum(len(ids_of(r["text"])) for r in docs.collect()) == total
    assert len({p["sequence_id"] >> 32 for p in pieces}) >= 4
    size, given, share = defaultdict(int), defaultdict(int), defaultdict(float)
    for p in pieces:
        size[p["source"]] += p["length"]
    order, last = sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), 0
    done = 0
    for p in order:
        given[p["source"]] += p["length"]
        done += p["length"]
        if done < 0.9 * total:
            for source, n in size.items():
                assert abs(given[source] - done * n / total) < 2500, "a source strays from its share"


@pytest.mark.parametrize("queues", [255, 0])
def test_targets_hold_until_a_source_runs_dry(spark, monkeypatch, queues):
    monkeypatch.setattr(packing, "QUEUES", queues)
    pieces = pack(made_up_docs(spark), rank_path(), window=256, targets={"b": 0.5, "a": 0.25},
                  slice_tokens=20_000, least=32).collect()
    sequences, _ = check_sequences(pieces, 256)
    first = [p for p in pieces if p["sequence_id"] >> 32 == 0]
    share = sum(p["length"] for p in first if p["source"] == "b") / sum(p["length"] for p in first)
    assert 0.4 < share < 0.6


def test_added_tokens_in_a_text_keep_their_ids(spark):
    """Made-up texts that name the vocabulary's end token."""
    texts = ["one<|endoftext|>two", "<|endoftext|>", " a <|endoftext|> <|endoftext|>\n", "<|endoftext", "none"]
    vocabulary = Tokenizer.from_file(os.path.join(os.path.dirname(rank_path()), "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, "a", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")
    got = {r["doc_id"]: np.frombuffer(r["token_ids"], "<u4").tolist() for r in pack(docs, rank_path()).collect()}
    assert got == {i: [*vocabulary.encode(t, add_special_tokens=False).ids, END_ID] for i, t in enumerate(texts)}


def test_empty_table(spark):
    assert pieces_of(made_up_docs(spark).limit(0)).count() == 0
