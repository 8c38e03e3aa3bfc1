"""Lempel-Ziv fingerprints against plain phrase sets, and the order of compared documents."""

from __future__ import annotations

import hashlib

import pytest

from ledgerflow.llm import fingerprint as module
from ledgerflow.llm.fingerprint import (compare_with_next, document_fingerprints, fingerprint, fingerprints, likeness,
                                        phrases, read, spelled)


def plain_phrases(text):
    found, start = set(), 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in found:
            found.add(text[start:end])
            start = end
    return found


def plain_likeness(a, b):
    a, b = plain_phrases(a), plain_phrases(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_short_texts_are_compared_exactly():
    texts = ["", "a", "aaaaaaa", "abcabcabc äöü äöü", "the cat sat on the mat", "the cat sat on a mat", "日本語日本語", "a\x00b"]
    for a in texts:
        assert set().union(*phrases(a)) == plain_phrases(a)
        assert (read(spelled(fingerprint(a))) == fingerprint(a)).all()
        for b in texts:
            assert likeness(fingerprint(a), fingerprint(b)) == pytest.approx(plain_likeness(a, b))


def test_several_dictionaries(monkeypatch):
    text = "round and round it goes " * 20
    monkeypatch.setattr(module, "BLOCK", 100)
    assert [*phrases(text)] == [plain_phrases(text[at:at + 100]) for at in range(0, len(text), 100)]


def check(rows, docs):
    """``docs`` are (id, text) in the expected order."""
    want = []
    for (doc_id, text), (_, following) in zip(docs, docs[1:] + docs[:1]):
        half = len(text) // 2
        copy = text[:len(text) - half] + following[:half]
        want.append((doc_id, len(text), hashlib.sha256(copy.encode()).hexdigest(), text, copy, following))
    got = sorted(((r["doc_id"], r["n_chars"], r["edited_sha256"]), r) for r in rows)
    assert [k for k, _ in got] == sorted(w[:3] for w in want)
    for (_, row), (*_, text, copy, following) in zip(got, sorted(want)):
        assert row["fingerprint"] == spelled(fingerprint(text))
        assert row["edited_fingerprint"] == spelled(fingerprint(copy))
        assert row["near_edited"] == pytest.approx(plain_likeness(text, copy), abs=0.25)
        assert row["near_next"] == pytest.approx(plain_likeness(text, following), abs=0.25)


@pytest.mark.parametrize("range_docs", [512, 7])
def test_documents(spark, small_tables_dir, monkeypatch, range_docs):
    monkeypatch.setattr(module, "RANGE_DOCS", range_docs)
    docs = [(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").collect()]
    check(document_fingerprints(spark, small_tables_dir).collect(), sorted(docs, reverse=True))


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "RANGE_DOCS", 1)
    rows = [(5, "five five"), (5, "five five"), (9, None), (-3, "minus"), (None, "no id"), (None, "no id"), (2, "x" * 30_000)]
    df = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, place int")
    got = {(r["doc_id"], r["n_chars"]): r for r in compare_with_next(df).collect()}
    assert compare_with_next(df).count() == len(rows) and len(got) == 5

    def changed(key):
        return got[key]["edited_sha256"]

    assert changed((9, 0)) == hashlib.sha256(b"").hexdigest()
    assert changed((2, 30_000)) == hashlib.sha256(b"x" * 15_000 + b"minus").hexdigest()
    assert changed((-3, 5)) == hashlib.sha256(b"minno").hexdigest()
    assert compare_with_next(df.limit(0)).count() == 0
    assert [r["near_next"] for r in compare_with_next(df.where("doc_id = 9")).collect()] == [1.0]


def test_fingerprints_keep_every_row(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "word"), (3, "word")], "doc_id long, text string")
    got = [r["fingerprint"] for r in fingerprints(df).orderBy("doc_id").collect()]
    assert got[:2] == ["", ""] and got[2] == got[3] == spelled(fingerprint("word"))
