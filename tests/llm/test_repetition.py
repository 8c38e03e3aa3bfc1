"""Repetition coverage against a plain per-text count."""

from __future__ import annotations

import re
from collections import Counter

from ledgerflow.llm.repetition import GRAM_LIMITS, LINE_LIMIT, repetition_coverage

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_force(text: str | None) -> dict:
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
    seen, dup_lines, dup_chars = set(), 0, 0
    for line in text.split("\n"):
        if WORD.search(line):
            if line in seen:
                dup_lines += 1
                dup_chars += sum(map(len, WORD.findall(line)))
            seen.add(line)
    chars = sum(map(len, words))
    shares = []
    for n in sorted(GRAM_LIMITS):
        earlier, late = set(), set()
        for i in range(len(words) - n + 1):
            run = tuple(words[i:i + n])
            if run in earlier:
                late.update(range(i, i + n))
            earlier.add(run)
        shares.append(sum(len(words[i]) for i in late) / max(chars, 1))
    failed = len(words) < 10 or 100 * len(inside) > 20 * len(words)
    return {"n_words": len(words), "word_chars": chars, "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": dup_lines, "n_repeat_words": len(inside), "dup_line_share": dup_chars / max(chars, 1),
            "dup_gram_share": shares, "base_failed": failed,
            "kept": not failed and dup_chars / max(chars, 1) <= LINE_LIMIT
            and all(s <= GRAM_LIMITS[n] for n, s in zip(sorted(GRAM_LIMITS), shares))}


def check(rows):
    for row in rows:
        expected = brute_force(row["text"])
        got = {k: row[k] for k in expected}
        got["dup_gram_share"] = [round(x, 9) for x in got["dup_gram_share"]]
        expected["dup_gram_share"] = [round(x, 9) for x in expected["dup_gram_share"]]
        assert got == expected, row["doc_id"]


def test_odd_texts(spark):
    run = " ".join(f"w{i}" for i in range(12))
    texts = [None, "", " \t\n", "one", run, f"{run}\n{run}", "é à\x0bü | é à\xa0ü", "a a a a a a a a a a a a",
             "line one\nline one\n\nline one \nline two", f"{run} " * 3000, "x" * 100_000, "\n\n\r\n$$ %%"]
    docs = spark.createDataFrame([(i % 9, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = repetition_coverage(docs).collect()
    assert len(got) == len(texts)
    by_key = {(r["doc_id"], r["n_words"], r["word_chars"]): r for r in got}
    for doc_id, text, _ in docs.collect():
        expected = brute_force(text)
        check([by_key[doc_id, expected["n_words"], expected["word_chars"]].asDict() | {"text": text}])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repetition_coverage(docs).count() == 0


def test_real_texts(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = repetition_coverage(docs).join(docs.select("doc_id", "text"), "doc_id").collect()
    assert len(rows) == docs.count()
    check(r.asDict() for r in rows)
