"""Benchmark passages against a full alignment of planted, made-up texts."""

from __future__ import annotations

import random
import re
import tracemalloc

import pyarrow as pa

from ledgerflow.llm.decontamination import (EDIT_RATE, PassageIndex, benchmark_leaks, drop_contaminated, find_passages,
                                            occurrences)
from ledgerflow.llm.text import chunks


def letters(text):
    return re.sub(r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]", "", text.lower()).encode()


def fewest_edits(passage, text):
    """Edits between the whole passage and the most similar stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_planted_passages(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    items = [(i, prose(rng.randrange(4, 40)).capitalize() + ".") for i in range(12)] + [(90, None), (91, "abcdefg"), (3, "")]
    rows = []
    for i in range(60):
        passage = list(items[i % 12][1])
        for _ in range(rng.randrange(0, max(1, len(passage) // 7))):
            at = rng.randrange(len(passage))
            passage[at:at + rng.randrange(2)] = rng.choice(["", "x", "é", "q "])
        shown = "".join(passage).upper() if i % 3 == 0 else "".join(passage)
        rows.append((i, f"{prose(rng.randrange(0, 30))} {shown}!! {prose(rng.randrange(0, 30))}", "x"))
    rows += [(100, None, "x"), (101, "", "x"), (102, items[0][1] * 2, "x"), (103, items[5][1][:20], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = {(r["doc_id"], r["item_id"]) for r in found}
    texts = {r[0]: r[1] for r in rows}
    passages = {i: t for i, t in items if t and len(letters(t)) >= 8}
    for doc_id, text in texts.items():
        for item_id, passage in passages.items():
            own = letters(passage)
            budget = min(int(len(own) * EDIT_RATE), (len(own) - 8) // 8)
            assert ((doc_id, item_id) in got) == (fewest_edits(own, letters(text or "")) <= budget), (doc_id, item_id)
    for r in found:
        span, own = letters(texts[r["doc_id"]][r["start"]:r["end"]]), letters(passages[r["item_id"]])
        assert abs(len(span) - len(own)) <= r["edits"] and fewest_edits(own, span) <= r["edits"]
    assert sum(r["doc_id"] == 102 for r in found) == 2
    kept = drop_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"] for r in kept.collect()} == set(texts) - {d for d, _ in got}


def test_short_passages_match_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "It says: Éa, B2!"), (2, "ab2 eab2"), (3, "b2 éa"), (4, "éa b2 éa b2")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "éa b2"), (8, "?!"), (9, "abc")], "item_id long, text string")
    got = sorted((r["doc_id"], r["item_id"], r["start"], r["end"], r["edits"]) for r in find_passages(docs, items).collect())
    assert got == [(1, 7, 9, 15, 0), (4, 7, 0, 5, 0), (4, 7, 6, 11, 0)]


def test_long_repetitions_in_bounded_memory():
    """A text and a passage of one repeated word share q-grams at every place of both."""
    index = PassageIndex.build([(1, "na" * 300), (2, "batman " + "na" * 300)])
    chunk = next(chunks(pa.array(["na " * 30_000])))
    tracemalloc.start()
    found = {item for _, item, *_ in occurrences(index, chunk)}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == {1, 2} and peak < 400 << 20


def test_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").collect()
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet").collect()
    got = {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(spark, tables_dir).collect()}
    exact = {(d["doc_id"], i["item_id"]) for d in docs for i in items if letters(i["text"]) in letters(d["text"])}
    assert exact and exact <= got and len(got - exact) <= len(exact) // 5


def test_empty_tables(spark, tables_dir):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, none).count() == 0
    assert find_passages(docs.limit(0), spark.createDataFrame([(1, "some passage")], none.schema)).count() == 0
