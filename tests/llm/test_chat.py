"""Collapsed snapshots against a comparison of all conversations.  All turns are made up."""

from __future__ import annotations

from collections import defaultdict

from ledgerflow.llm.chat import TURN_END, TURN_START, chat_transcripts, collapse_snapshots

SCHEMA = "conv_id long, turn long, role string, text string, n_turns string"


def brute_force(rows):
    convs = defaultdict(set)
    for r in rows:
        convs[r[0]].add(tuple(r[1:4]))
    key = lambda t: tuple((x is not None, x if x is not None else 0) for x in t)
    said = {c: tuple(t[1:] for t in sorted(turns, key=key)) for c, turns in convs.items()}
    begun = {s[:n] for s in said.values() for n in range(1, len(s))}
    kept = {}
    for c in sorted(said, key=lambda c: (c is None, c or 0)):
        if said[c] not in begun and said[c] not in kept.values():
            kept[c] = said[c]
    return {c: "\n".join(f"{TURN_START}{r or ''}\n{t or ''}{TURN_END}" for r, t in s) for c, s in kept.items()}


def test_made_up_conversations(spark):
    talk = [("user", "hello"), ("assistant", "hi"), ("user", "bye"), (None, None), ("user", None), (None, "user")]
    rows = []
    for conv, turns in enumerate([talk[:2], talk[:4], talk[:3], talk[:4], talk[1:3], talk[:2] + talk[4:5],
                                  talk[:2] + talk[5:], [("user", "hello")]]):
        rows += [(conv, 2 * i, r, t, "x") for i, (r, t) in enumerate(turns)]
    rows += [rows[0], rows[3], (None, 1, "user", "no id", "x"), (20, None, "user", "no number", "x"),
             (20, None, "user", "another", "x")]
    got = {r["conv_id"]: r["text"] for r in collapse_snapshots(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)
    assert set(got) == {1, 4, 5, 6, None, 20}


def test_turns_without_a_conversation(spark):
    rows = [(None, 1, "user", "hello", "x"), (None, 2, "user", "alone", "x"), (None, 2, "user", "alone", "x"),
            (3, 1, "user", "hello", "x"), (3, 2, "assistant", "hi", "x")]
    got = sorted((r["conv_id"] is None, r["n_turns"]) for r in collapse_snapshots(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(False, 2), (True, 1)]


def test_given_conversations(spark, tables_dir, odd_tables_dir):
    for folder in (tables_dir, odd_tables_dir):
        rows = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").collect()]
        got = {r["conv_id"]: r["text"] for r in chat_transcripts(spark, folder).collect()}
        assert got == brute_force(rows)


def test_empty_table(spark):
    assert collapse_snapshots(spark.createDataFrame([], SCHEMA)).count() == 0
