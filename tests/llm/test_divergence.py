"""Divergences of sources against a plain recomputation with whole numbers."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from ledgerflow.llm import divergence
from ledgerflow.llm.divergence import source_audit, source_divergences

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(docs, least_docs, top):
    counts, found, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        counts[lang, source].update(terms)
        found[lang].update(set(terms))
        sources[lang].add(source)
    rows = []
    for lang, names in sources.items():
        kept = [t for t, n in found[lang].items() if n >= least_docs]

        def shares(held):
            total = sum(held[t] for t in kept)
            return {t: 1 + 10 ** 9 * (held[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in names}
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in names if o != s]
            terms = [(own[s][t] - whole[t], t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranking = sorted(items, key=lambda i: (-i[0], i[1].encode()))[:limit]
                rows += [(lang, s, part, item, value, n + 1) for n, (value, item) in enumerate(ranking)]
    return sorted(rows)


def result(df):
    return sorted(tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect())


def test_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("lang", "source", "text").collect()
    assert result(source_audit(spark, tables_dir)) == expected(docs, 30, 50)


@pytest.mark.parametrize("counts_in_group", [1 << 19, 3])
def test_odd_rows(spark, monkeypatch, counts_in_group):
    # Null and empty values, a lone source, a source without terms, letters beyond ASCII, ties.
    monkeypatch.setattr(divergence, "GROUP_COUNTS", counts_in_group)
    docs = [("en", "a", "Red red blue, green_tree x1y"), ("en", "a", "red blue"), ("en", "b", "blue blue sky"),
            ("en", None, "sky red ÄPFEL äpfel"), ("en", "", "red"), ("en", "quiet", None), ("en", "quiet", "12 34"),
            (None, "a", "red"), ("fr", "solo", "bleu"), ("fr", "other", ""), ("de", "x", "rot " * 9000), ("de", "y", "rot blau")]
    df = spark.createDataFrame(docs + docs, "lang string, source string, text string")
    for least in (1, 4, 100):
        assert result(source_divergences(df, least, 3)) == expected(docs + docs, least, 3)


def test_small_blocks_change_nothing(monkeypatch):
    counts = [[{"source": s, "n": n + ord(s)} for s in "abcde" if (n + ord(s)) % 3] for n in range(7)]
    stripes = pa.table({"term": list("gfedcba"), "counts": counts})
    sources = pa.table({"lang": ["en"] * 6, "source": list("fbcdea"), "at": [5, 1, 2, 3, 4, 0],
                        "total": [0, 40, 50, 60, 70, 80], "terms": [7] * 6})

    def rows():
        return sorted(tuple(r.values()) for b in divergence.group_divergences(stripes, sources, 2) for r in b.to_pylist())

    whole = rows()
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 12)
    assert rows() == whole and len(whole) > 30


def test_folding_holds_little_memory():
    class Task:  # runs the fold in this process
        def select(self, *_):
            return self

        def mapInArrow(self, fold, _):
            return fold

    def batches():
        for first in range(0, 1_600_000, 100_000):
            text = " ".join("".join(chr(97 + int(d)) for d in str(n)) for n in range(first, first + 100_000))
            yield pa.RecordBatch.from_pydict({"lang": ["en"], "source": ["web"], "text": [text]})

    before, most, terms = pa.total_allocated_bytes(), 0, 0
    for found in divergence.fold_terms(Task())(batches()):
        most, terms = max(most, pa.total_allocated_bytes() - before), terms + found.num_rows
    assert terms == 1_600_000
    assert most < 20 << 20


def test_empty_table(spark):
    df = spark.createDataFrame([], "lang string, source string, text string, value int")
    assert source_divergences(df).count() == 0
