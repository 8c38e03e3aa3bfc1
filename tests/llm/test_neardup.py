"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from math import log

import numpy as np

from ledgerflow.llm import neardup
from ledgerflow.llm.components import components
from ledgerflow.llm.neardup import (duplicate_classes, drop_near_duplicates, near_duplicates, shingles,
                                    signatures, similarity)
from ledgerflow.llm.text import chunks


def weights(text):
    words = re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)] or ([tuple(words)] if words else [])
    return {s: 1 + log(n) for s, n in Counter(runs).items()}


def exact(x, y):
    """Probability Jaccard by its definition; shared shingles of equal weights share a term."""
    same = Counter((x[d], y[d]) for d in x if d in y)
    return sum(n / sum(max(x.get(e, 0) / a, y.get(e, 0) / b) for e in {*x, *y}) for (a, b), n in same.items())


def made_up_text(rng, n):
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def root_of(links, nodes):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_signatures_estimate_the_exact_similarity():
    import pyarrow as pa
    rng = random.Random(1)
    base = made_up_text(rng, 300)
    texts = [" ".join(edited(rng, base, e)) + " again and again" * r for e, r in ((0, 0), (3, 2), (9, 5), (20, 9), (200, 1))]
    chunk = next(chunks(pa.array(texts)))
    doc, key, weight = shingles(chunk)
    held = signatures(doc, key, weight, len(texts))
    for i in range(5):
        for j in range(5):
            one, two = ((key[doc == k][np.argsort(key[doc == k])], weight[doc == k][np.argsort(key[doc == k])]) for k in (i, j))
            wanted = exact(weights(texts[i]), weights(texts[j]))
            assert abs(similarity(one, two) - wanted) < 1e-9
            assert abs((held[i] == held[j]).mean() - wanted) < 0.15


def test_planted_copies(spark):
    """Made-up documents: groups of edited copies, exact copies, and odd texts."""
    rng, rows = random.Random(2), []
    for group in range(30):
        base = made_up_text(rng, rng.choice([12, 60, 400]))
        for _ in range(rng.choice([1, 2, 40])):
            rows.append(" ".join(edited(rng, base, rng.randrange(0, max(2, len(base) // 15)))))
    rows += [rows[3]] * 50 + [None, None, "", "", "!!", "!!", "?", "two words", "two  words", "two words more"]
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, class_id string")
    got = {r["doc_id"]: r["class_id"] for r in duplicate_classes(docs).collect()}
    held = [weights(t or "") for t in rows]
    links = [(3 * i, 3 * j) for i in range(len(rows)) for j in range(i) if rows[i] is not None and
             (rows[i] == rows[j] or (held[i].keys() & held[j].keys() and exact(held[i], held[j]) >= 0.8))]
    wanted = root_of(links, [3 * i for i in range(len(rows))])
    wrong = [d for d in wanted if got[d] != wanted[d]]
    assert len(wrong) <= len(rows) // 100, wrong
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(got.values()))


def test_links_among_texts_of_one_template(spark):
    """Made-up texts that are just too different, with pairs among them that are just alike enough."""
    rng, rows = random.Random(5), []
    base = made_up_text(rng, 400)
    for _ in range(60):
        shared = edited(rng, base, 3)
        rows += [" ".join(edited(rng, shared, 4)) for _ in range(2)]
    held = [weights(t) for t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if exact(held[i], held[j]) >= 0.8]
    wanted = root_of(links, range(len(rows)))
    assert len(links) >= 50 and len(set(wanted.values())) >= 50
    docs = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in duplicate_classes(docs).collect()} == wanted


def test_documents(spark, tables_dir):
    rows = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(spark, tables_dir).collect()}
    assert set(got) == set(rows)
    runs, sharing = {d: weights((t or "").lower()) for d, t in rows.items()}, defaultdict(set)
    for d, held in runs.items():
        for s in held:
            sharing[s].add(d)
    pairs = {(a, b) for ds in sharing.values() if len(ds) > 1 for a in ds for b in ds if a < b}
    near = [(a, b) for a, b in pairs if 0.75 < min(len(runs[a]), len(runs[b])) / max(len(runs[a]), len(runs[b]))
            and len(runs[a].keys() & runs[b].keys()) > 0.6 * len(runs[a]) and exact(runs[a], runs[b]) >= 0.8]
    wanted = root_of(near, rows)
    assert sum(got[a] != got[b] for a, b in near) <= len(near) // 200
    assert sum(got[d] != wanted[d] for d in rows) <= 10


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(50)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    wanted = root_of(links, {n for link in links for n in link})
    assert got == {n: r for n, r in wanted.items() if n != r}


def test_rows_that_share_ids_keep_every_distinct_text(spark):
    """Made-up rows: repeated ids with different texts, repeated rows, and rows without an id."""
    rng = random.Random(8)
    a, b, c, d = (" ".join(made_up_text(rng, 40)) for _ in range(4))
    rows = [(2, b), (5, a), (5, b), (7, c), (7, c), (None, d), (None, d), (None, c), (9, None), (9, None), (3, "")]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, digest string")
    kept = [(r["doc_id"], r["text"]) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(2, b), (5, a), (7, c), (None, d), (9, None), (9, None), (3, "")], key=str)
    classes = Counter((r["doc_id"], r["class_id"]) for r in duplicate_classes(docs).collect())
    assert classes == Counter({(2, 2): 1, (5, 5): 1, (5, 2): 1, (7, 7): 2, (None, None): 2, (None, 7): 1, (9, 9): 2, (3, 3): 1})


def test_a_bucket_of_many_blocks(spark, monkeypatch):
    """Made-up copies in one bucket that is compared in small blocks."""
    monkeypatch.setattr(neardup, "BLOCK", 8)
    rng = random.Random(9)
    base = made_up_text(rng, 300)
    rows = [" ".join(edited(rng, base, 2)) for _ in range(100)] + [" ".join(made_up_text(rng, 300)) for _ in range(5)]
    docs = spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")
    assert Counter(r["class_id"] for r in duplicate_classes(docs).collect()) == {0: 100, **{n: 1 for n in range(100, 105)}}


def test_empty_table(spark):
    assert duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert drop_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
