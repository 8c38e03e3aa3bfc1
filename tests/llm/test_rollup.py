"""Token totals stay equal to a full recount after inserts, deletes and revisions."""

from __future__ import annotations

from collections import Counter

from ledgerflow.llm.rollup import TokenRollup, count_tokens, deletes, inserts, revisions, token_totals
from ledgerflow.llm.tokens import encode_whole, rank_path

SCHEMA = "doc_id long, source string, lang string, text string, tokens string"


def recount(rows):
    docs, tokens = Counter(), Counter()
    for _, source, lang, text, *_ in rows:
        docs[source, lang] += 1
        tokens[source, lang] += len(encode_whole(rank_path(), text or ""))
    return {k: (n, tokens[k]) for k, n in docs.items()}


def shown(totals):
    return {(r["source"], r["lang"]): (r["n_docs"], r["n_tokens"]) for r in totals.collect()}


def test_changes_match_a_recount(spark, tmp_path):
    rows = [(i, ["a", "b", None][i % 3], ["en", None][i % 2], "some words " * i, "x") for i in range(20)]
    rows += [(7, "a", "en", None, "x"), (7, "a", "en", "", "x"), (30, "gone", "en", "text<|endoftext|>", "x")]
    counts = count_tokens(spark.createDataFrame(rows, SCHEMA), rank_path())
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.commit(1, inserts(counts))
    assert shown(rollup.totals()) == recount(rows)

    assert not rollup.commit(1, inserts(counts))
    assert shown(rollup.totals()) == recount(rows)

    assert rollup.commit(2, deletes(counts.where("doc_id = 30")))
    new = [(3, "b", "fr", "a longer text than before", "x")]
    assert rollup.commit(3, revisions(counts.where("doc_id = 3"), count_tokens(spark.createDataFrame(new, SCHEMA), rank_path())))
    left = [r for r in rows if r[0] not in (3, 30)] + new
    assert shown(rollup.totals()) == recount(left)


def test_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "lang", "text")
    assert shown(token_totals(spark, tables_dir)) == recount(docs.collect())


def test_empty_table(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit(1, inserts(count_tokens(spark.createDataFrame([], SCHEMA), rank_path())))
    assert rollup.totals().count() == 0
    # The batch counts as committed although it changed nothing.
    assert not rollup.commit(1, inserts(count_tokens(spark.createDataFrame([(1, "a", "en", "late", "x")], SCHEMA), rank_path())))
    assert rollup.batches() == [1] and rollup.totals().count() == 0
