"""The audited load end to end on the smallest tables: invariants, restart, and merges
that change nothing when a batch is applied twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import account as acct
from ledgerflow.plans import audit
from ledgerflow.plans import customer as cust
from ledgerflow.plans import trade as trd
from ledgerflow.plans.loads import load_incremental
from ledgerflow.plans.quality import visible_count_moves
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.session import new_run_root


@pytest.fixture(scope="module")
def loaded(spark, small_tables_dir):
    wh = Warehouse(spark, small_tables_dir, new_run_root(spark, "test-load"))
    counts = {r["table_name"]: r["row_count"] for r in load_incremental(wh).collect()}
    return wh, counts


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_every_table_loaded(loaded):
    _, counts = loaded
    assert len(counts) == 14
    for name in ("DimCustomer", "DimAccount", "DimTrade", "FactCashBalances", "FactMarketHistory",
                 "FactWatches", "Prospect", "DimCompany", "DimSecurity", "Financial"):
        assert counts[name] > 0, name


def test_keys_unique_and_histories_consistent(loaded):
    wh, _ = loaded
    assert all(r["passed"] for r in audit.check_unique_keys(wh).collect())
    assert all(r["passed"] for r in audit.check_scd2_histories(wh).collect())
    coverage = audit.check_batch_coverage(wh).collect()
    assert len(coverage) == 7 and all(r["max_batch"] <= 3 for r in coverage)
    assert all(r["passed"] for r in audit.check_domains(wh).collect())


def test_log_complete(loaded, spark):
    wh, _ = loaded
    rows = audit.check_completeness(spark, wh.store.read("ControlTotals"), wh.messages()).collect()
    assert all(r["passed"] for r in rows), rows
    stability = audit.check_count_stability(spark, wh.messages()).collect()
    assert all(r["result"] == "OK" for r in stability if r["test"].startswith("Batch row count"))


def test_restart_resumes_without_reloading(loaded):
    wh, counts = loaded
    before = wh.store.list_dir(wh.store.path("DimCustomer"))
    again = Warehouse(wh.spark, wh.feeds_dir, wh.store.root)
    assert again.completed_batches() == {0, 1, 2, 3}
    counts2 = {r["table_name"]: r["row_count"] for r in load_incremental(again).collect()}
    assert counts2 == counts
    assert wh.store.list_dir(wh.store.path("DimCustomer")) == before


def test_customer_batch_applied_twice_changes_nothing(loaded):
    wh, _ = loaded
    after = wh.table("DimCustomer", 3)
    twice = cust.dim_customer_incremental(after, wh.feed("customer_feed"), wh.table("TaxRate"),
                                          wh.feed("prospects"), 3, wh.calendar[3])
    assert same_rows(after, twice.select(*after.columns))


def test_account_batch_applied_twice_changes_nothing(loaded):
    wh, _ = loaded
    after = wh.table("DimAccount", 3)
    twice = acct.dim_account_incremental(after, wh.feed("account_feed"), wh.table("DimCustomer", 3),
                                         wh.table("DimBroker"), 3, wh.calendar[3])
    assert same_rows(after, twice.select(*after.columns))


def test_trade_batch_applied_twice_changes_nothing(loaded):
    wh, _ = loaded
    after = wh.table("DimTrade", 3)
    open_rows = after.where(~F.col("closed"))
    again = trd.dim_trade_incremental(open_rows, after.select("tradeid"), wh.feed("trades"),
                                      wh.table("DimSecurity"), wh.table("DimAccount", 3), 3)
    rebuilt = after.where(F.col("closed")).unionByName(again.select(*after.columns)).distinct()
    assert same_rows(after, rebuilt)


def test_closed_trades_never_change(loaded):
    wh, _ = loaded
    closed_1 = wh.table("DimTrade", 1).where(F.col("closed"))
    closed_3 = wh.table("DimTrade", 3).where(F.col("closed") & (F.col("batchid") == 1))
    assert same_rows(closed_1, closed_3)


def test_appended_facts_keep_earlier_batches(loaded):
    wh, _ = loaded
    for name in ("FactCashBalances", "FactMarketHistory"):
        b1 = wh.table(name, 1)
        b3 = wh.table(name, 3).where(F.col("batchid") == 1)
        assert same_rows(b1, b3), name


def test_expectations_count_every_row(loaded):
    wh, counts = loaded
    from ledgerflow.plans.quality import expectation_counts
    for r in expectation_counts(wh).collect():
        assert r["passed"] + r["failed"] == counts[r["table_name"]], r


def test_readers_see_whole_tables_only(spark, small_tables_dir, loaded):
    _, counts = loaded
    wh = Warehouse(spark, small_tables_dir, new_run_root(spark, "test-visible"))
    load_incremental(wh, snapshots=True)
    log = wh.messages()
    moves = {(r["batchid"], r["table_name"]): r for r in visible_count_moves(log, 3).collect()}
    assert len(moves) == 39
    for (batch, name), r in moves.items():
        before = moves[batch - 1, name]["last_count"] if batch > 1 else 0
        assert r["first_count"] == before and r["last_count"] == wh.table(name, batch).count(), r
    assert all(moves[3, name]["last_count"] == counts[name] for _, name in moves)
    between = log.where((F.col("messagetype") == "Visibility_1")).select(
        (F.col("batchid") + 1).alias("b"), "messagesource", F.col("messagedata").cast("long").alias("n")).distinct()
    for r in between.collect():
        move = moves[r["b"], r["messagesource"]]
        assert r["n"] in (move["first_count"], move["last_count"]), r
    wh.init()  # a reset empties every table
    assert all(r["row_count"] == 0 for r in wh.row_counts().collect())
    assert wh.table("FactHoldings").isEmpty() and wh.staged_actions().isEmpty()
