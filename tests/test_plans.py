"""Physical plans of the main jobs: no Python UDFs, no cartesian or nested-loop joins, and
column pruning and filters reaching the Parquet scans."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from ledgerflow.plans import analytics, audit
from ledgerflow.plans import customer as cust
from ledgerflow.plans import facts
from ledgerflow.plans import trade as trd
from ledgerflow.plans.loads import load_incremental
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.session import new_run_root
from ledgerflow.sources.tables import read_feed

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def wh(spark, small_tables_dir):
    w = Warehouse(spark, small_tables_dir, new_run_root(spark, "test-plans"))
    load_incremental(w)
    return w


def frames(wh):
    f = wh.feed
    yield "running_cash_balance", analytics.running_cash_balance(f("cash_transactions"))
    yield "fifty_two_week_extremes", analytics.fifty_two_week_extremes(f("daily_market"))
    yield "latest_trade_state", analytics.latest_trade_state(f("trades"))
    yield "dim_customer", cust.dim_customer(wh.staged_actions(), wh.table("TaxRate"), f("prospects"))
    yield "dim_trade", trd.dim_trade(f("trades"), f("trade_history"), wh.table("DimSecurity"),
                                     wh.table("DimAccount", 1))
    yield "fact_market_history", facts.fact_market_history(
        f("daily_market"), wh.table("DimSecurity"), wh.table("Financial"), wh.table("DimCompany"))
    yield "check_scd2_histories", audit.check_scd2_histories(wh)
    yield "check_temporal_keys", audit.check_temporal_keys(wh)


def test_plans_stay_in_the_jvm_without_cartesian_joins(wh):
    for name, df in frames(wh):
        plan = plan_of(df)
        for bad in FORBIDDEN:
            assert bad not in plan, f"{name}: {bad}"


def test_references_are_checked_without_collecting_versions(wh):
    assert "collect_set" not in plan_of(audit.check_temporal_keys(wh))


def test_scan_reads_only_needed_columns(spark, small_tables_dir):
    df = analytics.running_cash_balance(read_feed(spark, small_tables_dir, "cash_transactions"))
    plan = plan_of(df)
    assert "ReadSchema: struct<accountid:bigint,ct_dts:timestamp_ntz,ct_amt:double,ct_name:string>" in plan


def test_batch_filter_reaches_the_scan(spark, small_tables_dir):
    plan = plan_of(facts.changed_account_days(read_feed(spark, small_tables_dir, "cash_transactions"), 2))
    assert "LessThanOrEqual(batchid,2)" in plan and "EqualTo(batchid,2)" in plan


def test_only_small_tables_are_gathered_for_joins(spark):
    large = spark.range(1_000_000)
    assert "BroadcastExchange" in plan_of(large.join(spark.range(1_000), "id"))
    assert "BroadcastExchange" not in plan_of(large.join(spark.range(300_000), "id"))  # 2.4 MB


def test_a_table_is_not_gathered_because_its_files_are_small(spark):
    """Keys stored many times over take little room in files, but not as gathered rows."""
    path = new_run_root(spark, "test-small-files")
    spark.range(3_000_000, numPartitions=1).selectExpr("id div 100 AS id").write.parquet(path)
    stored, large = spark.read.parquet(path), spark.range(10_000_000)
    assert "BroadcastExchange" not in plan_of(large.join(stored, "id"))
