"""Runnable jobs: each takes a session and the folder holding the raw feed tables, does its
work on Spark, and returns its result as a DataFrame.

Jobs that write tables do so in folders of their own under the session's shared root
(``ledgerflow.session.shared_root``) and return their table read back from storage.
"""

from __future__ import annotations

import hashlib
import pathlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.compare import bag_difference
from ledgerflow.plans import analytics
from ledgerflow.plans import company as comp
from ledgerflow.plans import customer as cust
from ledgerflow.plans import (audit, declared, gains, layout, publishing, quality, revenue, statements, timeline,
                              unloaded)
from ledgerflow.plans.loads import load_incremental, log_visibility
from ledgerflow.plans.oneshot import load_one_shot
from ledgerflow.plans.warehouse import LOADED_TABLES, Warehouse
from ledgerflow.session import apply_defaults, new_run_root, shared_root
from ledgerflow.sources.storage import TableStore
from ledgerflow.sources.tables import FEEDS, read_feed


def new_warehouse(spark: SparkSession, tables_dir: str, label: str = "warehouse") -> Warehouse:
    apply_defaults(spark)
    return Warehouse(spark, tables_dir, new_run_root(spark, label))


# Per session and state of the feeds: the warehouse whose tables jobs build one by one, so jobs
# that need the same tables reuse them.
_SHARED: dict[tuple[str, str], Warehouse] = {}


def _feeds_digest(spark: SparkSession, tables_dir: str) -> str:
    """Digest of this library's source and of the feed files (path, size and time of change), so
    neither changed code nor changed data reuses old tables."""
    source = hashlib.sha1()
    package = pathlib.Path(__file__).resolve().parent.parent
    for path in sorted(package.rglob("*.py")):
        source.update(path.read_bytes())
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{tables_dir.rstrip('/')}/{{{','.join(FEEDS)}}}.parquet")
             .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"))
             .collect()[0])
    source.update(f"{files['n']}|{files['h']}".encode())
    return source.hexdigest()[:16]


def shared_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """This session's warehouse for single tables.  Each table is written once and never again,
    so a returned DataFrame stays readable whatever runs after it."""
    apply_defaults(spark)
    key = (spark.sparkContext.applicationId, f"{shared_root(spark)}/{_feeds_digest(spark, tables_dir)}")
    if key not in _SHARED:
        _SHARED[key] = new_warehouse(spark, tables_dir, "tables")
    return _SHARED[key]


def reset_shared() -> None:
    """Forget shared warehouses, so the next job builds from scratch."""
    _SHARED.clear()


def loaded_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A warehouse after the full audited load of all batches.

    Every load has a folder of its own and is reused only once it is finished, also by later
    sessions; so sessions loading side by side don't disturb each other.
    """
    apply_defaults(spark)
    folder = f"{shared_root(spark)}/warehouse-{_feeds_digest(spark, tables_dir)}"
    for run in sorted(TableStore(spark, folder).list_dir(folder)):
        wh = Warehouse(spark, tables_dir, f"{folder}/{run}")
        if wh.store.has("AuditReport"):  # written last
            return wh
    wh = Warehouse(spark, tables_dir, f"{folder}/{uuid.uuid4().hex[:12]}")
    load_incremental(wh)
    return wh


def _feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_defaults(spark)
    return read_feed(spark, tables_dir, name)


# -- analytics over raw feeds --------------------------------------------------------------
def prospect_marketing_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.prospect_marketing_tags(_feed(spark, tables_dir, "prospects"))


def fifty_two_week_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.fifty_two_week_extremes(_feed(spark, tables_dir, "daily_market"))


def trailing_eps(spark: SparkSession, tables_dir: str) -> DataFrame:
    fin = comp.fin_records_by_company(_feed(spark, tables_dir, "finwire"))
    return analytics.trailing_eps(fin)


def running_cash_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.running_cash_balance(_feed(spark, tables_dir, "cash_transactions"))


def trade_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.trade_lifecycle(_feed(spark, tables_dir, "trade_history"))


def latest_trade_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_trade_state(_feed(spark, tables_dir, "trades"))


def prospect_snapshot_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.prospect_snapshot_runs(_feed(spark, tables_dir, "prospects"))


def monthly_account_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.monthly_account_statements(*[
        _feed(spark, tables_dir, name)
        for name in ("cash_transactions", "holding_history", "trades", "daily_market")])


def account_activity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.account_timeline(timeline.account_events(*[
        _feed(spark, tables_dir, name) for name in ("cash_transactions", "trades", "trade_history", "customer_mgmt")]))


def realized_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gains.realized_gains(_feed(spark, tables_dir, "trades"))


# -- staging -------------------------------------------------------------------------------
def finwire_record_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, tables_dir)
    wh.build_staging()
    return wh.store.read("stage/FinWire").select("file_name", "rectype", "recdate", "value")


def stage_customer_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, tables_dir)
    wh.build_staging()
    return wh.staged_actions().select(*cust.STAGED_ACTION_COLUMNS)


def reference_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, tables_dir)
    wh.build_reference()
    return wh.store.read("TaxRate")


# -- history load --------------------------------------------------------------------------
def dim_broker(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, tables_dir)
    wh.build_broker()
    return wh.table("DimBroker")


def dim_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, tables_dir)
    wh.build_company()
    return wh.table("DimCompany").select(*comp.DIM_COMPANY_COLUMNS)


def dim_security(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, tables_dir)
    wh.build_security()
    return wh.table("DimSecurity").select(*comp.DIM_SECURITY_COLUMNS)


def financial(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, tables_dir)
    wh.build_financial()
    return wh.table("Financial").select(*comp.FINANCIAL_COLUMNS)


def dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, tables_dir)
    wh.build_customer()
    return wh.table("DimCustomer", 1).select(*cust.DIM_CUSTOMER_COLUMNS)


def dim_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerflow.plans.account import DIM_ACCOUNT_COLUMNS
    wh = shared_warehouse(spark, tables_dir)
    wh.build_account()
    return wh.table("DimAccount", 1).select(*DIM_ACCOUNT_COLUMNS)


def dim_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerflow.plans.trade import DIM_TRADE_COLUMNS
    wh = shared_warehouse(spark, tables_dir)
    wh.build_trade()
    return wh.table("DimTrade", 1).select(*DIM_TRADE_COLUMNS)


def fact_cash_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerflow.plans.facts import FACT_CASH_COLUMNS
    wh = shared_warehouse(spark, tables_dir)
    wh.build_cash()
    return wh.table("FactCashBalances", 1).select(*FACT_CASH_COLUMNS)


def fact_market_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerflow.plans.facts import FACT_MARKET_COLUMNS
    wh = shared_warehouse(spark, tables_dir)
    wh.build_market()
    return wh.table("FactMarketHistory", 1).select(*FACT_MARKET_COLUMNS)


def fact_watches(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerflow.plans.facts import FACT_WATCH_COLUMNS
    wh = shared_warehouse(spark, tables_dir)
    wh.build_watches()
    return wh.table("FactWatches", 1).select(*FACT_WATCH_COLUMNS)


def fact_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = shared_warehouse(spark, tables_dir)
    wh.build_holdings()
    return wh.table("FactHoldings", 1)


# -- increments (whole tables after batch ``batch``, or that batch's appended rows) --------
def dim_customer_incremental(spark: SparkSession, tables_dir: str, batch: int = 3) -> DataFrame:
    return loaded_warehouse(spark, tables_dir).table("DimCustomer", batch).select(*cust.DIM_CUSTOMER_COLUMNS)


def dim_account_incremental(spark: SparkSession, tables_dir: str, batch: int = 3) -> DataFrame:
    from ledgerflow.plans.account import DIM_ACCOUNT_COLUMNS
    return loaded_warehouse(spark, tables_dir).table("DimAccount", batch).select(*DIM_ACCOUNT_COLUMNS)


def dim_trade_incremental(spark: SparkSession, tables_dir: str, batch: int = 3) -> DataFrame:
    from ledgerflow.plans.trade import DIM_TRADE_COLUMNS
    return loaded_warehouse(spark, tables_dir).table("DimTrade", batch).select(*DIM_TRADE_COLUMNS)


def fact_cash_balances_incremental(spark: SparkSession, tables_dir: str, batch: int = 3) -> DataFrame:
    from ledgerflow.plans.facts import FACT_CASH_COLUMNS
    wh = loaded_warehouse(spark, tables_dir)
    return wh.table("FactCashBalances", batch).where(F.col("batchid") == batch).select(*FACT_CASH_COLUMNS)


def fact_market_history_incremental(spark: SparkSession, tables_dir: str, batch: int = 3) -> DataFrame:
    from ledgerflow.plans.facts import FACT_MARKET_COLUMNS
    wh = loaded_warehouse(spark, tables_dir)
    return wh.table("FactMarketHistory", batch).where(F.col("batchid") == batch).select(*FACT_MARKET_COLUMNS)


def fact_watches_incremental(spark: SparkSession, tables_dir: str, batch: int = 3) -> DataFrame:
    from ledgerflow.plans.facts import FACT_WATCH_COLUMNS
    return loaded_warehouse(spark, tables_dir).table("FactWatches", batch).select(*FACT_WATCH_COLUMNS)


def fact_holdings_incremental(spark: SparkSession, tables_dir: str, batch: int = 3) -> DataFrame:
    return loaded_warehouse(spark, tables_dir).table("FactHoldings", batch).where(F.col("batchid") == batch)


def prospect_dimension(spark: SparkSession, tables_dir: str, batch: int = 3) -> DataFrame:
    return loaded_warehouse(spark, tables_dir).table("Prospect", batch).select(*cust.PROSPECT_COLUMNS)


# -- whole loads ---------------------------------------------------------------------------
def load_warehouse_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_warehouse(spark, tables_dir).row_counts(3)


# -- quality and audit ---------------------------------------------------------------------
LOG_COLUMNS = ("batchid", "messagesource", "messagetext", "messagetype", "messagedata")


def batch_validation(spark: SparkSession, tables_dir: str, batch: int = 3) -> DataFrame:
    log = loaded_warehouse(spark, tables_dir).messages()
    return log.where((F.col("messagetype") == "Validation") & (F.col("batchid") == batch)) \
        .select(*LOG_COLUMNS)


def quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = loaded_warehouse(spark, tables_dir).messages()
    return log.where(F.col("messagetype") == "Alert").select(*LOG_COLUMNS)


def visibility_snapshot(spark: SparkSession, tables_dir: str, joined: bool = True) -> DataFrame:
    return log_visibility(loaded_warehouse(spark, tables_dir), joined).select(*LOG_COLUMNS)


def expectation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.expectation_counts(loaded_warehouse(spark, tables_dir))


def source_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_warehouse(spark, tables_dir).store.read("ControlTotals")


def audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_warehouse(spark, tables_dir).store.read("AuditReport")


def load_visibility_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load with snapshots of what readers see, and report how each table's count moved."""
    wh = new_warehouse(spark, tables_dir, "watched-load")
    load_incremental(wh, snapshots=True)
    return quality.visible_count_moves(wh.messages(), max(wh.calendar))


def _totals_and_log(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    return wh.store.read("ControlTotals"), wh.messages()


def check_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, tables_dir)
    return audit.check_completeness(spark, *_totals_and_log(wh), [*wh.calendar])


def check_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, tables_dir)
    return audit.check_row_counts(wh, wh.store.read("ControlTotals"))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.check_unique_keys(loaded_warehouse(spark, tables_dir))


def check_scd2_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.check_scd2_histories(loaded_warehouse(spark, tables_dir))


def check_batch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.check_batch_coverage(loaded_warehouse(spark, tables_dir))


def check_batch_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.check_batch_windows(loaded_warehouse(spark, tables_dir))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.check_domains(loaded_warehouse(spark, tables_dir))


def check_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.check_formats(loaded_warehouse(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.check_foreign_keys(loaded_warehouse(spark, tables_dir))


def check_temporal_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.check_temporal_keys(loaded_warehouse(spark, tables_dir))


def check_count_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, tables_dir)
    totals, log = _totals_and_log(wh)
    return audit.check_count_deltas(spark, log, totals, [*wh.calendar])


def check_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals, log = _totals_and_log(loaded_warehouse(spark, tables_dir))
    return audit.check_alert_counts(log.where(F.col("messagetype") == "Alert"), totals)


def check_row_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.check_row_invariants(loaded_warehouse(spark, tables_dir))


def check_cross_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.check_cross_table(loaded_warehouse(spark, tables_dir))


def check_count_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, tables_dir)
    return audit.check_count_stability(spark, wh.messages(), [*wh.calendar])


def check_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.check_holdings(loaded_warehouse(spark, tables_dir))


# -- feeds ---------------------------------------------------------------------------------
def feed_text_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerflow.plans.feeds import feed_text_round_trip as round_trip
    apply_defaults(spark)
    return round_trip(spark, tables_dir, new_run_root(spark, "extracts"))


def convert_feeds_to_parquet(spark: SparkSession, tables_dir: str, files: int = 8) -> DataFrame:
    from ledgerflow.plans.feeds import convert_to_parquet
    apply_defaults(spark)
    return convert_to_parquet(spark, tables_dir, new_run_root(spark, "parquet-feeds"), files)


def ingest_raw_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerflow.plans.feeds import ingest_from_specs, raw_feed_specs
    apply_defaults(spark)
    store = TableStore(spark, new_run_root(spark, "ingest"))
    return ingest_from_specs(spark, raw_feed_specs(tables_dir), store)


# -- the load of all batches at once, and the layout for lookups ---------------------------
def _one_shot(spark: SparkSession, tables_dir: str) -> Warehouse:
    wh = new_warehouse(spark, tables_dir, "one-shot")
    load_one_shot(wh)
    return wh


def load_warehouse_one_shot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All batches at once into a fresh warehouse; one row per table with its count."""
    return _one_shot(spark, tables_dir).row_counts()


def load_warehouse_one_shot_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table of the load of all batches at once against the batch-by-batch load.  Keys of
    versions are made of natural key and effective date, so equal keys name the same version."""
    by_batch, at_once = loaded_warehouse(spark, tables_dir), _one_shot(spark, tables_dir)
    rows = [bag_difference(by_batch.table(name), at_once.table(name)).select(
        F.lit(name).alias("table_name"), F.col("left_rows").alias("incremental_rows"),
        F.col("right_rows").alias("one_shot_rows"), F.col("only_left").alias("only_incremental"),
        F.col("only_right").alias("only_one_shot"),
        (F.col("only_left") + F.col("only_right") == 0).alias("same")) for name in LOADED_TABLES]
    return reduce(DataFrame.unionByName, rows)


def audit_one_shot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table checks of the load of all batches at once: tests and failures per check.  The failed
    tests with their figures go to the table ``FailedTests`` of that warehouse."""
    wh = _one_shot(spark, tables_dir)
    totals = wh.store.write("ControlTotals", quality.source_control_totals(wh))
    results = wh.store.write("TestResults", audit.check_results(audit.table_checks(wh, totals)))
    wh.store.write("FailedTests", results.where(~F.col("passed")).drop("passed"))
    return results.groupBy("check_name").agg(F.count(F.lit(1)).alias("tests"),
                                             F.count_if(~F.col("passed")).alias("failed"))


def clustered_fact_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustered copies of the large tables, and what their files hold."""
    store = TableStore(spark, new_run_root(spark, "clustered"))
    return layout.clustered_tables(loaded_warehouse(spark, tables_dir), store)


def enforce_declared_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded tables written under declared schemas: rows kept and set apart, repeated keys, lost references."""
    store = TableStore(spark, new_run_root(spark, "declared"))
    return declared.write_declared(loaded_warehouse(spark, tables_dir), store)


# -- reports over the loaded warehouse -----------------------------------------------------
def trade_revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = loaded_warehouse(spark, tables_dir)
    return revenue.trade_revenue_cube(*[wh.table(name) for name in ("DimTrade", "DimBroker", "DimCustomer", "DimCompany")])


def unloaded_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unloaded.unloaded_records(loaded_warehouse(spark, tables_dir))


def warehouse_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changed rows of every batch, written to a folder of their own, with their counts."""
    store = TableStore(spark, new_run_root(spark, "changes"))
    return publishing.change_feed(loaded_warehouse(spark, tables_dir), store)
