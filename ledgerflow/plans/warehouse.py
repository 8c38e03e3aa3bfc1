"""The warehouse: where each table lives, and the history load and per-batch increments.

Layout under the warehouse root (plain Parquet, one writer):

* ``TaxRate``, ``Industry``, ``BatchDate``, ``DimBroker``, ``DimCompany``, ``DimSecurity``,
  ``Financial``: written once by the history load.
* ``DimCustomer/v<b>``, ``DimAccount/v<b>``, ``Prospect/v<b>``: the whole table after
  batch *b* (partitioned by ``iscurrent`` for the dimensions).
* ``DimTrade.closed`` and ``FactWatches.removed``: rows that can no longer change,
  partitioned by the batch that closed them (dynamic overwrite, so a retry is harmless);
  ``DimTrade.open/v<b>`` and ``FactWatches.open/v<b>``: the rows still open after *b*.
  Only open rows are ever rewritten.
* ``FactCashBalances``, ``FactMarketHistory``, ``FactHoldings``: partitioned by ``batchid``;
  a batch overwrites only its own partition.
* ``stage/...``: parsed feeds, and what the next batch needs of earlier ones: the last year of
  market rows per symbol and the sum of cash per account.
* ``DImessages`` and ``Expectations``: the message log and the observed expectation counts,
  partitioned by the step that wrote them.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.rollups import dedupe_by_key
from ledgerflow.plans import account as acct
from ledgerflow.plans import company as comp
from ledgerflow.plans import customer as cust
from ledgerflow.plans import facts
from ledgerflow.plans import reference as ref
from ledgerflow.plans import trade as trd
from ledgerflow.plans.analytics import account_day_totals
from ledgerflow.plans.calendar import batch_dates
from ledgerflow.plans.schemas import WAREHOUSE_DDL, empty_table, schema_of
from ledgerflow.sources.finwire import split_record_types
from ledgerflow.sources.storage import TableStore
from ledgerflow.sources.tables import read_feed

# The tables whose counts a load reports, in order.
LOADED_TABLES = ("TaxRate", "Industry", "BatchDate", "DimBroker", "DimCompany", "DimSecurity",
                 "Financial", "DimCustomer", "DimAccount", "Prospect", "DimTrade",
                 "FactCashBalances", "FactMarketHistory", "FactWatches")
# Facts that only grow: each batch adds its own partition.
BATCH_FACTS = ("FactCashBalances", "FactMarketHistory", "FactHoldings")
BATCHED = {"DimCustomer", "DimAccount", "Prospect", "DimTrade", "FactWatches", *BATCH_FACTS}
VERSIONED = {"DimCustomer": "DimCustomer", "DimAccount": "DimAccount", "Prospect": "Prospect",
             "DimTrade.open": "DimTrade", "FactWatches.open": "FactWatches"}

# Row rules evaluated while tables are written: (table, rule, expression that must hold).
EXPECTATIONS = {
    "DimCustomer": (("invalid_customer_tier", "tier IN (1, 2, 3) AND tier IS NOT NULL"),),
    "FactMarketHistory": (("no_earnings_for_company", "peratio IS NOT NULL"),),
    "DimTrade": (
        ("invalid_trade_commission", "commission IS NULL OR commission <= tradeprice * quantity"),
        ("invalid_trade_fee", "fee IS NULL OR fee <= tradeprice * quantity"),
    ),
}

LOG_COLUMNS = ("messagedateandtime", "batchid", "messagesource", "messagetext", "messagetype",
               "messagedata")


def run_together(steps: Sequence[Callable[[], object]]) -> None:
    """Run independent build steps as concurrent Spark jobs of this session, so small
    tables fill the cluster slots that one job alone leaves idle; the first failure is
    raised once every step has ended."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
    for future in futures:
        future.result()


class Warehouse:
    """A brokerage warehouse rooted at ``root`` and loaded from the feeds in ``feeds_dir``."""

    def __init__(self, spark: SparkSession, feeds_dir: str, root: str):
        self.spark = spark
        self.feeds_dir = feeds_dir
        self.store = TableStore(spark, root)
        # Called after every table write, for instance to log what readers see.
        self.after_write: Callable[[], None] | None = None
        self._feeds: dict[str, DataFrame] = {}
        self._done: set[str] = set()
        self._calendar: dict[int, _dt.date] = {}

    # -- inputs -------------------------------------------------------------------------
    def feed(self, name: str) -> DataFrame:
        if name not in self._feeds:
            self._feeds[name] = read_feed(self.spark, self.feeds_dir, name)
        return self._feeds[name]

    def has_feed(self, name: str) -> bool:
        return self.store.exists(f"{self.feeds_dir.rstrip('/')}/{name}.parquet")

    # -- batches -------------------------------------------------------------------------
    @property
    def calendar(self) -> dict[int, _dt.date]:
        """Every known batch and its business date, from the stored table BatchDate."""
        if not self._calendar:
            self._calendar = dict(sorted(tuple(r) for r in self.store.read("BatchDate").collect()))
        return self._calendar

    def read_calendar(self) -> dict[int, _dt.date]:
        """Store the dates of all batches that the feeds hold now.  The dates of known batches stay."""
        known = self.store.read("BatchDate") if self.store.has("BatchDate") else empty_table(self.spark, "BatchDate")
        known = [tuple(r) for r in known.collect()]
        sent = [tuple(r) for r in batch_dates(self.feed("daily_market"), self.feed("trades")).collect()]
        dates = sorted({**dict(sent), **dict(known)}.items())
        if dates != sorted(known):
            self.store.write("BatchDate", self.spark.createDataFrame(dates, "batchid int, batchdate date").coalesce(1))
        self._calendar = dict(dates)
        return self._calendar

    # -- table access --------------------------------------------------------------------
    def table(self, name: str, batch: int | None = None, since: int = 1) -> DataFrame:
        """A warehouse table as it stands after ``batch``, by default after the last one.

        With ``since``, the rows settled before that batch, which can't change any more, are left out.
        """
        s = self.store
        if batch is None and name in BATCHED:
            batch = max(self.calendar, default=0)
        if name in ("DimCustomer", "DimAccount", "Prospect"):
            return s.read_version(name, batch)
        if name == "DimTrade":
            closed = s.read("DimTrade.closed").where(F.col("batchid").between(since, batch))
            open_rows = s.read_version("DimTrade.open", batch)
            return closed.select(*trd.DIM_TRADE_COLUMNS).unionByName(
                open_rows.select(*trd.DIM_TRADE_COLUMNS))
        if name == "FactWatches":
            removed = s.read("FactWatches.removed").where(F.col("batchid").between(since, batch))
            open_rows = s.read_version("FactWatches.open", batch)
            return removed.select(*facts.FACT_WATCH_COLUMNS).unionByName(
                open_rows.select(*facts.FACT_WATCH_COLUMNS))
        if name in BATCH_FACTS:
            return s.read(name).where(F.col("batchid").between(since, batch))
        return s.read(name)

    def table_now(self, name: str) -> DataFrame:
        """A warehouse table as it stands at this moment, also while a load runs: parts of a
        batch that is still being written don't show."""
        batch = self.store.standing(name)
        return self.table(name, batch) if batch else empty_table(self.spark, name)

    # -- writes with observed expectations ---------------------------------------------
    def _observed(self, table: str, df: DataFrame) -> tuple[DataFrame, Observation | None]:
        rules = EXPECTATIONS.get(table)
        if not rules:
            return df, None
        obs = Observation(f"expect_{table}")
        metrics = []
        for rule, expr in rules:
            holds = F.coalesce(F.expr(expr), F.lit(False))
            metrics += [F.count_if(holds).alias(f"{rule}__passed"),
                        F.count_if(~holds).alias(f"{rule}__failed")]
        return df.observe(obs, *metrics), obs

    def _record_expectations(self, table: str, segment: str, obs: Observation | None) -> None:
        if obs is None:
            return
        got = obs.get
        rows = [(table, rule, int(got[f"{rule}__passed"]), int(got[f"{rule}__failed"]), segment)
                for rule, _ in EXPECTATIONS[table]]
        df = self.spark.createDataFrame(
            rows, "table_name string, rule string, passed bigint, failed bigint, segment string")
        (df.withColumn("step", F.lit(f"{table}:{segment}")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("step")
         .parquet(self.store.path("Expectations")))

    def _write(self, name: str, df: DataFrame, partition_by=(), version: int | None = None,
               segment: str = "all") -> DataFrame:
        df, obs = self._observed(name.split(".")[0], df)
        if version is None:
            out = self.store.write(name, df, partition_by)
        else:
            out = self.store.write_version(name, df, version, partition_by)
        self._record_expectations(name.split(".")[0], segment, obs)
        return out

    def _write_batch(self, name: str, df: DataFrame, batch: int) -> None:
        self._write_partition(name, df, batch)
        self._finished(name, batch)

    def _write_partition(self, name: str, df: DataFrame, batch: int) -> DataFrame:
        df, obs = self._observed(name.split(".")[0], df)
        out = self.store.write_partitions(name, df)
        self._record_expectations(name.split(".")[0], f"{name}:batch={batch}", obs)
        return out

    # -- message log ---------------------------------------------------------------------
    def log(self, step: str, rows: DataFrame) -> None:
        """Write (or on retry replace) the message-log rows of one step."""
        (rows.select(*LOG_COLUMNS).withColumn("logstep", F.lit(step)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("logstep")
         .parquet(self.store.path("DImessages")))

    def messages(self) -> DataFrame:
        if not self.store.exists(self.store.path("DImessages")):
            return self.spark.createDataFrame(
                [], "messagedateandtime timestamp_ntz, batchid int, messagesource string, "
                    "messagetext string, messagetype string, messagedata string, logstep string")
        return self.store.read("DImessages")

    def completed_batches(self) -> set[int]:
        pcr = self.messages().where(F.col("messagetype") == "PCR").select("batchid").distinct()
        return {r[0] for r in pcr.collect()}

    # -- reset ---------------------------------------------------------------------------
    def init(self) -> None:
        """Create (or reset) every table empty and typed, and clear the message log.

        Versioned tables get an empty batch-0 version.  On a reset their later versions and the
        staging tables are emptied too, so nothing of an earlier load can be read.
        """
        s = self.store
        for name in WAREHOUSE_DDL:
            s.set_standing(name, 0)
        for name in ("TaxRate", "Industry", "BatchDate", "DimBroker", "DimCompany", "DimSecurity",
                     "Financial"):
            s.write(name, empty_table(self.spark, name))
        self._calendar.clear()
        for folder, table in VERSIONED.items():
            by = ["iscurrent"] if table in ("DimCustomer", "DimAccount") else []
            for version in {0, *s.versions(folder)}:
                s.write_version(folder, empty_table(self.spark, table), version, by)
        for name in BATCH_FACTS:
            s.write(name, empty_table(self.spark, name), ["batchid"])
        s.write("DimTrade.closed", empty_table(self.spark, "DimTrade"), ["batchid"])
        s.write("FactWatches.removed", empty_table(self.spark, "FactWatches"), ["batchid"])
        for name in s.list_dir(s.path("stage")):
            s.write(f"stage/{name}", self.spark.createDataFrame([], s.read(f"stage/{name}").schema))
        log = self.spark.createDataFrame([], schema_of("DImessages")).withColumn(
            "logstep", F.lit(None).cast("string"))
        s.write("DImessages", log, ["logstep"])
        exp = self.spark.createDataFrame(
            [], "table_name string, rule string, passed bigint, failed bigint, segment string, step string")
        s.write("Expectations", exp, ["step"])
        self._done.clear()

    # -- staging -------------------------------------------------------------------------
    def stage(self) -> None:
        """Parse raw feeds once into staging tables."""
        staged = cust.stage_customer_actions(self.feed("customer_mgmt"))
        self.store.write("stage/CustomerMgmt", staged, ["actiontype"])
        split = split_record_types(self.feed("finwire")).select("file_name", "rectype", "recdate", "value")
        self.store.write("stage/FinWire", split, ["rectype"])

    def staged_actions(self) -> DataFrame:
        return self.store.read("stage/CustomerMgmt")

    # -- history load (batch 1) ----------------------------------------------------------
    def _once(self, step: str, build) -> None:
        """Run a build step once per warehouse object; later calls reuse its table."""
        if step not in self._done:
            build()
            self._done.add(step)

    def _finished(self, name: str, batch: int) -> None:
        """Let readers see a table as of ``batch``, now that all of it is written."""
        self.store.set_standing(name, batch)
        if self.after_write:
            self.after_write()

    def _write_once(self, name: str, df: DataFrame) -> None:
        self.store.write(name, df)
        self._finished(name, 1)

    def build_reference(self) -> None:
        def run():
            codes = self.feed("ref_codes")
            self._write_once("TaxRate", ref.tax_rates(codes))
            self._write_once("Industry", ref.industries(codes))
            self.read_calendar()
            self._finished("BatchDate", 1)
        self._once("reference", run)

    def build_broker(self) -> None:
        self._once("broker", lambda: self._write_once(
            "DimBroker", ref.dim_broker(self.feed("hr_employees"))))

    def build_company(self) -> None:
        self.build_reference()
        self._once("company", lambda: self._write_once(
            "DimCompany", comp.dim_company(self.feed("finwire"), self.store.read("Industry"))))

    def build_security(self) -> None:
        self.build_company()
        self._once("security", lambda: self._write_once(
            "DimSecurity", comp.dim_security(self.feed("finwire"), self.store.read("DimCompany"))))

    def build_financial(self) -> None:
        self.build_company()
        self._once("financial", lambda: self._write_once(
            "Financial", comp.financial(self.feed("finwire"), self.store.read("DimCompany"))))

    def build_staging(self) -> None:
        self._once("staging", self.stage)

    def build_customer(self) -> None:
        self.build_reference()
        self.build_staging()
        self._once("customer", lambda: self._write_customers(cust.dim_customer(
            self.staged_actions(), self.store.read("TaxRate"), self.feed("prospects")), 1))

    def build_account(self) -> None:
        self.build_customer()
        self.build_broker()
        self._once("account", lambda: self._write_accounts(acct.dim_account(
            self.staged_actions(), self.store.read_version("DimCustomer", 1),
            self.store.read("DimBroker")), 1))

    def build_prospect(self) -> None:
        self.build_customer()
        self._once("prospect", lambda: self.change_prospects(1))

    def build_trade(self) -> None:
        self.build_security()
        self.build_account()
        self._once("trade", lambda: self._split_trades(trd.dim_trade(
            self.feed("trades"), self.feed("trade_history"), self.store.read("DimSecurity"),
            self.store.read_version("DimAccount", 1)), 1))

    def build_holdings(self) -> None:
        self.build_trade()
        self._once("holdings", lambda: self.change_holdings(1))

    def build_cash(self) -> None:
        self.build_account()

        def run():
            days = self.store.write("stage/CashDays.b1", account_day_totals(
                self.feed("cash_transactions").where(F.col("batchid") == 1)))
            self.store.write("stage/CashTotals.b1", facts.account_totals(days, "daily_total"))
            self._write_batch("FactCashBalances", facts.fact_cash_balances(
                days, self.store.read_version("DimAccount", 1)), 1)
        self._once("cash", run)

    def build_market(self) -> None:
        self.build_security()
        self.build_financial()

        def run():
            market = self.feed("daily_market")
            self.store.write("stage/MarketYear.b1", facts.last_market_year(
                dedupe_by_key(market.where(F.col("batchid") == 1), ["dm_s_symb"])))
            self._write_batch("FactMarketHistory", facts.fact_market_history(
                market, self.store.read("DimSecurity"), self.store.read("Financial"),
                self.store.read("DimCompany")), 1)
        self._once("market", run)

    def build_watches(self) -> None:
        self.build_customer()
        self.build_security()
        self._once("watches", lambda: self._split_watches(facts.fact_watches(
            self.feed("watch_history"), self.store.read_version("DimCustomer", 1),
            self.store.read("DimSecurity")), 1))

    def load_history(self) -> None:
        """Every table of batch 1.  The builds of each group depend only on tables of
        earlier groups, so a group runs as concurrent jobs."""
        for group in ((self.build_reference, self.build_broker, self.build_staging),
                      (self.build_company, self.build_customer),
                      (self.build_security, self.build_financial, self.build_account,
                       self.build_prospect),
                      (self.build_holdings, self.build_cash, self.build_market, self.build_watches)):
            run_together(group)

    def _write_customers(self, rows: DataFrame, batch: int) -> None:
        self._write("DimCustomer", rows, ["iscurrent"], version=batch, segment="current")
        self._finished("DimCustomer", batch)

    def _write_accounts(self, rows: DataFrame, batch: int) -> None:
        self.store.write_version("DimAccount", rows, batch, ["iscurrent"])
        self._finished("DimAccount", batch)

    def _split_trades(self, rows: DataFrame, batch: int) -> None:
        """Persist trade rows of a batch: closed ones into the closed partitions, the
        rest as the open set after the batch."""
        staged = self.store.write(f"stage/DimTrade.b{batch}", rows)
        self._write_partition("DimTrade.closed", staged.where(F.col("closed")), batch)
        self._write("DimTrade.open", staged.where(~F.col("closed")), version=batch,
                    segment="open")
        self._finished("DimTrade", batch)

    def _split_watches(self, rows: DataFrame, batch: int) -> None:
        staged = self.store.write(f"stage/FactWatches.b{batch}", rows)
        self.store.write_partitions("FactWatches.removed", staged.where(F.col("removed")))
        self.store.write_version("FactWatches.open", staged.where(~F.col("removed")), batch)
        self._finished("FactWatches", batch)

    # -- increments ----------------------------------------------------------------------
    # Each applies the changes of one batch to one table, reading the state after the batch
    # before it; a retried batch leaves the table as a single run would.
    def change_customers(self, batch: int) -> None:
        self._write_customers(cust.dim_customer_incremental(
            self.store.read_version("DimCustomer", batch - 1), self.feed("customer_feed"),
            self.store.read("TaxRate"), self.feed("prospects"), batch, self.calendar[batch]), batch)

    def change_accounts(self, batch: int) -> None:
        self._write_accounts(acct.dim_account_incremental(
            self.store.read_version("DimAccount", batch - 1), self.feed("account_feed"),
            self.store.read_version("DimCustomer", batch), self.store.read("DimBroker"), batch, self.calendar[batch]), batch)

    def change_prospects(self, batch: int) -> None:
        customers = self.store.read_version("DimCustomer", batch).where(F.col("iscurrent"))
        before = self.store.read(f"stage/Prospects.b{batch - 1}") if batch > 1 else None
        state = self.store.write(f"stage/Prospects.b{batch}", cust.prospect_state(self.feed("prospects"), batch, before))
        self.store.write_version("Prospect", cust.prospect_table(
            state, customers, batch, self.calendar), batch)
        self._finished("Prospect", batch)

    def change_trades(self, batch: int) -> None:
        self._split_trades(trd.dim_trade_incremental(
            self.store.read_version("DimTrade.open", batch - 1),
            self.table("DimTrade", batch - 1).select("tradeid"), self.feed("trades"),
            self.store.read("DimSecurity"), self.store.read_version("DimAccount", batch), batch), batch)

    def change_holdings(self, batch: int) -> None:
        """Without a feed of holding changes the table stays empty."""
        if self.has_feed("holding_history"):
            self._write_batch("FactHoldings", trd.fact_holdings(
                self.feed("holding_history"), self.table("DimTrade", batch), batch), batch)

    def change_cash(self, batch: int) -> None:
        days = self.store.write(f"stage/CashDays.b{batch}", facts.changed_account_days(
            self.feed("cash_transactions"), batch))
        before = self.store.read(f"stage/CashTotals.b{batch - 1}")
        self.store.write(f"stage/CashTotals.b{batch}", facts.account_totals(days, "added", before))
        self._write_batch("FactCashBalances", facts.fact_cash_balances_incremental(
            days, before, self.store.read_version("DimAccount", batch), batch), batch)

    def change_market(self, batch: int) -> None:
        market, before = self.feed("daily_market"), self.store.read(f"stage/MarketYear.b{batch - 1}")
        self.store.write(f"stage/MarketYear.b{batch}", facts.last_market_year(
            before.unionByName(market.where(F.col("batchid") == batch).distinct())))
        self._write_batch("FactMarketHistory", facts.fact_market_history_incremental(
            facts.market_rows_in_reach(market, before, batch), self.store.read("DimSecurity"),
            self.store.read("Financial"), self.store.read("DimCompany"), batch), batch)

    def change_watches(self, batch: int) -> None:
        self._split_watches(facts.fact_watches_incremental(
            self.store.read_version("FactWatches.open", batch - 1), self.feed("watch_history"),
            self.store.read_version("DimCustomer", batch), self.store.read("DimSecurity"), batch), batch)

    def apply_batch(self, batch: int) -> None:
        """Apply change batch ``batch`` (2 or later).  Customers come first; accounts, prospects
        and watches need the new customers; trades and cash need the new accounts; holdings
        need the new trades; market history needs neither.  Each group runs as concurrent jobs."""
        def trades_and_holdings(batch: int) -> None:
            self.change_trades(batch)
            self.change_holdings(batch)

        for group in ((self.change_customers, self.change_market),
                      (self.change_accounts, self.change_prospects, self.change_watches),
                      (trades_and_holdings, self.change_cash)):
            run_together([partial(change, batch) for change in group])

    # -- validation ----------------------------------------------------------------------
    def validate(self, batch: int, clock: _dt.datetime | None = None) -> None:
        """Log the batch's validation metrics, then its completion record."""
        from ledgerflow.plans.quality import batch_validation, completion_record
        at = clock or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        self.log(f"validation-b{batch}", batch_validation(self, batch, at))
        self.log(f"pcr-b{batch}", completion_record(self.spark, batch, at))

    def row_counts(self, batch: int | None = None) -> DataFrame:
        parts = [self.table(n, batch).select(F.lit(n).alias("table_name")) for n in LOADED_TABLES]
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
