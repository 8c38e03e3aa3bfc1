"""Analytic queries over the raw feeds that feed the warehouse rules: marketing tags,
52-week extremes, trailing EPS, running cash balances, trade lifecycles, latest trade
state and prospect snapshot runs.  Each takes DataFrames and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import marketing_nameplate
from ledgerflow.operators.rollups import dedupe_by_key, latest_record, runs
from ledgerflow.operators.temporal import rolling_extrema, running_total, trailing_sum

# The 21 descriptive columns of a prospect snapshot row.
PROSPECT_ATTRIBUTES = (
    "lastname", "firstname", "middleinitial", "gender", "addressline1", "addressline2",
    "postalcode", "city", "state", "country", "phone", "income", "numbercars",
    "numberchildren", "maritalstatus", "age", "creditrating", "ownorrentflag", "employer",
    "numbercreditcards", "networth",
)

TRADE_COLUMNS = (
    "t_id", "t_dts", "t_st_id", "t_tt_id", "t_is_cash", "t_s_symb", "quantity", "bidprice",
    "t_ca_id", "executedby", "tradeprice", "fee", "commission", "tax",
)

# Rows of a year of trading: the frame of the 52-week extremes.
YEAR_OF_ROWS = 365


def nameplate_of(df: DataFrame) -> F.Column:
    """The marketing nameplate of a prospect-shaped frame."""
    return marketing_nameplate("networth", "income", "numberchildren", "numbercreditcards",
                               "age", "creditrating", "numbercars")


def prospect_marketing_tags(prospects: DataFrame) -> DataFrame:
    """Every prospect snapshot row with the '+'-joined labels of the rules it meets."""
    return prospects.select("agencyid", "batchid",
                            nameplate_of(prospects).alias("marketingnameplate"))


def fifty_two_week_extremes(daily_market: DataFrame, rows: int = YEAR_OF_ROWS) -> DataFrame:
    """Per symbol and market day: highest high and lowest low over the day and the
    ``rows - 1`` trading rows before it, each with the earliest date it occurred.

    Rows are shuffled once, by symbol: de-duplication and every window reuse it."""
    market = dedupe_by_key(daily_market, ["dm_s_symb"])
    out = rolling_extrema(market, ["dm_s_symb"], "dm_date", rows, "dm_high", "dm_low",
                          out=("high52", "high52_date", "low52", "low52_date"),
                          tie_breakers=["dm_high", "dm_low", "dm_close", "dm_vol", "batchid"])
    return out.select("dm_s_symb", "dm_date", "high52", "high52_date", "low52", "low52_date")


def trailing_eps(financial_lines: DataFrame) -> DataFrame:
    """Per report: the sum of the company's basic EPS over its up to four previous
    reports, by quarter start; NULL for the first.

    ``financial_lines`` is the parsed FIN records with a resolved ``companyid``.
    """
    fin = financial_lines.select(
        "companyid", F.col("fi_year"), F.col("fi_qtr"), F.col("fi_qtr_start_date"),
        F.col("fi_basic_eps").alias("eps"), F.col("posted_at"))
    out = trailing_sum(fin, ["companyid"], ["fi_qtr_start_date", "posted_at", "fi_year", "fi_qtr", "eps"],
                       "eps", 4, "eps4")
    return out.select("companyid", "fi_year", "fi_qtr", "fi_qtr_start_date", "eps", "eps4")


def account_day_totals(cash: DataFrame, *also: Column) -> DataFrame:
    """Net amount per account and day, rows equal in account, time, amount and text once, and
    any further aggregates of these rows (``amount`` and ``batchid``, where first sent).

    Raw rows are shuffled once on (account, day): duplicates share both, so the
    de-duplication and the daily sum run in place, and an account holding a tenth of
    all rows is spread over its days.  Amounts are summed as decimals (exact cents).
    """
    keyed = cash.select("accountid", "ct_dts", "ct_amt", "ct_name", "batchid",
                        F.to_date("ct_dts").alias("day"))
    unique = (keyed.repartition("accountid", "day")
              .groupBy("accountid", "day", "ct_dts", "ct_amt", "ct_name")
              .agg(F.min("batchid").alias("batchid"))
              .withColumn("amount", F.col("ct_amt").cast("decimal(20,2)")))
    return unique.groupBy("accountid", "day").agg(F.sum("amount").alias("daily_total"), *also)


def running_cash_balance(cash_transactions: DataFrame) -> DataFrame:
    """Daily net movement and end-of-day running balance per account, on days with
    activity, over all batches.  The running window sees one row per active day."""
    daily = account_day_totals(cash_transactions)
    balance = running_total(daily, ["accountid"], ["day"], "daily_total", "balance")
    return balance.select("accountid", "day",
                          F.col("daily_total").cast("double").alias("daily_total"),
                          F.col("balance").cast("double").alias("balance"))


def trade_lifecycle(trade_history: DataFrame) -> DataFrame:
    """Per trade: creation time, last status (greatest status among rows at the last
    time), closing time when that status is CMPT or CNCL, and number of distinct changes."""
    hist = dedupe_by_key(trade_history.select("tradeid", "th_dts", "status"), ["tradeid"])
    agg = hist.groupBy("tradeid").agg(
        F.min("th_dts").alias("create_ts"),
        F.max(F.struct("th_dts", "status")).alias("__last"),
        F.count(F.lit(1)).alias("changes"))
    return agg.select(
        "tradeid", "create_ts",
        F.col("__last.th_dts").alias("last_ts"),
        F.col("__last.status").alias("last_status"),
        F.when(F.col("__last.status").isin("CMPT", "CNCL"), F.col("__last.th_dts")).alias("close_ts"),
        "changes")


def latest_trade_state(trades: DataFrame) -> DataFrame:
    """The whole latest record of each trade across history and change batches, by
    (t_dts, cdc_dsn) with NULL sequence lowest, plus first time, batches, last flag and
    number of distinct rows.  One shuffle on t_id serves de-duplication and aggregation."""
    rows = dedupe_by_key(trades, ["t_id"])
    values = [c for c in TRADE_COLUMNS if c != "t_id"] + ["cdc_flag"]
    latest = latest_record(rows, ["t_id"], ["t_dts", "cdc_dsn", "batchid"], values, extra=[
        F.min("t_dts").alias("first_dts"), F.min("batchid").alias("first_batch"),
        F.max("batchid").alias("last_batch"), F.count(F.lit(1)).alias("rows")])
    return latest.select(*TRADE_COLUMNS, "first_dts", "first_batch", "last_batch",
                         F.col("cdc_flag").alias("last_flag"), "rows")


def prospect_snapshot_runs(prospects: DataFrame) -> DataFrame:
    """Runs of unchanged prospect values over consecutive snapshots."""
    collapsed = runs(prospects, ["agencyid"], "batchid", PROSPECT_ATTRIBUTES)
    return collapsed.select("agencyid", "first_batch", "last_batch")
