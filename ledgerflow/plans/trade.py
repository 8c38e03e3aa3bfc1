"""The trade table (one accumulating row per trade) and holding changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codes import STATUS_LABELS, TRADE_TYPE_LABELS
from ledgerflow.functions.expressions import date_key, decode, time_key
from ledgerflow.operators.rollups import latest_record
from ledgerflow.operators.temporal import as_of_join
from ledgerflow.plans.analytics import TRADE_COLUMNS, trade_lifecycle

DIM_TRADE_COLUMNS = (
    "tradeid", "sk_brokerid", "sk_createdateid", "sk_createtimeid", "sk_closedateid",
    "sk_closetimeid", "status", "type", "cashflag", "sk_securityid", "sk_companyid", "quantity",
    "bidprice", "sk_customerid", "sk_accountid", "executedby", "tradeprice", "fee", "commission",
    "tax", "batchid", "closed",
)

# Columns an update of an open trade overwrites.
MUTABLE_TRADE_COLUMNS = (
    "status", "sk_closedateid", "sk_closetimeid", "quantity", "bidprice", "executedby",
    "tradeprice", "fee", "commission", "tax", "closed",
)

FACT_HOLDINGS_COLUMNS = (
    "tradeid", "currenttradeid", "sk_customerid", "sk_accountid", "sk_securityid",
    "sk_companyid", "sk_dateid", "sk_timeid", "currentprice", "currentholding", "batchid",
)


def _close_ts(status_code: Column, ts: Column) -> Column:
    return F.when(status_code.isin("CMPT", "CNCL"), ts)


def _security_versions(dim_security: DataFrame) -> DataFrame:
    return dim_security.select(F.col("symbol").alias("__s_symb"), "sk_securityid", "sk_companyid",
                               "effectivedate", "enddate")


def _account_versions(dim_account: DataFrame) -> DataFrame:
    return dim_account.select(F.col("accountid").alias("__a_id"), "sk_accountid", "sk_customerid",
                              "sk_brokerid", "effectivedate", "enddate")


def _attach_keys_as_of(trades: DataFrame, dim_security: DataFrame, dim_account: DataFrame,
                       at: str) -> DataFrame:
    sec = _security_versions(dim_security)
    with_sec = as_of_join(trades, sec, [("t_s_symb", "__s_symb")], F.to_date(F.col(at)))
    with_sec = with_sec.drop("__s_symb", "effectivedate", "enddate")
    acct = _account_versions(dim_account)
    with_acct = as_of_join(with_sec, acct, [("t_ca_id", "__a_id")], F.to_date(F.col(at)))
    return with_acct.drop("__a_id", "effectivedate", "enddate")


def _trade_row(df: DataFrame, create_ts: str, status_code: str, close_ts: str, batch: Column) -> DataFrame:
    derived = {
        "tradeid": F.col("t_id"),
        "sk_createdateid": date_key(create_ts),
        "sk_createtimeid": time_key(create_ts),
        "sk_closedateid": date_key(close_ts),
        "sk_closetimeid": time_key(close_ts),
        "status": decode(status_code, STATUS_LABELS),
        "type": decode("t_tt_id", TRADE_TYPE_LABELS),
        "cashflag": F.col("t_is_cash") == 1,
        "batchid": batch.cast("int"),
        "closed": F.col(close_ts).isNotNull(),
    }
    return df.select(*[derived.get(c, F.col(c)).alias(c) for c in DIM_TRADE_COLUMNS])


def dim_trade(trades: DataFrame, trade_history: DataFrame, dim_security: DataFrame,
              dim_account: DataFrame) -> DataFrame:
    """DimTrade after batch 1: one row per trade that has status history, with lifecycle
    times, decoded labels, and security, company, account, customer and broker keys of
    the versions valid on the creation date."""
    values = [c for c in TRADE_COLUMNS if c != "t_id"]
    hist_trades = latest_record(trades.where(F.col("batchid") == 1), ["t_id"],
                                ["t_dts"], values)
    life = trade_lifecycle(trade_history)
    joined = hist_trades.join(life, hist_trades["t_id"] == life["tradeid"]).drop("tradeid")
    keyed = _attach_keys_as_of(joined, dim_security, dim_account, "create_ts")
    return _trade_row(keyed, "create_ts", "last_status", "close_ts", F.lit(1))


def trade_changes(trades: DataFrame, batch: int) -> DataFrame:
    """Per trade changed in ``batch``: its latest row by (t_dts, cdc_dsn) and the time of
    its earliest row in the batch."""
    values = [c for c in TRADE_COLUMNS if c != "t_id"]
    return latest_record(trades.where(F.col("batchid") == batch), ["t_id"], ["t_dts", "cdc_dsn"],
                         values, extra=[F.min("t_dts").alias("first_dts")])


def dim_trade_incremental(open_trades: DataFrame, known_ids: DataFrame, trades: DataFrame,
                          dim_security: DataFrame, dim_account: DataFrame, batch: int) -> DataFrame:
    """New and updated trade rows of one batch.

    ``open_trades`` are the trade rows not yet closed; ``known_ids`` holds the ids of every
    trade in the table (``tradeid``).  New trades are inserted with keys from the current
    security and account versions; open trades take the mutable columns of their latest
    row and batch ``batch``; closed trades never change.  Returns the changed and inserted
    rows together with the untouched open ones, i.e. the open part after the batch plus
    the trades that closed in it.
    """
    changes = trade_changes(trades, batch).withColumn(
        "__close_ts", _close_ts(F.col("t_st_id"), F.col("t_dts")))

    # The long list of known ids is first cut down to the few that the batch names.
    known = known_ids.join(changes.select(F.col("t_id").alias("tradeid")), "tradeid", "left_semi")
    new = changes.join(known, changes["t_id"] == known["tradeid"], "left_anti")
    # The current versions are open-ended, so valid on any date up to the end of time.
    new_keyed = _attach_keys_as_of(new.withColumn("__at", F.lit("9999-12-30").cast("date")),
                                   dim_security.where(F.col("iscurrent")),
                                   dim_account.where(F.col("iscurrent")), "__at")
    inserted = _trade_row(new_keyed, "first_dts", "t_st_id", "__close_ts", F.lit(batch))

    upd = changes.select(
        F.col("t_id").alias("tradeid"),
        decode("t_st_id", STATUS_LABELS).alias("status"),
        date_key("__close_ts").alias("sk_closedateid"),
        time_key("__close_ts").alias("sk_closetimeid"),
        "quantity", "bidprice", "executedby", "tradeprice", "fee", "commission", "tax",
        F.col("__close_ts").isNotNull().alias("closed"))
    updated = (open_trades.drop(*MUTABLE_TRADE_COLUMNS, "batchid")
               .join(upd, "tradeid")
               .withColumn("batchid", F.lit(batch))
               .select(*DIM_TRADE_COLUMNS))
    untouched = open_trades.join(upd.select("tradeid"), "tradeid", "left_anti")
    return untouched.select(*DIM_TRADE_COLUMNS).unionByName(updated).unionByName(inserted)


def fact_holdings(holding_history: DataFrame, dim_trade_after: DataFrame, batch: int) -> DataFrame:
    """Holding changes of one batch: the position after each trade that changed a holding,
    with that trade's keys, price and close date and time.

    ``dim_trade_after`` is DimTrade after the batch.  A change sent more than once counts
    once.  The first batch may name any trade, a later one only trades touched in it; a
    change whose trade is missing is dropped.
    """
    changes = holding_history.where(F.col("batchid") == batch).distinct()
    trades = dim_trade_after if batch == 1 else dim_trade_after.where(F.col("batchid") == batch)
    trades = trades.drop("batchid")
    return changes.join(trades, changes["hh_t_id"] == trades["tradeid"]).select(
        F.col("hh_h_t_id").alias("tradeid"), F.col("hh_t_id").alias("currenttradeid"),
        "sk_customerid", "sk_accountid", "sk_securityid", "sk_companyid",
        F.col("sk_closedateid").alias("sk_dateid"), F.col("sk_closetimeid").alias("sk_timeid"),
        F.col("tradeprice").alias("currentprice"), F.col("hh_after_qty").alias("currentholding"),
        F.lit(batch).alias("batchid"))
