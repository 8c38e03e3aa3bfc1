"""Change batches applied to small hand-made tables with known results.  All names, codes and
amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.plans.account import dim_account_incremental
from ledgerflow.plans.analytics import account_day_totals
from ledgerflow.plans.customer import dim_customer_incremental
from ledgerflow.plans.facts import (account_totals, changed_account_days, fact_cash_balances_incremental,
                                    fact_watches_incremental, last_market_year, market_rows_in_reach,
                                    with_year_extremes)
from ledgerflow.plans.schemas import schema_of
from ledgerflow.plans.trade import dim_trade_incremental, fact_holdings
from ledgerflow.sources.tables import read_feed

START, DAY2, END = dt.date(2017, 1, 1), dt.date(2017, 7, 8), dt.date(9999, 12, 31)
CURRENT = {"iscurrent": True, "batchid": 1, "effectivedate": START, "enddate": END}


def rows(spark, schema, *given: dict):
    """A table of the given values, NULL elsewhere."""
    schema = schema_of(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in given], schema)


def feed(spark, tables_dir, name, *given: dict):
    return rows(spark, read_feed(spark, tables_dir, name).schema, *given)


def test_customers_change_unless_their_tax_code_is_unknown(spark, small_tables_dir):
    dim = rows(spark, "DimCustomer", *[
        {**CURRENT, "sk_customerid": i, "customerid": i, "lastname": "Old", "creditrating": 700} for i in (1, 2, 3)])
    sent = {"cdc_flag": "U", "status": "ACTV", "batchid": 2, "lcl_tx_id": "T1"}
    changes = feed(spark, small_tables_dir, "customer_feed",
                   {**sent, "customerid": 1, "cdc_dsn": 1, "lastname": "Older", "nat_tx_id": "T1"},
                   {**sent, "customerid": 1, "cdc_dsn": 2, "lastname": "New", "nat_tx_id": "T1"},
                   {**sent, "customerid": 2, "cdc_dsn": 3, "lastname": "New", "nat_tx_id": "none"})
    taxes = rows(spark, "TaxRate", {"tx_id": "T1", "tx_name": "Tax", "tx_rate": 0.5})
    prospects = feed(spark, small_tables_dir, "prospects")
    after = dim_customer_incremental(dim, changes, taxes, prospects, 2, DAY2)
    got = {(r["customerid"], r["effectivedate"]): (r["lastname"], r["enddate"], r["creditrating"])
           for r in after.collect()}
    assert got == {(1, START): ("Old", DAY2, 700), (1, DAY2): ("New", END, None),
                   (2, START): ("Old", END, 700),  # its row was skipped, so it stays as it was
                   (3, START): ("Old", END, None)}  # no row, and no prospect matches any longer


def test_accounts_follow_their_customer_unless_they_have_a_row(spark, small_tables_dir):
    customers = rows(spark, "DimCustomer",
                     {**CURRENT, "sk_customerid": 10, "customerid": 1, "iscurrent": False, "enddate": DAY2},
                     {**CURRENT, "sk_customerid": 11, "customerid": 1, "batchid": 2, "effectivedate": DAY2})
    dim = rows(spark, "DimAccount", *[
        {**CURRENT, "sk_accountid": i, "accountid": i, "sk_customerid": 10, "sk_brokerid": 5, "accountdesc": "Old"}
        for i in (1, 2, 3)])
    sent = {"cdc_flag": "U", "status": "ACTV", "customerid": 1, "batchid": 2, "accountdesc": "New"}
    changes = feed(spark, small_tables_dir, "account_feed", {**sent, "accountid": 1, "brokerid": 7, "cdc_dsn": 1},
                   {**sent, "accountid": 2, "brokerid": 404, "cdc_dsn": 2})
    brokers = rows(spark, "DimBroker", {**CURRENT, "sk_brokerid": 70, "brokerid": 7})
    after = dim_account_incremental(dim, changes, customers, brokers, 2, DAY2).where("iscurrent")
    got = {r["accountid"]: (r["effectivedate"], r["sk_customerid"], r["sk_brokerid"], r["accountdesc"])
           for r in after.collect()}
    assert got == {1: (DAY2, 11, 70, "New"), 2: (START, 10, 5, "Old"), 3: (DAY2, 11, 5, "Old")}


def test_trades_open_until_closed(spark, small_tables_dir):
    open_trades = rows(spark, "DimTrade", {"tradeid": 1, "status": "Submitted", "batchid": 1, "closed": False},
                       {"tradeid": 2, "status": "Submitted", "batchid": 1, "closed": False})
    known = spark.createDataFrame([(1,), (2,), (3,)], "tradeid long")  # the third is closed
    at = dt.datetime(2017, 7, 8, 10)
    sent = {"t_tt_id": "TMB", "t_ca_id": 9, "t_s_symb": "ABC", "t_is_cash": 1, "quantity": 5, "batchid": 2}
    trades = feed(spark, small_tables_dir, "trades", *[
        {**sent, "t_id": t, "t_st_id": status, "t_dts": at + dt.timedelta(hours=n), "cdc_dsn": n}
        for n, (t, status) in enumerate([(1, "CMPT"), (3, "CNCL"), (4, "SBMT"), (4, "CMPT")])])
    securities = rows(spark, "DimSecurity", {**CURRENT, "sk_securityid": 30, "symbol": "ABC"})
    accounts = rows(spark, "DimAccount", {**CURRENT, "sk_accountid": 90, "accountid": 9})
    after = dim_trade_incremental(open_trades, known, trades, securities, accounts, 2)
    got = {r["tradeid"]: (r["status"], r["closed"], r["batchid"], r["sk_createtimeid"], r["sk_accountid"])
           for r in after.collect()}
    assert got == {1: ("Completed", True, 2, None, None), 2: ("Submitted", False, 1, None, None),
                   4: ("Completed", True, 2, 120000, 90)}


def test_cash_balances_continue(spark, small_tables_dir):
    """Late rows count from their day on, rows sent again don't count twice."""
    at = dt.datetime(2017, 7, 8, 9)
    days_ago = lambda n: at - dt.timedelta(n)
    cash = feed(spark, small_tables_dir, "cash_transactions", *[
        {"accountid": a, "ct_dts": day, "ct_amt": amount, "ct_name": "x", "batchid": batch}
        for a, day, amount, batch in [
            (9, days_ago(30), 0.1, 1), (9, days_ago(1), 4.0, 1), (8, at, 5.0, 1),
            (9, at, 0.2, 2), (9, at, 0.2, 2), (9, days_ago(2), 1.0, 2), (9, days_ago(1), 4.0, 2)]])
    accounts = rows(spark, "DimAccount", *[{**CURRENT, "sk_accountid": a * 10, "accountid": a} for a in (8, 9)])
    before = account_totals(account_day_totals(cash.where(F.col("batchid") == 1)), "daily_total")
    days = changed_account_days(cash, 2)
    got = fact_cash_balances_incremental(days, before, accounts, 2).select("sk_accountid", "sk_dateid", "cash")
    assert sorted(map(tuple, got.collect())) == [(90, 20170706, 1.1), (90, 20170708, 5.3)]
    after = {r["accountid"]: float(r["total"]) for r in account_totals(days, "added", before).collect()}
    assert after == {8: 5.0, 9: 5.3}


def test_market_frames_reach_into_earlier_batches(spark, small_tables_dir):
    """Rows of a batch have the extremes that a window over the whole history gives, also a late row
    whose frame starts before the rows kept, and a symbol without history."""
    first = dt.date(2015, 7, 6)
    price = lambda day, n, batch, symbol="LONG": {
        "dm_date": first + dt.timedelta(day), "dm_s_symb": symbol, "dm_high": float(n), "dm_low": float(-n),
        "dm_close": 0.0, "batchid": batch}
    history = [price(day, 1000 - day if day != 200 else 5000, 1) for day in range(500) if day != 300]
    history += [price(day, day, 1, "LATE") for day in range(500) if day != 450] + [price(day, day, 1, "NEW") for day in (8, 9)]
    market = feed(spark, small_tables_dir, "daily_market", *history, history[-1], price(500, 1, 2), price(501, 2, 3),
                  price(450, 7, 2, "LATE"), price(500, 3, 2, "LATE"), price(501, 4, 3, "LATE"), price(10, 0, 2, "NEW"),
                  price(10, 0, 2, "NEW"), price(7, 50, 3, "FRESH"))
    year = last_market_year(market.where(F.col("batchid") == 1).distinct())
    for batch in (2, 3):
        got = with_year_extremes(market_rows_in_reach(market, year, batch)).where(F.col("batchid") == batch)
        whole = with_year_extremes(market.where(F.col("batchid") <= batch).distinct()).where(F.col("batchid") == batch)
        assert sorted(map(str, got.select(whole.columns).collect())) == sorted(map(str, whole.collect()))
        year = last_market_year(year.unionByName(market.where(F.col("batchid") == batch).distinct()))
        assert year.groupBy("dm_s_symb").count().agg(F.max("count")).first()[0] == 364


def test_watches_close_through_any_version(spark, small_tables_dir):
    customers = rows(spark, "DimCustomer", {**CURRENT, "sk_customerid": 10, "customerid": 1, "iscurrent": False},
                     {**CURRENT, "sk_customerid": 11, "customerid": 1})
    securities = rows(spark, "DimSecurity", *[{**CURRENT, "sk_securityid": k, "symbol": s} for k, s in ((30, "A"), (31, "B"))])
    watch = rows(spark, "FactWatches", {"sk_customerid": 10, "sk_securityid": 30, "sk_dateid_dateplaced": 20170101,
                                        "batchid": 1, "removed": False})
    at = dt.datetime(2017, 7, 8, 9)
    actions = feed(spark, small_tables_dir, "watch_history", *[
        {"w_c_id": 1, "w_s_symb": s, "w_dts": at, "w_action": action, "batchid": 2}
        for s, action in (("A", "CNCL"), ("B", "ACTV"))])
    got = {(r["sk_customerid"], r["sk_securityid"]): (r["sk_dateid_dateremoved"], r["removed"])
           for r in fact_watches_incremental(watch, actions, customers, securities, 2).collect()}
    assert got == {(10, 30): (20170708, True), (11, 31): (None, False)}


def test_a_holding_change_counts_once_and_needs_its_trade(spark, small_tables_dir):
    sent = {"hh_before_qty": 0, "hh_after_qty": 5}
    changes = feed(spark, small_tables_dir, "holding_history", *[
        {**sent, "hh_h_t_id": 1, "hh_t_id": t, "batchid": b}
        for t, b in ((1, 1), (1, 1), (404, 1), (1, 2), (2, 2))])
    trades = rows(spark, "DimTrade", {"tradeid": 1, "batchid": 1, "sk_closedateid": 20170101},
                  {"tradeid": 2, "batchid": 2, "sk_closedateid": 20170708})
    got = {b: [(r["tradeid"], r["currenttradeid"], r["currentholding"], r["sk_dateid"])
               for r in fact_holdings(changes, trades.where(F.col("batchid") <= b), b).collect()] for b in (1, 2)}
    assert got == {1: [(1, 1, 5, 20170101)], 2: [(1, 2, 5, 20170708)]}
