"""Fact tables: end-of-day cash balances, daily market history, and watches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import date_key
from ledgerflow.operators.rollups import dedupe_by_key
from ledgerflow.operators.temporal import as_of_join, rolling_extrema, running_total, trailing_sum
from ledgerflow.plans.analytics import YEAR_OF_ROWS, account_day_totals

FACT_CASH_COLUMNS = ("sk_customerid", "sk_accountid", "sk_dateid", "cash", "batchid")

FACT_MARKET_COLUMNS = (
    "sk_securityid", "sk_companyid", "sk_dateid", "peratio", "yield", "fiftytwoweekhigh",
    "sk_fiftytwoweekhighdate", "fiftytwoweeklow", "sk_fiftytwoweeklowdate", "closeprice",
    "dayhigh", "daylow", "volume", "batchid",
)

FACT_WATCH_COLUMNS = (
    "sk_customerid", "sk_securityid", "sk_dateid_dateplaced", "sk_dateid_dateremoved",
    "batchid", "removed",
)


# -- cash ----------------------------------------------------------------------------------
def fact_cash_balances(days: DataFrame, dim_account: DataFrame) -> DataFrame:
    """FactCashBalances of batch 1 from its ``account_day_totals``: balance per account and active
    day, keyed to the account version valid on that day."""
    bal = running_total(days, ["accountid"], ["day"], "daily_total", "balance")
    acct = dim_account.select(F.col("accountid").alias("__a_id"), "sk_accountid", "sk_customerid",
                              "effectivedate", "enddate")
    joined = as_of_join(bal, acct, [("accountid", "__a_id")], F.col("day"))
    return joined.select("sk_customerid", "sk_accountid", date_key("day").alias("sk_dateid"),
                         F.col("balance").cast("double").alias("cash"),
                         F.lit(1).alias("batchid"))


def changed_account_days(cash_transactions: DataFrame, batch: int) -> DataFrame:
    """Totals per account and day of the accounts in a batch, from the batch's earliest day on.

    ``added`` is the part of the day's total that the batch sent first, NULL if none.  A repeated
    row has the time of the first one, so no older row is needed to tell them apart.
    """
    sent = cash_transactions.where(F.col("batchid") == batch)
    first_day = sent.agg(F.to_date(F.min("ct_dts"))).first()[0]
    recent = cash_transactions.where((F.col("batchid") <= batch)
                                     & (F.col("ct_dts") >= F.lit(first_day).cast("timestamp_ntz")))
    return account_day_totals(recent.join(sent.select("accountid").distinct(), "accountid", "left_semi"),
                              F.sum(F.when(F.col("batchid") == batch, F.col("amount"))).alias("added"))


def account_totals(days: DataFrame, added: str, before: DataFrame | None = None) -> DataFrame:
    """Sum of all amounts per account: those before and the column ``added`` of ``days``."""
    rows = days.select("accountid", F.col(added).alias("total"))
    return (before.unionByName(rows) if before else rows).groupBy("accountid").agg(
        F.sum("total").cast("decimal(38,2)").alias("total"))


def fact_cash_balances_incremental(days: DataFrame, totals_before: DataFrame, dim_account_after: DataFrame,
                                   batch: int) -> DataFrame:
    """FactCashBalances rows of one batch: account-days with a transaction first sent in it (late
    ones included), keyed to the account's current version.

    ``days`` are the batch's ``changed_account_days`` and ``totals_before`` the ``account_totals``
    of all earlier batches, so balances continue without reading the days before.
    """
    known = days.groupBy("accountid").agg(F.sum(F.col("daily_total") - F.coalesce("added", F.lit(0))).alias("known"))
    opening = known.join(totals_before, "accountid", "left").select(
        "accountid", (F.coalesce("total", F.lit(0)) - F.col("known")).alias("opening"))
    bal = running_total(days, ["accountid"], ["day"], "daily_total", "moved").where(F.col("added").isNotNull())
    acct = dim_account_after.where(F.col("iscurrent")).select("accountid", "sk_accountid", "sk_customerid")
    return bal.join(opening, "accountid").join(acct, "accountid").select(
        "sk_customerid", "sk_accountid", date_key("day").alias("sk_dateid"),
        (F.col("opening") + F.col("moved")).cast("double").alias("cash"), F.lit(batch).alias("batchid"))


# -- market --------------------------------------------------------------------------------
def company_eps(financial_df: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Per report: sk_companyid, quarter start and the sum of the company's basic EPS over
    its up to four previous reports across all company versions."""
    comp = dim_company.select("sk_companyid", "companyid")
    fin = financial_df.join(comp, "sk_companyid")
    out = trailing_sum(fin, ["companyid"], ["fi_qtr_start_date", "fi_year", "fi_qtr", "sk_companyid",
                                            "fi_basic_eps"], "fi_basic_eps", 4, "eps4")
    return out.select("sk_companyid", F.year("fi_qtr_start_date").alias("__f_year"),
                      F.quarter("fi_qtr_start_date").alias("__f_qtr"), "eps4")


MARKET_TIES = ("dm_high", "dm_low", "dm_close", "dm_vol", "batchid")


def with_year_extremes(market: DataFrame) -> DataFrame:
    """Distinct daily rows with their 52-week extremes."""
    return rolling_extrema(market, ["dm_s_symb"], "dm_date", YEAR_OF_ROWS, "dm_high", "dm_low",
                           out=("fiftytwoweekhigh", "__hi_date", "fiftytwoweeklow", "__lo_date"),
                           tie_breakers=MARKET_TIES)


def last_market_year(market: DataFrame) -> DataFrame:
    """The latest rows of every symbol, as many as the frame of its next row reaches back."""
    latest = Window.partitionBy("dm_s_symb").orderBy(*[F.col(c).desc() for c in ("dm_date", *MARKET_TIES)])
    return (market.withColumn("__n", F.row_number().over(latest)).where(F.col("__n") < YEAR_OF_ROWS).drop("__n"))


def market_rows_in_reach(daily_market: DataFrame, year_before: DataFrame, batch: int) -> DataFrame:
    """The rows of a batch and all rows that their 52-week frames hold.

    ``year_before`` is the ``last_market_year`` of the earlier batches.  It is enough for rows
    dated after it; a symbol with a late row is read again from its start.
    """
    sent = daily_market.where(F.col("batchid") == batch).distinct()
    held = year_before.groupBy("dm_s_symb").agg(F.max("dm_date").alias("last_day"), F.count(F.lit(1)).alias("n"))
    late = (sent.groupBy("dm_s_symb").agg(F.min("dm_date").alias("first_day")).join(held, "dm_s_symb")
            .where((F.col("n") == YEAR_OF_ROWS - 1) & (F.col("first_day") <= F.col("last_day"))).select("dm_s_symb"))
    in_reach = year_before.unionByName(sent)
    if late.isEmpty():
        return in_reach
    whole = daily_market.where(F.col("batchid") <= batch).join(late, "dm_s_symb", "left_semi").distinct()
    return in_reach.join(late, "dm_s_symb", "left_anti").unionByName(whole)


def _finish_market(df: DataFrame, batch_col: F.Column) -> DataFrame:
    return df.select(
        "sk_securityid", "sk_companyid", date_key("dm_date").alias("sk_dateid"),
        F.try_divide(F.col("dm_close"), F.col("eps4")).alias("peratio"),
        (F.try_divide(F.col("dividend"), F.col("dm_close")) / 100).alias("yield"),
        "fiftytwoweekhigh", date_key("__hi_date").alias("sk_fiftytwoweekhighdate"),
        "fiftytwoweeklow", date_key("__lo_date").alias("sk_fiftytwoweeklowdate"),
        F.col("dm_close").alias("closeprice"), F.col("dm_high").alias("dayhigh"),
        F.col("dm_low").alias("daylow"), F.col("dm_vol").alias("volume"),
        batch_col.cast("int").alias("batchid"))


def _attach_eps(df: DataFrame, eps: DataFrame) -> DataFrame:
    """Left join to the report of the same company version and calendar quarter."""
    eps = eps.withColumnRenamed("sk_companyid", "__e_sk")
    cond = [df["sk_companyid"] == eps["__e_sk"], F.year(df["dm_date"]) == eps["__f_year"],
            F.quarter(df["dm_date"]) == eps["__f_qtr"]]
    return df.join(eps, cond, "left")


def fact_market_history(daily_market: DataFrame, dim_security: DataFrame, financial_df: DataFrame,
                        dim_company: DataFrame) -> DataFrame:
    """FactMarketHistory of batch 1: daily prices with 52-week extremes and their dates,
    keyed to the security version valid that day, with P/E from the same company
    version's report for that quarter and yield = dividend / close / 100."""
    rows = with_year_extremes(dedupe_by_key(daily_market.where(F.col("batchid") == 1), ["dm_s_symb"]))
    sec = dim_security.select(F.col("symbol").alias("__s_symb"), "sk_securityid", "sk_companyid",
                              "dividend", "effectivedate", "enddate")
    with_sec = as_of_join(rows, sec, [("dm_s_symb", "__s_symb")], F.col("dm_date"))
    with_eps = _attach_eps(with_sec, company_eps(financial_df, dim_company))
    return _finish_market(with_eps, F.col("batchid"))


def fact_market_history_incremental(in_reach: DataFrame, dim_security_after: DataFrame,
                                    financial_df: DataFrame, dim_company: DataFrame,
                                    batch: int) -> DataFrame:
    """FactMarketHistory rows of one batch, from its ``market_rows_in_reach``; the security is its
    current version."""
    rows = with_year_extremes(in_reach).where(F.col("batchid") == batch)
    sec = dim_security_after.where(F.col("iscurrent")).select(
        F.col("symbol").alias("__s_symb"), "sk_securityid", "sk_companyid", "dividend")
    with_sec = rows.join(sec, rows["dm_s_symb"] == sec["__s_symb"])
    with_eps = _attach_eps(with_sec, company_eps(financial_df, dim_company))
    return _finish_market(with_eps, F.lit(batch))


# -- watches -------------------------------------------------------------------------------
def _watch_groups(watch_history: DataFrame, batch: int) -> DataFrame:
    rows = watch_history.where(F.col("batchid") == batch)
    return rows.groupBy("w_c_id", "w_s_symb").agg(
        F.to_date(F.min("w_dts")).alias("any_first"),
        F.to_date(F.min(F.when(F.col("w_action") == "ACTV", F.col("w_dts")))).alias("placed"),
        F.min(F.when(F.col("w_action") == "ACTV", F.col("w_dts"))).alias("placed_ts"),
        F.to_date(F.max(F.when(F.col("w_action") == "CNCL", F.col("w_dts")))).alias("removed_on"),
        F.max(F.when(F.col("w_action") == "CNCL", F.col("w_dts"))).alias("removed_ts"))


def fact_watches(watch_history: DataFrame, dim_customer: DataFrame, dim_security: DataFrame) -> DataFrame:
    """FactWatches of batch 1: one row per customer and symbol, placed on the date of the
    pair's first row, removed on its last cancel, keyed to the versions valid on the
    placing date."""
    groups = _watch_groups(watch_history, 1)
    cust = dim_customer.select(F.col("customerid").alias("__c_id"), "sk_customerid",
                               "effectivedate", "enddate")
    with_c = as_of_join(groups, cust, [("w_c_id", "__c_id")], F.col("any_first")) \
        .drop("effectivedate", "enddate")
    sec = dim_security.select(F.col("symbol").alias("__s_symb"), "sk_securityid",
                              "effectivedate", "enddate")
    with_s = as_of_join(with_c, sec, [("w_s_symb", "__s_symb")], F.col("any_first"))
    return with_s.select(
        "sk_customerid", "sk_securityid", date_key("any_first").alias("sk_dateid_dateplaced"),
        date_key("removed_on").alias("sk_dateid_dateremoved"), F.lit(1).alias("batchid"),
        F.col("removed_on").isNotNull().alias("removed"))


def fact_watches_incremental(open_watches: DataFrame, watch_history: DataFrame,
                             dim_customer_after: DataFrame, dim_security_after: DataFrame,
                             batch: int) -> DataFrame:
    """Open watches after one batch plus the rows closed or inserted in it.

    A cancel closes the pair's open row, found through any version of the customer and the
    security; a placement with no open row inserts a row keyed by the current versions,
    removed at once when a cancel follows it in the batch.  Other cancels are ignored.
    """
    groups = _watch_groups(watch_history, batch)
    cust_any = dim_customer_after.select(F.col("sk_customerid").alias("__c_sk"),
                                         F.col("customerid").alias("w_c_id"))
    sec_any = dim_security_after.select(F.col("sk_securityid").alias("__s_sk"),
                                        F.col("symbol").alias("w_s_symb"))
    open_pairs = (open_watches
                  .join(cust_any, open_watches["sk_customerid"] == cust_any["__c_sk"])
                  .join(sec_any, open_watches["sk_securityid"] == sec_any["__s_sk"])
                  .drop("__c_sk", "__s_sk"))
    key = ["w_c_id", "w_s_symb"]
    with_changes = open_pairs.join(groups.select(*key, "removed_on"), key, "left")
    closing = with_changes.where(F.col("removed_on").isNotNull())
    closed = closing.select(
        "sk_customerid", "sk_securityid", "sk_dateid_dateplaced",
        date_key("removed_on").alias("sk_dateid_dateremoved"), F.lit(batch).alias("batchid"),
        F.lit(True).alias("removed"))
    still_open = with_changes.where(F.col("removed_on").isNull()).select(*FACT_WATCH_COLUMNS)

    placements = (groups.where(F.col("placed").isNotNull())
                  .join(open_pairs.select(*key), key, "left_anti"))
    cust_now = dim_customer_after.where(F.col("iscurrent")).select(
        F.col("customerid").alias("w_c_id"), "sk_customerid")
    sec_now = dim_security_after.where(F.col("iscurrent")).select(
        F.col("symbol").alias("w_s_symb"), "sk_securityid")
    new_rows = placements.join(cust_now, "w_c_id").join(sec_now, "w_s_symb")
    removed_after = F.col("removed_ts").isNotNull() & (F.col("removed_ts") > F.col("placed_ts"))
    inserted = new_rows.select(
        "sk_customerid", "sk_securityid", date_key("placed").alias("sk_dateid_dateplaced"),
        F.when(removed_after, date_key("removed_on")).alias("sk_dateid_dateremoved"),
        F.lit(batch).alias("batchid"), removed_after.alias("removed"))
    return still_open.unionByName(closed).unionByName(inserted)
