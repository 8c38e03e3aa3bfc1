"""Source records that the load left out of the warehouse, each with the reason, so that they can
be corrected and sent again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import date_key
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.sources.finwire import CMP_LAYOUT, SEC_LAYOUT, records

# In order: an unknown reference comes before a missing history, and that before a missing version.
REASONS = ("customer", "account", "security", "history", "version")


def _key(*parts: str) -> Column:
    """NULL if any part is."""
    return F.concat(*[x for part in parts for x in (F.lit("|"), F.col(part).cast("string"))][1:])


def _left_out(name: str, sent: DataFrame, loaded: DataFrame, reason: str) -> DataFrame:
    """The ids of ``sent`` that ``loaded`` lacks, all for one reason; both have one column."""
    sent, loaded = sent.toDF("id"), loaded.toDF("id")
    return (sent.where(F.col("id").isNotNull()).distinct().join(loaded, "id", "left_anti")
            .select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("record_key"), F.lit(reason).alias("reason")))


def _explained(name: str, missing: DataFrame, key: list[str], ids: dict[str, DataFrame],
               no_history: Column | None = None) -> DataFrame:
    """One row per key of ``missing`` with the first of REASONS that holds for any of its rows.

    ``missing`` has columns named after the references; ``ids`` has the known ids of each.
    """
    rows = missing
    for reference, known in ids.items():
        rows = rows.join(known.toDF(reference).distinct().withColumn(f"has_{reference}", F.lit(True)), reference, "left")
    rank = F.lit(REASONS.index("version"))
    if no_history is not None:
        rank = F.when(no_history, F.lit(REASONS.index("history"))).otherwise(rank)
    for reference in reversed(REASONS):
        if reference in ids:
            rank = F.when(F.col(f"has_{reference}").isNull(), F.lit(REASONS.index(reference))).otherwise(rank)
    return (rows.withColumn("record_key", _key(*key)).where(F.col("record_key").isNotNull())
            .groupBy("record_key").agg(F.min(rank).alias("rank"))
            .select(F.lit(name).alias("table_name"), "record_key",
                    F.element_at(F.array(*map(F.lit, REASONS)), F.col("rank") + 1).alias("reason")))


def unloaded_records(wh: Warehouse) -> DataFrame:
    """``table_name``, ``record_key`` and ``reason`` of every record that was sent in any batch but has
    no row in the loaded warehouse.  Repeats count once; records without an id are skipped."""
    finwire, actions = wh.feed("finwire"), wh.feed("customer_mgmt")
    customer, account, security = wh.table("DimCustomer"), wh.table("DimAccount"), wh.table("DimSecurity")
    kind = F.col("action_type")
    known = {"customer": customer.select("customerid"), "account": account.select("accountid"),
             "security": security.select("symbol")}

    def ids(*references: str) -> dict[str, DataFrame]:
        return {r: known[r] for r in references}

    parts = [
        _left_out("DimCompany", records(finwire, "CMP", CMP_LAYOUT).select(F.col("cik").try_cast("bigint")),
                  wh.table("DimCompany").select("companyid"), "code"),
        _left_out("DimSecurity", records(finwire, "SEC", SEC_LAYOUT).select("symbol"), known["security"], "company"),
        _left_out("DimCustomer", actions.where(kind.isin("NEW", "UPDCUST", "INACT")).select("customer.c_id")
                  .union(wh.feed("customer_feed").select("customerid")), known["customer"], "code"),
        _left_out("DimAccount", actions.select("customer.account.ca_id")
                  .union(wh.feed("account_feed").select("accountid")), known["account"], "code"),
    ]

    trades = wh.feed("trades").select(F.col("t_id").alias("tradeid"), F.col("t_ca_id").alias("account"),
                                      F.col("t_s_symb").alias("security"), (F.col("batchid") == 1).alias("first"))
    history = wh.feed("trade_history").select("tradeid").distinct().withColumn("has_history", F.lit(True))
    missing = trades.join(wh.table("DimTrade").select("tradeid"), "tradeid", "left_anti").join(history, "tradeid", "left")
    parts.append(_explained("DimTrade", missing, ["tradeid"], ids("account", "security"),
                            F.col("first") & F.col("has_history").isNull()))

    cash = wh.feed("cash_transactions").select(F.col("accountid").alias("account"), date_key("ct_dts").alias("day")).distinct()
    booked = wh.table("FactCashBalances").join(account.select("sk_accountid", "accountid"), "sk_accountid").select(
        F.col("accountid").alias("account"), F.col("sk_dateid").alias("day"))
    parts.append(_explained("FactCashBalances", cash.join(booked, ["account", "day"], "left_anti"), ["account", "day"],
                            ids("account")))

    symbols = security.select("sk_securityid", F.col("symbol").alias("security"))
    market = wh.feed("daily_market").select(F.col("dm_s_symb").alias("security"), date_key("dm_date").alias("day")).distinct()
    priced = wh.table("FactMarketHistory").join(symbols, "sk_securityid").select("security", F.col("sk_dateid").alias("day"))
    parts.append(_explained("FactMarketHistory", market.join(priced, ["security", "day"], "left_anti"), ["security", "day"],
                            ids("security")))

    placed = wh.feed("watch_history").where(F.col("w_action") == "ACTV").select(
        F.col("w_c_id").alias("customer"), F.col("w_s_symb").alias("security")).distinct()
    watched = (wh.table("FactWatches").join(customer.select("sk_customerid", F.col("customerid").alias("customer")), "sk_customerid")
               .join(symbols, "sk_securityid").select("customer", "security"))
    parts.append(_explained("FactWatches", placed.join(watched, ["customer", "security"], "left_anti"),
                            ["customer", "security"], ids("customer", "security")))
    return reduce(DataFrame.unionByName, parts)
