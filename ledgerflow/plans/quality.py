"""Data quality: per-batch validation metrics, completion records, alerts, control totals
computed from the raw feeds, and row expectations.  The audit checks that read these
live in ``ledgerflow.plans.audit``."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.codes import VALID_RATINGS
from ledgerflow.functions.expressions import date_of_key
from ledgerflow.plans.customer import stage_customer_actions
from ledgerflow.sources.finwire import record_type
from ledgerflow.plans.calendar import date_of

if TYPE_CHECKING:
    from ledgerflow.plans.warehouse import Warehouse

# Tables whose row counts every validation logs, in log order.
COUNTED_TABLES = (
    "DimAccount", "DimBroker", "DimCompany", "DimCustomer", "DimSecurity", "DimTrade",
    "FactCashBalances", "FactMarketHistory", "FactWatches", "Financial", "Industry", "Prospect",
    "TaxRate",
)
JOINED_FACTS = ("FactCashBalances", "FactMarketHistory", "FactWatches")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _log_rows(df: DataFrame, at: _dt.datetime, batch: Column | int, source: Column | str,
              text: Column | str, mtype: str, data: Column) -> DataFrame:
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    return df.select(
        F.lit(at).cast("timestamp_ntz").alias("messagedateandtime"),
        lit(batch).cast("int").alias("batchid"),
        lit(source).cast("string").alias("messagesource"),
        lit(text).cast("string").alias("messagetext"),
        F.lit(mtype).alias("messagetype"),
        data.cast("string").alias("messagedata"))


def joined_facts(table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Per fact, the rows whose dimension keys all exist and whose date key is a valid date."""
    acct = table("DimAccount").select("sk_accountid", "sk_brokerid")
    cust = table("DimCustomer").select("sk_customerid")
    broker = table("DimBroker").select("sk_brokerid")
    sec = table("DimSecurity").select("sk_securityid")
    comp = table("DimCompany").select("sk_companyid")
    cash = (table("FactCashBalances").where(date_of_key("sk_dateid").isNotNull())
            .join(acct, "sk_accountid").join(cust, "sk_customerid", "left_semi")
            .join(broker, "sk_brokerid", "left_semi"))
    market = (table("FactMarketHistory").where(date_of_key("sk_dateid").isNotNull())
              .join(comp, "sk_companyid", "left_semi").join(sec, "sk_securityid", "left_semi"))
    watches = (table("FactWatches").where(date_of_key("sk_dateid_dateplaced").isNotNull())
               .join(cust, "sk_customerid", "left_semi").join(sec, "sk_securityid", "left_semi"))
    return {"FactCashBalances": cash, "FactMarketHistory": market, "FactWatches": watches}


def table_counts(table: Callable[[str], DataFrame], at: _dt.datetime, log_batch: int,
                 mtype: str, joined: bool) -> list[DataFrame]:
    """'Row count' rows of every counted table (and 'Row count joined' rows)."""
    rows = []
    for name in COUNTED_TABLES:
        n = table(name).agg(F.count(F.lit(1)).alias("n"))
        rows.append(_log_rows(n, at, log_batch, name, "Row count", mtype, F.col("n")))
    if joined:
        for name, df in joined_facts(table).items():
            n = df.agg(F.count(F.lit(1)).alias("n"))
            rows.append(_log_rows(n, at, log_batch, name, "Row count joined", mtype, F.col("n")))
    return rows


def batch_validation(wh: "Warehouse", batch: int, at: _dt.datetime) -> DataFrame:
    """The 18 validation metrics of a batch, as message-log rows."""
    rows = table_counts(lambda name: wh.table(name, batch), at, batch, "Validation", joined=True)
    inactive = (wh.table("DimCustomer", batch)
                .where(F.col("iscurrent") & (F.col("status") == "Inactive"))
                .agg(F.count(F.lit(1)).alias("n")))
    rows.append(_log_rows(inactive, at, batch, "DimCustomer", "Inactive customers", "Validation",
                          F.col("n")))
    removed = (wh.table("FactWatches", batch).where(F.col("sk_dateid_dateremoved").isNotNull())
               .agg(F.count(F.lit(1)).alias("n")))
    rows.append(_log_rows(removed, at, batch, "FactWatches", "Inactive watches", "Validation",
                          F.col("n")))
    return _union(rows)


def completion_record(spark: SparkSession, batch: int, at: _dt.datetime) -> DataFrame:
    """The timestamped 'PCR' record that marks a batch as complete."""
    return _log_rows(spark.range(1), at, batch, F.lit(None), "Batch Complete", "PCR",
                     F.lit(None))


def visibility_snapshot(wh: "Warehouse", joined: bool, at: _dt.datetime) -> DataFrame:
    """Row counts of the warehouse as readers see it now, under the highest logged batch id."""
    latest = wh.messages().agg(F.coalesce(F.max("batchid"), F.lit(0)).alias("b")).collect()[0]["b"]
    mtype = "Visibility_2" if joined else "Visibility_1"
    return _union(table_counts(wh.table_now, at, latest, mtype, joined))


def visible_count_moves(log: DataFrame, last_batch: int) -> DataFrame:
    """How far the visible row count of every table moved while each batch was loaded.

    A snapshot logged while a batch loads carries the id of the last batch completed before.
    """
    seen = log.where((F.col("messagetype") == "Visibility_1") & (F.col("messagetext") == "Row count")) \
        .where(F.col("batchid") < last_batch)
    count, at = F.col("messagedata").cast("bigint"), F.col("messagedateandtime")
    return (seen.groupBy((F.col("batchid") + 1).cast("int").alias("batchid"),
                         F.col("messagesource").alias("table_name"))
            .agg(F.min_by(count, at).alias("first_count"), F.max_by(count, at).alias("last_count"))
            .withColumn("fell", F.col("last_count") < F.col("first_count")))


# -- alerts --------------------------------------------------------------------------------
def quality_alerts(wh: "Warehouse", at: _dt.datetime, batch: int | None = None) -> DataFrame:
    """The six data-quality alerts over the loaded warehouse, as distinct log rows."""
    cust = wh.table("DimCustomer", batch)
    bad_tier = cust.where(F.col("tier").isNull() | ~F.col("tier").isin(1, 2, 3))
    tier = (bad_tier.groupBy("customerid", "batchid")
            .agg(F.max(F.struct("enddate", "effectivedate", "tier")).alias("v"))
            .select("customerid", "batchid", F.col("v.tier").alias("tier")))
    tier_rows = _log_rows(tier, at, F.col("batchid"), "DimCustomer", "Invalid customer tier", "Alert",
                          F.concat(F.lit("C_ID = "), F.col("customerid").cast("string"),
                                   F.lit(", C_TIER = "),
                                   F.coalesce(F.col("tier").cast("string"), F.lit("null"))))
    bdate = date_of(F.col("batchid"), wh.calendar)
    dob_bad = cust.where((F.timestamp_diff("YEAR", F.col("dob"), bdate) >= 100) | (F.col("dob") > bdate))
    dob_rows = _log_rows(dob_bad, at, F.col("batchid"), "DimCustomer", "DOB out of range", "Alert",
                         F.concat(F.lit("C_ID = "), F.col("customerid").cast("string"),
                                  F.lit(", C_DOB = "), F.date_format("dob", "yyyy-MM-dd")))
    trades = wh.table("DimTrade", batch)
    value = F.col("tradeprice") * F.col("quantity")
    comm = _log_rows(trades.where(F.col("commission") > value), at, F.col("batchid"), "DimTrade",
                     "Invalid trade commission", "Alert",
                     F.concat(F.lit("T_ID = "), F.col("tradeid").cast("string"),
                              F.lit(", T_COMM = "), F.col("commission").cast("string")))
    fee = _log_rows(trades.where(F.col("fee") > value), at, F.col("batchid"), "DimTrade",
                    "Invalid trade fee", "Alert",
                    F.concat(F.lit("T_ID = "), F.col("tradeid").cast("string"),
                             F.lit(", T_CHRG = "), F.col("fee").cast("string")))
    sec = wh.table("DimSecurity", batch).select("sk_securityid", "symbol")
    no_eps = (wh.table("FactMarketHistory", batch).where(F.col("peratio").isNull())
              .join(sec, "sk_securityid").select("batchid", "symbol").distinct())
    eps_rows = _log_rows(no_eps, at, F.col("batchid"), "FactMarketHistory", "No earnings for company",
                         "Alert", F.concat(F.lit("DM_S_SYMB = "), F.col("symbol")))
    cmp = wh.feed("finwire").where(record_type(F.col("line")) == "CMP").select(
        F.trim(F.substring("line", 79, 10)).alias("cik"),
        F.trim(F.substring("line", 95, 4)).alias("rating"))
    bad_rating = cmp.where(~F.col("rating").isin(*VALID_RATINGS))
    rating_rows = _log_rows(bad_rating, at, 1, "DimCompany", "Invalid SPRating", "Alert",
                            F.concat(F.lit("CO_ID = "), F.col("cik"), F.lit(", CO_SP_RATE = "),
                                     F.col("rating")))
    return _union([tier_rows, dob_rows, comm, fee, eps_rows, rating_rows]).distinct()


# -- control totals ------------------------------------------------------------------------
def _extra(among: Column, *key: Column) -> Column:
    """Rows that meet ``among`` beyond the first of their ``key``."""
    return F.count_if(among) - F.count_distinct(F.when(among, F.struct(*key)))


def _totals(df: DataFrame, values: dict[str, dict[str, Column]], batch: int | None = None) -> DataFrame:
    """Totals by dataset and attribute in one pass over a feed: per ``batchid``, or for the whole
    feed under one batch."""
    named = {f"{dataset}.{attribute}": value for dataset, of in values.items() for attribute, value in of.items()}
    sums = [value.cast("bigint").alias(name) for name, value in named.items()]
    counted = df.groupBy(F.col("batchid").cast("int").alias("batchid")).agg(*sums) if batch is None \
        else df.agg(*sums).withColumn("batchid", F.lit(batch))
    rows = [F.struct(F.lit(name.split(".")[0]).alias("dataset"), F.col("batchid"),
                     F.lit(name.split(".")[1]).alias("attribute"), F.col(f"`{name}`").alias("value")) for name in named]
    return counted.select(F.inline(F.array(*rows)))


def source_control_totals(wh: "Warehouse") -> DataFrame:
    """Per-batch control totals recomputed from the raw feeds, each read once: record and action
    counts, same-day repeats and bad values as they were sent."""
    code = F.trim(F.col("employeejobcode"))
    brokers = {"HR_BROKERS": F.count_if(code.rlike(r"^[+-]?[0-9]+$") & (code.try_cast("int") == 314))}

    action, day = F.col("actiontype"), F.to_date("update_ts")
    first_date = F.lit(wh.calendar[1])
    sent_tier = F.col("sent_tier")
    bad_tier = F.when(sent_tier.isNull(), action == "NEW").otherwise(~sent_tier.isin("1", "2", "3"))
    actions = stage_customer_actions(wh.feed("customer_mgmt"), F.col("customer.c_tier").alias("sent_tier"))
    action_totals = {
        "DimCustomer": {
            "C_NEW": F.count_if(action == "NEW"),
            "C_UPDCUST": F.count_if(action == "UPDCUST"),
            "C_INACT": F.count_if(action == "INACT"),
            "C_ID_HIST": _extra(action.isin("NEW", "UPDCUST", "INACT"), F.col("customerid"), day),
            "C_TIER_INV": F.count_if(action.isin("NEW", "UPDCUST") & bad_tier),
            "C_DOB_TO": F.count_if(F.timestamp_diff("YEAR", F.col("dob"), first_date) >= 100),
            "C_DOB_TY": F.count_if(F.col("dob") > first_date)},
        "DimAccount": {
            "CA_ADDACCT": F.count_if(action.isin("NEW", "ADDACCT")),
            "CA_UPDACCT": F.count_if(action == "UPDACCT"),
            "CA_CLOSEACCT": F.count_if(action == "CLOSEACCT"),
            "CA_ID_HIST": _extra(action.isin("NEW", "ADDACCT", "UPDACCT", "CLOSEACCT")
                                 & F.col("accountid").isNotNull(), F.col("accountid"), day)}}

    flag, status, tier = F.col("cdc_flag"), F.col("status"), F.col("tier")
    batch_date = date_of(F.col("batchid"), wh.calendar)
    customers = {
        "C_NEW": F.count_if(flag == "I"),
        "C_UPDCUST": F.count_if((flag == "U") & (status != "INAC")),
        "C_INACT": F.count_if(status == "INAC"),
        "C_ID_HIST": _extra(F.lit(True), F.col("customerid")),
        "C_TIER_INV": F.count_if(tier.isNull() | ~tier.isin(1, 2, 3)),
        "C_DOB_TO": F.count_if(F.timestamp_diff("YEAR", F.col("dob"), batch_date) >= 100),
        "C_DOB_TY": F.count_if(F.col("dob") > batch_date)}
    accounts = {
        "CA_ADDACCT": F.count_if(flag == "I"),
        "CA_UPDACCT": F.count_if((flag == "U") & (status == "ACTV")),
        "CA_CLOSEACCT": F.count_if((flag == "U") & (status == "INAC")),
        "CA_ID_HIST": _extra(F.lit(True), F.col("accountid"))}

    lines = wh.feed("finwire").select(record_type(F.col("line")).alias("t"))
    value = F.col("tradeprice") * F.col("quantity")
    trades = {
        "T_NEW": F.count_if((F.col("batchid") == 1) | (flag == "I")),
        "T_CanceledTrades": F.count_if(F.col("t_st_id") == "CNCL"),
        "T_InvalidCommision": F.count_if(F.col("commission") > value),
        "T_InvalidCharge": F.count_if(F.col("fee") > value)}
    watches = {"WH_ACTIVE": F.count_if(F.col("w_action") == "ACTV"), "WH_RECORDS": F.count(F.lit(1))}
    return _union([
        _totals(wh.feed("hr_employees"), {"DimBroker": brokers}, batch=1),
        _totals(actions, action_totals, batch=1),
        _totals(wh.feed("customer_feed"), {"DimCustomer": customers}),
        _totals(wh.feed("account_feed"), {"DimAccount": accounts}),
        _totals(lines, {"DimCompany": {"FW_CMP": F.count_if(F.col("t") == "CMP")},
                        "DimSecurity": {"FW_SEC": F.count_if(F.col("t") == "SEC")},
                        "Financial": {"FW_FIN": F.count_if(F.col("t") == "FIN")}}, batch=1),
        _totals(wh.feed("trades"), {"DimTrade": trades}),
        _totals(wh.feed("watch_history"), {"FactWatches": watches}),
        _totals(wh.feed("daily_market"), {"FactMarketHistory": {"DM_RECORDS": F.count(F.lit(1))}})])


# -- expectations --------------------------------------------------------------------------
def expectation_counts(wh: "Warehouse") -> DataFrame:
    """Passing and failing rows per rule, summed over the written pieces of each table."""
    exp = wh.store.read("Expectations")
    return (exp.groupBy("table_name", "rule")
            .agg(F.sum("passed").cast("bigint").alias("passed"),
                 F.sum("failed").cast("bigint").alias("failed")))
