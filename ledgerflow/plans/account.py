"""The account dimension: versions from account actions, split by customer versions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codes import ENTITY_STATUS_LABELS
from ledgerflow.functions.expressions import decode, version_key
from ledgerflow.operators.rollups import latest_record
from ledgerflow.operators.temporal import forward_fill, interval_overlap_join, versions_from_log
from ledgerflow.sources.tables import END_OF_TIME

DIM_ACCOUNT_COLUMNS = (
    "sk_accountid", "accountid", "sk_brokerid", "sk_customerid", "accountdesc", "taxstatus",
    "status", "iscurrent", "batchid", "effectivedate", "enddate",
)

ACCOUNT_FILL_COLUMNS = ("accountdesc", "taxstatus", "brokerid", "customerid")


def _finish_account(df: DataFrame) -> DataFrame:
    derived = {
        "sk_accountid": version_key("effectivedate", "accountid"),
        "iscurrent": F.col("enddate") == F.lit(END_OF_TIME).cast("date"),
        "batchid": F.col("batchid").cast("int"),
        "taxstatus": F.col("taxstatus").cast("tinyint"),
    }
    return df.select(*[derived.get(c, F.col(c)).alias(c) for c in DIM_ACCOUNT_COLUMNS])


def _brokers(dim_broker: DataFrame) -> DataFrame:
    return dim_broker.select(F.col("brokerid").alias("__b_id"), "sk_brokerid")


def dim_account(staged: DataFrame, dim_customer: DataFrame, dim_broker: DataFrame) -> DataFrame:
    """DimAccount after batch 1.

    Account actions (NEW, ADDACCT, UPDACCT, CLOSEACCT with an account id) are filled and
    versioned per account, then split at every overlapping version of the owning customer
    (a version overlapping none stays once with NULL customer key).  Rows whose broker is
    not in DimBroker are dropped.
    """
    actions = staged.where(F.col("actiontype").isin("NEW", "ADDACCT", "UPDACCT", "CLOSEACCT")
                           & F.col("accountid").isNotNull())
    order = ["update_ts", "actiontype"]
    filled = forward_fill(actions, ["accountid"], order, ACCOUNT_FILL_COLUMNS)
    versions = versions_from_log(filled, ["accountid"], order, "update_ts") \
        .select("accountid", "customerid", "brokerid", "accountdesc", "taxstatus", "status",
                "effectivedate", "enddate")
    cust = dim_customer.select(F.col("customerid").alias("__c_id"), "sk_customerid",
                               F.col("effectivedate").alias("__c_eff"),
                               F.col("enddate").alias("__c_end"))
    split = interval_overlap_join(versions, cust, [("customerid", "__c_id")],
                                  ("effectivedate", "enddate"), ("__c_eff", "__c_end"), how="left")
    brokers = _brokers(dim_broker)
    with_broker = split.join(brokers, split["brokerid"] == brokers["__b_id"])
    return _finish_account(with_broker.withColumn("batchid", F.lit(1)))


def account_feed_images(account_feed: DataFrame, batch: int) -> DataFrame:
    """The full-image account rows of one batch, latest sequence per account."""
    rows = account_feed.where(F.col("batchid") == batch)
    latest = latest_record(rows, ["accountid"], ["cdc_dsn"],
                           ["brokerid", "customerid", "accountdesc", "taxstatus", "status"])
    return latest.withColumn("status", decode("status", ENTITY_STATUS_LABELS))


def dim_account_incremental(dim: DataFrame, account_feed: DataFrame, dim_customer_after: DataFrame,
                            dim_broker: DataFrame, batch: int, day: date) -> DataFrame:
    """Apply the account changes of ``batch``, dated ``day``; returns the whole dimension after it.

    A direct change closes the account's open version at the batch date and opens a new
    one keyed to the customer's current version and a known broker (an unknown broker
    skips the change).  Accounts without a row in the feed whose customer got a new version in
    this batch are re-versioned too, keeping their attributes.  Changes already applied are skipped.
    """
    d = F.lit(day)
    eot = F.lit(END_OF_TIME).cast("date")
    current = dim.where(F.col("iscurrent"))
    applied = current.where((F.col("effectivedate") == d) & (F.col("batchid") == batch)) \
        .select("accountid")
    cust_now = dim_customer_after.where(F.col("iscurrent")) \
        .select(F.col("customerid").alias("__c_id"), "sk_customerid",
                F.col("effectivedate").alias("__c_eff"), F.col("batchid").alias("__c_batch"))

    brokers = _brokers(dim_broker)
    images = account_feed_images(account_feed, batch)
    direct = images.join(applied, "accountid", "left_anti")
    direct = direct.join(brokers, direct["brokerid"] == brokers["__b_id"])
    direct = direct.join(cust_now, direct["customerid"] == cust_now["__c_id"], "left")
    direct_rows = _finish_account(direct.withColumns({
        "batchid": F.lit(batch), "effectivedate": d, "enddate": eot}))

    # Current accounts whose customer was re-versioned at this batch, and that have no row in the feed.
    reversioned = cust_now.where((F.col("__c_eff") == d) & (F.col("__c_batch") == batch))
    sk_map = current.select("accountid", F.col("sk_customerid").alias("__old_sk"))
    cust_of_account = dim_customer_after.select(F.col("sk_customerid").alias("__sk"),
                                                F.col("customerid").alias("__owner"))
    owners = sk_map.join(cust_of_account, sk_map["__old_sk"] == cust_of_account["__sk"]) \
        .select("accountid", "__owner")
    cascade_src = (current.join(images.select("accountid"), "accountid", "left_anti")
                   .join(applied, "accountid", "left_anti")
                   .join(owners, "accountid"))
    cascade = cascade_src.join(reversioned, cascade_src["__owner"] == reversioned["__c_id"]) \
        .drop(cascade_src["sk_customerid"])
    cascade_rows = _finish_account(cascade.withColumns({
        "batchid": F.lit(batch), "effectivedate": d, "enddate": eot}))

    changed = direct_rows.select("accountid").unionByName(cascade_rows.select("accountid"))
    closed = (current.join(changed, "accountid", "left_semi")
              .withColumns({"enddate": d, "iscurrent": F.lit(False)}))
    untouched = current.join(changed, "accountid", "left_anti")
    history = dim.where(~F.col("iscurrent"))
    return (history.unionByName(closed.select(*DIM_ACCOUNT_COLUMNS))
            .unionByName(untouched.select(*DIM_ACCOUNT_COLUMNS))
            .unionByName(direct_rows).unionByName(cascade_rows))
