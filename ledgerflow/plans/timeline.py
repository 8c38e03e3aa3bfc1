"""Everything that happened to an account, in one order: money moved, trades, account changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.rollups import dedupe_by_key

# The feeds carry wall-clock times of the exchange.
FEED_ZONE = "America/New_York"
TIMELINE_COLUMNS = ("accountid", "seq", "event_utc", "kind", "detail", "amount", "idle_seconds")


def account_events(cash_transactions: DataFrame, trades: DataFrame, trade_history: DataFrame,
                   customer_mgmt: DataFrame) -> DataFrame:
    """Cash transactions, trade statuses and account actions as rows of one shape, in local time.

    A trade's history ends with the first batch; later statuses come from the change rows.  A
    trade belongs to the lowest account id among its rows; statuses of trades never sent are left out.
    """
    cash = cash_transactions.select("accountid", F.col("ct_dts").alias("at"), F.lit("cash").alias("kind"),
                                    F.col("ct_name").alias("detail"), F.col("ct_amt").alias("amount"))
    none = F.lit(None).cast("double").alias("amount")
    statuses = trade_history.select("tradeid", F.col("th_dts").alias("at"), "status").unionByName(
        trades.where(F.col("batchid") > 1).select(F.col("t_id").alias("tradeid"), F.col("t_dts").alias("at"),
                                                  F.col("t_st_id").alias("status")))
    owners = trades.groupBy(F.col("t_id").alias("tradeid")).agg(F.min("t_ca_id").alias("accountid"))
    traded = statuses.join(owners, "tradeid").select(
        "accountid", "at", F.lit("trade").alias("kind"), F.concat_ws(" ", "tradeid", "status").alias("detail"), none)
    actions = customer_mgmt.select(F.col("customer.account.ca_id").alias("accountid"), F.col("action_ts").alias("at"),
                                   F.lit("account").alias("kind"), F.col("action_type").alias("detail"), none)
    return cash.unionByName(traded).unionByName(actions.where(F.col("accountid").isNotNull()))


def account_timeline(events: DataFrame, zone: str = FEED_ZONE) -> DataFrame:
    """Number each account's distinct events by their moment in UTC, with the seconds since the one before.

    A local time that a clock change skips or repeats takes the offset in force before the change.
    Events are ordered within an account and day; what earlier days add comes from one row per
    day, so an account with very many events is spread over its days.
    """
    day = ["accountid", "day"]
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("at"))
    rows = dedupe_by_key(events.withColumn("event_utc", utc).withColumn("day", F.to_date("event_utc")).drop("at"), day)
    days = rows.groupBy(*day).agg(F.count(F.lit(1)).alias("events"), F.max("event_utc").alias("latest"))
    by_day = Window.partitionBy("accountid").orderBy("day")
    so_far = F.sum("events").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*day, F.coalesce(so_far, F.lit(0)).alias("earlier"), F.lag("latest").over(by_day).alias("day_before"))
    in_day = Window.partitionBy(*day).orderBy("event_utc", "kind", "detail", "amount")
    ordered = rows.withColumns({"place": F.row_number().over(in_day), "previous": F.lag("event_utc").over(in_day)})
    idle = F.timestamp_diff("SECOND", F.coalesce("previous", "day_before"), F.col("event_utc"))
    return (ordered.join(days, day)
            .withColumns({"seq": F.col("earlier") + F.col("place"), "idle_seconds": idle})
            .select(*TIMELINE_COLUMNS))
