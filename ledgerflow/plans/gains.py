"""Realized gains: shares bought matched with shares sold, first in, first out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUYING, SELLING = ("TMB", "TLB"), ("TMS", "TLS", "TSL")


def executed_trades(trades: DataFrame) -> DataFrame:
    """One row per completed trade of at least one share, as it stood when it first ended."""
    ended = trades.where(F.col("t_st_id").isin("CMPT", "CNCL")).groupBy("t_id").agg(F.min(F.struct(
        F.col("t_dts").alias("at"), F.col("t_st_id").alias("status"), F.col("t_ca_id").alias("accountid"),
        F.col("t_s_symb").alias("symbol"), F.col("t_tt_id").alias("type"), F.col("quantity").cast("bigint").alias("quantity"),
        F.col("tradeprice").isNull().alias("unpriced"), F.col("tradeprice").alias("price"))).alias("t"))
    return ended.select("t_id", "t.*").where(
        (F.col("status") == "CMPT") & F.col("type").isin(*BUYING, *SELLING) & (F.col("quantity") > 0))


def realized_gains(trades: DataFrame) -> DataFrame:
    """One row per pair of a buying and a selling trade that share shares, short sales included.

    The shares that an account buys of a security are numbered in order of time, and so are those
    it sells; equal numbers match.  The last numbers of all trades cut the shares into stretches
    that each belong to one buying and one selling trade, so the work is a sort of the trades and
    no trade is compared with all others.
    """
    key = ["accountid", "symbol"]
    rows = executed_trades(trades).repartition(*key).withColumn("buys", F.col("type").isin(*BUYING))
    in_time = (Window.partitionBy(*key, "buys").orderBy("at", "t_id")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    trade = F.struct("at", "t_id", "price")
    ends = (rows.withColumn("last_share", F.sum("quantity").over(in_time)).groupBy(*key, "last_share")
            .agg(F.max(F.when(F.col("buys"), trade)).alias("bought"), F.max(F.when(~F.col("buys"), trade)).alias("sold")))
    # From the last share down: the trade seen last on each side is the one that holds the stretch.
    down = Window.partitionBy(*key).orderBy(F.col("last_share").desc())
    held = down.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = ends.select(
        *key, (F.col("last_share") - F.coalesce(F.lead("last_share").over(down), F.lit(0))).alias("quantity"),
        F.last("bought", ignorenulls=True).over(held).alias("b"), F.last("sold", ignorenulls=True).over(held).alias("s"),
    ).where(F.col("b").isNotNull() & F.col("s").isNotNull())
    return matched.select(
        *key, F.col("b.t_id").alias("buytradeid"), F.col("s.t_id").alias("selltradeid"), "quantity",
        (F.col("quantity") * (F.col("s.price") - F.col("b.price"))).alias("gain"),
        F.to_date(F.greatest("b.at", "s.at")).alias("closed_on"),
        (F.struct("s.at", "s.t_id") < F.struct("b.at", "b.t_id")).alias("is_short"))
