"""Monthly account statements: cash in and out, closing balance, and the closing market value
of the securities held."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATEMENT_COLUMNS = ("accountid", "month", "cash_in", "cash_out", "cash_balance", "positions", "market_value")


def _month(ts: str) -> Column:
    return F.trunc(F.to_date(ts), "month")


def monthly_cash(cash_transactions: DataFrame) -> DataFrame:
    """Money in, money out and net movement per account and month; a transaction sent more
    than once (same account, time and amount) counts once."""
    rows = cash_transactions.select("accountid", "ct_dts", "ct_amt").distinct()
    amount = F.col("ct_amt").cast("decimal(20,2)")
    return rows.groupBy("accountid", _month("ct_dts").alias("month")).agg(
        F.sum(F.when(amount > 0, amount)).alias("cash_in"),
        F.sum(F.when(amount < 0, amount)).alias("cash_out"),
        F.sum(amount).alias("net"))


def monthly_position_changes(holding_history: DataFrame, trades: DataFrame) -> DataFrame:
    """Net change of every account's position in a symbol per month.  A holding change takes
    account, symbol and time from the earliest completed row of its trade."""
    completed = (trades.where(F.col("t_st_id") == "CMPT").groupBy("t_id")
                 .agg(F.min(F.struct("t_dts", "t_ca_id", "t_s_symb")).alias("t")))
    changes = holding_history.distinct().select(
        "hh_t_id", (F.col("hh_after_qty") - F.col("hh_before_qty")).cast("bigint").alias("change"))
    return (changes.join(completed, changes["hh_t_id"] == completed["t_id"])
            .groupBy(F.col("t.t_ca_id").alias("accountid"), F.col("t.t_s_symb").alias("symbol"),
                     _month("t.t_dts").alias("month"))
            .agg(F.sum("change").alias("change")))


def _carried(df: DataFrame, key: list[str], last_month: DataFrame) -> DataFrame:
    """Repeat each row of a (``key``, month) table for the months up to the key's next row, or
    up to the last month of all statements."""
    following = F.lead("month").over(Window.partitionBy(*key).orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.greatest("month", "last_month"))
    return (df.crossJoin(F.broadcast(last_month)).withColumn("until", until)
            .withColumn("month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH"))))
            .drop("until", "last_month"))


def monthly_account_statements(cash_transactions: DataFrame, holding_history: DataFrame,
                               trades: DataFrame, daily_market: DataFrame) -> DataFrame:
    """One row per account and month with a cash transaction or a holding change.

    Positions and prices are reduced to one row per month before they are carried forward, so
    the valuation is an equi-join on (symbol, month) and an account with very many trades is
    spread over its months.  A symbol without any price so far counts as worth nothing.
    """
    cash = monthly_cash(cash_transactions)
    moves = monthly_position_changes(holding_history, trades)
    months = (cash.select("accountid", "month", "cash_in", "cash_out", "net")
              .unionByName(moves.select("accountid", "month").distinct(), allowMissingColumns=True)
              .groupBy("accountid", "month")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("cash_in", "cash_out", "net")]))
    last_month = months.agg(F.max("month").alias("last_month"))  # one row

    so_far = Window.partitionBy("accountid", "symbol").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = moves.withColumn("position", F.sum("change").over(so_far)).drop("change")
    held = _carried(held, ["accountid", "symbol"], last_month).where(F.col("position") != 0)
    prices = (daily_market.groupBy(F.col("dm_s_symb").alias("symbol"), _month("dm_date").alias("month"))
              .agg(F.max(F.struct("dm_date", "dm_close")).alias("p"))
              .select("symbol", "month", F.col("p.dm_close").cast("decimal(18,4)").alias("price")))
    prices = _carried(prices, ["symbol"], last_month)
    value = F.col("position").cast("decimal(18,0)") * F.coalesce("price", F.lit(0).cast("decimal(18,4)"))
    valued = (held.join(months.select("accountid", "month"), ["accountid", "month"], "left_semi")
              .join(prices, ["symbol", "month"], "left")
              .groupBy("accountid", "month")
              .agg(F.count(F.lit(1)).alias("positions"), F.sum(value).alias("market_value")))

    running = Window.partitionBy("accountid").orderBy("month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (months.withColumn("cash_balance", F.sum("net").over(running))
            .join(valued, ["accountid", "month"], "left")
            .select("accountid", "month", *[F.col(c).cast("double").alias(c)
                                            for c in ("cash_in", "cash_out", "cash_balance")],
                    F.coalesce("positions", F.lit(0)).alias("positions"),
                    F.coalesce(F.col("market_value").cast("double"), F.lit(0.0)).alias("market_value"))
            .select(*STATEMENT_COLUMNS))
