"""Trading revenue by month, broker branch, customer tier and industry, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = ("month", "branch", "tier", "industry")


def trade_revenue_cube(dim_trade: DataFrame, dim_broker: DataFrame, dim_customer: DataFrame,
                       dim_company: DataFrame) -> DataFrame:
    """One row per subset of the dimensions and combination of its values that occurs.

    ``grouped_by`` names the subset, '' for the grand total.  A trade whose broker, customer or
    company has no value for a dimension counts under NULL; a missing amount counts as 0.  Trades
    are first summed per customer and finest combination, so the cube repeats those sums, not the trades.
    """
    branches = dim_broker.select("sk_brokerid", "branch")
    customers = dim_customer.select("sk_customerid", "customerid", "tier")
    industries = dim_company.select("sk_companyid", "industry")
    month = F.trunc(F.to_date(F.col("sk_createdateid").cast("string"), "yyyyMMdd"), "month")
    value = F.coalesce(F.col("tradeprice") * F.col("quantity"), F.lit(0.0))
    revenue = F.coalesce("commission", F.lit(0.0)) + F.coalesce("fee", F.lit(0.0))
    finest = (dim_trade.join(branches, "sk_brokerid", "left").join(customers, "sk_customerid", "left")
              .join(industries, "sk_companyid", "left").withColumn("month", month)
              .groupBy(*DIMENSIONS, "customerid")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("value"), F.sum(revenue).alias("earned")))
    named = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in DIMENSIONS])
    return finest.cube(*DIMENSIONS).agg(
        named.alias("grouped_by"), F.sum("n").alias("trades"), F.count_distinct("customerid").alias("customers"),
        F.sum("value").alias("traded_value"), F.sum("earned").alias("revenue"),
    ).select("grouped_by", *DIMENSIONS, "trades", "customers", "traded_value", "revenue")
