"""Raw feed tables as they arrive: one Parquet dataset per feed in a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw feeds of the brokerage warehouse load.
FEEDS = (
    "ref_codes", "hr_employees", "customer_mgmt", "customer_feed", "account_feed",
    "prospects", "finwire", "trades", "trade_history", "holding_history",
    "cash_transactions", "daily_market", "watch_history",
)

# Batch 1 is the history, each later one a one-day increment.
FIRST_DAY = "1950-01-01"
END_OF_TIME = "9999-12-31"


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed table from ``tables_dir`` (a folder of ``<name>.parquet`` datasets)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
