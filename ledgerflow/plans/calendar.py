"""The business date of every batch, read from the feeds and kept with the warehouse."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BatchCalendar = Mapping[int, dt.date]


def batch_dates(daily_market: DataFrame, trades: DataFrame) -> DataFrame:
    """BatchDate: each batch and its business date.

    A batch brings market days up to the day before it and trades up to its own day, so its date is
    the later of the two; a batch without market rows takes the day of its last trade.
    """
    days = daily_market.select("batchid", F.date_add("dm_date", 1).alias("day")).unionByName(
        trades.select("batchid", F.to_date("t_dts").alias("day")))
    return days.groupBy(F.col("batchid").cast("int").alias("batchid")).agg(F.max("day").alias("batchdate"))


def date_of(batch: Column, calendar: BatchCalendar) -> Column:
    """The business date of a batch number; NULL for a batch that the calendar lacks."""
    dates = F.create_map(*[F.lit(x) for pair in sorted(calendar.items()) for x in pair])
    return F.try_element_at(dates, batch.cast("int"))
