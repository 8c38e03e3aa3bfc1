"""Ranks over a whole table, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved

# monotonically_increasing_id counts the rows of each partition from its number times this.
ROWS_PER_PARTITION = 1 << 33


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, from 1 in the given order; equal rows get different ranks.

    Rows are sorted in ranges and written with their places.  A row's rank is its place plus the
    rows of all ranges before its own, of which there is one count per partition.  ``df`` should
    come from a written table, so that a repeated task sees the same rows.
    """
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    sorted_rows = tied.repartitionByRange(*order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    placed = saved(sorted_rows.withColumn("_place", F.monotonically_increasing_id())
                   .withColumn("_range", F.floor(F.col("_place") / ROWS_PER_PARTITION)), "ranked-rows")
    counts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).orderBy("_range").collect()
    before, starts = 0, []
    for range_, n in counts:
        starts.append((range_, before - range_ * ROWS_PER_PARTITION + 1))
        before += n
    offsets = df.sparkSession.createDataFrame(starts, "_range bigint, _start bigint")
    return (placed.join(offsets, "_range").withColumn("rank", F.col("_place") + F.col("_start"))
            .drop("_range", "_place", "_start"))
