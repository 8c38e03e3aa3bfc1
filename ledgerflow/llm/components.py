"""Connected components of a graph whose links are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` between numbered nodes, the smallest node ``root`` of every linked
    ``node``'s component, except for the roots themselves.

    Alternates the two star steps of Kiveris et al. (2014): each node's larger neighbours move to
    its smallest one, then its smaller neighbours do.  Every round writes its links to the shared
    folder; a few rounds turn any component into a star.
    """
    def oriented(df: DataFrame) -> DataFrame:
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    now = saved(oriented(links), "links")
    before, after = None, summary(now)
    while before != after:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        now = saved(oriented(small.select("a", F.col("low").alias("b"))
                             .unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))), "links")
        before, after = after, summary(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
