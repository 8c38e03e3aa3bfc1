"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.sources.tables import read_feed

# Ranks are counted within this many equal slices, so no task sorts a whole source.
SLICE_BITS = 12


def interleave(docs: DataFrame, shards: int = 8, stratum: str = "source", key: str = "doc_id",
               seed: int = 17) -> DataFrame:
    """Add ``shard`` and ``slot`` to the rows of ``docs``.

    Rows are shuffled within their stratum by a seeded hash of ``key`` and all other columns.  The row of rank k among
    T rows stands at (k - 1/2) / T, so sorting all rows by that fraction interleaves the strata
    in proportion, and every stretch of the order holds the overall mixture.  The order is cut
    into ``shards`` runs whose sizes differ by one row at most; ``slot`` counts from 0 in each.

    Null strata form one stratum and null keys are ranked like others; rows that are equal in
    every column are interchangeable.  Columns must be of hashable types (no maps); input columns
    named ``shard`` or ``slot`` are replaced.
    """
    slices = 1 << SLICE_BITS
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    of = F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("_stratum")
    order = F.xxhash64(F.lit(seed), F.col(key), *columns)
    rows = docs.select(*columns, of, order.alias("_order"),
                       F.shiftrightunsigned(order, 64 - SLICE_BITS).alias("_slice"))

    by_stratum = Window.partitionBy("_stratum")
    earlier = by_stratum.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy("_stratum", "_slice").agg(F.count(F.lit(1)).alias("_n"))
              .select("_stratum", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                      F.sum("_n").over(by_stratum).alias("_total")))
    # The totals alone tell how many ranks fall before slice c of the interleaved order: those
    # with 2 k - 1 < 2 T c / slices.
    totals = counts.groupBy("_stratum").agg(F.first("_total").alias("_total"))
    limit = _quotient(2 * F.col("_total") * F.col("_part") + (slices - 1), F.lit(slices))
    starts = (totals.select("_total", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("_part"))
              .groupBy("_part").agg(F.sum(_quotient(limit, F.lit(2))).alias("_start"),
                                    F.sum("_total").alias("_all")))

    tie = F.xxhash64(F.lit(seed + 1), *columns)
    rank = F.row_number().over(Window.partitionBy("_stratum", "_slice").orderBy("_order", tie))
    ranked = (rows.join(counts, ["_stratum", "_slice"])
              .withColumn("_odd", 2 * (F.col("_before") + rank) - 1)
              .withColumn("_part", _quotient(F.col("_odd") * slices, 2 * F.col("_total")).cast("int")))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(
        F.col("_odd") / F.col("_total"), "_order", "_stratum", tie))
    placed = (ranked.join(starts, "_part").withColumn("_at", F.col("_start") + within - 1)
              .withColumn("shard", _quotient(F.col("_at") * shards, F.col("_all")).cast("int")))
    first = _quotient(F.col("shard") * F.col("_all") + (shards - 1), F.lit(shards))
    return placed.select(*columns, "shard", (F.col("_at") - first).alias("slot"))


def _quotient(a: Column, b: Column) -> Column:
    """The whole part of a / b, exact below 2**53."""
    return F.floor(a / b)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=<n>`` under ``path``, rows in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def mixed_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of eight shards of equal row counts and equal mixture."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_feed(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return interleave(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                                   "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
