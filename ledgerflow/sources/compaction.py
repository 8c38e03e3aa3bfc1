"""Tables in many small files rewritten as few files near a chosen size.

How many bytes a row takes depends on the rows beside it, so the size of the new files is measured
once they are written.  If the plan was off, the table is written once more by that measure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.storage import TableStore

FILE_BYTES = 128 << 20
# A smaller table still gets this many files, so that several tasks can read it.
LEAST_FILES = 8
# Fewer rows than this go to one file.
SPLIT_FROM = 1_000


def file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``length`` of every Parquet file under a folder; no file is opened."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
            .load(path).select("path", "length"))


def sizes_in_range(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> tuple[int, bool]:
    """The bytes of a table, and whether its files, with one exception at most, are within half of
    their target size: ``file_bytes``, or an even share of LEAST_FILES if that is less."""
    sizes = file_sizes(spark, path)
    total = sizes.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    target = min(file_bytes, total / LEAST_FILES)
    return total, sizes.where(~F.col("length").between(0.5 * target, 1.5 * target)).count() <= 1


def compact(store: TableStore, name: str, source: str, cluster_by: Sequence[str],
            file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the Parquet table in the folder ``source`` as table ``name`` of ``store``.

    The files follow one another by ``cluster_by``, so lookups can skip some.  Rows stay as they
    are; ``source`` isn't changed.
    """
    spark = store.spark
    rows = spark.read.parquet(source)
    if rows.count() < SPLIT_FROM:
        return store.write(name, rows.coalesce(1))
    planned = file_sizes(spark, source).agg(F.sum("length")).first()[0]
    for _ in range(2):
        files = max(LEAST_FILES, round(planned / file_bytes))
        written = store.write_clustered(name, rows, cluster_by, files)
        planned, fits = sizes_in_range(spark, store.path(name), file_bytes)
        if fits:
            break
    return written
