"""How the sources of a corpus differ in their use of words, language by language.

Counts travel as stripes: one row per language and term that holds the counts of all sources.
Tasks fold whole documents into a table of counts in memory and pass it on when it is full; equal
keys are summed after the shuffle.  The divergences are then read off the merged stripes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved
from ledgerflow.llm.text import coded_words, text_slices
from ledgerflow.sources.tables import read_feed

LEAST_DOCS = 30
TOP_TERMS = 50
SMOOTHING = 5
# Everything in ASCII except letters, once capitals are lowered.
BETWEEN_TERMS = r"[\x00-\x60\x7B-\x7F]+"
# Counts that a task holds before it passes them on, and counts of merged stripes in one group.  Few
# counts of one task share a key, so holding more would cost memory and hardly make the shuffle smaller.
HELD_COUNTS = 1 << 18
GROUP_COUNTS = 1 << 19
# Cells of a dense block of terms and sources.
BLOCK_CELLS = 1 << 20
KEYS = ["lang", "source", "term"]


def fold_terms(docs: DataFrame) -> DataFrame:
    """``n`` occurrences and ``docs`` documents of every ``lang``, ``source`` and ``term``, summed
    as far as one task's memory goes; the same key may come from several tasks."""
    def counted(batch: pa.RecordBatch, texts: pa.Array, first: int) -> pa.Table:
        doc, code, names = coded_words(texts, BETWEEN_TERMS)
        pairs, n = np.unique(doc * max(len(names), 1) + code, return_counts=True)
        rows = pa.array(first + pairs // max(len(names), 1))
        found = pa.table({"lang": batch.column("lang").take(rows), "source": batch.column("source").take(rows),
                          "term": names.take(pa.array(pairs % max(len(names), 1))),
                          "n": pa.array(n), "docs": pa.array(np.ones(len(n), np.int64))})
        return summed([found])

    def summed(tables: list[pa.Table]) -> pa.Table:
        merged = pa.concat_tables(tables).group_by(KEYS).aggregate([("n", "sum"), ("docs", "sum")])
        return merged.select([*KEYS, "n_sum", "docs_sum"]).rename_columns([*KEYS, "n", "docs"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            first = 0
            for texts in text_slices(batch.column("text")):
                held.append(counted(batch, texts, first))
                first += len(texts)
                if sum(map(len, held)) > HELD_COUNTS:
                    held = [summed(held)]
                    if len(held[0]) > HELD_COUNTS // 2:
                        yield from held.pop().to_batches()
        if held:
            yield from summed(held).to_batches()

    return docs.select("lang", "source", "text").mapInArrow(
        fold, "lang string, source string, term string, n bigint, docs bigint")


def merged_stripes(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """One row per ``lang`` and ``term`` found in ``least_docs`` documents or more, with its ``counts``:
    a list of (``source``, ``n``)."""
    merged = fold_terms(docs).groupBy(*KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (merged.groupBy("lang", "term")
            .agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + the smoothed share of each count in billionths, rounded down.  The quotient is taken in
    three steps of a thousand, so no product overflows."""
    rest, whole, result = counts + SMOOTHING, np.maximum(totals + SMOOTHING * terms, 1), 0
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, whole)
        result = result * 1000 + digit
    return result + 1


def group_divergences(stripes: pa.Table, sources: pa.Table, top: int) -> Iterator[pa.RecordBatch]:
    """The part of some ``stripes`` of a language in the divergences of its ``sources``.

    ``sources`` has the number ``at``, the name and the ``total`` of every source, and the number
    of ``terms`` of the language.  Yields, for each pair of sources, the summed difference of
    their shares, and for each source its ``top`` terms above the language's share.
    """
    sources = sources.sort_by("at")
    names, totals = sources["source"].combine_chunks(), sources["total"].to_numpy()
    terms, size, lang = sources["terms"][0].as_py(), len(sources), sources["lang"][0]
    stripes = stripes.sort_by("term")
    counts = stripes["counts"].combine_chunks()
    entries = pc.list_flatten(counts)
    row = pc.list_parent_indices(counts).to_numpy()
    column = pc.index_in(entries.field("source"), names).to_numpy()
    n = entries.field("n").to_numpy()
    own = shares(n, totals[column], terms)
    absent = shares(np.zeros(size, np.int64), totals, terms)

    def rows(part: str, source: np.ndarray, items: pa.Array, value: np.ndarray) -> pa.RecordBatch:
        fixed = [pa.array([v] * len(source), pa.string()) for v in (lang.as_py(), part)]
        return pa.RecordBatch.from_arrays([fixed[0], names.take(pa.array(source)), fixed[1], items, pa.array(value)],
                                          ["lang", "source", "part", "item", "value"])

    everywhere = np.add.reduceat(n, np.flatnonzero(np.diff(row, prepend=-1))) if len(n) else n
    overall = shares(everywhere, totals.sum(), terms)
    above = own - overall[row]
    order = np.lexsort((row, -above, column))
    order = order[above[order] > 0]
    rank = np.arange(len(order)) - np.searchsorted(column[order], column[order])
    best = order[rank < top]
    yield rows("term", column[best], stripes["term"].combine_chunks().take(pa.array(row[best])), above[best])

    height = max(1, BLOCK_CELLS // size)
    for low in range(0, size, height):
        high = min(low + height, size)
        apart = np.zeros((high - low, size), np.int64)
        for first in range(0, len(stripes), height):
            a, b = np.searchsorted(row, [first, first + height])
            block = np.tile(absent, (min(height, len(stripes) - first), 1))
            block[row[a:b] - first, column[a:b]] = own[a:b]
            for source in range(low, high):
                apart[source - low] += np.abs(block - block[:, source:source + 1]).sum(0)
        source, other = np.divmod(np.arange(apart.size), size)
        different = source + low != other
        yield rows("pair", source[different] + low, names.take(pa.array(other[different])), apart.ravel()[different])


def source_divergences(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the word use of all sources of every language of ``docs`` (``lang``, ``source``, ``text``).

    A language keeps the terms found in ``least_docs`` of its documents.  A source's share of a term
    is its smoothed part of the source's occurrences, in billionths.  Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has every other source of the language
    and the summed difference of all shares; part ``term`` has the ``top`` terms whose share is
    furthest above that of the whole language.

    Null languages, sources and texts count as empty ones.  Sources without any term are compared
    too; a language that keeps no term has differences of 0.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")), "text")
    stripes = saved(merged_stripes(docs, least_docs), "stripes")
    sizes = stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum(F.size("counts")).alias("held"))
    totals = (stripes.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("total")))
    slices = F.greatest(F.lit(1), F.ceil(F.col("held") / GROUP_COUNTS)).cast("int")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
               .select("lang", "source", number.alias("at"), F.coalesce("total", F.lit(0)).alias("total"),
                       F.coalesce("terms", F.lit(0)).alias("terms"),
                       F.explode(F.sequence(F.lit(0), F.coalesce(slices, F.lit(1)) - 1)).alias("slice")))
    sliced = (stripes.join(sizes, "lang")
              .select("lang", "term", "counts", F.pmod(F.xxhash64("term"), slices).cast("int").alias("slice")))

    def emit(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_batches(group_divergences(left, right, top))

    found = (sliced.groupBy("lang", "slice").cogroup(sources.groupBy("lang", "slice"))
             .applyInArrow(emit, "lang string, source string, part string, item string, value bigint")
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (found.withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top)))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The divergences of all sources of the documents."""
    return source_divergences(read_feed(spark, tables_dir, "documents"))
