"""Time-ordered operators: forward fill, type-2 versions, as-of and interval joins, and
rolling or trailing window measures.

Every ordered operator takes explicit tie-breakers so that results do not depend on the
order rows happen to arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sources.tables import END_OF_TIME

OrderSpec = Sequence[Column | str]


def _cols(spec: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in spec]


def forward_fill(df: DataFrame, key: Sequence[str], order: OrderSpec,
                 cols: Sequence[str]) -> DataFrame:
    """Each listed column takes its last non-NULL value so far within ``key``.

    All columns share one running frame, so Spark sorts once for all of them.
    """
    w = (Window.partitionBy(*key).orderBy(*_cols(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def versions_from_log(df: DataFrame, key: Sequence[str], order: OrderSpec,
                      at: Column | str, effective: str = "effectivedate",
                      end: str = "enddate") -> DataFrame:
    """Type-2 validity from an ordered change log.

    ``effective`` is the date of ``at``; ``end`` is the next change's date, or the end of
    time.  Versions that start and end on one day are dropped, so the day's last change
    wins.  Fill sparse columns (``forward_fill``) before calling this.
    """
    at_col = F.col(at) if isinstance(at, str) else at
    w = Window.partitionBy(*key).orderBy(*_cols(order))
    return (df.withColumn(effective, F.to_date(at_col))
            .withColumn(end, F.coalesce(F.lead(effective).over(w), F.lit(END_OF_TIME).cast("date")))
            .where(F.col(effective) < F.col(end)))


def as_of_join(facts: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], at: Column,
               effective: str = "effectivedate", end: str = "enddate",
               how: str = "inner") -> DataFrame:
    """Join each fact to the dimension version valid at ``at``: effective <= at < end.

    The equi key keeps this a hash or sort-merge join; the range is a residual filter.
    """
    cond = [facts[f] == dim[d] for f, d in on]
    cond.append(dim[effective] <= at)
    cond.append(at < dim[end])
    return facts.join(dim, cond, how)


def interval_overlap_join(child: DataFrame, parent: DataFrame, on: Sequence[tuple[str, str]],
                          child_interval: tuple[str, str], parent_interval: tuple[str, str],
                          how: str = "inner", out_interval: tuple[str, str] = ("effectivedate", "enddate"),
                          ) -> DataFrame:
    """One row per pair of child and parent versions that overlap strictly, clipped to the
    intersection, so every parent change splits the child.

    With ``how="left"`` a child version that overlaps no parent version stays once, with its
    own interval and NULL parent columns.
    """
    c_eff, c_end = child_interval
    p_eff, p_end = parent_interval
    cond = [child[c] == parent[p] for c, p in on]
    cond += [child[c_eff] < parent[p_end], parent[p_eff] < child[c_end]]
    joined = child.join(parent, cond, how)
    matched = parent[p_eff].isNotNull()
    return joined.withColumns({
        "__eff": F.when(matched, F.greatest(child[c_eff], parent[p_eff])).otherwise(child[c_eff]),
        "__end": F.when(matched, F.least(child[c_end], parent[p_end])).otherwise(child[c_end]),
    }).drop(child[c_eff], child[c_end], parent[p_eff], parent[p_end]) \
        .withColumnsRenamed({"__eff": out_interval[0], "__end": out_interval[1]})


def rolling_extrema(df: DataFrame, key: Sequence[str], order: str, rows: int,
                    high: str, low: str,
                    out: tuple[str, str, str, str] = ("high_max", "high_max_at", "low_min", "low_min_at"),
                    tie_breakers: OrderSpec = ()) -> DataFrame:
    """Highest ``high`` and lowest ``low`` over each row and the ``rows - 1`` rows before it
    (per ``key``, ordered by ``order``), each with the earliest ``order`` value that holds it.

    A sliding frame makes Spark re-aggregate the whole frame for every row (rows x frame
    work).  Instead rows are cut into blocks of ``rows``: the frame of row i is the running
    extreme of its own block up to i plus the reverse running extreme of the previous
    block from row i - rows + 1 on, fetched with a fixed-offset ``lag``.  Every window is
    a running or offset frame, so the cost is linear in the rows.  ``order`` must be a date.
    """
    n = int(rows)
    rn, blk = "__rn", "__blk"
    day = F.datediff(F.col(order), F.lit("1970-01-01").cast("date"))
    base = (df.withColumn(rn, F.row_number().over(
        Window.partitionBy(*key).orderBy(F.col(order), *_cols(tie_breakers))) - 1)
        .withColumn(blk, F.floor(F.col(rn) / n))
        # Highest value first, then the earliest day; lowest value first, then earliest day.
        .withColumn("__hi", F.struct(F.col(high).alias("v"), (-day).alias("d")))
        .withColumn("__lo", F.struct(F.col(low).alias("v"), day.alias("d"))))
    run = (Window.partitionBy(*key, blk).orderBy(rn)
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rev = (Window.partitionBy(*key, blk).orderBy(F.col(rn).desc())
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(*key).orderBy(rn)
    staged = base.withColumns({
        "__hi_pre": F.max("__hi").over(run), "__lo_pre": F.min("__lo").over(run),
        "__hi_suf": F.max("__hi").over(rev), "__lo_suf": F.min("__lo").over(rev),
    })
    combined = staged.withColumns({
        "__hi_all": F.greatest(F.col("__hi_pre"), F.lag("__hi_suf", n - 1).over(whole)),
        "__lo_all": F.least(F.col("__lo_pre"), F.lag("__lo_suf", n - 1).over(whole)),
    })
    epoch = F.lit("1970-01-01").cast("date")
    return combined.withColumns({
        out[0]: F.col("__hi_all.v"),
        out[1]: F.date_add(epoch, -F.col("__hi_all.d")),
        out[2]: F.col("__lo_all.v"),
        out[3]: F.date_add(epoch, F.col("__lo_all.d")),
    }).drop(rn, blk, "__hi", "__lo", "__hi_pre", "__lo_pre", "__hi_suf", "__lo_suf",
            "__hi_all", "__lo_all")


def trailing_sum(df: DataFrame, key: Sequence[str], order: OrderSpec, value: str,
                 rows: int, out: str) -> DataFrame:
    """Sum of ``value`` over the up to ``rows`` rows before each row, the row itself
    excluded; NULL for a key's first row."""
    w = Window.partitionBy(*key).orderBy(*_cols(order)).rowsBetween(-int(rows), -1)
    return df.withColumn(out, F.sum(value).over(w))


def running_total(df: DataFrame, key: Sequence[str], order: OrderSpec, value: Column | str,
                  out: str) -> DataFrame:
    """Cumulative sum per key in order; rows absent from ``df`` get no total."""
    w = (Window.partitionBy(*key).orderBy(*_cols(order))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    v = F.col(value) if isinstance(value, str) else value
    return df.withColumn(out, F.sum(v).over(w))
