"""Grouping operators: arg-max records, lifecycle summaries, runs of unchanged snapshots,
daily totals.  All use partial (map-side) aggregation, so a hot key is pre-combined in
every task before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_record(df: DataFrame, key: Sequence[str], order: Sequence[str],
                  values: Sequence[str], prefix: str = "", extra: Sequence[Column] = ()) -> DataFrame:
    """The whole latest row per key as columns, plus any ``extra`` aggregates.

    The arg-max is one ``max`` of a struct led by the ordering columns (NULL sorts
    lowest), followed by the values themselves as a deterministic last tie-breaker.  It
    is an aggregate with partial aggregation, not a ranking window over every row.
    """
    packed = F.max(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                            *[F.col(c) for c in values])).alias("__latest")
    out = df.groupBy(*key).agg(packed, *extra)
    kept = [c for c in out.columns if c not in (*key, "__latest")]
    return out.select(*key, *[F.col(f"__latest.{c}").alias(prefix + c) for c in values], *kept)


def dedupe_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Identical rows once, after one shuffle on ``key``: the de-duplication and any later
    grouping on ``key`` reuse that partitioning instead of shuffling again."""
    return df.repartition(*key).distinct()


def changed_from_previous(key: Sequence[str], order: Column | str, attrs: Sequence[str],
                          step: str | None = None) -> Column:
    """True where a row starts a new run: the first row of its key, a gap in ``step``
    (when given), or any attribute differing from the previous row (NULL equals NULL)."""
    w = Window.partitionBy(*key).orderBy(order)
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    first = F.lag(F.lit(1)).over(w).isNull()
    gap = F.lit(False) if step is None else (F.col(step) != F.lag(step).over(w) + 1)
    return first | gap | ~same


def runs(df: DataFrame, key: Sequence[str], order: str, attrs: Sequence[str],
         first: str = "first_batch", last: str = "last_batch") -> DataFrame:
    """Collapse consecutive, unbroken rows with equal attributes into runs.

    A run is a maximal stretch of consecutive ``order`` values (no value missing) in which
    all ``attrs`` are equal, NULL equal to NULL.  Returns key, attrs of the run, first and
    last ``order`` value.  A to B to A gives three runs.
    """
    starts = df.withColumn("__start", changed_from_previous(key, order, attrs, step=order)
                           .cast("int"))
    w = (Window.partitionBy(*key).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = starts.withColumn("__run", F.sum("__start").over(w))
    return (numbered.groupBy(*key, "__run")
            .agg(F.min(order).alias(first), F.max(order).alias(last),
                 *[F.first(a, ignorenulls=False).alias(a) for a in attrs])
            .drop("__run"))
