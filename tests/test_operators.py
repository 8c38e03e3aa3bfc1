"""Generic operators on small hand-made rows, checked against brute force or worked examples."""

from __future__ import annotations

import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from ledgerflow.functions.expressions import (date_key, date_of_key, format_phone, marketing_nameplate, time_key,
                                              version_key)
from ledgerflow.operators.rollups import latest_record, runs
from ledgerflow.operators.temporal import (forward_fill, interval_overlap_join, rolling_extrema,
                                           trailing_sum, versions_from_log)
from ledgerflow.session import new_run_root
from ledgerflow.sources.storage import TableStore

D0 = dt.date(2020, 1, 1)


def brute_extrema(values, n):
    out = []
    for i in range(len(values)):
        frame = values[max(0, i - n + 1): i + 1]
        hi = max(v[1] for v in frame)
        lo = min(v[2] for v in frame)
        hi_d = min(v[0] for v in frame if v[1] == hi)
        lo_d = min(v[0] for v in frame if v[2] == lo)
        out.append((values[i][0], hi, hi_d, lo, lo_d))
    return out


def test_rolling_extrema_matches_brute_force(spark):
    rng = random.Random(7)
    rows, expected = [], []
    for symbol, length in (("A", 40), ("B", 9), ("C", 1)):
        vals = [(D0 + dt.timedelta(days=i), float(rng.randint(1, 6)), float(rng.randint(1, 6)))
                for i in range(length)]
        rows += [(symbol, *v) for v in vals]
        expected += [(symbol, *r) for r in brute_extrema(vals, 5)]
    df = spark.createDataFrame(rows, "s string, d date, hi double, lo double")
    got = rolling_extrema(df, ["s"], "d", 5, "hi", "lo").select(
        "s", "d", "high_max", "high_max_at", "low_min", "low_min_at").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_rolling_extrema_year_example(spark):
    # High 9 on rows 1 and 2, then 5 through row 367.
    highs = [9.0, 9.0] + [5.0] * 365
    rows = [("X", D0 + dt.timedelta(days=i), h, 1.0) for i, h in enumerate(highs)]
    df = spark.createDataFrame(rows, "s string, d date, hi double, lo double")
    got = {r["d"]: (r["high_max"], r["high_max_at"]) for r in
           rolling_extrema(df, ["s"], "d", 365, "hi", "lo").collect()}
    day = [D0 + dt.timedelta(days=i) for i in range(367)]
    assert got[day[364]] == (9.0, day[0])
    assert got[day[365]] == (9.0, day[1])
    assert got[day[366]] == (5.0, day[2])


def test_trailing_sum_example(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(1, 7)], "k int, q int, eps double")
    got = [r["eps4"] for r in trailing_sum(df, ["k"], ["q"], "eps", 4, "eps4").orderBy("q").collect()]
    assert got == [None, 1.0, 3.0, 6.0, 10.0, 14.0]


def test_forward_fill_then_versions_drop_same_day(spark):
    rows = [
        (1, dt.datetime(2020, 1, 1, 9), "a", "x"),
        (1, dt.datetime(2020, 1, 3, 9), None, "y"),
        (1, dt.datetime(2020, 1, 3, 17), "b", None),   # same day: the last change wins
        (2, dt.datetime(2020, 1, 2, 9), None, None),
    ]
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, c1 string, c2 string")
    filled = forward_fill(df, ["k"], ["ts"], ["c1", "c2"])
    out = versions_from_log(filled, ["k"], ["ts"], "ts").orderBy("k", "effectivedate").collect()
    got = [(r["k"], r["c1"], r["c2"], r["effectivedate"], r["enddate"]) for r in out]
    assert got == [
        (1, "a", "x", dt.date(2020, 1, 1), dt.date(2020, 1, 3)),
        (1, "b", "y", dt.date(2020, 1, 3), dt.date(9999, 12, 31)),
        (2, None, None, dt.date(2020, 1, 2), dt.date(9999, 12, 31)),
    ]


def test_interval_overlap_join_splits_and_keeps_unmatched(spark):
    child = spark.createDataFrame([(1, 10, D0, D0 + dt.timedelta(10)), (2, 20, D0, D0 + dt.timedelta(5))],
                                  "id int, parent int, eff date, end date")
    parent = spark.createDataFrame([(10, "p1", D0 - dt.timedelta(3), D0 + dt.timedelta(4)),
                                    (10, "p2", D0 + dt.timedelta(4), D0 + dt.timedelta(99))],
                                   "pid int, tag string, peff date, pend date")
    out = interval_overlap_join(child, parent, [("parent", "pid")], ("eff", "end"), ("peff", "pend"),
                                how="left").orderBy("id", "effectivedate").collect()
    got = [(r["id"], r["tag"], (r["effectivedate"] - D0).days, (r["enddate"] - D0).days) for r in out]
    assert got == [(1, "p1", 0, 4), (1, "p2", 4, 10), (2, None, 0, 5)]


def test_runs_gap_and_revert(spark):
    rows = [("p", 1, "A"), ("p", 2, "B"), ("p", 3, "A"), ("q", 1, "A"), ("q", 3, "A"),
            ("r", 1, None), ("r", 2, None)]
    df = spark.createDataFrame(rows, "k string, b int, v string")
    got = sorted(tuple(r) for r in runs(df, ["k"], "b", ["v"]).select("k", "first_batch", "last_batch").collect())
    assert got == [("p", 1, 1), ("p", 2, 2), ("p", 3, 3), ("q", 1, 1), ("q", 3, 3), ("r", 1, 2)]


def test_latest_record_null_sequence_sorts_first(spark):
    rows = [(1, dt.datetime(2020, 1, 1), None, "old"), (1, dt.datetime(2020, 1, 1), 5, "new"),
            (2, dt.datetime(2020, 1, 2), None, "only")]
    df = spark.createDataFrame(rows, "k int, ts timestamp_ntz, seq bigint, v string")
    got = dict(tuple(r) for r in latest_record(df, ["k"], ["ts", "seq"], ["v"]).collect())
    assert got == {1: "new", 2: "only"}


def test_expressions_examples(spark):
    df = spark.createDataFrame(
        [(22, 2000000, None, None, None, None, None, "1", "415", "555-0100", "9", D0, 42)],
        "age int, networth int, income string, kids int, cards int, credit int, cars int, "
        "cc string, area string, local string, ext string, d date, id bigint")
    row = df.select(
        marketing_nameplate("networth", "income", "kids", "cards", "age", "credit", "cars").alias("tag"),
        format_phone("cc", "area", "local", "ext").alias("phone"),
        format_phone(F.lit(None), F.lit(""), "local", F.lit(None)).alias("bare"),
        format_phone("cc", "area", F.lit(""), "ext").alias("none"),
        version_key("d", "id").alias("sk")).first()
    assert row["tag"] == "HighValue+Inherited"
    assert row["phone"] == "+1 (415) 555-01009"
    assert row["bare"] == "555-0100"
    assert row["none"] is None
    assert row["sk"] == 2020010142


def test_nameplate_income_text_rules(spark):
    # Made-up income texts: only whole numbers after trimming blanks count.
    incomes = [("250000", "HighValue"), (" 45000", "MoneyAlert"), ("1e5", ""), ("n/a", ""), ("", "")]
    df = spark.createDataFrame([(i,) for i, _ in incomes], "income string")
    tags = [r[0] for r in df.select(marketing_nameplate(
        F.lit(None).cast("int"), "income", F.lit(None), F.lit(None), F.lit(None), F.lit(None),
        F.lit(None))).collect()]
    assert tags == [t for _, t in incomes]


def test_readers_always_find_the_standing_batch(spark):
    store = TableStore(spark, new_run_root(spark, "test-standing"))
    store.set_standing("T", 1)
    seen = set()
    with ThreadPoolExecutor(1) as pool:
        writes = pool.submit(lambda: [store.set_standing("T", 2) for _ in range(150)])
        while not writes.done():
            seen.add(store.standing("T"))
    assert seen <= {1, 2} and store.standing("T") == 2
    store.set_standing("T", 0)
    assert store.standing("T") == 0


def test_date_keys_name_real_dates_only(spark):
    keys = [20170228, 20170229, 20160229, 20171301, 20170100, 20170431, 99991231, 2017010, 0, -20170101, None]
    rows = spark.createDataFrame([(k,) for k in keys], "k bigint").select("k", date_of_key("k").alias("day")).collect()
    assert {r["k"] for r in rows if r["day"]} == {20170228, 20160229, 99991231}
    assert all(int(r["day"].strftime("%Y%m%d")) == r["k"] for r in rows if r["day"])
    at = spark.sql("SELECT TIMESTAMP_NTZ'2017-07-06 09:05:03.9' AS t").select(date_key("t"), time_key("t")).first()
    assert tuple(at) == (20170706, 90503)
