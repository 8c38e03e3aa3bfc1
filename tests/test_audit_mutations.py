"""Audit families catch a single corrupted row: each test changes one row of a loaded
table and expects exactly the matching check to fail."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import audit
from ledgerflow.plans.loads import load_incremental
from ledgerflow.plans.warehouse import Warehouse
from ledgerflow.session import new_run_root


class Mutated:
    """A loaded warehouse with one table replaced by a changed copy."""

    def __init__(self, wh: Warehouse, name: str, change):
        self._wh, self._name, self._change = wh, name, change
        self.spark, self.calendar = wh.spark, wh.calendar

    def table(self, name: str, batch: int = 3):
        df = self._wh.table(name, batch)
        return self._change(df) if name == self._name else df

    def feed(self, name: str):
        return self._wh.feed(name)


@pytest.fixture(scope="module")
def wh(spark, small_tables_dir):
    w = Warehouse(spark, small_tables_dir, new_run_root(spark, "test-mutations"))
    load_incremental(w)
    return w


def failing(rows, label):
    return {tuple(r[c] for c in label) for r in rows if not r["passed"]}


def one_row(df, key):
    first = df.orderBy(key).limit(1)
    return first, df.join(first.select(key), key, "left_anti")


def test_duplicate_key_is_caught(wh):
    def dup(df):
        return df.unionByName(df.orderBy("sk_customerid").limit(1))
    rows = audit.check_unique_keys(Mutated(wh, "DimCustomer", dup)).collect()
    assert failing(rows, ["test"]) == {("DimCustomer distinct keys",)}


def test_overlapping_version_is_caught(wh):
    def stretch(df):
        closed = df.where(~F.col("iscurrent")).orderBy("sk_customerid").limit(1)
        rest = df.join(closed.select("sk_customerid"), "sk_customerid", "left_anti")
        longer = closed.withColumn("enddate", F.date_add("enddate", 1))
        return rest.unionByName(longer.select(*df.columns))
    rows = audit.check_scd2_histories(Mutated(wh, "DimCustomer", stretch)).collect()
    bad = failing(rows, ["dimension", "test"])
    assert ("DimCustomer", "Overlap") in bad and ("DimCustomer", "EndDate") in bad
    assert all(d == "DimCustomer" for d, _ in bad)


def test_wrong_current_flag_is_caught(wh):
    def flip(df):
        first, rest = one_row(df, "sk_accountid")
        return rest.unionByName(first.withColumn("iscurrent", ~F.col("iscurrent")))
    rows = audit.check_scd2_histories(Mutated(wh, "DimAccount", flip)).collect()
    assert failing(rows, ["dimension", "test"]) == {("DimAccount", "IsCurrent")}


def test_out_of_domain_value_is_caught(wh):
    def recode(df):
        first, rest = one_row(df, "tradeid")
        return rest.unionByName(first.withColumn("status", F.lit("Done")))
    rows = audit.check_domains(Mutated(wh, "DimTrade", recode)).collect()
    assert failing(rows, ["table_name", "column_name"]) == {("DimTrade", "status")}


def test_orphan_reference_is_caught(wh):
    def orphan(df):
        first, rest = one_row(df, "sk_companyid")
        return rest.unionByName(first.withColumn("industry", F.lit("No Such Industry")))
    rows = audit.check_foreign_keys(Mutated(wh, "DimCompany", orphan)).collect()
    assert failing(rows, ["test"]) == {("DimCompany Industry",)}


def test_fact_outside_version_is_caught(wh):
    def early(df):
        first, rest = one_row(df, "sk_securityid")
        return rest.unionByName(first.withColumn("sk_dateid", F.lit(19000101).cast("bigint")))
    rows = audit.check_temporal_keys(Mutated(wh, "FactMarketHistory", early)).collect()
    assert {r["reference"] for r in rows if r["child"] == "FactMarketHistory" and not r["passed"]} == \
        {"sk_securityid", "sk_companyid"}


def test_price_order_violation_is_caught(wh):
    ordered = ((F.col("fiftytwoweeklow") <= F.col("daylow")) & (F.col("daylow") <= F.col("closeprice"))
               & (F.col("closeprice") <= F.col("dayhigh")) & (F.col("dayhigh") <= F.col("fiftytwoweekhigh")))

    def invert(df):
        first = df.where(ordered).orderBy("sk_securityid", "sk_dateid").limit(1)
        rest = df.join(first.select("sk_securityid", "sk_dateid"), ["sk_securityid", "sk_dateid"], "left_anti")
        return rest.unionByName(first.withColumn("daylow", F.col("dayhigh") + 1).select(*df.columns))

    base = {r["test"]: r["violations"] for r in audit.check_row_invariants(wh).collect()}
    rows = {r["test"]: r["violations"] for r in
            audit.check_row_invariants(Mutated(wh, "FactMarketHistory", invert)).collect()}
    assert rows["FactMarketHistory relative dates"] == base["FactMarketHistory relative dates"] + 1
    assert {t: v for t, v in rows.items() if t != "FactMarketHistory relative dates"} == \
        {t: v for t, v in base.items() if t != "FactMarketHistory relative dates"}


def test_batch_window_violation_is_caught(wh):
    def late(df):
        first, rest = one_row(df, "sk_accountid")
        return rest.unionByName(first.withColumn("batchid", F.lit(2))
                                .withColumn("effectivedate", F.lit(dt.date(2017, 7, 20))))
    rows = audit.check_batch_windows(Mutated(wh, "DimAccount", late)).collect()
    assert ("DimAccount", 2) in failing(rows, ["table_name", "batch"])


def test_holding_of_an_unknown_trade_is_caught(wh):
    def rename(df):
        first, rest = one_row(df.where(F.col("sk_dateid").isNotNull()), "currenttradeid")
        return rest.unionByName(first.withColumn("currenttradeid", F.lit(-1).cast("bigint")).select(*df.columns))
    count = lambda tables: {(r["test"], r["batch"]): r["violations"] for r in audit.check_holdings(tables).collect()}
    plain = count(Mutated(wh, "FactHoldings", lambda df: df.where(F.col("sk_dateid").isNotNull())))
    changed = count(Mutated(wh, "FactHoldings", rename))
    assert len(plain) == 12
    assert {k for k in plain if plain[k] != changed[k]} == {("CurrentTradeID", None)}
    assert changed["CurrentTradeID", None] == plain["CurrentTradeID", None] + 1


class Tables:
    """Made-up tables in place of a warehouse."""

    def __init__(self, spark, tables):
        self.spark, self._tables = spark, tables

    def table(self, name: str):
        return self._tables[name]


def test_only_rows_of_doubtful_references_are_joined(spark):
    def versions(*keys):
        return spark.sql("SELECT " + ", ".join(f"7L AS {k}" for k in keys) + ", DATE'2017-01-01' AS effectivedate, "
                         "DATE'2017-07-01' AS enddate")

    def facts(day, keys, *days):
        rows = ", ".join(f"({d})" for d in days or (20170101, 20170630))
        return spark.sql("SELECT " + ", ".join(f"7L AS {k}" for k in keys)
                         + f", CAST({day} AS bigint) AS {day} FROM VALUES {rows} AS t({day})")

    tables = {"DimCustomer": versions("sk_customerid"), "DimBroker": versions("sk_brokerid"),
              "DimCompany": versions("sk_companyid"), "DimAccount": versions("sk_accountid", "sk_customerid"),
              "DimSecurity": versions("sk_securityid", "sk_companyid"),
              **{name: facts(day, keys) for name, (day, keys) in audit.DATED_REFERENCES.items()}}
    holding = audit.check_temporal_keys(Tables(spark, tables))
    assert "Join" not in holding._jdf.queryExecution().analyzed().toString()
    assert {r["violations"] for r in holding.collect()} == {0}

    # In effect; too early; on the end date; no such date; no date.
    tables["FactWatches"] = facts(*audit.DATED_REFERENCES["FactWatches"], 20170228, 20161231, 20170701, 20170229, "NULL")
    lost = {(r["child"], r["reference"]): r["violations"] for r in audit.check_temporal_keys(Tables(spark, tables)).collect()}
    assert {k: v for k, v in lost.items() if v} == {("FactWatches", "sk_customerid"): 4, ("FactWatches", "sk_securityid"): 4}
    # A row without a key is lost as well.
    tables["FactWatches"] = tables["FactWatches"].limit(0).unionByName(
        facts(*audit.DATED_REFERENCES["FactWatches"], 20170228).withColumn("sk_customerid", F.lit(None).cast("bigint")))
    lost = {(r["child"], r["reference"]): r["violations"] for r in audit.check_temporal_keys(Tables(spark, tables)).collect()}
    assert {k: v for k, v in lost.items() if v} == {("FactWatches", "sk_customerid"): 1}
