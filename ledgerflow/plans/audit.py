"""Audit checks over a loaded warehouse, its message log and the control totals.

Each family aggregates its table once (several ``count_if`` in one pass) and returns one
row per test.  ``audit_report`` unions every family into rows of (test, batch, result,
description).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import codes
from ledgerflow.functions.expressions import date_of_key
from ledgerflow.plans.analytics import nameplate_of
from ledgerflow.plans.calendar import BatchCalendar, date_of
from ledgerflow.plans.quality import COUNTED_TABLES, JOINED_FACTS
from ledgerflow.sources.tables import END_OF_TIME, FIRST_DAY

if TYPE_CHECKING:
    from ledgerflow.plans.warehouse import Warehouse

# The batches of a first load, for checks that read no warehouse.
FIRST_BATCHES = (1, 2, 3)


def _eot() -> Column:
    return F.lit(END_OF_TIME).cast("date")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _unpivot(counts: DataFrame, labels: dict[str, dict[str, str]], value_name: str) -> DataFrame:
    """Turn a one-row frame of named counts into one row per label set."""
    rows = [F.struct(*[F.lit(v).alias(k) for k, v in lab.items()],
                     F.col(col).cast("bigint").alias(value_name))
            for col, lab in labels.items()]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _violations_frame(counts: DataFrame, labels: dict[str, dict[str, str]]) -> DataFrame:
    return _unpivot(counts, labels, "violations").withColumn("passed", F.col("violations") == 0)


# -- totals and log helpers ----------------------------------------------------------------
def _totals_sum(totals: DataFrame, attrs: dict[str, int], by_batch: bool) -> DataFrame:
    """Signed sum of control-total attributes, per batch (or overall with batch NULL)."""
    signed = totals.where(F.col("attribute").isin(*attrs)).withColumn(
        "v", F.col("value") * F.create_map(*[x for a, s in attrs.items()
                                             for x in (F.lit(a), F.lit(s))])[F.col("attribute")])
    if by_batch:
        return signed.groupBy("batchid").agg(F.sum("v").alias("expected"))
    return signed.agg(F.sum("v").alias("expected")).withColumn("batchid", F.lit(None).cast("int"))


def _logged(log: DataFrame, source: str, text: str) -> DataFrame:
    """Validation counts L(source, text, batch) from the message log."""
    return (log.where((F.col("messagetype") == "Validation") & (F.col("messagesource") == source)
                      & (F.col("messagetext") == text))
            .groupBy("batchid").agg(F.max(F.col("messagedata").cast("bigint")).alias("n")))


# -- completeness --------------------------------------------------------------------------
def check_completeness(spark, totals: DataFrame, log: DataFrame, batches: Sequence[int] = FIRST_BATCHES) -> DataFrame:
    """Control totals hold all ``batches``; the log holds them and batch 0, 18 validation rows and
    one completion record per batch, and zero row counts at batch 0."""
    want_totals = spark.createDataFrame([(b,) for b in batches], "batchid int")
    want_log = spark.createDataFrame([(b,) for b in (0, *batches)], "batchid int")

    def symmetric_difference(have: DataFrame, want: DataFrame) -> DataFrame:
        h = have.select("batchid").distinct().withColumn("h", F.lit(1))
        w = want.withColumn("w", F.lit(1))
        return h.join(w, "batchid", "full").agg(
            F.count_if(F.col("h").isNull() | F.col("w").isNull()).alias("violations"))

    t1 = symmetric_difference(totals, want_totals).select(
        F.lit("Audit table batches").alias("test"), F.lit(None).cast("int").alias("batch"), "violations")
    t2 = symmetric_difference(log, want_log).select(
        F.lit("DImessages batches").alias("test"), F.lit(None).cast("int").alias("batch"), "violations")
    val = log.where(F.col("messagetype") == "Validation").groupBy("batchid").agg(
        F.count(F.lit(1)).alias("n"))
    t3 = want_log.join(val, "batchid", "left").select(
        F.lit("DImessages validation reports").alias("test"), F.col("batchid").alias("batch"),
        F.abs(F.coalesce(F.col("n"), F.lit(0)) - 18).cast("bigint").alias("violations"))
    pcr = log.where(F.col("messagetype") == "PCR").groupBy("batchid").agg(F.count(F.lit(1)).alias("n"))
    t4 = want_log.join(pcr, "batchid", "full").agg(
        F.sum(F.abs(F.coalesce(F.col("n"), F.lit(0)) - 1)).cast("bigint").alias("violations")).select(
        F.lit("DImessages completion records").alias("test"), F.lit(None).cast("int").alias("batch"),
        "violations")
    t5 = log.where((F.col("batchid") == 0) & (F.col("messagetext") == "Row count")).agg(
        F.count_if(F.col("messagedata").cast("bigint") != 0).alias("violations")).select(
        F.lit("DImessages initial condition").alias("test"), F.lit(None).cast("int").alias("batch"),
        "violations")
    return _union([t1, t2, t3, t4, t5]).withColumn("passed", F.col("violations") == 0)


# -- row counts ----------------------------------------------------------------------------
def check_row_counts(wh: "Warehouse", totals: DataFrame) -> DataFrame:
    """Warehouse row counts against control totals, as equalities or bounds."""
    def per_batch(name: str) -> DataFrame:
        return wh.table(name).groupBy("batchid").agg(F.count(F.lit(1)).alias("actual"))

    def overall(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("actual")).withColumn("batchid", F.lit(None).cast("int"))

    def one(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("actual")).withColumn("batchid", F.lit(1))

    specs = [
        ("DimBroker row count", overall(wh.table("DimBroker")), {"HR_BROKERS": 1}, False, "eq"),
        ("DimCustomer row count", per_batch("DimCustomer"),
         {"C_NEW": 1, "C_INACT": 1, "C_UPDCUST": 1, "C_ID_HIST": -1}, True, "ge"),
        ("DimAccount row count", per_batch("DimAccount"),
         {"CA_ADDACCT": 1, "CA_CLOSEACCT": 1, "CA_UPDACCT": 1, "CA_ID_HIST": -1}, True, "ge"),
        ("DimCompany row count", one(wh.table("DimCompany")), {"FW_CMP": 1}, False, "le"),
        ("DimSecurity row count", one(wh.table("DimSecurity")), {"FW_SEC": 1}, False, "ge"),
        ("Financial row count", one(wh.table("Financial")), {"FW_FIN": 1}, False, "eq"),
        ("DimTrade row count", overall(wh.table("DimTrade")), {"T_NEW": 1}, False, "eq"),
        ("DimTrade canceled trades", overall(wh.table("DimTrade").where(F.col("status") == "Canceled")),
         {"T_CanceledTrades": 1}, False, "eq"),
        ("FactMarketHistory row count", per_batch("FactMarketHistory"), {"DM_RECORDS": 1}, True, "eq"),
    ]
    out = []
    for test, actual, attrs, by_batch, op in specs:
        expected = _totals_sum(totals, attrs, by_batch)
        if by_batch:
            joined = actual.join(expected, "batchid", "full")
        else:
            # Both sides are single aggregate rows: stack them and fold into one row.
            joined = (actual.unionByName(expected, allowMissingColumns=True)
                      .agg(F.max("actual").alias("actual"), F.max("expected").alias("expected"),
                           F.first("batchid", ignorenulls=True).alias("batchid")))
        a, e = F.coalesce(F.col("actual"), F.lit(0)), F.coalesce(F.col("expected"), F.lit(0))
        ok = {"eq": a == e, "ge": a >= e, "le": a <= e}[op]
        out.append(joined.select(F.lit(test).alias("test"), F.col("batchid").cast("int").alias("batch"),
                                 a.cast("bigint").alias("actual"), e.cast("bigint").alias("expected"),
                                 ok.alias("passed")))
    return _union(out)


# -- unique keys ---------------------------------------------------------------------------
UNIQUE_KEYS = {
    "DimBroker": ["sk_brokerid"], "DimCustomer": ["sk_customerid"], "DimAccount": ["sk_accountid"],
    "DimCompany": ["sk_companyid"], "DimSecurity": ["sk_securityid"], "DimTrade": ["tradeid"],
    "Financial": ["sk_companyid", "fi_year", "fi_qtr"],
    "FactCashBalances": ["sk_accountid", "sk_dateid"],
    "FactMarketHistory": ["sk_securityid", "sk_dateid"], "Prospect": ["agencyid"],
}


def check_unique_keys(wh: "Warehouse") -> DataFrame:
    """Rows minus distinct key values per table (NULL keys count as one value), and names
    mapped to more than one company id."""
    out = []
    for table, key in UNIQUE_KEYS.items():
        groups = wh.table(table).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        out.append(groups.agg((F.sum("n") - F.count(F.lit(1))).alias("duplicates")).select(
            F.lit(f"{table} distinct keys").alias("test"),
            F.coalesce(F.col("duplicates"), F.lit(0)).cast("bigint").alias("duplicates")))
    names = (wh.table("DimCompany").groupBy("name").agg(F.count_distinct("companyid").alias("ids"))
             .agg(F.count_if(F.col("ids") > 1).alias("duplicates")))
    out.append(names.select(F.lit("DimCompany name to id").alias("test"),
                            F.col("duplicates").cast("bigint").alias("duplicates")))
    return _union(out).withColumn("passed", F.col("duplicates") == 0)


# -- type-2 histories ----------------------------------------------------------------------
SCD2_KEYS = {"DimCustomer": "customerid", "DimAccount": "accountid", "DimCompany": "companyid",
             "DimSecurity": "symbol"}


def scd2_violations(dim: DataFrame, key: str) -> DataFrame:
    """Counts of the five history rules for one type-2 dimension, in one pass plus one
    aggregate of start dates."""
    starts = dim.groupBy(F.col(key).alias("__skey"), F.col("effectivedate").alias("__start")).agg(
        F.count(F.lit(1)).alias("__starts"))
    d = dim.join(starts, (F.col(key) == F.col("__skey")) & (F.col("enddate") == F.col("__start")),
                 "left")
    ends_elsewhere = F.col("__starts").isNotNull() & ~(
        (F.col("__starts") == 1) & (F.col("effectivedate") == F.col("enddate")))
    bad_end = (F.col("enddate") != _eot()) & ~ends_elsewhere
    order = Window.partitionBy(key).orderBy("effectivedate", "enddate") \
        .rowsBetween(Window.unboundedPreceding, -1)
    same_start = Window.partitionBy(key, "effectivedate")
    prior_max_end = F.max("enddate").over(order)
    longer_same = F.count_if(F.col("enddate") > F.col("effectivedate")).over(same_start)
    own_long = (F.col("enddate") > F.col("effectivedate")).cast("int")
    overlap = (F.coalesce(prior_max_end > F.col("effectivedate"), F.lit(False))
               | ((longer_same - own_long) > 0))
    flagged = d.select(key, bad_end.alias("bad_end"), overlap.alias("overlap"),
                       (F.col("effectivedate") == F.col("enddate")).alias("zero"),
                       (~F.col("iscurrent").eqNullSafe(F.col("enddate") == _eot())).alias("flag"),
                       (F.col("enddate") == _eot()).alias("open"))
    return flagged.agg(
        F.count_if("bad_end").alias("EndDate"), F.count_if("overlap").alias("Overlap"),
        F.abs(F.count_distinct(key) - F.count_if("open")).alias("End of Time"),
        F.count_if("zero").alias("Consolidation"), F.count_if("flag").alias("IsCurrent"))


def check_scd2_histories(wh: "Warehouse") -> DataFrame:
    """Gaps, overlaps, open versions, zero-length versions and current flags of every type-2
    dimension."""
    out = []
    for dim, key in SCD2_KEYS.items():
        counts = scd2_violations(wh.table(dim), key)
        labels = {t: {"dimension": dim, "test": t}
                  for t in ("EndDate", "Overlap", "End of Time", "Consolidation", "IsCurrent")}
        out.append(_violations_frame(counts, labels))
    return _union(out)


# -- batch coverage and windows ------------------------------------------------------------
COVERED_TABLES = ("DimAccount", "DimCustomer", "DimTrade", "FactCashBalances", "FactMarketHistory",
                  "FactWatches", "Prospect")


def check_batch_coverage(wh: "Warehouse") -> DataFrame:
    out, n = [], len(wh.calendar)
    for t in COVERED_TABLES:
        out.append(wh.table(t).agg(F.count_distinct("batchid").alias("distinct_batches"),
                                   F.max("batchid").cast("int").alias("max_batch"))
                   .select(F.lit(t).alias("table_name"), "distinct_batches", "max_batch"))
    return _union(out).withColumn(
        "passed", F.coalesce((F.col("distinct_batches") == n) & (F.col("max_batch") == max(wh.calendar)), F.lit(False)))


def _window_bounds(batch: Column, calendar: BatchCalendar) -> tuple[Column, Column]:
    """A batch's first and last date: the history reaches back to the first day, others have one."""
    last = date_of(batch, calendar)
    return F.when(batch == 1, F.lit(FIRST_DAY).cast("date")).otherwise(last), last


def check_batch_windows(wh: "Warehouse") -> DataFrame:
    """Rows whose date lies outside their batch's window, per table and batch."""
    def outside(lower_only: bool = False, upper_only: Column | None = None) -> Column:
        first, last = _window_bounds(F.col("batchid"), wh.calendar)
        below, above = F.col("__day") < first, F.col("__day") > last
        if lower_only:
            return F.coalesce(below, F.lit(False))
        if upper_only is not None:
            return F.coalesce(F.when(upper_only, above).otherwise(below | above), F.lit(False))
        return F.coalesce(below | above, F.lit(False))

    trade_date = date_of_key(F.when(F.col("closed"), F.col("sk_closedateid")).otherwise(F.col("sk_createdateid")))
    open_limit = ~F.col("closed") & F.col("type").isin(*codes.LIMIT_ORDER_LABELS)
    watch_date = date_of_key(F.when(F.col("removed"), F.col("sk_dateid_dateremoved"))
                             .otherwise(F.col("sk_dateid_dateplaced")))
    specs = {
        "DimCustomer": (F.col("effectivedate"), outside()),
        "DimAccount": (F.col("effectivedate"), outside()),
        "FactCashBalances": (date_of_key("sk_dateid"), outside()),
        "FactWatches": (watch_date, outside()),
        "DimTrade": (trade_date, outside(upper_only=open_limit)),
        "FactMarketHistory": (F.date_add(date_of_key("sk_dateid"), 1), outside()),
        "Prospect": (date_of_key("sk_updatedateid"), outside(lower_only=True)),
    }
    grid = wh.spark.createDataFrame(list(product(specs, wh.calendar)), "table_name string, batch int")
    counted = _union([wh.table(t).withColumn("__day", day).groupBy(F.col("batchid").cast("int").alias("batch"))
                      .agg(F.count_if(cond).alias("violations"))
                      .withColumn("table_name", F.lit(t)) for t, (day, cond) in specs.items()])
    return (grid.join(counted, ["table_name", "batch"], "left")
            .select("table_name", "batch",
                    F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))
            .withColumn("passed", F.col("violations") == 0))


# -- domains and formats -------------------------------------------------------------------
DOMAINS = {
    "DimCustomer": {"status": ("Active", "Inactive"), "gender": codes.GENDERS,
                    "country": codes.COUNTRIES},
    "DimAccount": {"status": ("Active", "Inactive"), "taxstatus": codes.TAX_STATUSES},
    "DimCompany": {"status": ("Active", "Inactive"), "sprating": codes.VALID_RATINGS},
    "DimSecurity": {"status": ("Active", "Inactive"), "exchangeid": codes.EXCHANGES,
                    "issue": codes.ISSUES},
    "DimTrade": {"status": codes.TRADE_STATUS_DOMAIN, "type": tuple(codes.TRADE_TYPE_LABELS.values())},
    "Financial": {"fi_qtr": (1, 2, 3, 4)},
}


def check_domains(wh: "Warehouse") -> DataFrame:
    """Non-NULL values outside each coded column's allowed set; broker constants."""
    out = []
    for table, cols in DOMAINS.items():
        counts = wh.table(table).agg(*[
            F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*allowed)).alias(c)
            for c, allowed in cols.items()])
        out.append(_violations_frame(counts, {c: {"table_name": table, "column_name": c} for c in cols}))
    broker = wh.table("DimBroker").agg(F.count_if(~F.coalesce(
        (F.col("batchid") == 1) & F.col("iscurrent")
        & (F.col("effectivedate") == F.lit(FIRST_DAY).cast("date")) & (F.col("enddate") == _eot()),
        F.lit(False))).alias("constants"))
    out.append(_violations_frame(broker, {"constants": {"table_name": "DimBroker",
                                                        "column_name": "constants"}}))
    return _union(out)


PHONE_MASKS = ("+1 (___) ___-____%", "(___) ___-____%", "___-____%")


def check_formats(wh: "Warehouse") -> DataFrame:
    """Tax ids, phones and e-mail addresses of DimCustomer against their masks."""
    def phone_bad(c: str) -> Column:
        ok = F.lit(False)
        for m in PHONE_MASKS:
            ok = ok | F.col(c).like(m)
        return F.col(c).isNotNull() & (F.col(c) != "") & ~ok

    email_mask = "_%.%@%.%"
    counts = wh.table("DimCustomer").agg(
        F.count_if(F.col("taxid").isNull() | ~F.col("taxid").like("___-__-____")).alias("taxid"),
        *[F.count_if(phone_bad(p)).alias(p) for p in ("phone1", "phone2", "phone3")],
        F.count_if(F.col("email1").isNotNull() & ~F.col("email1").like(email_mask)).alias("email1"),
        F.count_if(F.col("email2").isNotNull() & (F.col("email2") != "")
                   & ~F.col("email2").like(email_mask)).alias("email2"))
    cols = ("taxid", "phone1", "phone2", "phone3", "email1", "email2")
    return _violations_frame(counts, {c: {"column_name": c} for c in cols})


# -- references ----------------------------------------------------------------------------
def _reference_counts(child: DataFrame, child_cols: list[str], parent: DataFrame,
                      parent_cols: list[str], test: str) -> DataFrame:
    per_key = parent.groupBy(*[F.col(p).alias(f"__k{i}") for i, p in enumerate(parent_cols)]) \
        .agg(F.count(F.lit(1)).alias("__n"))
    cond = [child[c] == per_key[f"__k{i}"] for i, c in enumerate(child_cols)]
    joined = child.join(per_key, cond, "left")
    return joined.agg(F.count_if(F.col("__n").isNull()).alias("orphans"),
                      F.count_if(F.col("__n") > 1).alias("multiples")) \
        .select(F.lit(test).alias("test"), F.col("orphans").cast("bigint"),
                F.col("multiples").cast("bigint"))


def check_foreign_keys(wh: "Warehouse") -> DataFrame:
    """References that resolve to no parent row (orphans) or to several (multiples)."""
    cust, tax = wh.table("DimCustomer"), wh.table("TaxRate")
    out = [
        _reference_counts(cust, ["localtaxratedesc", "localtaxrate"], tax, ["tx_name", "tx_rate"],
                          "DimCustomer LocalTaxRate"),
        _reference_counts(cust, ["nationaltaxratedesc", "nationaltaxrate"], tax, ["tx_name", "tx_rate"],
                          "DimCustomer NationalTaxRate"),
        _reference_counts(wh.table("DimCompany"), ["industry"], wh.table("Industry"), ["in_name"],
                          "DimCompany Industry"),
        _reference_counts(wh.table("DimSecurity"), ["sk_companyid"], wh.table("DimCompany"),
                          ["sk_companyid"], "DimSecurity SK_CompanyID"),
        _reference_counts(wh.table("Financial"), ["sk_companyid"], wh.table("DimCompany"),
                          ["sk_companyid"], "Financial SK_CompanyID"),
        _reference_counts(wh.table("DimAccount"), ["sk_brokerid"], wh.table("DimBroker"),
                          ["sk_brokerid"], "DimAccount SK_BrokerID"),
        _reference_counts(wh.table("DimTrade"), ["sk_accountid"], wh.table("DimAccount"),
                          ["sk_accountid"], "DimTrade SK_AccountID"),
    ]
    return _union(out).withColumn("passed", (F.col("orphans") == 0) & (F.col("multiples") == 0))


# Type-2 dimensions by the surrogate key that names one of their versions.
VERSION_KEYS = {"sk_customerid": "DimCustomer", "sk_accountid": "DimAccount", "sk_securityid": "DimSecurity",
                "sk_companyid": "DimCompany", "sk_brokerid": "DimBroker"}
# References that must hold over the whole interval of a version, and on the date of a fact.
INTERVAL_REFERENCES = {"DimAccount": ("sk_customerid",), "DimSecurity": ("sk_companyid",)}
DATED_REFERENCES = {
    "DimTrade": ("sk_createdateid", ("sk_securityid", "sk_companyid", "sk_accountid", "sk_customerid", "sk_brokerid")),
    "FactCashBalances": ("sk_dateid", ("sk_accountid", "sk_customerid")),
    "FactMarketHistory": ("sk_dateid", ("sk_securityid", "sk_companyid")),
    "FactWatches": ("sk_dateid_dateplaced", ("sk_customerid", "sk_securityid")),
}


def check_temporal_keys(wh: "Warehouse") -> DataFrame:
    """Surrogate references that name no version valid over the child's interval or date.

    Most keys name a version that is valid on the days of all their rows, which their first and last
    day show.  Only the rows of the other, doubtful keys are joined with the versions one by one.
    """
    def reference(child: str, key: str, first: Column, last: Column | None = None) -> tuple[DataFrame, DataFrame]:
        rows = wh.table(child).withColumn("__first", first).select(
            F.col(key).alias("__key"), "__first", (F.col("__first") if last is None else last).alias("__last"))
        if child == "DimAccount":  # an account may belong to no known customer
            rows = rows.where(F.col("__key").isNotNull())
        return rows, wh.table(VERSION_KEYS[key]).select(key, "effectivedate", "enddate")

    # The last day of a version's half-open interval is the day before its end.
    references = {(child, key): reference(child, key, F.col("effectivedate"), F.date_sub("enddate", 1))
                  for child, keys in INTERVAL_REFERENCES.items() for key in keys}
    references |= {(child, key): reference(child, key, date_of_key(day))
                   for child, (day, keys) in DATED_REFERENCES.items() for key in keys}

    def valid(key: str) -> Column:
        return ((F.col("__key") == F.col(key)) & (F.col("effectivedate") <= F.col("__first"))
                & (F.col("__last") < F.col("enddate")))

    doubtful = _union([
        rows.groupBy("__key").agg(F.min("__first").alias("__first"), F.max("__last").alias("__last"),
                                  F.count_if(F.col("__first").isNull() | F.col("__last").isNull()).alias("__undated"))
        .join(versions, valid(key) & (F.col("__undated") == 0), "left_anti")
        .select(F.lit(child).alias("child"), F.lit(key).alias("reference"), F.col("__key").alias("__doubtful"))
        for (child, key), (rows, versions) in references.items()]).persist()
    found = {tuple(r) for r in doubtful.select("child", "reference").distinct().collect()}

    def count(child: str, key: str) -> DataFrame:
        rows, versions = references[child, key]
        if (child, key) not in found:
            return wh.spark.range(1).select(F.lit(0).alias(key))
        keys = doubtful.where((F.col("child") == child) & (F.col("reference") == key)).select("__doubtful")
        return (rows.join(keys, F.col("__key").eqNullSafe(F.col("__doubtful")), "left_semi")
                .join(versions, valid(key), "left_anti").agg(F.count(F.lit(1)).alias(key)))

    return _union([_violations_frame(count(child, key), {key: {"child": child, "reference": key}})
                   for child, key in references])


# -- log reconciliation --------------------------------------------------------------------
def check_count_deltas(spark, log: DataFrame, totals: DataFrame, batches: Sequence[int] = FIRST_BATCHES) -> DataFrame:
    """Logged counts per batch, cumulative or as growth, against the control totals."""
    batches = spark.createDataFrame([(b,) for b in batches], "batchid int")
    cum = Window.orderBy("batchid").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def cumulative(attrs: dict[str, int]) -> DataFrame:
        per = _totals_sum(totals, attrs, True)
        return (batches.join(per, "batchid", "left")
                .withColumn("expected", F.sum(F.coalesce(F.col("expected"), F.lit(0))).over(cum)))

    def per_batch(attrs: dict[str, int]) -> DataFrame:
        return batches.join(_totals_sum(totals, attrs, True), "batchid", "left")

    def counted(source: str, text: str = "Row count") -> DataFrame:
        return _logged(log, source, text).withColumnRenamed("n", "actual")

    def growth(source: str) -> DataFrame:
        now = _logged(log, source, "Row count")
        before = now.select((F.col("batchid") + 1).alias("batchid"), F.col("n").alias("before"))
        return now.join(before, "batchid", "left").select(
            "batchid", (F.col("n") - F.coalesce(F.col("before"), F.lit(0))).alias("actual"))

    placed_and_removed = counted("FactWatches").unionByName(counted("FactWatches", "Inactive watches")) \
        .groupBy("batchid").agg(F.sum("actual").alias("actual"))
    specs = [
        ("DimCustomer inactive customers", counted("DimCustomer", "Inactive customers"), cumulative({"C_INACT": 1})),
        ("DimTrade row count", counted("DimTrade"), cumulative({"T_NEW": 1})),
        ("FactMarketHistory row count", growth("FactMarketHistory"), per_batch({"DM_RECORDS": 1})),
        ("FactWatches row count", growth("FactWatches"), per_batch({"WH_ACTIVE": 1})),
        ("FactWatches active watches", placed_and_removed, cumulative({"WH_RECORDS": 1})),
    ]
    out = []
    for test, actual, expected in specs:
        j = expected.join(actual, "batchid", "left")
        out.append(j.select(F.lit(test).alias("test"), F.col("batchid").alias("batch"),
                            F.col("actual").cast("bigint"),
                            F.coalesce(F.col("expected"), F.lit(0)).cast("bigint").alias("expected")))
    return _union(out).withColumn("passed", F.coalesce(F.col("actual") == F.col("expected"), F.lit(False)))


def check_alert_counts(alerts: DataFrame, totals: DataFrame) -> DataFrame:
    """Raised alerts against the planted bad values counted in the raw feeds."""
    specs = [
        ("DimCustomer age range alerts", "DOB out of range", {"C_DOB_TO": 1, "C_DOB_TY": 1}),
        ("DimCustomer customer tier alerts", "Invalid customer tier", {"C_TIER_INV": 1}),
        ("DimTrade commission alerts", "Invalid trade commission", {"T_InvalidCommision": 1}),
        ("DimTrade charge alerts", "Invalid trade fee", {"T_InvalidCharge": 1}),
    ]
    out = []
    for test, text, attrs in specs:
        actual = alerts.where(F.col("messagetext") == text).agg(F.count(F.lit(1)).alias("actual"))
        expected = _totals_sum(totals, attrs, False).select("expected")
        out.append(actual.unionByName(expected, allowMissingColumns=True)
                   .agg(F.max("actual").alias("actual"), F.max("expected").alias("expected"))
                   .select(F.lit(test).alias("test"),
                           F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual"),
                           F.coalesce(F.col("expected"), F.lit(0)).cast("bigint").alias("expected")))
    return _union(out).withColumn("passed", F.col("actual") == F.col("expected"))


# -- row invariants and cross-table rules --------------------------------------------------
def check_row_invariants(wh: "Warehouse") -> DataFrame:
    """Row-level invariants; a comparison with a NULL operand passes."""
    def fails(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    prospect = wh.table("Prospect")
    p = prospect.agg(
        fails(F.col("sk_recorddateid") < F.col("sk_updatedateid")).alias("upd"),
        fails(~F.col("marketingnameplate").eqNullSafe(nameplate_of(prospect))).alias("tags"))
    fin = wh.table("Financial")
    quarter_start = F.when(F.col("fi_qtr").between(1, 4),
                           F.make_date(F.col("fi_year"), (F.col("fi_qtr") - 1) * 3 + 1, F.lit(1)))
    start_bad = F.when(F.col("fi_qtr_start_date").isNull() | F.col("fi_year").isNull()
                       | F.col("fi_qtr").isNull(), F.lit(False)) \
        .otherwise(F.coalesce(F.col("fi_qtr_start_date") != quarter_start, F.lit(True)))

    def ratio_bad(value: str, num: str, den: str) -> Column:
        operands_null = F.col(value).isNull() | F.col(num).isNull() | F.col(den).isNull()
        return F.when(operands_null, F.lit(False)).when(F.col(den) == 0, F.lit(True)) \
            .otherwise(F.abs(F.col(value) - F.col(num) / F.col(den)) > 0.4)

    f = fin.agg(fails(start_bad).alias("qstart"),
                fails(ratio_bad("fi_basic_eps", "fi_net_earn", "fi_out_basic")
                      | ratio_bad("fi_dilut_eps", "fi_net_earn", "fi_out_dilut")).alias("eps"),
                fails(ratio_bad("fi_margin", "fi_net_earn", "fi_revenue")).alias("margin"))
    m = wh.table("FactMarketHistory").agg(fails(~(
        (F.col("fiftytwoweeklow") <= F.col("daylow")) & (F.col("daylow") <= F.col("closeprice"))
        & (F.col("closeprice") <= F.col("dayhigh")) & (F.col("dayhigh") <= F.col("fiftytwoweekhigh"))
    )).alias("rel"))
    return _union([
        _violations_frame(p, {"upd": {"test": "Prospect SK_UpdateDateID"},
                              "tags": {"test": "Prospect MarketingNameplate"}}),
        _violations_frame(f, {"qstart": {"test": "Financial FI_QTR_START_DATE"},
                              "eps": {"test": "Financial EPS"},
                              "margin": {"test": "Financial margin"}}),
        _violations_frame(m, {"rel": {"test": "FactMarketHistory relative dates"}}),
    ])


def check_cross_table(wh: "Warehouse") -> DataFrame:
    """Inactive customers have no active accounts; customer demographics equal the batch's
    prospect row of the same agency id."""
    cust = wh.table("DimCustomer").where(F.col("iscurrent"))
    inactive = cust.where(F.col("status") == "Inactive").select("sk_customerid")
    accts = (wh.table("DimAccount").where(F.col("iscurrent") & (F.col("status") == "Active"))
             .join(inactive, "sk_customerid", "left_semi")
             .agg(F.count(F.lit(1)).alias("violations")))
    prospect = wh.table("Prospect").select(
        F.col("agencyid").alias("__a"), F.col("creditrating").alias("__c"),
        F.col("networth").alias("__n"), F.col("marketingnameplate").alias("__m"))
    demo = cust.where(F.col("agencyid").isNotNull()).join(
        prospect, F.col("agencyid") == F.col("__a"), "left")
    differs = (F.col("__a").isNull() | ~F.col("creditrating").eqNullSafe(F.col("__c"))
               | ~F.col("networth").eqNullSafe(F.col("__n"))
               | ~F.col("marketingnameplate").eqNullSafe(F.col("__m")))
    demo_counts = demo.agg(F.count_if(differs).alias("violations"))
    return _union([
        accts.select(F.lit("DimCustomer inactive accounts").alias("test"),
                     F.col("violations").cast("bigint")),
        demo_counts.select(F.lit("DimCustomer demographic fields").alias("test"),
                           F.col("violations").cast("bigint")),
    ]).withColumn("passed", F.col("violations") == 0)


def check_count_stability(spark, log: DataFrame, batches: Sequence[int] = FIRST_BATCHES) -> DataFrame:
    """Counts never fall between batches or snapshots; joined fact counts equal plain ones."""
    counts = (log.where((F.col("messagetype") == "Validation") & (F.col("messagetext") == "Row count"))
              .select("batchid", F.col("messagesource").alias("t"),
                      F.col("messagedata").cast("bigint").alias("n")))
    prev = counts.select((F.col("batchid") + 1).alias("batchid"), "t", F.col("n").alias("p"))
    grid_rows = spark.createDataFrame(list(product(COUNTED_TABLES, batches)), "t string, batchid int")
    batch_rows = (grid_rows.join(counts, ["t", "batchid"], "left").join(prev, ["t", "batchid"], "left")
                  .select(F.concat(F.lit("Batch row count: "), F.col("t")).alias("test"),
                          F.col("batchid").alias("batch"),
                          F.when(F.coalesce(F.col("n") < F.col("p"), F.lit(False)),
                                 F.lit("Row count decreased")).otherwise(F.lit("OK")).alias("result")))
    joined = (log.where((F.col("messagetype") == "Validation") & (F.col("messagetext") == "Row count joined"))
              .select("batchid", F.col("messagesource").alias("t"),
                      F.col("messagedata").cast("bigint").alias("j")))
    grid_facts = spark.createDataFrame(list(product(JOINED_FACTS, batches)), "t string, batchid int")
    joined_rows = (grid_facts.join(counts, ["t", "batchid"], "left").join(joined, ["t", "batchid"], "left")
                   .select(F.concat(F.lit("Batch joined row count: "), F.col("t")).alias("test"),
                           F.col("batchid").alias("batch"),
                           F.when(F.col("n").eqNullSafe(F.col("j")), F.lit("OK"))
                           .otherwise(F.lit("No match")).alias("result")))
    vis = (log.where(F.col("messagetype").isin("Visibility_1", "Visibility_2")
                     & (F.col("messagetext") == "Row count"))
           .select("batchid", F.col("messagesource").alias("t"), "messagedateandtime",
                   F.col("messagedata").cast("bigint").alias("n")))
    earlier = Window.partitionBy("t", "batchid").orderBy("messagedateandtime") \
        .rowsBetween(Window.unboundedPreceding, -1)
    dropped = (vis.withColumn("prior_max", F.max("n").over(earlier))
               .groupBy("t", "batchid").agg(F.count_if(F.col("n") < F.col("prior_max")).alias("d")))
    vis_rows = (grid_rows.join(dropped, ["t", "batchid"], "left")
                .select(F.concat(F.lit("Visibility row count: "), F.col("t")).alias("test"),
                        F.col("batchid").alias("batch"),
                        F.when(F.coalesce(F.col("d"), F.lit(0)) > 0, F.lit("Decreased"))
                        .otherwise(F.lit("OK")).alias("result")))
    return _union([batch_rows, joined_rows, vis_rows])


# -- holdings ------------------------------------------------------------------------------
HOLDING_KEYS = {"SK_CustomerID": ("DimCustomer", "sk_customerid"), "SK_AccountID": ("DimAccount", "sk_accountid"),
                "SK_CompanyID": ("DimCompany", "sk_companyid"), "SK_SecurityID": ("DimSecurity", "sk_securityid")}


def check_holdings(wh: "Warehouse") -> DataFrame:
    """The checks of FactHoldings: rows against the sent changes, batches, dimension versions in
    effect on the close date, the changing trade, and the close date."""
    rows = wh.table("FactHoldings").withColumn("__day", date_of_key("sk_dateid"))

    def unmatched(test: str, parent: DataFrame, match: Column) -> DataFrame:
        return rows.join(parent, match, "left_anti").agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(test).alias("test"), F.lit(None).cast("int").alias("batch"), "violations")

    lost = [unmatched(test, wh.table(dimension).select(F.col(key).alias("__key"), "effectivedate"),
                      (F.col(key) == F.col("__key")) & (F.col("effectivedate") <= F.col("__day")))
            for test, (dimension, key) in HOLDING_KEYS.items()]
    trades = wh.table("DimTrade").select(*[F.col(c).alias(f"__{c}") for c in ("tradeid", "sk_closedateid", "sk_closetimeid")])
    lost.append(unmatched("CurrentTradeID", trades, (F.col("currenttradeid") == F.col("__tradeid"))
                          & (F.col("sk_dateid") == F.col("__sk_closedateid"))
                          & (F.col("sk_timeid") == F.col("__sk_closetimeid"))))
    first, last = _window_bounds(F.col("batchid"), wh.calendar)
    counted = rows.groupBy(F.col("batchid").alias("batch")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("__day") < first) | (F.col("__day") > last)).alias("outside"))
    sent = wh.feed("holding_history").groupBy(F.col("batchid").alias("batch")).agg(F.count(F.lit(1)).alias("sent"))
    batches = wh.spark.createDataFrame([(b,) for b in wh.calendar], "batch int")
    per_batch = batches.join(counted, "batch", "left").join(sent, "batch", "left").na.fill(0)

    def result(test: str, batch: Column, violations: Column) -> Column:
        return F.struct(F.lit(test).alias("test"), batch.cast("int").alias("batch"),
                        violations.cast("bigint").alias("violations"))

    by_batch = per_batch.select(F.explode(F.array(
        result("Row count", F.col("batch"), F.abs(F.col("rows") - F.col("sent"))),
        result("SK_DateID", F.col("batch"), F.col("outside")))).alias("r"))
    empty = per_batch.agg(F.count_if(F.col("rows") == 0).alias("violations")).select(
        F.lit("Batches").alias("test"), F.lit(None).cast("int").alias("batch"), "violations")
    return _union([by_batch.select("r.*"), empty, *lost]).withColumn("passed", F.col("violations") == 0)


# -- table checks after any load -----------------------------------------------------------
def table_checks(wh: "Warehouse", totals: DataFrame) -> dict[str, DataFrame]:
    """The checks that read only the warehouse tables and the control totals, by name."""
    return {
        "check_batch_coverage": check_batch_coverage(wh),
        "check_batch_windows": check_batch_windows(wh),
        "check_cross_table": check_cross_table(wh),
        "check_domains": check_domains(wh),
        "check_foreign_keys": check_foreign_keys(wh),
        "check_formats": check_formats(wh),
        "check_row_counts": check_row_counts(wh, totals),
        "check_row_invariants": check_row_invariants(wh),
        "check_scd2_histories": check_scd2_histories(wh),
        "check_temporal_keys": check_temporal_keys(wh),
        "check_unique_keys": check_unique_keys(wh),
    }


def check_results(checks: dict[str, DataFrame]) -> DataFrame:
    """Every test of several checks as (check_name, passed, test), the test with all its figures
    as JSON."""
    return _union([df.select(F.lit(name).alias("check_name"), "passed", F.to_json(F.struct("*")).alias("test"))
                   for name, df in checks.items()])


# -- the report ----------------------------------------------------------------------------
def audit_report(wh: "Warehouse", totals: DataFrame, log: DataFrame, alerts: DataFrame) -> DataFrame:
    """Every check as (test, batch, result, description); a pass reads 'OK'."""
    spark = wh.spark

    def rows(df: DataFrame, test: Column, batch: Column, ok: Column, detail: Column) -> DataFrame:
        return df.select(test.alias("test"), batch.cast("int").alias("batch"),
                         F.when(ok, F.lit("OK")).otherwise(F.lit("Not OK")).alias("result"),
                         detail.alias("description"))

    none = F.lit(None).cast("int")
    parts = [
        rows(check_completeness(spark, totals, log, [*wh.calendar]), F.col("test"), F.col("batch"), F.col("passed"),
             F.concat(F.lit("violations: "), F.col("violations").cast("string"))),
        rows(check_row_counts(wh, totals), F.col("test"), F.col("batch"), F.col("passed"),
             F.concat(F.lit("actual "), F.col("actual").cast("string"), F.lit(", expected "),
                      F.col("expected").cast("string"))),
        rows(check_unique_keys(wh), F.col("test"), none, F.col("passed"),
             F.concat(F.lit("duplicates: "), F.col("duplicates").cast("string"))),
        rows(check_scd2_histories(wh), F.concat_ws(" ", "dimension", "test"), none, F.col("passed"),
             F.concat(F.lit("violations: "), F.col("violations").cast("string"))),
        rows(check_batch_coverage(wh), F.concat(F.col("table_name"), F.lit(" batches")), none,
             F.col("passed"), F.concat(F.lit("distinct "), F.col("distinct_batches").cast("string"),
                                       F.lit(", max "), F.coalesce(F.col("max_batch").cast("string"),
                                                                   F.lit("null")))),
        rows(check_batch_windows(wh), F.concat(F.col("table_name"), F.lit(" batch window")),
             F.col("batch"), F.col("passed"),
             F.concat(F.lit("violations: "), F.col("violations").cast("string"))),
        rows(check_domains(wh), F.concat_ws(" ", "table_name", "column_name"), none, F.col("passed"),
             F.concat(F.lit("violations: "), F.col("violations").cast("string"))),
        rows(check_formats(wh), F.concat(F.lit("DimCustomer "), F.col("column_name"), F.lit(" format")),
             none, F.col("passed"), F.concat(F.lit("violations: "), F.col("violations").cast("string"))),
        rows(check_foreign_keys(wh), F.col("test"), none, F.col("passed"),
             F.concat(F.lit("orphans "), F.col("orphans").cast("string"), F.lit(", multiples "),
                      F.col("multiples").cast("string"))),
        rows(check_temporal_keys(wh), F.concat_ws(" ", "child", "reference"), none, F.col("passed"),
             F.concat(F.lit("violations: "), F.col("violations").cast("string"))),
        rows(check_count_deltas(spark, log, totals, [*wh.calendar]), F.col("test"), F.col("batch"), F.col("passed"),
             F.concat(F.lit("actual "), F.coalesce(F.col("actual").cast("string"), F.lit("null")),
                      F.lit(", expected "), F.col("expected").cast("string"))),
        rows(check_alert_counts(alerts, totals), F.col("test"), none, F.col("passed"),
             F.concat(F.lit("actual "), F.col("actual").cast("string"), F.lit(", expected "),
                      F.col("expected").cast("string"))),
        rows(check_row_invariants(wh), F.col("test"), none, F.col("passed"),
             F.concat(F.lit("violations: "), F.col("violations").cast("string"))),
        rows(check_cross_table(wh), F.col("test"), none, F.col("passed"),
             F.concat(F.lit("violations: "), F.col("violations").cast("string"))),
        check_count_stability(spark, log, [*wh.calendar]).select(
            "test", F.col("batch").cast("int"), "result",
            F.lit("counts never fall; joined counts equal plain counts").alias("description")),
    ]
    if wh.has_feed("holding_history"):
        parts.append(rows(check_holdings(wh), F.concat(F.lit("FactHoldings "), F.col("test")), F.col("batch"),
                          F.col("passed"), F.concat(F.lit("violations: "), F.col("violations").cast("string"))))
    return _union(parts)
