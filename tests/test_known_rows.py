"""Prospects, alerts, validation and checks on small warehouses with known results.  All names,
codes and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerflow.plans import audit
from ledgerflow.plans.company import dim_company
from ledgerflow.plans.customer import prospect_state, prospect_table
from ledgerflow.plans.quality import batch_validation, quality_alerts
from tests.test_increments import CURRENT, DAY2, END, START, rows

NOW = dt.datetime(2017, 7, 9, 12)
CALENDAR = {1: dt.date(2017, 7, 7), 2: DAY2, 3: dt.date(2017, 7, 9)}


class Tables:
    """A warehouse of the given rows; tables without any are empty."""

    def __init__(self, spark, given: dict[str, list[dict]], finwire: tuple[str, ...] = ()):
        self.spark, self.calendar, self.given, self.finwire = spark, CALENDAR, given, finwire

    def table(self, name: str, batch: int | None = None):
        return rows(self.spark, name, *self.given.get(name, ()))

    def feed(self, name: str):
        assert name == "finwire"
        return self.spark.createDataFrame([(line,) for line in self.finwire], "line string")

    def but(self, name: str, *given: dict) -> "Tables":
        return Tables(self.spark, {**self.given, name: list(given)}, self.finwire)


def test_company_lines_of_unknown_industries_leave_versions_open(spark):
    def line(time: str, industry: str, name: str) -> str:
        return f"{time}CMP{name:<60}0000000042ACTV{industry}{'AA+':<4}".ljust(543)

    sent = [line("20170101-090000", "AB", "First"), line("20170301-090000", "??", "Unknown"),
            line("20170601-090000", "AB", "Morning"), line("20170601-170000", "CD", "Evening")]
    industries = rows(spark, "Industry", {"in_id": "AB", "in_name": "Baking"}, {"in_id": "CD", "in_name": "Dance"})
    lines = spark.createDataFrame([(text,) for text in sent + sent[:1]], "line string")
    got = sorted((r["sk_companyid"], r["name"], r["industry"], r["enddate"], r["iscurrent"])
                 for r in dim_company(lines, industries).collect())
    june = dt.date(2017, 6, 1)
    assert got == [(2017010142, "First", "Baking", june, False), (2017060142, "Evening", "Dance", END, True)]


def test_alerts_name_each_bad_value_once(spark):
    def company(rating: str) -> str:
        return f"{'20170101-000000CMP':<78}{'0000000042ACTVAA'}{rating:<4}"

    tables = Tables(spark, {
        "DimCustomer": [
            {**CURRENT, "customerid": 1, "tier": None, "enddate": DAY2, "iscurrent": False},
            {**CURRENT, "customerid": 1, "tier": 5, "effectivedate": DAY2},
            {**CURRENT, "customerid": 2, "tier": 1, "dob": dt.date(1917, 7, 7)},  # 100 years old on the day
            {**CURRENT, "customerid": 3, "tier": 3, "dob": dt.date(1917, 7, 8)},
            {**CURRENT, "customerid": 4, "tier": 2, "dob": dt.date(2017, 7, 8)},  # born after batch 1
            {**CURRENT, "customerid": 5, "tier": 2, "dob": dt.date(2017, 7, 8), "batchid": 2}],
        "DimTrade": [
            {"tradeid": 7, "batchid": 2, "tradeprice": 10.0, "quantity": 2, "commission": 20.5, "fee": 20.0},
            {"tradeid": 8, "batchid": 3, "tradeprice": 10.0, "quantity": 2, "commission": 20.0, "fee": 21.0},
            {"tradeid": 9, "batchid": 3, "quantity": 2, "commission": 20.0, "fee": 21.0}],
        "DimSecurity": [{"sk_securityid": 1, "symbol": "XX"}, {"sk_securityid": 2, "symbol": "YY"}],
        "FactMarketHistory": [{"sk_securityid": 1, "batchid": 1, "sk_dateid": day} for day in (20170101, 20170102)]
        + [{"sk_securityid": 2, "batchid": 1, "peratio": 3.0}],
    }, (company("AA+"), company("ZZ"), company("")))
    got = sorted((r["batchid"], r["messagesource"], r["messagetext"], r["messagedata"])
                 for r in quality_alerts(tables, NOW).collect())
    assert got == [
        (1, "DimCompany", "Invalid SPRating", "CO_ID = 0000000042, CO_SP_RATE = "),
        (1, "DimCompany", "Invalid SPRating", "CO_ID = 0000000042, CO_SP_RATE = ZZ"),
        (1, "DimCustomer", "DOB out of range", "C_ID = 2, C_DOB = 1917-07-07"),
        (1, "DimCustomer", "DOB out of range", "C_ID = 4, C_DOB = 2017-07-08"),
        (1, "DimCustomer", "Invalid customer tier", "C_ID = 1, C_TIER = 5"),
        (1, "FactMarketHistory", "No earnings for company", "DM_S_SYMB = XX"),
        (2, "DimTrade", "Invalid trade commission", "T_ID = 7, T_COMM = 20.5"),
        (3, "DimTrade", "Invalid trade fee", "T_ID = 8, T_CHRG = 21.0")]


def test_validation_counts_facts_with_all_their_dimensions(spark):
    cash = {"sk_accountid": 1, "sk_customerid": 1, "sk_dateid": 20170707}
    market = {"sk_securityid": 1, "sk_companyid": 1, "sk_dateid": 20170707}
    watch = {"sk_customerid": 1, "sk_securityid": 1, "sk_dateid_dateplaced": 20170707}
    tables = Tables(spark, {
        "DimBroker": [{"sk_brokerid": 1}], "DimCompany": [{"sk_companyid": 1}], "DimSecurity": [{"sk_securityid": 1}],
        "DimAccount": [{"sk_accountid": 1, "sk_brokerid": 1}, {"sk_accountid": 2, "sk_brokerid": 404}],
        "DimCustomer": [{**CURRENT, "sk_customerid": 1, "status": "Inactive"},
                        {**CURRENT, "sk_customerid": 2, "status": "Inactive", "iscurrent": False},
                        {**CURRENT, "sk_customerid": 3, "status": "Active"}],
        "FactCashBalances": [cash, {**cash, "sk_accountid": 2}, {**cash, "sk_accountid": 3}, {**cash, "sk_customerid": 9},
                             {**cash, "sk_dateid": 20170230}],
        "FactMarketHistory": [market, market, {**market, "sk_companyid": 9}, {**market, "sk_securityid": None}],
        "FactWatches": [watch, {**watch, "sk_dateid_dateremoved": 20170708}, {**watch, "sk_customerid": 9}]})
    log = batch_validation(tables, 2, NOW).collect()
    got = {(r["messagesource"], r["messagetext"]): int(r["messagedata"]) for r in log}
    assert len(log) == 18 and {r["batchid"] for r in log} == {2}
    assert {k: n for k, n in got.items() if n} == {
        ("DimBroker", "Row count"): 1, ("DimCompany", "Row count"): 1, ("DimSecurity", "Row count"): 1,
        ("DimAccount", "Row count"): 2, ("DimCustomer", "Row count"): 3, ("DimCustomer", "Inactive customers"): 1,
        ("FactCashBalances", "Row count"): 5, ("FactCashBalances", "Row count joined"): 1,
        ("FactMarketHistory", "Row count"): 4, ("FactMarketHistory", "Row count joined"): 2,
        ("FactWatches", "Row count"): 3, ("FactWatches", "Row count joined"): 2, ("FactWatches", "Inactive watches"): 1}


def test_row_counts_follow_the_control_totals(spark):
    one = [{"batchid": 1, "status": "Canceled"}]
    full = Tables(spark, {name: one for name in ("DimCustomer", "DimAccount", "DimCompany", "DimSecurity", "DimTrade")}
                  | {"DimBroker": [{"batchid": 1}], "Financial": [{"fi_year": 2017}],
                     "FactMarketHistory": [{"batchid": 1}, {"batchid": 2}]})
    sent = {1: ("HR_BROKERS", "C_NEW", "CA_ADDACCT", "FW_CMP", "FW_SEC", "FW_FIN", "T_NEW", "T_CanceledTrades",
                "DM_RECORDS"), 2: ("DM_RECORDS",)}
    totals = spark.createDataFrame([(b, name, 1) for b, names in sent.items() for name in names],
                                   "batchid int, attribute string, value bigint")

    def failed(tables: Tables) -> set:
        return {(r["test"], r["batch"]) for r in audit.check_row_counts(tables, totals).collect() if not r["passed"]}

    assert failed(full) == set()
    assert failed(full.but("FactMarketHistory", {"batchid": 1})) == {("FactMarketHistory row count", 2)}
    assert failed(full.but("DimTrade", {"batchid": 1, "status": "Completed"})) == {("DimTrade canceled trades", None)}
    assert failed(full.but("DimCustomer")) == {("DimCustomer row count", 1)}
    assert failed(full.but("DimCompany", *one * 2)) == {("DimCompany row count", 1)}


def test_one_malformed_value_fails_its_format(spark):
    good = {"taxid": "123-45-6789", "phone1": "+1 (555) 555-0100", "phone2": "(555) 555-0100x12", "phone3": "555-0100",
            "email1": "a.b@example.com", "email2": ""}
    bad = {"taxid": "123456789", "phone1": "1 (555) 555-0100", "phone2": "555", "phone3": "x", "email1": "",
           "email2": "a@example.com"}
    for column in (None, *bad):
        tables = Tables(spark, {"DimCustomer": [good, {**good, column: bad[column]} if column else good]})
        got = {r["column_name"]: r["violations"] for r in audit.check_formats(tables).collect()}
        assert got == {name: int(name == column) for name in bad}


def test_rules_between_tables(spark):
    same = {"agencyid": "A", "creditrating": 700, "networth": None, "marketingnameplate": "Boomer"}
    customer = {**CURRENT, **same, "sk_customerid": 1, "status": "Active"}
    account = {**CURRENT, "sk_customerid": 1, "status": "Active"}
    full = Tables(spark, {"DimCustomer": [customer], "DimAccount": [account], "Prospect": [same]})

    def counts(tables: Tables) -> tuple:
        got = {r["test"]: r["violations"] for r in audit.check_cross_table(tables).collect()}
        return got["DimCustomer inactive accounts"], got["DimCustomer demographic fields"]

    assert counts(full) == (0, 0)
    assert counts(full.but("DimCustomer", {**customer, "status": "Inactive"})) == (1, 0)
    assert counts(full.but("DimCustomer", {**customer, "networth": 0})) == (0, 1)
    assert counts(full.but("Prospect")) == (0, 1)
    assert counts(full.but("DimCustomer", {**customer, "status": "Inactive", "iscurrent": False, "enddate": START})) == (0, 0)


def test_a_batch_without_rows_fails_its_coverage(spark):
    all_batches = [{"batchid": b} for b in CALENDAR]
    full = Tables(spark, {name: all_batches for name in audit.COVERED_TABLES})

    def failed(tables: Tables) -> dict:
        return {r["table_name"]: (r["distinct_batches"], r["max_batch"])
                for r in audit.check_batch_coverage(tables).collect() if not r["passed"]}

    assert failed(full) == {}
    assert failed(full.but("DimTrade", *all_batches[:2])) == {"DimTrade": (2, 2)}
    assert failed(full.but("Prospect", {"batchid": 1}, {"batchid": 3})) == {"Prospect": (2, 3)}
    assert failed(full.but("FactWatches")) == {"FactWatches": (0, None)}
