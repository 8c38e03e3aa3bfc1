"""Declared schemas: required keys, rows set apart, repeated keys and missing parents."""

from __future__ import annotations

import pytest

from ledgerflow.plans.declared import KEYS, conform, declared_schema, write_declared
from ledgerflow.plans.schemas import schema_of
from ledgerflow.session import new_run_root
from ledgerflow.sources.storage import TableStore


class Tables:
    """Fixed rows in place of a loaded warehouse; columns that a row doesn't name are NULL."""

    def __init__(self, spark, rows):
        self.spark, self.rows = spark, rows

    def table(self, name, batch=None):
        schema = schema_of(name)
        return self.spark.createDataFrame([tuple(map(row.get, schema.names)) for row in self.rows.get(name, [])], schema)


def test_rows_are_written_set_apart_and_measured(spark):
    tables = Tables(spark, {
        "DimBroker": [{"sk_brokerid": 1}, {"sk_brokerid": None, "firstname": "A"}],
        "DimCustomer": [{"sk_customerid": 1}, {"sk_customerid": 1}, {"sk_customerid": 2}],
        "DimAccount": [{"sk_accountid": 4, "sk_customerid": 1}, {"sk_accountid": 6, "sk_brokerid": 9, "sk_customerid": 1}],
        "FactCashBalances": [{"sk_customerid": 1, "sk_accountid": 4, "sk_dateid": 20170101},
                             {"sk_customerid": 3, "sk_accountid": 5, "sk_dateid": 20170101},
                             {"sk_customerid": 1, "sk_accountid": None, "sk_dateid": 20170101}]})
    store = TableStore(spark, new_run_root(spark, "declared"))
    report = {r["table_name"]: (r["written"], r["quarantined"], r["repeated"], r["orphans"])
              for r in write_declared(tables, store).collect()}
    assert report == {name: (0, 0, 0, 0) for name in KEYS} | {
        "DimBroker": (1, 1, 0, 0), "DimCustomer": (3, 0, 1, 0), "DimAccount": (2, 0, 0, 1), "FactCashBalances": (2, 1, 0, 1)}
    assert store.read("DimBroker.quarantine").first()["firstname"] == "A"


def test_a_null_in_a_required_column_fails_the_write(spark):
    store = TableStore(spark, new_run_root(spark, "declared"))
    rows = Tables(spark, {"DimBroker": [{"sk_brokerid": None}]}).table("DimBroker")
    with pytest.raises(Exception, match="NULL in required column sk_brokerid"):
        store.write("DimBroker", conform(rows, declared_schema("DimBroker")))
    assert not store.has("DimBroker")
