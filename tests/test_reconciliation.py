"""Logged counts and alerts against control totals, on small tables made up for the tests."""

from __future__ import annotations

import pytest

from ledgerflow.plans.audit import check_alert_counts, check_count_deltas

LOGGED = {  # counts after batches 0 to 3
    ("DimCustomer", "Inactive customers"): (0, 2, 3, 3),
    ("DimTrade", "Row count"): (0, 10, 12, 15),
    ("FactMarketHistory", "Row count"): (0, 100, 101, 102),
    ("FactWatches", "Row count"): (0, 7, 9, 9),
    ("FactWatches", "Inactive watches"): (0, 1, 1, 3),
}
TOTALS = {"C_INACT": (2, 1, 0), "T_NEW": (10, 2, 3), "DM_RECORDS": (100, 1, 1), "WH_ACTIVE": (7, 2, 0),
          "WH_RECORDS": (8, 2, 2)}


def totals_of(spark, values):
    return spark.createDataFrame([("any", batch, name, value) for name, of in values.items()
                                  for batch, value in enumerate(of, 1)],
                                 "dataset string, batchid int, attribute string, value long")


def log_of(spark, counts):
    return spark.createDataFrame([(batch, source, text, "Validation", str(n)) for (source, text), of in counts.items()
                                  for batch, n in enumerate(of)],
                                 "batchid int, messagesource string, messagetext string, messagetype string, "
                                 "messagedata string")


def test_counts_that_agree_pass(spark):
    rows = check_count_deltas(spark, log_of(spark, LOGGED), totals_of(spark, TOTALS)).collect()
    assert len(rows) == 15 and all(r["passed"] for r in rows), rows


@pytest.mark.parametrize("attribute,failed", [
    ("C_INACT", {("DimCustomer inactive customers", b) for b in (2, 3)}),
    ("T_NEW", {("DimTrade row count", b) for b in (2, 3)}),
    ("DM_RECORDS", {("FactMarketHistory row count", 2)}),
    ("WH_ACTIVE", {("FactWatches row count", 2)}),
    ("WH_RECORDS", {("FactWatches active watches", b) for b in (2, 3)})])
def test_one_more_record_in_the_second_batch_fails(spark, attribute, failed):
    first, second, third = TOTALS[attribute]
    totals = totals_of(spark, TOTALS | {attribute: (first, second + 1, third)})
    rows = check_count_deltas(spark, log_of(spark, LOGGED), totals).collect()
    assert {(r["test"], r["batch"]) for r in rows if not r["passed"]} == failed


def test_a_missing_alert_fails(spark):
    texts = ["DOB out of range"] * 3 + ["Invalid customer tier", "Invalid trade commission"]
    alerts = spark.createDataFrame([(text,) for text in texts], "messagetext string")
    totals = totals_of(spark, {"C_DOB_TO": (1, 1), "C_DOB_TY": (0, 1), "C_TIER_INV": (1,), "T_InvalidCommision": (2,),
                               "T_InvalidCharge": (0,)})
    rows = check_alert_counts(alerts, totals).collect()
    assert {r["test"]: (r["actual"], r["expected"]) for r in rows if not r["passed"]} == \
        {"DimTrade commission alerts": (1, 2)}
