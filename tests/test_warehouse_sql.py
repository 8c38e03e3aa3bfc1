"""Warehouse jobs of the history load against independent SQL statements of their results."""

from __future__ import annotations

import pytest

from ledgerflow.plans import jobs
from ledgerflow.plans import sql_equivalents as sql
from tests.conftest import assert_same_bag

CASES = [
    (jobs.stage_customer_actions, sql.STAGE_CUSTOMER_ACTIONS),
    (jobs.dim_company, sql.DIM_COMPANY),
    (jobs.financial, sql.FINANCIAL),
    (jobs.dim_customer, sql.DIM_CUSTOMER),
    (jobs.dim_security, sql.DIM_SECURITY),
    (jobs.dim_account, sql.DIM_ACCOUNT),
    (jobs.dim_trade, sql.DIM_TRADE),
    (jobs.fact_cash_balances, sql.FACT_CASH_BALANCES),
    (jobs.fact_watches, sql.FACT_WATCHES),
    (jobs.fact_market_history, sql.FACT_MARKET_HISTORY),
    (jobs.source_control_totals, sql.SOURCE_CONTROL_TOTALS),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, statement):
    assert assert_same_bag(job(spark, tables_dir), tables_dir, statement) > 0


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_tables_dir, job, statement):
    assert_same_bag(job(spark, odd_tables_dir), odd_tables_dir, statement)
