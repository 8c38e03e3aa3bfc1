"""Analytic jobs against independent SQL statements of the same results."""

from __future__ import annotations

import pytest

from ledgerflow.plans import jobs
from ledgerflow.plans import sql_equivalents as sql
from tests.conftest import assert_same_bag

CASES = [
    (jobs.prospect_marketing_tags, sql.PROSPECT_MARKETING_TAGS),
    (jobs.fifty_two_week_extremes, sql.FIFTY_TWO_WEEK_EXTREMES),
    (jobs.trailing_eps, sql.TRAILING_EPS),
    (jobs.running_cash_balance, sql.RUNNING_CASH_BALANCE),
    (jobs.trade_lifecycle, sql.TRADE_LIFECYCLE),
    (jobs.latest_trade_state, sql.LATEST_TRADE_STATE),
    (jobs.prospect_snapshot_runs, sql.PROSPECT_SNAPSHOT_RUNS),
    (jobs.finwire_record_split, sql.FINWIRE_RECORD_SPLIT),
    (jobs.reference_tables, sql.REFERENCE_TABLES),
    (jobs.dim_broker, sql.DIM_BROKER),
    (jobs.monthly_account_statements, sql.MONTHLY_ACCOUNT_STATEMENTS),
    (jobs.account_activity_timeline, sql.ACCOUNT_ACTIVITY_TIMELINE),
    (jobs.realized_gains, sql.REALIZED_GAINS),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables_dir, job, statement):
    assert assert_same_bag(job(spark, tables_dir), tables_dir, statement) > 0


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_tables_dir, job, statement):
    assert_same_bag(job(spark, odd_tables_dir), odd_tables_dir, statement)
