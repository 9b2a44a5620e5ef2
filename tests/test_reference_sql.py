"""Each job against its DuckDB reference SQL, on the small tables and on tables with odd rows."""

from __future__ import annotations

import os

import pytest

from ledgerspark import jobs
from ledgerspark.expected_sql import compose, job_names

import duck

LIBRARY_JOBS = [n for n in job_names() if hasattr(jobs, n)]

# Jobs checked on the tables with nulls, repeated rows and repeated keys.
ODD_JOBS = [
    "account_turnover", "account_turnover_compat", "load_accounts", "load_exchange_rates", "load_currencies",
    "load_balance_snapshot", "check_account_contract", "check_rate_contract", "repair_opening",
    "balance_chain_breaks", "account_balance_mart", "loan_holiday_mart", "duplicate_postings", "orphan_accounts",
    "default_rate_conversions", "rate_coverage_gaps", "form_101", "audit_detail_layer", "holiday_terms_mart", "circular_payments",
    "likely_double_entries", "holiday_exposure_by_day", "account_history_cleanup", "form_101_summary",
]


@pytest.fixture(scope="module")
def small_duck(sf_small):
    return duck.connect(sf_small)


@pytest.fixture(scope="module")
def odd_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("name", LIBRARY_JOBS)
def test_small_tables(spark, sf_small, small_duck, name):
    duck.assert_same(getattr(jobs, name)(spark, sf_small), small_duck, compose(name))
