"""Mart differences, rolling counts, file sums and the extract audit on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.operators import contracts, differences
from ledgerspark.sources.extracts import Extracts
from ledgerspark.sources.schemas import BALANCE_MART, DETAIL_TABLES, EXTRACTS, POSTING_FILE_ROWS, TURNOVER_MART
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.streaming import files

DAY = dt.date(2018, 1, 1)


def balances(spark, changes=None):
    rows = {(DAY + dt.timedelta(days=d), a): (Decimal(d + a), None) for d in range(4) for a in range(5)}
    rows = {k: v for k, v in (rows | (changes or {})).items() if v}
    return spark.createDataFrame([(*k, *v) for k, v in rows.items()], BALANCE_MART.schema).repartition(3)


def test_balance_differences(spark):
    other = {(DAY, 1): (Decimal(1), Decimal(0)), (DAY + dt.timedelta(days=2), 3): None, (DAY, 9): (None, None)}
    first, second = balances(spark), balances(spark, other)
    assert differences.changed_days(first, second, first.columns) == [DAY, DAY + dt.timedelta(days=2)]
    found = {(r.on_date, r.account_rk): r for r in differences.balance_mart_diff(first, second).collect()}
    assert {k: r.present_in for k, r in found.items()} == {k: p for k, p in zip(other, ("both", "first", "second"))}
    assert (found[DAY, 1].first_out_rub, found[DAY, 1].second_out_rub) == (None, 0)
    swapped = {(r.on_date, r.account_rk): r for r in differences.balance_mart_diff(second, first).collect()}
    assert {k: (r.second_out, r.second_out_rub, r.first_out, r.first_out_rub) for k, r in swapped.items()} == {k: tuple(r)[3:] for k, r in found.items()}
    assert differences.balance_mart_diff(first, balances(spark)).isEmpty()


def test_rolling_accounts_are_close_to_the_exact_number(spark, sf_medium):
    sides = Extracts(spark, sf_medium).ft_posting_f.select("oper_date", F.explode(F.array("debet_account_rk", "credit_account_rk")).alias("a")).distinct().toPandas()
    found = jobs.rolling_active_accounts(spark, sf_medium, dt.date(2018, 1, 1), dt.date(2018, 4, 30)).collect()
    assert len(found) == 3 * 120
    for r in found:
        first = r.on_date - dt.timedelta(days=r.window_days - 1)
        exact = sides[(sides.oper_date >= first) & (sides.oper_date <= r.on_date)].a.nunique()
        assert abs(r.active_accounts - exact) <= 0.05 * exact


@pytest.fixture
def file_mart(spark, sf_small, tmp_path):
    t = jobs.inputs(spark, sf_small)
    return files.FileTurnover(Warehouse(spark, str(tmp_path)), t.accounts, t.rates)


def delivery(spark, name, hour, day, amount):
    return spark.createDataFrame([(name, dt.datetime(2018, 1, 5, hour), day, 1, 2, amount, None)], POSTING_FILE_ROWS)


def test_files_sent_again_and_recalled(spark, file_mart):
    state = lambda: sorted((r.on_date, r.account_rk, r.credit_amount) for r in file_mart.wh.read(TURNOVER_MART).collect())
    file_mart.recall(".csv")
    file_mart(delivery(spark, "a_1.csv", 1, DAY, 5.0).unionByName(delivery(spark, "b_2.csv", 1, DAY, 7.0)), 0)
    file_mart(delivery(spark, "a_1.csv", 2, DAY, 100.0), 1)
    file_mart(delivery(spark, "a_1.csv", 2, DAY, 100.0), 1)  # replayed after a failure
    assert state() == [(DAY, 1, 12), (DAY, 2, 0)]
    for _ in range(2):
        file_mart.recall("_1.csv")
        assert state() == [(DAY, 1, 7), (DAY, 2, 0)]
    file_mart(delivery(spark, "a_1.csv", 3, DAY, 100.0), 2)
    assert state() == [(DAY, 1, 7), (DAY, 2, 0)]
    file_mart.recall("b_2.csv")
    assert state() == []


def test_planted_faults_are_found(spark):
    empty = {name: spark.createDataFrame([], EXTRACTS[name]) for name in DETAIL_TABLES}
    account = (DAY, DAY, 1, "4" * 20, "А", 5, "643")
    planted = {
        "md_currency_d": [(5, DAY, None, "643", "RUB", 1), (5, DAY, None, "6430", "RUB", 2)],
        "md_account_d": [(*account, 1), (DAY, None, 2, "4" * 21, "А", 6, "643", 2)],
        "ft_posting_f": [(DAY, 1, 3, 1.0, 1.0, None), (None, 1, 2, 1.0, 1.0, None)],
        "ft_balance_f": [(DAY, 1, None, 1.0, 1), (DAY, 9, 5, 1.0, 2)],
    }
    raw = empty | {name: spark.createDataFrame(rows, EXTRACTS[name]) for name, rows in planted.items()}
    found = {(r.table_name, r.column_name, r.rule): r["count"] for r in contracts.faults(raw, DETAIL_TABLES).groupBy("table_name", "column_name", "rule").count().collect()}
    assert found == {
        ("md_currency_d", "key", "repeated"): 2, ("md_currency_d", "currency_code", "length"): 1,
        ("md_account_d", "data_actual_end_date", "null"): 1, ("md_account_d", "account_number", "length"): 1, ("md_account_d", "currency_rk", "unknown"): 1,
        ("ft_posting_f", "debet_account_rk", "unknown"): 1, ("ft_posting_f", "oper_date", "null"): 1, ("ft_balance_f", "account_rk", "unknown"): 1,
    }
