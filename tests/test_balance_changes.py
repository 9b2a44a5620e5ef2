"""Balances over long ranges, on made-up accounts that rarely change."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.functions.ledger import ACTIVE, PASSIVE
from ledgerspark.operators import balances
from ledgerspark.operators.accounts import version_for_day
from ledgerspark.plans import marts
from ledgerspark.sources.schemas import BALANCE_MART
from ledgerspark.sources.warehouse import Warehouse, by_slice

START, END = dt.date(2018, 1, 1), dt.date(2018, 12, 31)


def day(n):
    return START + dt.timedelta(days=n)


def tables(spark):
    accounts = spark.createDataFrame([
        (1, dt.date(2017, 1, 1), dt.date(2050, 1, 1), ACTIVE),
        # from day 100 on a later version with the other side is in force; after day 200 no version is, but for days 300 to 310
        (2, dt.date(2017, 1, 1), day(150), ACTIVE), (2, day(100), day(200), PASSIVE), (2, day(300), day(310), PASSIVE),
    ], "account_rk long, data_actual_date date, data_actual_end_date date, char_type string")
    moved = [(day(10), 1, 5), (day(10), 1, 2), (day(99), 2, 10), (day(120), 2, 4), (day(250), 2, 1), (day(305), 2, 3)]
    turnover = spark.createDataFrame([(d, a, *[Decimal(x) for x in (n, 0, n, 0)]) for d, a, n in moved],
                                     "on_date date, account_rk long, " + ", ".join(f"{c} decimal(23,8)" for c in ("debet_amount", "credit_amount", "debet_amount_rub", "credit_amount_rub")))
    seed = spark.createDataFrame([(1, Decimal(100), Decimal(100)), (2, Decimal(50), Decimal(50))], "account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    return seed, turnover, accounts


def test_balances_hold_until_the_next_change(spark):
    rows = balances.account_statement(*tables(spark), START, END).collect()
    found = {(r.account_rk, (r.on_date - START).days): (r.opening, r.debet_amount, r.closing) for r in rows}
    assert len(found) == len(rows) == 365 + 201 + 11
    assert [found[1, n] for n in (0, 9, 10, 11, 364)] == [(100, 0, 100), (100, 0, 100), (100, 7, 107), (107, 0, 107), (107, 0, 107)]
    assert [found[2, n] for n in (98, 99, 100, 120, 200)] == [(50, 0, 50), (50, 10, 60), (60, 0, 60), (60, 4, 56), (56, 0, 56)]
    assert [found[2, n] for n in (300, 305, 310)] == [(None, 0, 0), (0, 3, -3), (-3, 0, -3)]


def test_sorts_and_windows_hold_changes_not_days(spark):
    rolled = balances.balance_range(*tables(spark), START, END)
    assert rolled.count() == 365 + 201 + 11
    plan = rolled._jdf.queryExecution().optimizedPlan().toString().splitlines()
    expands = [n for n, line in enumerate(plan) if "Generate explode(sequence(" in line]
    assert expands and expands[0] < min(n for n, line in enumerate(plan) if "Window" in line or "Aggregate" in line)


def test_one_order_of_changes_serves_all_sums(spark):
    rolled = balances.balance_range(*tables(spark), START, END)
    rolled.collect()
    plan = rolled._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    windows = {line.rpartition("], [")[0].rpartition("], [")[2] for line in plan.splitlines() if "Window [" in line}
    assert len(windows) == 1 and "run_start" not in windows.pop()


def test_expected_rows_of_a_day_are_those_that_balances_have(spark):
    seed, turnover, accounts = tables(spark)
    rolled = balances.balance_range(seed, turnover, accounts, START, END).groupBy("on_date").count()
    assert {tuple(r) for r in balances.rows_by_day(accounts, START, END).collect()} == {tuple(r) for r in rolled.collect()}


def test_each_turnover_row_takes_the_version_of_its_day(spark):
    accounts = tables(spark)[2]
    keys = spark.createDataFrame([(day(n), a, n) for n, a in ((120, 2), (120, 2), (50, 2), (250, 2), (5, 9))], "on_date date, account_rk long, n long")
    found = version_for_day(keys, accounts, ["char_type", "data_actual_date"]).collect()
    assert sorted((r.n, r.account_rk, r.char_type, r.data_actual_date) for r in found if r.char_type) == [
        (50, 2, ACTIVE, dt.date(2017, 1, 1)), (120, 2, PASSIVE, day(100)), (120, 2, PASSIVE, day(100)), (250, 2, PASSIVE, day(300))]
    assert [(r.n, r.data_actual_date) for r in found if r.char_type is None] == [(5, None)]


def test_neighbouring_days_of_a_mart_are_shuffled_together(spark):
    wh = Warehouse.fresh(spark, "neighbouring-days-test")
    days = [day(n) for n in range(28)]
    rows = spark.createDataFrame([(d, a, Decimal(a), None) for d in days for a in range(3)], BALANCE_MART.schema)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, False)
    try:
        tasks = {(d - dt.date(1970, 1, 1)).days // 7: set() for d in days}
        for d, task in by_slice(BALANCE_MART, rows).select("on_date", F.spark_partition_id()).collect():
            tasks[(d - dt.date(1970, 1, 1)).days // 7].add(task)
    finally:
        spark.conf.unset(coalesce)
    assert {len(found) for found in tasks.values()} == {1}
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    assert wh.replace_slices(BALANCE_MART, rows, days)["per_slice"] == {d: 3 for d in days}
    assert wh.read(BALANCE_MART).exceptAll(rows).isEmpty() and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_tasks_that_hold_whole_accounts_write_their_share_of_every_day(spark):
    wh = Warehouse.fresh(spark, "whole-accounts-test")
    days = [day(n) for n in range(3)]
    rows = spark.createDataFrame([(d, a, Decimal(a), None) for d in days for a in range(40)], BALANCE_MART.schema).repartition(3, "account_rk")
    marts.write_balance_days(wh, rows, days)
    stored = wh.read(BALANCE_MART)
    files = stored.groupBy("on_date").agg(F.countDistinct("_metadata.file_path").alias("n")).collect()
    assert [r.n for r in files] == [3, 3, 3] and stored.exceptAll(rows).isEmpty() and stored.count() == 120
