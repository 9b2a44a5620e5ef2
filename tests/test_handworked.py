"""The hand-worked ledger: turnover, balances and Form 101 against values computed on paper."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerspark.operators import balances, turnover
import handworked as hw

d = dt.date.fromisoformat


def _num(x):
    return None if x is None else D(x).normalize()


def test_turnover(spark):
    got = turnover.account_turnover(hw.postings(spark), hw.accounts(spark), hw.rates(spark), d("2018-01-01"), d("2018-02-01"))
    rows = {(r.on_date.isoformat(), r.account_rk): tuple(_num(x) for x in r[2:]) for r in got.collect()}
    expect = {
        ("2018-01-01", 1): (0, 0, 100, 100),
        ("2018-01-01", 3): (100, 100, 0, 0),
        ("2018-01-02", 1): (40, 40, 0, 0),
        ("2018-01-02", 2): (0, 0, 2, 120),
        ("2018-01-02", 3): (120, 120, 40, 40),
        ("2018-01-05", 4): (25, 25, 0, 0),
        ("2018-01-05", 9): (0, 0, 25, 25),
        ("2018-02-01", 5): (0, 0, 7, 7),
        ("2018-02-01", 9): (7, 7, 0, 0),
    }
    assert rows == {k: tuple(_num(x) for x in v) for k, v in expect.items()}


def test_turnover_compat_repeats_multi_version_accounts(spark):
    got = turnover.account_turnover_compat(hw.postings(spark), hw.accounts(spark), hw.rates(spark), d("2018-01-01"), d("2018-02-01"))
    keys = [(r.on_date.isoformat(), r.account_rk) for r in got.collect()]
    assert keys.count(("2018-01-05", 4)) == 2
    assert len(keys) == 10


def _balances(spark, compat=False):
    seed = balances.opening_balance(hw.snapshot(spark), hw.rates(spark), d("2017-12-31"))
    tfun = turnover.account_turnover_compat if compat else turnover.account_turnover
    turn = tfun(hw.postings(spark), hw.accounts(spark), hw.rates(spark), d("2018-01-01"), d("2018-01-31"))
    rng = balances.balance_range(seed, turn, hw.accounts(spark), d("2018-01-01"), d("2018-01-31"))
    out = {(r.on_date.isoformat(), r.account_rk): (_num(r.balance_out), _num(r.balance_out_rub)) for r in rng.collect()}
    out.update({(r.on_date.isoformat(), r.account_rk): (_num(r.balance_out), _num(r.balance_out_rub)) for r in seed.collect()})
    return out


def test_balances(spark):
    got = _balances(spark)
    table = {
        1: ["1000/1000", "1100/1100", "1060/1060", "1060/1060", "1060/1060", "1060/1060"],
        2: ["10/575", "10/575", "12/695", "12/695", "12/695", "12/695"],
        3: ["500/500", "600/600", "680/680", "680/680", "680/680", "680/680"],
        4: ["200/200", "200/200", "200/200", None, "0/0", "25/25"],
        5: ["70/70"] * 6,
        6: ["30/30"] * 6,
        9: ["5/5", None, None, None, None, None],
    }
    days = ["2017-12-31", "2018-01-01", "2018-01-02", "2018-01-03", "2018-01-04", "2018-01-31"]
    for acc, cells in table.items():
        for day, cell in zip(days, cells):
            if cell is None:
                assert (day, acc) not in got
            else:
                a, b = cell.split("/")
                assert got[(day, acc)] == (_num(a), _num(b)), (day, acc)


def test_balances_compat_sums_repeated_rows(spark):
    got = _balances(spark, compat=True)
    assert got[("2018-01-31", 4)] == (_num(50), _num(50))


def test_step_equals_range(spark):
    seed = balances.opening_balance(hw.snapshot(spark), hw.rates(spark), d("2017-12-31"))
    turn = turnover.account_turnover(hw.postings(spark), hw.accounts(spark), hw.rates(spark), d("2018-01-01"), d("2018-01-10"))
    prev = seed
    stepped = []
    for i in range(10):
        day = d("2018-01-01") + dt.timedelta(days=i)
        step = balances.balance_step(prev, turn, hw.accounts(spark), day)
        prev = spark.createDataFrame(step.collect(), step.schema)
        stepped.extend(prev.collect())
    rng = balances.balance_range(seed, turn, hw.accounts(spark), d("2018-01-01"), d("2018-01-10")).collect()
    assert sorted(stepped) == sorted(rng)


def test_form_101(spark):
    from ledgerspark.operators import report

    seed = balances.opening_balance(hw.snapshot(spark), hw.rates(spark), d("2017-12-31"))
    turn = turnover.account_turnover(hw.postings(spark), hw.accounts(spark), hw.rates(spark), d("2018-01-01"), d("2018-02-01"))
    rolled = balances.balance_range(seed, turn, hw.accounts(spark), d("2018-01-01"), d("2018-01-31"))
    marts = rolled.unionByName(seed)
    got = report.form_101(hw.accounts(spark), hw.directory(spark), marts, turn, d("2018-02-01")).collect()
    lines = {r.ledger_account: tuple(_num(x) for x in r[5:]) for r in got}
    expect = {
        "30102": (1000, 575, 1575, 100, 120, 220, 40, 0, 40, 1060, 695, 1755),
        "40702": (500, 0, 500, 40, 0, 40, 220, 0, 220, 680, 0, 680),
        "45201": (70, 0, 70, 0, 0, 0, 0, 0, 0, 70, 0, 70),
        "47422": (30, 0, 30, 0, 0, 0, 0, 0, 0, 30, 0, 30),
    }
    assert lines == {k: tuple(_num(x) for x in v) for k, v in expect.items()}
    assert {(r.from_date, r.to_date) for r in got} == {(d("2018-01-01"), d("2018-01-31"))}


def test_form_101_compat_drops_quiet_line(spark):
    from ledgerspark.operators import report

    seed = balances.opening_balance(hw.snapshot(spark), hw.rates(spark), d("2017-12-31"))
    turn = turnover.account_turnover_compat(hw.postings(spark), hw.accounts(spark), hw.rates(spark), d("2018-01-01"), d("2018-02-01"))
    rolled = balances.balance_range(seed, turn, hw.accounts(spark), d("2018-01-01"), d("2018-01-31"))
    got = report.form_101_compat(hw.accounts(spark), hw.directory(spark), rolled.unionByName(seed), turn, d("2018-02-01"))
    assert sorted(r.ledger_account for r in got.collect()) == ["30102", "40702", "47422"]


def test_repair(spark):
    from ledgerspark.operators import repair
    from ledgerspark.sources.schemas import ACCOUNT_BALANCE

    rows = [(7, d("2023-01-01"), D(10), D(20)), (7, d("2023-01-02"), D(25), D(30)),
            (7, d("2023-01-05"), None, None), (7, d("2023-01-06"), D(40), D(50))]
    chain = spark.createDataFrame(rows, ACCOUNT_BALANCE.schema)
    opening = sorted(repair.repair_opening(chain).collect())
    closing = sorted(repair.repair_closing(chain).collect())
    assert [(_num(r.account_in_sum)) for r in opening] == [_num(10), _num(20), _num(30), _num(40)]
    assert [(_num(r.account_out_sum)) for r in closing] == [_num(25), _num(30), _num(40), _num(50)]
    breaks = repair.balance_chain_breaks(chain).collect()
    assert sorted(r.effective_date for r in breaks) == [d("2023-01-02"), d("2023-01-05"), d("2023-01-06")]


def test_load_cases(spark):
    from ledgerspark.operators import cleaning
    from ledgerspark.operators.merge import upsert_rows

    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    incoming = cleaning.keep_last(spark.createDataFrame([(2, "c", 1), (3, "d", 2), (2, "e", 3)], "k int, v string, line_no int"), ["k"])
    merged = upsert_rows(target, incoming.drop("line_no"), ["k"])
    assert sorted(merged.collect()) == [(1, "a"), (2, "e"), (3, "d")]

    rates = spark.createDataFrame(
        [(d("2018-01-01"), None, 1, 1.0, "x", 1), (d("2018-01-01"), None, 1, 2.0, "x", 2), (d("2018-01-01"), None, 1, 1.0, "x", 3)],
        "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource double, code_iso_num string, line_no bigint")
    kept = cleaning.stored_exchange_rates(rates).collect()
    assert [_num(r.reduced_cource) for r in kept] == [_num(2)]

    # '˜' is the extract's no-value mark; the rows are made up for the test.
    cur = spark.createDataFrame(
        [(1, d("2017-01-01"), None, "036", "AUD", 1), (2, d("2017-01-01"), None, None, "˜", 2), (3, d("2017-01-01"), None, "643", None, 3)],
        "currency_rk bigint, data_actual_date date, data_actual_end_date date, currency_code string, code_iso_char string, line_no bigint")
    got = sorted((r.currency_code, r.code_iso_char) for r in cleaning.stored_currencies(cur).collect())
    assert got == [("-1", "NoV"), ("36", "AUD"), ("643", "NoV")]
