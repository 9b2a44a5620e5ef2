"""Laws the jobs must keep, checked against brute-force computations."""

from __future__ import annotations

import collections
import datetime as dt
import math
from decimal import Decimal as D

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.operators import balances, cleaning, turnover
from ledgerspark.sources.extracts import Extracts
from ledgerspark.sources.schemas import ACCOUNTS, POSTINGS

d = dt.date.fromisoformat
START, END = d("2018-01-01"), d("2018-01-08")
SIDES = ["А", "П", "A"]  # Cyrillic active, Cyrillic passive, and a Latin letter that gets no balance


def brute_force(versions, postings, seed, start, end):
    """Day-by-day loop: yesterday's balance (0 if none) plus signed turnover of the day."""
    out, prev = {}, {k: v for k, v in seed.items()}
    day = start
    while day <= end:
        today = {}
        for acc in sorted({v[0] for v in versions}):
            valid = [v for v in versions if v[0] == acc and v[1] <= day <= v[2]]
            if not valid:
                continue
            side = max(valid, key=lambda v: v[1])[3]
            sign = {"А": 1, "П": -1}.get(side)
            if sign is None:
                continue
            # posting tuples are (day, credit account, debit account, credit amount, debit amount)
            deb = sum((p[4] or D(0)) for p in postings if p[0] == day and p[2] == acc)
            cre = sum((p[3] or D(0)) for p in postings if p[0] == day and p[1] == acc)
            base = prev.get(acc)
            today[acc] = (base if base is not None else D(0)) + sign * (deb - cre)
        for acc, v in today.items():
            out[(day, acc)] = v
        prev = today
        day += dt.timedelta(days=1)
    return out


version = st.tuples(st.integers(1, 3), st.integers(-2, 7), st.integers(0, 9), st.sampled_from(SIDES))
posting = st.tuples(st.integers(0, 7), st.integers(1, 4), st.integers(1, 4),
                    st.one_of(st.none(), st.integers(0, 50)), st.one_of(st.none(), st.integers(0, 50)))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(version, min_size=1, max_size=6), st.lists(posting, max_size=12),
       st.dictionaries(st.integers(1, 4), st.one_of(st.none(), st.integers(-100, 100)), max_size=4))
def test_balance_range_equals_day_by_day_loop(spark, vs, ps, seed):
    versions, seen = [], set()
    for acc, lo, length, side in vs:
        start = START + dt.timedelta(days=lo)
        if (acc, start) in seen:
            continue
        seen.add((acc, start))
        versions.append((acc, start, start + dt.timedelta(days=length), side))
    posts = [(START + dt.timedelta(days=day), cr, db, None if c is None else D(c), None if x is None else D(x))
             for day, cr, db, c, x in ps]
    acc_df = spark.createDataFrame(
        [(lo, hi, acc, f"3010281000000000000{acc}", side, 34, "643") for acc, lo, hi, side in versions], ACCOUNTS.schema)
    post_df = spark.createDataFrame(posts, POSTINGS.schema)
    seed_df = spark.createDataFrame([(k, None if v is None else D(v), None if v is None else D(v)) for k, v in seed.items()],
                                    "account_rk bigint, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    rates = spark.createDataFrame([], "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource decimal(14,8), code_iso_num string")
    turn = turnover.account_turnover(post_df, acc_df, rates, START, END)
    got = {(r.on_date, r.account_rk): r.balance_out for r in balances.balance_range(seed_df, turn, acc_df, START, END).collect()}
    expect = brute_force(versions, posts, {k: (None if v is None else D(v)) for k, v in seed.items()}, START, END)
    assert got == expect


def test_splitting_the_range_changes_nothing(spark, sf_small):
    t = jobs.inputs(spark, sf_small)
    seed = balances.opening_balance(t.snapshot, t.rates, d("2017-12-31"))
    turn = turnover.account_turnover(t.postings, t.accounts, t.rates, d("2018-01-01"), d("2018-02-28"))
    whole = balances.balance_range(seed, turn, t.accounts, d("2018-01-01"), d("2018-02-28"))
    first = balances.balance_range(seed, turn, t.accounts, d("2018-01-01"), d("2018-01-20"))
    rest_seed = spark.createDataFrame(first.where(F.col("on_date") == d("2018-01-20")).collect(), first.schema)
    rest = balances.balance_range(rest_seed, turn, t.accounts, d("2018-01-21"), d("2018-02-28"))
    assert sorted(whole.collect()) == sorted(first.unionByName(rest).collect())


def test_turnover_totals_equal_posting_totals(spark, sf_small):
    t = jobs.inputs(spark, sf_small)
    turn = turnover.account_turnover(t.postings, t.accounts, t.rates)
    a = turn.agg(F.sum("debet_amount"), F.sum("credit_amount")).first()
    b = t.postings.agg(F.sum("debet_amount"), F.sum("credit_amount")).first()
    assert tuple(a) == tuple(b)


def test_statement_law(spark, sf_small):
    stmt = jobs.account_statement(spark, sf_small)
    t = jobs.inputs(spark, sf_small)
    side = t.accounts.select("account_rk", "data_actual_date", "data_actual_end_date", "char_type")
    joined = stmt.join(side, "account_rk").where(F.col("on_date").between(F.col("data_actual_date"), F.col("data_actual_end_date")))
    sign = F.when(F.col("char_type") == "А", 1).otherwise(-1)
    bad = joined.where(F.col("closing") != F.coalesce("opening", F.lit(0)) + sign * (F.col("debet_amount") - F.col("credit_amount")))
    assert bad.count() == 0


def test_sample_is_reproducible_and_binomial(spark, sf_medium):
    a = jobs.sample_postings(spark, sf_medium, 0.01, 5)
    b = jobs.sample_postings(spark, sf_medium, 0.01, 5)
    assert collections.Counter(a.collect()) == collections.Counter(b.collect())
    everything = collections.Counter(cleaning.stored_postings(Extracts(spark, sf_medium).ft_posting_f).collect())
    drawn = collections.Counter(a.collect())
    assert not drawn - everything
    # each row is kept independently, so the sample size is binomial over all rows
    n, k = sum(everything.values()), sum(drawn.values())
    assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_holiday_scores_cover_the_holidays_not_learned_from(spark, sf_small):
    rows = jobs.holiday_early_finish_model(spark, sf_small).collect()
    assert len(rows) == Extracts(spark, sf_small).loan_holiday.where("deal_rk % 2 = 1").count()
    assert all(0.0 <= r.p_finish <= 1.0 and r.deal_rk % 2 == 1 for r in rows)
