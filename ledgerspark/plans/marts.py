"""Filling the daily turnover and balance marts.

Days are slices of the marts: every job states which days it recomputes and
replaces exactly those, so reruns are safe and days outside the request are
never touched. Balances for many days come from one window plan (see
:mod:`ledgerspark.operators.balances`) rather than one job per day; writing
them back with dynamic partition overwrite swaps all requested days at commit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.balances import balance_range, opening_balance, rows_by_day
from ledgerspark.operators.merge import upsert_rows
from ledgerspark.operators.rates import changed_rate_days
from ledgerspark.operators.turnover import TURNOVER_COLUMNS, account_turnover, convert_turnover, rated_sums
from ledgerspark.plans.load import upsert
from ledgerspark.sources.schemas import BALANCE_MART, EXCHANGE_RATES, TURNOVER_MART
from ledgerspark.sources.warehouse import Warehouse


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def write_turnover_days(wh: Warehouse, turnover: DataFrame, days: list[dt.date], job: str = "turnover") -> None:
    """Replace the given days of the turnover mart; days without rows end empty."""
    if not days:
        return
    wh.audit_slices(job, TURNOVER_MART, wh.replace_slices(TURNOVER_MART, turnover, days, by_account=True)["per_slice"])


def write_balance_days(wh: Warehouse, balances: DataFrame, days: list[dt.date], job: str = "balances") -> None:
    if not days:
        return
    wh.audit_slices(job, BALANCE_MART, wh.replace_slices(BALANCE_MART, balances, days, by_account=True)["per_slice"])


def stored_turnover(wh: Warehouse) -> DataFrame:
    return wh.read(TURNOVER_MART)


def stored_balances(wh: Warehouse) -> DataFrame:
    return wh.read(BALANCE_MART)


def balances_on(wh: Warehouse, day: dt.date) -> DataFrame:
    return stored_balances(wh).where(F.col("on_date") == F.lit(day))


def month_marts(
    wh: Warehouse,
    postings: DataFrame,
    snapshot: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Turnover for [start, end], the snapshot seed on start - 1, then balances for [start, end].

    Returns the balance mart rows of [start - 1, end].
    """
    seed_day = start - dt.timedelta(days=1)
    wh.audit("month_marts", "start", f"{start}..{end}")
    write_turnover_days(wh, account_turnover(postings, accounts, rates, start, end), days_between(start, end))
    write_balance_days(wh, opening_balance(snapshot, rates, seed_day), [seed_day], "seed")
    rolled = balance_range(balances_on(wh, seed_day), stored_turnover(wh), accounts, start, end)
    write_balance_days(wh, rolled, days_between(start, end))
    wh.audit("month_marts", "end", f"{start}..{end}")
    return stored_balances(wh).where(F.col("on_date").between(F.lit(seed_day), F.lit(end)))


def mart_run_log(wh: Warehouse) -> DataFrame:
    """Rows of each mart and day that this run computed, days without rows included, from the audit log.

    A day computed more than once counts with its last result.
    """
    mart = F.when(F.col("table_name") == TURNOVER_MART.name, "account_turnover").when(F.col("table_name") == BALANCE_MART.name, "account_balance")
    logged = wh.audit_log().where((F.col("run_id") == wh.run_id) & (F.col("event") == "rows") & mart.isNotNull())
    days = logged.groupBy(mart.alias("mart"), F.to_date("slice").alias("on_date"))
    return days.agg(F.max_by("rows", "time_point").alias("row_count"))


def reseed_balances(
    wh: Warehouse, snapshot: DataFrame, accounts: DataFrame, rates: DataFrame, snapshot_day: dt.date, end: dt.date
) -> None:
    """Replace the balances of ``snapshot_day`` by a newer snapshot and roll the days after it, up to ``end``, forward from it.

    Earlier days stay as they are. The stored turnover is used, so it must reach to ``end``.
    """
    write_balance_days(wh, opening_balance(snapshot, rates, snapshot_day), [snapshot_day], "reseed")
    first = snapshot_day + dt.timedelta(days=1)
    rolled = balance_range(balances_on(wh, snapshot_day), stored_turnover(wh), accounts, first, end)
    write_balance_days(wh, rolled, days_between(first, end), "reseed")


def last_complete_day(wh: Warehouse, accounts: DataFrame, start: dt.date, end: dt.date) -> dt.date:
    """The last day k in [start, end] such that every day of [start, k] holds all its balance rows.

    A day is complete when its row count equals the number of accounts with a
    valid version and a known side that day. Returns start - 1 when even the
    first day is incomplete.
    """
    expected = rows_by_day(accounts, start, end).withColumnRenamed("rows", "expected")
    actual = (
        stored_balances(wh).where(F.col("on_date").between(F.lit(start), F.lit(end)))
        .groupBy("on_date").agg(F.count(F.lit(1)).alias("actual"))
    )
    days = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("on_date")
    calendar = wh.spark.range(1).select(days)
    status = calendar.join(expected, "on_date", "left").join(actual, "on_date", "left")
    first_gap = status.where(F.coalesce("expected", F.lit(0)) != F.coalesce("actual", F.lit(0))).agg(
        F.min("on_date").alias("d")
    ).first()["d"]
    return end if first_gap is None else first_gap - dt.timedelta(days=1)


def resume_balance_range(
    wh: Warehouse, accounts: DataFrame, start: dt.date, end: dt.date, seed_day_rows: DataFrame | None = None
) -> DataFrame:
    """Continue a balance roll-forward from the last complete day in the mart up to ``end``.

    Days after the last complete one, partial or not, are recomputed from the
    stored balances of that day and the stored turnover. Returns the mart rows
    of [start, end].
    """
    k = last_complete_day(wh, accounts, start, end)
    if k < end:
        seed = seed_day_rows if (k < start and seed_day_rows is not None) else balances_on(wh, k)
        rolled = balance_range(seed, stored_turnover(wh), accounts, k + dt.timedelta(days=1), end)
        write_balance_days(wh, rolled, days_between(k + dt.timedelta(days=1), end), "resume")
    wh.audit("resume_balance_range", "end", f"resumed after {k}")
    return stored_balances(wh).where(F.col("on_date").between(F.lit(start), F.lit(end)))


def recompute_from(
    wh: Warehouse,
    postings: DataFrame,
    snapshot: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    changed_days: list[dt.date],
    start: dt.date,
    end: dt.date,
) -> None:
    """Rewrite turnover of the changed days in [start, end], then balances from the earliest of them.

    Days after the last complete one of the balance mart count as changed, so a mart that ended early is filled up.
    """
    missing = days_between(last_complete_day(wh, accounts, start, end) + dt.timedelta(days=1), end)
    days = sorted(d for d in {*changed_days, *missing} if start <= d <= end)
    if not days:
        return
    turnover = account_turnover(postings.where(F.col("oper_date").isin(*[F.lit(d) for d in days])), accounts, rates,
                                days[0], days[-1])
    write_turnover_days(wh, turnover, days, "turnover rerun")
    first = days[0]
    seed_day = first - dt.timedelta(days=1)
    seed = opening_balance(snapshot, rates, seed_day) if first == start else balances_on(wh, seed_day)
    rolled = balance_range(seed, stored_turnover(wh), accounts, first, end)
    write_balance_days(wh, rolled, days_between(first, end), "balances rerun")


def changed_days(raw_postings: DataFrame, cutoff: dt.datetime) -> list[dt.date]:
    """Posting days that received rows loaded at or after ``cutoff`` (a short list of dates)."""
    rows = raw_postings.where(F.col("load_ts") >= F.lit(cutoff)).select("oper_date").distinct().collect()
    return sorted(r["oper_date"] for r in rows)


def rerun_late_postings(
    wh: Warehouse,
    raw_postings: DataFrame,
    postings: DataFrame,
    snapshot: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    cutoff: dt.datetime,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Bring marts filled before ``cutoff`` up to date with the postings loaded since.

    Only posting days that received late rows get new turnover; balances are
    rolled again from the earliest of them. Returns the balance mart rows of
    [start, end].
    """
    recompute_from(wh, postings, snapshot, accounts, rates, changed_days(raw_postings, cutoff), start, end)
    wh.audit("rerun_late_postings", "end", f"postings loaded since {cutoff}")
    return stored_balances(wh).where(F.col("on_date").between(F.lit(start), F.lit(end)))


def replace_turnover_days(
    wh: Warehouse, postings: DataFrame, accounts: DataFrame, rates: DataFrame, days: list[dt.date]
) -> DataFrame:
    """Recompute the given turnover days from ``postings``; days left without postings end empty."""
    wanted = sorted(set(days))
    subset = postings.where(F.col("oper_date").isin(*[F.lit(d) for d in wanted]))
    write_turnover_days(wh, account_turnover(subset, accounts, rates, wanted[0], wanted[-1]), wanted, "replace days")
    return stored_turnover(wh)


def restate_corrected_rates(
    wh: Warehouse, corrections: DataFrame, snapshot: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Take in corrected exchange rates and bring the rouble amounts of marts filled for [start, end] up to date.

    ``corrections`` holds rows of the rate table, one per key. Turnover is converted again from the stored sums, so no posting
    is read, and only on days on which some currency's rate differs. Balances are rolled again from the first of these days.
    The rates are stored last: if the run is cut off, a second one finds the same days. Taking in the same rates twice changes
    nothing. Returns the balance mart of [start - 1, end].
    """
    seed_day = start - dt.timedelta(days=1)
    stored = wh.read(EXCHANGE_RATES)
    rates = upsert_rows(stored, corrections, EXCHANGE_RATES.key)
    days = changed_rate_days(stored, rates, seed_day, end)
    if days:
        if days[0] == seed_day:
            write_balance_days(wh, opening_balance(snapshot, rates, seed_day), [seed_day], "rates restated")
        first = max(days[0], start)
        restated = [d for d in days if d >= start]
        if restated:
            sums = stored_turnover(wh).where(F.col("on_date").isin(*[F.lit(d) for d in restated])).select("on_date", "account_rk", "credit_amount", "debet_amount")
            turnover = convert_turnover(rated_sums(sums, accounts, rates, first, end)).select(*TURNOVER_COLUMNS)
            write_turnover_days(wh, turnover, restated, "rates restated")
        rolled = balance_range(balances_on(wh, first - dt.timedelta(days=1)), stored_turnover(wh), accounts, first, end)
        write_balance_days(wh, rolled, days_between(first, end), "rates restated")
    upsert(wh, EXCHANGE_RATES, corrections)
    wh.audit("restate_corrected_rates", "end", f"{len(days)} days with other rates")
    return stored_balances(wh).where(F.col("on_date").between(F.lit(seed_day), F.lit(end)))
