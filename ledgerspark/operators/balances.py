"""Daily closing balances.

The balance of an account on day d is yesterday's balance (0 when there is no
row for yesterday) plus its signed turnover of the day, the sign coming from
the side of the version valid on d. A day-by-day loop would need one job per
day. Here the whole range is one plan:

1. the versions of an account are turned into spans that do not overlap, each with the
   latest-starting version; days with turnover and the seed are unioned in, and the union
   is shuffled once, by account;
2. spans without a gap between them form a run, and a running sum of signed turnover
   inside the run gives the balance. Only a run that starts on the first day of the range
   inherits the seed; any other run restarts from 0, and turnover on days without a valid
   version is lost;
3. a balance holds until the next change, so its row is expanded to days last. Sorts and
   windows hold only the changes, however many days the range has.

A window partition holds at most one row per account and day, so a busy account
never makes a large task: its postings were already reduced to daily sums.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.ledger import ACTIVE, PASSIVE, side_sign
from ledgerspark.functions.money import MONEY, convert, one_rate, to_money, zero
from ledgerspark.operators.rates import resolved_rates

BALANCE_COLUMNS = ["on_date", "account_rk", "balance_out", "balance_out_rub"]

_AMOUNTS = ["debet_amount", "credit_amount", "debet_amount_rub", "credit_amount_rub"]
#: Debits less credits, taken before the shuffle: where only balances are asked for, Spark then drops the four amounts from it.
_NET = {"net": ("debet_amount", "credit_amount"), "net_rub": ("debet_amount_rub", "credit_amount_rub")}


def opening_balance(snapshot: DataFrame, rates: DataFrame, on_date: dt.date) -> DataFrame:
    """Seed rows: the snapshot of ``on_date``, valued at that day's rate of the row's currency."""
    day = snapshot.where(F.col("on_date") == F.lit(on_date))
    return _value_snapshot(day, rates, on_date).select(
        F.lit(on_date).alias("on_date"), "account_rk", "balance_out", "balance_out_rub"
    )


def opening_balance_compat(snapshot: DataFrame, rates: DataFrame, stamp: dt.date) -> DataFrame:
    """Every snapshot row whatever its date, stamped ``stamp`` and valued at the rate of ``stamp``."""
    return _value_snapshot(snapshot, rates, stamp).select(
        F.lit(stamp).alias("on_date"), "account_rk", "balance_out", "balance_out_rub"
    )


def _value_snapshot(rows: DataFrame, rates: DataFrame, day: dt.date) -> DataFrame:
    day_rates = resolved_rates(rates, day, day).select("currency_rk", "rate")
    joined = rows.join(day_rates, "currency_rk", "left")
    return joined.select(
        "account_rk",
        to_money("balance_out").alias("balance_out"),
        convert(F.col("balance_out"), F.coalesce("rate", one_rate())).alias("balance_out_rub"),
    )


def _version_spans(accounts: DataFrame, start: dt.date, end: dt.date, carry: Sequence[str]) -> DataFrame:
    """Per account the spans of [start, end] in which one version is in force, the latest-starting of those valid.

    Columns: account_rk, on_date (the first day), last_day and version (char_type and the ``carry`` columns).
    """
    first_day = F.greatest(F.col("data_actual_date"), F.lit(start))
    last_day = F.least(F.col("data_actual_end_date"), F.lit(end))
    dated = F.col("data_actual_date").isNotNull() & F.col("data_actual_end_date").isNotNull()
    version = F.struct(F.col("data_actual_date").alias("version_from"), first_day.alias("first_day"), last_day.alias("last_day"), F.struct("char_type", *carry).alias("version"))
    by_account = accounts.where(dated & (first_day <= last_day)).groupBy("account_rk").agg(F.collect_set(version).alias("versions"))
    bounds = F.flatten(F.transform("versions", lambda v: F.array(v["first_day"], F.date_add(v["last_day"], 1))))
    cuts = by_account.select("account_rk", "versions", F.array_sort(F.array_distinct(bounds)).alias("cuts"))
    spans = cuts.select("account_rk", "versions", F.inline(F.arrays_zip(
        F.col("cuts").alias("on_date"), F.transform(F.slice("cuts", F.lit(2), F.size("cuts")), lambda d: F.date_sub(d, 1)).alias("last_day"))).alias("on_date", "last_day"))
    in_force = F.array_max(F.filter("versions", lambda v: (v["first_day"] <= F.col("on_date")) & (F.col("on_date") <= v["last_day"])))
    return spans.where(F.col("last_day").isNotNull()).select("account_rk", "on_date", "last_day", in_force["version"].alias("version")).where(F.col("version").isNotNull())


def rows_by_day(accounts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """How many balances :func:`balance_range` gives on each day of [start, end] that has any: on_date, rows."""
    spans = _version_spans(accounts, start, end, []).where(side_sign("version.char_type").isNotNull())
    return spans.select(F.explode(F.sequence("on_date", "last_day")).alias("on_date")).groupBy("on_date").agg(F.count(F.lit(1)).alias("rows"))


def _changes(
    seed: DataFrame,
    seed_day: dt.date,
    turnover: DataFrame,
    accounts: DataFrame,
    start: dt.date,
    end: dt.date,
    active: str,
    passive: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The days of [start, end] on which an account has turnover, the seed or another version, if a version with a known side is valid.

    Holds the day's summed turnover, the sign and the ``carry`` columns of the version in force, delta and delta_rub
    (the signed turnover), the seed's amounts on ``seed_day``, last_day (the last day before the next change or gap), and
    run_start, the first day of the run of days without a gap.
    """
    spans = _version_spans(accounts, start, end, carry).withColumn("sign", side_sign("version.char_type", active, passive)).where(F.col("sign").isNotNull())
    span = F.struct("last_day", "sign", *[F.col("version")[c].alias(c) for c in carry]).alias("span")
    no_span = F.lit(None).cast(spans.select(span).schema["span"].dataType).alias("span")
    no_amounts = [F.lit(None).cast(MONEY).alias(c) for c in (*_AMOUNTS, *_NET)]
    net = [(F.coalesce(to_money(debit), zero()) - F.coalesce(to_money(credit), zero())).cast(MONEY).alias(c) for c, (debit, credit) in _NET.items()]
    no_seed = [F.lit(None).cast(MONEY).alias("seed_out"), F.lit(None).cast(MONEY).alias("seed_rub")]
    span_rows = spans.select("account_rk", "on_date", span, *no_amounts, *no_seed)
    turnover_rows = turnover.where(F.col("on_date").between(F.lit(start), F.lit(end))).select(
        "account_rk", "on_date", no_span, *[to_money(c).alias(c) for c in _AMOUNTS], *net, *no_seed,
    )
    seed_rows = seed.select(
        "account_rk", F.lit(seed_day).alias("on_date"), no_span, *no_amounts,
        to_money("balance_out").alias("seed_out"), to_money("balance_out_rub").alias("seed_rub"),
    )
    facts = span_rows.unionByName(turnover_rows).unionByName(seed_rows).repartition("account_rk")
    per_day = facts.groupBy("account_rk", "on_date").agg(
        F.max("span").alias("span"),
        *[F.coalesce(F.sum(c), zero()).cast(MONEY).alias(c) for c in (*_AMOUNTS, *_NET)],
        F.sum("seed_out").alias("seed_out"),
        F.sum("seed_rub").alias("seed_rub"),
    )
    by_account = Window.partitionBy("account_rk").orderBy("on_date")
    held = per_day.withColumn("span", F.last("span", ignorenulls=True).over(by_account)).where(F.col("on_date") <= F.col("span.last_day"))
    before = F.lag("span.last_day").over(by_account)
    opens = F.when(before.isNull() | (before < F.date_sub("on_date", 1)), F.col("on_date"))
    days = held.select(
        "account_rk", "on_date", F.least(F.col("span.last_day"), F.date_sub(F.lead("on_date").over(by_account), 1)).alias("last_day"),
        opens.alias("_opens"), "span.sign", *[F.col("span")[c].alias(c) for c in carry], *_AMOUNTS, *_NET, "seed_out", "seed_rub",
    )
    return days.select(
        "*",
        F.last("_opens", ignorenulls=True).over(by_account).alias("run_start"),
        (F.col("sign") * F.col("net")).cast(MONEY).alias("delta"),
        (F.col("sign") * F.col("net_rub")).cast(MONEY).alias("delta_rub"),
    ).drop("_opens", *_NET)


def _each_day(changes: DataFrame) -> DataFrame:
    """Every day from a change to its last_day, as on_date; ``changed`` is the day of the change itself."""
    others = [c for c in changes.columns if c not in ("on_date", "last_day")]
    return changes.select(F.col("on_date").alias("changed"), *others, F.explode(F.sequence("on_date", "last_day")).alias("on_date"))


def roll_balances(
    seed: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    start: dt.date,
    end: dt.date,
    *,
    active: str = ACTIVE,
    passive: str = PASSIVE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Balances for [start, end] with opening amounts and the day's turnover.

    ``seed`` holds the balances of ``start - 1`` (account_rk, balance_out,
    balance_out_rub; other columns ignored). ``turnover`` may hold several rows
    per (on_date, account_rk); they are summed.

    Output columns: on_date, account_rk, balance_out, balance_out_rub, sign,
    debet_amount, credit_amount, debet_amount_rub, credit_amount_rub, opening,
    opening_rub (the previous day's balance, NULL when there is none), and the
    ``carry`` columns of the account version in force that day.
    """
    changes = _changes(seed, start, turnover, accounts, start, end, active, passive, carry)
    # The order of the account's changes serves all sums: what a run adds up to is the account's total less that before the run.
    so_far = Window.partitionBy("account_rk").orderBy("on_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def balance(seed_amount: str, delta: str) -> Column:
        before_run = F.last(F.when(F.col("on_date") == F.col("run_start"), F.col(f"_{delta}") - F.col(delta)), ignorenulls=True).over(so_far)
        base = F.when(F.col("run_start") == F.lit(start), F.max(seed_amount).over(so_far))
        return (F.coalesce(base, zero()) + F.col(f"_{delta}") - before_run).cast(MONEY)

    totals = changes.select("*", *[F.sum(delta).over(so_far).alias(f"_{delta}") for delta in ("delta", "delta_rub")])
    rolled = _each_day(totals.select(
        "on_date", "last_day", "account_rk", "sign", *carry, *_AMOUNTS, "seed_out", "seed_rub", "delta", "delta_rub", "run_start",
        balance("seed_out", "delta").alias("balance_out"), balance("seed_rub", "delta_rub").alias("balance_out_rub"),
    ))
    moved = F.col("on_date") == F.col("changed")
    is_start = F.col("on_date") == F.lit(start)
    continues = F.col("run_start") < F.col("on_date")

    def opening(seed_amount: str, balance: str, delta: str) -> Column:
        before = F.when(moved, F.col(balance) - F.col(delta)).otherwise(F.col(balance))
        return F.when(is_start, F.col(seed_amount)).when(continues, before).cast(MONEY)

    return rolled.select(
        "on_date", "account_rk", "balance_out", "balance_out_rub", "sign", *[F.when(moved, F.col(c)).otherwise(zero()).alias(c) for c in _AMOUNTS],
        opening("seed_out", "balance_out", "delta").alias("opening"), opening("seed_rub", "balance_out_rub", "delta_rub").alias("opening_rub"),
        *carry,
    )


def balance_range(
    seed: DataFrame,
    turnover: DataFrame,
    accounts: DataFrame,
    start: dt.date,
    end: dt.date,
    **sides: str,
) -> DataFrame:
    """Closing balance of every account with a valid version, on every day of [start, end]."""
    return roll_balances(seed, turnover, accounts, start, end, **sides).select(*BALANCE_COLUMNS)


def balance_step(previous: DataFrame, turnover: DataFrame, accounts: DataFrame, day: dt.date, **sides: str) -> DataFrame:
    """One day of the roll-forward: ``previous`` holds the balances of day - 1."""
    return balance_range(previous, turnover, accounts, day, day, **sides)


def account_statement(
    seed: DataFrame, turnover: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date, **sides: str
) -> DataFrame:
    """Per account and day: opening balance, debit and credit turnover, closing balance (account currency)."""
    rolled = roll_balances(seed, turnover, accounts, start, end, **sides)
    return rolled.select(
        "on_date", "account_rk", "opening", "debet_amount", "credit_amount",
        F.col("balance_out").alias("closing"),
    )


def balances_back(
    snapshot: DataFrame, turnover: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date, snapshot_day: dt.date,
    *, active: str = ACTIVE, passive: str = PASSIVE,
) -> DataFrame:
    """Closing balances of [start, end], rolled backwards from the balances of a later day.

    A day's balance is the one of the next day less that day's signed turnover.
    ``snapshot`` holds the balances of ``snapshot_day``, like the seed of
    :func:`roll_balances`. An account has rows back to the first day from which on
    it always has a valid version, and none if its snapshot balance is NULL.
    """
    changes = _changes(snapshot, snapshot_day, turnover, accounts, start, snapshot_day, active, passive)
    run = Window.partitionBy("account_rk", "run_start")
    later = run.orderBy("on_date").rowsBetween(1, Window.unboundedFollowing)

    def back(seed: str, delta: str) -> Column:
        return (F.max(seed).over(run) - F.coalesce(F.sum(delta).over(later), zero())).cast(MONEY)

    rolled = changes.select("on_date", "last_day", "account_rk", back("seed_out", "delta").alias("balance_out"),
                            back("seed_rub", "delta_rub").alias("balance_out_rub"))
    kept = _each_day(rolled.where(F.col("balance_out").isNotNull())).select(*BALANCE_COLUMNS)
    return kept.where(F.col("on_date").between(F.lit(start), F.lit(end)))


def revalued(balances: DataFrame, rates: DataFrame, day: dt.date) -> DataFrame:
    """Foreign-currency balances of ``day`` at that day's rate, and the difference to their book value.

    ``balances`` comes from :func:`roll_balances` with currency_rk and currency_code carried. Without a rate the
    new value is NULL.
    """
    foreign = balances.where((F.col("on_date") == F.lit(day)) & ~F.col("currency_code").isin("810", "643"))
    day_rates = resolved_rates(rates, day, day).select("currency_rk", "rate")
    value = convert(F.col("balance_out"), F.col("rate"))
    return foreign.join(day_rates, "currency_rk", "left").select(
        "account_rk", "currency_code", "balance_out", F.col("balance_out_rub").alias("book_rub"), "rate",
        value.alias("revalued_rub"), (value - F.col("balance_out_rub")).cast(MONEY).alias("difference"),
    )
