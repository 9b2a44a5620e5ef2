"""Daily account turnover from postings.

A posting debits one account and credits another. Expanding it into two legs
lets one scan feed both sides, and grouping legs by (on_date, account_rk)
aggregates partially on the map side, so a correspondent account that sits on
a large share of all postings is reduced to one row per task and day before
the shuffle. Currency conversion happens after the sums: sum first, convert
second, as the marts require.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.ledger import ledger_prefix
from ledgerspark.functions.money import convert, money_sum, one_rate, zero
from ledgerspark.operators.accounts import version_for_day
from ledgerspark.operators.rates import rates_by_day, resolved_rates

TURNOVER_COLUMNS = [
    "on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub",
]

DEBIT, CREDIT = "D", "C"


def in_range(df: DataFrame, column: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end))
    return df


def date_bounds(df: DataFrame, column: str) -> tuple[dt.date | None, dt.date | None]:
    """Smallest and largest value of a date column (one tiny aggregate job)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def posting_legs(postings: DataFrame, *carry: str) -> DataFrame:
    """Two ledger entries per posting: side 'D' on the debit account, side 'C' on the credit account, with the ``carry`` columns."""
    return postings.select(
        *carry,
        "oper_date",
        F.inline(
            F.array(
                F.struct(F.lit(DEBIT).alias("side"), F.col("debet_account_rk").alias("account_rk"),
                         F.col("debet_amount").alias("amount")),
                F.struct(F.lit(CREDIT).alias("side"), F.col("credit_account_rk").alias("account_rk"),
                         F.col("credit_amount").alias("amount")),
            )
        ),
    )


def posting_sides(postings: DataFrame) -> DataFrame:
    """The day and account of both sides of each posting; amounts are not read."""
    return postings.select("oper_date", F.explode(F.array("debet_account_rk", "credit_account_rk")).alias("account_rk"))


def posting_accounts(postings: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Distinct (on_date, account_rk) touched on either side of a posting."""
    sides = posting_sides(in_range(postings, "oper_date", start, end))
    return sides.select(F.col("oper_date").alias("on_date"), "account_rk").distinct()


def daily_sums(postings: DataFrame, start: dt.date | None = None, end: dt.date | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Credit and debit totals per (on_date, account_rk), and per further columns ``by``, in account currency; a NULL amount counts 0."""
    legs = posting_legs(in_range(postings, "oper_date", start, end), *by)
    sums = legs.groupBy(*by, F.col("oper_date").alias("on_date"), "account_rk").agg(
        money_sum(F.when(F.col("side") == CREDIT, F.col("amount"))).alias("credit_amount"),
        money_sum(F.when(F.col("side") == DEBIT, F.col("amount"))).alias("debet_amount"),
    )
    return sums.select(
        *by, "on_date", "account_rk",
        F.coalesce("credit_amount", zero()).alias("credit_amount"),
        F.coalesce("debet_amount", zero()).alias("debet_amount"),
    )


def _bounds(postings: DataFrame, start, end):
    if start is None or end is None:
        lo, hi = date_bounds(postings, "oper_date")
        start = start if start is not None else lo
        end = end if end is not None else hi
    return start, end


def turnover_with_rates(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Daily sums with the account version and rate they were converted at.

    Extra columns: currency_rk and currency_code of the version used (valid
    that day, else the latest; NULL without a version), rate_found (an
    applicable rate row exists) and rate (its rate, NULL if none or NULL).
    """
    start, end = _bounds(postings, start, end)
    return rated_sums(daily_sums(postings, start, end), accounts, rates, start, end)


def rated_sums(sums: DataFrame, accounts: DataFrame, rates: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Daily sums of [start, end] with the columns that :func:`turnover_with_rates` describes."""
    if start is None:  # no postings at all
        return sums.select(*sums.columns, *[F.lit(None).cast(t).alias(c) for c, t in
                                             (("currency_rk", "bigint"), ("currency_code", "string"),
                                              ("rate_found", "boolean"), ("rate", "decimal(14,8)"))])
    with_version = version_for_day(sums, accounts, ["currency_rk", "currency_code"])
    day_rates = resolved_rates(rates, start, end).select("currency_rk", "on_date", "rate", F.lit(True).alias("rate_found"))
    joined = with_version.join(day_rates, ["currency_rk", "on_date"], "left")
    return joined.select(
        *sums.columns, "currency_rk", "currency_code",
        F.coalesce("rate_found", F.lit(False)).alias("rate_found"), "rate",
    )


def convert_turnover(df: DataFrame, rate_col: str = "rate") -> DataFrame:
    rate = F.coalesce(F.col(rate_col), one_rate())
    return df.select(
        "on_date", "account_rk",
        "credit_amount", convert(F.col("credit_amount"), rate).alias("credit_amount_rub"),
        "debet_amount", convert(F.col("debet_amount"), rate).alias("debet_amount_rub"),
    )


def account_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """One row per (on_date, account_rk) on either side of a posting, in account currency and roubles.

    The rate is that of the account's currency on the day (the version valid
    that day, else its latest version); no version, no rate or a NULL rate
    converts at 1.
    """
    return convert_turnover(turnover_with_rates(postings, accounts, rates, start, end))


def account_turnover_compat(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Turnover with undated version matching: one row per (version, applicable rate row) of the account.

    Accounts without a version, and versions without an applicable rate, give
    one row at rate 1.
    """
    start, end = _bounds(postings, start, end)
    sums = daily_sums(postings, start, end)
    if start is None:
        return convert_turnover(sums.withColumn("rate", F.lit(None).cast("decimal(14,8)")))
    versions = accounts.select("account_rk", "currency_rk")
    all_rates = rates_by_day(rates, start, end).select("currency_rk", "on_date", "rate", F.lit(True).alias("_hit"))
    joined = sums.join(versions, "account_rk", "left").join(all_rates, ["currency_rk", "on_date"], "left")
    return convert_turnover(joined)


def valued_postings(postings: DataFrame, accounts: DataFrame, rates: DataFrame, sides: Sequence[str] = ("debet", "credit")) -> DataFrame:
    """Postings with the ledger prefix of each side's account, and each side's amount in roubles (``debet_rub``, ``credit_rub``).

    A side takes the account version and rate that :func:`account_turnover` uses that day. The joins use day and account, which
    spreads a busy account over its days.
    """
    start, end = _bounds(postings, None, None)
    versions = version_for_day(posting_accounts(postings), accounts, ["account_number", "currency_rk"])
    if start is None:
        versions = versions.withColumn("rate", F.lit(None).cast("decimal(14,8)"))
    else:
        day_rates = resolved_rates(rates, start, end).select("currency_rk", "on_date", "rate")
        versions = versions.join(day_rates, ["currency_rk", "on_date"], "left")
    joined = postings
    for side in sides:
        valued = versions.select(
            F.col("on_date").alias("oper_date"), F.col("account_rk").alias(f"{side}_account_rk"),
            ledger_prefix("account_number").alias(f"{side}_ledger"), F.coalesce("rate", one_rate()).alias(f"{side}_rate"),
        )
        joined = joined.join(valued, ["oper_date", f"{side}_account_rk"], "left")
    return joined.withColumns({f"{s}_rub": convert(F.col(f"{s}_amount"), F.col(f"{s}_rate")) for s in sides})


def ledger_turnover_matrix(postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Postings and rouble amounts per month, debited ledger account and credited ledger account.

    Amounts are converted posting by posting, so the two sides can differ.
    """
    valued = valued_postings(postings, accounts, rates)
    return valued.groupBy(F.trunc("oper_date", "month").alias("month"), "debet_ledger", "credit_ledger").agg(
        F.count(F.lit(1)).alias("postings"),
        *[F.coalesce(money_sum(f"{s}_rub"), zero()).alias(f"{s}_rub") for s in ("debet", "credit")],
    )
