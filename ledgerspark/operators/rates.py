"""Exchange rates resolved to days.

Rates are stored as validity intervals. Every consumer needs "the rate of
currency c on day d", so intervals are expanded once into a daily table keyed
by (currency_rk, on_date). Lookups then become equi-joins on both columns: the
day spreads the work over many partitions even if the daily table were too
large to broadcast, whereas an interval join keyed on currency alone would send
all postings of one currency to one task.

The daily table has at most (currencies x days in range) rows and the
currency directory has a fixed size; Spark's size-checked broadcast
(``autoBroadcastJoinThreshold``, re-checked at runtime by AQE) picks a
broadcast join for it and falls back to a sort-merge join beyond that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import one_rate
from ledgerspark.functions.temporal import clipped_days


def rates_by_day(rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every (currency_rk, on_date, rate, data_actual_date) where a stored rate row applies.

    Several rows can apply to one day when intervals overlap; a NULL end date
    never applies.
    """
    return rates.where(F.col("data_actual_end_date").isNotNull()).select(
        "currency_rk",
        F.explode(clipped_days("data_actual_date", "data_actual_end_date", start, end)).alias("on_date"),
        F.col("reduced_cource").alias("rate"),
        "data_actual_date",
    )


def resolved_rates(rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One rate per (currency_rk, on_date) with an applicable row: the latest-starting row's rate.

    The rate is NULL when that row's rate is NULL.
    """
    return (
        rates_by_day(rates, start, end)
        .groupBy("currency_rk", "on_date")
        .agg(F.max_by("rate", "data_actual_date").alias("rate"), F.max("data_actual_date").alias("rate_from"))
    )


def daily_rates(currencies: DataFrame, rates: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rate of every currency of the directory on every day of [start, end]; NULL when none applies."""
    days = (
        currencies.select("currency_rk").distinct()
        .select("currency_rk", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("on_date"))
    )
    found = resolved_rates(rates, start, end).select("currency_rk", "on_date", "rate")
    return days.join(found, ["currency_rk", "on_date"], "left").select("on_date", "currency_rk", "rate")


def changed_rate_days(before: DataFrame, after: DataFrame, start: dt.date, end: dt.date) -> list[dt.date]:
    """Days of [start, end] on which some currency converts differently in two states of the rate table, in order.

    No rate, or a NULL one, converts at 1.
    """
    old, new = (resolved_rates(r, start, end).select("currency_rk", "on_date", F.coalesce("rate", one_rate()).alias(name))
                for r, name in ((before, "old"), (after, "new")))
    both = old.join(new, ["currency_rk", "on_date"], "full_outer")
    changed = both.where(F.coalesce("old", one_rate()) != F.coalesce("new", one_rate()))
    return sorted(r["on_date"] for r in changed.select("on_date").distinct().collect())
