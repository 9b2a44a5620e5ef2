"""Differences of two copies of a daily mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_checksums(mart: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of each day and two sums of row hashes, which do not depend on the order of rows or files."""
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    return mart.groupBy("on_date").agg(F.count(F.lit(1)).alias("rows"), *sums)


def changed_days(first: DataFrame, second: DataFrame, columns: Sequence[str]) -> list:
    """Days whose rows differ between two copies, from one sum for each day and copy."""
    both = day_checksums(first, columns).unionByName(day_checksums(second, columns))
    same = both.groupBy("on_date", "rows", "sum1", "sum2").count()
    return sorted(r["on_date"] for r in same.where("count = 1").select("on_date").distinct().collect())


def balance_mart_diff(first: DataFrame, second: DataFrame) -> DataFrame:
    """Each balance that only one copy of the balance mart has, or that differs between them; NULL differs from 0.

    Only the days whose checksums differ are joined. Returns on_date, account_rk, present_in ('both', 'first' or 'second') and the
    balances of both copies.
    """
    values = ("balance_out", "balance_out_rub")
    days = changed_days(first, second, ["on_date", "account_rk", *values])
    copies = [
        mart.where(F.col("on_date").isin(*[F.lit(d) for d in days])).select(
            "on_date", "account_rk", F.struct(*[F.col(v).alias(v.replace("balance", name)) for v in values], F.lit(True).alias("there")).alias(name))
        for name, mart in (("first", first), ("second", second))
    ]
    joined = copies[0].join(copies[1], ["on_date", "account_rk"], "full_outer")
    columns = [F.col(f"{name}.{v.replace('balance', name)}") for name in ("first", "second") for v in values]
    same = columns[0].eqNullSafe(columns[2]) & columns[1].eqNullSafe(columns[3])
    there = F.when(F.col("second").isNull(), "first").when(F.col("first").isNull(), "second").otherwise("both")
    return joined.where((there != "both") | ~same).select("on_date", "account_rk", there.alias("present_in"), *columns)
