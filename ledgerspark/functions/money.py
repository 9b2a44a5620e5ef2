"""Exact money arithmetic.

Amounts are stored as DECIMAL(23,8) and rates as DECIMAL(14,8), so a sum never
depends on how rows were partitioned. Narrowing casts round half-up, which is
how Spark rescales decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)

MONEY_SQL = "decimal(23,8)"
RATE_SQL = "decimal(14,8)"


def to_money(col: Column | str) -> Column:
    """Cast to DECIMAL(23,8), rounding half-up to 8 places; NULL stays NULL."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def to_rate(col: Column | str) -> Column:
    """Cast to DECIMAL(14,8), rounding half-up to 8 places; NULL stays NULL."""
    return F.col(col).cast(RATE) if isinstance(col, str) else col.cast(RATE)


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def one_rate() -> Column:
    """The default rate of 1, typed like a real rate so coalesce does not widen it."""
    return F.lit(1).cast(RATE)


def money_or_zero(col: Column | str) -> Column:
    return F.coalesce(to_money(col), zero())


def convert(amount: Column, rate: Column) -> Column:
    """amount x rate, rounded half-up once to 8 places.

    DECIMAL(23,8) x DECIMAL(14,8) is an exact DECIMAL(38,16); the single
    narrowing cast does the rounding.
    """
    return (to_money(amount) * to_rate(rate)).cast(MONEY)


def money_sum(col: Column | str) -> Column:
    """SUM that keeps the money type (the sum itself is exact, then narrowed)."""
    return F.sum(col).cast(MONEY)
