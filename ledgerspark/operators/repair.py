"""Repairing daily balance chains.

In a healthy chain each row's opening amount equals the previous row's closing
amount. Rows of one account are ordered by date, ties by opening then closing
amount, NULLs last; the neighbour is the adjacent row however many days lie
between. Both repairs read only the uncorrected input, so they are
alternatives, not steps.

Each account's chain holds at most a few rows per calendar day, so a window
partition is bounded by the length of the history, not by the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHAIN_COLUMNS = ["account_rk", "effective_date", "account_in_sum", "account_out_sum"]


def chain_window() -> Window:
    return Window.partitionBy("account_rk").orderBy(
        F.col("effective_date").asc_nulls_last(),
        F.col("account_in_sum").asc_nulls_last(),
        F.col("account_out_sum").asc_nulls_last(),
    )


def repair_opening(balances: DataFrame) -> DataFrame:
    """Set each opening amount to the previous row's closing amount when that is known."""
    prev_out = F.lag("account_out_sum", 1).over(chain_window())
    return balances.select(
        "account_rk", "effective_date",
        F.coalesce(prev_out, F.col("account_in_sum")).alias("account_in_sum"),
        "account_out_sum",
    )


def repair_closing(balances: DataFrame) -> DataFrame:
    """Set each closing amount to the next row's opening amount when that is known."""
    next_in = F.lead("account_in_sum", 1).over(chain_window())
    return balances.select(
        "account_rk", "effective_date", "account_in_sum",
        F.coalesce(next_in, F.col("account_out_sum")).alias("account_out_sum"),
    )


def balance_chain_breaks(balances: DataFrame) -> DataFrame:
    """Rows whose opening amount differs from the previous row's closing amount (NULL-safe)."""
    w = chain_window()
    marked = balances.select(
        "account_rk", "effective_date", "account_in_sum",
        F.lag("effective_date", 1).over(w).alias("prev_effective_date"),
        F.lag("account_out_sum", 1).over(w).alias("prev_out_sum"),
        (F.row_number().over(w) > 1).alias("_has_prev"),
    )
    return marked.where(F.col("_has_prev") & ~F.col("prev_out_sum").eqNullSafe(F.col("account_in_sum"))).select(
        "account_rk", "effective_date", "prev_effective_date", "prev_out_sum", "account_in_sum"
    )
