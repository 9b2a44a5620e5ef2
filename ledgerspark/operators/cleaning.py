"""Cleaning raw extracts into the rows the detail tables store.

Each ``stored_*`` function takes the raw extract DataFrame and returns exactly
the rows a load into an empty table keeps. Keyed tables keep, per primary key,
the row read last (highest ``line_no``). The choice is an aggregate
(``max_by``), so even a key that holds a large share of the file is reduced
map-side before any shuffle, unlike a window that would gather it into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import to_money, to_rate
from ledgerspark.sources.schemas import (
    ACCOUNTS,
    BALANCE_SNAPSHOT,
    CURRENCIES,
    EXCHANGE_RATES,
    LEDGER_DIRECTORY,
    POSTINGS,
)

# Cell content that marks "no value" in the currency extract: the small tilde
# U+02DC (byte 0x98 in cp1252), replaced by the text 'NoV'.
NO_VALUE_MARK = "˜"
NO_VALUE_TEXT = "NoV"
# Replacement for a missing currency code.
MISSING_CURRENCY_CODE = "-1"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def keep_last(df: DataFrame, keys: Sequence[str], order: str = "line_no") -> DataFrame:
    """One row per key: the one with the largest ``order`` value.

    Rows of a key that tie on ``order`` must be copies of each other.
    """
    payload = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*df.columns)


def keep_first_of_copies(df: DataFrame, order: str = "line_no") -> DataFrame:
    """Rows equal in every column but ``order`` collapse to the one with the smallest order."""
    others = [c for c in df.columns if c != order]
    return df.groupBy(*others).agg(F.min(order).alias(order)).select(*df.columns)


def replace_sentinel(df: DataFrame, old: str = NO_VALUE_MARK, new: str = NO_VALUE_TEXT) -> DataFrame:
    """Replace every string cell equal to ``old`` with ``new``."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            c = F.when(c == F.lit(old), F.lit(new)).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def normalize_code(col: Column | str) -> Column:
    """A numeric code rewritten without leading zeros ('036' -> '36'); non-numbers kept as they are."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.try_cast("int").cast("string"), c)


def contract_violations(df: DataFrame, not_null: Sequence[str], max_length: dict[str, int]) -> Column:
    """Array of rule names ('null', 'length') the row breaks; empty when it is clean."""
    null_hit = F.lit(False)
    for c in not_null:
        null_hit = null_hit | F.col(c).isNull()
    long_hit = F.lit(False)
    for c, n in max_length.items():
        long_hit = long_hit | F.coalesce(F.length(F.col(c)) > n, F.lit(False))
    return F.filter(
        F.array(F.when(null_hit, F.lit("null")), F.when(long_hit, F.lit("length"))), lambda x: x.isNotNull()
    )


# ---- per-table cleaning -----------------------------------------------------


def stored_postings(raw: DataFrame) -> DataFrame:
    """Every posting row, amounts as exact decimals; ``load_ts`` is not stored."""
    return raw.select(
        "oper_date", "credit_account_rk", "debet_account_rk",
        to_money("credit_amount").alias("credit_amount"), to_money("debet_amount").alias("debet_amount"),
    )


def stored_balance_snapshot(raw: DataFrame) -> DataFrame:
    """One snapshot row per (on_date, account_rk), last line winning."""
    last = keep_last(raw, BALANCE_SNAPSHOT.key)
    return last.select("on_date", "account_rk", "currency_rk", to_money("balance_out").alias("balance_out"))


def stored_accounts(raw: DataFrame) -> DataFrame:
    """Account versions: last line per key, then rows breaking the contract are dropped."""
    last = keep_last(raw, ACCOUNTS.key)
    clean = last.where(F.size(contract_violations(last, ACCOUNTS.not_null, ACCOUNTS.max_length)) == 0)
    return clean.select(*ACCOUNTS.columns)


def cleaned_currencies(raw: DataFrame) -> DataFrame:
    """Currency rows with the no-value mark replaced, defaults filled and codes normalised."""
    df = replace_sentinel(raw)
    df = df.na.fill({"currency_code": MISSING_CURRENCY_CODE, "code_iso_char": NO_VALUE_TEXT})
    return df.withColumn("currency_code", normalize_code("currency_code"))


def stored_currencies(raw: DataFrame) -> DataFrame:
    last = keep_last(cleaned_currencies(raw), CURRENCIES.key)
    return last.select(*CURRENCIES.columns)


def stored_exchange_rates(raw: DataFrame) -> DataFrame:
    """Copies collapse to their first line, then the last line per key wins."""
    deduped = keep_first_of_copies(raw)
    last = keep_last(deduped, EXCHANGE_RATES.key)
    return last.select(
        "data_actual_date", "data_actual_end_date", "currency_rk",
        to_rate("reduced_cource").alias("reduced_cource"), "code_iso_num",
    )


def stored_ledger_directory(raw: DataFrame) -> DataFrame:
    last = keep_last(raw, LEDGER_DIRECTORY.key)
    return last.select(*LEDGER_DIRECTORY.columns)


STORED = {
    POSTINGS.name: stored_postings,
    BALANCE_SNAPSHOT.name: stored_balance_snapshot,
    ACCOUNTS.name: stored_accounts,
    CURRENCIES.name: stored_currencies,
    EXCHANGE_RATES.name: stored_exchange_rates,
    LEDGER_DIRECTORY.name: stored_ledger_directory,
}
