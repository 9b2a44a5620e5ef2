"""Column helpers for ledger codes: account sides, ledger prefixes, local currency."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Account sides as the extracts spell them: Cyrillic capital A (U+0410) for
# active accounts and Cyrillic capital Pe (U+041F) for passive accounts.
ACTIVE = "А"
PASSIVE = "П"

# Numeric currency codes of the rouble: 810 (old code) and 643 (ISO 4217).
LOCAL_CURRENCY_CODES = ("810", "643")

# Length of the ledger (second-order account) prefix of an account number.
LEDGER_PREFIX_LENGTH = 5


def side_sign(char_type: Column | str, active: str = ACTIVE, passive: str = PASSIVE) -> Column:
    """+1 for active accounts, -1 for passive ones, NULL for any other side code."""
    c = F.col(char_type) if isinstance(char_type, str) else char_type
    return F.when(c == F.lit(active), F.lit(1)).when(c == F.lit(passive), F.lit(-1))


def ledger_prefix(account_number: Column | str, length: int = LEDGER_PREFIX_LENGTH) -> Column:
    """First characters of the account number, untrimmed."""
    c = F.col(account_number) if isinstance(account_number, str) else account_number
    return F.substring(c, 1, length)


def is_local_currency(currency_code: Column | str, codes: tuple[str, ...] = LOCAL_CURRENCY_CODES) -> Column:
    """True for rouble codes, False otherwise (NULL code included)."""
    c = F.col(currency_code) if isinstance(currency_code, str) else currency_code
    return F.coalesce(c.isin(*codes), F.lit(False))


def ledger_text(ledger_account: Column | str, length: int = LEDGER_PREFIX_LENGTH) -> Column:
    """A directory ledger number as the text an account prefix must equal.

    Only numbers of exactly ``length`` digits can match; others give NULL.
    """
    c = F.col(ledger_account) if isinstance(ledger_account, str) else ledger_account
    text = c.cast("string")
    return F.when(F.length(text) == length, text)
