"""Ledger analytics on Spark.

Turns raw bank ledger extracts (postings, balance snapshots, account,
currency, exchange-rate and ledger directories) into validated detail
tables, daily turnover and balance marts, the monthly Form 101 trial
balance, and the account and loan-holiday marts of the second data set.

Every transform is a DataFrame plan: the library never collects fact rows to
the driver, and only jobs in :mod:`ledgerspark.plans` and
:mod:`ledgerspark.streaming` write tables.
"""

__version__ = "0.1.0"
