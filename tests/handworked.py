"""A small ledger worked out by hand: seven account versions, five postings, two rates.

Account 4 has a one-day gap between versions, account 5 only moves in
February, account 9 has a snapshot balance but no account row, and currency
35 changes rate on 2018-01-02.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ledgerspark.sources.schemas import ACCOUNTS, BALANCE_SNAPSHOT, EXCHANGE_RATES, LEDGER_DIRECTORY, POSTINGS

d = dt.date.fromisoformat
OPEN = d("2050-12-31")
A, P = "А", "П"  # Cyrillic side letters


def accounts(spark):
    rows = [
        (d("2017-01-01"), OPEN, 1, "30102810000000000001", A, 34, "643"),
        (d("2017-01-01"), OPEN, 2, "30102840000000000002", A, 35, "840"),
        (d("2017-01-01"), OPEN, 3, "40702810000000000003", P, 34, "810"),
        (d("2017-01-01"), d("2018-01-02"), 4, "40702810000000000004", P, 34, "810"),
        (d("2018-01-04"), OPEN, 4, "40702810000000000004", P, 34, "810"),
        (d("2017-01-01"), OPEN, 5, "45201810000000000005", A, 34, "643"),
        (d("2017-01-01"), OPEN, 6, "47422810000000000006", P, 34, "643"),
    ]
    return spark.createDataFrame(rows, ACCOUNTS.schema)


def snapshot(spark):
    rows = [(d("2017-12-31"), k, c, D(v)) for k, c, v in
            [(1, 34, "1000"), (2, 35, "10"), (3, 34, "500"), (4, 34, "200"), (5, 34, "70"), (6, 34, "30"),
             (9, 34, "5")]]
    return spark.createDataFrame(rows, BALANCE_SNAPSHOT.schema)


def rates(spark):
    rows = [
        (d("2017-12-01"), d("2018-01-01"), 35, D("57.5"), "840"),
        (d("2018-01-02"), d("2018-01-31"), 35, D("60"), "840"),
    ]
    return spark.createDataFrame(rows, EXCHANGE_RATES.schema)


def postings(spark):
    rows = [
        (d("2018-01-01"), 3, 1, D("100"), D("100")),
        (d("2018-01-02"), 3, 2, D("120"), D("2")),
        (d("2018-01-02"), 1, 3, D("40"), D("40")),
        (d("2018-01-05"), 4, 9, D("25"), D("25")),
        (d("2018-02-01"), 9, 5, D("7"), D("7")),
    ]
    return spark.createDataFrame(rows, POSTINGS.schema)


def directory(spark):
    rows = [
        (A, None, None, None, None, None, None, ledger, side, None, d("2014-01-01"), None)
        for ledger, side in [(30102, A), (40702, P), (45201, A), (47422, P)]
    ]
    return spark.createDataFrame(rows, LEDGER_DIRECTORY.schema)
