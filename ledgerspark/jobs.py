"""Runnable jobs over a folder of extracts.

Each function takes a Spark session and the folder that holds the raw
extracts (``<name>.parquet`` or ``<name>.csv``) and runs one job with its
default parameters. Jobs that store results write them into a new warehouse
under the session's shared folder (``spark.checkpoint.dir``) and return the
stored rows, so what is returned is what a later job would read.

Defaults follow the report month of the data: the snapshot is taken on
2017-12-31, the marts start on 2018-01-01 and the first report is dated
2018-02-01.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.temporal import report_period
from ledgerspark.operators import (
    accounts as acc,
    analytics,
    balances,
    circles,
    cleaning,
    contracts,
    controls,
    exposure,
    marts,
    repair,
    report,
    turnover,
)
from ledgerspark.operators.rates import daily_rates as resolve_daily_rates
from ledgerspark.plans import load as load_plan
from ledgerspark.plans import marts as mart_plan
from ledgerspark.plans import reporting, statements
from ledgerspark.sources import schemas
from ledgerspark.sources.extracts import Extracts, bind_by_name, extract_path
from ledgerspark.sources.schemas import (
    ACCOUNT_BALANCE,
    ACCOUNT_SKETCHES,
    ACCOUNTS,
    ACCOUNT_BALANCE_MART,
    BALANCE_MART,
    FORM_101,
    FORM_101_COPY,
    HOLIDAY_TERMS_MART,
    LOAN_HOLIDAY_MART,
    TURNOVER_MART,
    TableSpec,
)
from ledgerspark.sources.warehouse import Warehouse, ensure_checkpoint_dir

SNAPSHOT_DAY = dt.date(2017, 12, 31)
MARTS_START = dt.date(2018, 1, 1)
REPORT_DATE = dt.date(2018, 2, 1)
RATES_START, RATES_END = dt.date(2018, 1, 1), dt.date(2018, 3, 31)

ACCOUNT_REJECTS = load_plan.ACCOUNT_QUARANTINE
RATE_REJECTS = TableSpec("logs", "md_exchange_rate_d_rejects", schemas._struct(
    ("currency_rk", schemas.KEY), ("data_actual_date", schemas.DATE), ("rule", schemas.STR)))


def inputs(spark: SparkSession, source_dir: str) -> SimpleNamespace:
    """The extracts of ``source_dir``, raw and as the detail tables store them."""
    ex = Extracts(spark, source_dir)
    return SimpleNamespace(
        raw=ex,
        postings=cleaning.stored_postings(ex.ft_posting_f),
        snapshot=cleaning.stored_balance_snapshot(ex.ft_balance_f),
        accounts=cleaning.stored_accounts(ex.md_account_d),
        currencies=cleaning.stored_currencies(ex.md_currency_d),
        rates=cleaning.stored_exchange_rates(ex.md_exchange_rate_d),
        directory=cleaning.stored_ledger_directory(ex.md_ledger_account_s),
    )


def _last_oper_date(t: SimpleNamespace) -> dt.date:
    return turnover.date_bounds(t.postings, "oper_date")[1]


def _range_days(start: dt.date, end: dt.date) -> list[dt.date]:
    return mart_plan.days_between(start, end)


# ---- detail layer -----------------------------------------------------------


def load_detail_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six extracts into new detail tables; one row per table with its stored row count."""
    wh = Warehouse.fresh(spark, "load_detail_layer")
    return load_plan.load_detail_layer(spark, source_dir, wh)


def _load_one(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = Warehouse.fresh(spark, f"load_{name}")
    load_plan.load_table(wh, Extracts(spark, source_dir), name)
    return wh.read(schemas.DETAIL_TABLES[name])


def load_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every posting of the extract, amounts as DECIMAL(23,8)."""
    return _load_one(spark, source_dir, "ft_posting_f")


def load_balance_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The balance snapshot, one row per (on_date, account_rk), last line winning."""
    return _load_one(spark, source_dir, "ft_balance_f")


def load_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions, last line per key winning, contract breakers rejected."""
    return _load_one(spark, source_dir, "md_account_d")


def load_currencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned currency directory, last line per key winning."""
    return _load_one(spark, source_dir, "md_currency_d")


def load_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exchange rates with copies collapsed, last line per key winning."""
    return _load_one(spark, source_dir, "md_exchange_rate_d")


def load_ledger_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger account directory, last line per key winning."""
    return _load_one(spark, source_dir, "md_ledger_account_s")


def audit_detail_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many rows of the six extracts break each rule of the detail tables; the rows go to a quarantine table."""
    return load_plan.audit_detail_layer(Warehouse.fresh(spark, "audit_detail_layer"), Extracts(spark, source_dir))


def check_account_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of account rows and version pairs that break the account table's contract."""
    wh = Warehouse.fresh(spark, "check_account_contract")
    wh.replace(ACCOUNT_REJECTS, contracts.check_account_contract(Extracts(spark, source_dir).md_account_d))
    return wh.read(ACCOUNT_REJECTS)


def check_rate_contract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of exchange-rate rows that cannot convert correctly."""
    wh = Warehouse.fresh(spark, "check_rate_contract")
    wh.replace(RATE_REJECTS, contracts.check_rate_contract(Extracts(spark, source_dir).md_exchange_rate_d))
    return wh.read(RATE_REJECTS)


# ---- turnover, rates, versions -------------------------------------------------


def posting_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each posting as a debit leg and a credit leg."""
    return turnover.posting_legs(inputs(spark, source_dir).postings)


def posting_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct accounts touched per posting day."""
    return turnover.posting_accounts(inputs(spark, source_dir).postings)


def _turnover_job(spark: SparkSession, source_dir: str, compat: bool) -> DataFrame:
    t = inputs(spark, source_dir)
    start, end = turnover.date_bounds(t.postings, "oper_date")
    compute = turnover.account_turnover_compat if compat else turnover.account_turnover
    wh = Warehouse.fresh(spark, "account_turnover_compat" if compat else "account_turnover")
    mart_plan.write_turnover_days(wh, compute(t.postings, t.accounts, t.rates, start, end), _range_days(start, end))
    return wh.read(TURNOVER_MART)


def account_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily turnover per account over every posting day, stored in the turnover mart."""
    return _turnover_job(spark, source_dir, compat=False)


def account_turnover_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily turnover with undated version matching, stored in the turnover mart."""
    return _turnover_job(spark, source_dir, compat=True)


def daily_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate of every directory currency on every day of the first quarter of 2018."""
    t = inputs(spark, source_dir)
    return resolve_daily_rates(t.currencies, t.rates, RATES_START, RATES_END)


def accounts_covering_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions valid for all of January 2018."""
    return acc.accounts_covering_period(inputs(spark, source_dir).accounts, dt.date(2018, 1, 1), dt.date(2018, 1, 31))


def accounts_valid_on(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions valid on 2018-02-15."""
    return acc.accounts_valid_on(inputs(spark, source_dir).accounts, dt.date(2018, 2, 15))


def unmapped_ledger_prefixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger prefixes of accounts that the ledger directory does not list."""
    t = inputs(spark, source_dir)
    return acc.unmapped_ledger_prefixes(t.accounts, t.directory)


def account_history_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the account history, then rewrites it without overlaps and with equal neighbours joined, staged."""
    wh = Warehouse.fresh(spark, "account_history_cleanup")
    wh.replace(ACCOUNTS, inputs(spark, source_dir).accounts)
    wh.replace(ACCOUNTS, acc.clean_history(wh.read(ACCOUNTS)))
    return wh.read(ACCOUNTS).select("account_rk", *[c for c in ACCOUNTS.columns if c != "account_rk"])


# ---- balances -------------------------------------------------------------------


def opening_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2017-12-31 snapshot valued in roubles, stored as the seed day of the balance mart."""
    t = inputs(spark, source_dir)
    wh = Warehouse.fresh(spark, "opening_balance")
    mart_plan.write_balance_days(wh, balances.opening_balance(t.snapshot, t.rates, SNAPSHOT_DAY), [SNAPSHOT_DAY], "seed")
    return wh.read(BALANCE_MART)


def opening_balance_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every snapshot row stamped 2017-12-31, stored as the seed day of the balance mart."""
    t = inputs(spark, source_dir)
    wh = Warehouse.fresh(spark, "opening_balance_compat")
    seed = balances.opening_balance_compat(t.snapshot, t.rates, SNAPSHOT_DAY)
    mart_plan.write_balance_days(wh, seed, [SNAPSHOT_DAY], "seed")
    return wh.read(BALANCE_MART)


def _rolled(t: SimpleNamespace, start: dt.date, end: dt.date, compat: bool = False) -> tuple[DataFrame, DataFrame]:
    seed = balances.opening_balance(t.snapshot, t.rates, start - dt.timedelta(days=1))
    compute = turnover.account_turnover_compat if compat else turnover.account_turnover
    return seed, compute(t.postings, t.accounts, t.rates, start, end)


def _balance_job(spark: SparkSession, source_dir: str, compat: bool) -> DataFrame:
    t = inputs(spark, source_dir)
    start, end = MARTS_START, _last_oper_date(t)
    seed, turn = _rolled(t, start, end, compat)
    wh = Warehouse.fresh(spark, "balance_range_compat" if compat else "balance_range")
    mart_plan.write_turnover_days(wh, turn, _range_days(start, end))
    rolled = balances.balance_range(seed, wh.read(TURNOVER_MART), t.accounts, start, end)
    mart_plan.write_balance_days(wh, rolled, _range_days(start, end))
    return wh.read(BALANCE_MART)


def balance_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily balances from 2018-01-01 to the last posting day, stored in the balance mart."""
    return _balance_job(spark, source_dir, compat=False)


def balance_range_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily balances rolled on the compat turnover, stored in the balance mart."""
    return _balance_job(spark, source_dir, compat=True)


def balance_step(spark: SparkSession, source_dir: str, day: dt.date = MARTS_START) -> DataFrame:
    """One roll-forward day (2018-01-01) from the previous day's balances, stored in the balance mart."""
    t = inputs(spark, source_dir)
    seed = balances.opening_balance(t.snapshot, t.rates, SNAPSHOT_DAY)
    turn = turnover.account_turnover(t.postings, t.accounts, t.rates, MARTS_START, day)
    previous = seed
    if day > MARTS_START:
        previous = balances.balance_range(seed, turn, t.accounts, MARTS_START, day - dt.timedelta(days=1)).where(
            F.col("on_date") == F.lit(day - dt.timedelta(days=1)))
    wh = Warehouse.fresh(spark, "balance_step")
    mart_plan.write_balance_days(wh, balances.balance_step(previous, turn, t.accounts, day), [day])
    return wh.read(BALANCE_MART)


def account_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account and day: opening, debit, credit and closing amounts in account currency."""
    t = inputs(spark, source_dir)
    start, end = MARTS_START, _last_oper_date(t)
    seed, turn = _rolled(t, start, end)
    return balances.account_statement(seed, turn, t.accounts, start, end)


def statement_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account statements as one text file per department; returns the manifest of the files."""
    wh = Warehouse.fresh(spark, "statement_files")
    statement = account_statement(spark, source_dir)
    return statements.write_statement_files(wh, statement, Extracts(spark, source_dir).rd_account).drop("file_name")


def month_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover and balance marts for January 2018; returns the balance mart with its seed day."""
    t = inputs(spark, source_dir)
    wh = Warehouse.fresh(spark, "month_marts")
    return mart_plan.month_marts(wh, t.postings, t.snapshot, t.accounts, t.rates, dt.date(2018, 1, 1),
                                 dt.date(2018, 1, 31))


def mart_run_log(spark: SparkSession, source_dir: str, start: dt.date = MARTS_START,
                 end: dt.date = dt.date(2018, 4, 30)) -> DataFrame:
    """Fills both marts for a range that may outlast the postings; returns the rows of each computed day."""
    t = inputs(spark, source_dir)
    wh = Warehouse.fresh(spark, "mart_run_log")
    mart_plan.month_marts(wh, t.postings, t.snapshot, t.accounts, t.rates, start, end)
    return mart_plan.mart_run_log(wh)


# ---- Form 101 -------------------------------------------------------------------


def _marts_for_report(spark: SparkSession, t: SimpleNamespace, to_date: dt.date, name: str,
                      compat: bool = False, turnover_end: dt.date | None = None) -> Warehouse:
    """A warehouse holding the turnover mart and the balance mart (seed included) up to ``to_date``."""
    wh = Warehouse.fresh(spark, name)
    end = max(to_date, turnover_end or to_date)
    seed, turn = _rolled(t, MARTS_START, end, compat)
    mart_plan.write_turnover_days(wh, turn, _range_days(MARTS_START, end))
    mart_plan.write_balance_days(wh, seed, [SNAPSHOT_DAY], "seed")
    rolled = balances.balance_range(seed, wh.read(TURNOVER_MART), t.accounts, MARTS_START, to_date)
    mart_plan.write_balance_days(wh, rolled, _range_days(MARTS_START, to_date))
    return wh


def form_101(spark: SparkSession, source_dir: str, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Form 101 for the report date, from marts filled for 2018-01-01 onwards; stored in the report table."""
    t = inputs(spark, source_dir)
    _, to_date = report_period(report_date)
    wh = _marts_for_report(spark, t, to_date, "form_101")
    rep = report.form_101(t.accounts, t.directory, wh.read(BALANCE_MART), wh.read(TURNOVER_MART), report_date)
    return reporting.write_report(wh, rep, report_date)


def form_101_compat(spark: SparkSession, source_dir: str, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Form 101 with the legacy directory join, repeated turnover rows and dropped lines."""
    t = inputs(spark, source_dir)
    _, to_date = report_period(report_date)
    wh = _marts_for_report(spark, t, to_date, "form_101_compat", compat=True, turnover_end=_last_oper_date(t))
    rep = report.form_101_compat(t.accounts, t.directory, wh.read(BALANCE_MART), wh.read(TURNOVER_MART), report_date)
    return reporting.write_report(wh, rep, report_date, "form_101_compat")


def ledger_coverage(spark: SparkSession, source_dir: str, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Report size beside ledger prefixes in use and in the directory; also logged to the audit table."""
    t = inputs(spark, source_dir)
    from_date, to_date = report_period(report_date)
    stored = form_101(spark, source_dir, report_date)
    cov = report.ledger_coverage(stored, t.accounts, t.directory, from_date, to_date)
    row = cov.first()
    wh = Warehouse.fresh(spark, "ledger_coverage")
    wh.audit("ledger_coverage", "counts", f"rows {row['report_rows']}, prefixes {row['used_prefixes']}, "
                                          f"directory {row['directory_ledgers']}")
    return spark.createDataFrame([tuple(row)], cov.schema)


def _export(spark: SparkSession, source_dir: str, report_date: dt.date) -> tuple[Warehouse, DataFrame, str]:
    stored = form_101(spark, source_dir, report_date)
    wh = Warehouse.fresh(spark, "form_101_export")
    path = f"{wh.root}/export/f101_{report_date.isoformat()}.csv"
    reporting.export_report(wh, stored, path)
    return wh, stored, path


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """An exported file's data lines split on ';', named by its header line; every field as text."""
    lines = spark.read.text(path)
    header = ";".join(FORM_101.columns)
    fields = F.split(F.col("value"), ";", -1)
    return lines.where(F.col("value") != F.lit(header)).select(
        *[fields[i].alias(c) for i, c in enumerate(FORM_101.columns)]
    )


def form_101_export(spark: SparkSession, source_dir: str, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Export Form 101 to one ';'-separated file; returns the file's data lines as text fields."""
    _, _, path = _export(spark, source_dir, report_date)
    return read_export_lines(spark, path)


def form_101_import(spark: SparkSession, source_dir: str, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Import the exported Form 101 file into a new copy table; returns the copy."""
    wh, _, path = _export(spark, source_dir, report_date)
    reporting.import_report(wh, path)
    return wh.read(FORM_101_COPY)


def report_roundtrip(spark: SparkSession, source_dir: str, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Export Form 101 and import it into a fresh copy table; the copy equals the report."""
    stored = form_101(spark, source_dir, report_date)
    wh = Warehouse.fresh(spark, "report_roundtrip")
    return reporting.report_roundtrip(wh, stored, f"{wh.root}/export/f101_{report_date.isoformat()}.csv")


def monthly_close(spark: SparkSession, source_dir: str, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Month-end run from the extracts to the exported report; returns the stored report rows."""
    wh = Warehouse.fresh(spark, "monthly_close")
    return reporting.monthly_close(spark, source_dir, wh, report_date,
                                   f"{wh.root}/export/f101_{report_date.isoformat()}.csv", MARTS_START)


def form_101_series(spark: SparkSession, source_dir: str,
                    report_dates: tuple[dt.date, ...] = (dt.date(2018, 2, 1), dt.date(2018, 3, 1), dt.date(2018, 4, 1))
                    ) -> DataFrame:
    """Form 101 for consecutive report dates over one set of marts; returns every stored period."""
    t = inputs(spark, source_dir)
    last = _last_oper_date(t)
    wh = _marts_for_report(spark, t, max(last, max(report_period(r)[1] for r in report_dates)), "form_101_series",
                           turnover_end=last)
    for rd in report_dates:
        rep = report.form_101(t.accounts, t.directory, wh.read(BALANCE_MART), wh.read(TURNOVER_MART), rd)
        reporting.write_report(wh, rep, rd, "form_101_series")
    return wh.read(FORM_101)


def form_101_comparison(spark: SparkSession, source_dir: str, earlier: dt.date = dt.date(2018, 2, 1),
                        later: dt.date = dt.date(2018, 3, 1)) -> DataFrame:
    """How each ledger account's Form 101 amounts changed from one report date to a later one."""
    t = inputs(spark, source_dir)
    last = max(report_period(d)[1] for d in (earlier, later))
    wh = _marts_for_report(spark, t, last, "form_101_comparison")
    first, second = (report.form_101(t.accounts, t.directory, wh.read(BALANCE_MART), wh.read(TURNOVER_MART), d)
                     for d in (earlier, later))
    return report.form_101_difference(first, second)


def form_101_summary(spark: SparkSession, source_dir: str, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Form 101 summed up by first-order account, section, chapter and whole report."""
    stored = form_101(spark, source_dir, report_date)
    return report.form_101_summary(stored, inputs(spark, source_dir).directory, report_date)


# ---- controls and reports over the marts -------------------------------------------


def turnover_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posted daily totals against the turnover mart's totals."""
    t = inputs(spark, source_dir)
    start, end = turnover.date_bounds(t.postings, "oper_date")
    return controls.turnover_reconciliation(t.postings, turnover.account_turnover(t.postings, t.accounts, t.rates, start, end))


def balance_roll_check(spark: SparkSession, source_dir: str, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Accounts covering the report period whose closing is not opening plus signed turnover."""
    t = inputs(spark, source_dir)
    from_date, to_date = report_period(report_date)
    seed, turn = _rolled(t, MARTS_START, to_date)
    rolled = balances.balance_range(seed, turn, t.accounts, MARTS_START, to_date)
    bal = rolled.unionByName(seed.select(*balances.BALANCE_COLUMNS))
    covering = t.accounts.where(
        (F.col("data_actual_date") <= F.lit(from_date)) & (F.col("data_actual_end_date") >= F.lit(to_date))
    )
    return controls.balance_roll_check(covering, bal, turn, from_date, to_date)


def orphan_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts named by postings or the snapshot without any account version."""
    t = inputs(spark, source_dir)
    return controls.orphan_accounts(t.postings, t.raw.ft_balance_f, t.accounts)


def default_rate_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover rows converted at the default rate 1 although not known to be roubles."""
    t = inputs(spark, source_dir)
    return controls.default_rate_conversions(turnover.turnover_with_rates(t.postings, t.accounts, t.rates))


def rate_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of days without a usable rate per foreign currency, first quarter of 2018."""
    t = inputs(spark, source_dir)
    return controls.rate_coverage_gaps(t.currencies, t.rates, RATES_START, RATES_END)


def duplicate_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identical postings occurring more than once."""
    return controls.duplicate_postings(inputs(spark, source_dir).postings)


def likely_double_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings between the same accounts that come again within days with a slightly different amount."""
    return controls.likely_double_entries(inputs(spark, source_dir).postings)


def circular_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rings of accounts that money went round within days."""
    ensure_checkpoint_dir(spark)
    t = inputs(spark, source_dir)
    return circles.circular_payments(turnover.valued_postings(t.postings, t.accounts, t.rates, ["debet"]))


def negative_balance_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of days on which an account's balance was below zero."""
    t = inputs(spark, source_dir)
    end = _last_oper_date(t)
    seed, turn = _rolled(t, MARTS_START, end)
    return controls.negative_balance_spells(balances.balance_range(seed, turn, t.accounts, MARTS_START, end))


def late_postings_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per posting day: late arrivals and the largest delay."""
    return controls.late_postings_by_day(Extracts(spark, source_dir).ft_posting_f)


def top_turnover_accounts(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ten accounts with the largest rouble turnover per day."""
    t = inputs(spark, source_dir)
    return analytics.top_turnover_accounts(turnover.account_turnover(t.postings, t.accounts, t.rates), k)


def ledger_turnover_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly rouble turnover between each debited and each credited ledger account."""
    t = inputs(spark, source_dir)
    return turnover.ledger_turnover_matrix(t.postings, t.accounts, t.rates)


def _balances_with(t: SimpleNamespace, end: dt.date, carry: list[str]) -> DataFrame:
    """Daily balances up to ``end`` with columns of the account version in force."""
    seed, turn = _rolled(t, MARTS_START, end)
    return balances.roll_balances(seed, turn, t.accounts, MARTS_START, end, carry=carry)


def ledger_daily_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily rouble balances per ledger prefix, local and foreign-currency accounts apart."""
    t = inputs(spark, source_dir)
    return analytics.ledger_daily_balances(_balances_with(t, _last_oper_date(t), ["account_number", "currency_code"]))


def currency_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily open position per currency code, in the currency and in roubles."""
    t = inputs(spark, source_dir)
    return analytics.currency_positions(_balances_with(t, _last_oper_date(t), ["currency_code"]))


def currency_revaluation(spark: SparkSession, source_dir: str, on_date: dt.date = dt.date(2018, 3, 31)) -> DataFrame:
    """Gain or loss of each foreign-currency balance when valued at the closing day's rate."""
    t = inputs(spark, source_dir)
    return balances.revalued(_balances_with(t, on_date, ["currency_rk", "currency_code"]), t.rates, on_date)


def balance_history_backfill(
    spark: SparkSession, source_dir: str, start: dt.date = MARTS_START, end: dt.date = dt.date(2018, 1, 31),
    snapshot_date: dt.date = dt.date(2018, 2, 28),
) -> DataFrame:
    """Balance mart of a past month, rebuilt from a later snapshot by rolling backwards through the turnover."""
    t = inputs(spark, source_dir)
    snapshot = balances.opening_balance(cleaning.stored_balance_snapshot(t.raw.ft_balance_next_f), t.rates, snapshot_date)
    turn = turnover.account_turnover(t.postings, t.accounts, t.rates, start, snapshot_date)
    wh = Warehouse.fresh(spark, "balance_history_backfill")
    rolled = balances.balances_back(snapshot, turn, t.accounts, start, end, snapshot_date)
    mart_plan.write_balance_days(wh, rolled, _range_days(start, end), "backfill")
    return wh.read(BALANCE_MART)


def approx_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct moving accounts per month and ledger prefix."""
    t = inputs(spark, source_dir)
    return analytics.approx_active_accounts(t.postings, t.accounts)


def rolling_active_accounts(
    spark: SparkSession, source_dir: str, start: dt.date = MARTS_START, end: dt.date = dt.date(2018, 3, 31),
    window_days: tuple[int, ...] = (7, 30, 90),
) -> DataFrame:
    """Estimated distinct accounts in the days up to each day. Stores a sketch per day, from which other periods can be answered too."""
    wh = Warehouse.fresh(spark, "rolling_active_accounts")
    wh.replace(ACCOUNT_SKETCHES, analytics.daily_account_sketches(inputs(spark, source_dir).postings))
    return analytics.rolling_active_accounts(wh.read(ACCOUNT_SKETCHES), start, end, window_days)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 99th percentile of debit amounts per month and ledger prefix."""
    t = inputs(spark, source_dir)
    return analytics.approx_amount_quantiles(t.postings, t.accounts)


def sample_postings(spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible sample of about one posting in a hundred."""
    scan = spark.read.parquet(extract_path(source_dir, "ft_posting_f", spark))
    drawn = analytics.sample_postings(scan, fraction, seed)
    return cleaning.stored_postings(bind_by_name(drawn, schemas.EXTRACTS["ft_posting_f"]))


# ---- second data set ----------------------------------------------------------------


def _second(spark: SparkSession, source_dir: str) -> Extracts:
    return Extracts(spark, source_dir)


def repair_opening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance chain with each opening amount set to the previous closing amount."""
    return repair.repair_opening(_second(spark, source_dir).account_balance)


def repair_closing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance chain with each closing amount set to the next opening amount."""
    return repair.repair_closing(_second(spark, source_dir).account_balance)


def balance_chain_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balance rows whose opening differs from the previous closing."""
    return repair.balance_chain_breaks(_second(spark, source_dir).account_balance)


def apply_balance_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores the balance chain, then rewrites it with the opening-amount repair, staged."""
    from ledgerspark.plans.repair import apply_balance_repair as apply

    wh = Warehouse.fresh(spark, "apply_balance_repair")
    wh.replace(ACCOUNT_BALANCE, _second(spark, source_dir).account_balance)
    return apply(wh)


def account_balance_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the account balance mart (truncate and reload)."""
    ex = _second(spark, source_dir)
    wh = Warehouse.fresh(spark, "account_balance_mart")
    wh.replace(ACCOUNT_BALANCE_MART, marts.account_balance_mart(ex.rd_account, ex.account_balance, ex.dict_currency))
    return wh.read(ACCOUNT_BALANCE_MART)


def loan_holiday_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the loan holiday mart (truncate and reload)."""
    ex = _second(spark, source_dir)
    wh = Warehouse.fresh(spark, "loan_holiday_mart")
    wh.replace(LOAN_HOLIDAY_MART, marts.loan_holiday_mart(ex.deal_info, ex.loan_holiday, ex.product))
    return wh.read(LOAN_HOLIDAY_MART)


def holiday_terms_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the mart of loan holidays with the terms in force when they took effect (truncate and reload)."""
    ex = _second(spark, source_dir)
    wh = Warehouse.fresh(spark, "holiday_terms_mart")
    wh.replace(HOLIDAY_TERMS_MART, marts.holiday_terms_mart(ex.loan_holiday, ex.deal_info, ex.product))
    return wh.read(HOLIDAY_TERMS_MART)


def department_daily_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily balance totals per department and currency name from the account balance mart."""
    ex = _second(spark, source_dir)
    return marts.department_daily_balances(marts.account_balance_mart(ex.rd_account, ex.account_balance, ex.dict_currency))


def holiday_portfolio_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holidays per product, type and start month, from the loan holiday mart."""
    ex = _second(spark, source_dir)
    return marts.holiday_portfolio_by_product(marts.loan_holiday_mart(ex.deal_info, ex.loan_holiday, ex.product))


def holidays_without_deal_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan holidays no deal version matches, which never reach the mart."""
    ex = _second(spark, source_dir)
    return marts.holidays_without_deal_version(ex.loan_holiday, ex.deal_info)


def holiday_exposure_by_day(
    spark: SparkSession, source_dir: str, start: dt.date = dt.date(2020, 3, 1), end: dt.date = dt.date(2023, 12, 31),
) -> DataFrame:
    """Daily number and total of the deals on a payment holiday, by product."""
    ex = _second(spark, source_dir)
    return marts.holiday_exposure_by_day(ex.loan_holiday, ex.deal_info, start, end)


def connected_borrower_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients linked through shared accounts, with the deals and total sum of their group."""
    ensure_checkpoint_dir(spark)
    return exposure.connected_borrower_exposure(_second(spark, source_dir).deal_info)


def currency_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency codes with several dictionary rows, and the accounts they multiply."""
    ex = _second(spark, source_dir)
    return marts.currency_name_conflicts(ex.dict_currency, ex.rd_account)


MODEL_INFO = TableSpec("models", "holiday_early_finish", schemas._struct(
    ("model_path", schemas.STR), ("training_rows", schemas.KEY), ("trained_at", schemas.STR)))


def holiday_early_finish_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn early finishes from the holidays of even deal_rk, store the model, score those of odd deal_rk."""
    from ledgerspark.operators import scoring

    ex = _second(spark, source_dir)
    features = scoring.holiday_features(ex.loan_holiday, ex.deal_info)
    even = F.col("deal_rk") % 2 == 0
    training = features.where(even & F.col("label").isNotNull())
    model = scoring.train_early_finish(training)
    wh = Warehouse.fresh(spark, "holiday_early_finish_model")
    model_path = f"{wh.root}/models/holiday_early_finish/{wh.run_id}"
    model.write().save(model_path)
    rows = training.count()
    wh.replace(MODEL_INFO, spark.createDataFrame([(model_path, rows, dt.datetime.now().isoformat())], MODEL_INFO.schema))
    return scoring.score_early_finish(model, features.where(~even))


FORECAST_DATES = tuple(dt.date(year, month, 1) for year in (2021, 2022) for month in range(1, 13))


def holiday_early_end_forecast(spark: SparkSession, source_dir: str, dates: tuple[dt.date, ...] = FORECAST_DATES) -> DataFrame:
    """Running loan holidays at each month's start with the chance of an early end, learned from what was recorded by then."""
    from ledgerspark.operators import forecast

    return forecast.early_end_forecast(Extracts(spark, source_dir).loan_holiday_log, dates)
