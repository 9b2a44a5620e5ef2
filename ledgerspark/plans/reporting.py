"""Form 101 jobs: fill a period, export it, import a copy, and the month-end run.

The report table is sliced by period (from_date, to_date); filling a period
replaces exactly that slice. Export writes one semicolon-separated UTF-8 file;
import validates the whole file before appending it to the copy table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions.temporal import report_period
from ledgerspark.operators.report import form_101, ledger_coverage
from ledgerspark.plans.load import load_detail_layer
from ledgerspark.plans.marts import month_marts, stored_balances, stored_turnover
from ledgerspark.sources import csvfiles
from ledgerspark.sources.schemas import (
    ACCOUNTS,
    BALANCE_SNAPSHOT,
    EXCHANGE_RATES,
    FORM_101,
    FORM_101_COPY,
    FORM_101_REISSUED,
    LEDGER_DIRECTORY,
    POSTINGS,
    TableSpec,
)
from ledgerspark.sources.warehouse import Warehouse


def write_report(wh: Warehouse, report: DataFrame, report_date: dt.date, job: str = "form_101") -> DataFrame:
    """Replace the report's period slice and log its size; returns the stored rows of the period."""
    from_date, to_date = report_period(report_date)
    result = wh.replace_slices(FORM_101, report, [(from_date, to_date)])
    stored = stored_period(wh, from_date, to_date)
    ledgers = stored.select("ledger_account").distinct().count()
    wh.audit(job, "end", f"period {from_date}..{to_date}: {result['rows']} rows, {ledgers} ledger accounts",
             result["rows"])
    return stored


def stored_period(wh: Warehouse, from_date: dt.date, to_date: dt.date) -> DataFrame:
    return wh.read(FORM_101).where((F.col("from_date") == F.lit(from_date)) & (F.col("to_date") == F.lit(to_date)))


def fill_form_101(wh: Warehouse, report_date: dt.date) -> DataFrame:
    """Compute Form 101 from the stored detail tables and marts and store it."""
    report = form_101(wh.read(ACCOUNTS), wh.read(LEDGER_DIRECTORY), stored_balances(wh), stored_turnover(wh),
                      report_date)
    return write_report(wh, report, report_date)


def reissue_reports(wh: Warehouse, accounts: DataFrame, directory: DataFrame, report_dates: Sequence[dt.date]) -> DataFrame:
    """Recompute published periods from the current marts and store those that changed.

    Returns the new version of each changed line. They are kept in a table of their own, by issue, since the report table then
    holds the corrected lines. A period without changes is not rewritten. A report has a few hundred lines, which are kept while
    they are compared and stored, so the marts are read once for each period.
    """
    issue = uuid.uuid4().hex[:12]
    wh.ensure(FORM_101_REISSUED)
    for report_date in report_dates:
        published = stored_period(wh, *report_period(report_date)).select(*FORM_101.columns)
        current = form_101(accounts, directory, stored_balances(wh), stored_turnover(wh), report_date).select(*FORM_101.columns).persist()
        changed = wh.append(FORM_101_REISSUED, current.exceptAll(published).withColumn("issue", F.lit(issue)))
        if changed or not published.exceptAll(current).isEmpty():
            write_report(wh, current, report_date, "reissue")
        current.unpersist()
        wh.audit("reissue", "changed", str(report_date), changed)
    return wh.read(FORM_101_REISSUED).where(F.col("issue") == issue).select(*FORM_101.columns)


def export_report(wh: Warehouse, report: DataFrame, path: str) -> str:
    """Write report rows to one ';'-separated UTF-8 file with a header and CRLF line ends."""
    wh.audit("export_f101", "start", path)
    csvfiles.write_single_csv(report.select(*FORM_101.columns), path)
    wh.audit("export_f101", "end", path)
    return path


def import_report(wh: Warehouse, path: str, target: TableSpec = FORM_101_COPY) -> int:
    """Append an exported report file to a copy table (created empty when missing), fields by position.

    The whole file is validated first: if any field fails to parse, nothing is written.
    """
    wh.audit("import_f101", "start", path)
    rows = csvfiles.read_positional(wh.spark, path, target.schema, sep=";")
    wh.ensure(target)
    n = wh.append(target, rows)
    wh.audit("import_f101", "end", f"{path}: {n} rows appended", n)
    return n


def report_roundtrip(wh: Warehouse, report: DataFrame, path: str) -> DataFrame:
    """Export report rows, import the file into the copy table, and return the copy."""
    export_report(wh, report, path)
    import_report(wh, path)
    return wh.read(FORM_101_COPY)


def monthly_close(spark: SparkSession, source_dir: str, wh: Warehouse, report_date: dt.date,
                  export_path: str, marts_start: dt.date = dt.date(2018, 1, 1)) -> DataFrame:
    """Month-end run: load the extracts, fill the marts, compute and store Form 101, log coverage, export.

    Every stage replaces only what it computes, so after a failed stage the
    earlier tables stay intact and a rerun completes the run.
    """
    from_date, to_date = report_period(report_date)
    wh.audit("monthly_close", "start", str(report_date))
    load_detail_layer(spark, source_dir, wh)
    wh.audit("monthly_close", "loaded")
    month_marts(wh, wh.read(POSTINGS), wh.read(BALANCE_SNAPSHOT), wh.read(ACCOUNTS), wh.read(EXCHANGE_RATES),
                marts_start, to_date)
    wh.audit("monthly_close", "marts")
    stored = fill_form_101(wh, report_date)
    coverage = ledger_coverage(stored, wh.read(ACCOUNTS), wh.read(LEDGER_DIRECTORY), from_date, to_date).first()
    wh.audit("monthly_close", "coverage",
             f"rows {coverage['report_rows']}, prefixes in use {coverage['used_prefixes']}, "
             f"directory ledgers {coverage['directory_ledgers']}")
    export_report(wh, stored, export_path)
    wh.audit("monthly_close", "end", export_path)
    return stored_period(wh, from_date, to_date)
