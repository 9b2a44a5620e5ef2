"""Text extracts lose no value, marts catch up after a gap, and reports compare by ledger account."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.operators.report import AMOUNTS
from ledgerspark.plans import marts
from ledgerspark.sources.csvfiles import as_text, read_delimited_by_header, read_with_reasons
from ledgerspark.sources.extracts import read_extract
from ledgerspark.sources.schemas import EXTRACTS
from ledgerspark.sources.warehouse import Warehouse


def test_postings_and_snapshot_without_load_columns(spark, tmp_path):
    """Made-up rows: day-first dates, a quoted field that ends in a backslash, lines kept in their order."""
    (tmp_path / "ft_posting_f.csv").write_text("OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT\n31.01.2018;1;2;3.5;\n")
    row = read_extract(spark, str(tmp_path), "ft_posting_f").first()
    assert tuple(row) == (dt.date(2018, 1, 31), 1, 2, 3.5, None, None)
    (tmp_path / "ft_balance_f.csv").write_text("on_date;account_rk;currency_rk;balance_out\n" + "".join(f"2017-12-31;7;1;{n}\n" for n in range(500)))
    rows = read_extract(spark, str(tmp_path), "ft_balance_f").orderBy("line_no").collect()
    assert [r.balance_out for r in rows] == list(range(500))
    (tmp_path / "md_currency_d.csv").write_text('currency_rk;data_actual_date;data_actual_end_date;currency_code;code_iso_char\n1;2018-01-01;;"a\\";"b""c"\n')
    row = read_extract(spark, str(tmp_path), "md_currency_d").first()
    assert (row.currency_code, row.code_iso_char) == ("a\\", 'b"c')


def test_lines_are_ordered_over_part_files(spark, tmp_path):
    """Bad rows are made up: each part file ends with one that is no amount."""
    folder = tmp_path / "ft_balance_f.csv"
    folder.mkdir()
    for part in range(3):
        lines = "".join(f"2017-12-31;7;1;{100 * part + n}\n" for n in range(100)) + "2017-12-31;8;1;x\n"
        (folder / f"part-{part}.csv").write_text("on_date;account_rk;currency_rk;balance_out\n" + lines)
    rows = read_with_reasons(spark, str(folder), EXTRACTS["ft_balance_f"], ["account_rk"]).orderBy("line_no").collect()
    assert [r.balance_out for r in rows if r.reason is None] == list(range(300))
    assert [r.reason for r in rows if r.account_rk == 8] == ["balance_out holds no double"] * 3


@pytest.mark.parametrize("field", ["2018/01/05;7;1;3", "2018-01-05;7;1;x"])
def test_unreadable_value_is_reported(spark, tmp_path, field):
    (tmp_path / "b.csv").write_text(f"on_date;account_rk;currency_rk;balance_out\n{field}\n")
    frame = read_delimited_by_header(spark, str(tmp_path / "b.csv"), EXTRACTS["ft_balance_f"])
    with pytest.raises(Exception, match="holds no"):
        frame.collect()


def test_small_amounts_are_exported_in_plain_notation(spark):
    frame = spark.sql("SELECT explode(array(0, 0.00000012, -0.5, 12.25, NULL)) AS x").select(F.col("x").cast("decimal(23,8)"))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        found = [r.x for r in as_text(frame).collect()]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert found == ["0.00000000", "0.00000012", "-0.50000000", "12.25000000", None]


def test_rerun_fills_days_that_the_mart_lacks(spark, sf_small):
    t, start, end = jobs.inputs(spark, sf_small), dt.date(2018, 1, 1), dt.date(2018, 1, 12)
    whole, short = Warehouse.fresh(spark, "whole"), Warehouse.fresh(spark, "short")
    marts.month_marts(whole, t.postings, t.snapshot, t.accounts, t.rates, start, end)
    marts.month_marts(short, t.postings, t.snapshot, t.accounts, t.rates, start, dt.date(2018, 1, 5))
    marts.recompute_from(short, t.postings, t.snapshot, t.accounts, t.rates, [dt.date(2018, 1, 10)], start, end)
    expected, found = marts.stored_balances(whole), marts.stored_balances(short)
    assert found.count() == expected.count() and expected.exceptAll(found).isEmpty()


def test_days_without_rows_are_logged(spark, sf_small):
    t, wh = jobs.inputs(spark, sf_small), Warehouse.fresh(spark, "logged")
    far = [dt.date(2018, 1, 3), dt.date(2019, 1, 1)]
    marts.replace_turnover_days(wh, t.postings, t.accounts, t.rates, far)
    logged = {r.message[-10:]: r.rows for r in wh.audit_log().where("event = 'rows'").collect()}
    assert logged["2018-01-03"] > 0 and logged["2019-01-01"] == 0


def test_comparison_of_reports(spark, sf_small):
    forward = {r.ledger_account: r for r in jobs.form_101_comparison(spark, sf_small).collect()}
    first = {r.ledger_account: r for r in jobs.form_101(spark, sf_small, dt.date(2018, 2, 1)).collect()}
    second = {r.ledger_account: r for r in jobs.form_101(spark, sf_small, dt.date(2018, 3, 1)).collect()}
    assert forward.keys() == first.keys() | second.keys()
    for account, row in forward.items():
        assert row.present_in == ("both" if account in first and account in second else "earlier" if account in first else "later")
        for a in AMOUNTS:
            assert row[f"{a}_diff"] == (second[account][a] if account in second else 0) - (first[account][a] if account in first else 0)
