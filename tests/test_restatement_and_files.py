"""Restated exchange rates, statement files and the forecast of early ends, on small made-up rows and on the small tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark import jobs
from ledgerspark.operators import forecast
from ledgerspark.plans import marts, reporting
from ledgerspark.sources.csvfiles import in_line_ranges, write_file_per_value
from ledgerspark.sources.schemas import BALANCE_MART, EXCHANGE_RATES, EXTRACTS, TURNOVER_MART
from ledgerspark.sources.warehouse import Warehouse

START, END = dt.date(2018, 1, 1), dt.date(2018, 1, 12)


def _files(wh, spec, day):
    return {r[0] for r in wh.spark.read.parquet(f"{wh.path(spec)}/on_date={day}").select("_metadata.file_path").distinct().collect()}


@pytest.fixture(scope="module")
def filled(spark, sf_small):
    t = jobs.inputs(spark, sf_small)
    wh = Warehouse.fresh(spark, "restatement-test")
    wh.replace(EXCHANGE_RATES, t.rates)
    marts.month_marts(wh, t.postings, t.snapshot, t.accounts, t.rates, START, END)
    return wh, t


def test_corrected_rates_reach_both_marts_and_leave_earlier_days_alone(spark, filled):
    wh, t = filled
    from_day = F.col("data_actual_date") >= F.lit(dt.date(2018, 1, 6))
    fixed = wh.read(EXCHANGE_RATES).where(from_day).withColumn("reduced_cource", (F.col("reduced_cource") * 2).cast("decimal(14,8)"))
    before = {d: _files(wh, BALANCE_MART, d) for d in ("2017-12-31", "2018-01-05")}
    marts.restate_corrected_rates(wh, fixed, t.snapshot, t.accounts, START, END)
    assert before == {d: _files(wh, BALANCE_MART, d) for d in before}

    again = Warehouse.fresh(spark, "restatement-test-anew")
    marts.month_marts(again, t.postings, t.snapshot, t.accounts, wh.read(EXCHANGE_RATES), START, END)
    for spec in (TURNOVER_MART, BALANCE_MART):
        assert wh.read(spec).exceptAll(again.read(spec)).isEmpty() and again.read(spec).exceptAll(wh.read(spec)).isEmpty()

    written = {spec.name: _files(wh, spec, "2018-01-10") for spec in (TURNOVER_MART, BALANCE_MART)}
    marts.restate_corrected_rates(wh, fixed, t.snapshot, t.accounts, START, END)
    assert written == {spec.name: _files(wh, spec, "2018-01-10") for spec in (TURNOVER_MART, BALANCE_MART)}


def test_lines_of_a_large_file_are_sorted_by_several_tasks(spark, tmp_path):
    rows = spark.range(4000).select(F.floor(F.col("id") % 1000 / 999).alias("k"), F.xxhash64("id").alias("line"))
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, False)
    try:
        tasks = in_line_ranges(rows, "k", ["line"]).where("k = 0").groupBy(F.spark_partition_id().alias("task")).agg(F.min("line"), F.max("line")).orderBy("task").collect()
        write_file_per_value(rows, f"file://{tmp_path}/files", "k", ["line"])
    finally:
        spark.conf.unset(coalesce)
    bounds = [x for r in tasks for x in r[1:]]
    assert len(tasks) > 2 and bounds == sorted(bounds)
    found = {p.parent.name: p.read_bytes().decode().split("\r\n") for p in tmp_path.glob("files/*/*.csv")}
    expected = {f"k={k}": ["line", *[str(r.line) for r in rows.where(F.col("k") == k).orderBy("line").collect()], ""] for k in (0, 1)}
    assert found == expected and sorted(p.name for p in tmp_path.glob("files/*")) == ["_SUCCESS", "k=0", "k=1"]


def test_a_second_reissue_returns_only_its_own_lines(spark, sf_small, filled):
    t, date = filled[1], dt.date(2018, 2, 1)
    wh = Warehouse.fresh(spark, "reissue-test")
    half = t.postings.where(F.col("debet_account_rk") % 2 == 0)
    issued = []
    for postings in (half, t.postings, t.postings):
        marts.month_marts(wh, postings, t.snapshot, t.accounts, t.rates, START, dt.date(2018, 1, 31))
        issued.append(reporting.reissue_reports(wh, t.accounts, t.directory, [date]).collect())
    first, second, third = issued
    report = {r["ledger_account"]: r for r in reporting.stored_period(wh, START, dt.date(2018, 1, 31)).collect()}
    changed = {r["ledger_account"]: r for r in second}
    assert changed and len(changed) == len(second) and not third
    assert report == {**{r["ledger_account"]: r for r in first}, **changed}


def _register(spark, rows):
    return spark.createDataFrame(rows, EXTRACTS["loan_holiday_log"])


def test_forecast_learns_only_from_earlier_entries(spark):
    """Made-up register: holidays of type A usually end early, those of type B do not."""
    draw, rows = random.Random(5), []
    for deal in range(600):
        kind = "AB"[deal % 2]
        start = dt.date(2020, 1, 1) + dt.timedelta(days=draw.randrange(600))
        finish, early = start + dt.timedelta(days=180), draw.random() < (0.8 if kind == "A" else 0.1)
        end = start + dt.timedelta(days=draw.randrange(100, 179)) if early else finish
        granted = dt.datetime.combine(start, dt.time(9)) - dt.timedelta(days=2)
        terms = (kind, finish, 1, Decimal(1000))
        rows += [(deal, start, granted, *terms, None, None), (deal, start, dt.datetime.combine(end, dt.time(9)), *terms, end, early)]
    register, dates = _register(spark, rows), [dt.date(2021, 5, 1), dt.date(2021, 7, 1)]
    scored = {(r[0], r[1], r[2]): r[3] for r in forecast.early_end_forecast(register, dates).collect()}

    def runs(row, day):
        ended = next(r for r in rows if r[:2] == row[:2] and r[8] is not None)
        midnight = dt.datetime.combine(day, dt.time())
        return row[1] <= day <= row[4] and row[2] < midnight <= ended[2]

    assert set(scored) == {(d, r[0], r[1]) for d in dates for r in rows if r[8] is None and runs(r, d)}
    by_kind = [[p for (_, deal, _), p in scored.items() if deal % 2 == n] for n in (0, 1)]
    assert sum(by_kind[0]) / len(by_kind[0]) > 0.3 + sum(by_kind[1]) / len(by_kind[1])

    known = register.where(F.col("recorded_ts") < F.lit(dt.datetime(2021, 5, 1)))
    first = {(r[0], r[1], r[2]): r[3] for r in forecast.early_end_forecast(known, dates[:1]).collect()}
    assert first == pytest.approx({k: p for k, p in scored.items() if k[0] == dates[0]}, abs=1e-9)


def test_latest_entry_of_equal_times_and_forecast_without_examples(spark):
    day, noon = dt.date(2021, 1, 10), dt.datetime(2021, 1, 5, 12)
    finish = dt.date(2021, 4, 10)
    open_, ended = (None, finish, None, None, None, None), (None, finish, None, None, day, True)
    rows = [(1, day, noon, *open_), (2, day, noon, *open_), (2, day, noon, *ended)]  # made up: both recorded at one moment
    found = forecast.early_end_forecast(_register(spark, rows), [dt.date(2021, 2, 1)]).collect()
    assert [(r["deal_rk"], r["p_early"]) for r in found] == [(1, 0.5)]
    assert forecast.early_end_forecast(_register(spark, []), [dt.date(2021, 2, 1)]).isEmpty()
