"""Keyed tables in buckets: an upsert rewrites only what it touches, and a failed one changes nothing. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.plans import load
from ledgerspark.sources.schemas import ACCOUNTS, BALANCE_SNAPSHOT, TURNOVER_MART
from ledgerspark.sources.warehouse import Warehouse

DAY = dt.date(2018, 1, 1)
END = dt.date(2050, 12, 31)


@pytest.fixture
def accounts(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    rows = [(DAY, END, n, f"4070{n:016d}", "А", 1, "643") for n in range(500)]
    wh.replace(ACCOUNTS, spark.createDataFrame(rows, ACCOUNTS.schema))
    return wh


def files(wh, spec):
    return set(wh.read(spec).inputFiles())


def test_other_buckets_keep_their_files(spark, accounts):
    before, rows = files(accounts, ACCOUNTS), accounts.read(ACCOUNTS).count()
    batch = spark.createDataFrame([(DAY, 7, None), (DAY, 1000, "П")], "data_actual_date date, account_rk long, char_type string")
    accounts.upsert(ACCOUNTS, batch)
    accounts.upsert(ACCOUNTS, batch)
    after = files(accounts, ACCOUNTS)
    assert len(before - after) <= 2 and len(before & after) >= ACCOUNTS.buckets - 2
    found = {r.account_rk: r for r in accounts.read(ACCOUNTS).collect()}
    assert len(found) == rows + 1 and found[7].char_type is None and found[7].account_number == f"4070{7:016d}"
    assert found[1000].char_type == "П" and found[1000].account_number is None
    assert all(r.char_type == "А" for n, r in found.items() if n not in (7, 1000))


def test_failed_upsert_leaves_the_table(spark, accounts):
    before = sorted(accounts.read(ACCOUNTS).collect())
    bad = spark.range(3, 9).select(F.lit(DAY).alias("data_actual_date"), F.col("id").alias("account_rk"),
                                   F.when(F.col("id") == 8, F.raise_error("made-up failure").cast("string")).otherwise("П").alias("char_type"))
    with pytest.raises(Exception, match="made-up failure"):
        accounts.upsert(ACCOUNTS, bad)
    assert sorted(accounts.read(ACCOUNTS).collect()) == before
    with pytest.raises(ValueError, match="no columns"):
        accounts.upsert(ACCOUNTS, bad.withColumn("colour", F.lit("red")))


def test_replace_after_upsert_and_empty_table(spark, accounts):
    accounts.upsert(ACCOUNTS, accounts.read(ACCOUNTS).limit(3))
    accounts.replace(ACCOUNTS, accounts.read(ACCOUNTS).where("account_rk < 2"))
    assert accounts.read(ACCOUNTS).count() == 2
    accounts.ensure(BALANCE_SNAPSHOT)
    assert accounts.read(BALANCE_SNAPSHOT).count() == 0
    assert load.upsert(accounts, BALANCE_SNAPSHOT, spark.createDataFrame([(DAY, 1, 1, None)], BALANCE_SNAPSHOT.schema)) == 1


def test_corrections_with_some_columns(spark, accounts, tmp_path):
    lines = ["CHAR_TYPE;Account_RK;data_actual_date", "П;1;2018-01-01", "А;2;2018-01-01", "П;2;2018-01-01", "П;3", "П;4;2018-01-01;x", "П;5;soon",
             ";6;2018-01-01", "ПП;7;2018-01-01", "П;9999;2018-01-01"]
    (tmp_path / "corrections.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    assert load.load_corrections(accounts, ACCOUNTS, str(tmp_path / "corrections.csv")) == 6
    after = sorted(accounts.read(ACCOUNTS).collect())
    assert {r.account_rk for r in after if r.char_type == "П"} == {1, 2} and len(after) == 500
    reasons = {r.reason: r.fields for r in accounts.read(load.REJECTED_LINES).collect()}
    assert len(reasons) == 5 and reasons["not 3 fields"] in ("П;3", "П;4;2018-01-01;x")
    load.load_corrections(accounts, ACCOUNTS, str(tmp_path / "corrections.csv"))
    assert sorted(accounts.read(ACCOUNTS).collect()) == after


def test_append_to_a_partitioned_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    row = spark.createDataFrame([(DAY, 1, None, None, None, None)], TURNOVER_MART.schema)
    assert [wh.append(TURNOVER_MART, row), wh.append(TURNOVER_MART, row)] == [1, 1]
    wh.replace_slices(TURNOVER_MART, row.where("false"), [DAY])
    assert wh.read(TURNOVER_MART).count() == 0
