"""Account versions: validity on a day, coverage of a period, and the version in force per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.ledger import is_local_currency, ledger_prefix, ledger_text
from ledgerspark.functions.temporal import covers_period, valid_on


def accounts_valid_on(accounts: DataFrame, day: dt.date) -> DataFrame:
    """Versions with data_actual_date <= day <= data_actual_end_date (several per account if they overlap)."""
    return accounts.where(valid_on("data_actual_date", "data_actual_end_date", day)).select(
        "account_rk", "data_actual_date", "char_type", "currency_rk"
    )


def accounts_covering_period(accounts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Versions valid on every day of [start, end], with their ledger prefix and local-currency flag."""
    return accounts.where(covers_period("data_actual_date", "data_actual_end_date", start, end)).select(
        "account_rk",
        "data_actual_date",
        ledger_prefix("account_number").alias("ledger"),
        is_local_currency("currency_code").alias("local"),
    )


def version_for_day(keys: DataFrame, accounts: DataFrame, columns: list[str]) -> DataFrame:
    """Each row of ``keys`` (on_date, account_rk, other columns) with columns of the version valid that day (latest start if
    several), else of the account's latest version; NULL when the account has no version at all.

    Versions are gathered per account, so a row meets one row and nothing is grouped after the join.
    """
    version = F.struct(F.col("data_actual_date").alias("start"), F.col("data_actual_end_date").alias("end"), F.struct(*columns).alias("values"))
    by_account = accounts.groupBy("account_rk").agg(F.collect_set(version).alias("_versions"))
    joined = keys.join(by_account, "account_rk", "left")
    valid = F.filter("_versions", lambda v: (v["start"] <= F.col("on_date")) & (F.col("on_date") <= v["end"]))
    picked = joined.select(*keys.columns, F.coalesce(F.array_max(valid), F.array_max("_versions"))["values"].alias("_v"))
    return picked.select(*keys.columns, *[F.col("_v")[c].alias(c) for c in columns])


def latest_versions(accounts: DataFrame, columns: list[str]) -> DataFrame:
    """Each account's version with the latest data_actual_date."""
    picked = accounts.groupBy("account_rk").agg(
        F.max_by(F.struct(*columns), "data_actual_date").alias("_v")
    )
    return picked.select("account_rk", *[F.col(f"_v.{c}").alias(c) for c in columns])


def unmapped_ledger_prefixes(accounts: DataFrame, directory: DataFrame) -> DataFrame:
    """Account ledger prefixes that match no five-digit ledger number of the directory."""
    prefixes = accounts.select("account_rk", ledger_prefix("account_number").alias("prefix"))
    known = directory.select(ledger_text("ledger_account").alias("prefix")).where(F.col("prefix").isNotNull()).distinct()
    return (
        prefixes.join(known, "prefix", "left_anti")
        .groupBy("prefix")
        .agg(F.countDistinct("account_rk").alias("accounts"), F.count(F.lit(1)).alias("versions"))
    )


def clean_history(accounts: DataFrame) -> DataFrame:
    """The account history without overlaps: one row per account and longest run of days on which nothing changes.

    On a day with several versions the latest-starting one holds. The bounds of all versions cut an account's time into spans, each of
    which takes the version in force; neighbouring spans that say the same are joined. Days without a version stay gaps.
    """
    values = F.struct("account_number", "char_type", "currency_rk", "currency_code")
    versions = accounts.where("data_actual_date <= data_actual_end_date").select(
        "account_rk", F.col("data_actual_date").alias("_from"), F.col("data_actual_end_date").alias("_to"), values.alias("_values"))
    cuts = versions.select("account_rk", F.explode(F.array("_from", F.date_add("_to", 1))).alias("_start")).distinct()
    by_account = Window.partitionBy("account_rk").orderBy("_start")
    spans = cuts.withColumn("_end", F.date_sub(F.lead("_start").over(by_account), 1))
    held = spans.join(versions, "account_rk").where(F.col("_start").between(F.col("_from"), F.col("_to"))).groupBy("account_rk", "_start", "_end").agg(
        F.max_by("_values", "_from").alias("_values"))
    goes_on = F.lag("_values").over(by_account).eqNullSafe(F.col("_values")) & (F.date_add(F.lag("_end").over(by_account), 1) == F.col("_start"))
    runs = held.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(by_account))
    joined = runs.groupBy("account_rk", "_run").agg(
        F.min("_start").alias("data_actual_date"), F.max("_end").alias("data_actual_end_date"), F.first("_values").alias("_values"))
    return joined.select("account_rk", "data_actual_date", "data_actual_end_date", "_values.*")
