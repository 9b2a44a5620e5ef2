"""Form 101: the monthly trial balance by five-digit ledger account.

For a report date R the period is [R - 1 month, R - 1 day]. Only account
versions that cover the whole period take part, each version counting once.
Per ledger prefix the report sums, in roubles, the opening balance (the day
before the period), debit and credit turnover over the period and the closing
balance (the period's last day), split into rouble accounts (``_rub``) and
foreign-currency accounts (``_val``), with their ``_total``.

The plan reduces balances and turnover to one row per account first (one
shuffle on account), joins that to the covering versions, and aggregates per
ledger with conditional sums, so all twelve measures come out of one
aggregation. The per-ledger result is small (bounded by the ledger directory),
and the directory join is left to Spark's size-checked broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.ledger import ledger_text
from ledgerspark.functions.money import MONEY, zero
from ledgerspark.functions.temporal import report_period
from ledgerspark.operators.accounts import accounts_covering_period
from ledgerspark.sources.schemas import FORM_101, FORM_101_MEASURES

_FACTS = ("balance_in", "turn_deb", "turn_cre", "balance_out")


def account_facts(balances: DataFrame, turnover: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Per account: rouble balance on from-1 and on to, rouble debit and credit turnover over [from, to]."""
    before = from_date - dt.timedelta(days=1)
    bal = balances.where(F.col("on_date").isin(F.lit(before), F.lit(to_date))).select(
        "account_rk",
        F.when(F.col("on_date") == F.lit(before), F.col("balance_out_rub")).alias("balance_in"),
        F.when(F.col("on_date") == F.lit(to_date), F.col("balance_out_rub")).alias("balance_out"),
        F.lit(None).cast(MONEY).alias("turn_deb"),
        F.lit(None).cast(MONEY).alias("turn_cre"),
    )
    turn = turnover.where(F.col("on_date").between(F.lit(from_date), F.lit(to_date))).select(
        "account_rk",
        F.lit(None).cast(MONEY).alias("balance_in"),
        F.lit(None).cast(MONEY).alias("balance_out"),
        F.col("debet_amount_rub").alias("turn_deb"),
        F.col("credit_amount_rub").alias("turn_cre"),
    )
    return bal.unionByName(turn).groupBy("account_rk").agg(*[F.sum(c).alias(c) for c in _FACTS])


def ledger_lines(covering: DataFrame, facts: DataFrame) -> DataFrame:
    """Twelve measures per ledger prefix from the covering versions and their account facts."""
    joined = covering.join(facts, "account_rk", "left")
    aggs = []
    for fact in _FACTS:
        for part, cond in (("rub", F.col("local")), ("val", ~F.col("local"))):
            aggs.append(F.coalesce(F.sum(F.when(cond, F.col(fact))), zero()).cast(MONEY).alias(f"{fact}_{part}"))
    lines = joined.groupBy("ledger").agg(*aggs)
    totals = [(F.col(f"{f}_rub") + F.col(f"{f}_val")).cast(MONEY).alias(f"{f}_total") for f in _FACTS]
    return lines.select("ledger", *[F.col(f"{f}_{p}") for f in _FACTS for p in ("rub", "val")], *totals)


def directory_labels(directory: DataFrame, on_day: dt.date, columns: Sequence[str] = ("chapter", "characteristic")) -> DataFrame:
    """Directory columns per ledger text: the version valid on ``on_day`` (open end allowed), else the latest-starting version."""
    valid = F.coalesce(
        (F.col("start_date") <= F.lit(on_day)) & (F.col("end_date").isNull() | (F.col("end_date") >= F.lit(on_day))),
        F.lit(False),
    )
    rank = F.struct(valid.alias("valid"), F.col("start_date").alias("start"))
    keyed = directory.select(ledger_text("ledger_account").alias("ledger"), *columns, rank.alias("rank"))
    picked = keyed.where(F.col("ledger").isNotNull()).groupBy("ledger").agg(
        F.max_by(F.struct(*columns), "rank").alias("_d")
    )
    return picked.select("ledger", *[f"_d.{c}" for c in columns])


def _finish(lines: DataFrame, labels: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    out = lines.join(labels, "ledger", "inner")
    return out.select(
        F.lit(from_date).alias("from_date"), F.lit(to_date).alias("to_date"), "chapter",
        F.col("ledger").alias("ledger_account"), "characteristic", *FORM_101_MEASURES,
    )


def form_101(
    accounts: DataFrame,
    directory: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    report_date: dt.date,
) -> DataFrame:
    """Form 101 for the period ending the day before ``report_date``.

    ``balances`` must hold the rouble balances of from-1 and of to;
    ``turnover`` the turnover of the period's days.
    """
    from_date, to_date = report_period(report_date)
    covering = accounts_covering_period(accounts, from_date, to_date).select("account_rk", "ledger", "local")
    lines = ledger_lines(covering, account_facts(balances, turnover, from_date, to_date))
    return _finish(lines, directory_labels(directory, to_date), from_date, to_date)


def form_101_compat(
    accounts: DataFrame,
    directory: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    report_date: dt.date,
) -> DataFrame:
    """Form 101 with three legacy behaviours kept.

    Directory versions are joined without dates (k versions give k lines);
    ``balances`` and ``turnover`` are expected from the compat roll-forward and
    turnover, whose repeated rows all count; and a line is kept only if one of
    its covering accounts has a turnover row inside the period or none at all
    in ``turnover``, which must span every computed day.
    """
    from_date, to_date = report_period(report_date)
    covering = accounts_covering_period(accounts, from_date, to_date).select("account_rk", "ledger", "local")
    lines = ledger_lines(covering, account_facts(balances, turnover, from_date, to_date))

    in_period = F.col("on_date").between(F.lit(from_date), F.lit(to_date))
    moved = turnover.groupBy("account_rk").agg(F.max(in_period).alias("moved_in_period"))
    keep = (
        covering.join(moved, "account_rk", "left")
        .groupBy("ledger")
        .agg(F.max(F.coalesce(F.col("moved_in_period"), F.lit(True))).alias("keep"))
        .where("keep")
        .select("ledger")
    )
    labels = directory.select(ledger_text("ledger_account").alias("ledger"), "chapter", "characteristic").where(
        F.col("ledger").isNotNull()
    )
    return _finish(lines.join(keep, "ledger", "left_semi"), labels, from_date, to_date)


def ledger_coverage(report: DataFrame, accounts: DataFrame, directory: DataFrame,
                    from_date: dt.date, to_date: dt.date) -> DataFrame:
    """One row: report lines, distinct ledger prefixes of all versions, distinct directory ledgers."""
    counts = (
        report.select(F.lit("report_rows").alias("k"), F.lit(1).alias("x"))
        .unionByName(accounts.select(F.lit("used_prefixes").alias("k"),
                                     F.substring("account_number", 1, 5).alias("x")))
        .unionByName(directory.select(F.lit("directory_ledgers").alias("k"),
                                      F.col("ledger_account").cast("string").alias("x")))
    )
    row = counts.groupBy().agg(
        F.count(F.when(F.col("k") == "report_rows", 1)).alias("report_rows"),
        F.countDistinct(F.when(F.col("k") == "used_prefixes", F.col("x"))).alias("used_prefixes"),
        F.countDistinct(F.when(F.col("k") == "directory_ledgers", F.col("x"))).alias("directory_ledgers"),
    )
    return row.select(
        F.lit(from_date).alias("from_date"), F.lit(to_date).alias("to_date"),
        *[F.col(c).cast("bigint").alias(c) for c in ("report_rows", "used_prefixes", "directory_ledgers")],
    )


def report_copy_diff(report: DataFrame, copy: DataFrame) -> DataFrame:
    """Rows occurring more often on one side, compared on all report columns as multisets."""
    cols = FORM_101.columns
    tagged = report.select(*cols, F.lit(1).alias("_r"), F.lit(0).alias("_c")).unionByName(
        copy.select(*cols, F.lit(0).alias("_r"), F.lit(1).alias("_c"))
    )
    counted = tagged.groupBy(*cols).agg(F.sum("_r").alias("_r"), F.sum("_c").alias("_c"))
    diff = counted.where(F.col("_r") != F.col("_c"))
    return diff.select(
        F.when(F.col("_r") > F.col("_c"), F.lit("report")).otherwise(F.lit("copy")).alias("side"),
        "from_date", "to_date", "ledger_account",
        F.abs(F.col("_r") - F.col("_c")).cast("bigint").alias("surplus"),
    )


AMOUNTS = [f"{item}_{part}" for item in ("balance_in", "turn_deb", "turn_cre", "balance_out") for part in ("rub", "val", "total")]


def form_101_difference(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Per ledger account of either report: the later amounts minus the earlier ones, a missing line counting as 0.

    ``present_in`` says which report has the account: 'both', 'earlier' or 'later'. Each line enters once with a
    sign, so one grouped sum replaces an outer join.
    """
    signed = [
        rep.select("ledger_account", F.lit(sign).alias("_sign"), *[(F.col(a) * sign).alias(a) for a in AMOUNTS])
        for rep, sign in ((earlier, -1), (later, 1))
    ]
    found = F.sum("_sign")
    return signed[0].unionByName(signed[1]).groupBy("ledger_account").agg(
        F.when(found == 0, "both").when(found < 0, "earlier").otherwise("later").alias("present_in"),
        *[F.coalesce(F.sum(a), F.lit(0)).cast("decimal(23,8)").alias(f"{a}_diff") for a in AMOUNTS],
    )


def form_101_summary(report: DataFrame, directory: DataFrame, report_date: dt.date) -> DataFrame:
    """Form 101 summed up by first-order account, section, chapter and whole report, active and passive lines apart.

    All levels come from one aggregation over grouping sets. Columns that a level leaves out are NULL.
    """
    _, to_date = report_period(report_date)
    places = directory_labels(directory, to_date, ["section_number", "ledger1_account"]).withColumnRenamed("ledger", "ledger_account")
    lines = report.join(places, "ledger_account")
    period, levels = ["from_date", "to_date"], ["chapter", "section_number", "ledger1_account"]
    sets = [[*period, *levels[:n], "characteristic"] for n in range(len(levels), -1, -1)]
    level = F.when(F.grouping("chapter") == 1, "report").when(F.grouping("section_number") == 1, "chapter").when(F.grouping("ledger1_account") == 1, "section")
    summed = lines.groupingSets(sets, *period, *levels, "characteristic").agg(
        level.otherwise("ledger1").alias("level"), F.count(F.lit(1)).alias("ledgers"), *[F.sum(m).cast(MONEY).alias(m) for m in FORM_101_MEASURES])
    return summed.select(*period, "level", *levels, "characteristic", "ledgers", *FORM_101_MEASURES)
