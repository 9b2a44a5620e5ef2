"""The account balance mart and the loan holiday mart, with the controls that explain their row counts.

Both marts keep the row multiplication of their source joins: repeated
dictionary or product versions repeat mart rows, exactly as the tables hold
them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions.money import zero
from ledgerspark.functions.temporal import month_start
from ledgerspark.operators.asof import join_latest, join_latest_of_few

# Currency name given to accounts whose code has no dictionary row.
UNKNOWN_CURRENCY_NAME = "-1"


def account_balance_mart(accounts: DataFrame, balances: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every account with each of its balance rows (or one NULL row), department and currency name."""
    names = dictionary.select(F.col("currency_cd").alias("_cd"), "currency_name")
    joined = accounts.join(balances, "account_rk", "left").join(
        names, F.col("currency_cd") == F.col("_cd"), "left"
    )
    return joined.select(
        "account_rk",
        F.coalesce("currency_name", F.lit(UNKNOWN_CURRENCY_NAME)).alias("currency_name"),
        "department_rk", "effective_date", "account_in_sum", "account_out_sum",
    )


def loan_holiday_mart(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """Every deal version with the holidays and product versions that start on the same date."""
    d = deals.alias("d")
    h = holidays.alias("h")
    p = products.alias("p")
    joined = d.join(
        h, (F.col("d.deal_rk") == F.col("h.deal_rk")) & (F.col("d.effective_from_date") == F.col("h.effective_from_date")),
        "left",
    ).join(
        p, (F.col("d.product_rk") == F.col("p.product_rk"))
        & (F.col("d.effective_from_date") == F.col("p.effective_from_date")),
        "left",
    )
    return joined.select(
        F.col("d.deal_rk").alias("deal_rk"),
        F.col("h.effective_from_date").alias("effective_from_date"),
        F.col("h.effective_to_date").alias("effective_to_date"),
        F.col("d.agreement_rk").alias("agreement_rk"),
        F.col("d.account_rk").alias("account_rk"),
        F.col("d.client_rk").alias("client_rk"),
        F.col("d.department_rk").alias("department_rk"),
        F.col("d.product_rk").alias("product_rk"),
        F.col("p.product_name").alias("product_name"),
        F.col("d.deal_type_cd").alias("deal_type_cd"),
        F.col("d.deal_start_date").alias("deal_start_date"),
        F.col("d.deal_name").alias("deal_name"),
        F.col("d.deal_num").alias("deal_number"),
        F.col("d.deal_sum").alias("deal_sum"),
        F.col("h.loan_holiday_type_cd").alias("loan_holiday_type_cd"),
        F.col("h.loan_holiday_start_date").alias("loan_holiday_start_date"),
        F.col("h.loan_holiday_finish_date").alias("loan_holiday_finish_date"),
        F.col("h.loan_holiday_fact_finish_date").alias("loan_holiday_fact_finish_date"),
        F.col("h.loan_holiday_finish_flg").alias("loan_holiday_finish_flg"),
        F.col("h.loan_holiday_last_possible_date").alias("loan_holiday_last_possible_date"),
    )


def holiday_terms_mart(holidays: DataFrame, deals: DataFrame, products: DataFrame) -> DataFrame:
    """Every holiday with the terms of its deal, and the name of its product, that were in force when it took effect.

    The latest version that began by then counts, whether it has ended or not. Of deal versions that begin on one day, the one with
    the highest sum counts (then product, account and client), of product names the first in the alphabet.
    """
    terms = [F.col("effective_from_date").alias("deal_from_date"), "account_rk", "client_rk", "deal_sum", "product_rk"]
    columns = ["deal_rk", "effective_from_date", "loan_holiday_type_cd", "loan_holiday_start_date"]
    with_deal = join_latest(holidays.select(*columns), deals, "deal_rk", "effective_from_date", "effective_from_date", terms,
                            [F.col(c) for c in ("deal_sum", "product_rk", "account_rk", "client_rk")])
    names = products.groupBy("product_rk", "effective_from_date").agg(F.min("product_name").alias("product_name"))
    return join_latest_of_few(with_deal, names, "product_rk", "effective_from_date", "effective_from_date", ["product_name"])


def holiday_exposure_by_day(holidays: DataFrame, deals: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Number and total of the deals on a payment holiday on each day of [start, end], by product.

    Overlapping holidays of a deal are joined first. Each remaining span then adds its deal on its first day and takes it off after
    its last one, so that running sums over these changes give all days.
    """
    last = F.coalesce("loan_holiday_fact_finish_date", "loan_holiday_finish_date")
    spans = holidays.select("deal_rk", F.greatest("loan_holiday_start_date", F.lit(start)).alias("first"), F.least(last, F.lit(end)).alias("last"), F.col("loan_holiday_start_date").alias("_start"), last.alias("_end"))
    spans = spans.where(F.col("_start").isNotNull() & F.col("_end").isNotNull() & (F.col("_start") <= F.col("_end")) & (F.col("first") <= F.col("last")))
    by_deal = Window.partitionBy("deal_rk").orderBy("first", "last")
    before = F.max("last").over(by_deal.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("first") > F.date_add(before, 1)).cast("int"), F.lit(1))
    joined = spans.withColumn("_opens", opens).withColumn("_part", F.sum("_opens").over(by_deal)).groupBy("deal_rk", "_part").agg(
        F.min("first").alias("first"), F.max("last").alias("last"))

    order = F.struct("effective_from_date", "deal_sum", "product_rk")
    terms = deals.groupBy("deal_rk").agg(F.max(order).alias("_terms"))
    priced = joined.join(terms, "deal_rk", "left").select(
        F.col("_terms.product_rk").alias("product_rk"), F.coalesce("_terms.deal_sum", zero()).alias("deal_sum"), "first", "last")
    changes = priced.select("product_rk", F.inline(F.array(
        F.struct(F.col("first").alias("on_date"), F.lit(1).alias("deals"), F.col("deal_sum").cast("decimal(33,8)").alias("deal_sum")),
        F.struct(F.date_add("last", 1).alias("on_date"), F.lit(-1).alias("deals"), (-F.col("deal_sum")).cast("decimal(33,8)").alias("deal_sum")))))
    daily = changes.groupBy("product_rk", "on_date").agg(F.sum("deals").alias("deals"), F.sum("deal_sum").cast("decimal(33,8)").alias("deal_sum"))
    by_day = Window.partitionBy("product_rk").orderBy("on_date")
    running = daily.select(
        "product_rk", F.col("on_date").alias("_from"), F.lead("on_date").over(by_day).alias("_until"),
        F.sum("deals").over(by_day).alias("deals"), F.sum("deal_sum").over(by_day).cast("decimal(33,8)").alias("deal_sum"))
    return running.where("deals > 0").select(F.explode(F.sequence("_from", F.date_sub("_until", 1))).alias("on_date"), "product_rk", "deals", "deal_sum")


def department_daily_balances(mart: DataFrame) -> DataFrame:
    """Balance totals per department, day and currency name, over mart rows with a date."""
    return (
        mart.where(F.col("effective_date").isNotNull())
        .groupBy("department_rk", "effective_date", "currency_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("account_in_sum").cast("decimal(23,8)").alias("in_sum"),
            F.sum("account_out_sum").cast("decimal(23,8)").alias("out_sum"),
        )
    )


def holiday_portfolio_by_product(mart: DataFrame) -> DataFrame:
    """Holidays per product, holiday type and start month, with distinct deals and early finishes."""
    return (
        mart.where(F.col("loan_holiday_start_date").isNotNull())
        .groupBy("product_rk", "loan_holiday_type_cd", month_start("loan_holiday_start_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("holidays"),
            F.countDistinct("deal_rk").alias("deals"),
            F.count(F.when(F.col("loan_holiday_finish_flg"), 1)).alias("early"),
        )
    )


def holidays_without_deal_version(holidays: DataFrame, deals: DataFrame) -> DataFrame:
    """Holidays no deal version matches by deal and effective date, flagged by whether the deal exists."""
    versions = deals.select("deal_rk", "effective_from_date").distinct()
    orphans = holidays.join(versions, ["deal_rk", "effective_from_date"], "left_anti")
    known = deals.select("deal_rk").distinct().withColumn("known_deal", F.lit(True))
    return orphans.join(known, "deal_rk", "left").select(
        "deal_rk", "effective_from_date", "loan_holiday_start_date", "loan_holiday_type_cd",
        F.coalesce("known_deal", F.lit(False)).alias("known_deal"),
    )


def currency_name_conflicts(dictionary: DataFrame, accounts: DataFrame) -> DataFrame:
    """Currency codes with several dictionary rows, their distinct names and the accounts they multiply."""
    codes = (
        dictionary.groupBy("currency_cd")
        .agg(F.count(F.lit(1)).alias("dict_rows"), F.countDistinct("currency_name").alias("names"))
        .where(F.col("dict_rows") > 1)
    )
    users = accounts.groupBy("currency_cd").agg(F.countDistinct("account_rk").alias("accounts"))
    return codes.join(users, "currency_cd", "left").select(
        "currency_cd", "dict_rows", "names", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts")
    )
