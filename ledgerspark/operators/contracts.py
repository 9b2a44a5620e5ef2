"""Table contract checks that report violations instead of failing the load.

Overlapping validity intervals are found with a sweep over start and end
events per key, never by pairing versions: a version overlaps as many earlier
versions as there are earlier starts minus earlier ends that fall before its
own start.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.cleaning import contract_violations, keep_first_of_copies, keep_last
from ledgerspark.sources.schemas import ACCOUNTS, EXCHANGE_RATES, TableSpec


def _earlier_overlaps(versions: DataFrame, key: str, start: str, end: str, open_end_is_infinite: bool) -> DataFrame:
    """Per version: how many versions of the same key start strictly earlier and reach its start day.

    Versions whose end precedes their start hold no day and are ignored. The
    count is (earlier starts) - (ends before this start), computed with two
    running counts over one ordered event stream per key.
    """
    far = F.lit("9999-12-31").cast("date")
    end_col = F.coalesce(F.col(end), far) if open_end_is_infinite else F.col(end)
    valid = versions.where(end_col.isNotNull() & (end_col >= F.col(start)))
    starts = valid.select(key, F.col(start).alias("_day"), F.lit(0).alias("_kind"), "_id", F.col(start).alias("_start"))
    ends = valid.select(key, end_col.alias("_day"), F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_id"),
                        F.lit(None).cast("date").alias("_start"))
    events = starts.unionByName(ends)
    # Order: by day; at one day, start events before end events, so an end on
    # the same day as a start still counts as reaching it.
    w = Window.partitionBy(key).orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    counted = events.select(
        "*",
        F.coalesce(F.sum(F.when(F.col("_kind") == 0, 1)).over(w), F.lit(0)).alias("_starts_before"),
        F.coalesce(F.sum(F.when(F.col("_kind") == 1, 1)).over(w), F.lit(0)).alias("_ends_before"),
    ).where(F.col("_kind") == 0)
    return counted.select("_id", (F.col("_starts_before") - F.col("_ends_before")).alias("overlaps"))


def check_account_contract(raw_accounts: DataFrame) -> DataFrame:
    """Findings (line_no, account_rk, rule) for the account extract.

    'null' and 'length' for every row that breaks them; 'overlap' once per pair
    of kept versions of one account sharing a day, on the later-starting one.
    """
    rules = raw_accounts.select(
        "line_no", "account_rk",
        F.explode(contract_violations(raw_accounts, ACCOUNTS.not_null, ACCOUNTS.max_length)).alias("rule"),
    )
    kept = keep_last(raw_accounts, ACCOUNTS.key).withColumn("_id", F.col("line_no"))
    overlaps = _earlier_overlaps(kept, "account_rk", "data_actual_date", "data_actual_end_date", False)
    pairs = (
        kept.join(overlaps, "_id").where(F.col("overlaps") > 0)
        .select("line_no", "account_rk", F.explode(F.array_repeat(F.lit("overlap"), F.col("overlaps").cast("int"))).alias("rule"))
    )
    return rules.unionByName(pairs)


def check_rate_contract(raw_rates: DataFrame) -> DataFrame:
    """Findings (currency_rk, data_actual_date, rule) for exchange rates as the load keeps them."""
    kept = keep_last(keep_first_of_copies(raw_rates), EXCHANGE_RATES.key)
    simple = kept.select(
        "currency_rk", "data_actual_date",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("reduced_cource").isNull(), F.lit("null_rate")),
                    F.when(F.col("data_actual_end_date").isNull(), F.lit("open_end")),
                    F.when(F.col("data_actual_end_date") < F.col("data_actual_date"), F.lit("inverted")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("rule"),
    )
    ided = kept.withColumn("_id", F.col("line_no"))
    overlaps = _earlier_overlaps(ided, "currency_rk", "data_actual_date", "data_actual_end_date", True)
    overlap = ided.join(overlaps, "_id").where(F.col("overlaps") > 0).select(
        "currency_rk", "data_actual_date", F.lit("overlap").alias("rule")
    )
    return simple.unionByName(overlap)


def _unknown(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """The column's values that `known` (one column) lacks. Values are reduced before the join, so a busy account counts once a task.

    They are dealt out anew, so that Spark knows their number before it joins them to the rows: few are broadcast, and for many
    the rows of a busy account are split over tasks.
    """
    given = rows.select(F.col(column).alias("_value")).where(F.col("_value").isNotNull()).distinct()
    return given.join(known.toDF("_value").distinct(), "_value", "left_anti").hint("rebalance")


def faults(raw: Mapping[str, DataFrame], specs: Mapping[str, TableSpec]) -> DataFrame:
    """Every rule of the tables' definitions that an uncleaned row breaks: (table_name, column_name, rule, fields).

    Rules: 'null' in a required column, 'length' of a text over its limit, 'repeated' for all rows of a key that occurs more than
    once (column 'key'), and 'unknown' for a value that the referenced table lacks. ``fields`` is the row as JSON.
    """
    found = []
    for name, spec in specs.items():
        rows = raw[name]
        hits = [(c, "null", F.col(c).isNull()) for c in spec.not_null]
        hits += [(c, "length", F.length(c) > n) for c, n in spec.max_length.items()]
        marked = rows
        for column, reference in spec.references.items():
            table, _, other = reference.partition(".")
            missing = _unknown(rows, column, raw[table].select(other or column))
            marked = marked.join(missing.select(F.col("_value").alias(column), F.lit(True).alias(f"_unknown_{column}")), column, "left")
            hits.append((column, "unknown", F.col(f"_unknown_{column}")))
        if spec.key:
            repeated = rows.groupBy(*spec.key).count().where("count > 1").select(*spec.key, F.lit(True).alias("_repeated"))
            marked = marked.join(repeated, list(spec.key), "left")
            hits.append(("key", "repeated", F.col("_repeated")))
        broken = F.filter(F.array(*[F.when(hit, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"))) for c, rule, hit in hits]), lambda x: x.isNotNull())
        at_fault = marked.withColumn("_broken", broken).where(F.size("_broken") > 0)
        found.append(at_fault.select(F.lit(name).alias("table_name"), F.inline("_broken"), F.to_json(F.struct(*rows.columns)).alias("fields")))
    return reduce(DataFrame.unionByName, found)
